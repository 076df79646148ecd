"""Reads served while the aggregation job commits: each read is pinned to one version of
the batch log, so it sees whole commits only, never a half-applied batch."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators import reads
from eventtally.plans.store import CommitStore
from eventtally.plans.store_jobs import apply_log
from eventtally.plans.views import decoded, latest_append, tables
from eventtally.session import new_work_dir

READ_ROWS = ("read_no long, commits long, events long, value double, buckets long, new_ids long, "
             "top_type string, recent_rows long, consistent boolean")


def read_once(store: CommitStore, base_events: int, as_of, n: int) -> tuple:
    """One consistent read: totals, the top type and the recent rows at a pinned version,
    with the check that the counted events equal the earlier events plus the new ids."""
    view = store.pinned()
    s = view.rollups()
    tot = reads.totals(s).first()
    top = reads.top_types(s, 1).first()
    recent = reads.timeseries(s, as_of, 60).count()
    new_ids = view.ledger_rows().count()
    commits = view.results().count()
    return (n, commits, tot["events"], float(tot["value"]), tot["buckets"], new_ids,
            top["type"] if top else None, recent, tot["events"] == base_events + new_ids)


def read_while_writing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the log in one commit per day of append time in a writer thread, and take
    reads until it has finished (and once more after). One row per read."""
    t = tables(spark, data_dir)
    store = CommitStore(spark, root or new_work_dir(spark, "read-while-writing"),
                        base_ledger=t.ledger, base_rollups=t.rollups)
    base_events = reads.totals(t.rollups).first()["events"]
    as_of = latest_append(t)
    events = decoded(t)
    days = sorted(r[0] for r in events.select(F.to_date("timestamp").alias("d")).distinct().collect())
    failure: list[BaseException] = []

    def writer() -> None:
        try:
            for d in days:
                apply_log(store, events.where(F.to_date("timestamp") == F.lit(d)), commit_id=f"log-{d.isoformat()}")
        except BaseException as e:
            failure.append(e)

    th = threading.Thread(target=writer, name="log-writer")
    th.start()
    rows = []
    while th.is_alive():
        rows.append(read_once(store, base_events, as_of, len(rows)))
    th.join()
    if failure:
        raise failure[0]
    rows.append(read_once(store, base_events, as_of, len(rows)))
    return spark.createDataFrame(rows, READ_ROWS)
