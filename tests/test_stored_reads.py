"""Reads, audits and compaction of a store that was written, and daily runs on one store."""

import datetime as dt

import pytest

from eventtally.plans import log_reports, store_jobs, store_reads
from helpers import event, log_df

DAYS = [dt.datetime(2026, 10, d, 12, tzinfo=dt.timezone.utc) for d in (5, 6, 7)]


@pytest.fixture
def folder(spark, work):
    """A data folder whose made-up log has three days, a repeat, a known id, and an empty message."""
    parts = [log_df(spark, [event("a", value=1.0), event("b", value=2.0)], start_offset=0, start=DAYS[0]),
             log_df(spark, [event("a", value=9.0), event("c", value=3.0), event("old", value=5.0)], start_offset=2, start=DAYS[1]),
             log_df(spark, [event("d", value=4.0)], start_offset=5, start=DAYS[2])]
    log = parts[0].unionByName(parts[1]).unionByName(parts[2])
    log.write.parquet(f"{work}/log_messages.parquet")
    spark.createDataFrame([("old",)], "event_id string").write.parquet(f"{work}/processed_events.parquet")
    spark.createDataFrame([("2026-09-20T10:00:00.000Z", "page_view", 1, 7.0)], "bucket string, type string, count bigint, total double"
                          ).write.parquet(f"{work}/rollups.parquet")
    return work


def test_daily_runs_apply_each_message_once(spark, folder):
    root = f"{folder}/store"
    runs = [tuple(r)[1:6] for r in store_jobs.daily_aggregation(spark, folder, root).collect()]
    assert runs == [(2, 2, 0, 3, 10.0), (3, 1, 2, 4, 13.0), (1, 1, 0, 5, 17.0)]
    again = [tuple(r)[1:6] for r in store_jobs.daily_aggregation(spark, folder, root).collect()]
    assert again == runs
    store = store_jobs.open_store(spark, store_jobs.tables(spark, folder), root)
    assert [tuple(r) for r in store.offsets().collect()] == [(0, 6)]


def test_stored_reads_open_only_the_store(spark, folder):
    root = f"{folder}/store"
    store_jobs.aggregate_log(spark, folder, root)
    top = store_reads.top_types_api(spark, folder, root=root)
    assert [tuple(r) for r in top.collect()] == [(1, "page_view", 5, 17.0)]
    assert "log_messages" not in " ".join(top.inputFiles())
    assert [r["count"] for r in store_reads.events_per_minute(spark, folder, root).collect()] == [1, 4]


def test_audits_report_a_wrong_row_of_the_written_store(spark, folder):
    root = f"{folder}/store"
    store_jobs.aggregate_log(spark, folder, root)
    assert log_reports.exactness_audit(spark, folder, root).first()["passed"]
    assert all(r["consistent"] for r in store_jobs.store_consistency(spark, folder, root).collect())
    commit = next(iter(store_jobs.open_store(spark, store_jobs.tables(spark, folder), root)._version().commits))
    wrong = spark.createDataFrame([(DAYS[0], "page_view", 1, 1.0)], "bucket timestamp, type string, count bigint, total double")
    wrong.write.mode("append").parquet(f"{root}/rollups/commit_id={commit['commit_id']}/attempt={commit['attempt']}")
    audit = log_reports.exactness_audit(spark, folder, root).first()
    assert (audit["drift"], audit["passed"]) == (1, False)
    assert [r["consistent"] for r in store_jobs.store_consistency(spark, folder, root).orderBy("stage").collect()] == [False, True]


def test_compaction_changes_no_read_and_shortens_the_listing(spark, folder):
    root = f"{folder}/store"
    store_jobs.daily_aggregation(spark, folder, root)
    for _ in range(2):
        assert all(r["same"] and r["rows_before"] for r in store_jobs.compact_store(spark, folder, root).collect()
                   if r["read"] != "timeseries")
    store = store_jobs.open_store(spark, store_jobs.tables(spark, folder), root)
    assert len({f.rpartition("/")[0] for f in store._visible("rollups", store._version()).inputFiles()}) == 1
    assert store.ledger().count() == 5 and [tuple(r) for r in store.offsets().collect()] == [(0, 6)]
    assert store_jobs.apply_log(store, store_jobs.decoded(store_jobs.tables(spark, folder))).inserted == 0


def test_failed_compaction_changes_nothing(spark, folder, monkeypatch):
    store = store_jobs.open_store(spark, store_jobs.tables(spark, folder), f"{folder}/store")
    store_jobs.apply_log(store, store_jobs.decoded(store_jobs.tables(spark, folder)))
    before = sorted(map(tuple, store.rollups().collect()))
    monkeypatch.setattr(store, "_log", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.compact("c")
    assert sorted(map(tuple, store.rollups().collect())) == before


def test_claims_keep_events_with_unreadable_times(spark, folder):
    log = log_df(spark, [event("bad", at="not-a-date")], start_offset=6, start=DAYS[2])
    log.write.mode("append").parquet(f"{folder}/log_messages.parquet")
    root = f"{folder}/claims"
    got = store_jobs.claim_new_events(spark, folder, root)
    assert {r["event_id"]: r["offset"] for r in got.collect()} == {"a": 0, "b": 1, "c": 3, "d": 5, "bad": 6}
    assert store_jobs.claim_new_events(spark, folder, root).collect() == []
