"""Streams over a folder log: stop and restart, replay after a failure, and the state route."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventtally.operators.messages import decode_messages
from eventtally.operators.reads import totals
from eventtally.operators.dedupe import first_copies
from eventtally.operators.rollups import minute_rollups
from eventtally.plans.store import CommitStore
from eventtally.streaming import aggregate, dedupe, sources
from eventtally.streaming.sinks import BatchSink
from helpers import event, log_df

T0 = dt.datetime(2026, 9, 20, 10, 0, tzinfo=dt.timezone.utc)


def segments(spark):
    """Three segments of one partition, each later than the last; copies conflict."""
    evs = [event(f"e{i % 40}", type_=f"t{i % 3}", value=float(i), at=T0 + dt.timedelta(minutes=i % 7)) for i in range(90)]
    evs[10] = None
    log = log_df(spark, evs, start=T0, step_ms=60_000)
    return [log.where((F.col("offset") >= lo) & (F.col("offset") < lo + 30)) for lo in (0, 30, 60)], log


def stage(seg, folder, i):
    seg.coalesce(1).write.parquet(f"{folder}/seg={i}")


def expected(log):
    return sorted(minute_rollups(first_copies(decode_messages(log).select(
        "event_id", "timestamp", "partition", "offset", "type", "value", "occurred_text"))).collect())


def test_stream_with_restart_equals_batch(spark, work):
    segs, log = segments(spark)
    store = CommitStore(spark, f"{work}/store")
    sink = BatchSink(spark, f"{work}/out")
    refreshers = (aggregate.totals_refresher(sink),)
    for i, seg in enumerate(segs):
        stage(seg, f"{work}/log", i)
        aggregate.start(spark, sources.log_files(spark, f"{work}/log"), store, f"{work}/ck", refreshers).awaitTermination()
    assert sorted(store.rollups().collect()) == expected(log)
    last = sink.newest_batch("totals", totals(store.rollups()).schema).first()
    assert last["events"] == 40


def test_failed_batch_is_replayed_once(spark, work, monkeypatch):
    segs, log = segments(spark)
    store = CommitStore(spark, f"{work}/store")
    for i, seg in enumerate(segs):
        stage(seg, f"{work}/log", i)
    original = CommitStore._log
    calls = {"n": 0}

    def crash_after_log(self, *a, **kw):
        original(self, *a, **kw)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("injected crash after the batch log")

    monkeypatch.setattr(CommitStore, "_log", crash_after_log)
    with pytest.raises(Exception):
        aggregate.start(spark, sources.log_files(spark, f"{work}/log"), store, f"{work}/ck").awaitTermination()
    monkeypatch.setattr(CommitStore, "_log", original)
    aggregate.start(spark, sources.log_files(spark, f"{work}/log"), store, f"{work}/ck").awaitTermination()
    assert sorted(store.rollups().collect()) == expected(log)
    assert store.results().count() == 3


def test_state_route_dedupe_and_windows(spark, work):
    segs, log = segments(spark)
    firsts, windows = BatchSink(spark, f"{work}/firsts"), BatchSink(spark, f"{work}/windows")
    known = spark.createDataFrame([("e1",)], "event_id string")
    for i, seg in enumerate(segs):
        stage(seg, f"{work}/log", i)
        dedupe.start_dedupe(spark, sources.log_files(spark, f"{work}/log"), f"{work}/ck1", firsts, known).awaitTermination()
        dedupe.start_window_counts(spark, f"{work}/firsts/first_copies", f"{work}/ck2", windows).awaitTermination()
    got = {r["event_id"]: (r["offset"], r["type"]) for r in dedupe.read_first_copies(firsts).collect()}
    dec = decode_messages(log).where("event_id != 'e1'")
    want = {r["event_id"]: (r["offset"], r["type"]) for r in first_copies(dec.select("event_id", "timestamp", "partition", "offset", "type")).collect()}
    assert got == want
    wins = sorted(dedupe.read_windows(windows).collect())
    assert wins == sorted(minute_rollups(first_copies(dec.select(
        "event_id", "timestamp", "partition", "offset", "type", "value", "occurred_text"))).collect())


def test_each_query_commits_under_its_own_ids(spark, work):
    segs, log = segments(spark)
    stage(segs[0], f"{work}/log", 0)
    store = CommitStore(spark, f"{work}/store")
    aggregate.start(spark, sources.log_files(spark, f"{work}/log"), store, f"{work}/ck-a").awaitTermination()
    first = store.results().collect()
    assert len(first) == 1 and first[0]["commit_id"].startswith("q")
    other = CommitStore(spark, f"{work}/store-b")
    stage(segs[1], f"{work}/log-b", 1)
    aggregate.start(spark, sources.log_files(spark, f"{work}/log-b"), other, f"{work}/ck-b").awaitTermination()
    assert other.results().first()["commit_id"] != first[0]["commit_id"]
