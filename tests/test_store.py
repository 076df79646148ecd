"""Batches applied to the commit store: counting, repeats, all-or-nothing commits, retries,
replays, reset and compaction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventtally.operators.messages import decode_messages
from eventtally.operators.reads import totals
from eventtally.plans.store import CommitStore
from helpers import BASE, event, log_df


def events_of(spark, evs, **kw):
    return decode_messages(log_df(spark, evs, **kw)).select(
        "event_id", "timestamp", "partition", "offset", "type", "value", "occurred_text")


def total(store):
    r = totals(store.rollups()).first()
    return r["events"], r["value"]


def test_two_ids_count_and_sum(spark, work):
    s = CommitStore(spark, work)
    r = s.apply("b1", events_of(spark, [event("a", value=4.0), event("b", value=6.0)]))
    assert (r.inserted, r.duplicates) == (2, 0)
    assert total(s) == (2, 10.0)


def test_repeat_across_batches_counts_once(spark, work):
    s = CommitStore(spark, work)
    s.apply("b1", events_of(spark, [event("x", value=5.0)]))
    r = s.apply("b2", events_of(spark, [event("x", value=5.0)], start_offset=1))
    assert (r.inserted, r.duplicates) == (0, 1)
    assert total(s) == (1, 5.0)


def test_repeats_within_a_batch_keep_the_first_copy(spark, work):
    s = CommitStore(spark, work)
    copies = [event("x", value=3.0), event("x", value=99.0, tenant="other"), event("x", value=7.0, type_="other")]
    r = s.apply("b1", events_of(spark, copies))
    assert (r.inserted, r.duplicates) == (1, 2)
    rows = s.rollups().collect()
    assert [(x["type"], x["count"], x["total"]) for x in rows] == [("page_view", 1, 3.0)]


def test_event_time_buckets(spark, work):
    s = CommitStore(spark, work)
    t1 = dt.datetime(2026, 9, 20, 10, 15, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 9, 20, 10, 16, 1, tzinfo=dt.timezone.utc)
    s.apply("b1", events_of(spark, [event("a", at=t1), event("b", at=t2)]))
    got = sorted(r["bucket"].strftime("%H:%M") for r in s.rollups().collect())
    assert got == ["10:15", "10:16"]


def test_failed_batch_leaves_nothing_and_its_ids_count_on_retry(spark, work):
    s = CommitStore(spark, work)
    s.apply("b1", events_of(spark, [event("a")]))
    bad = [event("b", value=2.0), event("c", at="garbage")]
    with pytest.raises(Exception):
        s.apply("b2", events_of(spark, bad, start_offset=1))
    assert total(s) == (1, 1.0)
    good = [event("b", value=2.0), event("c", value=3.0)]
    r = s.apply("b2", events_of(spark, good, start_offset=1))
    assert r.inserted == 2
    assert total(s) == (3, 6.0)


@pytest.mark.parametrize("crash_after", ["ledger", "rollups"])
def test_crash_between_writes_is_invisible_and_retry_counts(spark, work, monkeypatch, crash_after):
    s = CommitStore(spark, work)
    original = CommitStore._write

    def crashing(self, table, commit_id, attempt, df):
        original(self, table, commit_id, attempt, df)
        if table == crash_after:
            raise RuntimeError("injected crash")

    monkeypatch.setattr(CommitStore, "_write", crashing)
    with pytest.raises(RuntimeError):
        s.apply("b1", events_of(spark, [event("a", value=4.0), event("b", value=6.0)]))
    monkeypatch.setattr(CommitStore, "_write", original)
    assert total(s) == (0, 0.0)
    assert s.ledger().count() == 0
    r = s.apply("b1", events_of(spark, [event("a", value=4.0), event("b", value=6.0)]))
    assert (r.inserted, r.duplicates, total(s)) == (2, 0, (2, 10.0))


def test_logged_commit_is_skipped_on_replay(spark, work):
    s = CommitStore(spark, work)
    s.apply("b1", events_of(spark, [event("a")]))
    again = s.apply("b1", events_of(spark, [event("a"), event("z")]))
    assert again.replayed and again.inserted == 1
    assert total(s) == (1, 1.0)


def test_backfill_between_failure_and_retry_counts_once(spark, work, monkeypatch):
    s = CommitStore(spark, work)
    original = CommitStore._write

    def crashing(self, table, commit_id, attempt, df):
        original(self, table, commit_id, attempt, df)
        if commit_id == "b1" and table == "rollups":
            raise RuntimeError("injected crash")

    monkeypatch.setattr(CommitStore, "_write", crashing)
    with pytest.raises(RuntimeError):
        s.apply("b1", events_of(spark, [event("a"), event("b")]))
    monkeypatch.setattr(CommitStore, "_write", original)
    s.apply("backfill", events_of(spark, [event("a"), event("b")]))
    r = s.apply("b1", events_of(spark, [event("a"), event("b")]))
    assert (r.inserted, r.duplicates) == (0, 2)
    assert total(s) == (2, 2.0)


def test_base_tables_are_resumed_and_reset_hides_them(spark, work):
    ledger = spark.createDataFrame([("old",)], "event_id string")
    old = spark.createDataFrame([(BASE.replace(second=0, microsecond=0), "page_view", 1, 9.0)],
                                "bucket timestamp, type string, count bigint, total double")
    s = CommitStore(spark, work, base_ledger=ledger, base_rollups=old)
    r = s.apply("b1", events_of(spark, [event("old", value=100.0), event("new", value=1.0)]))
    assert r.inserted == 1
    assert total(s) == (2, 10.0)
    s.reset()
    assert total(s) == (0, 0.0) and s.ledger().count() == 0
    r = s.apply("b2", events_of(spark, [event("old", value=100.0)]))
    assert r.inserted == 1 and total(s) == (1, 100.0)


def test_compaction_keeps_the_store(spark, work):
    s = CommitStore(spark, work)
    s.apply("b1", events_of(spark, [event("a", value=1.0), event("b", value=2.0)]))
    before = sorted(s.rollups().collect())
    s.compact("c1")
    s.apply("b2", events_of(spark, [event("c", value=4.0)], start_offset=2))
    assert total(s) == (3, 7.0)
    assert len(before) == 1
    rows = s.rollups().where(F.col("type") == "page_view").collect()
    assert rows[0]["count"] == 3
    again = s.apply("b3", events_of(spark, [event("a", value=1.0)], start_offset=3))
    assert again.inserted == 0 and s.ledger().count() == 3


def test_compaction_keeps_base_ids_known(spark, work):
    ledger = spark.createDataFrame([("old",)], "event_id string")
    s = CommitStore(spark, work, base_ledger=ledger)
    s.apply("b1", events_of(spark, [event("new")]))
    s.compact("c1")
    assert sorted(r["event_id"] for r in s.ledger().collect()) == ["new", "old"]
    assert s.apply("b2", events_of(spark, [event("old"), event("new")], start_offset=1)).inserted == 0


def test_pinned_view_ignores_later_commits(spark, work):
    s = CommitStore(spark, work)
    s.apply("b1", events_of(spark, [event("a")]))
    view = s.pinned()
    s.apply("b2", events_of(spark, [event("b")], start_offset=1))
    assert totals(view.rollups()).first()["events"] == 1
    assert totals(s.rollups()).first()["events"] == 2


def test_commit_ids_are_checked(spark, work):
    with pytest.raises(ValueError):
        CommitStore(spark, work).apply("../x", events_of(spark, [event("a")]))


def test_backfill_commit_is_repeatable(spark, work):
    import json
    from eventtally.plans.ingest_jobs import count_ingested
    from helpers import requests_df
    # made-up request bodies: an id sent twice with different values, and id-less events
    bodies = [json.dumps([{"type": "a", "eventId": "k1", "value": 2}, {"type": "a"}]),
              json.dumps({"type": "b", "eventId": "k1", "value": 50}), json.dumps({"type": ""})]
    reqs = requests_df(spark, bodies)
    s = CommitStore(spark, work)
    first = count_ingested(spark, reqs, s, "backfill-1")
    assert (first.inserted, first.duplicates) == (2, 1)
    rows = sorted(s.rollups().collect())
    again = count_ingested(spark, reqs, s, "backfill-1")
    assert again.replayed and sorted(s.rollups().collect()) == rows
    assert totals(s.rollups()).first()["value"] == 3.0
