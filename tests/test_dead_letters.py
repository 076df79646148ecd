"""Unreadable messages are set aside, and minutes show what still waits. All messages are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventtally import schemas
from eventtally.operators.batches import minute_completeness
from eventtally.operators.dead_letters import examined_messages
from eventtally.operators.messages import decode_messages
from eventtally.plans import store_jobs
from eventtally.plans.store import CommitStore
from helpers import BASE, event, log_df


def test_bad_messages_hold_up_nothing_and_keep_their_bytes(spark, work):
    good = log_df(spark, [event("a", value=1.0), event("b", at="not-a-date"), event("b", value=2.0), event("lost", at=""),
                          event("old", value="9"), event("c", value=None), event(7), None, event("d", value=4)])
    raw = [b'{"eventId":"e"', b"[1]", b'{"eventId":"\xff"}', b'{} {}', b'{"eventId":"f","type":"t","value":1e999,"occurredAt":"2026-09-20T10:15:30Z"}']
    bad = spark.createDataFrame([(b"k", v, 1, n, BASE) for n, v in enumerate(raw)], schemas.LOG_MESSAGES)
    good.unionByName(bad).write.parquet(f"{work}/log_messages.parquet")
    spark.createDataFrame([("old",)], "event_id string").write.parquet(f"{work}/processed_events.parquet")
    spark.createDataFrame([], schemas.ROLLUPS_TEXT).write.parquet(f"{work}/rollups.parquet")
    root = f"{work}/store"
    got = {(r.partition, r.offset): (r.event_id, r.reason, r.counted)
           for r in store_jobs.aggregate_with_dead_letters(spark, work, root).collect()}
    assert got == {(0, 1): ("b", "time", True), (0, 3): ("lost", "time", False), (0, 4): ("old", "field", True),
                   (0, 5): ("c", "field", False), (0, 6): (None, "field", False), (1, 0): (None, "json", False),
                   (1, 1): (None, "json", False), (1, 2): (None, "json", False), (1, 3): (None, "json", False),
                   (1, 4): ("f", "field", False)}
    store = store_jobs.open_store(spark, store_jobs.tables(spark, work), root)
    assert [(r["count"], r["total"]) for r in store.rollups().collect()] == [(3, 7.0)]
    kept = spark.read.parquet(f"{root}/dead_letters").where("partition = 1").orderBy("offset").collect()
    assert [bytes(r.value) for r in kept] == raw and {bytes(r.key) for r in kept} == {b"k"}


def test_a_text_value_fails_only_when_it_would_count(spark, work):
    store = CommitStore(spark, work, base_ledger=spark.createDataFrame([("known",)], "event_id string"))
    fine = decode_messages(log_df(spark, [event("a", value=1.0), event("a", value="9"), event("known", value="9")]))
    assert store.apply("fine", fine.select(*store_jobs.LOG_EVENT)).inserted == 1
    with pytest.raises(Exception, match="isn't a number: b"):
        store.apply("bad", decode_messages(log_df(spark, [event("b", value="9")])).select(*store_jobs.LOG_EVENT))
    assert store.rollups().first()["total"] == 1.0


def test_an_event_covered_twice_counts_once_and_failures_cover_nothing(spark):
    minute = [dt.datetime(2026, 9, 20, 10, m, tzinfo=dt.timezone.utc) for m in range(3)]
    log = log_df(spark, [event(str(k)) for k in range(6)])
    fresh = spark.createDataFrame([(0, k, minute[k // 3]) for k in range(6)], "partition int, offset long, bucket timestamp")
    attempts = spark.createDataFrame([(n, "g", 0, low, high, BASE, 0.1, failed, None) for n, (low, high, failed) in enumerate(
        [(0, 2, False), (1, 3, False), (4, 9, True)])], schemas.BATCH_ATTEMPTS)
    rollups = spark.createDataFrame([(minute[0], "t", 5, 5.0), (minute[2], "t", 1, 1.0)], schemas.ROLLUPS)
    got = sorted(tuple(r)[1:] for r in minute_completeness(fresh, rollups, attempts, log).collect())
    assert got == [(1, 0, True), (1, 2, False), (8, 0, True)]


def test_a_filter_on_the_reason_parses_no_message_again(spark, capsys):
    log = spark.range(1).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
                                F.encode(F.lit("k"), "UTF-8").alias("key"), F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    messages = examined_messages(log)

    def parses(df):
        df.explain("extended")
        return capsys.readouterr().out.split("Optimized Logical Plan")[1].count("parseJson")

    assert parses(messages.where("reason is null")) == parses(messages) > 0
