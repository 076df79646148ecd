"""Jobs that run again on a store of their own, and bodies with text after the JSON. Data made up."""

import pytest

from eventtally.operators import ingest
from eventtally.plans import store_jobs
from eventtally.plans.store import CommitStore
from eventtally.streaming.sinks import BatchSink
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENTS = "event_id string, timestamp timestamp_ntz, partition int, offset long, type string, value double, occurred_text string"


def log(spark, ids):
    rows = [(f"e{i}", None, 0, i, "t", 1.0, "2026-10-05T00:00:00.000Z") for i in ids]
    return spark.createDataFrame(rows, EVENTS).withColumn("timestamp", F.lit("2026-10-05 00:00:00").cast("timestamp"))


def test_a_grown_log_is_counted_and_a_reset_frees_commit_ids(spark, work):
    store = CommitStore(spark, work)
    count = lambda: store.rollups().agg(F.sum("count")).first()[0]
    store_jobs.apply_log(store, log(spark, range(3)))
    store_jobs.apply_log(store, log(spark, range(5)))
    assert count() == 5
    for _ in range(2):
        store.reset()
        store_jobs.apply_log(store, log(spark, range(4)), "again")
        assert count() == 4


def test_two_tables_of_one_batch_can_be_written_apart(spark, work):
    sink, schema = BatchSink(spark, work), T.StructType([T.StructField("x", T.LongType())])
    assert sink.write(0, {"a": spark.range(2).toDF("x")}) and sink.write(0, {"b": spark.range(3).toDF("x")})
    assert not sink.write(0, {"a": spark.range(9).toDF("x")})
    assert (sink.read("a", schema).count(), sink.read("b", schema).count()) == (2, 3)


@pytest.mark.parametrize("body, ok", [
    ('{"type":"t"}', True), (' [{"type":"t"}] \n', True), ('{"type":"t"} xyz', False), ('{"type":"t"}{"type":"u"}', False),
    ('{"type":"t"}]', False), ("", False), ("null", True), ('{"type":"t"},1', False)])
def test_only_whole_json_texts_parse(spark, body, ok):
    row = spark.createDataFrame([(body,)], "body string").select(ingest._parsed(F.col("body")).isNotNull()).first()
    assert row[0] is ok
