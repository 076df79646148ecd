"""Deduplication and minute windows in Spark's state store (the state route).

``first_copies_stream`` keeps, per event id, the minimum (timestamp, partition, offset)
copy in a streaming aggregation with no watermark: the minimum is order-insensitive, so
copies arriving in the same micro-batch or days apart give the same answer, and ids are
never forgotten. Known ids of an earlier run are removed first with a stream-static
anti-join. In update mode each micro-batch emits the current first copy of every id it
touched; since copies of an id share a log partition and a partition is read in offset
order, that first copy never changes once emitted.

``window_counts_stream`` reads those emissions as a second stream, keeps one per id (they
are identical) and folds them into per-(minute, type) counts and sums, again in update
mode, so every changed window is emitted with its new absolute values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventtally.functions.time import minute_bucket_or_fail
from eventtally.operators.messages import decode_messages
from eventtally.plans.views import COUNTED_CTES
from eventtally.streaming.sinks import BatchSink
from eventtally.streaming.sources import prefer_rocksdb_state

#: Files that a micro-batch of the window counts reads. An emission is one small file for each state partition,
#: and every micro-batch costs a pass over all of them, so it should take in several emissions.
FILES_PER_TRIGGER = 4096

FIRST_COPY = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("occurred_text", T.StringType()),
])
WINDOW = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("total", T.DoubleType()),
])


def first_copies_stream(log_stream: DataFrame, known: DataFrame | None = None) -> DataFrame:
    ev = decode_messages(log_stream).select(*[f.name for f in FIRST_COPY.fields])
    if known is not None:
        ev = ev.join(known.select("event_id"), "event_id", "left_anti")
    first = F.min(F.struct("timestamp", "partition", "offset", "type", "value", "occurred_text"))
    return ev.groupBy("event_id").agg(first.alias("f")).select("event_id", "f.*")


def start_dedupe(spark: SparkSession, log_stream: DataFrame, checkpoint: str, sink: BatchSink,
                 known: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Emit each id's first copy into ``sink`` table ``first_copies`` (replace by id)."""
    prefer_rocksdb_state(spark)
    def each(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, {"first_copies": batch})

    q = (first_copies_stream(log_stream, known).writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    return (q.trigger(availableNow=True) if available_now else q).start()


def window_counts_stream(first_copy_stream: DataFrame) -> DataFrame:
    once = first_copy_stream.dropDuplicates(["event_id"])
    bucketed = once.select(minute_bucket_or_fail("occurred_text", "event_id").alias("bucket"), "type", "value")
    return bucketed.groupBy("bucket", "type").agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("total"))


def start_window_counts(spark: SparkSession, first_copies_path: str, checkpoint: str, sink: BatchSink,
                        available_now: bool = True) -> StreamingQuery:
    """Fold the emitted first copies into minute windows; changed windows go to ``windows``."""
    prefer_rocksdb_state(spark)
    source = (spark.readStream.schema(FIRST_COPY).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(first_copies_path))

    def each(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, {"windows": batch})

    q = (window_counts_stream(source).writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    return (q.trigger(availableNow=True) if available_now else q).start()


def read_first_copies(sink: BatchSink) -> DataFrame:
    """The emitted first copies replaced by id: one row per id."""
    return sink.latest("first_copies", FIRST_COPY, ["event_id"])


def read_windows(sink: BatchSink) -> DataFrame:
    """The windows replaced by key: their latest absolute count and total."""
    return sink.latest("windows", WINDOW, ["bucket", "type"])


# DuckDB reference SQL for the final state: one first copy per id not known before, and
# the windows of a fresh stream (every id's first copy counted, no earlier store).
FIRST_COPIES_SQL = "WITH " + COUNTED_CTES + """
SELECT event_id, partition, "offset", type, value, occurred_text FROM counted"""

FRESH_WINDOWS_SQL = "WITH " + COUNTED_CTES.replace(
    "SELECT f.* FROM firsts f ANTI JOIN processed_events p ON f.event_id = p.event_id", "SELECT * FROM firsts") + """
SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket, type,
       count(*) AS count, sum(value) AS total
FROM counted GROUP BY ALL"""
