"""Request validation, normalization and id assignment as a restartable stream.

Rows sharing a request_id are copies of one submission, so keeping the first row per id
in the state store (``dropDuplicates`` with no expiry) handles each request once, even
when its row repeats micro-batches later or the query restarts. Everything after it is
stateless; each micro-batch writes its accepted events (with their log messages) and its
rejects through an idempotent batch sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventtally.operators import ingest
from eventtally.operators.messages import encode_messages
from eventtally.plans.outbox import REJECT_ROWS
from eventtally.streaming.sinks import BatchSink
from eventtally.streaming.sources import prefer_rocksdb_state

EVENT_ROWS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("occurred_at", T.TimestampType()),
])


def start(spark: SparkSession, request_stream: DataFrame, checkpoint: str, sink: BatchSink,
          available_now: bool = True) -> StreamingQuery:
    prefer_rocksdb_state(spark)
    once = request_stream.dropDuplicates(["request_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        # Three tables are written; without these copies each would read the state and the bodies again.
        batch = batch.persist()
        events = ingest.ingest_events(batch).select(*[f.name for f in EVENT_ROWS.fields]).persist()
        try:
            sink.write(batch_id, {
                "events": events,
                "messages": encode_messages(events),
                "rejects": ingest.rejected_requests(batch),
            })
        finally:
            events.unpersist()
            batch.unpersist()

    q = once.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (q.trigger(availableNow=True) if available_now else q).start()


def read_events(sink: BatchSink) -> DataFrame:
    return sink.read("events", EVENT_ROWS).drop("batch")


def read_rejects(sink: BatchSink) -> DataFrame:
    return sink.read("rejects", REJECT_ROWS).drop("batch")
