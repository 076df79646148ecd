"""The log applied to the commit store as a stream (the table route).

Each micro-batch is decoded and applied with ``CommitStore.apply`` under the commit id
``<query id>-<batch id>``. Spark acknowledges the batch (commits its offsets) only after
the callback returns, so a crash before the store's batch-log row means a replay that
applies it for the first time, and a crash after it means a replay that is skipped. The
query id is kept in the checkpoint: a restart keeps it, and a new checkpoint - even at a
reused path - gets a new one, so its batch 0 never collides with an old query's commits. Optional
refreshers run after every commit and rewrite derived tables: totals, the top types, the
snapshot record and late-revised minutes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventtally.operators.messages import decode_messages
from eventtally.operators.reads import top_types, totals
from eventtally.plans.store import CommitStore
from eventtally.plans.views import STORE_CTES
from eventtally.streaming.sinks import BatchSink

LATE_ROWS = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("late_count", T.LongType()),
])

Refresher = Callable[[CommitStore, str, int, DataFrame], None]


QUERY_ID_PROPERTY = "sql.streaming.queryId"


def checkpoint_tag(checkpoint: str) -> str:
    return "s" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def commit_tag(batch: DataFrame, checkpoint: str) -> str:
    """The running query's id, set by Spark on the thread that runs ``foreachBatch``; the
    checkpoint path's hash only when a runtime does not expose it."""
    qid = batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
    return f"q{qid}" if qid else checkpoint_tag(checkpoint)


def apply_micro_batch(store: CommitStore, tag: str, batch: DataFrame, batch_id: int):
    events = decode_messages(batch).select("event_id", "timestamp", "partition", "offset", "type", "value",
                                           "occurred_text")
    return store.apply(f"{tag}-{batch_id}", events)


def start(spark: SparkSession, log_stream: DataFrame, store: CommitStore, checkpoint: str,
          refreshers: tuple[Refresher, ...] = (), available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start applying the log stream to ``store``; restart with the same checkpoint to resume."""
    def each(batch: DataFrame, batch_id: int) -> None:
        result = apply_micro_batch(store, commit_tag(batch, checkpoint), batch, batch_id)
        for refresh in refreshers:
            refresh(store, result.commit_id, batch_id, batch)

    writer = log_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def totals_refresher(sink: BatchSink) -> Refresher:
    """Rewrite the running totals after every micro-batch."""
    def refresh(store: CommitStore, commit_id: str, batch_id: int, _: DataFrame) -> None:
        sink.write(batch_id, {"totals": totals(store.rollups())})
    return refresh


def top_refresher(sink: BatchSink, k: int = 8) -> Refresher:
    """Rewrite the all-time top k types after every micro-batch."""
    def refresh(store: CommitStore, commit_id: str, batch_id: int, _: DataFrame) -> None:
        sink.write(batch_id, {"top": top_types(store.rollups(), k)})
    return refresh


def snapshot_refresher(sink: BatchSink, build: Callable[[DataFrame], DataFrame]) -> Refresher:
    """Rewrite the snapshot record (and its JSON text) after every micro-batch."""
    def refresh(store: CommitStore, commit_id: str, batch_id: int, _: DataFrame) -> None:
        snap = build(store.rollups())
        sink.write(batch_id, {"snapshot": snap, "snapshot_json": snap.select(F.to_json(F.struct(*snap.columns)).alias("json"))})
    return refresh


def late_refresher(sink: BatchSink, late_minutes: float = 10.0) -> Refresher:
    """After every micro-batch, rewrite the store rows revised by late events of that batch.

    The batch's newly counted events (its ledger rows) that arrived more than
    ``late_minutes`` after the end of their minute are counted per (bucket, type) and
    joined to the store's current rows, which hold the revised values.
    """
    def refresh(store: CommitStore, commit_id: str, batch_id: int, batch: DataFrame) -> None:
        tag_rows = store.ledger_rows().where(F.col("commit_id") == commit_id)
        arrived = decode_messages(batch).select("event_id", "timestamp")
        firsts = arrived.groupBy("event_id").agg(F.min("timestamp").alias("timestamp"))
        bound = F.unix_micros("bucket") + F.lit(60_000_000 + int(round(late_minutes * 60_000_000)))
        late = (tag_rows.join(firsts, "event_id")
                .where(F.unix_micros("timestamp") > bound)
                .groupBy("bucket", "type").agg(F.count(F.lit(1)).alias("late_count")))
        revised = store.rollups().join(late, ["bucket", "type"])
        sink.write(batch_id, {"late": revised})
    return refresh


# DuckDB reference SQL for the final state of the streams above, which equals the batch
# results: the store's totals, its top 8 types, and the minutes revised by late events.
STORE_TOTALS_SQL = "WITH " + STORE_CTES + """
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS events, coalesce(sum(total), 0.0) AS value, count(*) AS buckets
FROM store"""

STORE_TOP_TYPES_SQL = "WITH " + STORE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, type) AS INTEGER) AS rank, type, count, total
FROM (SELECT type, CAST(sum(count) AS BIGINT) AS count, sum(total) AS total FROM store GROUP BY type)
ORDER BY count DESC, type LIMIT 8"""

LATE_REVISIONS_SQL = "WITH " + STORE_CTES + """,
late AS (
  SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket, type, count(*) AS late_count
  FROM counted
  WHERE epoch_us(ts) > (epoch_us(occurred_at) // 60000000) * 60000000 + 60000000 + 600000000
  GROUP BY ALL
)
SELECT s.bucket, s.type, s.count, s.total, l.late_count FROM store s JOIN late l USING (bucket, type)"""
