"""The consumer's batches: which log messages each attempt covered, and what it applied.

An attempt covers an inclusive offset range of one partition. Ranges are matched to
messages by a bucketed range join: both sides get the fixed-width offset block(s) they
touch, join on (partition, block) and keep the offsets inside the range. Each message
meets only the few attempts whose ranges reach its block, never every attempt of its
partition, and a range is first clipped to the partition's real offsets so a range past
the end cannot explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.operators.dedupe import drop_known
from eventtally.operators.lag import end_offsets

BLOCK = 4096


def _blocks(attempts: DataFrame, log: DataFrame, width: int) -> DataFrame:
    ends = end_offsets(log)
    clipped = (attempts.join(ends, "partition")
               .withColumn("lo", F.greatest("first_offset", F.lit(0)))
               .withColumn("hi", F.least("last_offset", F.col("end_offset") - 1))
               .where(F.col("lo") <= F.col("hi")))
    block = F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor(F.col("hi") / width)))
    return clipped.select("*", block.alias("block")).drop("lo", "hi", "end_offset")


def covered_messages(messages: DataFrame, attempts: DataFrame, log: DataFrame, how: str = "inner",
                     width: int = BLOCK) -> DataFrame:
    """Pairs of (message, attempt covering it); with ``how='left'`` uncovered messages stay."""
    blocks = _blocks(attempts, log, width)
    m = messages.withColumn("block", F.floor(F.col("offset") / width))
    cond = [m["partition"] == blocks["partition"], m["block"] == blocks["block"],
            m["offset"] >= blocks["first_offset"], m["offset"] <= blocks["last_offset"]]
    joined = m.join(blocks, cond, how)
    keep = [m[c] for c in m.columns] + [blocks[c] for c in blocks.columns if c not in ("partition", "block")]
    return joined.select(*keep)


def dedupe_batch(decoded: DataFrame, attempts: DataFrame, log: DataFrame) -> DataFrame:
    """Per (attempt, event id) in the attempt's batch: offset of the first copy and copies."""
    pairs = covered_messages(decoded.select("partition", "offset", "event_id"),
                             attempts.select("attempt_id", "partition", "first_offset", "last_offset"), log)
    return pairs.groupBy("attempt_id", "event_id").agg(F.min("offset").alias("offset"),
                                                       F.count(F.lit(1)).alias("copies"))


def batch_stats(decoded: DataFrame, attempts: DataFrame, log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inserted and duplicate events of each successful attempt, applied in start order.

    An id is inserted by the earliest successful attempt (by started_at, then attempt_id)
    whose batch holds it, unless the ledger already has it; every other message of every
    batch is a duplicate. So a replayed range inserts 0, and inserted + duplicates is the
    batch size.
    """
    ok = attempts.where(~F.col("failed")).select("attempt_id", "partition", "first_offset", "last_offset", "started_at")
    pairs = covered_messages(decoded.select("partition", "offset", "event_id"), ok, log)
    per_batch = pairs.groupBy("attempt_id", "event_id").agg(F.count(F.lit(1)).alias("copies"),
                                                             F.first("started_at").alias("started_at"))
    sizes = per_batch.groupBy("attempt_id").agg(F.sum("copies").alias("size"))
    winner = (per_batch.groupBy("event_id")
              .agg(F.min(F.struct("started_at", "attempt_id"))["attempt_id"].alias("attempt_id")))
    inserted = drop_known(winner, ledger).groupBy("attempt_id").agg(F.count(F.lit(1)).alias("inserted"))
    out = ok.select("attempt_id").join(sizes, "attempt_id", "left").join(inserted, "attempt_id", "left")
    ins = F.coalesce("inserted", F.lit(0))
    return out.select("attempt_id", ins.cast("bigint").alias("inserted"),
                      (F.coalesce("size", F.lit(0)) - ins).cast("bigint").alias("duplicates"))


def unprocessed_messages(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per partition: messages, those covered by a successful attempt, pending, the oldest
    pending append time and covered messages lying in more than one successful attempt."""
    ok = attempts.where(~F.col("failed")).select("attempt_id", "partition", "first_offset", "last_offset")
    pairs = covered_messages(log.select("partition", "offset", "timestamp"), ok, log, how="left")
    per_message = (pairs.groupBy("partition", "block", "offset")
                   .agg(F.first("timestamp").alias("timestamp"), F.count("attempt_id").alias("n")))
    return per_message.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("n") > 0).alias("covered"),
        F.count_if(F.col("n") == 0).alias("pending"),
        F.min(F.when(F.col("n") == 0, F.col("timestamp"))).alias("oldest_pending"),
        F.count_if(F.col("n") > 1).alias("replayed"),
    )


def minute_completeness(new_events: DataFrame, rollups: DataFrame, attempts: DataFrame, log: DataFrame) -> DataFrame:
    """Per minute: events ``counted``, events still ``waiting`` in the log, and whether it is ``complete``.

    ``new_events`` (``partition``, ``offset``, ``bucket``) are those that the earlier ``rollups`` don't hold. One
    counts as soon as a successful attempt covered its offset, and once however many did.
    """
    ok = attempts.where(~F.col("failed")).select("attempt_id", "partition", "first_offset", "last_offset")
    pairs = covered_messages(new_events.select("partition", "offset", "bucket"), ok, log, how="left")
    applied = pairs.groupBy("partition", "offset", "bucket").agg((F.count("attempt_id") > 0).alias("applied"))
    fresh = applied.groupBy("bucket").agg(F.count_if("applied").alias("counted"), F.count_if(~F.col("applied")).alias("waiting"))
    earlier = rollups.groupBy("bucket").agg(F.sum("count").alias("counted")).withColumn("waiting", F.lit(0).cast("long"))
    return (earlier.unionByName(fresh).groupBy("bucket").agg(F.sum("counted").alias("counted"), F.sum("waiting").alias("waiting"))
            .withColumn("complete", F.col("waiting") == 0))


def retry_report(attempts: DataFrame) -> DataFrame:
    """Per offset range handed out: attempts, failures, successes, time and the last error."""
    last_failed = F.max_by(F.col("error"), F.when(F.col("failed"), F.struct("started_at", "attempt_id")))
    return (attempts.groupBy("group_id", "partition", "first_offset", "last_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("successes"),
        F.sum("seconds").alias("seconds"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        last_failed.alias("last_error"),
    ).withColumn("replayed", F.col("successes") > 1))
