"""Offsets and consumer lag: end offsets of the log against each group's latest commit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.status import lag_status as status_of
from eventtally.functions.time import MINUTE_US


def end_offsets(log: DataFrame) -> DataFrame:
    """Per log partition, the next offset to be written (largest offset + 1)."""
    return log.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, partition), the latest commit by committed_at, ties by the larger offset."""
    latest = F.max(F.struct("committed_at", "committed"))
    return commits.groupBy("group_id", "partition").agg(latest["committed"].alias("committed"))


def _minute_number(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MINUTE_US)).cast("bigint")


def _lag(end, committed):
    return F.when(committed.isNull() | (committed < 0), end).otherwise(F.greatest(F.lit(0), end - committed))


def partition_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per (group of the commits, partition of the log) with end, commit and lag.

    The output is by definition every group against every partition, so the two distinct
    sets (consumer groups and log partitions, both aggregates) are multiplied; a group's
    missing commit on a partition leaves the whole end offset pending.
    """
    groups = commits.select("group_id").distinct()
    grid = groups.crossJoin(end_offsets(log))
    out = grid.join(latest_commits(commits), ["group_id", "partition"], "left")
    return out.select("group_id", "partition", "end_offset", "committed",
                      _lag(F.col("end_offset"), F.col("committed")).cast("bigint").alias("lag"))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Total lag per consumer group over all log partitions.

    Lag over all partitions is the sum of end offsets minus, for each partition the group
    has a non-negative commit on, the part of it already read (the commit, capped at the
    end). That needs only the group's own commits, not every group against every partition.
    """
    ends = end_offsets(log)
    total_end = ends.agg(F.coalesce(F.sum("end_offset"), F.lit(0))).scalar()
    read = (latest_commits(commits).where(F.col("committed") >= 0)
            .join(ends, "partition")
            .groupBy("group_id").agg(F.sum(F.least("committed", "end_offset")).alias("read")))
    groups = commits.select("group_id").distinct()
    return (groups.join(read, "group_id", "left")
            .select("group_id", (total_end - F.coalesce("read", F.lit(0))).cast("bigint").alias("lag")))


def group_lag(log: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """One row: the total lag of one consumer group (all of the log when it never committed)."""
    mine = latest_commits(commits.where(F.col("group_id") == group_id))
    per = end_offsets(log).join(mine.drop("group_id"), "partition", "left")
    return per.agg(F.coalesce(F.sum(_lag(F.col("end_offset"), F.col("committed"))), F.lit(0)).cast("bigint").alias("lag"))


def lag_status(lags: DataFrame) -> DataFrame:
    return lags.select("group_id", "lag", status_of("lag").alias("status"))


def lag_over_time(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Lag of each distinct commit against the log as it stood at the commit's time.

    The end offset at time t is 1 + the largest offset appended at or before t. It is an
    as-of lookup, split in two so no partition's messages gather in one task: the largest
    offset of all earlier minutes comes from a running max over per-minute aggregates
    (one row per partition and minute), and the commit's own minute is joined directly.
    """
    marks = commits.distinct().withColumn("m", _minute_number(F.col("committed_at")))
    per_minute = (log.groupBy("partition", _minute_number(F.col("timestamp")).alias("m"))
                  .agg(F.max("offset").alias("max_off")))
    blanks = [F.lit(None).cast(t).alias(c) for c, t in
              (("group_id", "string"), ("committed_at", "timestamp"), ("committed", "bigint"))]
    stacked = (per_minute.select("partition", "m", "max_off", F.lit(False).alias("is_commit"), *blanks)
               .unionByName(marks.select("partition", "m", F.lit(None).cast("bigint").alias("max_off"),
                                         F.lit(True).alias("is_commit"), "group_id", "committed_at", "committed")))
    w = Window.partitionBy("partition").orderBy("m").rangeBetween(Window.unboundedPreceding, -1)
    before = (stacked.withColumn("prior_max", F.max("max_off").over(w))
              .where("is_commit")
              .select("group_id", "partition", "committed_at", "committed", "prior_max"))
    key = ["group_id", "partition", "committed_at", "committed"]
    same = (marks.join(log.select("partition", "offset", "timestamp",
                                  _minute_number(F.col("timestamp")).alias("m")), ["partition", "m"])
            .where(F.col("timestamp") <= F.col("committed_at"))
            .groupBy(*key).agg(F.max("offset").alias("same_max")))
    out = before.join(same, key, "left")
    top = F.greatest("prior_max", "same_max")
    end = F.when(top.isNull(), F.lit(0)).otherwise(top + 1).cast("bigint")
    return out.select(*key, end.alias("end_offset")).select(
        *key, "end_offset", _lag(F.col("end_offset"), F.col("committed")).cast("bigint").alias("lag"))
