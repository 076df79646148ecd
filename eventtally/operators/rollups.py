"""Minute rollups: the fold of counted events and the additive merge into stored rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.functions.time import minute_bucket_or_fail

KEY = ("bucket", "type")


def value_or_fail(value: str = "value", event_id: str = "event_id") -> Column:
    """A counted event's value; fails the job when it isn't a number, which would spoil its minute's total."""
    message = F.concat(F.lit("value of counted event isn't a number: "), F.coalesce(event_id, F.lit("<null>")))
    return F.when(F.col(value).isNull(), F.raise_error(message).cast("double")).otherwise(F.col(value))


def minute_rollups(claimed: DataFrame) -> DataFrame:
    """Count and value sum per (UTC minute of occurredAt, exact type) of counted events.

    A counted event whose time or value cannot be read fails the job. The aggregate is partial
    before the shuffle, so a hot minute or type costs one row per task.
    """
    bucketed = claimed.select(minute_bucket_or_fail("occurred_text", "event_id").alias("bucket"), "type", value_or_fail().alias("value"))
    return bucketed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("total"))


def merge_rollups(*parts: DataFrame) -> DataFrame:
    """Additive upsert: one row per (bucket, type) in any part, count and total summed.

    Merging is associative and commutative, so any split of the new rows merges the same.
    """
    cols = ["bucket", "type", "count", "total"]
    union = parts[0].select(*cols)
    for p in parts[1:]:
        union = union.unionByName(p.select(*cols))
    return union.groupBy(*KEY).agg(F.sum("count").cast("bigint").alias("count"), F.sum("total").alias("total"))
