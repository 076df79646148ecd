"""Per-minute series across types and the dashboard's calculations on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.time import hour_of
from eventtally.operators.reads import top_types


def events_per_minute(store: DataFrame) -> DataFrame:
    """Count summed over types per bucket, ascending; empty minutes are not filled in."""
    return (store.groupBy("bucket").agg(F.sum("count").cast("bigint").alias("count"))
            .orderBy("bucket"))


def current_minute(series: DataFrame) -> DataFrame:
    """Newest bucket present and its count; null and 0 for an empty series."""
    return series.agg(
        F.max("bucket").alias("bucket"),
        F.coalesce(F.max_by("count", "bucket"), F.lit(0)).cast("bigint").alias("count"),
    )


def completed_minutes(series: DataFrame) -> DataFrame:
    """The series without its newest bucket, unless that bucket is the only one.

    The newest bucket and the length are one scalar subquery, so no global window pulls
    the series into one task.
    """
    shape = series.agg(F.struct(F.max("bucket").alias("newest"), F.count(F.lit(1)).alias("n")).alias("s")).scalar()
    return series.where((F.col("bucket") < shape["newest"]) | (shape["n"] == 1)).orderBy("bucket")


def recent_minutes(series: DataFrame, n: int = 12) -> DataFrame:
    """The n newest completed minutes, newest first, ranked from 1."""
    kept = completed_minutes(series).orderBy(F.desc("bucket")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("bucket"))).cast("int")
    return kept.select(rank.alias("rank"), "bucket", "count")


def series_peak(series: DataFrame) -> DataFrame:
    """Number of completed points and their largest count; 0 and 0 when empty."""
    return completed_minutes(series).agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("peak"),
    )


def top_type_bars(store: DataFrame, k: int = 8) -> DataFrame:
    """Each top type's count as a percentage of the largest count among them (at least 1)."""
    top = top_types(store, k)
    largest = F.greatest(F.lit(1), F.max("count").over(Window.partitionBy()))
    return top.select("rank", "type", "count", (F.col("count") / largest * 100).alias("pct"))


def hourly_rollups(store: DataFrame) -> DataFrame:
    """The minute store coarsened to UTC hours."""
    return (store.groupBy(hour_of("bucket").alias("hour"), "type")
            .agg(F.sum("count").cast("bigint").alias("count"), F.sum("total").alias("total")))
