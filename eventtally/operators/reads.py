"""The store's three reads: recent rollup rows, top types and totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MINUTES = 60.0
DEFAULT_TOP = 8


def _finite_or(x, default):
    if x is None:
        return default
    try:
        v = float(x)
    except (TypeError, ValueError):
        return default
    return v if math.isfinite(v) else default


def timeseries(store: DataFrame, as_of: Column, minutes=None) -> DataFrame:
    """Store rows with ``bucket >= as_of - minutes``, oldest first, then by type.

    The floor is not rounded to a minute, so the minute holding it is left out unless the
    floor is its exact start; there is no upper bound. ``minutes`` defaults to 60, also
    when it is not a finite number, and may be a fraction.
    """
    span_us = int(round(_finite_or(minutes, DEFAULT_MINUTES) * 60_000_000))
    floor = F.timestamp_micros(F.unix_micros(as_of) - F.lit(span_us))
    return store.where(F.col("bucket") >= floor).orderBy("bucket", "type")


def type_counts(store: DataFrame) -> DataFrame:
    return store.groupBy("type").agg(F.sum("count").cast("bigint").alias("count"), F.sum("total").alias("total"))


def top_types(store: DataFrame, k=None) -> DataFrame:
    """The k types with the largest all-time count, ties by type, with a 1-based rank.

    k defaults to 8, also when not finite; a negative k is an error. The sort is a
    distributed top-k, and the rank is numbered over the k rows it keeps.
    """
    kk = _finite_or(k, DEFAULT_TOP)
    if kk < 0:
        raise ValueError(f"top_types: k must not be negative, got {k}")
    kk = int(kk)
    order = [F.desc("count"), F.asc("type")]
    top = type_counts(store).orderBy(*order).limit(kk)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "type", "count", "total")


def totals(store: DataFrame) -> DataFrame:
    """Events, value and number of (bucket, type) rows; zeros for an empty store."""
    return store.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("value"),
        F.count(F.lit(1)).alias("buckets"),
    )
