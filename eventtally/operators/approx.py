"""One-pass sketches: distinct ids per minute, heavy-hitter types and value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.time import minute_of


def distinct_ids_per_minute(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Messages per minute of append time, exactly, and distinct ids by HyperLogLog++."""
    return decoded.groupBy(minute_of("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("event_id", rsd).alias("est_ids"))


def heavy_types(counted: DataFrame, support: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Types holding at least ``support`` of the events, with estimated counts.

    ``approx_top_k`` keeps a frequent-items sketch of ``tracked`` slots, whose count error
    is far below a tenth of ``support``; a type is reported when its estimate reaches
    three quarters of ``support``, halfway between the promised in and out thresholds.
    """
    k = max(1, int(round(1.0 / (support / 2))))
    sketch = F.expr(f"approx_top_k(type, {k}, {tracked})")
    one = counted.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    rows = one.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("type"), F.col("t.count").cast("bigint").alias("est_count"))
    return rows.where(F.col("est_count") >= F.col("n") * F.lit(0.75 * support)).select("type", "est_count")


def value_quantiles(counted: DataFrame, qs=(0.5, 0.9, 0.99), min_events: int = 100,
                    accuracy: int = 10000) -> DataFrame:
    """Per type with at least ``min_events`` events: the exact count and approximate quantiles."""
    per = counted.groupBy("type").agg(F.count(F.lit(1)).alias("events"),
                                      F.percentile_approx("value", list(qs), accuracy).alias("v"))
    cells = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("v")[i].alias("value")) for i, q in enumerate(qs)])
    return (per.where(F.col("events") >= min_events)
            .select("type", "events", F.explode(cells).alias("c"))
            .select("type", F.col("c.q").alias("q"), "events", F.col("c.value").alias("value")))
