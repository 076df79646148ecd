"""Service figures: counters, duration histograms, arrival throughput and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.time import minute_of

# Upper bounds in seconds of the request-duration histogram.
INGEST_BOUNDS = (0.0005, 0.001, 0.0025, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 1.0)
# Upper bounds in seconds of the batch-apply-duration histogram.
BATCH_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 1.0, 2.5)
INF = float("inf")


def histogram(values: DataFrame, name: str, bounds) -> DataFrame:
    """Cumulative counts of ``seconds <= le`` per bound plus +Infinity, in one pass.

    Rows: histogram, le, cumulative, seconds_sum, observations.
    """
    s = F.col("seconds")
    aggs = [F.count_if(s <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(bounds)]
    one = values.where(s.isNotNull()).agg(*aggs, F.count(F.lit(1)).alias("n"),
                                          F.coalesce(F.sum(s), F.lit(0.0)).alias("total"))
    cells = [F.struct(F.lit(float(b)).alias("le"), F.col(f"c{i}").alias("cumulative")) for i, b in enumerate(bounds)]
    cells.append(F.struct(F.lit(INF).alias("le"), F.col("n").alias("cumulative")))
    return one.select(F.lit(name).alias("histogram"), F.explode(F.array(*cells)).alias("c"), "total", "n").select(
        "histogram", "c.le", F.col("c.cumulative").cast("bigint").alias("cumulative"),
        F.col("total").alias("seconds_sum"), F.col("n").cast("bigint").alias("observations"))


def duration_histograms(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    return (histogram(requests.select("seconds"), "ingest", INGEST_BOUNDS)
            .unionByName(histogram(attempts.select("seconds"), "batch", BATCH_BOUNDS)))


def histogram_samples(h: DataFrame, metric: str) -> DataFrame:
    """Exposition samples of one histogram: NAME_bucket per bound, NAME_sum and NAME_count."""
    buckets = h.select(F.lit(f"{metric}_bucket").alias("metric"), "le", F.col("cumulative").cast("double").alias("value"))
    one = h.agg(F.max("seconds_sum").alias("seconds_sum"), F.max("observations").alias("observations"))
    tail = one.select(F.explode(F.array(
        F.struct(F.lit(f"{metric}_sum").alias("metric"), F.col("seconds_sum").alias("value")),
        F.struct(F.lit(f"{metric}_count").alias("metric"), F.col("observations").cast("double").alias("value")),
    )).alias("s")).select("s.metric", F.lit(None).cast("double").alias("le"), "s.value")
    return buckets.unionByName(tail)


def throughput_per_minute(decisions: DataFrame) -> DataFrame:
    """Per UTC minute of arrival: requests, accepted, refused, events and events per second."""
    return (decisions.groupBy(minute_of("received_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("ok").alias("accepted_requests"),
        F.count_if(~F.col("ok")).alias("refused_requests"),
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted_events"),
    ).withColumn("events_per_second", F.col("accepted_events") / F.lit(60.0)))


def latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 97.5th and 99th percentiles of request seconds.

    ``percentile_approx`` with this accuracy has a rank error of about 1/accuracy, far
    inside one percent; it is a mergeable sketch, so it never gathers the values.
    """
    s = requests.where(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.975, 0.99], accuracy)
    return s.agg(F.count(F.lit(1)).alias("requests"), q.alias("q")).select(
        "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p975"), F.col("q")[2].alias("p99"))
