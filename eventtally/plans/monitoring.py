"""The service's monitoring figures as jobs: counters and exposition samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators import batches, ingest, metrics
from eventtally.operators.lag import group_lag
from eventtally.plans.consumer import BATCH_STATS_CTES, DISTINCT_REQUEST_SECONDS, ATTEMPT_SECONDS
from eventtally.plans.ingest_jobs import REQUEST_CTES
from eventtally.plans.store_reads import AGGREGATOR_LAG_CTES
from eventtally.plans.views import AGGREGATOR_GROUP, decoded, tables
from eventtally.sources.tables import distinct_requests


def _counters(t) -> DataFrame:
    accepted = ingest.accept_requests(distinct_requests(t.requests)).agg(
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("ingested"))
    stats = batches.batch_stats(decoded(t), t.attempts, t.log, t.ledger).agg(
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce(F.sum("duplicates"), F.lit(0)).cast("bigint").alias("duplicates"))
    failures = t.attempts.agg(F.count_if("failed").alias("failures"))
    both = stats.select(F.struct("processed", "duplicates")).scalar()
    return accepted.select("ingested", both["processed"].alias("processed"), both["duplicates"].alias("duplicates"),
                           failures.scalar().alias("failures"))


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events ingested, processed and duplicated, and failed batches."""
    return _counters(tables(spark, data_dir))


COUNTER_CTES = REQUEST_CTES + ", " + BATCH_STATS_CTES + """,
counters AS (
  SELECT (SELECT CAST(coalesce(sum(accepted), 0) AS BIGINT) FROM verdict) AS ingested,
         (SELECT CAST(coalesce(sum(inserted), 0) AS BIGINT) FROM stats) AS processed,
         (SELECT CAST(coalesce(sum(duplicates), 0) AS BIGINT) FROM stats) AS duplicates,
         (SELECT count(*) FILTER (WHERE failed) FROM batch_attempts) AS failures
)"""

EVENT_COUNTERS_SQL = "WITH " + COUNTER_CTES + " SELECT * FROM counters"


def metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric samples (metric, le, value): counters, the lag gauge and two histograms."""
    t = tables(spark, data_dir)
    c = _counters(t)
    lag = group_lag(t.log, t.commits, AGGREGATOR_GROUP)
    scalars = c.select(F.explode(F.array(
        F.struct(F.lit("events_ingested_total").alias("metric"), F.col("ingested").cast("double").alias("value")),
        F.struct(F.lit("events_processed_total").alias("metric"), F.col("processed").cast("double").alias("value")),
        F.struct(F.lit("events_duplicate_total").alias("metric"), F.col("duplicates").cast("double").alias("value")),
        F.struct(F.lit("batch_failures_total").alias("metric"), F.col("failures").cast("double").alias("value")),
        F.struct(F.lit("consumer_lag").alias("metric"), lag.scalar().cast("double").alias("value")),
    )).alias("s")).select("s.metric", F.lit(None).cast("double").alias("le"), "s.value")
    ingest_h = metrics.histogram(distinct_requests(t.requests).select("seconds"), "ingest", metrics.INGEST_BOUNDS)
    batch_h = metrics.histogram(t.attempts.select("seconds"), "batch", metrics.BATCH_BOUNDS)
    return (scalars.unionByName(metrics.histogram_samples(ingest_h, "ingest_duration_seconds"))
            .unionByName(metrics.histogram_samples(batch_h, "batch_apply_duration_seconds")))


def _histogram_samples_sql(metric: str, source: str, bounds) -> str:
    les = ", ".join(f"({b!r}::DOUBLE)" for b in bounds) + ", ('Infinity'::DOUBLE)"
    return f"""
SELECT '{metric}_bucket' AS metric, le, CAST((SELECT count(*) FROM ({source}) v WHERE seconds <= le) AS DOUBLE) AS value
FROM (VALUES {les}) b(le)
UNION ALL SELECT '{metric}_sum', NULL, (SELECT coalesce(sum(seconds), 0.0) FROM ({source}) v)
UNION ALL SELECT '{metric}_count', NULL, CAST((SELECT count(*) FROM ({source}) v) AS DOUBLE)"""


METRICS_EXPORT_SQL = ("WITH " + COUNTER_CTES + ", " + AGGREGATOR_LAG_CTES + """
SELECT 'events_ingested_total' AS metric, CAST(NULL AS DOUBLE) AS le, CAST(ingested AS DOUBLE) AS value FROM counters
UNION ALL SELECT 'events_processed_total', NULL, processed FROM counters
UNION ALL SELECT 'events_duplicate_total', NULL, duplicates FROM counters
UNION ALL SELECT 'batch_failures_total', NULL, failures FROM counters
UNION ALL SELECT 'consumer_lag', NULL, lag FROM agg_lag
UNION ALL""" + _histogram_samples_sql("ingest_duration_seconds", DISTINCT_REQUEST_SECONDS, metrics.INGEST_BOUNDS)
    + " UNION ALL " + _histogram_samples_sql("batch_apply_duration_seconds", ATTEMPT_SECONDS, metrics.BATCH_BOUNDS))
