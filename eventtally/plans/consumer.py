"""Jobs over the consumer's logs: offsets and lag, the batches it handled and retried,
and the duration histograms of the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventtally.functions.time import minute_bucket_or_fail
from eventtally.operators import batches, lag, metrics
from eventtally.plans.views import DECODED_CTES, STORE_CTES, counted, decoded, tables
from eventtally.sources.tables import distinct_requests


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lag.partition_lag(t.log, t.commits)


LATEST_COMMITS_CTES = """
ends AS (SELECT partition, max("offset") + 1 AS end_offset FROM log_messages GROUP BY partition),
latest AS (
  SELECT group_id, partition, arg_max(committed, (committed_at, committed)) AS committed
  FROM consumer_commits GROUP BY group_id, partition
),
grid AS (
  SELECT g.group_id, e.partition, e.end_offset, l.committed,
         CAST(CASE WHEN l.committed IS NULL OR l.committed < 0 THEN e.end_offset
                   ELSE greatest(0, e.end_offset - l.committed) END AS BIGINT) AS lag
  FROM (SELECT DISTINCT group_id FROM consumer_commits) g CROSS JOIN ends e
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.partition = e.partition
)"""

PARTITION_LAG_SQL = "WITH " + LATEST_COMMITS_CTES + " SELECT group_id, partition, end_offset, committed, lag FROM grid"


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lag.consumer_lag(t.log, t.commits)


CONSUMER_LAG_SQL = "WITH " + LATEST_COMMITS_CTES + """
SELECT group_id, CAST(sum(lag) AS BIGINT) AS lag FROM grid GROUP BY group_id"""


def lag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lag.lag_status(lag.consumer_lag(t.log, t.commits))


LAG_STATUS_SQL = "WITH " + LATEST_COMMITS_CTES + """
SELECT group_id, lag, CASE WHEN lag = 0 THEN 'caught up' WHEN lag < 5000 THEN 'catching up'
                           ELSE 'falling behind' END AS status
FROM (SELECT group_id, CAST(sum(lag) AS BIGINT) AS lag FROM grid GROUP BY group_id)"""


def lag_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lag.lag_over_time(t.log, t.commits)


LAG_OVER_TIME_SQL = """
WITH c AS (SELECT DISTINCT group_id, partition, committed_at, committed FROM consumer_commits),
e AS (
  SELECT c.*, coalesce((SELECT max(m."offset") + 1 FROM log_messages m
                        WHERE m.partition = c.partition AND m."timestamp" <= c.committed_at), 0) AS end_offset
  FROM c
)
SELECT group_id, partition, timezone('UTC', committed_at) AS committed_at, committed, CAST(end_offset AS BIGINT) AS end_offset,
       CAST(CASE WHEN committed < 0 THEN end_offset ELSE greatest(0, end_offset - committed) END AS BIGINT) AS lag
FROM e"""


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt and id in its batch: the first copy's offset and the number of copies."""
    t = tables(spark, data_dir)
    return batches.dedupe_batch(decoded(t), t.attempts, t.log)


BATCHES_CTES = DECODED_CTES + """,
pairs AS (
  SELECT a.attempt_id, a.started_at, a.failed, d.event_id, d."offset"
  FROM batch_attempts a JOIN decoded d
    ON d.partition = a.partition AND d."offset" BETWEEN a.first_offset AND a.last_offset
)"""

DEDUPE_BATCH_SQL = "WITH " + BATCHES_CTES + """
SELECT attempt_id, event_id, min("offset") AS "offset", count(*) AS copies FROM pairs GROUP BY ALL"""


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return batches.batch_stats(decoded(t), t.attempts, t.log, t.ledger)


BATCH_STATS_CTES = BATCHES_CTES + """,
ok_pairs AS (SELECT * FROM pairs WHERE NOT failed),
winners AS (
  SELECT event_id, arg_min(attempt_id, (started_at, attempt_id)) AS attempt_id
  FROM ok_pairs GROUP BY event_id
),
ins AS (
  SELECT attempt_id, count(*) AS inserted FROM winners w ANTI JOIN processed_events p USING (event_id) GROUP BY attempt_id
),
sizes AS (SELECT attempt_id, count(*) AS size FROM ok_pairs GROUP BY attempt_id),
stats AS (
  SELECT a.attempt_id, CAST(coalesce(i.inserted, 0) AS BIGINT) AS inserted,
         CAST(coalesce(s.size, 0) - coalesce(i.inserted, 0) AS BIGINT) AS duplicates
  FROM batch_attempts a LEFT JOIN sizes s USING (attempt_id) LEFT JOIN ins i USING (attempt_id)
  WHERE NOT a.failed
)"""

BATCH_STATS_SQL = "WITH " + BATCH_STATS_CTES + " SELECT attempt_id, inserted, duplicates FROM stats"


def unprocessed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return batches.unprocessed_messages(t.log, t.attempts)


UNPROCESSED_MESSAGES_SQL = """
WITH cov AS (
  SELECT m.partition, m."offset", m."timestamp",
         (SELECT count(*) FROM batch_attempts a WHERE NOT a.failed AND a.partition = m.partition
            AND m."offset" BETWEEN a.first_offset AND a.last_offset) AS n
  FROM log_messages m
)
SELECT partition, count(*) AS messages, count(*) FILTER (WHERE n > 0) AS covered,
       count(*) FILTER (WHERE n = 0) AS pending,
       timezone('UTC', min("timestamp") FILTER (WHERE n = 0)) AS oldest_pending,
       count(*) FILTER (WHERE n > 1) AS replayed
FROM cov GROUP BY partition"""


def minute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every minute is counted and how much still waits, so that none is taken as final too early."""
    t = tables(spark, data_dir)
    fresh = counted(t).withColumn("bucket", minute_bucket_or_fail("occurred_text", "event_id"))
    return batches.minute_completeness(fresh, t.rollups, t.attempts, t.log)


MINUTE_COMPLETENESS_SQL = "WITH " + STORE_CTES + """,
fresh AS (
  SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket,
         EXISTS (SELECT 1 FROM batch_attempts a WHERE NOT a.failed AND a.partition = c.partition
                   AND c."offset" BETWEEN a.first_offset AND a.last_offset) AS applied
  FROM counted c
),
parts AS (
  SELECT bucket, count AS counted, 0 AS waiting FROM old_rollups
  UNION ALL SELECT bucket, CAST(applied AS INTEGER), CAST(NOT applied AS INTEGER) FROM fresh
)
SELECT bucket, CAST(sum(counted) AS BIGINT) AS counted, CAST(sum(waiting) AS BIGINT) AS waiting, sum(waiting) = 0 AS complete
FROM parts GROUP BY bucket"""


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.retry_report(tables(spark, data_dir).attempts)


RETRY_REPORT_SQL = """
SELECT group_id, partition, first_offset, last_offset, count(*) AS attempts,
       count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE NOT failed) AS successes,
       sum(seconds) AS seconds, timezone('UTC', min(started_at)) AS first_started,
       timezone('UTC', max(started_at)) AS last_started,
       arg_max(error, (started_at, attempt_id)) FILTER (WHERE failed) AS last_error,
       count(*) FILTER (WHERE NOT failed) > 1 AS replayed
FROM batch_attempts GROUP BY ALL"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative request and batch duration histograms at the service's fixed bounds."""
    t = tables(spark, data_dir)
    return metrics.duration_histograms(distinct_requests(t.requests), t.attempts)


def _histogram_sql(name: str, source: str, bounds) -> str:
    les = ", ".join(f"({b!r}::DOUBLE)" for b in bounds) + ", ('Infinity'::DOUBLE)"
    return f"""
SELECT '{name}' AS histogram, le, (SELECT count(*) FROM ({source}) v WHERE seconds <= le) AS cumulative,
       (SELECT coalesce(sum(seconds), 0.0) FROM ({source}) v) AS seconds_sum,
       (SELECT count(*) FROM ({source}) v) AS observations
FROM (VALUES {les}) b(le)"""


DISTINCT_REQUEST_SECONDS = "SELECT any_value(seconds) AS seconds FROM requests GROUP BY request_id HAVING any_value(seconds) IS NOT NULL"
ATTEMPT_SECONDS = "SELECT seconds FROM batch_attempts WHERE seconds IS NOT NULL"
DURATION_HISTOGRAM_SQL = (_histogram_sql("ingest", DISTINCT_REQUEST_SECONDS, metrics.INGEST_BOUNDS) + " UNION ALL "
                          + _histogram_sql("batch", ATTEMPT_SECONDS, metrics.BATCH_BOUNDS))
