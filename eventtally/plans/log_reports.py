"""Jobs over the event log itself: decoding, minute keys, redeliveries, conflicting copies,
lateness, deduplication drift, the exactness audit and one-pass sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventtally.functions.time import bucket_text, minute_of, parse_time
from eventtally.operators import approx, reports
from eventtally.plans.store_jobs import aggregate_log
from eventtally.plans.views import COUNTED_CTES, DECODED_CTES, STORE_CTES, counted, decoded, store, tables
from eventtally.session import new_work_dir


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with a value as a typed event; repeats are kept."""
    return decoded(tables(spark, data_dir))


DECODE_MESSAGES_SQL = "WITH " + DECODED_CTES + """
SELECT partition, "offset", event_id, tenant_id, type, value, occurred_text, occurred_at, ts AS "timestamp"
FROM decoded"""


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISO text of each message's UTC event minute, null when its time cannot be read."""
    d = decoded(tables(spark, data_dir))
    return d.select("partition", "offset", "occurred_text",
                    bucket_text(minute_of(parse_time("occurred_text"))).alias("bucket_text"))


MINUTE_BUCKET_SQL = "WITH " + DECODED_CTES + """
SELECT partition, "offset", occurred_text,
       strftime(make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000), '%Y-%m-%dT%H:%M:00.000Z') AS bucket_text
FROM decoded"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return reports.redelivery_report(t.log, decoded(t), t.ledger)


REDELIVERY_REPORT_SQL = "WITH " + DECODED_CTES + """,
m AS (SELECT partition, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones
      FROM log_messages GROUP BY partition),
d AS (
  SELECT partition, count(*) AS n, count(DISTINCT event_id) AS distinct_ids,
         count(*) FILTER (WHERE event_id IN (SELECT event_id FROM processed_events)) AS known,
         count(DISTINCT event_id) FILTER (WHERE event_id NOT IN (SELECT event_id FROM processed_events)) AS new_ids
  FROM decoded GROUP BY partition
)
SELECT m.partition, m.messages, m.tombstones, coalesce(d.distinct_ids, 0) AS distinct_ids,
       coalesce(d.n, 0) - coalesce(d.distinct_ids, 0) AS repeats, coalesce(d.known, 0) AS known,
       coalesce(d.new_ids, 0) AS new_ids
FROM m LEFT JOIN d USING (partition)"""


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conflicting_copies(decoded(tables(spark, data_dir)))


CONFLICTING_COPIES_SQL = "WITH " + DECODED_CTES + """,
f AS (SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, partition, "offset") = 1),
c AS (
  SELECT d.event_id,
         d.tenant_id IS DISTINCT FROM f.tenant_id AS dt, d.type IS DISTINCT FROM f.type AS dy,
         d.value IS DISTINCT FROM f.value AS dv, d.occurred_text IS DISTINCT FROM f.occurred_text AS dof
  FROM decoded d JOIN f USING (event_id)
)
SELECT event_id, count(*) AS copies, count(*) FILTER (WHERE dt OR dy OR dv OR dof) AS conflicts,
       list_sort(list_filter([CASE WHEN bool_or(dof) THEN 'occurredAt' END, CASE WHEN bool_or(dt) THEN 'tenantId' END,
                             CASE WHEN bool_or(dy) THEN 'type' END, CASE WHEN bool_or(dv) THEN 'value' END],
                            lambda x: x IS NOT NULL)) AS fields
FROM c GROUP BY event_id HAVING count(*) FILTER (WHERE dt OR dy OR dv OR dof) > 0"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long counted events took to reach the log, per type and lateness band."""
    return reports.lateness_profile(counted(tables(spark, data_dir)))


LATENESS_PROFILE_SQL = "WITH " + COUNTED_CTES + """,
l AS (SELECT type, (epoch_us(ts) - epoch_us(occurred_at)) / 1e6 AS s FROM counted WHERE occurred_at IS NOT NULL)
SELECT type, CASE WHEN s < 0 THEN 'future' WHEN s < 60 THEN '0-1m' WHEN s < 600 THEN '1-10m'
                  WHEN s < 3600 THEN '10-60m' WHEN s < 86400 THEN '1-24h' ELSE '>=24h' END AS band,
       count(*) AS events, max(s) AS max_seconds
FROM l GROUP BY ALL"""


def dedupe_ablation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and type: how far a count of every copy would overstate the exact store."""
    t = tables(spark, data_dir)
    return reports.dedupe_ablation_drift(store(t), t.rollups, decoded(t))


DEDUPE_ABLATION_DRIFT_SQL = "WITH " + STORE_CTES + """,
naive AS (
  SELECT bucket, type, sum(count) AS c, sum(total) AS t FROM (
    SELECT * FROM old_rollups UNION ALL
    SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000), type, 1, value
    FROM decoded WHERE occurred_at IS NOT NULL) GROUP BY ALL
)
SELECT coalesce(s.bucket, n.bucket) AS bucket, coalesce(s.type, n.type) AS type,
       CAST(coalesce(s.count, 0) AS BIGINT) AS exact_count, CAST(coalesce(n.c, 0) AS BIGINT) AS naive_count,
       CAST(coalesce(n.c, 0) - coalesce(s.count, 0) AS BIGINT) AS drift,
       coalesce(n.t, 0) - coalesce(s.total, 0) AS value_drift
FROM store s FULL OUTER JOIN naive n ON s.bucket = n.bucket AND s.type = n.type"""


def exactness_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reconcile the log with the store under ``root``; drift 0 and passed if each id counted once.

    Without ``root`` the log is first applied to a new store.
    """
    t = tables(spark, data_dir)
    if root is None:
        root = new_work_dir(spark, "audit")
        aggregate_log(spark, data_dir, root)
    return reports.exactness_audit(decoded(t), t.ledger, t.rollups, store(t, root))


EXACTNESS_AUDIT_SQL = "WITH " + STORE_CTES + """,
ids AS (SELECT DISTINCT event_id FROM decoded WHERE event_id IS NOT NULL),
a AS (
  SELECT (SELECT count(*) FROM decoded) AS published, (SELECT count(*) FROM ids) AS unique_ids,
         (SELECT count(*) FROM ids SEMI JOIN processed_events p USING (event_id)) AS known_ids,
         (SELECT CAST(sum(count) AS BIGINT) FROM store) - (SELECT CAST(sum(count) AS BIGINT) FROM old_rollups) AS counted,
         (SELECT coalesce(sum(value), 0) FROM counted) AS expected_value,
         (SELECT sum(total) FROM store) - (SELECT sum(total) FROM old_rollups) AS counted_value
)
SELECT 'log' AS scenario, published, unique_ids, known_ids, counted,
       counted - (unique_ids - known_ids) AS drift, expected_value, counted_value,
       counted - (unique_ids - known_ids) = 0
         AND abs(counted_value - expected_value) <= 1e-6 * greatest(1, abs(expected_value)) AS passed
FROM a"""


def approx_distinct_ids_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_ids_per_minute(decoded(tables(spark, data_dir)))


def approx_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_types(counted(tables(spark, data_dir)))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.value_quantiles(counted(tables(spark, data_dir)))


# Exact answers the sketches are checked against (within their stated error).
EXACT_DISTINCT_IDS_PER_MINUTE_SQL = "WITH " + DECODED_CTES + """
SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, count(*) AS messages,
       count(DISTINCT event_id) AS ids
FROM decoded GROUP BY ALL"""
EXACT_TYPE_COUNTS_SQL = "WITH " + COUNTED_CTES + """
SELECT type, count(*) AS n, (SELECT count(*) FROM counted) AS total FROM counted GROUP BY type"""
COUNTED_VALUES_SQL = "WITH " + COUNTED_CTES + " SELECT type, value FROM counted"
