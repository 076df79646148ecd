"""Lazy views every job starts from: the decoded log, the counted events and the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators.dedupe import claim_new_events
from eventtally.operators.messages import decode_messages
from eventtally.operators.rollups import merge_rollups, minute_rollups
from eventtally.plans.store import CommitStore
from eventtally.session import new_work_dir, utc
from eventtally.sources.tables import Tables

AGGREGATOR_GROUP = "rollup-aggregator"


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(utc(spark), data_dir)


def decoded(t: Tables) -> DataFrame:
    return decode_messages(t.log)


def counted(t: Tables) -> DataFrame:
    """First copy of every id of the log that the earlier run's ledger does not hold."""
    return claim_new_events(decoded(t), t.ledger)


def new_rollups(t: Tables) -> DataFrame:
    return minute_rollups(counted(t))


def open_store(spark: SparkSession, t: Tables, root: str | None = None, name: str = "store") -> CommitStore:
    """A store under ``root`` (default: a fresh folder under the shared folder), resumed
    from the data folder's ledger and rollups."""
    return CommitStore(spark, root or new_work_dir(spark, name), base_ledger=t.ledger, base_rollups=t.rollups)


def store(t: Tables, root: str | None = None) -> DataFrame:
    """The rows of the store written under ``root``.

    Without ``root``, what a store holds after the whole log: the earlier rollups plus the counted events.
    """
    return merge_rollups(t.rollups, new_rollups(t)) if root is None else open_store(t.spark, t, root).rollups()


def latest_append(t: Tables) -> Column:
    """Default reference time of the reads: the largest log timestamp (a scalar subquery)."""
    return t.log.agg(F.max("timestamp")).scalar()


# DuckDB reference SQL shared by the queries below, over the tables as views of their names.
# Timestamps come out as naive UTC TIMESTAMPs, like Spark's with the session zone in UTC.
LOG_TIME_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"
DECODED_CTES = f"""
decoded AS (
  SELECT partition, "offset", timezone('UTC', "timestamp") AS ts,
         json_extract_string(v, '$.eventId') AS event_id,
         json_extract_string(v, '$.tenantId') AS tenant_id,
         json_extract_string(v, '$.type') AS type,
         TRY_CAST(json_extract(v, '$.value') AS DOUBLE) AS value,
         json_extract_string(v, '$.occurredAt') AS occurred_text,
         CASE WHEN regexp_full_match(json_extract_string(v, '$.occurredAt'), '{LOG_TIME_REGEX}')
              THEN make_timestamp(epoch_us(TRY_CAST(json_extract_string(v, '$.occurredAt') AS TIMESTAMPTZ)))
         END AS occurred_at
  FROM (SELECT partition, "offset", "timestamp", decode(value) AS v FROM log_messages WHERE value IS NOT NULL)
)"""
COUNTED_CTES = DECODED_CTES + """,
firsts AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, partition, "offset") = 1
),
counted AS (
  SELECT f.* FROM firsts f ANTI JOIN processed_events p ON f.event_id = p.event_id
)"""
STORE_CTES = COUNTED_CTES + """,
new_rollups AS (
  SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket, type,
         count(*) AS count, sum(value) AS total
  FROM counted GROUP BY ALL
),
old_rollups AS (
  SELECT make_timestamp(epoch_us(CAST(bucket AS TIMESTAMPTZ))) AS bucket, type, count, total FROM rollups
),
store AS (
  SELECT bucket, type, CAST(sum(count) AS BIGINT) AS count, sum(total) AS total
  FROM (SELECT * FROM old_rollups UNION ALL SELECT * FROM new_rollups) GROUP BY bucket, type
)"""
AS_OF_CTE = """as_of AS (SELECT timezone('UTC', max("timestamp")) AS t FROM log_messages)"""
