"""Jobs that write the store: resume from an earlier run, apply the log exactly once,
merge and compact rollups, reset, backfill, check consistency and export."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.operators import reads, reports
from eventtally.operators.dead_letters import examined_messages
from eventtally.operators.dedupe import claim_new_events as claim
from eventtally.operators.messages import decode_messages
from eventtally.plans import ingest_jobs
from eventtally.plans.store import CommitStore, new_commit_id
from eventtally.plans.store_reads import export_rows
from eventtally.plans.views import AS_OF_CTE, COUNTED_CTES, LOG_TIME_REGEX, STORE_CTES, decoded, latest_append, new_rollups, open_store, store, tables
from eventtally.session import new_work_dir

#: What the store needs of a decoded log event.
LOG_EVENT = ("event_id", "timestamp", "partition", "offset", "type", "value", "occurred_text")


def apply_log(s: CommitStore, log_events: DataFrame, commit_id: str | None = None):
    """Apply decoded log events as one commit: first copy by (timestamp, partition, offset).

    Without a commit id every call is a commit of its own, so a log that has grown is applied
    again; the ledger keeps its earlier events from counting twice.
    """
    return s.apply(commit_id or new_commit_id("log"), log_events.select(*LOG_EVENT))


def claim_new_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The log's first copies whose ids the ledger lacks; their ids are appended to the ledger.

    Times aren't read, so an event with an unreadable one is claimed too. With the same ``root`` a
    second run finds only what the log gained since.
    """
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "claim")
    new = claim(decoded(t), s.pinned().ledger())
    s.remember(new_commit_id("claim"), new)
    return new.select("event_id", "partition", "offset", "tenant_id", "type", "value", "occurred_text")


CLAIM_NEW_EVENTS_SQL = "WITH " + COUNTED_CTES + """
SELECT event_id, partition, "offset", tenant_id, type, value, occurred_text FROM counted"""


def minute_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_rollups(tables(spark, data_dir))


MINUTE_ROLLUPS_SQL = "WITH " + STORE_CTES + " SELECT bucket, type, count, total FROM new_rollups"


def merge_rollups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the new minute rollups into the stored ones, then replace the stored table by
    the merged rows (a compaction snapshot)."""
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "merge")
    apply_log(s, decoded(t))
    s.compact(new_commit_id("compact"))
    return s.rollups()


STORE_AFTER_LOG_SQL = "WITH " + STORE_CTES + " SELECT bucket, type, count, total FROM store"
MERGE_ROLLUPS_SQL = STORE_AFTER_LOG_SQL


def aggregate_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the whole log to the store left by the earlier run, each id counted once."""
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "aggregate")
    apply_log(s, decoded(t))
    return s.rollups()


AGGREGATE_LOG_SQL = STORE_AFTER_LOG_SQL


def aggregate_with_dead_letters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply every readable message of the log to the store and set the others aside.

    A bad message neither fails the job nor holds up those behind it. Each run writes the dead letters, with
    their original bytes, to a folder of its own under ``dead_letters`` in the store's root, and returns them.
    ``counted`` tells whether the event was counted all the same, through a readable copy or by an
    earlier run; the others are the ones to mend and send again.
    """
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "aggregate")
    run, messages = new_commit_id("log"), examined_messages(t.log)
    apply_log(s, messages.where("reason is null"), run)
    letters = messages.where("reason is not null").select(
        "partition", "offset", "timestamp", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "event_id", "reason")
    path = f"{s.root}/dead_letters/run={run}"
    letters.write.parquet(path)
    letters = spark.read.schema(letters.schema).parquet(path)
    known = letters.select("event_id").distinct().join(s.ledger(), "event_id", "left_semi").withColumn("known", F.lit(True))
    return letters.join(known, "event_id", "left").select(
        "partition", "offset", "event_id", "reason", F.coalesce("known", F.lit(False)).alias("counted"))


AGGREGATE_WITH_DEAD_LETTERS_SQL = f"""
WITH texts AS (SELECT partition, "offset", decode(value) AS v FROM log_messages WHERE value IS NOT NULL),
parsed AS (SELECT partition, "offset", CASE WHEN json_valid(v) THEN CAST(v AS JSON) END AS v FROM texts),
fields AS (
  SELECT partition, "offset", coalesce(json_type(v) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(v, '$.eventId') = 'VARCHAR' THEN json_extract_string(v, '$.eventId') END AS event_id,
         coalesce(json_type(v, '$.type') = 'VARCHAR' AND json_type(v, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS typed,
         coalesce(regexp_full_match(json_extract_string(v, '$.occurredAt'), '{LOG_TIME_REGEX}')
                  AND TRY_CAST(json_extract_string(v, '$.occurredAt') AS TIMESTAMPTZ) IS NOT NULL, false) AS timed
  FROM parsed
),
judged AS (
  SELECT *, CASE WHEN NOT is_object THEN 'json' WHEN event_id IS NULL OR NOT typed THEN 'field'
                 WHEN NOT timed THEN 'time' END AS reason
  FROM fields
),
known AS (SELECT event_id FROM processed_events UNION SELECT event_id FROM judged WHERE reason IS NULL)
SELECT j.partition, j."offset", j.event_id, j.reason, k.event_id IS NOT NULL AS counted
FROM judged j LEFT JOIN known k ON j.event_id = k.event_id WHERE j.reason IS NOT NULL"""


def reset_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Empty store and ledger, then re-aggregate the whole log from nothing."""
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "reset")
    s.reset()
    apply_log(s, decoded(t))
    return s.rollups()


RESET_STORE_SQL = "WITH " + COUNTED_CTES.replace(
    "SELECT f.* FROM firsts f ANTI JOIN processed_events p ON f.event_id = p.event_id",
    "SELECT * FROM firsts") + """
SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket, type,
       count(*) AS count, sum(value) AS total
FROM counted GROUP BY ALL"""


def backfill_events(spark: SparkSession, data_dir: str, root: str | None = None,
                    commit_id: str = "backfill-requests") -> DataFrame:
    """Apply the accepted events of the request log as one backfill commit after the log.

    Running the same ``commit_id`` again changes nothing.
    """
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "backfill")
    apply_log(s, decoded(t))
    ingest_jobs.count_ingested(spark, t.requests, s, commit_id)
    return s.rollups()


BACKFILL_EVENTS_SQL = ("WITH " + STORE_CTES + ", " + ingest_jobs.REQUEST_CTES + """,
ided AS (SELECT *, coalesce(supplied_id, 'generated:' || request_id || ':' || pos) AS event_id FROM accepted_events),
firsts_in AS (SELECT * FROM ided QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, request_id, pos) = 1),
known AS (SELECT event_id FROM processed_events UNION ALL SELECT event_id FROM counted),
fresh AS (SELECT f.* FROM firsts_in f ANTI JOIN known k ON f.event_id = k.event_id),
added AS (
  SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket, type, count(*) AS count,
         sum(value) AS total FROM fresh GROUP BY ALL
)
SELECT bucket, type, CAST(sum(count) AS BIGINT) AS count, sum(total) AS total
FROM (SELECT * FROM store UNION ALL SELECT * FROM added) GROUP BY bucket, type""")


def store_consistency(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ledger ids against rollup events of the store under ``root``, before and after it took in the log.

    Without ``root`` the log is first applied to a new store.
    """
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "consistency")
    if root is None:
        apply_log(s, decoded(t))
    return reports.ledger_consistency("before", t.ledger, t.rollups).unionByName(
        reports.ledger_consistency("after", s.ledger(), s.rollups()))


STORE_CONSISTENCY_SQL = "WITH " + STORE_CTES + """
SELECT 'before' AS stage, (SELECT count(DISTINCT event_id) FROM processed_events) AS ledger_ids,
       CAST(sum(count) AS BIGINT) AS events, count(*) AS rollup_rows, sum(total) AS value,
       (SELECT count(DISTINCT event_id) FROM processed_events) = sum(count) AS consistent
FROM old_rollups
UNION ALL
SELECT 'after', (SELECT count(DISTINCT event_id) FROM (SELECT event_id FROM processed_events UNION ALL
                                                    SELECT event_id FROM counted)),
       CAST(sum(count) AS BIGINT), count(*), sum(total),
       (SELECT count(DISTINCT event_id) FROM (SELECT event_id FROM processed_events UNION ALL
                                            SELECT event_id FROM counted)) = sum(count)
FROM store"""


def export_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as rows of the external rollups table, keyed by minute text and type."""
    return export_rows(store(tables(spark, data_dir)))


EXPORT_ROLLUPS_SQL = "WITH " + STORE_CTES + """
SELECT strftime(bucket, '%Y-%m-%dT%H:%M:00.000Z') AS bucket, type, count, total FROM store"""


def write_rollups_jdbc(spark: SparkSession, rows: DataFrame, url: str, table: str, properties: dict) -> None:
    """Replace the external table's rows by key in one database transaction.

    The rows are bulk-written by Spark to a staging table; then one transaction, issued
    over a single JDBC connection from the driver, creates the target if missing and
    upserts the staged rows into it (standard ``MERGE``), so readers of the target see
    the old rows or the new ones, never a mix. Only a few statements pass through the
    driver, never the rows.
    """
    staging = f"{table}_staging"
    rows.write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        st.execute(f"CREATE TABLE IF NOT EXISTS {table} (bucket VARCHAR(24) NOT NULL, type VARCHAR(256) NOT NULL, "
                   f"count BIGINT NOT NULL, total DOUBLE PRECISION NOT NULL, PRIMARY KEY (bucket, type))")
        st.execute(f"MERGE INTO {table} t USING {staging} s ON t.bucket = s.bucket AND t.type = s.type "
                   f"WHEN MATCHED THEN UPDATE SET count = s.count, total = s.total "
                   f"WHEN NOT MATCHED THEN INSERT (bucket, type, count, total) VALUES (s.bucket, s.type, s.count, s.total)")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def daily_aggregation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the log to one lasting store, one run per UTC day of arrival, and report every run.

    The store keeps how far it has read each log partition, and a run reads on from there, up to the end
    of its day. Running a day again changes nothing and reports the same counts.
    """
    t = tables(spark, data_dir)
    s = open_store(spark, t, root, "daily")
    day = F.to_date("timestamp")
    days = [r["day"] for r in t.log.where("value is not null").select(day.alias("day")).distinct().orderBy("day").collect()]
    runs = []
    for date in days:
        name = f"day-{date}"
        done = s.result(name)
        if done is None:
            log = t.log.where(F.col("timestamp") < F.lit(str(date + timedelta(days=1))).cast("timestamp")).join(F.broadcast(s.offsets()), "partition", "left").where(
                "offset >= coalesce(next_offset, 0)").drop("next_offset")
            reached = log.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
            done = s.apply(name, decode_messages(log).select(*LOG_EVENT), offsets=reached)
        total = reads.totals(s.until(name).rollups()).first()
        runs.append((date, done.inserted + done.duplicates, done.inserted, done.duplicates, *total))
    return spark.createDataFrame(runs, "day date, messages bigint, inserted bigint, duplicates bigint, events bigint, "
                                       "value double, buckets bigint")


DAILY_AGGREGATION_SQL = "WITH " + STORE_CTES + """,
days AS (SELECT CAST(ts AS DATE) AS day, count(*) AS messages FROM decoded GROUP BY ALL),
fresh AS (SELECT CAST(ts AS DATE) AS day, make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket, type, value
          FROM counted),
rows AS (SELECT day, bucket, type, count(*) AS count, sum(value) AS total FROM fresh GROUP BY ALL
         UNION ALL SELECT DATE '0001-01-01', bucket, type, count, total FROM old_rollups)
SELECT d.day, d.messages, (SELECT count(*) FROM fresh f WHERE f.day = d.day) AS inserted,
       d.messages - (SELECT count(*) FROM fresh f WHERE f.day = d.day) AS duplicates,
       CAST(sum(r.count) AS BIGINT) AS events, sum(r.total) AS value, count(DISTINCT (r.bucket, r.type)) AS buckets
FROM days d JOIN rows r ON r.day <= d.day GROUP BY d.day, d.messages"""


def compact_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the store's rollups and ledger by one snapshot each, and compare every read before and after.

    Without ``root`` the store is a new one that took in the log day by day.
    """
    t = tables(spark, data_dir)
    if root is None:
        root = new_work_dir(spark, "compact")
        daily_aggregation(spark, data_dir, root)
    s = open_store(spark, t, root)
    before = s.pinned()
    s.compact(new_commit_id("compact"))
    after, compared = s.pinned(), []
    for name, read in (("rollups", lambda x: x.rollups()), ("ledger", lambda x: x.ledger()),
                       ("timeseries", lambda x: reads.timeseries(x.rollups(), latest_append(t))),
                       ("top_types", lambda x: reads.top_types(x.rollups())), ("totals", lambda x: reads.totals(x.rollups()))):
        amount = {"ledger": None, "totals": "value"}.get(name, "total")
        compared.append(reports.differing_rows(read(before), read(after), amount).select(F.lit(name).alias("read"), "*"))
    return reduce(DataFrame.unionByName, compared)


COMPACT_STORE_SQL = "WITH " + STORE_CTES + ", " + AS_OF_CTE + """,
sizes AS (
  SELECT 'rollups' AS read, count(*) AS n FROM store
  UNION ALL SELECT 'ledger', (SELECT count(*) FROM processed_events) + (SELECT count(*) FROM counted)
  UNION ALL SELECT 'timeseries', count(*) FROM store, as_of WHERE bucket >= t - INTERVAL 60 MINUTE
  UNION ALL SELECT 'top_types', least(8, count(DISTINCT type)) FROM store
  UNION ALL SELECT 'totals', 1
)
SELECT read, n AS rows_before, n AS rows_after, CAST(0 AS BIGINT) AS differing, true AS same FROM sizes"""
