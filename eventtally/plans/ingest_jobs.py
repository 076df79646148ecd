"""Ingest jobs over the request log: from raw bodies to validated, normalized, identified
events on the log, the rejects table, and the figures of the ingest path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally import schemas
from eventtally.functions.time import INGEST_TIME_PATTERN, parse_time
from eventtally.operators import ingest, messages, metrics
from eventtally.plans.outbox import Outbox
from eventtally.plans.store import CommitStore, new_commit_id
from eventtally.session import new_work_dir
from eventtally.sources.tables import distinct_requests
from eventtally.plans.views import tables

ARRIVAL_ORDER = ("received_at", "request_id", "pos")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_requests(tables(spark, data_dir).requests)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_requests(_requests(spark, data_dir))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_events(_requests(spark, data_dir))


def accept_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.accept_requests(_requests(spark, data_dir))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_requests(_requests(spark, data_dir))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    n = ingest.normalize_events(ingest.accepted_elements(_requests(spark, data_dir)))
    return n.drop("received_at")


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = ingest.ingest_events(_requests(spark, data_dir))
    return ev.select("request_id", "pos", "event_id", "generated")


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events with ids, one row per (request_id, pos)."""
    return ingest.ingest_events(_requests(spark, data_dir))


def run_rows(fresh: DataFrame) -> DataFrame:
    """The outbox rows of one run: messages, rejects and handled requests."""
    return ingest.outbox_rows(fresh, messages.message)


def publish_requests(spark: SparkSession, requests: DataFrame, root: str) -> Outbox:
    """Validate and publish every request not handled before under ``root``."""
    box = Outbox(spark, root)
    box.publish(distinct_requests(requests), run_rows)
    return box


def encode_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted events as log messages, appended to a folder log; returns the messages."""
    t = tables(spark, data_dir)
    box = publish_requests(spark, t.requests, out_dir or new_work_dir(spark, "encode-messages"))
    return box.read("message").select("request_id", "pos", "key", "value")


def ingest_to_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the accepted events of all requests to the log and set refused ones aside.

    Returns the accepted events; the published messages decode back to exactly these.
    """
    t = tables(spark, data_dir)
    box = publish_requests(spark, t.requests, out_dir or new_work_dir(spark, "ingest-to-log"))
    return published_events(box)


def published_events(box: Outbox) -> DataFrame:
    """The events on the log as published, read back from their messages."""
    m = box.read("message")
    e = F.from_json(F.col("value").cast("string"), schemas.WIRE_EVENT)
    return m.select("request_id", "pos", e.alias("e")).select(
        "request_id", "pos", F.col("e.eventId").alias("event_id"), F.col("e.tenantId").alias("tenant_id"),
        F.col("e.type").alias("type"), F.col("e.value").alias("value"),
        parse_time(F.col("e.occurredAt"), INGEST_TIME_PATTERN).alias("occurred_at"))


def count_ingested(spark: SparkSession, requests: DataFrame, store: CommitStore, commit_id: str):
    """Apply the accepted events of ``requests`` to ``store`` as one commit, in arrival order."""
    events = ingest.ingest_events(distinct_requests(requests)).select(
        "event_id", *ARRIVAL_ORDER, "type", "value", "occurred_at")
    return store.apply(commit_id, events, order=ARRIVAL_ORDER)


def ingest_and_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count accepted events straight into minute rollups, each id once, first arrival winning."""
    t = tables(spark, data_dir)
    root = out_dir or new_work_dir(spark, "ingest-and-count")
    publish_requests(spark, t.requests, f"{root}/outbox")
    store = CommitStore(spark, f"{root}/store")
    count_ingested(spark, t.requests, store, new_commit_id("requests"))
    return store.rollups()


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.throughput_per_minute(ingest.with_decision(_requests(spark, data_dir)))


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latency_percentiles(_requests(spark, data_dir))


def resubmitted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bodies sent under several request ids and the id-less events they recount.

    Grouping by the body text is one aggregation: the earliest sender comes from a ``min``
    over (received_at, request_id), and the id counts from the body's accepted elements.
    """
    d = ingest.with_decision(_requests(spark, data_dir)).where("ok")
    supplied = F.size(F.filter("_items", lambda e: F.try_variant_get(e, "$.eventId", "variant").isNotNull()))
    per_body = d.groupBy("body").agg(
        F.min(F.struct("received_at", "request_id"))["request_id"].alias("first_request_id"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value(supplied).alias("supplied_ids"),
        F.any_value(F.size("_items") - supplied).alias("missing_ids"))
    return per_body.where(F.col("copies") >= 2).select(
        "first_request_id", "copies", F.col("supplied_ids").cast("bigint").alias("supplied_ids"),
        F.col("missing_ids").cast("bigint").alias("missing_ids"),
        ((F.col("copies") - 1) * F.col("missing_ids")).cast("bigint").alias("extra_events"))


# DuckDB reference SQL. UTF-16 length = code points + code points above U+FFFF.
def _u16(expr: str) -> str:
    return f"(length({expr}) + len(regexp_extract_all({expr}, '[\\x{{10000}}-\\x{{10FFFF}}]')))"


def _string_rule(field: str, lo: int, hi: int, required: bool) -> str:
    ok = (f"json_type(e, '$.{field}') = 'VARCHAR' AND "
          f"{_u16(f'json_extract_string(e, {chr(39)}$.{field}{chr(39)})')} BETWEEN {lo} AND {hi}")
    if required:
        return f"CASE WHEN coalesce({ok}, false) THEN NULL ELSE '{field}' END"
    return f"CASE WHEN json_type(e, '$.{field}') IS NOT NULL AND NOT coalesce({ok}, false) THEN '{field}' END"


_RULES = ", ".join([
    _string_rule("eventId", 1, 128, False), _string_rule("tenantId", 1, 64, False), _string_rule("type", 1, 64, True),
    "CASE WHEN json_type(e, '$.value') IS NOT NULL AND NOT coalesce(json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    " AND isfinite(TRY_CAST(json_extract(e, '$.value') AS DOUBLE)), false) THEN 'value' END",
    "CASE WHEN json_type(e, '$.occurredAt') IS NOT NULL AND NOT coalesce(json_type(e, '$.occurredAt') = 'VARCHAR'"
    " AND regexp_full_match(json_extract_string(e, '$.occurredAt'), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z')"
    " AND TRY_CAST(json_extract_string(e, '$.occurredAt') AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'occurredAt' END",
])

REQUEST_CTES = f"""
req AS (
  SELECT request_id, any_value(body) AS body, any_value(received_at) AS received_at, any_value(seconds) AS seconds
  FROM requests GROUP BY request_id
),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'ARRAY' ELSE false END AS is_arr
  FROM req
),
elems AS (
  SELECT request_id, received_at, pos, CASE WHEN is_arr THEN json_extract(j, '$[' || pos || ']') ELSE j END AS e
  FROM (SELECT *, unnest(range(CAST(CASE WHEN is_arr THEN json_array_length(j) ELSE 1 END AS BIGINT))) AS pos
        FROM parsed WHERE j IS NOT NULL)
),
checked AS (
  SELECT request_id, received_at, CAST(pos AS INTEGER) AS pos, e,
         CASE WHEN json_type(e) = 'OBJECT' THEN list_sort(list_filter([{_RULES}], lambda x: x IS NOT NULL))
              ELSE ['body'] END AS issues
  FROM elems
),
decision AS (
  SELECT p.request_id, p.received_at, p.seconds, p.body,
         CASE WHEN p.body IS NULL THEN 'body:null'
              WHEN octet_length(encode(p.body)) > 4194304 THEN 'body:too_large'
              WHEN p.j IS NULL THEN 'body:unparseable'
              WHEN p.is_arr AND json_array_length(p.j) = 0 THEN 'body:empty'
              WHEN p.is_arr AND json_array_length(p.j) > 1000 THEN 'body:too_many' END AS problem,
         coalesce((SELECT sum(len(c.issues)) FROM checked c WHERE c.request_id = p.request_id), 0) AS element_issues,
         CASE WHEN p.is_arr THEN json_array_length(p.j) ELSE 1 END AS n
  FROM parsed p
),
verdict AS (
  SELECT *, problem IS NULL AND element_issues = 0 AS ok,
         CAST(CASE WHEN problem IS NULL AND element_issues = 0 THEN n ELSE 0 END AS INTEGER) AS accepted
  FROM decision
),
accepted_events AS (
  SELECT c.request_id, c.pos, c.received_at,
         json_extract_string(c.e, '$.eventId') AS supplied_id,
         coalesce(json_extract_string(c.e, '$.tenantId'), 'demo') AS tenant_id,
         json_extract_string(c.e, '$.type') AS type,
         coalesce(CAST(json_extract(c.e, '$.value') AS DOUBLE), 1.0) AS value,
         make_timestamp(epoch_us(coalesce(CAST(json_extract_string(c.e, '$.occurredAt') AS TIMESTAMPTZ), c.received_at)))
           AS occurred_at
  FROM checked c SEMI JOIN verdict v ON v.request_id = c.request_id AND v.ok
)"""

REQUEST_ELEMENTS_SQL = "WITH " + REQUEST_CTES + """
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(e AS VARCHAR) AS element, timezone('UTC', received_at) AS received_at
FROM elems
UNION ALL
SELECT request_id, NULL, NULL, timezone('UTC', received_at) FROM parsed WHERE j IS NULL"""

VALIDATE_EVENTS_SQL = "WITH " + REQUEST_CTES + """
SELECT request_id, pos, len(issues) = 0 AS valid, issues FROM checked
UNION ALL
SELECT request_id, NULL, false, ['body'] FROM parsed WHERE j IS NULL"""

ACCEPT_REQUESTS_SQL = "WITH " + REQUEST_CTES + """
SELECT request_id, CASE WHEN ok THEN 202 ELSE 400 END AS status, accepted FROM verdict"""

NORMALIZE_EVENTS_SQL = "WITH " + REQUEST_CTES + """
SELECT request_id, pos, supplied_id, tenant_id, type, value, occurred_at FROM accepted_events"""

INGEST_THROUGHPUT_SQL = "WITH " + REQUEST_CTES + """
SELECT make_timestamp((epoch_us(received_at) // 60000000) * 60000000) AS minute, count(*) AS requests,
       count(*) FILTER (WHERE ok) AS accepted_requests, count(*) FILTER (WHERE NOT ok) AS refused_requests,
       CAST(sum(accepted) AS BIGINT) AS accepted_events, sum(accepted) / 60.0 AS events_per_second
FROM verdict GROUP BY ALL"""

RESUBMITTED_REQUESTS_SQL = "WITH " + REQUEST_CTES + """,
per_body AS (
  SELECT v.body, arg_min(v.request_id, (v.received_at, v.request_id)) AS first_request_id, count(*) AS copies
  FROM verdict v WHERE v.ok GROUP BY v.body HAVING count(*) >= 2
),
ids AS (
  SELECT request_id, count(supplied_id) AS supplied_ids, count(*) - count(supplied_id) AS missing_ids
  FROM accepted_events GROUP BY request_id
)
SELECT b.first_request_id, b.copies, i.supplied_ids, i.missing_ids, (b.copies - 1) * i.missing_ids AS extra_events
FROM per_body b JOIN ids i ON i.request_id = b.first_request_id"""

# Arrival order decides which copy of an id counts; generated ids are unique per element.
INGEST_AND_COUNT_SQL = "WITH " + REQUEST_CTES + """,
ided AS (SELECT *, coalesce(supplied_id, 'generated:' || request_id || ':' || pos) AS event_id FROM accepted_events),
firsts AS (SELECT * FROM ided QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, request_id, pos) = 1)
SELECT make_timestamp((epoch_us(occurred_at) // 60000000) * 60000000) AS bucket, type,
       count(*) AS count, sum(value) AS total
FROM firsts GROUP BY ALL"""

REJECTED_REQUESTS_SQL = "WITH " + REQUEST_CTES + """,
elem_detail AS (
  SELECT request_id, flatten(list(list_transform(issues, lambda f: pos || ':' || f) ORDER BY pos)) AS d
  FROM checked GROUP BY request_id
),
r AS (
  SELECT v.request_id, v.received_at,
         CASE WHEN v.problem IS NULL THEN coalesce(e.d, []) ELSE list_concat([v.problem], coalesce(e.d, [])) END AS detail
  FROM verdict v LEFT JOIN elem_detail e USING (request_id) WHERE NOT v.ok
)
SELECT request_id, 'invalid_event' AS error, CAST(len(detail) AS INTEGER) AS issue_count, detail,
       timezone('UTC', received_at) AS received_at
FROM r"""
