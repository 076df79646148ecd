"""Reads of the store after the whole log: time series, top types, totals, the per-minute
series and the dashboard built on them. Each job reads a data folder and returns a
DataFrame; each has DuckDB reference SQL beside it.

With ``root`` a job reads the store that was written there, and only the folders of its visible commits.
Without it, the job derives the same rows from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.functions.status import lag_status, round_half_up
from eventtally.functions.time import bucket_text
from eventtally.operators import reads, series
from eventtally.operators.lag import group_lag
from eventtally.plans.views import AGGREGATOR_GROUP, AS_OF_CTE, STORE_CTES, latest_append, store, tables

SNAPSHOT_MINUTES = 30
SNAPSHOT_TOP = 8


def timeseries_api(spark: SparkSession, data_dir: str, minutes=None, as_of=None, root: str | None = None) -> DataFrame:
    """Store rows of the last ``minutes`` (default 60) before ``as_of`` (default: newest append)."""
    t = tables(spark, data_dir)
    ref = F.lit(as_of).cast("timestamp") if as_of is not None else latest_append(t)
    return reads.timeseries(store(t, root), ref, minutes)


TIMESERIES_API_SQL = "WITH " + STORE_CTES + ", " + AS_OF_CTE + """
SELECT bucket, type, count, total FROM store, as_of
WHERE bucket >= t - INTERVAL 60 MINUTE ORDER BY bucket, type"""


def top_types_api(spark: SparkSession, data_dir: str, k=None, root: str | None = None) -> DataFrame:
    """The k (default 8) most frequent types of all time with their value totals."""
    return reads.top_types(store(tables(spark, data_dir), root), k)


TOP_TYPES_API_SQL = "WITH " + STORE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, type) AS INTEGER) AS rank, type, count, total
FROM (SELECT type, CAST(sum(count) AS BIGINT) AS count, sum(total) AS total FROM store GROUP BY type)
ORDER BY count DESC, type LIMIT 8"""


def _aggregator_lag(t) -> DataFrame:
    return group_lag(t.log, t.commits, AGGREGATOR_GROUP)


def totals_api(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Events, value and rollup rows of the store, with the aggregating consumer's lag."""
    t = tables(spark, data_dir)
    lag = _aggregator_lag(t).scalar()
    return reads.totals(store(t, root)).select("events", "value", "buckets", lag.alias("lag"))


AGGREGATOR_LAG_CTES = """
ends AS (SELECT partition, max("offset") + 1 AS end_offset FROM log_messages GROUP BY partition),
latest AS (
  SELECT group_id, partition, arg_max(committed, (committed_at, committed)) AS committed
  FROM consumer_commits GROUP BY group_id, partition
),
agg_lag AS (
  SELECT CAST(coalesce(sum(CASE WHEN l.committed IS NULL OR l.committed < 0 THEN e.end_offset
                                ELSE greatest(0, e.end_offset - l.committed) END), 0) AS BIGINT) AS lag
  FROM ends e LEFT JOIN (SELECT * FROM latest WHERE group_id = 'rollup-aggregator') l USING (partition)
)"""

TOTALS_API_SQL = "WITH " + STORE_CTES + "," + AGGREGATOR_LAG_CTES + """
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS events, coalesce(sum(total), 0.0) AS value,
       count(*) AS buckets, (SELECT lag FROM agg_lag) AS lag
FROM store"""


def events_per_minute(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return series.events_per_minute(store(tables(spark, data_dir), root))


SERIES_CTES = STORE_CTES + """,
series AS (SELECT bucket, CAST(sum(count) AS BIGINT) AS count FROM store GROUP BY bucket),
shape AS (SELECT max(bucket) AS newest, count(*) AS n FROM series),
completed AS (SELECT s.* FROM series s, shape WHERE s.bucket < shape.newest OR shape.n = 1)"""

EVENTS_PER_MINUTE_SQL = "WITH " + SERIES_CTES + " SELECT bucket, count FROM series ORDER BY bucket"


def current_minute(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return series.current_minute(series.events_per_minute(store(tables(spark, data_dir), root)))


CURRENT_MINUTE_SQL = "WITH " + SERIES_CTES + """
SELECT max(bucket) AS bucket, CAST(coalesce(arg_max(count, bucket), 0) AS BIGINT) AS count FROM series"""


def completed_minutes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return series.completed_minutes(series.events_per_minute(store(tables(spark, data_dir), root)))


COMPLETED_MINUTES_SQL = "WITH " + SERIES_CTES + " SELECT bucket, count FROM completed ORDER BY bucket"


def recent_minutes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return series.recent_minutes(series.events_per_minute(store(tables(spark, data_dir), root)))


RECENT_MINUTES_SQL = "WITH " + SERIES_CTES + """
SELECT CAST(row_number() OVER (ORDER BY bucket DESC) AS INTEGER) AS rank, bucket, count
FROM completed ORDER BY bucket DESC LIMIT 12"""


def series_peak(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return series.series_peak(series.events_per_minute(store(tables(spark, data_dir), root)))


SERIES_PEAK_SQL = "WITH " + SERIES_CTES + """
SELECT count(*) AS points, CAST(coalesce(max(count), 0) AS BIGINT) AS peak FROM completed"""


def top_type_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return series.top_type_bars(store(tables(spark, data_dir), root), SNAPSHOT_TOP)


TOP_TYPE_BARS_SQL = "WITH " + STORE_CTES + """,
top AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, type) AS INTEGER) AS rank, type, count
  FROM (SELECT type, CAST(sum(count) AS BIGINT) AS count FROM store GROUP BY type)
  ORDER BY count DESC, type LIMIT 8
)
SELECT rank, type, count, count / greatest(1, max(count) OVER ()) * 100 AS pct FROM top"""


def hourly_rollups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return series.hourly_rollups(store(tables(spark, data_dir), root))


HOURLY_ROLLUPS_SQL = "WITH " + STORE_CTES + """
SELECT make_timestamp((epoch_us(bucket) // 3600000000) * 3600000000) AS hour, type,
       CAST(sum(count) AS BIGINT) AS count, sum(total) AS total
FROM store GROUP BY ALL"""


def export_rows(store_df: DataFrame) -> DataFrame:
    """Rollups as an external table stores them: the minute as ISO text, so that text order
    is time order."""
    return store_df.select(bucket_text("bucket").alias("bucket"), "type", "count", "total")


def snapshot(t, as_of=None, minutes: float = SNAPSHOT_MINUTES, k: int = SNAPSHOT_TOP, store_df: DataFrame | None = None,
             lag_df: DataFrame | None = None) -> DataFrame:
    """One record: totals, the aggregator's lag, the top k types and the recent store rows.

    Each part is an aggregate of the store, packed with ``struct`` and a sorted
    ``collect_list`` over at most k, or over the rows of the last ``minutes``, which the
    reads return anyway.
    """
    s = store_df if store_df is not None else store(t)
    ref = F.lit(as_of).cast("timestamp") if as_of is not None else latest_append(t)
    tot = reads.totals(s).select(F.struct("events", "value", "buckets").alias("totals"))
    ranked = reads.top_types(s, k).agg(F.sort_array(F.collect_list(F.struct("rank", "type", "count", "total"))).alias("r"))
    top = ranked.select(F.transform("r", lambda x: F.struct(x["type"].alias("type"), x["count"].alias("count"),
                                                            x["total"].alias("total"))))
    recent = reads.timeseries(s, ref, minutes).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "type", "count", "total"))).alias("b"))
    lag = (lag_df if lag_df is not None else _aggregator_lag(t)).scalar()
    return tot.select("totals", lag.alias("lag"), top.scalar().alias("top"), recent.scalar().alias("buckets"))


def snapshot_json(snap: DataFrame) -> DataFrame:
    """The snapshot as one JSON text, the payload pushed to dashboards."""
    return snap.select(F.to_json(F.struct(*snap.columns)).alias("json"))


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(tables(spark, data_dir))


def live_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot as the one JSON text a dashboard receives."""
    return snapshot_json(snapshot(tables(spark, data_dir)))


def dashboard_tiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The headline row: events, the newest minute's count, lag and status, rounded value
    and rollup rows, all from one snapshot."""
    t = tables(spark, data_dir)
    snap = snapshot(t, as_of=as_of)
    per_bucket = F.aggregate(
        "buckets", F.struct(F.lit(None).cast("timestamp").alias("b"), F.lit(0).cast("bigint").alias("c")),
        lambda acc, x: F.when(acc["b"].isNull() | (x["bucket"] > acc["b"]),
                              F.struct(x["bucket"].alias("b"), x["count"].alias("c")))
        .when(x["bucket"] == acc["b"], F.struct(acc["b"].alias("b"), (acc["c"] + x["count"]).alias("c")))
        .otherwise(acc))
    return snap.select(
        F.col("totals.events").alias("events"),
        per_bucket["c"].cast("bigint").alias("current_minute"),
        F.col("lag"),
        lag_status("lag").alias("lag_status"),
        round_half_up("totals.value").alias("value_rounded"),
        F.col("totals.buckets").alias("buckets"),
    )


DASHBOARD_TILES_SQL = "WITH " + STORE_CTES + "," + AGGREGATOR_LAG_CTES + ", " + AS_OF_CTE + """,
recent AS (SELECT bucket, sum(count) AS c FROM store, as_of WHERE bucket >= t - INTERVAL 30 MINUTE GROUP BY bucket)
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS events,
       CAST(coalesce((SELECT arg_max(c, bucket) FROM recent), 0) AS BIGINT) AS current_minute,
       (SELECT lag FROM agg_lag) AS lag,
       CASE WHEN (SELECT lag FROM agg_lag) = 0 THEN 'caught up'
            WHEN (SELECT lag FROM agg_lag) < 5000 THEN 'catching up' ELSE 'falling behind' END AS lag_status,
       CAST(floor(coalesce(sum(total), 0) + 0.5) AS BIGINT) AS value_rounded,
       count(*) AS buckets
FROM store"""
