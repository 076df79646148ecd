"""Data-quality reports over the log and the store: redeliveries, conflicts, lateness,
deduplication drift, the exactness audit and ledger-versus-rollups consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.time import minute_of, parse_time
from eventtally.operators.dedupe import first_copies
from eventtally.operators.reads import totals

WIRE_FIELDS = (("tenant_id", "tenantId"), ("type", "type"), ("value", "value"), ("occurred_text", "occurredAt"))


def _known_flag(ledger: DataFrame) -> DataFrame:
    return ledger.select("event_id", F.lit(True).alias("known"))


def redelivery_report(log: DataFrame, decoded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per partition: messages, tombstones, distinct ids, repeats, known ids and new ids.

    Ids are grouped per (partition, id) first, so every count is a partial aggregate and a
    hot id collapses before the shuffle.
    """
    per_id = (decoded.groupBy("partition", "event_id").agg(F.count(F.lit(1)).alias("n"))
              .join(_known_flag(ledger), "event_id", "left"))
    ids = per_id.groupBy("partition").agg(
        F.sum("n").alias("values"),
        F.count("event_id").alias("distinct_ids"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known"),
        F.count_if(F.col("known").isNull() & F.col("event_id").isNotNull()).alias("new_ids"),
    )
    rows = log.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"),
                                        F.count_if(F.col("value").isNull()).alias("tombstones"))
    out = rows.join(ids, "partition", "left")
    values = F.coalesce("values", F.lit(0))
    return out.select("partition", "messages", "tombstones",
                      F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                      (values - F.coalesce("distinct_ids", F.lit(0))).cast("bigint").alias("repeats"),
                      F.coalesce("known", F.lit(0)).cast("bigint").alias("known"),
                      F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"))


def conflicting_copies(decoded: DataFrame) -> DataFrame:
    """Ids whose copies disagree with the first copy, with the wire names of the fields.

    Equal copies are counted first, so an id sends one row per task and distinct content. A field
    disagrees if its least and greatest values differ, or if only some copies lack it.
    """
    fields = [c for c, _ in WIRE_FIELDS]
    alike = decoded.where("event_id is not null").groupBy("event_id", *fields).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("timestamp", "partition", "offset")).alias("arrival"))
    differs = [(~F.min(c).eqNullSafe(F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).alias(f"any_{c}")
               for c in fields]
    agg = alike.groupBy("event_id").agg(F.sum("n").alias("copies"), F.min_by("n", "arrival").alias("same"), *differs)
    names = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"any_{c}"), F.lit(n)) for c, n in WIRE_FIELDS])))
    return agg.where("copies > same").select("event_id", "copies", (F.col("copies") - F.col("same")).alias("conflicts"),
                                             names.alias("fields"))


LATENESS_BANDS = (("future", None, 0.0), ("0-1m", 0.0, 60.0), ("1-10m", 60.0, 600.0),
                  ("10-60m", 600.0, 3600.0), ("1-24h", 3600.0, 86400.0), (">=24h", 86400.0, None))


def lateness_profile(claimed: DataFrame) -> DataFrame:
    """Per (type, band of log time minus event time): events and the largest lateness."""
    late = ((F.unix_micros("timestamp") - F.unix_micros(parse_time("occurred_text"))) / F.lit(1e6))
    band = None
    for name, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lateness") >= lo)
        if hi is not None:
            cond = cond & (F.col("lateness") < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    rows = claimed.select("type", late.alias("lateness")).where(F.col("lateness").isNotNull())
    return (rows.select("type", band.alias("band"), "lateness").groupBy("type", "band")
            .agg(F.count(F.lit(1)).alias("events"), F.max("lateness").alias("max_seconds")))


def late_revisions(claimed: DataFrame, store: DataFrame, late_minutes: float = 10.0) -> DataFrame:
    """Store rows that received events appended more than ``late_minutes`` after the end of
    their minute, with the row's final count and total and the number of late events."""
    bucket = minute_of(parse_time("occurred_text"))
    bound_us = F.unix_micros(bucket) + F.lit(60_000_000 + int(round(late_minutes * 60_000_000)))
    late = (claimed.select(bucket.alias("bucket"), "type", F.unix_micros("timestamp").alias("t"), bound_us.alias("b"))
            .where(F.col("t") > F.col("b"))
            .groupBy("bucket", "type").agg(F.count(F.lit(1)).alias("late_count")))
    return store.join(late, ["bucket", "type"]).select("bucket", "type", "count", "total", "late_count")


def dedupe_ablation_drift(exact: DataFrame, rollups: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per (bucket, type): exact count against a count of every copy, and their drift.

    Both sides are stacked and summed in one aggregation instead of a full outer join.
    """
    naive_msgs = (decoded.select(minute_of(parse_time("occurred_text")).alias("bucket"), "type", "value")
                  .where(F.col("bucket").isNotNull())
                  .select("bucket", "type", F.lit(0).cast("bigint").alias("ec"), F.lit(0.0).alias("et"),
                          F.lit(1).cast("bigint").alias("nc"), F.col("value").alias("nt")))
    naive_old = rollups.select("bucket", "type", F.lit(0).cast("bigint").alias("ec"), F.lit(0.0).alias("et"),
                               F.col("count").alias("nc"), F.col("total").alias("nt"))
    exact_rows = exact.select("bucket", "type", F.col("count").alias("ec"), F.col("total").alias("et"),
                              F.lit(0).cast("bigint").alias("nc"), F.lit(0.0).alias("nt"))
    s = (exact_rows.unionByName(naive_old).unionByName(naive_msgs).groupBy("bucket", "type")
         .agg(F.sum("ec").alias("exact_count"), F.sum("nc").alias("naive_count"),
              F.sum("et").alias("et"), F.sum("nt").alias("nt")))
    return s.select("bucket", "type", F.col("exact_count").cast("bigint").alias("exact_count"),
                    F.col("naive_count").cast("bigint").alias("naive_count"),
                    (F.col("naive_count") - F.col("exact_count")).cast("bigint").alias("drift"),
                    (F.col("nt") - F.col("et")).alias("value_drift"))


def exactness_audit(decoded: DataFrame, ledger: DataFrame, rollups: DataFrame, store: DataFrame,
                    scenario: str = "log", rel_tol: float = 1e-6) -> DataFrame:
    """Reconcile deliveries with the store: counted minus expected must be 0 and values agree.

    ``store`` is any store built from ``rollups`` and the log; a store that counts repeats
    shows a positive drift. The first copies are computed with the same plan as the
    counting job's, so Spark can reuse that exchange when both run in one query.
    """
    first = first_copies(decoded.select("event_id", "timestamp", "partition", "offset", "tenant_id", "type",
                                        "value", "occurred_text"))
    flagged = first.join(_known_flag(ledger), "event_id", "left")
    seen = flagged.agg(
        F.count("event_id").alias("unique_ids"),
        F.count_if(F.col("known").isNotNull() & F.col("event_id").isNotNull()).alias("known_ids"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("value"))), F.lit(0.0)).alias("expected_value"),
    )
    published = decoded.agg(F.count(F.lit(1))).scalar()
    before = totals(rollups).select(F.struct("events", "value")).scalar()
    after = totals(store).select(F.struct("events", "value")).scalar()
    out = seen.select(F.lit(scenario).alias("scenario"), published.alias("published"), "unique_ids", "known_ids",
                      (after["events"] - before["events"]).cast("bigint").alias("counted"), "expected_value",
                      (after["value"] - before["value"]).alias("counted_value"))
    drift = (F.col("counted") - (F.col("unique_ids") - F.col("known_ids"))).cast("bigint")
    tol = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs("expected_value"))
    passed = (F.col("drift") == 0) & (F.abs(F.col("counted_value") - F.col("expected_value")) <= tol)
    return (out.withColumn("drift", drift).withColumn("passed", passed)
            .select("scenario", "published", "unique_ids", "known_ids", "counted", "drift",
                    "expected_value", "counted_value", "passed"))


def ledger_consistency(stage: str, ledger_ids: DataFrame, store: DataFrame) -> DataFrame:
    """One row: distinct ledger ids against store events, rows and value."""
    t = totals(store)
    n = ledger_ids.agg(F.count_distinct("event_id")).scalar()
    return t.select(F.lit(stage).alias("stage"), n.cast("bigint").alias("ledger_ids"), "events",
                    F.col("buckets").alias("rollup_rows"), "value").withColumn(
        "consistent", F.col("ledger_ids") == F.col("events"))


def differing_rows(before: DataFrame, after: DataFrame, amount: str | None = None, rel_tol: float = 1e-6) -> DataFrame:
    """One row: how many rows two results have, and how many of them have no equal in the other.

    The column ``amount`` may differ by ``rel_tol`` of its size, or of 1 if that is more. The other columns
    have to be equal and tell the rows of a result apart.
    """
    exact = [c for c in before.columns if c != amount]

    def one(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.struct(*exact).alias("row"), (F.col(amount) if amount else F.lit(0.0)).alias(name), F.lit(1).alias(f"in_{name}"))

    both = one(before, "old").join(one(after, "new").withColumnRenamed("row", "other"), F.col("row").eqNullSafe(F.col("other")), "full")
    far = F.abs(F.col("old") - F.col("new")) > rel_tol * F.greatest(F.lit(1.0), F.abs("old"))
    differing = F.when(F.col("in_old").isNull() | F.col("in_new").isNull(), 1).when(far, 2).otherwise(0)
    return both.agg(F.count("in_old").alias("rows_before"), F.count("in_new").alias("rows_after"),
                    F.coalesce(F.sum(differing), F.lit(0)).cast("bigint").alias("differing")).withColumn("same", F.col("differing") == 0)
