"""The fault scenarios: 5,000 events must count as 5,000 worth 19,995 whatever the
deliveries and failures, and a store without the ledger must show drift.

Events are published 200 at a time; the consumer applies the log in batches of up to 500,
so a batch can hold copies published apart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventtally.operators.messages import decode_messages
from eventtally.operators.reads import totals, type_counts
from eventtally.operators.reports import exactness_audit
from eventtally.operators.rollups import merge_rollups, minute_rollups
from eventtally.plans.store import CommitStore

TYPES = ["page_view", "add_to_cart", "checkout", "search", "signup"]
N = 5000
BATCH = 500


def published(spark, order):
    """Log messages for a delivery order of event numbers, 10 ms apart in event time."""
    base = F.lit(dt.datetime(2026, 9, 20, 10, 0, tzinfo=dt.timezone.utc)).cast("timestamp")
    seq = spark.createDataFrame([(pos, i) for pos, i in enumerate(order)], "pos long, i long")
    t = F.timestamp_micros(F.unix_micros(base) + F.col("i") * 10_000)
    body = F.to_json(F.struct(F.format_string("verify-%05d", "i").alias("eventId"), F.lit("verify").alias("tenantId"),
                              F.element_at(F.array(*[F.lit(x) for x in TYPES]), (F.col("i") % 5 + 1).cast("int")).alias("type"),
                              (F.col("i") % 7 + 1).cast("double").alias("value"),
                              F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("occurredAt")))
    log = seq.select(F.format_string("verify-%05d", "i").cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"),
                     F.lit(0).alias("partition"), F.col("pos").alias("offset"),
                     F.timestamp_micros(F.unix_micros(base) + F.col("pos") * 1000).alias("timestamp"))
    return log


SCENARIOS = {
    "clean": list(range(N)),
    "redelivered": list(range(N)) + list(range(N)) + list(range(0, N, 10)),
    "duplicates-within-batch": [i for i in range(N) for _ in (0, 1)],
}


def batches_of(log, n_messages):
    return [log.where((F.col("offset") >= lo) & (F.col("offset") < lo + BATCH)) for lo in range(0, n_messages, BATCH)]


def run(spark, work, order, fail_every=None, fail_after=False, monkeypatch=None):
    store = CommitStore(spark, work)
    log = published(spark, order).cache()
    batches = batches_of(log, len(order))
    calls = 0
    for i, b in enumerate(batches):
        events = decode_messages(b).select("event_id", "timestamp", "partition", "offset", "type", "value", "occurred_text")
        while True:
            calls += 1
            failing = fail_every and calls % fail_every == 0
            try:
                if failing and not fail_after:
                    raise RuntimeError("injected failure before the write")
                store.apply(f"b{i}", events)
                if failing and fail_after:
                    raise RuntimeError("injected failure after the write")
                break
            except RuntimeError:
                continue
    return store, log


@pytest.fixture(scope="module")
def redelivered(spark, tmp_path_factory):
    return run(spark, str(tmp_path_factory.mktemp("redelivered")), SCENARIOS["redelivered"])


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_delivery_scenarios_are_exact(spark, tmp_path, name, redelivered):
    store, _ = redelivered if name == "redelivered" else run(spark, str(tmp_path), SCENARIOS[name])
    t = totals(store.rollups()).first()
    assert (t["events"], t["value"]) == (N, 19995.0)
    by_type = {r["type"]: (r["count"], r["total"]) for r in type_counts(store.rollups()).collect()}
    assert by_type == {"page_view": (1000, 4001.0), "add_to_cart": (1000, 4000.0), "checkout": (1000, 3999.0),
                       "search": (1000, 3998.0), "signup": (1000, 3997.0)}


@pytest.mark.parametrize("after", [False, True])
def test_failing_every_third_call_is_exact(spark, tmp_path, after):
    store, _ = run(spark, str(tmp_path), list(range(N)), fail_every=3, fail_after=after)
    t = totals(store.rollups()).first()
    assert (t["events"], t["value"]) == (N, 19995.0)


def test_every_rollup_row_matches_a_single_pass(spark, redelivered):
    store, log = redelivered
    dec = decode_messages(log)
    once = dec.dropDuplicates(["event_id"])
    want = sorted(minute_rollups(once).collect())
    assert sorted(store.rollups().collect()) == want


def test_audit_passes_on_the_store_and_fails_without_the_ledger(spark, redelivered):
    store, log = redelivered
    empty_ledger = spark.createDataFrame([], "event_id string")
    empty = spark.createDataFrame([], "bucket timestamp, type string, count bigint, total double")
    dec = decode_messages(log)
    good = exactness_audit(dec, empty_ledger, empty, store.rollups()).first()
    assert good["passed"] and good["drift"] == 0 and good["published"] == 10500
    naive = merge_rollups(empty, dec.groupBy(F.lit(None).cast("timestamp").alias("bucket"), "type")
                          .agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("total")))
    bad = exactness_audit(dec, empty_ledger, empty, naive).first()
    assert not bad["passed"] and bad["drift"] == 5500
