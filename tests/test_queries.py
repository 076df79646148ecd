"""Every job over a data folder against its DuckDB reference SQL, and the sketches
against exact answers within their stated error."""

import math

import pytest

from eventtally.plans import consumer, ingest_jobs, log_reports, monitoring, store_jobs, store_reads
import oracle

MODULES = (consumer, ingest_jobs, log_reports, monitoring, store_jobs, store_reads)
CASES = sorted((m.__name__.rsplit(".", 1)[1], name) for m in MODULES for name in dir(m)
               if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None)))
BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("module,sql", CASES)
def test_job_matches_reference_sql(spark, sf001, con, module, sql):
    m = BY_NAME[module]
    oracle.assert_matches(getattr(m, sql[:-4].lower())(spark, sf001), con, getattr(m, sql))


def _infinity_as_text(x):
    """JSON has no infinity; one side writes 1e999 as the text Infinity, the other as a number."""
    if isinstance(x, dict):
        return {k: _infinity_as_text(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_infinity_as_text(v) for v in x]
    return "Infinity" if isinstance(x, float) and math.isinf(x) and x > 0 else x


def test_parse_requests_texts_match_semantically(spark, sf001, con):
    import json

    def rows(it):
        return sorted(((r[0], -1 if r[1] is None else r[1], None if r[2] is None else _infinity_as_text(json.loads(r[2])))
                       for r in it), key=lambda x: (x[0], x[1]))
    got = rows(ingest_jobs.parse_requests(spark, sf001).select("request_id", "pos", "element").collect())
    want = rows(con.execute(ingest_jobs.REQUEST_ELEMENTS_SQL).fetchall())
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert all(x == y for (_, _, x), (_, _, y) in zip(got, want))


def test_distinct_ids_within_error(spark, sf001, con):
    exact = {r[0]: (r[1], r[2]) for r in con.execute(log_reports.EXACT_DISTINCT_IDS_PER_MINUTE_SQL).fetchall()}
    got = log_reports.approx_distinct_ids_per_minute(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, ids = exact[r["minute"]]
        assert r["messages"] == n and abs(r["est_ids"] - ids) <= max(2, 0.05 * ids)


def test_heavy_types_within_error(spark, sf001, con):
    exact = {r[0]: r[1] for r in con.execute(log_reports.EXACT_TYPE_COUNTS_SQL).fetchall()}
    n = sum(exact.values())
    got = {r["type"]: r["est_count"] for r in log_reports.approx_top_types(spark, sf001).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    for t, est in got.items():
        assert exact[t] >= 0.005 * n and abs(est - exact[t]) <= 0.001 * n


def _rank_ok(values, v, q):
    values = sorted(values)
    le = sum(1 for x in values if x <= v) / len(values)
    lt = sum(1 for x in values if x < v) / len(values)
    return le >= q - 0.01 and lt <= q + 0.01


def test_value_quantiles_within_rank_error(spark, sf001, con):
    by_type = {}
    for t, v in con.execute(log_reports.COUNTED_VALUES_SQL).fetchall():
        by_type.setdefault(t, []).append(v)
    got = log_reports.approx_value_quantiles(spark, sf001).collect()
    assert {r["type"] for r in got} == {t for t, vs in by_type.items() if len(vs) >= 100}
    for r in got:
        assert r["events"] == len(by_type[r["type"]]) and _rank_ok(by_type[r["type"]], r["value"], r["q"])


def test_latency_percentiles_within_rank_error(spark, sf001, con):
    values = [r[0] for r in con.execute(
        "SELECT any_value(seconds) FROM requests GROUP BY request_id HAVING any_value(seconds) IS NOT NULL").fetchall()]
    r = ingest_jobs.ingest_latency_percentiles(spark, sf001).first()
    assert r["requests"] == len(values)
    for q, v in ((0.5, r["p50"]), (0.975, r["p975"]), (0.99, r["p99"])):
        assert _rank_ok(values, v, q)


def test_snapshot_parts_agree_with_the_reads(spark, sf001):
    snap = store_reads.live_snapshot(spark, sf001).first()
    tot = store_reads.totals_api(spark, sf001).first()
    assert (snap["totals"]["events"], snap["totals"]["buckets"], snap["lag"]) == (tot["events"], tot["buckets"], tot["lag"])
    assert math.isclose(snap["totals"]["value"], tot["value"], rel_tol=1e-9)
    top = [(r["type"], r["count"]) for r in store_reads.top_types_api(spark, sf001).collect()]
    assert [(x["type"], x["count"]) for x in snap["top"]] == top
    from eventtally.plans.views import latest_append, store, tables
    t = tables(spark, sf001)
    recent = store_reads.reads.timeseries(store(t), latest_append(t), 30).collect()
    assert [tuple(x) for x in snap["buckets"]] == [tuple(x) for x in recent]


def test_ingest_to_log_publishes_decodable_messages(spark, sf001, work):
    from eventtally.operators.messages import decode_messages
    from pyspark.sql import functions as F
    events = ingest_jobs.ingested(spark, sf001)
    published = ingest_jobs.ingest_to_log(spark, sf001, out_dir=work)
    from eventtally.plans.outbox import Outbox
    msgs = Outbox(spark, work).read("message")
    back = decode_messages(msgs.select("key", "value", F.lit(0).alias("partition"), F.col("pos").cast("long").alias("offset"),
                                       F.current_timestamp().alias("timestamp")))
    a = sorted((r["event_id"], r["tenant_id"], r["type"], r["value"], r["occurred_at"]) for r in events.collect())
    b = sorted((r["event_id"], r["tenant_id"], r["type"], r["value"], r["occurred_at"]) for r in back.collect())
    assert a == b
    c = sorted((r["request_id"], r["pos"], r["event_id"], r["tenant_id"], r["type"], r["value"], r["occurred_at"])
               for r in published.collect())
    assert c == sorted((r["request_id"], r["pos"], r["event_id"], r["tenant_id"], r["type"], r["value"], r["occurred_at"])
                       for r in events.collect())
    again = ingest_jobs.ingest_to_log(spark, sf001, out_dir=work)
    assert again.count() == len(a) and Outbox(spark, work).read("message").count() == len(a)


def test_snapshot_json_is_the_snapshot(spark, sf001):
    import json
    text = store_reads.live_snapshot_json(spark, sf001).first()["json"]
    doc = json.loads(text)
    snap = store_reads.live_snapshot(spark, sf001).first()
    assert set(doc) == {"totals", "lag", "top", "buckets"}
    assert doc["totals"]["events"] == snap["totals"]["events"] and len(doc["buckets"]) == len(snap["buckets"])


def test_late_revisions_match_reference_sql(spark, sf001, con):
    from eventtally.operators.reports import late_revisions
    from eventtally.plans.views import counted, store, tables
    from eventtally.streaming.aggregate import LATE_REVISIONS_SQL
    t = tables(spark, sf001)
    oracle.assert_matches(late_revisions(counted(t), store(t)), con, LATE_REVISIONS_SQL)
