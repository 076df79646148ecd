"""Physical plan properties that keep the jobs scalable: pruned and filtered scans, partial
aggregation before shuffles, and no products outside the one job defined as one."""

import pytest

from eventtally.plans import consumer, ingest_jobs, log_reports, monitoring, store_jobs, store_reads
from eventtally.plans.views import store, tables

READ_JOBS = [
    (store_reads, "timeseries_api"), (store_reads, "top_types_api"), (store_reads, "totals_api"),
    (store_reads, "completed_minutes"), (store_reads, "recent_minutes"), (store_reads, "live_snapshot"),
    (store_reads, "dashboard_tiles"), (consumer, "dedupe_batch"), (consumer, "batch_stats"),
    (consumer, "unprocessed_messages"), (consumer, "lag_over_time"), (consumer, "consumer_lag"),
    (log_reports, "conflicting_copies"), (log_reports, "exactness_audit"), (log_reports, "redelivery_report"),
    (log_reports, "dedupe_ablation_drift"), (ingest_jobs, "accept_requests"), (ingest_jobs, "resubmitted_requests"),
    (monitoring, "metrics_export"), (store_jobs, "store_consistency"),
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", READ_JOBS, ids=[n for _, n in READ_JOBS])
def test_no_products(spark, sf001, module, name):
    plan = physical(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_partition_lag_is_the_one_product_of_two_aggregates(spark, sf001):
    plan = physical(consumer.partition_lag(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan or "CartesianProduct" in plan


def test_log_scan_is_pruned_and_filtered(spark, sf001):
    df = store(tables(spark, sf001))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "log_messages.parquet" in line]
    assert scans, text
    for line in scans:
        assert "key" not in line.split("ReadSchema:")[-1]
        assert "IsNotNull(value)" in line


def test_first_copies_aggregate_before_the_shuffle(spark, sf001):
    plan = physical(store(tables(spark, sf001)))
    assert "partial_min(" in plan and "partial_count(" in plan and "partial_sum(" in plan
