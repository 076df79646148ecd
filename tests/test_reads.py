"""Store reads and the dashboard calculations on small stores made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventtally.operators import reads, series
from eventtally.operators.dedupe import first_copies
from eventtally.operators.rollups import merge_rollups, minute_rollups

DAY = dt.datetime(2026, 9, 20)


def store(spark, rows):
    return spark.createDataFrame(rows, "bucket timestamp, type string, count bigint, total double")


def at(h, m, s=0):
    return DAY.replace(hour=h, minute=m, second=s)


def test_four_events_fold_to_three_rows(spark):
    ev = spark.createDataFrame([("1", "2026-09-20T10:15:10Z", "a", 2.0), ("2", "2026-09-20T10:15:50Z", "a", 3.0),
                                ("3", "2026-09-20T10:16:01Z", "a", 5.0), ("4", "2026-09-20T10:15:20Z", "b", 7.0)],
                               "event_id string, occurred_text string, type string, value double")
    rows = {(r["bucket"], r["type"]): (r["count"], r["total"]) for r in minute_rollups(ev).collect()}
    assert rows == {(at(10, 15), "a"): (2, 5.0), (at(10, 16), "a"): (1, 5.0), (at(10, 15), "b"): (1, 7.0)}


def test_merge_is_additive_and_split_invariant(spark):
    old = store(spark, [(at(10, 15), "a", 2, 5.0)])
    new = store(spark, [(at(10, 15), "a", 1, 1.0), (at(10, 16), "b", 3, 3.0)])
    one = sorted(merge_rollups(old, new).collect())
    parts = sorted(merge_rollups(merge_rollups(old, new.where("type = 'a'")), new.where("type = 'b'")).collect())
    assert one == parts == [(at(10, 15), "a", 3, 6.0), (at(10, 16), "b", 3, 3.0)]


def test_first_copy_wins_on_conflicts(spark):
    copies = spark.createDataFrame([
        ("x", dt.datetime(2026, 9, 20, 1), 0, 5, "later", 99.0), ("x", dt.datetime(2026, 9, 20, 0), 1, 9, "first", 1.0),
        ("x", dt.datetime(2026, 9, 20, 0), 1, 10, "tie-later", 2.0)],
        "event_id string, timestamp timestamp, partition int, offset long, type string, value double")
    r = first_copies(copies, count_as="copies").first()
    assert (r["type"], r["value"], r["copies"]) == ("first", 1.0, 3)


def test_timeseries_floor_is_not_rounded_and_has_no_upper_bound(spark):
    s = store(spark, [(at(10, 15), "a", 1, 1.0), (at(10, 16), "a", 1, 1.0), (at(11, 0), "a", 1, 1.0)])
    got = [r["bucket"] for r in reads.timeseries(s, F.lit(at(10, 20, 30)), 5).collect()]
    assert got == [at(10, 16), at(11, 0)]
    exact = [r["bucket"] for r in reads.timeseries(s, F.lit(at(10, 20)), 5).collect()]
    assert exact == [at(10, 15), at(10, 16), at(11, 0)]


@pytest.mark.parametrize("minutes", [None, float("nan"), float("inf")])
def test_timeseries_defaults_to_an_hour(spark, minutes):
    s = store(spark, [(at(9, 19), "a", 1, 1.0), (at(9, 21), "a", 1, 1.0)])
    assert reads.timeseries(s, F.lit(at(10, 20)), minutes).count() == 1


def test_empty_store_gives_zeros(spark):
    empty = store(spark, [])
    assert tuple(reads.totals(empty).first()) == (0, 0.0, 0)
    cm = series.current_minute(series.events_per_minute(empty)).first()
    assert cm["bucket"] is None and cm["count"] == 0
    assert tuple(series.series_peak(series.events_per_minute(empty)).first()) == (0, 0)
    assert series.completed_minutes(series.events_per_minute(empty)).count() == 0


def test_completed_minutes_with_one_and_two_points(spark):
    one = series.events_per_minute(store(spark, [(at(10, 15), "a", 2, 1.0)]))
    two = series.events_per_minute(store(spark, [(at(10, 15), "a", 2, 1.0), (at(10, 16), "b", 5, 1.0)]))
    assert [r["count"] for r in series.completed_minutes(one).collect()] == [2]
    assert [r["count"] for r in series.completed_minutes(two).collect()] == [2]
    assert tuple(series.current_minute(two).first()) == (at(10, 16), 5)


def test_totals_count_rows_not_minutes(spark):
    s = store(spark, [(at(10, 15), "a", 2, 1.5), (at(10, 15), "b", 1, 1.0)])
    assert tuple(reads.totals(s).first()) == (3, 2.5, 2)


def test_top_types_rank_by_count_then_type(spark):
    s = store(spark, [(at(10, 15), "b", 2, 100.0), (at(10, 16), "a", 2, 1.0), (at(10, 15), "Page_View", 1, 1.0),
                      (at(10, 15), "page_view", 1, 1.0), (at(10, 17), "c", 3, 0.0)])
    rows = [tuple(r) for r in reads.top_types(s, 4).collect()]
    assert rows == [(1, "c", 3, 0.0), (2, "a", 2, 1.0), (3, "b", 2, 100.0), (4, "Page_View", 1, 1.0)]
    assert reads.top_types(s, float("nan")).count() == 5
    with pytest.raises(ValueError):
        reads.top_types(s, -1)


def test_bars_are_relative_to_the_largest(spark):
    s = store(spark, [(at(10, 15), "a", 4, 1.0), (at(10, 15), "b", 1, 1.0)])
    assert [r["pct"] for r in series.top_type_bars(s).collect()] == [100.0, 25.0]
    zero = store(spark, [(at(10, 15), "a", 0, 0.0)])
    assert [r["pct"] for r in series.top_type_bars(zero).collect()] == [0.0]


def test_recent_minutes_newest_first(spark):
    s = store(spark, [(at(10, m), "a", m, 1.0) for m in range(20)])
    rows = series.recent_minutes(series.events_per_minute(s)).collect()
    assert [r["rank"] for r in rows] == list(range(1, 13)) and rows[0]["bucket"] == at(10, 18)


def test_timeseries_takes_fractional_minutes(spark):
    s = store(spark, [(at(10, 19), "a", 1, 1.0), (at(10, 20), "a", 1, 1.0)])
    assert [r["bucket"] for r in reads.timeseries(s, F.lit(at(10, 20, 30)), 0.5).collect()] == [at(10, 20)]
    assert [r["bucket"] for r in reads.timeseries(s, F.lit(at(10, 20, 30)), 1.5).collect()] == [at(10, 19), at(10, 20)]


def test_top_zero_is_empty(spark):
    s = store(spark, [(at(10, 15), "a", 1, 1.0)])
    assert reads.top_types(s, 0).count() == 0
