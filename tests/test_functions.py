import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventtally.functions.status import lag_status, round_half_up
from eventtally.functions.text import utf16_length
from eventtally.functions.time import bucket_text, hour_of, minute_bucket_or_fail, minute_of, parse_time


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_minute_floor_never_rounds_up(spark):
    assert one(spark, bucket_text(minute_of(parse_time("x"))), "2026-09-20T10:15:59.999Z") == "2026-09-20T10:15:00.000Z"
    assert one(spark, bucket_text(minute_of(parse_time("x"))), "2026-09-20T10:15:59.9999999Z") == "2026-09-20T10:15:00.000Z"


def test_offsets_are_converted_to_utc(spark):
    assert one(spark, bucket_text(minute_of(parse_time("x"))), "2026-09-20T12:15:30+02:00") == "2026-09-20T10:15:00.000Z"


@pytest.mark.parametrize("text", ["not-a-date", "2026-02-30T10:00:00Z", "", "2026-09-20", "1728123330",
                                  "2026-09-20 10:15:00Z", "2026-09-20T10:15:00Z\n", "2026-09-20T24:00:00Z"])
def test_unreadable_times_are_null(spark, text):
    assert one(spark, parse_time("x"), text) is None


def test_counted_event_with_bad_time_fails(spark):
    df = spark.createDataFrame([("e1", "not-a-date")], "id string, x string")
    with pytest.raises(Exception, match="unreadable occurredAt"):
        df.select(minute_bucket_or_fail("x", "id")).collect()


def test_hour_floor_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = dt.datetime(2026, 9, 20, 10, 45, tzinfo=dt.timezone.utc)
        got = spark.createDataFrame([(ts,)], "t timestamp").select(F.unix_micros(hour_of("t"))).first()[0]
        assert got == int(dt.datetime(2026, 9, 20, 10, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utf16_length_counts_surrogate_pairs(spark):
    assert one(spark, utf16_length("x"), "a" * 64) == 64
    assert one(spark, utf16_length("x"), "\U0001F600") == 2
    assert one(spark, utf16_length("x"), "é") == 2


@pytest.mark.parametrize("lag,word", [(0, "caught up"), (1, "catching up"), (4999, "catching up"), (5000, "falling behind")])
def test_lag_status(spark, lag, word):
    assert one(spark, lag_status("x"), lag, "x bigint") == word


@pytest.mark.parametrize("x,want", [(-2.5, -2), (2.5, 3), (-2.6, -3), (0.49, 0)])
def test_round_half_up(spark, x, want):
    assert one(spark, round_half_up("x"), x, "x double") == want


def test_bucket_text_is_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2026, 9, 20, 23, 59, 59, tzinfo=dt.timezone.utc)
    old = dt.datetime(1969, 12, 31, 23, 5, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(ts,), (old,), (None,)], "t timestamp")
        got = [r[0] for r in df.select(bucket_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-09-20T23:59:00.000Z", "1969-12-31T23:05:00.000Z", None]
