"""Offsets and lag on small logs and commit tables made up for the tests."""

import datetime as dt


from eventtally.operators import lag

T0 = dt.datetime(2026, 9, 20, 10, 0)


def log(spark, sizes):
    rows = [(p, o, T0 + dt.timedelta(seconds=o)) for p, n in enumerate(sizes) for o in range(n)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")


def commits(spark, rows):
    return spark.createDataFrame(rows, "group_id string, partition int, committed long, committed_at timestamp")


def test_partition_lag_cases(spark):
    lg = log(spark, [1000, 2000, 2000, 2000, 1000])
    c = commits(spark, [("g", 0, 1000, T0), ("g", 1, 1000, T0), ("g", 2, -1, T0), ("g", 4, 1010, T0),
                        ("g", 1, 5, T0 - dt.timedelta(hours=1)), ("g", 1, 1000, T0)])
    rows = {r["partition"]: r["lag"] for r in lag.partition_lag(lg, c).collect()}
    assert rows == {0: 0, 1: 1000, 2: 2000, 3: 2000, 4: 0}
    total = lag.consumer_lag(lg, c).first()
    assert total["lag"] == 5000
    assert lag.group_lag(lg, c, "g").first()["lag"] == 5000
    assert lag.group_lag(lg, c, "nobody").first()["lag"] == 8000


def test_latest_commit_ties_take_the_larger_offset(spark):
    lg = log(spark, [10])
    c = commits(spark, [("g", 0, 3, T0), ("g", 0, 7, T0)])
    assert lag.partition_lag(lg, c).first()["lag"] == 3


def test_lag_over_time_matches_brute_force(spark):
    lg = log(spark, [300, 50])
    times = [T0 + dt.timedelta(seconds=s) for s in (-5, 0, 59, 60, 61, 150, 299, 400)]
    rows = [("g", p, c, t) for p in (0, 1) for c, t in zip((-1, 0, 10, 70, 500, 60, 100, 10), times)] + [("g", 2, 0, T0)]
    c = commits(spark, rows + rows[:2])
    got = {(r["partition"], r["committed_at"], r["committed"]): (r["end_offset"], r["lag"])
           for r in lag.lag_over_time(lg, c).collect()}
    sizes = {0: 300, 1: 50}
    for (p, t, com), (end, lg_) in got.items():
        n = sizes.get(p, 0)
        want_end = sum(1 for o in range(n) if T0 + dt.timedelta(seconds=o) <= t)
        assert end == want_end
        assert lg_ == (want_end if com < 0 else max(0, want_end - com))
    assert len(got) == 17


def test_lag_status_words(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 4999), ("d", 5000)], "group_id string, lag long")
    assert [r["status"] for r in lag.lag_status(df).orderBy("group_id").collect()] == [
        "caught up", "catching up", "catching up", "falling behind"]
