"""Batch attempts against a brute-force reading of the same made-up log and attempts."""

import datetime as dt
import json

from eventtally.operators import batches
from eventtally.operators.messages import decode_messages
from helpers import log_rows
from eventtally import schemas

T0 = dt.datetime(2026, 9, 20, 10, 0, tzinfo=dt.timezone.utc)


def setup(spark):
    ids = [f"e{i % 37}" for i in range(120)]
    rows = []
    for p in (0, 1):
        evs = [None if i % 17 == 5 else {"eventId": ids[i] if p == 0 else f"p1-{ids[i]}", "type": "t", "value": 1,
                                         "occurredAt": "2026-09-20T10:00:00Z"} for i in range(120)]
        rows += log_rows(evs, partition=p, start=T0)
    log = spark.createDataFrame(rows, schemas.LOG_MESSAGES)
    attempts = [(1, "g", 0, 0, 39, T0, 0.01, False, None), (2, "g", 0, 40, 79, T0 + dt.timedelta(1), 0.02, True, "boom"),
                (3, "g", 0, 40, 79, T0 + dt.timedelta(2), 0.03, False, None), (4, "g", 0, 30, 90, T0 + dt.timedelta(3), 0.04, False, None),
                (5, "g", 1, 0, 10_000, T0 + dt.timedelta(4), 0.05, False, None), (6, "g", 1, 500, 600, T0, 0.01, False, None),
                (7, "g", 0, 50, 40, T0, 0.01, False, None)]
    att = spark.createDataFrame(attempts, schemas.BATCH_ATTEMPTS)
    return rows, attempts, log, att


def brute(rows, attempts, ledger=()):
    msgs = {(r[2], r[3]): (json.loads(r[1])["eventId"] if r[1] else None) for r in rows}
    per, stats, seen = {}, {}, set(ledger)
    for a in sorted(attempts, key=lambda a: (a[5], a[0])):
        aid, _, p, lo, hi, _, _, failed, _ = a
        ids = [(o, msgs[(p, o)]) for o in range(lo, hi + 1) if (p, o) in msgs and msgs[(p, o)] is not None]
        for o, e in ids:
            first, n = per.get((aid, e), (o, 0))
            per[(aid, e)] = (min(first, o), n + 1)
        if not failed:
            new = {e for _, e in ids} - seen
            seen |= new
            stats[aid] = (len(new), len(ids) - len(new))
    return per, stats


def test_dedupe_batch_and_stats_match_brute_force(spark):
    rows, attempts, log, att = setup(spark)
    per, stats = brute(rows, attempts, ledger=["e3"])
    dec = decode_messages(log)
    got = {(r["attempt_id"], r["event_id"]): (r["offset"], r["copies"]) for r in batches.dedupe_batch(dec, att, log).collect()}
    assert got == per
    ledger = spark.createDataFrame([("e3",)], "event_id string")
    got_stats = {r["attempt_id"]: (r["inserted"], r["duplicates"]) for r in batches.batch_stats(dec, att, log, ledger).collect()}
    assert got_stats == stats


def test_unprocessed_messages_match_brute_force(spark):
    rows, attempts, log, att = setup(spark)
    got = {r["partition"]: tuple(r)[1:] for r in batches.unprocessed_messages(log, att).collect()}
    for p in (0, 1):
        mine = [r for r in rows if r[2] == p]
        cover = {r[3]: sum(1 for a in attempts if not a[7] and a[2] == p and a[3] <= r[3] <= a[4]) for r in mine}
        pending = [r for r in mine if cover[r[3]] == 0]
        oldest = min((r[4] for r in pending), default=None)
        want = (len(mine), len(mine) - len(pending), len(pending),
                oldest.replace(tzinfo=None) if oldest else None, sum(1 for v in cover.values() if v > 1))
        assert got[p] == want


def test_retry_report(spark):
    _, _, _, att = setup(spark)
    rows = {(r["partition"], r["first_offset"]): r for r in batches.retry_report(att).collect()}
    r = rows[(0, 40)]
    assert (r["attempts"], r["failures"], r["successes"], r["last_error"], r["replayed"]) == (2, 1, 1, "boom", False)
    assert rows[(0, 0)]["last_error"] is None
