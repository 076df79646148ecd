"""Log reports on small made-up logs, against brute force."""

import datetime as dt
import json

from eventtally import schemas
from eventtally.operators.messages import decode_messages
from eventtally.operators.reports import conflicting_copies
from helpers import log_rows

T0 = dt.datetime(2026, 9, 20, 10, 0, tzinfo=dt.timezone.utc)


def brute_conflicts(rows):
    by_id = {}
    for key, value, p, o, ts in rows:
        if value is None:
            continue
        e = json.loads(value)
        by_id.setdefault(e["eventId"], []).append(((ts, p, o), e))
    out = {}
    names = {"tenantId": "tenantId", "type": "type", "value": "value", "occurredAt": "occurredAt"}
    for eid, copies in by_id.items():
        copies.sort(key=lambda x: x[0])
        first = copies[0][1]
        diff = [{n for n in names if c.get(n) != first.get(n)} for _, c in copies]
        n = sum(1 for d in diff if d)
        if n:
            out[eid] = (len(copies), n, sorted(set().union(*diff)))
    return out


def test_conflicts_with_a_hot_id_match_brute_force(spark):
    evs = []
    for i in range(400):
        eid = "hot" if i % 2 == 0 else f"e{i % 23}"
        evs.append({"eventId": eid, "tenantId": "t", "type": "a" if i % 7 else "b", "value": float(i % 3),
                    "occurredAt": "2026-09-20T10:00:00Z"})
    rows = log_rows(evs[:200], partition=0, start=T0) + log_rows(evs[200:], partition=1, start=T0)
    log = spark.createDataFrame(rows, schemas.LOG_MESSAGES)
    want = brute_conflicts(rows)
    got = {r["event_id"]: (r["copies"], r["conflicts"], r["fields"])
           for r in conflicting_copies(decode_messages(log)).collect()}
    assert got == want
    assert want["hot"][0] == 200
