"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from eventtally import schemas

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 9, 20, 10, 15, 30, tzinfo=UTC)


def iso(t: dt.datetime) -> str:
    return t.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def log_rows(events, partition=0, start_offset=0, start=BASE, step_ms=10):
    """Log messages (key, value, partition, offset, timestamp) from dicts of wire fields."""
    rows = []
    for i, e in enumerate(events):
        ts = start + dt.timedelta(milliseconds=step_ms * i)
        value = None if e is None else json.dumps(e).encode()
        key = None if e is None else str(e.get("eventId")).encode()
        rows.append((key, value, partition, start_offset + i, ts))
    return rows


def log_df(spark, events, **kw):
    return spark.createDataFrame(log_rows(events, **kw), schemas.LOG_MESSAGES)


def event(eid, type_="page_view", value=1.0, at=BASE, tenant="test"):
    return {"eventId": eid, "tenantId": tenant, "type": type_, "value": value, "occurredAt": iso(at) if isinstance(at, dt.datetime) else at}


def requests_df(spark, bodies, received=BASE):
    rows = [(f"r{i}", b, received + dt.timedelta(seconds=i), 0.001 * (i + 1)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.REQUESTS)

