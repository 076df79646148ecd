"""Request validation, acceptance, normalization, id assignment and the message round trip.

Request bodies below are made up for the tests; some are deliberately malformed."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventtally.operators import ingest
from eventtally.operators.messages import decode_messages, encode_messages
from eventtally.plans.outbox import Outbox
from eventtally.plans.ingest_jobs import run_rows
from helpers import BASE, requests_df


def verdicts(spark, bodies):
    rows = ingest.accept_requests(requests_df(spark, bodies)).collect()
    return {r["request_id"]: (r["status"], r["accepted"]) for r in rows}


def ok(spark, body):
    return verdicts(spark, [body])["r0"][0] == 202


def obj(**kw):
    return json.dumps(kw)


@pytest.mark.parametrize("body,accepted", [
    (obj(type="a" * 64), True), (obj(type="a" * 65), False),
    (obj(type="t", eventId="i" * 128), True), (obj(type="t", eventId="i" * 129), False),
    (obj(type="t", tenantId=""), False), (obj(type=""), False), (obj(value=1), False),
    (obj(type="t", value="9"), False), (obj(type="t", value=True), False), (obj(type="t", value=None), False),
    ('{"type":"t","value":1e999}', False), (obj(type="t", value=-2.5e-7), True), (obj(type="t", value=0), True),
    (obj(type="t", eventId=None), False),
    (obj(type="t", occurredAt="2026-09-20T10:15:30Z"), True), (obj(type="t", occurredAt="2026-09-20T10:15:30.123456Z"), True),
    (obj(type="t", occurredAt="2026-09-20T10:15:30+02:00"), False), (obj(type="t", occurredAt="2026-09-20"), False),
    (obj(type="t", occurredAt="2026-02-30T10:00:00Z"), False),
    (obj(type="t", extra={"nested": [1, 2]}), True),
    ("[]", False), ('{"type": "t"', False), ("", False), (None, False), ("5", False), ("[5]", False),
])
def test_validation_rules(spark, body, accepted):
    assert ok(spark, body) is accepted


def test_array_sizes_and_one_bad_element(spark):
    good = {"type": "t"}
    bodies = [json.dumps([good] * 1000), json.dumps([good] * 1001), json.dumps([good, {"type": ""}, good]), json.dumps([good])]
    v = verdicts(spark, bodies)
    assert v == {"r0": (202, 1000), "r1": (400, 0), "r2": (400, 0), "r3": (202, 1)}


def test_every_request_is_accepted_or_refused(spark):
    bodies = [obj(type="t"), None, "{bad", "[]", obj(type=5), json.dumps([{"type": "t"}] * 3)]
    reqs = requests_df(spark, bodies)
    acc = ingest.accept_requests(reqs).where("status = 202").count()
    rej = ingest.rejected_requests(reqs).count()
    assert acc + rej == len(bodies)


def test_rejects_carry_their_problems(spark):
    bodies = [json.dumps([{"type": ""}, {"type": "t", "value": "x"}]), None, "[]"]
    rows = {r["request_id"]: r for r in ingest.rejected_requests(requests_df(spark, bodies)).collect()}
    assert rows["r0"]["error"] == "invalid_event"
    assert sorted(rows["r0"]["detail"]) == ["0:type", "1:value"] and rows["r0"]["issue_count"] == 2
    assert rows["r1"]["detail"] == ["body:null"] and rows["r2"]["detail"] == ["body:empty"]


def test_validate_lists_sorted_fields(spark):
    body = json.dumps([{"type": "", "value": "x", "occurredAt": "nope", "tenantId": ""}, 7])
    rows = sorted(ingest.validate_events(requests_df(spark, [body])).collect(), key=lambda r: r["pos"])
    assert rows[0]["issues"] == ["occurredAt", "tenantId", "type", "value"] and not rows[0]["valid"]
    assert rows[1]["issues"] == ["body"]


def test_parse_keeps_positions(spark):
    reqs = requests_df(spark, ['[{"type":"a"},{"b":1, "type":"c"}]', '{"type":"x"}', "[]", "nope", None])
    rows = sorted(((r["request_id"], r["pos"], r["element"]) for r in ingest.parse_requests(reqs).collect()),
                  key=lambda x: (x[0], -1 if x[1] is None else x[1]))
    assert rows == [("r0", 0, '{"type":"a"}'), ("r0", 1, '{"b":1,"type":"c"}'), ("r1", 0, '{"type":"x"}'),
                    ("r3", None, None), ("r4", None, None)]


def test_defaults_and_time_of_request(spark):
    reqs = requests_df(spark, [obj(type="a"), obj(type="a")])
    rows = sorted(ingest.ingest_events(reqs).collect(), key=lambda r: r["request_id"])
    assert [(r["tenant_id"], r["value"]) for r in rows] == [("demo", 1.0), ("demo", 1.0)]
    assert rows[0]["occurred_at"] == BASE.replace(tzinfo=None) and rows[1]["occurred_at"] == (BASE + dt.timedelta(seconds=1)).replace(tzinfo=None)
    assert rows[0]["event_id"] != rows[1]["event_id"] and all(r["generated"] for r in rows)


def test_events_of_one_request_share_the_missing_time(spark):
    reqs = requests_df(spark, [json.dumps([{"type": "a"}, {"type": "b"}])])
    times = {r["occurred_at"] for r in ingest.ingest_events(reqs).collect()}
    assert len(times) == 1


def test_generated_ids_are_stable_distinct_and_unlike_supplied(spark):
    reqs = requests_df(spark, [json.dumps([{"type": "a"}, {"type": "a", "eventId": "mine"}, {"type": "a"}])])
    first = {(r["pos"], r["event_id"]) for r in ingest.ingest_events(reqs).collect()}
    again = {(r["pos"], r["event_id"]) for r in ingest.ingest_events(reqs).collect()}
    assert first == again
    ids = dict(first)
    assert ids[1] == "mine" and ids[0] != ids[2] and len(ids[0]) > 128


def test_text_is_kept_exactly(spark):
    weird = ["Page_View", " page_view ", "café", "café", 'q"uo\\te']
    reqs = requests_df(spark, [json.dumps([{"type": t} for t in weird])])
    got = sorted(r["type"] for r in ingest.ingest_events(reqs).collect())
    assert got == sorted(weird)


def test_encode_then_decode_is_the_identity(spark):
    bodies = [json.dumps([{"type": "café ü", "value": 0.1 + 0.2, "occurredAt": "2026-09-20T10:15:30.123456Z"},
                          {"type": 'a"b', "value": -1e-7, "eventId": "x", "tenantId": "t"},
                          {"type": "big", "value": 2e9}])]
    ev = ingest.ingest_events(requests_df(spark, bodies))
    msgs = encode_messages(ev).withColumn("partition", F.lit(0)).withColumn("offset", F.col("pos").cast("long")) \
        .withColumn("timestamp", F.current_timestamp())
    back = decode_messages(msgs.select("key", "value", "partition", "offset", "timestamp"))
    a = sorted((r["event_id"], r["tenant_id"], r["type"], r["value"], r["occurred_at"]) for r in ev.collect())
    b = sorted((r["event_id"], r["tenant_id"], r["type"], r["value"], r["occurred_at"]) for r in back.collect())
    assert a == b
    keys = {bytes(r["key"]).decode() for r in msgs.collect()}
    assert keys == {r[0] for r in a}


def test_outbox_handles_each_request_once_across_reruns(spark, work):
    reqs = requests_df(spark, [obj(type="a"), obj(type=""), json.dumps([{"type": "b"}, {"type": "c"}])])
    box = Outbox(spark, work)
    box.publish(reqs, run_rows)
    box.publish(reqs, run_rows)
    assert box.read("message").count() == 3
    assert box.read("reject").count() == 1
    assert box.handled().count() == 3
