"""Ingest: split request bodies into event elements, validate them, accept or refuse each
request as a whole, normalize accepted events and give them stable ids.

Bodies are parsed once into VARIANT, which keeps JSON types: a number and a numeric string,
or an explicit null and an absent field, stay distinguishable. Per-request decisions use
higher-order functions over the element array, so accepting or refusing needs no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.functions.columns import computed
from eventtally.functions.text import utf16_length
from eventtally.functions.time import INGEST_TIME_PATTERN, parse_time

MAX_BODY_BYTES = 4 * 1024 * 1024
MAX_EVENTS = 1000
# Length limits in UTF-16 units of the string fields: (field, shortest, longest, required).
STRING_RULES = (("eventId", 1, 128, False), ("tenantId", 1, 64, False), ("type", 1, 64, True))
NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
DEFAULT_TENANT = "demo"
DEFAULT_VALUE = 1.0
GENERATED_PREFIX = "g"
#: Random, and made anew in every session.
CLOSING = uuid.uuid4().hex


def with_json(requests: DataFrame) -> DataFrame:
    """Adds ``_json``: the body as JSON, or null if it isn't one JSON text.

    The parser ignores what follows a complete text. So the body is parsed as the first of two
    elements, and the second has to be the closing mark, which no body can know.
    """
    # Columns of their own keep Spark from parsing again wherever the result is used.
    return requests.withColumn("_both", _marked(F.col("body"))).withColumn("_json", _unmarked(F.col("_both"))).drop("_both")


def _marked(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{CLOSING}"]')))


def _unmarked(both: Column) -> Column:
    return F.when(F.try_variant_get(both, "$[1]", "string") == CLOSING, F.try_variant_get(both, "$[0]", "variant"))


def _parsed(body: Column) -> Column:
    """The JSON that ``with_json`` adds, as an expression for a single use."""
    return _unmarked(_marked(body))


def _items(v: Column) -> Column:
    """The body's elements: the array itself, or a one-element array for any other value."""
    as_array = F.try_variant_get(v, "$", "array<variant>")
    return F.when(v.isNull(), F.lit(None)).when(as_array.isNotNull(), as_array).otherwise(F.array(v))


def _field(e: Column, name: str) -> Column:
    return F.try_variant_get(e, f"$.{name}", "variant")


def _kind(e: Column, name: str) -> Column:
    return F.schema_of_variant(_field(e, name))


def element_issues(e: Column) -> Column:
    """Sorted names of the fields of one element that break the input rules.

    Absent fields are allowed except ``type``; an explicit null is a problem. An element
    that is not an object gives ``['body']``. Unknown keys are ignored.
    """
    is_object = F.coalesce(F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False))
    checks = []
    for name, lo, hi, required in STRING_RULES:
        kind = _kind(e, name)
        text = F.try_variant_get(e, f"$.{name}", "string")
        ok = (kind == "STRING") & utf16_length(text).between(lo, hi)
        present = _field(e, name).isNotNull()
        bad = ~F.coalesce(ok, F.lit(False)) if required else present & ~F.coalesce(ok, F.lit(False))
        checks.append((name, bad))
    vkind = _kind(e, "value")
    vnum = F.try_variant_get(e, "$.value", "double")
    finite = ~F.isnan(vnum) & (F.abs(vnum) < F.lit(float("inf")))
    vok = (vkind.isin(*NUMBER_KINDS) | vkind.startswith("DECIMAL")) & finite
    checks.append(("value", _field(e, "value").isNotNull() & ~F.coalesce(vok, F.lit(False))))
    tkind = _kind(e, "occurredAt")
    ttext = F.try_variant_get(e, "$.occurredAt", "string")
    tok = (tkind == "STRING") & parse_time(ttext, INGEST_TIME_PATTERN).isNotNull()
    checks.append(("occurredAt", _field(e, "occurredAt").isNotNull() & ~F.coalesce(tok, F.lit(False))))
    fields = F.array_sort(F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks])))
    return F.when(is_object, fields).otherwise(F.array(F.lit("body")))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per element of each (distinct) request: its position and JSON text.

    A null or unparseable body gives one row with null position and element; an empty
    array gives none. The text is Spark's rendering of the parsed value, so white space
    and key order do not matter.
    """
    requests, v = with_json(requests), F.col("_json")
    placeholder = F.array(F.lit(None).cast("variant"))
    items = F.coalesce(_items(v), placeholder)
    exploded = requests.select("request_id", "received_at", v.isNull().alias("_bad"), F.posexplode(items).alias("pos", "e"))
    return exploded.select("request_id", F.when(~F.col("_bad"), F.col("pos")).cast("int").alias("pos"),
                           F.to_json("e").alias("element"), "received_at")


def validate_events(requests: DataFrame) -> DataFrame:
    """Per (request, element position): whether it is valid and the fields at fault."""
    requests, v = with_json(requests), F.col("_json")
    items = F.coalesce(_items(v), F.array(F.lit(None).cast("variant")))
    exploded = requests.select("request_id", v.isNull().alias("_bad"), F.posexplode(items).alias("pos", "e"))
    issues = F.when(F.col("_bad"), F.array(F.lit("body"))).otherwise(element_issues(F.col("e")))
    return exploded.select("request_id", F.when(~F.col("_bad"), F.col("pos")).cast("int").alias("pos"),
                           issues.alias("issues")).select(
        "request_id", "pos", (F.size("issues") == 0).alias("valid"), "issues")


def with_decision(requests: DataFrame) -> DataFrame:
    """Adds the parsed elements and the request's verdict.

    ``ok`` is never null: every rule is coalesced, so a request is either accepted or
    refused and none can vanish between the two outputs.
    """
    requests, v = with_json(requests), F.col("_json")
    items = _items(v)
    is_array = F.try_variant_get(v, "$", "array<variant>").isNotNull()
    n = F.coalesce(F.size(items), F.lit(0))
    body_problem = (F.when(F.col("body").isNull(), F.lit("body:null"))
                    .when(F.octet_length("body") > MAX_BODY_BYTES, F.lit("body:too_large"))
                    .when(v.isNull(), F.lit("body:unparseable"))
                    .when(is_array & (n == 0), F.lit("body:empty"))
                    .when(is_array & (n > MAX_EVENTS), F.lit("body:too_many")))
    per_element = F.transform(F.coalesce(items, F.array().cast("array<variant>")),
                              lambda e, i: F.transform(element_issues(e), lambda f: F.concat(i.cast("string"), F.lit(":"), f)))
    element_detail = F.flatten(per_element)
    return (requests
            .withColumn("_items", items)
            .withColumn("_problem", body_problem)
            .withColumn("_detail", element_detail)
            .withColumn("ok", F.col("_problem").isNull() & (F.size("_detail") == 0))
            .withColumn("accepted", F.when(F.col("ok"), F.size("_items")).otherwise(F.lit(0)).cast("int"))
            .drop("_json"))


def accept_requests(requests: DataFrame) -> DataFrame:
    """Per request: status 202 with the number of events taken, or 400 with 0."""
    d = with_decision(requests)
    return d.select("request_id", F.when(F.col("ok"), F.lit(202)).otherwise(F.lit(400)).alias("status"), "accepted")


def _reject_fields() -> list[Column]:
    detail = F.when(F.col("_problem").isNull(), F.col("_detail")).otherwise(
        F.concat(F.array(F.col("_problem")), F.col("_detail")))
    return [F.col("request_id"), F.lit("invalid_event").alias("error"), F.size(detail).cast("int").alias("issue_count"),
            detail.alias("detail"), F.col("received_at")]


def rejected_requests(requests: DataFrame) -> DataFrame:
    """The rejects table: refused requests with code ``invalid_event`` and their problems."""
    judged = with_decision(requests).select("request_id", "received_at", "ok", "_problem", "_detail")
    return computed(judged).where(~F.col("ok")).select(*_reject_fields())


def outbox_rows(requests: DataFrame, encode) -> DataFrame:
    """Everything one ingest run writes, from one parse of each body.

    Per request, slot 0 of an exploded array carries the handled row (and the reject row
    when refused); for an accepted request the next slots are its elements, each turned
    into a log message by ``encode``. The element array is exploded, not copied per row.
    """
    d = with_decision(requests)
    marker = F.array(F.lit(None).cast("variant"))
    slots = F.when(F.col("ok"), F.concat(marker, F.col("_items"))).otherwise(marker)
    x = d.select("request_id", "received_at", "ok", "accepted", "_problem", "_detail",
                 F.posexplode(slots).alias("slot", "e"))
    first = F.col("slot") == 0
    pos = (F.col("slot") - 1).cast("int")
    fields = normalized_fields(F.col("e"), F.col("received_at"))
    supplied = fields[0]
    event_id = F.coalesce(supplied, generated_id("request_id", pos))
    event = F.struct(event_id.alias("event_id"), *fields[1:])
    return x.select(
        F.when(~first, encode(F.col("request_id"), pos, event)).alias("message"),
        F.when(first & ~F.col("ok"), F.struct(*_reject_fields())).alias("reject"),
        F.when(first, F.struct("request_id", "accepted")).alias("handled"),
    )


def accepted_elements(requests: DataFrame) -> DataFrame:
    """One row per element of an accepted request: request_id, pos, the element, received_at."""
    d = computed(with_decision(requests).select("request_id", "received_at", "ok", "_items")).where("ok")
    return d.select("request_id", "received_at", F.posexplode("_items").alias("pos", "e")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), "e", "received_at")


def normalized_fields(e: Column, received_at: Column) -> list[Column]:
    """supplied_id, tenant_id, type, value and occurred_at of one accepted element."""
    return [
        F.try_variant_get(e, "$.eventId", "string").alias("supplied_id"),
        F.coalesce(F.try_variant_get(e, "$.tenantId", "string"), F.lit(DEFAULT_TENANT)).alias("tenant_id"),
        F.try_variant_get(e, "$.type", "string").alias("type"),
        F.coalesce(F.try_variant_get(e, "$.value", "double"), F.lit(DEFAULT_VALUE)).alias("value"),
        F.coalesce(parse_time(F.try_variant_get(e, "$.occurredAt", "string"), INGEST_TIME_PATTERN),
                   received_at).alias("occurred_at"),
    ]


def normalize_events(elements: DataFrame) -> DataFrame:
    """The five event fields with defaults: tenant ``demo``, value 1, time of the request."""
    return elements.select("request_id", "pos", *normalized_fields(F.col("e"), F.col("received_at")), "received_at")


def generated_id(request_id, pos) -> Column:
    """A stable id for an event sent without one.

    SHA-512 of request id and position (the position is last and has no separator, so the
    input is unambiguous), behind a one-letter prefix: 129 characters, longer than any
    accepted supplied id, so it can never equal one, and the same on every rerun.
    """
    r = F.col(request_id) if isinstance(request_id, str) else request_id
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.concat(F.lit(GENERATED_PREFIX), F.sha2(F.concat_ws(":", r, p.cast("string")), 512))


def assign_event_ids(normalized: DataFrame) -> DataFrame:
    """Keeps the caller's id, or gives the event a generated one."""
    gen = F.col("supplied_id").isNull()
    return normalized.withColumn("generated", gen).withColumn(
        "event_id", F.when(gen, generated_id("request_id", "pos")).otherwise(F.col("supplied_id")))


def ingest_events(requests: DataFrame) -> DataFrame:
    """Accepted, normalized events with ids: the rows published to the log."""
    ev = assign_event_ids(normalize_events(accepted_elements(requests)))
    return ev.select("request_id", "pos", "event_id", "tenant_id", "type", "value", "occurred_at", "received_at",
                     "generated")
