"""Encoding events as keyed log messages and decoding messages back into typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally import schemas
from eventtally.functions.time import parse_time

# Rendering of an instant on the wire: UTC with microseconds and the Z designator.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def decode_messages(log: DataFrame) -> DataFrame:
    """One typed event per message with a value; tombstones are skipped, repeats are kept.

    The message value is parsed once with a declared schema. ``occurred_text`` keeps the
    time exactly as sent; ``occurred_at`` is its instant, or null when it cannot be read.
    """
    ev = F.from_json(F.col("value").cast("string"), schemas.WIRE_EVENT)
    return (log.where(F.col("value").isNotNull())
            .select("partition", "offset", "timestamp", ev.alias("e"))
            .select(
                "partition", "offset",
                F.col("e.eventId").alias("event_id"),
                F.col("e.tenantId").alias("tenant_id"),
                F.col("e.type").alias("type"),
                F.col("e.value").alias("value"),
                F.col("e.occurredAt").alias("occurred_text"),
                parse_time(F.col("e.occurredAt")).alias("occurred_at"),
                "timestamp",
            ))


def message_value(event: Column) -> Column:
    """UTF-8 camelCase JSON of an event struct (event_id, tenant_id, type, value, occurred_at).

    Doubles are written by Spark's JSON writer, which round-trips them exactly; times are
    written in UTC with microseconds, the precision of a Spark timestamp.
    """
    payload = F.to_json(F.struct(
        event["event_id"].alias("eventId"),
        event["tenant_id"].alias("tenantId"),
        event["type"].alias("type"),
        event["value"].alias("value"),
        F.date_format(event["occurred_at"], WIRE_TIME_FORMAT).alias("occurredAt"),
    ), {"ignoreNullFields": "false"})
    return F.encode(payload, "UTF-8")


def message(request_id: Column, pos: Column, event: Column) -> Column:
    """One log message row: request_id, pos, key (UTF-8 event id) and value."""
    return F.struct(request_id.alias("request_id"), pos.alias("pos"),
                    F.encode(event["event_id"], "UTF-8").alias("key"), message_value(event).alias("value"))


def encode_messages(events: DataFrame, keep=("request_id", "pos")) -> DataFrame:
    """Key = UTF-8 event id; value = UTF-8 camelCase JSON of the five event fields."""
    event = F.struct("event_id", "tenant_id", "type", "value", "occurred_at")
    cols = [c for c in keep if c in events.columns]
    return events.select(*cols, F.encode("event_id", "UTF-8").alias("key"), message_value(event).alias("value"))
