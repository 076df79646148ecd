"""Reading the log without trusting it: every message is either an event or a dead letter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.columns import computed
from eventtally.functions.time import parse_time
from eventtally.operators.ingest import NUMBER_KINDS, with_json


def examined_messages(log: DataFrame) -> DataFrame:
    """Every message with a value, its event fields as far as they can be read, and ``reason``.

    ``reason`` is null for an event that can be counted. Otherwise it names the first fault:
    ``json`` (not the UTF-8 text of one JSON object), ``field`` (``eventId`` or ``type`` isn't a string, or
    ``value`` isn't a finite number) or ``time`` (``occurredAt`` can't be read). The original ``key`` and
    ``value`` stay as ``raw_key`` and ``raw_value``. The message is parsed once and keeps its JSON types, so
    the text ``"9"`` isn't taken for a number.
    """
    text = F.col("value").cast("string")
    rows = with_json(log.where(F.col("value").isNotNull()).withColumn("body", F.when(F.is_valid_utf8(text), text)))

    def kind(name: str):
        return F.schema_of_variant(F.try_variant_get("_json", f"$.{name}", "variant"))

    def string(name: str):
        return F.when(kind(name) == "STRING", F.try_variant_get("_json", f"$.{name}", "string"))

    number = F.try_variant_get("_json", "$.value", "double")
    finite = (kind("value").isin(*NUMBER_KINDS) | kind("value").startswith("DECIMAL")) & (F.abs(number) < float("inf"))
    read = rows.select(
        "partition", "offset", "timestamp", F.col("key").alias("raw_key"), F.col("value").alias("raw_value"),
        F.coalesce(F.schema_of_variant("_json").startswith("OBJECT<"), F.lit(False)).alias("is_object"),
        string("eventId").alias("event_id"), string("type").alias("type"), F.when(finite, number).alias("value"),
        string("occurredAt").alias("occurred_text"))
    lacking = F.col("event_id").isNull() | F.col("type").isNull() | F.col("value").isNull()
    reason = (F.when(~F.col("is_object"), "json").when(lacking, "field")
              .when(parse_time("occurred_text").isNull(), "time"))
    return computed(read.withColumn("reason", reason).drop("is_object"))
