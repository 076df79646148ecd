"""Declared schemas of every table the jobs read or write; nothing is inferred."""

from pyspark.sql import types as T

LOG_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("seconds", T.DoubleType()),
])

BATCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

LEDGER = T.StructType([T.StructField("event_id", T.StringType())])

# Rollups as stored: the bucket is the ISO text of its UTC minute.
ROLLUPS_TEXT = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("total", T.DoubleType()),
])

# Rollups as computed on: the bucket is a timestamp.
ROLLUPS = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("total", T.DoubleType()),
])

# The event as it travels in a log message value, camelCase as on the wire.
WIRE_EVENT = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("tenantId", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("occurredAt", T.StringType()),
])

EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("occurred_at", T.TimestampType()),
])
