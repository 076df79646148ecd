"""Streaming readers for the event log and the request log, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventtally import schemas


def _files(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def log_files(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The log as a folder of Parquet files, oldest file first, a few files per micro-batch.

    With None a micro-batch takes every file that has arrived. Files written in parallel have no order
    among them, so they belong in one micro-batch.
    """
    return _files(spark, path, schemas.LOG_MESSAGES, files_per_trigger)


def log_kafka(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None) -> DataFrame:
    """The log as a Kafka topic from the earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().select("key", "value", "partition", "offset", "timestamp")


def request_files(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Request bodies as a folder of Parquet files arriving over time; None takes all at once."""
    return _files(spark, path, schemas.REQUESTS, files_per_trigger)


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider is configured.

    Ids are remembered forever, so state outgrows executor memory; RocksDB keeps it on
    local disk with checkpointed snapshots. A checkpoint records its provider, so a
    restarted query keeps the one it started with.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
