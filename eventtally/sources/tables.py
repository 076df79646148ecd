"""Batch readers with declared schemas for the tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally import schemas
from eventtally.functions.time import bucket_from_text


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.LOG_MESSAGES)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.REQUESTS)


def read_attempts(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.BATCH_ATTEMPTS)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.CONSUMER_COMMITS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.LEDGER)


def read_rollups(spark: SparkSession, path: str) -> DataFrame:
    """Stored rollups with the ISO minute text turned into a UTC timestamp."""
    raw = _read(spark, path, schemas.ROLLUPS_TEXT)
    return raw.select(bucket_from_text("bucket").alias("bucket"), "type", "count", "total")


@dataclass(frozen=True)
class Tables:
    """The tables of one data folder, each read lazily on first use."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def log(self) -> DataFrame:
        return read_log(self.spark, self.path("log_messages"))

    @property
    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("requests"))

    @property
    def attempts(self) -> DataFrame:
        return read_attempts(self.spark, self.path("batch_attempts"))

    @property
    def commits(self) -> DataFrame:
        return read_commits(self.spark, self.path("consumer_commits"))

    @property
    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.path("processed_events"))

    @property
    def rollups(self) -> DataFrame:
        return read_rollups(self.spark, self.path("rollups"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: rows sharing an id are copies of one submission."""
    return requests.groupBy("request_id").agg(
        F.any_value("body").alias("body"),
        F.any_value("received_at").alias("received_at"),
        F.any_value("seconds").alias("seconds"),
    )
