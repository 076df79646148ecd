"""An idempotent micro-batch sink: per-batch folders made visible by a marker written last.

A batch writes each of its tables under ``<table>/batch=<id>/attempt=<uuid>``, then a marker
row under ``_batches`` that names them. Readers see only marked attempts, so a batch that failed midway is
invisible, and a batch that is replayed after it was marked is skipped. Reading a table
"replaced by key" keeps, per key, the row of the newest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.session import path_exists

MARKER = T.StructType([T.StructField("tables", T.ArrayType(T.StringType()))])


class BatchSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read_raw(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self._folder(table)
        if not path_exists(self.spark, path):
            return None
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            full = T.StructType(schema.fields + [T.StructField("batch", T.LongType()),
                                                 T.StructField("attempt", T.StringType())])
            reader = reader.schema(full)
        return reader.parquet(path)

    def done(self, batch_id: int, tables: list[str]) -> bool:
        """Whether any of the tables has this batch already."""
        marks = self._read_raw("_batches", MARKER)
        same = F.arrays_overlap("tables", F.array(*map(F.lit, tables)))
        return marks is not None and marks.where((F.col("batch") == batch_id) & same).limit(1).count() > 0

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Write one micro-batch's tables once; returns False when it was already written."""
        if self.done(batch_id, list(tables)):
            return False
        attempt = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self._folder(name)}/batch={batch_id}/attempt={attempt}")
        marker = self.spark.createDataFrame([(list(tables),)], MARKER)
        marker.write.mode("errorifexists").parquet(f"{self._folder('_batches')}/batch={batch_id}/attempt={attempt}")
        return True

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Every row of marked batches, with its batch id."""
        raw = self._read_raw(table, schema)
        marks = self._read_raw("_batches", MARKER)
        if raw is None or marks is None:
            return self.spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
        marks = marks.where(F.array_contains("tables", table))
        return raw.join(marks.select("batch", "attempt"), ["batch", "attempt"], "left_semi").drop("attempt")

    def latest(self, table: str, schema: T.StructType, key: list[str]) -> DataFrame:
        """The table replaced by key: per key, the row of the newest batch."""
        rows = self.read(table, schema)
        newest = F.max_by(F.struct(*[c for c in rows.columns if c not in key and c != "batch"]), F.col("batch"))
        return rows.groupBy(*key).agg(newest.alias("r")).select(*key, "r.*")

    def newest_batch(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of the newest marked batch of a table written whole each batch."""
        rows = self.read(table, schema)
        last = rows.agg(F.max("batch")).scalar()
        return rows.where(F.col("batch") == last).drop("batch")


