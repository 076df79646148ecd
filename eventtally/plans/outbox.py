"""The ingest job's durable outputs: published log messages, the rejects table and the
list of handled requests, written so that each request is handled once across reruns.

Each run writes its messages, rejects and handled request ids in one job under a fresh
run folder, then a marker row, last. Only runs with a marker are visible, and a rerun
skips every request already handled, so a crash midway leaves nothing visible and a rerun
never publishes a request twice. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.session import path_exists

MESSAGE_ROWS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
REJECT_ROWS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("issue_count", T.IntegerType()),
    T.StructField("detail", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])
HANDLED_ROWS = T.StructType([T.StructField("request_id", T.StringType()), T.StructField("accepted", T.IntegerType())])
# One table holds a run's three kinds of rows, so the bodies are parsed once per run.
ROWS = T.StructType([
    T.StructField("message", MESSAGE_ROWS),
    T.StructField("reject", REJECT_ROWS),
    T.StructField("handled", HANDLED_ROWS),
])
KINDS = ("message", "reject", "handled")
MARKER = T.StructType([T.StructField("rows", T.LongType())])


class Outbox:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _raw(self, folder: str, schema: T.StructType) -> DataFrame | None:
        path = f"{self.root}/{folder}"
        if not path_exists(self.spark, path):
            return None
        full = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
        return self.spark.read.schema(full).option("basePath", path).parquet(path)

    def _committed_rows(self) -> DataFrame | None:
        rows, runs = self._raw("rows", ROWS), self._raw("runs", MARKER)
        if rows is None or runs is None:
            return None
        return rows.join(runs.select("run"), "run", "left_semi")

    def read(self, kind: str) -> DataFrame:
        """Rows of one kind (message, reject or handled) of committed runs."""
        schema = dict(zip(KINDS, (MESSAGE_ROWS, REJECT_ROWS, HANDLED_ROWS)))[kind]
        rows = self._committed_rows()
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows.where(F.col(kind).isNotNull()).select(f"{kind}.*")

    def handled(self) -> DataFrame:
        return self.read("handled")

    def publish(self, requests: DataFrame, rows_of) -> str:
        """Handle the requests not handled before; return the run id.

        ``rows_of`` turns the new requests into outbox rows: structs ``message``, ``reject``
        and ``handled``, any of them null. They are written in one job, then the run's
        marker, which makes them visible.
        """
        run = uuid.uuid4().hex
        fresh = requests.join(self.handled().select("request_id"), "request_id", "left_anti")
        seen = Observation(f"run_{run}")
        rows_of(fresh).select(*KINDS).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists").parquet(f"{self.root}/rows/run={run}")
        marker = self.spark.createDataFrame([(int(seen.get.get("rows", 0)),)], MARKER)
        marker.write.mode("errorifexists").parquet(f"{self.root}/runs/run={run}")
        return run
