"""A durable store of the id ledger and minute rollups with all-or-nothing commits.

Exactly-once counting needs the ids and the rollups of a batch to land together, and
``foreachBatch`` or a retried job may run the same batch again. Without a transactional
table format this store gives that guarantee with four append-only Parquet tables:

* ``ledger``   the ids a commit counted, with the minute, type and value it counted them in;
* ``rollups``  the commit's rollup rows (a delta, or a full snapshot after compaction);
* ``offsets``  where in the event log each log partition goes on after the commit, if it tells;
* ``batch_log`` one row per finished commit: its sequence number, kind and batch result.

Every table is partitioned by ``commit_id`` and a fresh ``attempt`` folder per try. A commit
writes ledger, then rollups, then its batch-log row; readers open only the folders of logged
commits, so a commit whose log row is missing - a failed or interrupted try - is invisible and
its ids count when it is retried. A commit id that is already logged is skipped, so replays
change nothing. Nothing is ever deleted or overwritten: a reset is a batch-log row that
hides everything before it, and compaction writes a snapshot that supersedes older deltas.
One writer at a time is assumed, as for the consumer it serves.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventtally.session import path_exists

from eventtally import schemas
from eventtally.functions.time import minute_bucket_or_fail, minute_of
from eventtally.operators.dedupe import ARRIVAL, drop_known, first_copies
from eventtally.operators.rollups import merge_rollups, value_or_fail

PARTS = [T.StructField("commit_id", T.StringType()), T.StructField("attempt", T.StringType())]
LEDGER_ROWS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("bucket", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
LOG_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("duplicates", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])
OFFSET_ROWS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])
TABLES = {"offsets": OFFSET_ROWS, "ledger": LEDGER_ROWS, "rollups": schemas.ROLLUPS, "batch_log": LOG_ROWS}
SAFE_ID = re.compile(r"^[A-Za-z0-9._-]{1,200}$")


@dataclass(frozen=True)
class BatchResult:
    commit_id: str
    inserted: int
    duplicates: int
    replayed: bool = False


@dataclass(frozen=True)
class Version:
    """The store at one moment: the log rows of its visible commits, and whether the base tables count."""

    commits: list
    base: bool
    last_seq: int


def new_commit_id(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex[:12]}"


class CommitStore:
    """The ledger, rollups and batch log under one root folder.

    ``base_ledger`` and ``base_rollups`` are the tables of an earlier run the store resumes
    from. They are read in place, never copied, and stay visible until a reset (both) or a
    compaction snapshot (the rollups) supersedes them.
    """

    def __init__(self, spark: SparkSession, root: str, base_ledger: DataFrame | None = None,
                 base_rollups: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_ledger = base_ledger
        self.base_rollups = base_rollups
        self._pinned: Version | None = None

    # -- layout -------------------------------------------------------------------------
    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _part(self, table: str, commit_id: str, attempt: str) -> str:
        return f"{self._path(table)}/commit_id={commit_id}/attempt={attempt}"

    def _raw(self, table: str) -> DataFrame:
        schema = T.StructType(TABLES[table].fields + PARTS)
        if not path_exists(self.spark, self._path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self._path(table)).parquet(self._path(table))

    def _write(self, table: str, commit_id: str, attempt: str, df: DataFrame) -> None:
        cols = [f.name for f in TABLES[table].fields]
        df.select(*cols).write.mode("errorifexists").parquet(self._part(table, commit_id, attempt))

    # -- the batch log ------------------------------------------------------------------
    def _load(self, commit_id: str | None = None) -> tuple[Version, BatchResult | None]:
        """The current version and, if logged since the last reset, the commit's recorded result.

        One read of the batch log, which returns the rows since the last reset or snapshot: their
        number is bounded by compaction.
        """
        log = self._raw("batch_log")
        last = [F.coalesce(F.max(F.when(F.col("kind") == k, F.col("seq"))), F.lit(-1)).alias(k) for k in ("reset", "snapshot")]
        marks = log.agg(F.struct(*last).alias("m")).scalar()
        rows = log.where((F.col("seq") >= F.greatest(marks["reset"], marks["snapshot"])) | (F.col("commit_id") == commit_id))
        rows = rows.select("seq", "kind", "inserted", "duplicates", "commit_id", "attempt", marks.alias("marks")).orderBy("seq").collect()
        if not rows:
            return Version([], True, 0), None
        reset, snapshot = rows[0]["marks"]
        commits = [r for r in rows if r["seq"] > reset and r["seq"] >= snapshot]
        mine = [r for r in rows if r["commit_id"] == commit_id and r["seq"] >= reset]
        found = BatchResult(commit_id, mine[-1]["inserted"], mine[-1]["duplicates"], replayed=True) if mine else None
        return Version(commits, reset < 0 and snapshot < 0, rows[-1]["seq"]), found

    def _log(self, commit_id: str, attempt: str, kind: str, inserted: int, duplicates: int, seq: int) -> None:
        row = self.spark.createDataFrame([(seq, kind, inserted, duplicates)],
                                         "seq bigint, kind string, inserted bigint, duplicates bigint")
        self._write("batch_log", commit_id, attempt, row.withColumn("logged_at", F.current_timestamp()))

    def batch_log(self) -> DataFrame:
        return self._raw("batch_log")

    def result(self, commit_id: str) -> BatchResult | None:
        """The recorded result of a logged commit, or None."""
        return self._load(commit_id)[1]

    def pinned(self) -> "CommitStore":
        """A read view fixed at the commits logged now: every read through it sees the same
        version, however many commits land meanwhile."""
        return self._at(self._version())

    def until(self, commit_id: str) -> "CommitStore":
        """A read view of the store as that commit left it; later commits are left out.

        After a compaction, commits before it can't be told apart; then the view starts from the snapshot.
        """
        version, last = self._version(), [r["seq"] for r in self._version().commits if r["commit_id"] == commit_id]
        kept = [r for r in version.commits if not last or r["seq"] <= last[0]]
        return self._at(replace(version, commits=kept))

    def _at(self, version: Version) -> "CommitStore":
        view = CommitStore(self.spark, self.root, self.base_ledger, self.base_rollups)
        view._pinned = version
        return view

    def _version(self) -> Version:
        return self._pinned or self._load()[0]

    def _visible(self, table: str, version: Version) -> DataFrame:
        """The table's rows in the folders of visible commits; no other folder is listed."""
        schema = T.StructType(TABLES[table].fields + PARTS)
        paths = [self._part(table, r["commit_id"], r["attempt"]) for r in version.commits]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self._path(table)).parquet(*paths)

    # -- reads --------------------------------------------------------------------------
    def ledger_rows(self) -> DataFrame:
        return self._visible("ledger", self._version())

    def ledger(self) -> DataFrame:
        """Ids counted so far: the base ledger plus the ids of visible commits."""
        version = self._version()
        ids = self._visible("ledger", version).select("event_id")
        if self.base_ledger is not None and version.base:
            ids = self.base_ledger.select("event_id").unionByName(ids)
        return ids

    def rollups(self) -> DataFrame:
        """The store: visible rollup rows merged per (bucket, type)."""
        version = self._version()
        parts = self._visible("rollups", version).select("bucket", "type", "count", "total")
        if self.base_rollups is not None and version.base:
            parts = self.base_rollups.select(*parts.columns).unionByName(parts)
        return merge_rollups(parts)

    def offsets(self) -> DataFrame:
        """The next offset to read of each log partition, as far as commits told."""
        return self._visible("offsets", self._version()).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))

    def results(self) -> DataFrame:
        """Batch results of visible commits that applied events."""
        rows = [(r["commit_id"], r["seq"], r["inserted"], r["duplicates"]) for r in self._version().commits if r["kind"] == "apply"]
        return self.spark.createDataFrame(rows, "commit_id string, seq bigint, inserted bigint, duplicates bigint")

    # -- writes -------------------------------------------------------------------------
    def apply(self, commit_id: str, events: DataFrame, order: Sequence[str] = ARRIVAL,
              offsets: DataFrame | None = None) -> BatchResult:
        """Apply one batch all-or-nothing; applying a logged commit again changes nothing.

        ``events`` has ``event_id``, the ``order`` columns, ``type``, ``value`` and either
        ``occurred_at`` (an instant) or ``occurred_text`` (the time as sent, read only for
        the copies that count). Within the batch the first copy by ``order`` wins; ids the
        ledger holds count nothing. ``offsets`` tells where each log ``partition`` goes on
        (``next_offset``); it becomes visible together with the counts.
        """
        if not SAFE_ID.match(commit_id):
            raise ValueError(f"commit id must match {SAFE_ID.pattern}: {commit_id!r}")
        version, found = self._load(commit_id)
        if found:
            return found
        attempt = uuid.uuid4().hex
        timed = "occurred_at" if "occurred_at" in events.columns else "occurred_text"
        seen, kept = Observation(f"in_{attempt}"), Observation(f"out_{attempt}")
        observed = events.select("event_id", *order, "type", "value", timed).observe(
            seen, F.count(F.lit(1)).alias("events"))
        claimed = drop_known(first_copies(observed, order=order), self._at(version).ledger())
        bucket = (minute_of(F.col("occurred_at")) if timed == "occurred_at"
                  else minute_bucket_or_fail("occurred_text", "event_id"))
        rows = claimed.select("event_id", bucket.alias("bucket"), "type", value_or_fail().alias("value")).observe(
            kept, F.count(F.lit(1)).alias("claimed"))
        self._write("ledger", commit_id, attempt, rows)
        total, inserted = int(seen.get.get("events", 0)), int(kept.get.get("claimed", 0))
        written = self._raw("ledger").where((F.col("commit_id") == commit_id) & (F.col("attempt") == attempt))
        deltas = written.groupBy("bucket", "type").agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("total"))
        self._write("rollups", commit_id, attempt, deltas)
        if offsets is None:
            offsets = self.spark.createDataFrame([], OFFSET_ROWS)
        self._write("offsets", commit_id, attempt, offsets)
        self._log(commit_id, attempt, "apply", inserted, total - inserted, version.last_seq + 1)
        return BatchResult(commit_id, inserted, total - inserted)

    def remember(self, commit_id: str, events: DataFrame) -> None:
        """Add the events' ids to the ledger without counting the events."""
        version, found = self._load(commit_id)
        if found is None:
            attempt = uuid.uuid4().hex
            blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_ROWS.fields[1:]]
            self._write("ledger", commit_id, attempt, events.select("event_id", *blank))
            for table in ("rollups", "offsets"):
                self._write(table, commit_id, attempt, self.spark.createDataFrame([], TABLES[table]))
            self._log(commit_id, attempt, "claim", 0, 0, version.last_seq + 1)

    def compact(self, commit_id: str) -> BatchResult:
        """Replace the stored rollups and ledger by one snapshot each; later reads start from
        them, so the number of folders a read lists stays bounded by the commits since."""
        version, found = self._load(commit_id)
        if found:
            return found
        attempt, view = uuid.uuid4().hex, self._at(version)
        self._write("rollups", commit_id, attempt, view.rollups())
        ids = view.ledger_rows().select("event_id", "bucket", "type", "value")
        if self.base_ledger is not None and version.base:
            blank = [F.lit(None).cast(t).alias(c) for c, t in (("bucket", "timestamp"), ("type", "string"), ("value", "double"))]
            ids = self.base_ledger.select("event_id", *blank).unionByName(ids)
        self._write("ledger", commit_id, attempt, ids)
        self._write("offsets", commit_id, attempt, view.offsets())
        self._log(commit_id, attempt, "snapshot", 0, 0, version.last_seq + 1)
        return BatchResult(commit_id, 0, 0)

    def reset(self, commit_id: str | None = None) -> BatchResult:
        """Empty the store and the ledger: every id counts again afterwards.

        The reset is logged first and hides every earlier commit and the base tables, which
        is what overwriting the batch log, then ledger and rollups, with empty tables
        achieves - without deleting anything.
        """
        commit_id = commit_id or f"reset-{uuid.uuid4().hex[:12]}"
        version, found = self._load(commit_id)
        if found:
            return found
        self._log(commit_id, uuid.uuid4().hex, "reset", 0, 0, version.last_seq + 1)
        return BatchResult(commit_id, 0, 0)
