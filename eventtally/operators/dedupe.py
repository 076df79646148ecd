"""First-copy-wins deduplication and the ledger anti-join.

The first copy of an id is the smallest ``(timestamp, partition, offset)``. It is found with
a ``min`` over a struct whose leading fields are that order, so the aggregate is
order-insensitive, combines map-side before the shuffle (a hot id collapses to one row per
task) and needs no sort of whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = ("timestamp", "partition", "offset")


def first_copies(events: DataFrame, key: str = "event_id", order: Sequence[str] = ARRIVAL,
                 count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the fields of its first copy by ``order``.

    With ``count_as`` the number of copies of the key is added under that name.
    """
    rest = [c for c in events.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = events.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def drop_known(events: DataFrame, ledger: DataFrame, key: str = "event_id") -> DataFrame:
    """Events whose id the ledger does not hold (exact text match).

    The join strategy is left to the planner: the ledger grows forever, so it is broadcast
    only when Spark's size estimate is under the broadcast threshold.
    """
    return events.join(ledger.select(F.col("event_id").alias(key)), key, "left_anti")


def claim_new_events(decoded: DataFrame, ledger: DataFrame) -> DataFrame:
    """First copy of every id of the log that the ledger does not hold yet."""
    first = first_copies(decoded.select("event_id", "timestamp", "partition", "offset", "tenant_id",
                                        "type", "value", "occurred_text"))
    return drop_known(first, ledger)
