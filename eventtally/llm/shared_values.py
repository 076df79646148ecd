"""Hashes that several owners have, found among far more that only one has, and filters for them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the filters that keep rows without a counterpart out of the shuffles: 8 to 32 MB each.
FILTER_BITS, MOST_BITS = 26, 28
#: Values a task gathers before it sends them on.
GATHERED = 500_000
#: A value as it travels: the bits after those that choose its cell, and 24 bits of its owner's name.
PACKED = np.dtype([("value", "<u4"), ("owner", "<u2"), ("more", "u1")])


def key_filter(values: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the column's values by their leading bits.

    It has 16 bits or more per value, but never over ``MOST_BITS``; beyond that it lets more others pass.
    """
    size = min(max(FILTER_BITS, (16 * values.count()).bit_length()), MOST_BITS)
    bits = values.select(F.shiftrightunsigned(column, 64 - size).alias("bit"))
    words = (bits.groupBy(F.expr("cast(bit div 64 as int)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << (size - 6), dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def passes(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64) >> np.uint64(64 - len(bitmap).bit_length() - 5)
    return (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Neighbouring rows with equal keys, also across batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        edges = [*np.flatnonzero(new).tolist(), len(batch)]
        for low, high in zip(edges[:-2], edges[1:-1]):
            yield batch.iloc[low:high]
        rest = batch.iloc[edges[-2]:] if len(batch) else None
    if rest is not None and len(rest):
        yield rest


def _told_apart(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values in order, each with its least and its greatest owner."""
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def shared_values(rows: DataFrame, values: Callable[[Iterator[pd.DataFrame]], Iterator[tuple[np.ndarray, np.ndarray]]],
                  size: int) -> DataFrame:
    """``value``: the leading bits of the 64-bit hashes that have different owners; a few others slip in.

    ``values`` makes arrays of hashes and of their owners' names from the batches of ``rows``. Hashes travel
    sorted and packed, at most two owners of each per task. A cell holds those that start with the same
    bits; the number of cells grows with ``size``, the bytes behind the rows, so that a task can hold
    several. A task takes its cells one by one, so Spark may give it as many as it likes. What only two
    owners share is overlooked if 24 bits of their names agree, in one of 16 million pairs.
    """
    bits = min(max(4, (size >> 22).bit_length()), 32)
    spare = np.uint64(32 - bits)

    def packed_cells(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        found, owners = (np.concatenate(x) for x in zip(*parts))
        found, least, most = _told_apart(found.view(np.uint64) >> spare, owners.astype(np.uint32) & np.uint32(0xFFFFFF))
        several = least != most
        found, owners = np.concatenate([found, found[several]]), np.concatenate([least, most[several]])
        order = np.argsort(found, kind="stable")
        found, owners, out = found[order], owners[order], np.empty(len(found), dtype=PACKED)
        out["value"], out["owner"], out["more"] = found & np.uint64(0xFFFFFFFF), owners & 0xFFFF, owners >> 16
        cells = found >> np.uint64(32)
        first = np.flatnonzero(np.diff(cells, prepend=np.uint64(1 << bits)))
        return pd.DataFrame({"cell": cells[first].astype(np.int64), "rows": [x.tobytes() for x in np.split(out, first[1:])]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, waiting = [], 0
        for part in values(batches):
            parts.append(part)
            waiting += len(part[0])
            if waiting > GATHERED:
                yield packed_cells(parts)
                parts, waiting = [], 0
        if waiting:
            yield packed_cells(parts)

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches, ["cell"]):
            rows = np.frombuffer(b"".join(group["rows"]), dtype=PACKED)
            found, least, most = _told_apart(rows["value"], rows["owner"] | rows["more"].astype(np.uint32) << 16)
            found = found[least != most].astype(np.uint64) | np.uint64(int(group["cell"].iloc[0]) << 32)
            yield pd.DataFrame({"value": (found << spare).view(np.int64)})

    cells = rows.mapInPandas(gather, "cell long, rows binary").repartition("cell")
    return cells.sortWithinPartitions("cell").mapInPandas(shared, "value long")
