"""Exact Jaccard self-join of texts as sets of word shingles, and the groups that its links form.

Shingles are hashed into segments. Two similar sets differ in so few shingles that at least one
segment must be equal, or almost equal, in both. Each segment is indexed by a hash of its content.
Where equal segments alone can't be relied on, the contents with one shingle left out are indexed
too. Sets that share an index key are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.bpe import text_batches
from eventtally.llm.components import components
from eventtally.llm.shared_values import key_filter, passes, shared_values
from eventtally.llm.tables import free, staged
from eventtally.llm.words import mix, shingle_hashes, word_hashes

@dataclass(frozen=True)
class Band:
    """Similar sets of the band differ in at most ``errors`` shingles and are cut into ``segments``."""

    errors: int
    segments: int


class Bands:
    """Size bands in which a set meets all sets that can be similar: its own band and the next."""

    def __init__(self, percent: int):
        self.percent, self.lowest, self.bands = percent, [1], []

    def of(self, size: int) -> int:
        while self.lowest[-1] <= size:
            self.lowest.append(100 * self.lowest[-1] // self.percent + 1)
        return int(np.searchsorted(self.lowest, size, side="right")) - 1

    def __getitem__(self, k: int) -> Band:
        while len(self.bands) <= k:
            self.of(self.lowest[len(self.bands)])
            largest = self.lowest[len(self.bands) + 1] - 1
            self.bands.append(self._allocate(largest, (100 - self.percent) * 2 * largest // (100 + self.percent)))
        return self.bands[k]

    @staticmethod
    def _allocate(largest: int, errors: int) -> Band:
        """The cheapest split: an equal segment rules out one error, a loose one two.

        The cost is the number of keys for a set of the band. Empty segments rule out nothing, so
        each one expected adds a loose segment.
        """
        def keys(loose: int) -> float:
            segments = errors + 1 - loose
            empty = segments * math.exp(-largest / segments)
            return segments + (loose + empty) * largest / segments

        loose = min(range((errors + 1) // 2 + 1), key=keys)
        return Band(errors, errors + 1 - loose)


def _segment_keys(sets: list[np.ndarray], own: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of the sets in their band and the next, each with its set's position."""
    keys, places = [], []
    for up in (0, 1):
        chosen = [bands[k + up] for k in own.tolist()]
        segments = np.array([b.segments for b in chosen])
        sizes = np.array([len(s) for s in sets])
        first = np.cumsum(segments) - segments
        of_set = np.repeat(np.arange(len(sets)), sizes)
        grams = mix(np.concatenate(sets))
        segment = first[of_set] + ((grams >> np.uint64(33)) % segments[of_set].astype(np.uint64)).astype(np.int64)
        # Sums of 32-bit halves are exact as floats, and adding hashes ignores their order.
        high, low = grams >> np.uint64(32), grams & np.uint64(0xFFFFFFFF)
        total = int(segments.sum())
        count = np.bincount(segment, minlength=total)
        sums = [np.bincount(segment, weights=part.astype(np.float64), minlength=total).astype(np.uint64)
                for part in (high, low)]
        of_segment = np.repeat(np.arange(len(sets)), segments)
        number = np.arange(total) - first[of_segment]
        salt = mix(((own + up).astype(np.uint64)[of_segment] << np.uint64(32)) + number.astype(np.uint64))

        def key(sums: list[np.ndarray], salt: np.ndarray) -> np.ndarray:
            return mix(mix(sums[0] + salt) + sums[1])

        full = count > 0
        keys.append(key(sums, salt)[full])
        places.append(of_segment[full])
        # Segments with one shingle left out, in order, until they and the full ones outnumber the errors.
        covered = np.bincount(of_segment, weights=full, minlength=len(sets)).astype(np.int64)
        errors = np.array([b.errors for b in chosen])
        steps = np.cumsum(count > 1)
        before = np.concatenate([[0], steps])[first]
        wanted = errors + 1 - covered
        loose = (count > 1) & (steps - 1 - before[of_segment] < wanted[of_segment])
        left_out = loose[segment]
        at = segment[left_out]
        keys.append(key([sums[0][at] - high[left_out], sums[1][at] - low[left_out]], salt[at]))
        places.append(of_set[left_out])
    return np.concatenate(keys).view(np.int64), np.concatenate(places)


def _sets(texts: list[str], shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    return [np.unique(shingle_hashes(word_hashes(t), shingle)) for t in texts]


def _small(shingles: np.ndarray) -> bytes:
    """The leading 40 bits of each shingle's hash, enough to tell those of two texts apart."""
    return (shingles >> np.uint64(32)).astype("<u4").tobytes() + (shingles >> np.uint64(24)).astype("u1").tobytes()


def _large(packed: bytes) -> np.ndarray:
    count = len(packed) // 5
    high, low = np.frombuffer(packed, "<u4", count), np.frombuffer(packed, "u1", count, 4 * count)
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64) << np.uint64(24)


def _names(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set's content."""
    sums = np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], dtype=np.uint64)
    return mix(sums).view(np.int64)


def _keyed(batches: Iterator[pd.DataFrame], shingle: int, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index keys and the names of their sets, for the distinct sets of a task."""
    bands, seen = Bands(percent), set()
    for batch in batches:
        for texts in text_batches(batch["text"]):
            sets = [s for s in _sets(texts, shingle) if len(s)]
            names = _names(sets)
            fresh = [k for k, name in enumerate(names.tolist()) if not (name in seen or seen.add(name))]
            if len(seen) > 1_000_000:
                seen.clear()
            if fresh:
                sets, names = [sets[k] for k in fresh], names[fresh]
                keys, places = _segment_keys(sets, np.array([bands.of(len(s)) for s in sets]), bands)
                yield keys, names[places]


def _shared_keys(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The leading bits of keys that different sets have, as ``key``; a few others slip in."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return shared_values(docs.select("text"), lambda batches: _keyed(batches, shingle, percent), size).withColumnRenamed("value", "key")


def _index(docs: DataFrame, shingle: int, percent: int, keep: np.ndarray) -> DataFrame:
    """``key`` and ``node`` (the set's name) of every distinct set, as far as the key passes ``keep``."""
    shared = docs.sparkSession.sparkContext.broadcast(keep)

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, names in _keyed(batches, shingle, percent):
            hit = passes(shared.value, keys)
            yield pd.DataFrame({"key": keys[hit], "node": names[hit]})

    return docs.select("text").mapInPandas(kept, "key long, node long")


def _described(docs: DataFrame, shingle: int, wanted: np.ndarray) -> DataFrame:
    """Each document's set: ``node``, ``n_shingles`` and, for one copy per task of a wanted set, ``grams``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    @F.pandas_udf("node long, n_shingles long, grams binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for column in batches:
            nodes, sizes, kept = [], [], []
            for texts in text_batches(column):
                sets = _sets(texts, shingle)
                names = _names(sets)
                for name, grams, hit in zip(names.tolist(), sets, passes(shared.value, names).tolist()):
                    first = hit and len(grams) > 0 and name not in seen
                    if first:
                        seen.add(name)
                    nodes.append(name if len(grams) else None)
                    sizes.append(len(grams))
                    kept.append(_small(grams) if first else None)
                if len(seen) > 1_000_000:
                    seen.clear()
            yield pd.DataFrame({"node": pd.array(nodes, "Int64"), "n_shingles": sizes, "grams": kept})

    return docs.select("id", describe("text").alias("set")).select("id", "set.*")


def _most_errors(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The most shingles in which a set of each size and any similar one can differ."""
    return (100 - percent) * (sizes + 100 * sizes // percent) // (100 + percent)


def _bitmap(packed: bytes) -> bytes:
    """A bitmap of a set's shingles with 4 to 8 bits for each; about a sixth of all others pass it too."""
    size = max(6, (4 * len(packed) // 5).bit_length())
    bits = np.zeros(1 << size, dtype=bool)
    bits[_large(packed) >> np.uint64(64 - size)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _parities(packed: bytes) -> bytes:
    """A bit for each of 2 to 4 cells a shingle: whether an odd number of the set's shingles falls into the cell."""
    size = max(6, (2 * len(packed) // 5).bit_length())
    cells = _large(packed) >> np.uint64(24) & np.uint64((1 << size) - 1)
    return np.packbits(np.bincount(cells.astype(np.int64), minlength=1 << size) & 1, bitorder="little").tobytes()


def _odd_cells(one: bytes, other: bytes) -> int:
    """Cells in which the parities of two sets differ: never more than the shingles that only one of them has."""
    one, other = np.frombuffer(one, "u1"), np.frombuffer(other, "u1")
    size = min(len(one), len(other))
    one, other = (np.bitwise_xor.reduce(x.reshape(-1, size)) for x in (one, other))
    return int(np.bitwise_count(one ^ other).sum())


def _outside(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For sets ``a`` and their centre ``b``: the number ``x`` of shingles of ``a`` that the centre's bitmap lacks.

    ``unlike`` holds them, and ``near`` tells whether they are so few that the two sets may be
    similar. A bitmap takes a seventh of its set's space, so whole sets don't travel to each of their centres.
    """
    bitmap = F.pandas_udf(lambda grams: grams.map(_bitmap), "binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            most = _most_errors(batch["n_shingles"].to_numpy(), percent)
            count, unlike = [], []
            for grams, bits in zip(batch["grams"], batch["bits"]):
                grams = _large(grams)
                out = grams[~passes(np.frombuffer(bits, "<u8"), grams)]
                count.append(len(out))
                unlike.append(_small(out))
            yield batch[["a", "b"]].assign(x=count, unlike=pd.Series(unlike, index=batch.index, dtype=object), near=count <= most)

    centres = sets.join(spokes.select(F.col("b").alias("row")).distinct(), "row").select(F.col("row").alias("b"), bitmap("grams").alias("bits"))
    both = spokes.join(centres, "b").join(sets.select(F.col("row").alias("a"), "n_shingles", "grams"), "a")
    return both.mapInPandas(compare, "a long, b long, x long, unlike binary, near boolean")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For sets ``a`` and ``b``: the number ``x`` of shingles that only one has, these as ``unlike``, and ``linked``.

    Those that ``b`` lacks come first: edits rarely agree in what they add, but often in what they remove.
    """

    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count, unlike, linked = [], [], []
            for one, other in zip(batch["one"], batch["other"]):
                one, other = _large(one), _large(other)
                apart = np.concatenate([np.setdiff1d(one, other, assume_unique=True), np.setdiff1d(other, one, assume_unique=True)])
                both = (len(one) + len(other) - len(apart)) // 2
                linked.append(100 * both >= percent * (both + len(apart)))
                count.append(len(apart))
                unlike.append(_small(apart))
            yield batch[["a", "b"]].assign(x=count, unlike=pd.Series(unlike, index=batch.index, dtype=object), linked=linked)

    both = (pairs.join(sets.select(F.col("row").alias("a"), F.col("grams").alias("one")), "a")
            .join(sets.select(F.col("row").alias("b"), F.col("grams").alias("other")), "b"))
    return both.select("a", "b", "one", "other").mapInPandas(differ, "a long, b long, x long, unlike binary, linked boolean")


def _differences(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the differences ``unlike``, each told apart by its centre and kind, with its row."""
    some = [_large(u) for u in batch["unlike"]]
    rows = np.repeat(np.arange(len(batch)), np.array([len(u) for u in some], dtype=np.int64))
    around = mix(2 * batch["b"].to_numpy().astype(np.uint64) + batch["whole"].to_numpy().astype(np.uint64))
    return mix(np.concatenate([*some, np.zeros(0, np.uint64)]) + around[rows]), rows


def _shared_differences(apart: DataFrame) -> DataFrame:
    """``value``: the leading bits of differences that several sets have from the same centre; a few others slip in."""
    size = apart.agg(F.sum(F.octet_length("unlike").cast("long"))).first()[0] or 0

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            grams, rows = _differences(batch)
            yield grams, mix(batch["a"].to_numpy().astype(np.uint64))[rows]

    return shared_values(apart.select("a", "b", "whole", "unlike"), hashes, size)


def _close_apart(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in different components that may be similar, as they differ alike from a centre.

    If a set differs from the centre in x shingles and a similar one in y, of which they share s, then
    the two differ in x + y - 2s shingles. That is at most the e errors which their sizes allow, so each
    has at most e differences of its own. Two such sets share one of their first e + 1 differences in any
    common order, unless x + y is at most e; then both are similar to the centre. The same holds for the
    shingles outside of the centre's bitmap if one of the sets has more than e of them (isn't ``near``).

    In the order used, differences that no other set has come first. They use up errors and meet nothing,
    so a set with many edits of its own meets few others, or none, however many sets surround its centre.
    """
    apart = staged(apart.select("a", "b", "whole", "near", "n", "component", "x", "unlike"), "apart")
    shared = staged(_shared_differences(apart), "shared-differences")
    keep = apart.sparkSession.sparkContext.broadcast(key_filter(shared, "value"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams, rows = _differences(batch)
            hit = passes(keep.value, grams)
            own, common = (np.bincount(rows[x], minlength=len(batch)) for x in (~hit, hit))
            grams, rows = grams[hit], rows[hit]
            at = np.arange(len(rows)) - (np.cumsum(common) - common)[rows]
            first = at <= (_most_errors(batch["n"].to_numpy(), percent) - own)[rows]
            grams, rows, at = grams[first], rows[first], at[first]
            yield batch[["a", "near", "n", "component", "x"]].iloc[rows].assign(left=common[rows] - at, gram=grams.view(np.int64))

    first = apart.mapInPandas(spread, "a long, near boolean, n long, component long, x long, left long, gram long")
    others = first.select("gram", F.col("a").alias("c"), F.col("near").alias("beside"), F.col("n").alias("m"),
                          F.col("x").alias("y"), F.col("component").alias("other"), F.col("left").alias("rest"))
    # From their first common difference on, both must have enough left to make up for the rest.
    close = f"2 * least(left, rest) >= x + y - {100 - percent} * (n + m) div {100 + percent}"
    # Two sets near the centre are told by their whole differences.
    pairs = first.join(others, "gram").where("a < c and component <> other and not (near and beside)").where(close)
    pairs = staged(pairs.select("a", F.col("c").alias("b")).distinct(), "pairs")
    free(apart, shared)
    return pairs


def _maybe_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose parities don't rule out that they are similar; few others are left."""
    parities = F.pandas_udf(lambda grams: grams.map(_parities), "binary")
    small = sets.where("grams is not null").select("row", F.col("n_shingles").alias("n"), parities("grams").alias("odd"))
    both = (pairs.join(small.select(F.col("row").alias("a"), F.col("n").alias("m"), F.col("odd").alias("one")), "a")
            .join(small.select(F.col("row").alias("b"), "n", F.col("odd").alias("other")), "b"))
    apart = F.pandas_udf(lambda one, other: pd.Series([_odd_cells(*x) for x in zip(one, other)], dtype="int64"), "long")
    return both.where(apart("one", "other") <= F.expr(f"{100 - percent} * (n + m) div {100 + percent}")).select("a", "b")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   percent: int = 90) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document; other columns than the id are left out.

    Two documents are linked if their sets of ``shingle``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100 (80 or more); words ignore the case of A-Z. ``component_id`` is the
    smallest id that a document reaches over links. A shorter text is one shingle. A null or empty text,
    or one of only white space, has no shingles and no links. Documents without an id link others, but
    name no component. Repeated rows are returned each.

    No link between components is lost, and yet big groups aren't compared pair by pair. Sets that
    share a key are first compared with the most central of them, by a bitmap and, if that leaves it
    open, in full. Of those still in different components, only pairs that differ from it in the same
    way are compared.
    """
    if percent < 80:
        raise ValueError("the index needs a similarity of 80 percent or more")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keys = staged(_shared_keys(rows, shingle, percent), "shared-keys")
    candidates = found = staged(_index(rows, shingle, percent, key_filter(keys, "key")).distinct(), "candidates")
    several = found.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    found = staged(found.join(several.select("key"), "key"), "index")
    free(keys, candidates)
    sets = staged(_described(rows, shingle, key_filter(found, "node"))
                  .withColumn("row", F.monotonically_increasing_id()), "sets")
    # One row stands for all copies of a set.
    first = sets.where("grams is not null").groupBy("node").agg(F.min("row").alias("row"), F.min("n_shingles").alias("n"))
    members = indexed = staged(found.join(first, "node").select("key", "row", "n"), "members")
    free(found)

    # The centre of a key is the set that shares most keys with most others.
    weight = members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("size")), "key")
    weight = weight.groupBy("row").agg(F.sum("size").alias("weight"))
    centre = members.join(weight, "row").groupBy("key").agg(F.max(F.struct("weight", "row")).getField("row").alias("centre"))
    members = staged(members.join(centre, "key"), "centres")
    free(indexed)
    spokes = members.where("row <> centre").select(F.col("row").alias("a"), F.col("centre").alias("b")).distinct()
    outside = staged(_outside(spokes, sets, percent), "outside")
    near = staged(_compared(outside.where("near").select("a", "b"), sets, percent), "near")
    links = near.where("linked").select("a", "b")
    joined = components(links)
    placed = members.join(joined.withColumnRenamed("node", "row"), "row", "left")
    placed = placed.withColumn("component", F.coalesce("component", "row"))
    # Sets outside each other's component can only be similar if they differ from the centre alike.
    around = placed.where("row <> centre")
    split = around.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    split = around.join(split.where("least < most").select("key"), "key")
    split = staged(split.select("row", "centre", "n", "component").distinct(), "split")
    free(members, joined)
    whole = near.drop("linked").withColumns({"near": F.lit(False), "whole": F.lit(True)})
    apart = outside.withColumn("whole", F.lit(False)).unionByName(whole)
    apart = apart.join(split.withColumnsRenamed({"row": "a", "centre": "b"}), ["a", "b"])
    pairs = _close_apart(apart, percent)
    close = staged(_maybe_similar(pairs, sets, percent), "close")
    links = links.unionAll(_compared(close, sets, percent).where("linked").select("a", "b"))
    joined = components(links)
    named = staged(_named(sets, first, joined, id_col), "groups")
    free(sets, outside, near, split, pairs, close, joined)
    return named


def _named(sets: DataFrame, first: DataFrame, joined: DataFrame, id_col: str) -> DataFrame:
    """Names each document's component by its smallest id; copies of a set are in one component."""
    of_node = first.join(joined.withColumnRenamed("node", "row"), "row").select("node", F.col("component").alias("of"))
    rows = sets.select("id", "node", "n_shingles").join(of_node, "node", "left")
    linked = F.struct(F.col("of").isNotNull().alias("linked"), F.coalesce("of", "node").alias("name"))
    rows = rows.withColumn("group", F.when(F.col("node").isNotNull(), linked))
    least = rows.where("node is not null").groupBy("group").agg(F.min("id").alias("least"))
    return rows.join(least, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id"))
