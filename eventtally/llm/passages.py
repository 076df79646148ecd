"""Passages that documents share, exactly or with small edits.

Every document is sown with seeds: a few words spread over a stretch of text, picked by their hashes,
so that edits between them leave the seed as it is. A seed that several documents hold is matched with
its first holder only, so a passage in n documents costs n matches. Where all seeds are shared, whole
runs as long as a passage are matched with their own first holders too, for the first holders of the
seeds may each hold only a part. What lies around matched words is then aligned word by word. Copies
of a whole text are told by its digest; only what they share with other texts is searched for.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.bpe import text_batches
from eventtally.llm.shared_values import key_filter, passes, shared_values
from eventtally.llm.tables import free, packed, staged, unpacked
from eventtally.llm.words import mix, word_hashes, words_of_all

#: Words per seed, and how many neighbouring words each of them but the first is picked from.
PICKED, CHOICE = 5, 6
TURN = np.uint64(0x9E3779B97F4A7C15)
#: Words that a seed spans at most.
SPAN = 1 + (PICKED - 1) * CHOICE
#: What a word between two matches costs, in matched words.
GAP_COST = 0.5
#: Where so many words in a row are equal, shorter runs elsewhere that hold some of them are chance.
SURE = 16
#: Shifts between two texts count only if so many words in a row agree somewhere.
FEW = 3
#: Seeds computed at a time.
STRIDE = 8192
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def seeds(words: np.ndarray) -> np.ndarray:
    """A hash of the seed that starts at each word."""
    count = len(words) - SPAN + 1
    if count > STRIDE:  # short stretches stay in the processor's cache
        return np.concatenate([seeds(words[at:at + STRIDE + SPAN - 1]) for at in range(0, count, STRIDE)])
    if count <= 0:
        return words[:0]
    found = mix(words[:count])
    for k in range(PICKED - 1):
        # The words picked so far decide which comes next, so no single word is picked everywhere.
        choice = ((words[at:at + count] ^ found) * TURN for at in range(1 + k * CHOICE, 1 + (k + 1) * CHOICE))
        found = (found ^ (found >> np.uint64(29))) * TURN + reduce(np.minimum, choice)
    return mix(found)


def _runs(words: np.ndarray, shared: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the runs of ``size`` words in which all seeds are ``shared``."""
    if len(words) < size:
        return words[:0], np.zeros(0, dtype=np.int64)
    alone = np.concatenate([[0], np.cumsum(~shared)])
    inside = max(0, size - SPAN + 1)
    at = np.flatnonzero(alone[inside:][:len(words) - size + 1] == alone[:len(words) - size + 1])
    if not len(at):
        return words[:0], at
    # Hashes of 2, 4, 8... words make up those of longer runs.
    level, width = mix(words), 1
    while 2 * width <= size:
        level, width = mix(level[:-width] * TURN + level[width:]), 2 * width
    return mix(level[at] * np.uint64(0xD6E8FEB86659FD93) + level[at + size - width]), at


def _seeds_of_all(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and seeds of all texts in a row, and where the words of each text end.

    Seeds that reach over the end of their text are zero.
    """
    words, ends = words_of_all(texts)
    found = np.concatenate([seeds(words), np.zeros(min(len(words), SPAN - 1), dtype=np.uint64)])
    for k in range(1, SPAN):
        at = ends - k
        found[at[(at >= 0) & (at >= np.append(0, ends[:-1]))]] = 0
    return words, found, ends


def _shared_seeds(docs: DataFrame) -> DataFrame:
    """The leading bits of seeds that different texts hold, as ``seed``; a few others slip in."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0

    def sown(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for texts in text_batches(batch["text"]):
                _, found, ends = _seeds_of_all(texts)
                parts = [np.unique(own[own != 0]) for own in np.split(found, ends[:-1])]
                names = np.array([zlib.crc32(t.encode("utf-8", "surrogatepass")) for t in texts])
                yield np.concatenate(parts), np.repeat(names, [len(p) for p in parts])

    return shared_values(docs.select("text"), sown, size).withColumnRenamed("value", "seed")


def _sightings(docs: DataFrame, least_words: int, shared: np.ndarray) -> DataFrame:
    """``id``, and hash and place of each shared seed in its text, as ``seeds`` and ``places``.

    Runs of ``least_words`` words in which all seeds are shared are among them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = 0
            for texts in text_batches(batch["text"]):
                words, found, ends = _seeds_of_all(texts)
                hit = passes(shared.value, found) & (found != 0)
                rows = []
                for k, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                    at = np.flatnonzero(hit[start:end])
                    if len(at):
                        runs, begins = _runs(words[start:end], hit[start:end - SPAN + 1], least_words)
                        rows.append((batch["id"].iloc[first + k], np.concatenate([found[start:end][at], runs]).view(np.int64),
                                     np.concatenate([at, begins])))
                first += len(texts)
                yield pd.DataFrame(rows, columns=["id", "seeds", "places"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(look, f"id {kind}, seeds array<long>, places array<int>")


def _marks(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Two bytes of each word's hash as ``marks``, for documents whose ``name`` passes the filter ``wanted``."""
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[passes(wanted.value, batch["name"].to_numpy())]
            marks = [word_hashes(t).astype("<u2").tobytes() for t in batch["text"]]
            yield batch[["id", "digest"]].assign(marks=pd.Series(marks, index=batch.index, dtype=object))

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "digest", "text", F.xxhash64("id").alias("name")).mapInPandas(mark, f"id {kind}, digest string, marks binary")


def _copies(docs: DataFrame) -> DataFrame:
    """``id``, ``other`` and ``digest`` of documents whose whole text the document ``other`` has too."""
    texts = docs.select("id", "digest")
    groups = texts.groupBy("digest").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other < last")
    return texts.join(groups.drop("last"), "digest").where("id <> other").select("id", "other", "digest").distinct()


def _first_holders(seen: DataFrame) -> DataFrame:
    """``seed``, its first holder ``other`` and the place ``to`` there, of seeds in several documents."""
    held = seen.groupBy("seed").agg(F.min("id").alias("other"), F.max("id").alias("last"), F.min_by("at", "id").alias("to"))
    return held.where("other < last").select("seed", "other", "to")


def chains(at: list[int], to: list[int], size: list[int]) -> list[list[int]]:
    """Collinear chains of matches (``size`` words at ``at`` and ``to``), best first, none sharing a match.

    Matches are sorted by ``at``. A chain scores its matched words less ``GAP_COST`` per word skipped on
    either side. That cost splits into a part for each end, so the best predecessor is a prefix maximum
    over ``to``, which a Fenwick tree keeps.
    """
    order = sorted(range(len(at)), key=lambda k: (at[k], to[k]))
    place = {t: n + 1 for n, t in enumerate(sorted(set(to)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(place) + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    waiting: list[int] = []  # matches at the current `at` can't follow each other
    for n, k in enumerate(order):
        if waiting and at[waiting[0]] < at[k]:
            for w in waiting:
                value, slot = (score[w] + GAP_COST * (at[w] + to[w] + 2 * size[w]), w), place[to[w]]
                while slot < len(tree):
                    tree[slot] = max(tree[slot], value)
                    slot += slot & -slot
            waiting = []
        best, slot = (0.0, -1), place[to[k]] - 1
        while slot > 0:
            best = max(best, tree[slot])
            slot -= slot & -slot
        joined = best[0] - GAP_COST * (at[k] + to[k]) if best[1] >= 0 else 0.0
        # Overlapping matches would earn their common words twice.
        overlap = max(0, at[best[1]] + size[best[1]] - at[k], to[best[1]] + size[best[1]] - to[k]) if best[1] >= 0 else 0
        joined -= (1 + 2 * GAP_COST) * overlap
        score[k] = size[k] + max(joined, 0.0)
        before[k] = best[1] if joined > 0 else -1
        waiting.append(k)
    used, found = [False] * len(at), []
    for k in sorted(range(len(at)), key=lambda k: -score[k]):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = before[k]
        if chain:
            found.append(chain[::-1])
    return found


def _regions(at: np.ndarray, to: np.ndarray, least_words: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Where to align two documents: start and end in both, around each chain of matches.

    The last two figures say how far apart equal words may lie, counted from the starts.
    """
    shift = to - at
    order = np.lexsort((at, shift))
    at, shift = at[order], shift[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (np.diff(at) > SPAN)]))
    starts, ends = at[new], at[np.append(new[1:], len(at)) - 1] + SPAN
    near = least_words // 2 + 1
    reach = least_words + near
    aims, sizes = (starts + shift[new]).tolist(), (ends - starts).tolist()
    starts, seen = starts.tolist(), set()
    for chain in chains(starts, aims, sizes):
        first, last = chain[0], chain[-1]
        region = starts[first], starts[last] + sizes[last], aims[first], aims[last] + sizes[last]
        # A text that loops has a chain for each turn; those side by side lie in the same region.
        turn = tuple(x // near for x in region)
        if turn not in seen:
            seen.add(turn)
            begin, aim = max(0, region[0] - reach), max(0, region[2] - reach)
            shifts = [aims[k] - starts[k] - aim + begin for k in chain]
            yield begin, region[1] + reach, aim, region[3] + reach, min(shifts) - near, max(shifts) + near


def _equal_runs(a: np.ndarray, b: np.ndarray, low: int, high: int,
                least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start in both and size of the equal runs of words whose places differ by ``low`` to ``high``."""
    if not len(a) or not len(b):
        return (np.zeros(0, dtype=np.int64),) * 3
    low, high = max(low, 1 - len(a)), min(high, len(b) - 1)
    padded = np.full(len(a) + max(high, 0) + max(-low, 0) + 1, -1, dtype=np.int32)
    padded[max(-low, 0):][:len(b)] = b[:len(padded) - max(-low, 0)]
    starts, shifts, sizes = [], [], []
    step = max(1, 4_000_000 // (len(a) + 2))  # keeps the table of comparisons small
    for first in range(low, high + 1, step):
        count = min(step, high + 1 - first)
        beside = np.lib.stride_tricks.sliding_window_view(padded[first + max(-low, 0):], len(a))[:count]
        same = np.zeros((count, len(a) + 2), dtype=bool)
        same[:, 1:-1] = beside == a
        flat = same.ravel()
        edges = np.flatnonzero(flat[1:] != flat[:-1])
        starts.append(edges[::2] % (len(a) + 2))
        shifts.append(edges[::2] // (len(a) + 2) + first)
        sizes.append(edges[1::2] - edges[::2])
    if not starts:
        return (np.zeros(0, dtype=np.int64),) * 3
    at, shift, size = map(np.concatenate, (starts, shifts, sizes))
    order = np.lexsort((-size, at))
    at, shift, size = at[order], shift[order], size[order]

    def within(least: int) -> np.ndarray:
        """Whether a run of ``least`` words or more holds all words of this one."""
        reached = np.maximum.accumulate(np.where(size >= least, at + size, 0))
        return at + size <= np.concatenate([[0], reached[:-1]])

    # Where texts agree by more than chance, they do so for a few words in a row.
    agreeing = np.isin(shift, np.unique(shift[size >= FEW]))
    keep = agreeing & ~(within(least_words) | within(SURE) & (size < SURE))
    return at[keep], (at + shift)[keep], size[keep]


def aligned(a: np.ndarray, b: np.ndarray, low: int, high: int, least_words: int,
            similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Passages of two texts: start and end in both, and the share of equal words."""
    at, to, size = (x.tolist() for x in _equal_runs(a, b, low, high, least_words))
    for chain in chains(at, to, size):
        if at[chain[-1]] + size[chain[-1]] - at[chain[0]] < least_words:
            continue
        rows, here, there = [], 0, 0
        for k in chain:
            cut = max(0, here - at[k], there - to[k])  # words that the run before has already
            if size[k] > cut:
                here, there = at[k] + size[k], to[k] + size[k]
                rows.append((at[k] + cut, to[k] + cut, size[k] - cut))
        start, aim, words = np.array(rows).T
        end, until, total = start + words, aim + words, np.cumsum(words)
        k = 0
        while k < len(rows) and end[-1] - start[k] >= least_words:
            span = np.maximum(end[k:] - start[k], until[k:] - aim[k])
            share = (total[k:] - total[k] + words[k]) / span
            good = np.flatnonzero((share >= similarity - 1e-9) & (end[k:] - start[k] >= least_words))
            if len(good):
                last = k + int(good[-1])
                yield int(start[k]), int(end[last]), int(aim[k]), int(until[last]), float(share[good[-1]])
                k = last
            k += 1


def _covering(found: list[tuple]) -> list[tuple]:
    """The passages (start, end, ...) of a pair of documents without those whose words others of them hold."""
    kept: list[tuple] = []
    for one in sorted(found, key=lambda p: (p[0], -p[1])):
        if kept and one[1] <= kept[-1][1]:
            continue
        while len(kept) > 1 and one[0] <= kept[-2][1]:
            kept.pop()
        kept.append(one)
    return kept


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                    similarity: float = 0.8) -> DataFrame:
    """One row per passage of a document that an earlier document holds too.

    ``start_word`` and ``end_word`` bound it in the document ``id_col``, ``other_start`` and
    ``other_end`` in ``other_id``, which has the smaller id; ``similarity`` is the share of equal words.
    Passages have ``least_words`` words or more. Words are what white space separates; A-Z equal a-z.
    Exact passages are always found, edited ones nearly always. Each place where a document repeats a
    passage has its own row. Documents without id or text hold none. Rows that repeat an id count as one
    document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.where("id is not null and text is not null")
    rows = rows.withColumn("digest", F.md5("text"))
    copies = staged(_copies(rows), "copies")
    rows, digests = rows.drop("digest"), rows
    shared = staged(_shared_seeds(rows), "shared-seeds")
    sightings = staged(_sightings(rows, least_words, key_filter(shared, "seed")), "sightings")
    free(shared)
    seen = sightings.select("id", F.explode(F.arrays_zip("seeds", "places")).alias("seen")).select(
        F.col("seen.seeds").alias("seed"), "id", F.col("seen.places").alias("at"))
    # One row per pair of documents, each match in one number.
    holders = staged(_first_holders(seen), "first-holders")
    matches = seen.join(holders, "seed").where("id <> other").groupBy("id", "other").agg(
        F.collect_list(F.expr("shiftleft(cast(at as long), 32) + to")).alias("matches"))
    matches = matches.join(copies, ["id", "other"], "left_anti")

    def chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            regions = [list(_regions(m >> 32, m & 0xFFFFFFFF, least_words)) for m in batch["matches"]]
            yield batch[["id", "other"]].assign(regions=pd.Series(regions, index=batch.index, dtype=object))

    kind = rows.schema["id"].dataType.simpleString()
    regions = around = staged(matches.mapInPandas(chained, f"id {kind}, other {kind}, regions array<struct<"
                                                  "begin:int,end:int,aim:int,until:int,low:int,high:int>>"), "regions")
    free(sightings, holders)
    wanted = regions.select("id").union(regions.select("other")).union(copies.select("other")).distinct()
    documents = staged(_marks(digests, key_filter(wanted.select(F.xxhash64("id").alias("name")), "name")), "marks")
    marks = documents.groupBy("id").agg(F.collect_set("marks").alias("marks")).select("id", F.explode("marks").alias("marks"))

    def cut(start: str, end: str) -> Column:
        return F.expr(f"transform(regions, r -> substring(marks, 2 * r.{start} + 1, 2 * (r.{end} - r.{start})))")

    regions = regions.join(marks, "id").select("id", "other", "regions", cut("begin", "end").alias("here"))
    regions = regions.join(marks.withColumnRenamed("id", "other"), "other").select("id", "other", "regions", "here", cut("aim", "until").alias("there"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for one, other, regions, here, there in batch.itertuples(index=False):
                found = []
                for r, a, b in zip(regions, here, there):
                    begin, aim = r["begin"], r["aim"]
                    passages = aligned(np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2"), r["low"], r["high"], least_words, similarity)
                    found += [(begin + s, begin + e, aim + t, aim + u, share) for s, e, t, u, share in passages]
                out += [(one, other, *p) for p in _covering(found)]
            yield pd.DataFrame(out, columns=["id", "other_id", "start_word", "end_word", "other_start", "other_end", "similarity"])

    found = regions.mapInPandas(compared, f"id {kind}, other_id {kind}, start_word int, end_word int, other_start int, "
                                          "other_end int, similarity double")
    size = F.expr("cast(length(marks) div 2 as int)")
    whole = copies.join(documents.select(F.col("id").alias("other"), "digest", size.alias("size")).distinct(), ["other", "digest"])
    whole = whole.where(F.col("size") >= least_words).select(
        "id", "other", F.lit(0), "size", F.lit(0), "size", F.lit(1.0))
    found = staged(found.union(whole).withColumnRenamed("id", id_col), "passages")
    free(copies, around, documents)
    return found


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the given passages cut from their texts; all rows and columns stay."""
    cuts = passages.groupBy(F.col(id_col).alias("id")).agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("cuts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, c) for t, c in zip(texts, cuts)], dtype=object)

    rows = packed(docs, id=id_col, text=text_col).join(cuts, "id", "left")
    rows = rows.withColumn("text", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(cut("text", "cuts")))
    return unpacked(rows.withColumnRenamed("text", text_col), text_col).select(*docs.columns)


def _cut(text: str | None, cuts: list | None) -> str | None:
    if text is None or cuts is None:
        return text
    spans = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in sorted((c["start_word"], c["end_word"]) for c in cuts):
        kept.append(text[at:max(at, spans[start][0])])
        at = max(at, spans[end - 1][1])
    return "".join([*kept, text[at:]]).strip()
