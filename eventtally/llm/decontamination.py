"""Finds benchmark items inside documents, also after small edits.

Texts are sequences of words. A random walk over a sequence repeats some of its words and so turns
edits into few differing places (CGK embedding). Walks start at every word of a document. A few
sampled places of a walk form a key. A window whose key equals an item's is a candidate, and an
alignment then gives its exact number of edits. Walks and samples are repeated until simulated edits
of the items themselves are found at the wanted rate.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.bpe import text_batches

WORD = re.compile(r"\w+")
#: Items searched for at a time. Their words and keys are what each executor holds.
BLOCK = 5000
#: Places sampled from a walk per key, and keys taken from each walk.
SAMPLED, KEYS_PER_WALK = 3, 12


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass
class Band:
    """Items of similar length, and the walks that find them."""

    items: list[int]
    shortest: int
    edits: int  # the most that any of its items may have
    walks: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # moves per step and word; samples
    tables: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # sorted keys and their items


class Finder:
    """Finds the items in texts with at most ``1 - similarity`` of their words edited."""

    def __init__(self, items: list[tuple[object, str | None]], similarity: float, least_words: int, recall: float,
                 seed: int = 0):
        found = [(name, words) for name, text in items if len(words := words_of(text)) >= least_words]
        self.names = [name for name, _ in found]
        self.ids = {w: k + 1 for k, w in enumerate(sorted({w for _, words in found for w in words}))}  # 0: any other
        self.items = [np.array([self.ids[w] for w in words]) for _, words in found]
        self.most = [int((1 - similarity) * len(words) + 1e-9) for words in self.items]
        self.pairs = np.zeros(1 << 24, dtype=bool)  # hashed pairs of neighbouring words that items hold
        for words in self.items:
            self.pairs[self._pair(words)] = True
        self.bands = self._banded()
        rng = np.random.default_rng(seed)
        for band in self.bands:
            self._prepare(band, recall, rng)

    def _banded(self) -> list[Band]:
        order, bands = sorted(range(len(self.items)), key=lambda k: len(self.items[k])), []
        for k in order:
            if not bands or len(self.items[k]) > 1.3 * bands[-1].shortest:
                bands.append(Band([], len(self.items[k]), 0))
            bands[-1].items.append(k)
            bands[-1].edits = max(bands[-1].edits, self.most[k])
        return bands

    @staticmethod
    def _pair(words: np.ndarray) -> np.ndarray:
        return (words[:-1] * 0x9E3779B1 + words[1:] * 0x85EBCA6B) >> 7 & 0xFFFFFF

    @staticmethod
    def _keys(words: np.ndarray, starts: np.ndarray, walk: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """One key per sample and start: the words at the sampled steps of the walk."""
        moves, samples = walk
        at, seen = starts.copy(), {}
        wanted = set(samples.ravel().tolist())
        for step in range(int(samples.max()) + 1):
            here = words[at]
            if step in wanted:
                seen[step] = here.astype(np.int64)
            at += moves[step, here]
        keys = []
        for sample in samples:
            key = np.zeros(len(starts), dtype=np.int64)
            for step in sample.tolist():
                key = key * (moves.shape[1] + 1) + seen[step]
            keys.append(key)
        return np.stack(keys)

    def _edited(self, item: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
        """A copy of the item with random words dropped, added and replaced."""
        words = item.tolist()
        for kind in rng.integers(0, 3, edits):
            at = int(rng.integers(0, len(words)))
            words[at:at + (kind != 1)] = [] if kind == 0 else [0]
        return np.array(words or [0])

    def _prepare(self, band: Band, recall: float, rng: np.random.Generator) -> None:
        """Adds walks until ``recall`` of simulated copies, edited as much as allowed, share a key."""
        tried = rng.choice(band.items, 200)
        copies = [self._edited(self.items[k], self.most[k], rng) for k in tried]
        steps = max(2 * SAMPLED, int(1.5 * band.shortest))
        pad = np.zeros(steps + 1, dtype=np.int64)

        def laid(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            starts = np.cumsum([0, *(len(r) + len(pad) for r in rows[:-1])])
            return np.concatenate([x for r in rows for x in (r, pad)]), starts

        own, edited = laid([self.items[k] for k in band.items]), laid(copies)
        place = {k: n for n, k in enumerate(band.items)}
        source, hit = np.array([place[k] for k in tried]), np.zeros(len(tried), dtype=bool)
        while hit.mean() < recall and len(band.walks) < 64:
            moves = rng.integers(0, 2, (steps, len(self.ids) + 1), dtype=np.int8)
            samples = np.stack([np.sort(rng.choice(steps, SAMPLED, replace=False)) for _ in range(KEYS_PER_WALK)])
            band.walks.append((moves, samples))
            keys = self._keys(*own, band.walks[-1])
            hit |= (keys[:, source] == self._keys(*edited, band.walks[-1])).any(axis=0)
            for row in keys:
                order = np.argsort(row, kind="stable")
                band.tables.append((row[order], np.array(band.items)[order]))

    def _candidates(self, words: np.ndarray, band: Band) -> np.ndarray:
        """Pairs of start and item that share a key."""
        # An edit breaks two pairs of neighbouring words at most, so a copy keeps the others.
        kept = min(len(self.items[k]) - 1 - 2 * self.most[k] for k in band.items)
        reach = max(len(self.items[k]) + self.most[k] for k in band.items)
        before = np.concatenate([[0], np.cumsum(self.pairs[self._pair(words)])])
        ends = np.minimum(np.arange(len(words)) + reach - 1, len(before) - 1)
        starts = np.flatnonzero(before[ends] - before[:len(words)] >= max(kept, 0))
        padded, pairs = np.concatenate([words, np.zeros(2 * band.shortest + 2, dtype=np.int64)]), []
        for w, walk in enumerate(band.walks):
            for k, keys in enumerate(self._keys(padded, starts, walk)):
                known, items = band.tables[w * KEYS_PER_WALK + k]
                low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
                at = np.flatnonzero(high > low)
                times = (high - low)[at]
                offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                pairs.append(np.stack([np.repeat(starts[at], times), items[np.repeat(low[at], times) + offset]], axis=1))
            if sum(map(len, pairs)) > 1_000_000:
                pairs = [np.unique(np.concatenate(pairs), axis=0)]
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), dtype=np.int64)

    def _aligned(self, words: np.ndarray, document: np.ndarray, starts: np.ndarray, item: int) -> np.ndarray:
        """Start, fewest edits and end of the copies of the item that begin at or just after ``starts``."""
        query, most = self.items[item], self.most[item]
        at = starts[:, None] + np.arange(len(query) + most)
        inside = at < len(words)
        at = np.where(inside, at, 0)
        text = np.where(inside & (document[at] == document[starts][:, None]), words[at], 0)
        of_item = np.zeros(len(self.ids) + 1, dtype=bool)
        of_item[query] = True
        likely = of_item[text].sum(axis=1) >= len(query) - most  # a copy has so many of the item's words
        text, starts = text[likely], starts[likely]
        width = np.arange(text.shape[1] + 1)
        cost = np.zeros((len(starts), len(width)), dtype=np.int32)  # a copy may start anywhere
        for k, word in enumerate(query):
            new = np.empty_like(cost)
            new[:, 0] = k + 1
            np.minimum(cost[:, :-1] + (text != word), cost[:, 1:] + 1, out=new[:, 1:])
            cost = np.minimum.accumulate(new - width, axis=1) + width
        end = cost.argmin(axis=1)
        edits = cost[np.arange(len(starts)), end]
        return np.stack([starts, edits, starts + end], axis=1)[edits <= most]

    def find(self, texts: list[str]) -> Iterator[tuple[int, object, int, int]]:
        """Text number, item name, edits and the word after the copy's last, once per item and text."""
        rows = [np.fromiter(map(self.ids.get, words_of(t), repeat(0)), dtype=np.int64) for t in texts]
        words = np.concatenate(rows)
        document = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        first = np.cumsum([0, *map(len, rows)])
        for band in self.bands:
            pairs = self._candidates(words, band)
            pairs = pairs[np.argsort(pairs[:, 1], kind="stable")]
            for part in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 1])) + 1) if len(pairs) else []:
                item, best = int(part[0, 1]), {}
                for at in range(0, len(part), 2000):
                    for start, edits, end in self._aligned(words, document, part[at:at + 2000, 0], item).tolist():
                        text = int(document[start])
                        best[text] = min(best.get(text, (edits, end)), (edits, end))
                for text, (edits, end) in sorted(best.items()):
                    yield text, self.names[item], edits, end - int(first[text])


def _finders(benchmark: DataFrame, item_col: str, text_col: str, similarity: float, least_words: int,
             recall: float) -> Iterator[Finder]:
    """One finder per block of at most about ``BLOCK`` items."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    blocks = -(-items.count() // BLOCK)
    block = F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1)))
    for k in range(blocks):
        rows = sorted(map(tuple, items.where(block == k).collect()), key=repr)
        yield Finder(rows, similarity, least_words, recall)


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8, least_words: int = 8,
          recall: float = 0.95) -> DataFrame:
    """One row per document and item found in it: both ids, ``edits``, and ``end_word`` of the best copy.

    Words are runs of letters, digits and underscores in lower case. An item counts as found if at
    most ``1 - similarity`` of its words were dropped, added or replaced. At least ``recall`` of copies
    edited that much are found; closer ones more often, exact ones always. Items of fewer than
    ``least_words`` words could be chance and aren't searched for. Null and empty texts hold nothing.
    Repeated rows are reported each; equal items under several ids, too.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    own = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {own}, `{item_col}` {kind}, edits int, end_word long"
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    found = docs.sparkSession.createDataFrame([], schema)
    for finder in _finders(benchmark, item_col, item_text_col, similarity, least_words, recall):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = 0
                for texts in text_batches(batch["text"]):
                    hits = [(batch["id"].iloc[at + k], *hit) for k, *hit in shared.value.find(texts)]
                    yield pd.DataFrame(hits, columns=[id_col, item_col, "edits", "end_word"])
                    at += len(texts)

        found = found.unionAll(narrow.mapInPandas(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", similarity: float = 0.8, least_words: int = 8,
                  recall: float = 0.95) -> DataFrame:
    """The documents in which ``leaks`` finds no item; those without text stay."""
    for finder in _finders(benchmark, item_col, item_text_col, similarity, least_words, recall):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(finder))(F.col(text_col)))
    return docs


def _clean(shared: Broadcast) -> Callable[[Column], Column]:
    """Whether a text holds none of the shared finder's items."""

    @F.pandas_udf("boolean")
    def clean(column: pd.Series) -> pd.Series:
        leaked, at = np.zeros(len(column), dtype=bool), 0
        for texts in text_batches(column):
            leaked[[at + k for k, *_ in shared.value.find(texts)]] = True
            at += len(texts)
        return pd.Series(~leaked)

    return clean
