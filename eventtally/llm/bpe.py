"""Byte-level BPE with a given vocabulary of ranked byte strings.

A text is split by a pattern, and each piece is merged on its own. Equal pieces are merged once per
batch. Pieces of similar length form the rows of a padded matrix of token ids. In each round every
row merges its leftmost pair of minimum rank; then rows without a pair left are taken out.
"""

from __future__ import annotations

import base64
import heapq
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import unpacked

#: How texts are split before merging: contractions, then runs of letters, digits, marks and blanks.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _narrow_pattern(below: int) -> re.Pattern:
    """``PATTERN`` for texts of characters below ``below``, with every class written out.

    The standard library's matcher has no character properties, but is more than twice as fast.
    """
    chars = [chr(c) for c in range(below)]
    letters, numbers = ("".join(c for c in chars if unicodedata.category(c)[0] == kind) for kind in "LN")
    blanks = re.escape("".join(c for c in chars if regex.match(r"\p{White_Space}", c)))
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?(?:[{letters}]+|[{numbers}]+|[^{blanks}{letters}{numbers}]+)"
                      rf"|[{blanks}]+(?![^{blanks}])|[{blanks}]+")


BELOW = 0x250
#: Pieces of more bytes than this are merged with a heap: one merge a round would take too many rounds.
LONGEST_ROW = 128
#: Distinct pieces remembered per task.
REMEMBERED = 100_000
NONE = np.iinfo(np.int32).max


class Encoder:
    """Encodes and decodes with ``vocabulary``: each token's bytes and its rank, which is its id."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.ranks = vocabulary
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, rank in vocabulary.items():
            self.tokens[rank] = token
        self.texts = [str(i) for i in range(len(self.tokens))]
        self.byte_ids = np.array([vocabulary[bytes([b])] for b in range(256)], dtype=np.int64)
        self._index_pairs()
        self.pattern, self.narrow = regex.compile(PATTERN), _narrow_pattern(BELOW)
        self.wide = re.compile(f"[^\0-{chr(BELOW - 1)}]")
        self.known: dict[str, bytes] = {}  # each piece's ids as 32-bit integers

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        """Reads lines of base64 token and rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _index_pairs(self) -> None:
        """A hash table from each pair of ids whose joined bytes are a token to that token's rank."""
        pairs = [(self.ranks[t[:k]] << 32 | self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self.bits = max(4, (8 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NONE, dtype=np.int32)
        keys, values = (np.array(x, dtype=np.int64) for x in (zip(*pairs) if pairs else ((), ())))
        slots, self.probes = self._slot(keys), 1
        while len(keys):  # each free slot takes one pair; the others try the next slot
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            mine = self.keys[slots] == keys
            self.values[slots[mine]] = values[mine]
            keys, values, slots = keys[~mine], values[~mine], (slots[~mine] + 1) & ((1 << self.bits) - 1)
            self.probes += bool(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges to, ``NONE`` where there is none."""
        keys = left << 32 | right
        slots = self._slot(keys)
        at = self.keys[slots]
        found = np.where(at == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((at != keys) & (at != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            at = self.keys[slots[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (at != -1)]
        return found

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Merges pieces of similar length side by side."""
        n, lengths = len(pieces), np.array([len(p) for p in pieces])
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        ids = np.zeros((n, width), dtype=np.int64)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = np.full((n, width), NONE, dtype=np.int32)  # of the pair that starts at each column
        pair = inside[:, 1:]
        ranks[:, :-1][pair] = self.pair_ranks(ids[:, :-1][pair], ids[:, 1:][pair])
        rows, done = np.arange(n), [b""] * n
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of equal ranks
            each = np.arange(len(rows))
            best = ranks[each, at]
            over = best == NONE
            if over.any():
                made, size = ids[over].astype("<i4").tobytes(), 4 * ids.shape[1]
                for k, (row, length) in enumerate(zip(rows[over].tolist(), lengths[over].tolist())):
                    done[row] = made[k * size:k * size + 4 * length]
                go = ~over
                rows, ids, ranks, lengths, at, best = rows[go], ids[go], ranks[go], lengths[go], at[go], best[go]
                if not len(rows):
                    break
                each = np.arange(len(rows))
            # Merge the pair at `at`: the columns after it move one to the left.
            width = ids.shape[1]
            source = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
            ids[each, at] = best
            ids = np.take_along_axis(ids, source, axis=1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            lengths = lengths - 1
            for column in (at - 1, at):  # only the two pairs with the new token change
                ok = (column >= 0) & (column + 1 < lengths)
                ranks[each[~ok & (column >= 0) & (column < width - 1)], column[~ok & (column >= 0) & (column < width - 1)]] = NONE
                ranks[each[ok], column[ok]] = self.pair_ranks(ids[each[ok], column[ok]], ids[each[ok], column[ok] + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, from a heap of pairs over a linked list."""
        ids: list[int] = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(k: int) -> int | None:
            return self.ranks.get(self.tokens[ids[k]] + self.tokens[ids[after[k]]]) if after[k] < len(ids) else None

        heap = [(r, k) for k in range(len(ids)) if (r := rank(k)) is not None]
        heapq.heapify(heap)
        while heap:
            r, k = heapq.heappop(heap)
            if ids[k] < 0 or rank(k) != r:
                continue  # one of its two tokens was merged meanwhile
            gone = after[k]
            ids[k], ids[gone], after[k] = r, -1, after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            for start in (before[k], k):
                if start >= 0 and (new := rank(start)) is not None:
                    heapq.heappush(heap, (new, start))
        return np.array([i for i in ids if i >= 0], dtype="<i4").tobytes()

    def learn(self, pieces: Iterable[str]) -> None:
        """Merges the pieces that aren't known yet, in matrices of similar length."""
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > LONGEST_ROW:
                self.known[piece] = self._merge_long(raw)
            else:
                names, raws = by_length.setdefault((len(raw) + 3) // 4, ([], []))
                names.append(piece)
                raws.append(raw)
        for names, raws in by_length.values():
            for at in range(0, len(names), 4096):
                self.known.update(zip(names[at:at + 4096], self._merge_rows(raws[at:at + 4096])))

    def split(self, text: str) -> list[str]:
        return (self.pattern if self.wide.search(text) else self.narrow).findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = list(map(self.split, texts))
        found = [list(map(self.known.get, pieces)) for pieces in split]
        gaps = [[k for k, ids in enumerate(row) if ids is None] if None in row else [] for row in found]
        new = {pieces[k] for pieces, row in zip(split, gaps) for k in row}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        self.learn(new)
        for pieces, row, missing in zip(split, found, gaps):
            for k in missing:
                row[k] = self.known[pieces[k]]
        return [np.frombuffer(b"".join(row), dtype="<i4") for row in found]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def text_batches(texts: pd.Series, most: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters; null becomes empty."""
    batch, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        batch.append(text)
        size += len(text)
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def with_encoder(docs: DataFrame, rank_file: str, text_col: str, of_text, returns: str) -> DataFrame:
    """Replaces the text by the columns that ``of_text(encoder, ids)`` makes from its token ids.

    The rank file goes to every executor through Spark, so only the driver has to see its path.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rpartition("/")[2]

    @F.pandas_udf(returns)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder.from_file(SparkFiles.get(name))
        for texts in batches:
            yield pd.DataFrame([of_text(encoder, ids) for batch in text_batches(texts) for ids in encoder.encode(batch)],
                               columns=columns)

    columns = [c.split()[0] for c in returns.split(", ")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"),
                       encoded(F.col(text_col)).alias("made"))
    return unpacked(rows.select("row", "made.*"), *columns)


def tokenize(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Replaces the text by ``token_ids``. A null or empty text has none; repeated rows are alike.

    Strings of special tokens are ordinary text. An input column ``token_ids`` is replaced.
    """
    return with_encoder(docs, rank_file, text_col, lambda encoder, ids: (ids,), "token_ids array<int>")
