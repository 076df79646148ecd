"""A quality classifier that needs no labels, only heuristics that are right more often than not.

Each heuristic votes for or against a text or abstains. Expectation maximisation finds how reliable
each one is from how they agree over the whole corpus. The resulting probability of good quality is
the label from which a linear scorer over hashed n-grams learns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.ngrams import BLOCK, code_points, hashed_counts
from eventtally.llm.tables import unpacked
from eventtally.llm.words import word_hashes

BITS, SIZES = 12, (2, 3)
#: Figures of a text that the heuristics read, each from 0 to 1.
FIGURES = ("symbols", "capitals", "letters", "repeats", "distinct", "bars")
#: Per heuristic: the figure, and where it votes for bad and for good. Between the two it abstains.
HEURISTICS = (
    ("symbols", 0.03, 0.01),   # marks that prose hardly uses
    ("capitals", 0.30, 0.10),  # shouting
    ("letters", 0.60, 0.75),   # too few letters among the visible characters
    ("repeats", 0.20, 0.05),   # words that repeat the one before
    ("distinct", 0.10, 0.30),  # few different words for the length
    ("bars", 0.01, 0.002),     # lists and menus
)
GOOD, BAD, NO_VOTE = 2, 1, 0
_SYMBOLS = np.isin(np.arange(128), [ord(c) for c in "!#$%&*+<=>@[]^_`{|}~\\"])
_KINDS = np.array([(c.isupper() << 1) | c.isalpha() for c in map(chr, range(0x2000))], dtype=np.uint8)


def figures(text: str) -> np.ndarray:
    """``FIGURES`` of the whole text; an empty one has no letters and nothing else."""
    seen = letters = capitals = symbols = bars = 0
    for at in range(0, len(text), BLOCK):
        points = code_points(text[at:at + BLOCK])
        kinds = np.where(points < len(_KINDS), _KINDS[np.minimum(points, len(_KINDS) - 1)], 1)
        seen += int((points > 32).sum())
        letters += int((kinds & 1).sum())
        capitals += int((kinds >> 1).sum())
        symbols += int(_SYMBOLS[points[points < 128]].sum())
        bars += int((points == 124).sum())
    words = word_hashes(text)
    n = max(len(words), 1)
    # Long texts use fewer new words; the root makes the share comparable.
    distinct = min(1.0, len(np.unique(words)) / n * max(1.0, np.sqrt(n / 200)))
    return np.array([symbols / max(seen, 1), capitals / max(letters, 1), letters / max(seen, 1),
                     float((words[1:] == words[:-1]).sum()) / n, distinct, bars / max(seen, 1)])


def votes(found: np.ndarray) -> np.ndarray:
    """One vote per heuristic."""
    out = np.zeros(len(HEURISTICS), dtype=np.int64)
    for k, (name, bad, good) in enumerate(HEURISTICS):
        value, sign = found[FIGURES.index(name)], 1 if bad > good else -1
        out[k] = BAD if sign * value >= sign * bad else GOOD if sign * value <= sign * good else NO_VOTE
    return out


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good quality per vote pattern, and each heuristic's accuracy on good and bad texts.

    Starts from the share of votes for good. Accuracies are kept above one half, so the classes can't
    swap, and smoothed by one vote each way.
    """
    cast = patterns != NO_VOTE
    good = (0.5 + (patterns == GOOD).sum(axis=1)) / (1.0 + cast.sum(axis=1))
    right = np.full((2, patterns.shape[1]), 0.5)
    for _ in range(rounds):
        prior = np.clip((good * counts).sum() / max(counts.sum(), 1), 0.01, 0.99)
        for label, weight, vote in ((1, good * counts, GOOD), (0, (1 - good) * counts, BAD)):
            agree = (weight[:, None] * (patterns == vote)).sum(axis=0)
            right[label] = np.clip((agree + 1) / ((weight[:, None] * cast).sum(axis=0) + 2), 0.5, 0.999)
        odds = np.log(prior / (1 - prior)) + np.where(
            patterns == GOOD, np.log(right[1] / (1 - right[0])),
            np.where(patterns == BAD, np.log((1 - right[1]) / right[0]), 0.0)).sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return good, right


def _features(text: str, found: np.ndarray) -> np.ndarray:
    """Hashed n-gram frequencies, the heuristics' figures, and a constant."""
    counts = np.sqrt(hashed_counts(text, SIZES, BITS))
    return np.concatenate([counts / max(np.linalg.norm(counts), 1.0), found, [1.0]]).astype(np.float32)


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0 for a text without a visible character."""
        if text is None or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(_features(text, figures(text)) @ self.weights, -50, 50))))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps."""
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    y, step = y.astype(np.float32), np.float32(4 / (np.square(x).sum(axis=1).max() + penalty))
    for k in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - y) / len(x) + np.float32(penalty) * ahead
        new = ahead - step * slope
        w, ahead = new, new + np.float32(k / (k + 3)) * (new - w)
    return w


def _patterns(texts: DataFrame) -> DataFrame:
    """How many texts (``n``) have each ``pattern`` of votes; those without a visible character have -1.

    A filter on the pattern would make Spark vote twice on every text, in a second Python worker for each
    task. Workers stay, so later steps would have that much less memory.
    """
    @F.pandas_udf("long")
    def pattern(column: pd.Series) -> pd.Series:
        places = 3 ** np.arange(len(HEURISTICS))
        return pd.Series([int(votes(figures(t)) @ places) if t.strip() else -1 for t in column], dtype="int64")

    return texts.select(pattern("text").alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))


def train(docs: DataFrame, text_col: str = "text", sample: int = 3000, seed: int = 0) -> Scorer:
    """Weighs the heuristics on all texts, then fits the scorer to about ``sample`` of them.

    Half of the sample comes from texts that are more likely bad than good, if there are as many. Only
    counts of vote patterns and the sample's features reach the driver. Copies of a text are drawn
    together and count once in the sample, so a popular text can't fill it. Texts without a visible
    character teach nothing; without any text the scorer gives every text one half.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.length(F.trim("text")) > 0)
    base = len(HEURISTICS)
    seen = _patterns(texts).orderBy("pattern").toPandas()
    seen = seen[seen["pattern"] >= 0]
    if seen.empty:
        return Scorer(np.zeros((1 << BITS) + len(FIGURES) + 1))
    patterns = seen["pattern"].to_numpy()[:, None] // 3 ** np.arange(base) % 3
    counts = seen["n"].to_numpy(dtype=np.float64)
    good, _ = posteriors(patterns, counts)
    label = dict(zip(seen["pattern"].tolist(), good.tolist()))
    of_class = [counts[good < 0.5].sum(), counts[good >= 0.5].sum()]
    share = [min(1.0, sample / 2 / max(n, 1)) for n in of_class]

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, seen = 3 ** np.arange(base), set()
        for batch in batches:
            rows = []
            for text, draw in zip(batch["text"], batch["draw"]):
                if draw >= max(share) or draw in seen or not text.strip():
                    continue
                seen.add(draw)
                found = figures(text)
                y = label.get(int(votes(found) @ places), 0.5)
                if draw < share[y >= 0.5]:
                    rows.append((draw, y, _features(text, found).tobytes()))
            yield pd.DataFrame(rows, columns=["draw", "good", "features"])

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(1 << 53)).alias("draw")
    got = texts.select("text", uniform).mapInPandas(drawn, "draw double, good double, features binary").dropDuplicates(["draw"]).toPandas()
    got = got.sort_values(["draw", "features"], ignore_index=True)
    if got.empty:
        return Scorer(np.zeros((1 << BITS) + len(FIGURES) + 1))
    return Scorer(fit(np.stack([np.frombuffer(f, np.float32) for f in got["features"]]), got["good"].to_numpy()))


def score(docs: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """Adds ``quality`` (0 to 1); null and blank texts get 0. An input column ``quality`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return unpacked(docs.select(F.struct("*").alias("row"), scored(text_col).alias("quality")), "quality")
