"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its hashed character n-grams, scaled to length 1. Each language has a
few centroids, found by spherical k-means over a sample of its labelled texts, so that one language
can hold several kinds of text. A text gets the language of the centroid with the largest cosine.
Texts further from it than almost all labelled texts of that language are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.ngrams import hashed_counts
from eventtally.llm.tables import packed, unpacked

SIZES = (2, 3)
BITS = 12
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``centroids[k]`` belongs to ``langs[k]`` and accepts cosines from ``least[k]``."""

    langs: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine (0 to 1) and whether the text lies too far from the language."""
        if not self.langs or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ _vector(text, self.idf)
        k = int(np.argmax(cosines))
        return self.langs[k], float(min(max(cosines[k], 0.0), 1.0)), bool(cosines[k] < self.least[k])


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(hashed_counts(text, SIZES, BITS, FOLD)) * idf
    return (v / max(np.linalg.norm(v), 1e-12)).astype(np.float32)


def _fold() -> np.ndarray:
    """Letters to lower case, everything else to a blank: digits and marks carry no language."""
    chars = [chr(c) for c in range(0x2000)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in chars], dtype=np.uint32)


FOLD = _fold()


def _clusters(vectors: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids and the cluster of each vector."""
    centers = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(12):
        own = np.argmax(vectors @ centers.T, axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centers[c] for c in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centers, np.argmax(vectors @ centers.T, axis=1)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          per_lang: int = 300, centroids: int = 4, rejected: float = 0.001, seed: int = 0) -> LanguageModel:
    """Fits the model to about ``per_lang`` labelled texts of each language, drawn by a hash of the id.

    Rows without text or language teach nothing. ``rejected`` is the share of a centroid's own texts
    that lies beyond its rejection distance. Only the sample's n-gram counts reach the driver.
    """
    rows = packed(labelled, lang=F.col(lang_col).cast("string"), text=text_col, id=F.col(id_col).cast("string"))
    rows = rows.select("lang", "text", "id").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    per = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(per), "lang").where(draw * F.col("n") < per_lang).select("lang", "id", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [np.minimum(hashed_counts(t, SIZES, BITS, FOLD), 2**31 - 1) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "id": batch["id"],
                                "counts": [c.astype("<i4").tobytes() for c in counts]})

    got = sample.mapInPandas(counted, "lang string, id string, counts binary").toPandas()
    got = got.sort_values(["lang", "id", "counts"], ignore_index=True)
    if got.empty:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros(0), np.zeros(1 << BITS))
    counts = np.stack([np.frombuffer(c, "<i4") for c in got["counts"]])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    vectors = np.log1p(counts) * idf
    vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    rng, langs, centers, least = np.random.default_rng(seed), [], [], []
    for lang, at in got.groupby("lang").indices.items():
        found, own = _clusters(vectors[at], centroids, rng)
        cosines = vectors[at] @ found.T
        for c in range(len(found)):
            langs.append(lang)
            centers.append(found[c])
            members = cosines[own == c, c]
            least.append(np.quantile(members, rejected) if len(members) else 1.0)
    return LanguageModel(langs, np.stack(centers), np.array(least), idf)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Replaces the text by ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null text or one without a letter is ``und`` with score 0 and rejected. So is every text if the
    model learned no language. Other columns stay, except ones named like the added three.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.nearest(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"),
        predict(F.col(text_col)).alias("found"))
    return unpacked(rows.select("row", "found.*"), "lang_pred", "score", "rejected")
