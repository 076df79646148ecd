"""Hard negatives for contrastive training: the rows most like an anchor that have another label.

A search asks for the rows whose score with an anchor lies in a window, best first. It starts with a
threshold near the top of the window and lowers it until enough rows are found. A high threshold makes
the search cheap. The index is built by component: a row is left out of the lists of its last
components if their norm alone can't reach any threshold. Scores add up over the lists, and a row is
dropped as soon as the norms of what remains can't lift it over the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import staged
from eventtally.llm.vectors import matrix, whole_vectors
from eventtally.session import new_work_dir

#: Components may have up to this size, so that scores are exact as floats.
LARGEST = 1 << 22
#: Anchors searched in one pass over the table; this bounds what is broadcast (8 MB at 64 components).
BLOCK = 16_384
#: Anchors and rows compared at a time, and components per step.
TILE, ROWS, STEP = 512, 4096, 16
#: Pairs scored one by one at a time.
PAIRS = 65_536
#: Norms are rounded; this keeps bounds on the safe side.
ROUNDING = 1 + 1e-9


@dataclass(frozen=True)
class Windows:
    """Ranges of scores, sorted by ``anchor``; ``least`` is the current threshold in each."""

    number: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least: np.ndarray | None = None

    def without(self, numbers: np.ndarray) -> Windows:
        rest = ~np.isin(self.number, numbers)
        return Windows(self.number[rest], self.anchor[rest], self.low[rest], self.high[rest])


def _rest(x: np.ndarray) -> np.ndarray:
    """Per row, the norm of what follows each step of components; first of the whole row."""
    squares = np.add.reduceat(np.square(x), np.arange(0, x.shape[1], STEP), axis=1)
    rest = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * ROUNDING
    return np.concatenate([rest, np.zeros((len(x), 1))], axis=1)


def pairs_above(a: np.ndarray, x: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, row and score of all pairs that score ``least`` of the anchor or more."""
    rest_a, rest_x = _rest(a), _rest(x)
    reach = np.full(len(a), -np.inf)
    np.divide(least, rest_a[:, 0], out=reach, where=least > 0)
    # Where what is left of a row is shorter than this, no anchor needs it in the lists.
    steps = (rest_x[:, :-1] >= reach.min()).sum(axis=1)
    rows = np.argsort(-steps, kind="stable")[:np.count_nonzero(steps)]
    score = np.zeros((len(a), len(rows)))
    alive = np.zeros_like(score, dtype=bool)
    for k in range(int(steps.max(initial=0))):
        listed, part = np.count_nonzero(steps[rows] > k), slice(k * STEP, (k + 1) * STEP)
        score[:, :listed] += a[:, part] @ x[rows[:listed], part].T
        added = np.minimum(steps[rows], k + 1)
        alive = score + rest_a[:, added] * rest_x[rows, added] >= least[:, None]
        if np.count_nonzero(alive) * 32 <= alive.size:
            break
        some = alive.any(axis=0)
        rows, score, alive = rows[some], score[:, some], alive[:, some]
    one, other = np.nonzero(alive)
    for at in range(0, len(one), PAIRS):
        i, j = one[at:at + PAIRS], rows[other[at:at + PAIRS]]
        exact = np.einsum("ij,ij->i", a[i], x[j])
        good = exact >= least[i]
        yield i[good], j[good], exact[good]


def _best(window: np.ndarray, score: np.ndarray, rank: np.ndarray, count: int) -> np.ndarray:
    """Positions of each window's ``count`` highest scores; of equal ones, those of the lowest rank."""
    order = np.lexsort((rank, -score, window))
    ordered = window[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[place < count]


@dataclass
class Anchors:
    """A block of anchors: ids, labels, and vectors with the largest components first, as ``axes`` order them."""

    ids: np.ndarray
    labels: list
    vectors: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Anchors:
        vectors = np.zeros((len(rows), max(1, *(len(r.x) for r in rows))))
        for k, r in enumerate(rows):
            vectors[k, :len(r.x)] = r.x
        axes = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        return cls(np.array([*(r.id for r in rows), None], dtype=object)[:-1], [r.label for r in rows], vectors[:, axes], axes)


def _search(rows: DataFrame, anchors: Anchors, windows: Windows, count: int, alike: bool) -> DataFrame:
    """The best ``count`` rows above the threshold of each window: ``window``, ``rank``, ``other``, ``score``.

    ``alike`` asks for rows of the anchor's label, without the anchor itself; else for other labels.
    ``complete`` tells whether a lower threshold could find more for the window.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = shared.value
        codes = {label: k for k, label in enumerate(dict.fromkeys(anchors.labels))}
        own = np.array([codes[x] for x in anchors.labels])
        searched, first = np.unique(windows.anchor, return_index=True)
        end = np.append(first[1:], len(windows.anchor))
        least = np.minimum.reduceat(windows.least, first)
        found, waiting, kind = [], 0, None

        def merged() -> list[np.ndarray]:
            window, score, other = (np.concatenate(x) for x in zip(*found))
            best = _best(window, score, np.unique(other, return_inverse=True)[1], count)
            return [window[best], score[best], other[best]]

        for batch in batches:
            kind = batch["id"].type
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                x = matrix(part["x"], len(anchors.axes)).astype(np.float64)[:, anchors.axes]
                ids = np.array([*part["id"].to_pylist(), None], dtype=object)[:-1]
                order = np.unique(ids, return_inverse=True)[1]
                label = np.array([codes.get(v, -1) for v in part["label"].to_pylist()])
                for k in range(0, len(searched), TILE):
                    tile = searched[k:k + TILE]
                    for i, j, score in pairs_above(anchors.vectors[tile], x, least[k:k + TILE]):
                        fit = (own[tile[i]] == label[j]) == alike
                        if alike:
                            fit &= anchors.ids[tile[i]] != ids[j]
                        i, j, score = i[fit] + k, j[fit], score[fit]
                        for turn in range(int((end - first)[k:k + TILE].max())):  # an anchor's windows may overlap
                            window = np.minimum(first[i] + turn, end[i] - 1)
                            inside = np.flatnonzero((first[i] + turn < end[i]) & (score >= windows.least[window])
                                                    & (score <= windows.high[window]))
                            best = inside[_best(window[inside], score[inside], order[j[inside]], count)]
                            found.append([window[best], score[best], ids[j[best]]])
                            waiting += len(best)
                        if waiting > 500_000:
                            found = [merged()]
                            waiting = 0
        if found:
            window, score, other = merged()
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.number[window], pa.int32()), pa.array(score.astype(np.int64)), pa.array(other.tolist(), kind),
                 pa.array(windows.least[window] <= windows.low[window])], ["window", "score", "other", "lowest"])

    kind = rows.schema["id"].dataType.simpleString()
    hits = rows.select("id", "label", "x").mapInArrow(scan, f"window int, score long, other {kind}, lowest boolean")
    best = hits.withColumn("rank", F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "other")))
    best = best.where(F.col("rank") <= count)
    full = F.count(F.lit(1)).over(Window.partitionBy("window")) == count
    return best.select("window", "rank", "other", "score", (full | F.col("lowest")).alias("complete"))


def _lowered(rows: DataFrame, anchors: Anchors, windows: Windows, count: int, alike: bool,
             thresholds: list[np.ndarray]) -> Iterator[DataFrame]:
    """Results of ``_search``, each window once: as soon as it is full, or after its whole range is searched."""
    for least in [*thresholds, windows.low]:
        if len(windows.number):
            best = staged(_search(rows, anchors, replace(windows, least=np.maximum(least[windows.number], windows.low)), count, alike), "searched")
            best = best.where("complete")
            yield best
            windows = windows.without(best.select("window").distinct().toArrow()["window"].to_numpy())


def hard_negatives(vectors: DataFrame, anchor: Column | str, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels.

    ``anchor`` is a condition on the rows. A row's score is its inner product with the anchor, where each
    component ``x`` counts as ``floor(scale * x)``. Higher scores come first, and of equal ones the smaller
    id. An anchor's positives are its first ``positives`` rows of the same label with another id. The
    negatives of a positive score from ``low`` to ``high`` percent of it; the first ``negatives`` of them
    are returned with their ``rank``. Closer ones are left out, since they may be wrongly labelled.

    Rows without id, label or vector, and those with a null or non-finite component, take no part.
    Shorter vectors count as filled up with zeros. Repeated rows count each. Anchors without a positive
    or a negative have no rows, nor has an empty table. Other columns are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("x"),
                          (F.expr(anchor) if isinstance(anchor, str) else anchor).alias("anchor"))
    rows = staged(whole_vectors(rows.where("id is not null and label is not null"), "x", scale, LARGEST), "vectors")
    spark, kind = vectors.sparkSession, rows.schema["id"].dataType.simpleString()
    schema = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long"
    path = f"{new_work_dir(spark, 'hard-negatives')}/rows"
    spark.createDataFrame([], schema).write.parquet(path)
    waiting = rows.where("anchor").select("id", "label", "x").toLocalIterator()
    while block := list(islice(waiting, BLOCK)):
        anchors = Anchors.of(block)
        count = len(block)
        number, square = np.arange(count), np.square(anchors.vectors).sum(axis=1)
        every = Windows(number, number, np.full(count, -np.inf), np.full(count, np.inf))
        found = pa.concat_tables(x.toArrow() for x in _lowered(rows, anchors, every, positives, True, [square / 2, square / 4]))
        found = found.sort_by([("window", "ascending"), ("rank", "ascending")])
        own, score = found["window"].to_numpy(), found["score"].to_numpy()
        ranges = Windows(np.arange(len(own)), own, np.ceil(low * score / 100), np.floor(high * score / 100))
        names = pa.table({"window": pa.array(ranges.number, pa.int32()), "anchor_id": pa.array(anchors.ids[own].tolist(), found["other"].type),
                          "positive_id": found["other"], "positive_score": found["score"]})
        names = F.broadcast(spark.createDataFrame(names))
        thresholds = [ranges.high - (ranges.high - ranges.low) / 3]
        for best in _lowered(rows, anchors, ranges.without(np.flatnonzero(ranges.low > ranges.high)), negatives, False, thresholds):
            best = best.withColumnsRenamed({"other": "negative_id", "score": "negative_score"}).join(names, "window")
            best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
