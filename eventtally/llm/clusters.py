"""K-means over exact integers that computes few of the distances.

Each vector's distances to a few fixed pivots are stored once. By the triangle inequality, a vector is
at least as far from a centroid as their distances to any one pivot differ. In every round that rules
out most centroids; only the others get an exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import staged
from eventtally.llm.vectors import matrix, whole_vectors

#: Components may have up to this size, so that a sum of squared differences fits 64 bits.
LARGEST = 1 << 26
#: More pivots than this cost more than they save.
PIVOTS = 8
#: Distances up to 2 ** 32 are rounded by less than this.
SLACK = 1e-5


def _lengths(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of every row of ``x`` to every point."""
    return np.sqrt(np.stack([np.square(x - p).sum(axis=1) for p in points], axis=1).astype(np.float64))


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; of equally near ones, the first."""
    of_centroids = _lengths(centroids, pivots)
    least = np.zeros((len(x), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - of_centroids[None, :, p]), out=least)
    chosen = least.argmin(axis=1)
    tried, distance = chosen.copy(), np.square(x - centroids[chosen]).sum(axis=1)
    for k in range(len(centroids)):
        rows = np.flatnonzero((least[:, k] <= np.sqrt(distance) + SLACK) & (tried != k))
        exact = np.square(x[rows] - centroids[k]).sum(axis=1)
        better = (exact < distance[rows]) | (exact == distance[rows]) & (k < chosen[rows])
        chosen[rows[better]], distance[rows[better]] = k, exact[better]
    return chosen, distance


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 8, rounds: int = 10,
            size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    Components count as ``floor(scale * x)``. Vectors that are null, not of ``size`` components, or hold
    a null or non-finite one are left out. The vectors with the smallest SHA-256 of ``seed:id`` are the
    first centroids, and the pivots too; with fewer vectors than ``clusters`` there are fewer of them.
    A centroid is the floor of its vectors' mean; one without vectors stays. Repeated rows count each.
    Of equally near centroids the smallest number wins. Other columns are left out; an empty table
    gives an empty one. Only sums per cluster reach the driver.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(F.size("x") == size)
    rows = whole_vectors(rows, "x", scale, LARGEST)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    spark, kind = vectors.sparkSession, rows.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r.x for r in first], dtype=np.int64)
    pivots = centroids[:PIVOTS]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _lengths(matrix(batch["x"], size), pivots)
            ends = np.arange(len(lengths) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], pa.ListArray.from_arrays(ends, lengths.ravel())], ["id", "x", "to_pivots"])

    table = staged(rows.mapInArrow(measured, f"id {kind}, x array<long>, to_pivots array<double>"), "pivot-distances")

    def placed(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch["x"], size)
        return x, *nearest(x, matrix(batch["to_pivots"], len(pivots)), centroids, pivots)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Column 0 counts the vectors, the others sum their components.
            sums = np.zeros((len(centroids), size + 1), dtype=np.int64)
            for batch in batches:
                x, chosen, _ = placed(batch, centroids)
                for k in np.unique(chosen):
                    sums[k] += [(chosen == k).sum(), *x[chosen == k].sum(axis=0)]
            yield pa.RecordBatch.from_arrays([np.arange(sums.size), sums.ravel()], ["place", "part"])

        parts = table.mapInArrow(summed, "place long, part long").groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("all"))
        total = np.zeros(len(centroids) * (size + 1), dtype=object)
        for row in parts.collect():
            total[row.place] = int(row["all"])
        total = total.reshape(-1, size + 1)
        return np.array([[int(s) // t[0] for s in t[1:]] if t[0] else old for t, old in zip(total, centroids.tolist())], dtype=np.int64)

    for _ in range(rounds):
        before, centroids = centroids, moved(centroids)
        if (before == centroids).all():
            break  # further rounds would change nothing

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, chosen, distance = placed(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(chosen, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    found = staged(table.mapInArrow(final, f"id {kind}, cluster int, distance long"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    total = sum((r.inertia for r in sums), Decimal(0))
    per_cluster = spark.createDataFrame([(r.cluster, int(r.inertia), int(total), centroids[r.cluster].tolist()) for r in sums],
                                        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.withColumnRenamed("id", id_col).join(F.broadcast(per_cluster), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
