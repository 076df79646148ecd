"""Embeddings as exact integers, and columns of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_col: str, scale: int, largest: int) -> DataFrame:
    """The rows whose vector has only finite components, with each component ``x`` as ``floor(scale * x)``.

    Sums over the components stay exact while none exceeds ``largest``; a larger one raises an error.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        fault = F.raise_error(F.lit(f"a component times {scale} exceeds {largest}")).cast("long")
        return F.when(F.abs(value) <= largest, value).otherwise(fault)

    # NaN counts as larger than infinity, so it is not finite either.
    return rows.where(F.col(vector_col).isNotNull() & finite).withColumn(vector_col, F.transform(vector_col, whole))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per list of numbers, cut or filled up with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=values.dtype)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes)[at < width], at[at < width]] = values[at < width]
    return out
