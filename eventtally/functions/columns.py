"""Costly columns computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before a filter reads it.

    Spark moves a filter below the columns that it tests and repeats their whole expressions there, with
    every parse that they hold. It moves none below an ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
