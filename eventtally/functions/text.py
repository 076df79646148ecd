"""Text helpers that match how the ingest rules measure strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(s) -> Column:
    """Length in UTF-16 code units, the unit of the ingest length limits."""
    c = F.col(s) if isinstance(s, str) else s
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
