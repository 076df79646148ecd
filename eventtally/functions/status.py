"""Small scalar rules used by dashboards and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lag below this many messages is still "catching up"; at or above it is "falling behind".
LAG_BEHIND_AT = 5000


def lag_status(lag) -> Column:
    c = F.col(lag) if isinstance(lag, str) else lag
    return (F.when(c == 0, F.lit("caught up"))
            .when(c < LAG_BEHIND_AT, F.lit("catching up"))
            .otherwise(F.lit("falling behind")))


def round_half_up(x) -> Column:
    """Round to the nearest integer with halves going up, so -2.5 gives -2."""
    c = F.col(x) if isinstance(x, str) else x
    return F.floor(c + F.lit(0.5)).cast("bigint")
