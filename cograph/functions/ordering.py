"""Sort orders for floating-point scores that preserve ties despite rounding error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge scores that are equal when rounded to this many decimal places are treated as ties.
SCORE_DECIMALS = 6

# Relative error allowed for differences in summation order: the last 8 of the 53 significand bits.
_ROUNDING_TOLERANCE = 2.0**-44


def round_score(column: str, decimals: int) -> Column:
    """Round a non-negative score half up, regardless of summation order.

    The low-order bits of a sum depend on summation order, so an exact half could round either way. Adding a
    tolerance that covers those bits, capped at 1e-4 of the last decimal place, makes it always round up.
    """
    return F.round(
        F.col(column)
        + F.least(F.col(column) * _ROUNDING_TOLERANCE, F.lit(10.0 ** -(decimals + 4))),
        decimals,
    )


def edge_removal_order(decimals: int = SCORE_DECIMALS) -> list[Column]:
    """Return the sort keys for edge removal: ``betweenness`` descending, then ``src`` and ``dst`` ascending."""
    return [round_score("betweenness", decimals).desc(), F.col("src"), F.col("dst")]
