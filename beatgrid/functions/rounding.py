"""Half-up rounding that gives the same digits in Spark and in SQL engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties towards +infinity, in doubles.

    ``floor(x * 10^d + 0.5) / 10^d`` is written out so every engine that
    evaluates the same double arithmetic returns the same value; Spark's own
    ``round`` goes through decimals and differs from it next to ties.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.floor(c.cast("double") * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def round_half_up_int(col: Column | str) -> Column:
    """Half-up rounding to an integer column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c.cast("double") + F.lit(0.5)).cast("int")
