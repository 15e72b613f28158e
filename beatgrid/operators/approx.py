"""Approximate distributions, mergeable across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_slot_quantiles(grid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: q50, q90, q99 of the weekly slot counts (zeros included),
    each an actual value within 1/accuracy of the exact rank."""
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return grid.groupBy("zone").agg(q.alias("_q")).select(
        "zone", *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("q50", "q90", "q99"))]
    )
