"""Exact global row numbers without moving every row into one task.

A window with no partition key sends the whole table to one task. Instead the
rows are range-partitioned on the ordering (an explicit partition count, which
adaptive execution leaves as it is), sorted inside each partition and numbered
from ``monotonically_increasing_id`` (partition index in the upper bits, row
position in the lower 33). Row counts per partition give each partition its
offset; that table has one row per partition, a proven bound, and is the only
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.session import stage

_POSITION_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties with key columns) for the
    numbering to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    )
    # Numbered once and written, so the sizes and the rows see the same ids.
    ordered = stage(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_mid", "_part", "_offset")
    )
