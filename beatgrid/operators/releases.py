"""Report lines of yearly files that are published again and again.

Published lines carry no number. A line is known by its year, its values and its number among
equal lines of that year, so it has the same id in every release, and a new release neither
loses, doubles nor renumbers reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.operators.cleaning import nullify_tokens
from beatgrid.sources.schemas import RAW_REPORT_FIELDS

LINE_KEYS = ("source_year", *RAW_REPORT_FIELDS)
#: Copies of a line that are made at a time.
_COPIES = 10_000


def line_text(copy: Column) -> Column:
    """The values of a line and its number among equal ones as one text; null values are left out."""
    return F.to_json(F.struct(*LINE_KEYS, copy.alias("copy")))


def each_copy(counts: DataFrame, number: Column) -> DataFrame:
    """Every row ``number`` times, with ``copy`` = 1, 2, ..."""
    first = F.explode(F.sequence(F.lit(1).cast("long"), number, F.lit(_COPIES).cast("long"))).alias("_first")
    block = F.sequence("_first", F.least(F.col("_first") + _COPIES - 1, "_last"))
    return counts.select("*", first, number.alias("_last")).select(*counts.columns, F.explode(block.cast("array<int>")).alias("copy"))


def current_lines(records: DataFrame) -> DataFrame:
    """The lines of each year's highest release, equal ones included, in the shape of raw reports.

    ``records`` has ``source_year``, ``release`` and the raw fields of every
    line of every release. Adds ``copy`` and ``first_release``, the earliest
    release of the year with at least that many equal lines.
    """
    latest = records.groupBy(F.col("source_year").alias("_year")).agg(F.max("release").alias("latest"))
    counts = nullify_tokens(records).groupBy(*LINE_KEYS, "release").agg(F.count("*").alias("n"))
    lines = counts.groupBy(*LINE_KEYS).agg(F.collect_list(F.struct("release", "n")).alias("releases"))
    lines = lines.join(latest, F.col("source_year") == F.col("_year"))
    now = F.aggregate("releases", F.lit(0).cast("long"), lambda n, r: n + F.when(r["release"] == F.col("latest"), r["n"]).otherwise(0))
    numbered = each_copy(lines.withColumn("now", now).where("now > 0"), F.col("now"))
    enough = F.filter("releases", lambda r: r["n"] >= F.col("copy"))
    return numbered.select(
        F.sha2(line_text(F.col("copy")), 256).alias("report_id"), *LINE_KEYS, F.lit(None).cast("timestamp").alias("ingested_at"),
        "copy", F.array_min(F.transform(enough, lambda r: r["release"])).alias("first_release"), F.col("latest").alias("release"))
