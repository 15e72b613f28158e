"""The loading job: published yearly CSV files into the staged incident table.

The table is partitioned by year and release. A new release adds the partition of its own
year, and readers take the highest release of each year, so nothing is rewritten and a load
that is repeated changes nothing. Beside it, each load writes the quality report of the lines
it counted, and the weekly and daily totals of the table as it then stands.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from beatgrid.operators import aggregates, cleaning, releases, rollup
from beatgrid.session import stage
from beatgrid.sources import sinks
from beatgrid.sources.raw_files import csv_records


def _staged(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:  # nothing has been loaded yet
        return None


def current_incidents(staged: DataFrame) -> DataFrame:
    """The rows of each year's highest release."""
    latest = staged.groupBy(F.col("source_year").alias("_year")).agg(F.max("release").alias("_latest"))
    rows = staged.join(latest, (F.col("source_year") == F.col("_year")) & (F.col("release") == F.col("_latest")))
    columns = ["report_id", "source_year", "copy", "first_release"]
    return rows.select(*columns, *(c for c in cleaning.CLEAN_COLUMNS if c not in columns))


def load_releases(spark: SparkSession, files: DataFrame, aliases: DataFrame, out: str) -> dict[str, str]:
    """Loads the years whose highest release in ``files`` isn't staged under ``out`` yet.
    Returns the paths of the tables written; without news, of none."""
    table = f"{out.rstrip('/')}/incidents"
    news = files.groupBy("source_year").agg(F.max("release").alias("release"))
    staged = _staged(spark, table)
    if staged is not None:
        known = staged.groupBy(F.col("source_year").alias("_year")).agg(F.max("release").alias("_release"))
        news = news.join(known, (F.col("source_year") == F.col("_year")) & (F.col("release") <= F.col("_release")), "left_anti")
    news = stage(news)
    if news.isEmpty():
        return {}
    wanted = files.join(news.select("source_year"), "source_year", "left_semi")
    lines = stage(releases.current_lines(csv_records(wanted, ["source_year", "release"])))
    paths = {"incidents": table} | {name: f"{out.rstrip('/')}/{name}/{uuid.uuid4().hex}" for name in ("quality_report", "weekly_slots", "daily_totals")}
    clean = cleaning.clean_incidents(lines, aliases, extra=("copy", "first_release", "release"))
    sinks.add_partitions(clean, table, ("source_year", "release"))
    sinks.write_json_records(cleaning.quality_report(lines), paths["quality_report"])
    counts = stage(rollup.activity_rollup(current_incidents(spark.read.parquet(table))))
    sinks.stage_table(aggregates.weekly_slots(counts), paths["weekly_slots"])
    sinks.stage_table(aggregates.daily_totals(counts), paths["daily_totals"])
    return paths
