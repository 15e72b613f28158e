"""Incremental refresh of the staged incident tables.

Each load of raw report lines is cleaned once and added to a log of versions, as a
partition of its own. The current version of a report is the one with the greatest
``ingested_at`` in the log. This maximum doesn't depend on how lines are split into
loads or on their order, and lines that are added twice, by a load that stopped and
ran again, change nothing. A version that fails validation is kept by its id and time
alone, so it hides older ones.

Nothing is replaced or removed. Before the first load, and after empty ones, there are
no reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from beatgrid.operators import aggregates, cleaning, rollup
from beatgrid.session import stage
from beatgrid.sources import sinks

VERSION_COLUMNS = (
    "report_id long, ingested_at timestamp, source_year int, date date, hour double, band int, dow int, week_start date, zone string, "
    "district int, category string, subcategory string, flag_a boolean, flag_b boolean, lat double, lon double, qty int"
)


def latest_versions(lines: DataFrame) -> DataFrame:
    """One line per report id: the one with the greatest ingested_at.

    Nearly all ids occur once, so lines are dealt out by id before they are grouped:
    grouping each input split first would sort it all and save nothing.
    """
    best = lines.repartition("report_id").groupBy("report_id").agg(F.max_by(F.struct(*lines.columns), "ingested_at").alias("_v"))
    return best.select("_v.*")


def current_versions(lines: DataFrame, aliases: DataFrame, columns: Sequence[str] = cleaning.CLEAN_COLUMNS) -> DataFrame:
    """The clean latest version of each report, with ``columns`` alone, and without
    reports whose latest version is invalid. Only these columns are moved."""
    wanted = dict.fromkeys(("report_id", "ingested_at", "date", *columns))
    return latest_versions(cleaning.clean_versions(lines, aliases).select(*wanted)).where("date is not null").select(*columns)


def _is_finished(spark: SparkSession, state: str, load: str) -> bool:
    try:
        finished = spark.read.schema("load string").json(f"{state}/loads")
    except AnalysisException:  # nothing has been loaded yet
        return False
    return not finished.where(F.col("load") == load).isEmpty()


def add_load(spark: SparkSession, state: str, lines: DataFrame, load: str, aliases: DataFrame) -> bool:
    """Adds one load of raw report lines to the state folder.

    Returns False if ``load`` was finished before; one that stopped halfway is added again.
    """
    if _is_finished(spark, state, load):
        return False
    versions = cleaning.clean_versions(lines, aliases).withColumn("load", F.lit(load))
    versions.write.mode("append").partitionBy("load").parquet(f"{state}/versions")
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").json(f"{state}/loads")
    return True


def current_reports(spark: SparkSession, state: str) -> DataFrame:
    """The current version of every report, without those whose current version is invalid."""
    try:
        versions = spark.read.schema(VERSION_COLUMNS).parquet(f"{state}/versions").drop("load")
    except AnalysisException:  # nothing has been loaded yet
        versions = spark.createDataFrame([], VERSION_COLUMNS)
    return latest_versions(versions).where("date is not null")


def write_totals(reports: DataFrame, state: str) -> dict[str, str]:
    """Writes the weekly slot and daily totals of the current reports to new folders and returns their paths."""
    paths = {name: f"{state}/{name}/{uuid.uuid4().hex}" for name in ("weekly_slots", "daily_totals")}
    counts = stage(rollup.activity_rollup(reports))
    sinks.stage_table(aggregates.weekly_slots(counts), paths["weekly_slots"])
    sinks.stage_table(aggregates.daily_totals(counts), paths["daily_totals"])
    return paths


# Equivalent SQL (DuckDB dialect): the final state after every line is merged.
REFRESH_REPORTS_SQL = (
    cleaning.CLEAN_INCIDENTS_SQL
    .replace("SELECT report_id, source_year, date,", "SELECT report_id, ingested_at, source_year, date,", 1)
    .replace("FROM reports) t", "FROM (SELECT * FROM reports QUALIFY row_number() OVER "
             "(PARTITION BY report_id ORDER BY ingested_at DESC) = 1) latest) t", 1)
)
