"""The preparation job: raw report lines in, clean and audited tables out.

Reads the input tables, writes the quality report, the quarantine of
rejected lines, the clean incident table partitioned by year, the weekly slot
and daily tables, zone and district profiles, the boundary catalog (as
GeoJSON lines), the name reconciliation and the run metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.operators import aggregates, boundaries, cleaning, profiles, rollup
from beatgrid.sources import sinks
from beatgrid.sources.tables import Inputs


def prepare(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Runs the job and returns the path of every table written."""
    i = Inputs(spark, folder)
    raw = i.reports
    paths = {name: f"{out.rstrip('/')}/{name}" for name in (
        "quality_report", "rejected_reports", "incidents", "activity_rollup", "weekly_slots", "daily_totals", "zone_profiles",
        "district_profiles", "boundaries", "reconcile_zone_names", "dataset_summary")}
    clean, counts = cleaning.audited_incidents(raw, i.zone_aliases)
    sinks.stage_table(clean, paths["incidents"], ("source_year",))
    sinks.write_json_records(cleaning.observed_quality(spark, counts), paths["quality_report"])
    sinks.stage_table(cleaning.rejected_reports(raw), paths["rejected_reports"])
    incidents = spark.read.parquet(paths["incidents"])
    sinks.stage_table(rollup.activity_rollup(incidents), paths["activity_rollup"])
    counts = spark.read.parquet(paths["activity_rollup"])
    sinks.stage_table(aggregates.weekly_slots(counts), paths["weekly_slots"])
    sinks.stage_table(aggregates.daily_totals(counts), paths["daily_totals"])
    recent = profiles.trailing_window(counts)
    sinks.write_json_records(profiles.zone_profiles(recent), paths["zone_profiles"])
    sinks.write_json_records(profiles.district_profiles(recent), paths["district_profiles"])
    catalog = boundaries.boundary_catalog(i.boundaries)
    sinks.write_geojson_lines(catalog, paths["boundaries"])
    sinks.write_json_records(boundaries.reconcile_zone_names(counts, catalog), paths["reconcile_zone_names"])
    sinks.write_json_records(aggregates.dataset_summary(counts), paths["dataset_summary"])
    return paths


def written_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table the job wrote: name and path."""
    return spark.createDataFrame(sorted(paths.items()), "table string, path string").withColumn("job", F.lit("prepare"))
