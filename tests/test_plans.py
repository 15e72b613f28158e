"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from beatgrid.functions.names import canonical_name
from beatgrid.operators import aggregates, cleaning, features, grids
from beatgrid.plans import from_folder as q
from beatgrid.session import stage
from beatgrid.sources.tables import Inputs
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_slots_scan_reads_only_needed_columns(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    incidents = cleaning.clean_incidents(i.reports, i.zone_aliases)
    plan = _plan(incidents.groupBy(*aggregates.SLOT_KEYS).count())
    schema = re.search(r"ReadSchema: struct<([^>]*)>", incidents.groupBy("zone").count()._jdf.queryExecution()
                       .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schema is not None and "subcategory" not in schema.group(1) and "lat" not in schema.group(1)
    assert "partial" in plan.lower() or "HashAggregate" in plan


def test_feature_windows_reuse_the_zone_partitioning(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    slots = aggregates.weekly_slots(cleaning.clean_incidents(i.reports, i.zone_aliases))
    grid = grids.dense_slot_grid(slots)
    plan = _plan(features.slot_feature_table(grid))
    assert "REPARTITION_BY_COL" in plan
    # No shuffle on the slot or (zone, trend) window keys: hash(zone) already clusters both.
    assert not re.search(r"hashpartitioning\(zone#\d+, dow#\d+, band#\d+", plan)
    assert not re.search(r"hashpartitioning\(zone#\d+, trend#\d+", plan)
    staged = stage(grid)
    assert staged.count() == grid.count()


def test_sketches_count_reports_once(spark):
    folder = data_dir("sf0.01")
    month = F.trunc("date", "month").alias("month")
    exact = q.prepare_incidents(spark, folder).groupBy("zone", month).agg(F.count_distinct("report_id").alias("exact"))
    found = q.approx_distinct_reports(spark, folder).join(exact, ["zone", "month"], "full")
    assert found.where("reports is null or exact is null or abs(reports - exact) > 0.05 * exact").isEmpty()


def test_reports_are_parsed_and_cut_once(spark):
    """A number's text is matched against its pattern once, and the last year is cut out once for all profiles."""
    number = spark.createDataFrame([("7",)], "hour string").select(cleaning.parse_hour(F.col("hour")).alias("hour"))
    assert number._jdf.queryExecution().analyzed().toString().count("RLIKE") == 1
    assert "Filter" not in _plan(q._recent(spark, data_dir("sf0.001")))


def test_names_and_dates_off_the_common_path(spark):
    """Made-up names and dates that the quick checks must hand on to the thorough ones."""
    names = {"  nu\u0303n\u0303ez ": "NUNEZ", "Ñuñoa": "ÑUÑOA", "a\t\u4e00 b": "A B", "\u2003San\u00a0\u00a0José\n": "SAN JOSE", " \n": ""}
    rows = spark.createDataFrame(list(names.items()), "name string, expected string")
    assert rows.where(canonical_name("name") != F.col("expected")).isEmpty()
    dates = spark.createDataFrame([(d,) for d in ("2023-02-28", "2023-02-30", "2023-2-28", "2023-02-28T", "2023-02-28\n", " 2023-02-28", "2023")], "d string")
    assert [str(r[0]) for r in dates.select(cleaning.parse_date(F.col("d"))).collect()] == ["2023-02-28"] + ["None"] * 6
