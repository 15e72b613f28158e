"""The preparation job writes every table, and they hold the query results."""

from __future__ import annotations

import tempfile

from beatgrid.plans import from_folder as q
from beatgrid.plans.prepare_job import prepare
from conftest import data_dir


def test_prepare_job_writes_query_results(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="beatgrid-prepare-")
    paths = prepare(spark, folder, out)
    assert set(paths) == {"quality_report", "rejected_reports", "incidents", "activity_rollup", "weekly_slots", "daily_totals",
                          "zone_profiles", "district_profiles", "boundaries", "reconcile_zone_names", "dataset_summary"}
    incidents = spark.read.parquet(paths["incidents"])
    quality = q.quality_report(spark, folder).first().asDict()
    assert spark.read.json(paths["quality_report"]).first().asDict() == quality and incidents.count() == quality["rows_kept"]
    assert incidents.count() == q.prepare_incidents(spark, folder).count()
    staged = sorted(tuple(r) for r in spark.read.parquet(paths["weekly_slots"]).select("week_start", "zone", "dow", "band", "n").collect())
    direct = sorted(tuple(r) for r in q.weekly_slots(spark, folder).collect())
    assert staged == direct
    assert spark.read.text(paths["zone_profiles"]).count() == q.zone_profiles(spark, folder).count()
    assert spark.read.text(paths["boundaries"]).count() == 78
