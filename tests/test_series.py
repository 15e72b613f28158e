"""Forecasts of many series, each with its own dates, method and band."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from beatgrid.models import series
from beatgrid.operators import aggregates, evaluation
from beatgrid.plans import from_folder as q
from compare import assert_same
from conftest import data_dir, duck


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_each_series_is_cut_at_its_own_dates(spark):
    rows = spark.createDataFrame([(key, _day(n)) for key, last in (("a", 20), ("b", 35)) for n in range(last)], "key string, date date")
    parts = evaluation.temporal_split(rows, "date", 5, 4, ["key"]).groupBy("key", "split").agg(F.min("date").alias("first"), F.count("*").alias("days"))
    assert {(r.key, r.split): (r.first, r.days) for r in parts.collect()} == {
        ("a", "test"): (_day(15), 5), ("a", "calibration"): (_day(11), 4), ("a", "train"): (_day(0), 11),
        ("b", "test"): (_day(30), 5), ("b", "calibration"): (_day(26), 4), ("b", "train"): (_day(0), 26)}


def test_the_level_of_the_band_depends_on_the_number_of_scores(spark):
    rows = spark.createDataFrame([("long", float(n)) for n in range(90)] + [("short", float(n)) for n in range(10)], "key string, score double")
    found = {r.key: (r.n_cal, r.level, round(r.adjustment, 4)) for r in evaluation.conformal_quantile(rows, keys=["key"]).collect()}
    assert found == {"long": (90, 73 / 90, 72.1889), "short": (10, 0.9, 8.1)}


def test_levels_add_up(spark):
    folder = data_dir("sf0.001")
    totals = aggregates.daily_totals_by_level(q.prepare_incidents(spark, folder))
    sums = {r.level: r.n for r in totals.groupBy("level").agg(F.sum("n").alias("n")).collect()}
    with_district = q.prepare_incidents(spark, folder).where("district is not null").agg(F.sum("qty")).first()[0]
    assert sums["city"] == sums["zone"] and sums["district"] == with_district
    assert totals.where("level = 'city'").select("date", "n").exceptAll(q.daily_totals(spark, folder)).isEmpty()


def test_each_series_takes_its_best_method(spark):
    """Made-up series: a weekly pattern, noise around a level, and one that is too short."""
    rng = np.random.default_rng(3)
    values = {"weekly": [10 + 5 * (n % 7) for n in range(300)], "noisy": rng.poisson(20, 300).tolist(), "short": [1] * 100, "young": [1 + n % 3 for n in range(130)]}
    rows = [("zone", key, _day(300 - len(v) + n), x) for key, v in values.items() for n, x in enumerate(v)]
    holidays = spark.createDataFrame([], "holiday_date date, label string")
    found = series.forecast_every_series(spark.createDataFrame(rows, "level string, key string, date date, n long"), holidays).collect()
    forecast = {key: sorted((r for r in found if r.key == key), key=lambda r: r.date) for key in values}
    assert not forecast["short"] and all(len(forecast[k]) == 14 for k in ("weekly", "noisy", "young"))
    assert [r.pred for r in forecast["weekly"]] == [10 + 5 * ((300 + n) % 7) for n in range(14)]
    assert {(r.method, r.width, r.coverage_pct, r.n_cal) for r in forecast["weekly"]} == {("naive", 0.0, 100.0, 90)}
    assert forecast["young"][0].n_cal == 12
    noisy, n = forecast["noisy"][0], np.array(values["noisy"], float)
    mean = [np.mean([n[d - k] for k in (7, 14, 21, 28)]) for d in range(120, 300)]
    errors = np.abs(n[120:] - mean)
    assert math.isclose(noisy.mean_mae, errors[:90].mean()) and noisy.method != "naive" and noisy.date == _day(300)
    if noisy.method == "mean":
        assert math.isclose(noisy.width, np.quantile(errors[:90], 73 / 90)) and math.isclose(noisy.coverage_pct, 100 * np.mean(errors[90:] <= noisy.width))
    assert all(r.lo == max(0, r.pred - r.width) and r.hi == r.pred + r.width for r in found)


def test_errors_of_the_plain_methods(spark):
    folder = data_dir("sf0.001")
    found = q.forecast_every_series(spark, folder)
    assert_same(found.select("level", "key", "n_cal", "naive_mae", "mean_mae").distinct(), duck(folder), series.SERIES_ERRORS_SQL)
