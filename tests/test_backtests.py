"""Forecasts from many past days, each with the history of its day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatgrid.models import training
from beatgrid.operators import forecasts
from beatgrid.plans import from_folder as q
from beatgrid.sources.tables import Inputs
from compare import assert_same
from conftest import data_dir, duck

SETTINGS = training.ModelSettings(rounds=15, rate=0.3, max_leaves=8, min_rows_per_leaf=20)


@pytest.fixture(scope="module")
def daily(spark):
    """Made-up counts of two series with a weekly cycle; the second starts later."""
    rows = [(key, dt.date(2024, 1, 1) + dt.timedelta(n), 10 * scale + n % 7 + n * n % 5) for key, scale, first in (("a", 1, 0), ("b", 3, 20)) for n in range(first, 80)]
    return spark.createDataFrame(rows, "key string, date date, n long")


def _mean_of_lags(df):
    return df.withColumn("prediction", (F.col("lag_1") + F.col("lag_7") + F.col("roll_28")) / 3)


def _forecast(spark, daily, origins):
    holidays = spark.createDataFrame([(dt.date(2024, 3, 1), "made up")], "holiday_date date, label string")
    found = forecasts.recursive_forecast(daily, holidays, _mean_of_lags, 5, ["key"], origins=origins)
    return {(r.key, r.origin, r.step): (r.date, round(r.pred, 9), r.trend) for r in found.collect()}


def test_each_origin_sees_only_its_past(spark, daily):
    days = [("a", dt.date(2024, 2, 10)), ("a", dt.date(2024, 3, 1)), ("b", dt.date(2024, 3, 1))]
    found = _forecast(spark, daily, spark.createDataFrame(days, "key string, origin date"))
    assert len(found) == 15
    for key, origin in days:
        past = daily.where((F.col("key") == key) & (F.col("date") <= F.lit(origin)))
        alone = _forecast(spark, past, None)
        assert alone == {k: v for k, v in found.items() if k[:2] == (key, origin)}
    changed = daily.withColumn("n", F.when(F.col("date") > F.lit(days[0][1]), 999).otherwise(F.col("n")))
    again = _forecast(spark, changed, spark.createDataFrame(days[:1], "key string, origin date"))
    assert again == {k: v for k, v in found.items() if k[:2] == days[0]}


def test_backtest_of_the_city_forecast(spark):
    folder = data_dir("sf0.001")
    split, dense, holidays = q._daily_split(spark, folder), q._dense_daily(spark, folder), Inputs(spark, folder).holidays
    models = training.fit_daily_models(split, SETTINGS)
    result = training.daily_forecast_backtest(dense, holidays, split, models, training.conformal_adjustment(split, models))
    assert_same(result.select("step", "origins", "naive_mae", "naive_rmse"), duck(folder), forecasts.NAIVE_BACKTEST_SQL)
    rows = {r.step: r for r in result.collect()}
    assert sorted(rows) == list(range(1, 15)) and all(0 <= r.coverage_pct <= 100 for r in rows.values())
    # One day ahead, the features are those of the test days themselves.
    test = training.predict_counts(models.point, split.where("split = 'test'"), "pred").orderBy("date").limit(77)
    assert abs(test.agg(F.avg(F.abs(F.col("n") - F.col("pred")))).first()[0] - rows[1].model_mae) < 0.006
