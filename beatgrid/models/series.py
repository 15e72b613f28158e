"""Forecasts of many daily series, each by the method that does best on its own past.

Three methods predict one day ahead: ``naive`` repeats the count of a week before, ``mean`` is
the mean of that weekday's last four counts, and ``model`` is a boosted model of the series.
Their errors on the calibration days choose the method and the width of its band, and the
test days after them tell how often the band holds. Every series is cut at its own dates.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.models.boosting import BoostedTrees, fit_series, score_series
from beatgrid.operators import evaluation, features, forecasts, grids
from beatgrid.operators.cleaning import CLEAN_INCIDENTS_SQL
from beatgrid.session import stage

KEYS = ("level", "key")
METHODS = ("naive", "mean", "model")  # ties go to the first
_MEAN_LAGS = (7, 14, 21, 28)
#: Series are short, so their trees are few and small.
SERIES_MODEL = BoostedTrees(features=features.DAILY_FEATURES, rounds=80, rate=0.08, max_leaves=8, min_rows_per_leaf=20, categories={"dow": config.DAYS})


def one_day_ahead(totals: DataFrame, holidays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The dense series, the models, and every calibration and test day with its three predictions."""
    dense = stage(grids.dense_daily(totals, KEYS, until=totals.select(F.max("date")).scalar()))
    days = Window.partitionBy(*KEYS).orderBy("date")
    mean = sum(F.lag("n", k).over(days) for k in _MEAN_LAGS) / len(_MEAN_LAGS)
    flags = grids.holiday_flags(dense.withColumn("mean", mean.cast("double")), holidays)
    rows = stage(evaluation.temporal_split(features.daily_feature_table(flags, KEYS, keep=["mean"]), "date", config.TEST_DAYS, config.CALIBRATION_DAYS, KEYS))
    models = stage(fit_series(rows.where("split = 'train'").withColumn("kind", F.lit("count")), {"count": SERIES_MODEL}, KEYS))
    scored = score_series(rows.where("split <> 'train'"), models, KEYS)
    # A series without earlier days has no model; its last four weeks stand in.
    model = F.greatest(F.lit(0.0), F.coalesce("prediction", "roll_28"))
    return dense, models, stage(scored.select(*KEYS, "date", "n", "split", F.col("lag_7").alias("naive"), "mean", model.alias("model")))


def choose_methods(days: DataFrame) -> DataFrame:
    """Per series with calibration days: the errors of all methods, the ``method`` with the
    smallest, the ``width`` of its band and the percent of test days inside."""
    errors = days.select(*KEYS, "split", *(F.abs(F.col("n") - F.col(m)).alias(m) for m in METHODS))
    known = errors.where("split = 'calibration'").groupBy(*KEYS).agg(*(F.avg(m).alias(f"{m}_mae") for m in METHODS))
    least = F.least(*(f"{m}_mae" for m in METHODS))
    method = F.coalesce(*(F.when(F.col(f"{m}_mae") == least, m) for m in METHODS))
    known = stage(known.withColumn("method", method))
    own = errors.join(known.select(*KEYS, "method"), list(KEYS)).select(*KEYS, "split", _by_method({m: F.col(m) for m in METHODS}).alias("score"))
    widths = evaluation.conformal_quantile(own.where("split = 'calibration'"), keys=KEYS, level_name="at").withColumnRenamed("adjustment", "width")
    inside = own.where("split = 'test'").join(widths, list(KEYS)).groupBy(*KEYS).agg(
        (100 * F.avg((F.col("score") <= F.col("width")).cast("double"))).alias("coverage_pct"))
    return known.join(widths.drop("at"), list(KEYS)).join(inside, list(KEYS))


def _by_method(values: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(F.col("method") == m, v) for m, v in values.items()))


@lru_cache(maxsize=64)
def _loaded(model: bytes):
    return pickle.loads(model)


def forecast_every_series(totals: DataFrame, holidays: DataFrame, horizon: int = config.HORIZON_DAYS) -> DataFrame:
    """One row per series (``level``, ``key``) and forecast day, with the chosen method, its band and the errors of all methods."""
    dense, models, days = one_day_ahead(totals, holidays)
    chosen = stage(choose_methods(days))
    fitted = stage(chosen.select(*KEYS, "method").join(models.select(*KEYS, "model"), list(KEYS), "left"))

    @F.arrow_udf("double")
    def predicted(model: pa.Array, *columns: pa.Array) -> pa.Array:
        rows = zip(model.to_pylist(), zip(*(c.to_numpy(zero_copy_only=False) for c in columns)))
        return pa.array([None if m is None else float(_loaded(m).scores([[v] for v in row])[0]) for m, row in rows], pa.float64())

    def predictor(df: DataFrame) -> DataFrame:
        model = F.when(F.col("method") == "model", F.col("model"))
        score = predicted(model, *(F.col(c).cast("double") for c in features.DAILY_FEATURES))
        mean = sum(F.element_at("_vals", -k) for k in _MEAN_LAGS) / len(_MEAN_LAGS)
        value = _by_method({"naive": F.col("lag_7"), "mean": mean, "model": F.greatest(F.lit(0.0), F.coalesce(score, "roll_28"))})
        return df.join(fitted, list(KEYS)).withColumn("prediction", value)

    steps = forecasts.recursive_forecast(dense.join(chosen.select(*KEYS), list(KEYS)), holidays, predictor, horizon, KEYS, floor=None)
    pred, width = F.col("pred"), F.col("width")
    return steps.select(*KEYS, "date", "pred").join(chosen, list(KEYS)).select(
        *KEYS, "date", "method", "pred", F.greatest(F.lit(0.0), pred - width).alias("lo"), (pred + width).alias("hi"),
        "n_cal", *(f"{m}_mae" for m in METHODS), "width", "coverage_pct")


# Equivalent SQL (DuckDB dialect) of the two methods that need no model: their errors on the calibration days.
SERIES_ERRORS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
rows AS (SELECT 'city' AS level, 'all' AS key, date, qty FROM clean
         UNION ALL SELECT 'district', CAST(district AS VARCHAR), date, qty FROM clean WHERE district IS NOT NULL
         UNION ALL SELECT 'zone', zone, date, qty FROM clean),
totals AS (SELECT level, key, date, sum(qty) AS n FROM rows GROUP BY ALL),
spans AS (SELECT level, key, unnest(generate_series(min(date), (SELECT max(date) FROM clean), INTERVAL 1 DAY))::DATE AS date FROM totals GROUP BY level, key),
dense AS (SELECT level, key, date, CAST(coalesce(n, 0) AS DOUBLE) AS n FROM spans LEFT JOIN totals USING (level, key, date)),
lagged AS (SELECT *, lag(n, 7) OVER w AS naive, (lag(n, 7) OVER w + lag(n, 14) OVER w + lag(n, 21) OVER w + lag(n, 28) OVER w) / 4 AS mean,
                  row_number() OVER (PARTITION BY level, key ORDER BY date DESC) AS place
           FROM dense WINDOW w AS (PARTITION BY level, key ORDER BY date))
SELECT level, key, count(*) AS n_cal, avg(abs(n - naive)) AS naive_mae, avg(abs(n - mean)) AS mean_mae
FROM lagged WHERE place BETWEEN 91 AND 180 AND mean IS NOT NULL GROUP BY level, key
"""
