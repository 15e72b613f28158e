"""Forecast tables: the slot-mean stand-in, recent history, the recursive
daily forecast and the chart timeline."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions import calendar
from beatgrid.functions.rounding import round_half_up
from beatgrid.operators.grids import DENSE_DAILY_SQL, DENSE_SLOT_GRID_SQL

Predictor = Callable[[DataFrame], DataFrame]

_FEATURE_TYPES = [("dow", "int"), ("month_sin", "double"), ("month_cos", "double"), ("trend", "int"),
                  ("holiday", "int"), ("eve", "int"), ("lag_1", "double"), ("lag_7", "double"),
                  ("lag_14", "double"), ("roll_7", "double"), ("roll_28", "double")]
_OUT_TYPE = "array<struct<step:int,date:date,pred:double," + ",".join(f"{c}:{t}" for c, t in _FEATURE_TYPES) + ">>"


def slot_mean_forecast(grid: DataFrame) -> DataFrame:
    """Each slot's mean weekly count over all grid weeks, zeros included, for
    the week after the last grid week. The grid is partitioned by zone, so
    this aggregate needs no shuffle."""
    target = F.date_add(grid.select(F.max("week_start")).scalar(), 7)
    return grid.groupBy("zone", "dow", "band").agg(F.avg(F.col("n").cast("double")).alias("expected")).select(
        target.alias("week_start"), "zone", "dow", "band", "expected"
    )


def recent_history(daily: DataFrame, days: int = config.HISTORY_DAYS, keys: Sequence[str] = ()) -> DataFrame:
    """The last ``days`` dates of each dense daily series."""
    keys = list(keys)
    if keys:
        last = F.max("date").over(Window.partitionBy(*keys))
    else:
        last = daily.select(F.max("date")).scalar()
    return daily.where(F.col("date") > F.date_sub(last, days)).select(*keys, "date", "n")


def holiday_dates(holidays: DataFrame) -> Column:
    """The calendar's distinct dates as one array (a scalar subquery); a
    holiday calendar holds a few dozen dates a year."""
    return holidays.where(F.col("holiday_date").isNotNull()).agg(
        F.array_sort(F.collect_set("holiday_date"))
    ).scalar()


def naive_predictor(lag: int = 7) -> Predictor:
    """Stand-in point model: the value ``lag`` days back."""
    return lambda df: df.withColumn("prediction", F.col(f"lag_{lag}"))


def _histories(daily: DataFrame, keys: Sequence[str], width: int, origins: DataFrame | None) -> DataFrame:
    """The last ``width`` counts of every series up to each of its origins (``_last``), in order, and the series' first date."""
    keys = list(keys)
    spans = daily.groupBy(*keys).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    if origins is None:
        origins = spans
    else:
        named = origins.select(*keys, F.col("origin").alias("_last")).distinct()
        origins = named.join(spans.drop("_last"), keys) if keys else named.withColumn("_first", spans.select("_first").scalar())
    # A count belongs to the histories of the ``width`` days from its own on.
    days = F.explode(F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.date_add("date", k)))
    rows = daily.select(*keys, "date", F.col("n").cast("double").alias("v"), days.alias("_last")).join(origins, [*keys, "_last"])
    return rows.groupBy(*keys, "_last", "_first").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("date", "v"))), lambda e: e["v"]).alias("_vals"))


def recursive_forecast(daily: DataFrame, holidays: DataFrame, predictor: Predictor,
                       horizon: int = config.HORIZON_DAYS, keys: Sequence[str] = (),
                       checkpoint_every: int = 2, origins: DataFrame | None = None, floor: float | None = 0.0) -> DataFrame:
    """Predicts one day at a time for ``horizon`` days after each origin,
    appending every unrounded prediction to the history as if observed.
    ``origins`` (the keys and ``origin``, a date) lists the days that a series
    is forecast from, each with the counts up to that day only; by default
    that is its last date. Returns one row per series, origin and step with
    the point prediction (not below ``floor``) and the features it was made
    from, so bound models can score the same rows afterwards.

    Each pair of series and origin is carried as one row holding its last 28
    values, so a step costs one row per pair however long the history is. The
    state is checkpointed every few steps to keep the plan short.
    """
    keys = list(keys)
    width = max(max(config.DAILY_LAGS), max(config.DAILY_ROLLS))
    state = _histories(daily, keys, width, origins).withColumn("_out", F.array().cast(_OUT_TYPE))
    hol = holiday_dates(holidays)
    for step in range(1, horizon + 1):
        date = F.date_add("_last", step)
        vals = F.col("_vals")
        feats = state.select(
            "*",
            F.lit(step).alias("step"),
            date.alias("date"),
            F.weekday(date).alias("dow"),
            calendar.month_sin(date).alias("month_sin"),
            calendar.month_cos(date).alias("month_cos"),
            F.datediff(date, F.col("_first")).alias("trend"),
            F.array_contains(hol, date).cast("int").alias("holiday"),
            F.array_contains(hol, F.date_add(date, 1)).cast("int").alias("eve"),
            *[F.element_at(vals, -k).alias(f"lag_{k}") for k in config.DAILY_LAGS],
            *[(F.aggregate(F.slice(vals, -k, k), F.lit(0.0), lambda a, x: a + x) / F.lit(float(k))).alias(f"roll_{k}")
              for k in config.DAILY_ROLLS],
        )
        scored = predictor(feats).withColumn("_pred", F.greatest(F.lit(floor).cast("double"), F.col("prediction").cast("double")))
        state = scored.select(
            *keys, "_last", "_first",
            F.slice(F.concat(vals, F.array("_pred")), 2, width).alias("_vals"),
            F.concat(F.col("_out"), F.array(F.struct(
                F.col("step"), F.col("date"), F.col("_pred").alias("pred"),
                *[F.col(c).cast(t).alias(c) for c, t in _FEATURE_TYPES]))).alias("_out"),
        )
        if step % checkpoint_every == 0 and step < horizon:
            state = state.checkpoint(eager=True)
    return state.select(*keys, F.col("_last").alias("origin"), F.explode("_out").alias("o")).select(*keys, "origin", "o.*")


def recursive_naive_forecast(daily: DataFrame, holidays: DataFrame, horizon: int = config.HORIZON_DAYS) -> DataFrame:
    """The recursion run with the same-weekday-last-week stand-in; day k is
    the observed value at last - 7 + k for k <= 7 and day k - 7 after that."""
    out = recursive_forecast(daily, holidays, naive_predictor(7), horizon)
    return out.select("date", "step", round_half_up(F.col("pred"), 1).alias("pred"))


def forecast_timeline(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast as one dated series. The last history date also
    carries its observed value as pred, so the forecast line starts there."""
    last = history.select(F.max("date")).scalar()
    hist = history.select(
        "date", F.col("n").cast("long").alias("observed"),
        F.when(F.col("date") == last, F.col("n").cast("double")).alias("pred"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
    )
    fut = forecast.select("date", F.lit(None).cast("long").alias("observed"), "pred", "lo", "hi")
    return hist.unionByName(fut)


def backtest_origins(test_days: DataFrame, horizon: int = config.HORIZON_DAYS) -> DataFrame:
    """The days (``origin``) from which all ``horizon`` next days are test days."""
    first, last = (test_days.select(f("date")).scalar() for f in (F.min, F.max))
    return test_days.select(F.date_sub("date", 1).alias("origin")).distinct().where(
        (F.col("origin") >= F.date_sub(first, 1)) & (F.col("origin") <= F.date_sub(last, horizon)))


# Equivalent SQL (DuckDB dialect), used to test the stand-in forecasts.
SLOT_MEAN_FORECAST_SQL = f"""
WITH grid AS ({DENSE_SLOT_GRID_SQL})
SELECT CAST((SELECT max(week_start) FROM grid) + INTERVAL 7 DAY AS DATE) AS week_start, zone, dow, band,
       avg(CAST(n AS DOUBLE)) AS expected
FROM grid GROUP BY zone, dow, band
"""

RECENT_HISTORY_SQL = f"""
WITH dense AS ({DENSE_DAILY_SQL})
SELECT date, n FROM dense WHERE date > (SELECT max(date) FROM dense) - INTERVAL 60 DAY
"""

RECURSIVE_NAIVE_FORECAST_SQL = f"""
WITH dense AS ({DENSE_DAILY_SQL}), last AS (SELECT max(date) AS d FROM dense)
SELECT CAST((SELECT d FROM last) + INTERVAL (k) DAY AS DATE) AS date, CAST(k AS INTEGER) AS step,
       floor(CAST(n AS DOUBLE) * 10 + 0.5) / 10 AS pred
FROM range(1, 15) t(k)
JOIN dense ON dense.date = (SELECT d FROM last) - INTERVAL (CASE WHEN k <= 7 THEN 7 - k ELSE 14 - k END) DAY
"""

# The naive side of the backtest: the same weekday's last count before the origin.
NAIVE_BACKTEST_SQL = f"""
WITH dense AS ({DENSE_DAILY_SQL}), last AS (SELECT max(date) AS d FROM dense),
origins AS (SELECT date AS origin FROM dense, last WHERE date BETWEEN d - INTERVAL 90 DAY AND d - INTERVAL 14 DAY),
errors AS (
    SELECT k, CAST(a.n AS DOUBLE) - b.n AS e
    FROM origins, range(1, 15) t(k)
    JOIN dense a ON a.date = origin + INTERVAL (k) DAY
    JOIN dense b ON b.date = origin + INTERVAL (CASE WHEN k <= 7 THEN k - 7 ELSE k - 14 END) DAY)
SELECT CAST(k AS INTEGER) AS step, count(*) AS origins, floor(avg(abs(e)) * 100 + 0.5) / 100 AS naive_mae,
       floor(sqrt(avg(e * e)) * 100 + 0.5) / 100 AS naive_rmse
FROM errors GROUP BY k
"""
