"""Slot and daily count models: fit, evaluate on the hold-out, forecast.

The slot model learns next week's count of every (zone, dow, band) from the
slot features; the daily model learns the city-wide daily count, with two
quantile models for an interval that is widened by conformal calibration.
Models are fitted on the training periods only and are not refitted after
evaluation, so published forecasts come from models that never saw the
hold-out.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions.rounding import round_half_up
from beatgrid.models.boosting import BoostedTrees, BoostedTreesModel, fit_series
from beatgrid.operators import evaluation, forecasts
from beatgrid.operators.features import DAILY_FEATURES
from beatgrid.session import stage

SLOT_MODEL_FEATURES = ("zone_code", "dow", "band", "trend", "month_sin", "month_cos", "lag_1", "roll_4", "roll_8", "zone_ctx")


@dataclass(frozen=True)
class ModelSettings:
    rounds: int
    rate: float
    max_leaves: int
    min_rows_per_leaf: int


PUBLISHED_SLOT = ModelSettings(**config.SLOT_MODEL)
PUBLISHED_DAILY = ModelSettings(**config.DAILY_MODEL)


def _trees(settings: ModelSettings, features, categories, loss="poisson", quantile=0.5) -> BoostedTrees:
    return BoostedTrees(features=list(features), loss=loss, quantile=quantile, rounds=settings.rounds,
                        rate=settings.rate, max_leaves=settings.max_leaves,
                        min_rows_per_leaf=settings.min_rows_per_leaf, categories=categories)


# Slot model

def slot_split(slot_features: DataFrame, test_weeks: int = config.TEST_WEEKS) -> DataFrame:
    return evaluation.temporal_split(slot_features, "week_start", test_weeks)


def fit_slot_model(split: DataFrame, settings: ModelSettings = PUBLISHED_SLOT) -> BoostedTreesModel:
    """Poisson trees on the training weeks; zone, dow and band categorical."""
    train = split.where(F.col("split") == "train")
    zones = int(split.agg(F.max("zone_code")).first()[0]) + 1
    categories = {"zone_code": zones, "dow": config.DAYS, "band": config.BANDS}
    return _trees(settings, SLOT_MODEL_FEATURES, categories).fit(train)


def predict_counts(model: BoostedTreesModel, df: DataFrame, output: str = "expected") -> DataFrame:
    """Model mean floored at 0."""
    return model.transform(df, "_p").withColumn(output, F.greatest(F.lit(0.0), F.col("_p"))).drop("_p")


def forecast_next_week(model: BoostedTreesModel, next_features: DataFrame) -> DataFrame:
    return predict_counts(model, next_features).select("week_start", "zone", "dow", "band", "expected")


def slot_model_evaluation(split: DataFrame, model: BoostedTreesModel) -> DataFrame:
    """Baseline and model errors on the test weeks (one step ahead with true
    lags), 4 decimals, with the percent improvement."""
    with_base = evaluation.slot_mean_baseline(split)
    test = predict_counts(model, with_base.where(F.col("split") == "test"), "model_pred")
    sizes = evaluation.slot_split_sizes(split)
    b_mae, b_rmse = evaluation.error_columns(F.col("n"), F.col("baseline"), 4)
    m_mae, m_rmse = evaluation.error_columns(F.col("n"), F.col("model_pred"), 4)
    errors = test.agg(b_mae.alias("baseline_mae"), b_rmse.alias("baseline_rmse"),
                      m_mae.alias("model_mae"), m_rmse.alias("model_rmse"))
    row = evaluation.side_by_side(sizes, errors)
    return row.select(
        "*",
        evaluation.improvement_pct(F.col("model_mae"), F.col("baseline_mae")).alias("mae_gain_pct"),
        evaluation.improvement_pct(F.col("model_rmse"), F.col("baseline_rmse")).alias("rmse_gain_pct"),
    )


# Daily models

def daily_split(daily_features: DataFrame) -> DataFrame:
    return evaluation.temporal_split(daily_features, "date", config.TEST_DAYS, config.CALIBRATION_DAYS)


@dataclass
class DailyModels:
    point: BoostedTreesModel
    lower: BoostedTreesModel
    upper: BoostedTreesModel


def fit_daily_models(split: DataFrame, settings: ModelSettings = PUBLISHED_DAILY) -> DailyModels:
    """The point model trains on every date before the test days; the 0.1 and
    0.9 quantile models train without the calibration days."""
    cats = {"dow": config.DAYS}
    estimators = {
        "point": _trees(settings, DAILY_FEATURES, cats),
        "lower": _trees(settings, DAILY_FEATURES, cats, "quantile", config.LOWER_QUANTILE),
        "upper": _trees(settings, DAILY_FEATURES, cats, "quantile", config.UPPER_QUANTILE),
    }
    kinds = F.when(F.col("split") == "train", F.array(*map(F.lit, estimators))).when(F.col("split") == "calibration", F.array(F.lit("point")))
    rows = split.select(F.explode(kinds).alias("kind"), "n", *DAILY_FEATURES)
    return DailyModels(**{r.kind: pickle.loads(r.model) for r in fit_series(rows, estimators).collect()})


def score_bounds(models: DailyModels, df: DataFrame) -> DataFrame:
    lo = models.lower.transform(df, "lo")
    return models.upper.transform(lo, "hi")


def conformal_adjustment(split: DataFrame, models: DailyModels) -> DataFrame:
    cal = score_bounds(models, split.where(F.col("split") == "calibration"))
    return evaluation.conformal_adjustment(cal)


def interval_coverage(split: DataFrame, models: DailyModels, adjustment: DataFrame) -> DataFrame:
    test = score_bounds(models, split.where(F.col("split") == "test"))
    # The adjustment is one number, fetched once.
    q = adjustment.select("adjustment").first()[0]
    return evaluation.interval_coverage(test, F.lit(q).cast("double"))


def daily_model_evaluation(split: DataFrame, models: DailyModels) -> DataFrame:
    test_split = split.withColumn("split", F.when(F.col("split") == "calibration", "train").otherwise(F.col("split")))
    naive = evaluation.daily_naive_evaluation(test_split.drop("split"))
    test = predict_counts(models.point, split.where(F.col("split") == "test"), "model_pred")
    mod = test.agg(*evaluation.error_columns(F.col("n"), F.col("model_pred"), 2)).toDF("model_mae", "model_rmse")
    row = evaluation.side_by_side(naive.toDF("train_days", "test_days", "test_start", "baseline_mae", "baseline_rmse"), mod)
    return row.select(
        "*",
        evaluation.improvement_pct(F.col("model_mae"), F.col("baseline_mae")).alias("mae_gain_pct"),
        evaluation.improvement_pct(F.col("model_rmse"), F.col("baseline_rmse")).alias("rmse_gain_pct"),
    )


def daily_forecast(dense_daily: DataFrame, holidays: DataFrame, models: DailyModels, adjustment: DataFrame,
                   horizon: int = config.HORIZON_DAYS) -> DataFrame:
    """Recursive forecast with the point model; bounds from the quantile models
    on each step's features, widened by the same adjustment at every step."""
    def point(df: DataFrame) -> DataFrame:
        return models.point.transform(df, "prediction")

    steps = stage(forecasts.recursive_forecast(dense_daily, holidays, point, horizon))
    q = F.lit(adjustment.select("adjustment").first()[0]).cast("double")
    bounded = score_bounds(models, steps)
    lo, hi = evaluation.calibrated_bounds(F.col("lo"), F.col("hi"), q)
    return bounded.select(
        "date", F.col("step").cast("int").alias("step"),
        round_half_up(F.col("pred"), 1).alias("pred"),
        round_half_up(lo, 1).alias("lo"),
        round_half_up(hi, 1).alias("hi"),
    )


def daily_forecast_backtest(dense_daily: DataFrame, holidays: DataFrame, split: DataFrame, models: DailyModels,
                            adjustment: DataFrame, horizon: int = config.HORIZON_DAYS) -> DataFrame:
    """Errors and interval coverage of the recursive forecast for each day
    ahead, over every origin in the test period, beside those of the naive
    forecast. A forecast sees only the counts up to its origin, and the models
    are the published ones, which never saw the test days."""
    origins = stage(forecasts.backtest_origins(split.where(F.col("split") == "test"), horizon))

    def forecast(predictor: forecasts.Predictor) -> DataFrame:
        return forecasts.recursive_forecast(dense_daily, holidays, predictor, horizon, origins=origins)

    steps = stage(forecast(lambda df: models.point.transform(df, "prediction")))
    lo, hi = evaluation.calibrated_bounds(F.col("lo"), F.col("hi"), F.lit(adjustment.select("adjustment").first()[0]).cast("double"))
    naive = forecast(forecasts.naive_predictor()).select("origin", "step", F.col("pred").alias("naive"))
    rows = score_bounds(models, steps).select("origin", "step", "date", "pred", lo.alias("lo"), hi.alias("hi")).join(
        naive, ["origin", "step"]).join(dense_daily.select("date", "n"), "date")
    return evaluation.errors_by_step(rows)


def model_summary(name: str, model: BoostedTreesModel, train: DataFrame, time_col: str) -> DataFrame:
    """One row describing a fitted model and its training data and loss."""
    scored = model.transform(train, "_p")
    y, p = F.col("n").cast("double"), F.col("_p")
    if model.loss == "poisson":
        loss = F.avg(2 * (F.when(y > 0, y * F.log(y / p)).otherwise(0.0) - (y - p)))
    else:
        tau = F.lit(model.quantile)
        loss = F.avg(F.greatest(tau * (y - p), (tau - 1) * (y - p)))
    return scored.agg(
        F.lit(name).alias("model"), F.lit(model.loss).alias("loss"),
        F.lit(len(model.trees)).alias("rounds"), F.lit(model.rate).alias("rate"), F.lit(model.init).alias("init"),
        F.count(F.lit(1)).alias("train_rows"), F.min(time_col).alias("train_start"), F.max(time_col).alias("train_end"),
        loss.alias("train_loss"),
    )
