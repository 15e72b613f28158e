"""Temporal hold-out splits, baselines, error metrics and conformal intervals.

Nothing is shuffled: the last N periods are the test set and the N before
them can be set aside for calibration. Metrics are single-row aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions.rounding import round_half_up
from beatgrid.operators.features import DAILY_FEATURE_TABLE_SQL, SLOT_FEATURE_TABLE_SQL

SLOT = ("zone", "dow", "band")


def period_start_from_end(df: DataFrame, time_col: str, periods: int, skip: int = 0) -> Column:
    """Scalar: the first of the last ``periods`` distinct periods, counting
    back from the end after skipping the last ``skip`` ones."""
    last = df.select(time_col).distinct().orderBy(F.col(time_col).desc()).limit(periods + skip)
    return last.orderBy(F.col(time_col).asc()).limit(periods).select(F.min(time_col)).scalar()


def series_cuts(df: DataFrame, time_col: str, test: int, calibration: int, keys: Sequence[str]) -> DataFrame:
    """Per series: the first of its own last ``test`` periods and of the ``calibration`` periods before them."""
    last = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    periods = df.select(*keys, time_col).distinct().withColumn("_place", F.row_number().over(last))
    return periods.groupBy(*keys).agg(
        F.min(F.when(F.col("_place") <= test, F.col(time_col))).alias("test_start"),
        F.min(F.when(F.col("_place") <= test + calibration, F.col(time_col))).alias("calibration_start"))


def temporal_split(df: DataFrame, time_col: str, test: int, calibration: int = 0, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``split``: test for the last ``test`` periods, calibration for the
    ``calibration`` periods before them, train for the rest. With ``keys``
    each series is cut at its own dates."""
    if keys:
        time = F.col(time_col)
        split = F.when(time >= F.col("test_start"), "test").when(time >= F.col("calibration_start"), "calibration").otherwise("train")
        cut = df.join(series_cuts(df, time_col, test, calibration, keys), list(keys))
        return cut.withColumn("split", split).drop("test_start", "calibration_start")
    test_start = period_start_from_end(df, time_col, test)
    label = F.when(F.col(time_col) >= test_start, "test")
    if calibration:
        cal_start = period_start_from_end(df, time_col, calibration, skip=test)
        label = label.when(F.col(time_col) >= cal_start, "calibration")
    return df.withColumn("split", label.otherwise("train"))


def error_columns(actual: Column, pred: Column, digits: int) -> list[Column]:
    """MAE and RMSE aggregates rounded half up."""
    e = actual.cast("double") - pred.cast("double")
    return [
        round_half_up(F.avg(F.abs(e)), digits).alias("mae"),
        round_half_up(F.sqrt(F.avg(e * e)), digits).alias("rmse"),
    ]


def slot_mean_baseline(split: DataFrame) -> DataFrame:
    """Adds ``baseline``: the slot's training mean, or the overall training
    mean for a slot never seen in training."""
    train = split.where(F.col("split") == "train")
    means = train.groupBy(*SLOT).agg(F.avg("n").alias("_slot_mean"))
    overall = train.select(F.avg("n")).scalar()
    return split.join(means, list(SLOT), "left").withColumn(
        "baseline", F.coalesce(F.col("_slot_mean"), overall)
    ).drop("_slot_mean")


def slot_split_sizes(split: DataFrame) -> DataFrame:
    """train_weeks, test_weeks, slots and test_start of a split slot table."""
    return split.agg(
        F.count_distinct(F.when(F.col("split") == "train", F.col("week_start"))).alias("train_weeks"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("week_start"))).alias("test_weeks"),
        F.count_distinct(*[F.col(c) for c in SLOT]).alias("slots"),
        F.min(F.when(F.col("split") == "test", F.col("week_start"))).alias("test_start"),
    )


def slot_baseline_evaluation(features: DataFrame, test_weeks: int = config.TEST_WEEKS) -> DataFrame:
    """Hold-out MAE and RMSE (4 decimals) of the slot-mean baseline."""
    split = slot_mean_baseline(temporal_split(features, "week_start", test_weeks))
    sizes = slot_split_sizes(split)
    errors = split.where(F.col("split") == "test").agg(*error_columns(F.col("n"), F.col("baseline"), 4))
    return side_by_side(sizes, errors)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Columns of single-row frames side by side; each further frame is one
    scalar subquery returning a struct, so it is computed once."""
    first, *rest = frames
    out = first
    for k, f in enumerate(rest):
        out = out.withColumn(f"_s{k}", f.select(F.struct(*f.columns)).scalar())
    cols = [F.col(c) for c in first.columns]
    for k, f in enumerate(rest):
        cols += [F.col(f"_s{k}")[c].alias(c) for c in f.columns]
    return out.select(*cols)


def daily_naive_evaluation(features: DataFrame, test_days: int = config.TEST_DAYS) -> DataFrame:
    """Hold-out MAE and RMSE (2 decimals) of the same-weekday-last-week forecast."""
    split = temporal_split(features, "date", test_days)
    sizes = split.agg(
        F.count_if(F.col("split") == "train").alias("train_days"),
        F.count_if(F.col("split") == "test").alias("test_days"),
        F.min(F.when(F.col("split") == "test", F.col("date"))).alias("test_start"),
    )
    errors = split.where(F.col("split") == "test").agg(*error_columns(F.col("n"), F.col("lag_7"), 2))
    return side_by_side(sizes, errors)


def improvement_pct(model: Column, baseline: Column) -> Column:
    """100 * (1 - model / baseline) from already rounded errors, 2 decimals;
    NULL when the baseline error is 0."""
    return round_half_up(F.lit(100.0) * (F.lit(1.0) - F.try_divide(model, F.when(baseline != 0, baseline))), 2)


def conformal_adjustment(scored: DataFrame, coverage: float = config.TARGET_COVERAGE, keys: Sequence[str] = ()) -> DataFrame:
    """q-hat of conformalized quantile regression over calibration rows with
    columns n, lo and hi: the score max(lo - n, n - hi) at level
    min(1, ceil((n_cal + 1) * coverage) / n_cal), interpolated linearly
    between order statistics. One row per series: n_cal, level, adjustment.
    """
    score = F.greatest(F.col("lo") - F.col("n"), F.col("n") - F.col("hi")).cast("double")
    return conformal_quantile(scored.select(*keys, score.alias("score")), coverage, keys)


def conformal_quantile(scores: DataFrame, coverage: float = config.TARGET_COVERAGE, keys: Sequence[str] = (),
                       level_name: str = "level") -> DataFrame:
    """The adjustment from the scores themselves; the level depends on how many a series has.

    The scores of one calibration set are sorted in one group; its size is
    the number of calibration periods.
    """
    agg = scores.groupBy(*keys).agg(F.count("score").alias("n_cal"), F.array_sort(F.collect_list("score")).alias("_sorted"))
    n = F.col("n_cal")
    level = F.least(F.lit(1.0), F.ceil((n + 1) * F.lit(coverage)) / n)
    h = (n - 1) * F.col(level_name)
    lower = F.floor(h).cast("int")
    upper = F.least(lower + 1, n - 1).cast("int")
    lo_v = F.element_at("_sorted", lower + 1)
    hi_v = F.element_at("_sorted", upper + 1)
    return agg.withColumn(level_name, level).select(
        *keys, "n_cal", level_name, (lo_v + (h - lower) * (hi_v - lo_v)).alias("adjustment")
    )


def calibrated_bounds(lo: Column, hi: Column, q: Column) -> tuple[Column, Column]:
    """[max(0, lo - q), hi + q]; crossed bounds are left as they are."""
    return F.greatest(F.lit(0.0), lo - q), hi + q


def interval_coverage(scored: DataFrame, adjustment: Column) -> DataFrame:
    """Percent of rows inside [lo, hi] and inside the calibrated band, ends
    included, 1 decimal, with the number of rows."""
    c_lo, c_hi = calibrated_bounds(F.col("lo"), F.col("hi"), adjustment)
    inside_raw = (F.col("n") >= F.col("lo")) & (F.col("n") <= F.col("hi"))
    inside_cal = (F.col("n") >= c_lo) & (F.col("n") <= c_hi)
    return scored.agg(
        F.count(F.lit(1)).alias("test_days"),
        round_half_up(F.lit(100.0) * F.avg(inside_raw.cast("double")), 1).alias("raw_pct"),
        round_half_up(F.lit(100.0) * F.avg(inside_cal.cast("double")), 1).alias("calibrated_pct"),
    )


def errors_by_step(forecasts: DataFrame) -> DataFrame:
    """Errors (2 decimals) of ``pred`` and of ``naive`` against ``n`` and the
    percent of rows inside [lo, hi] (1 decimal), for each day ahead."""
    model, naive = (error_columns(F.col("n"), F.col(c), 2) for c in ("pred", "naive"))
    inside = (F.col("n") >= F.col("lo")) & (F.col("n") <= F.col("hi"))
    return forecasts.groupBy("step").agg(
        F.count("*").alias("origins"), model[0].alias("model_mae"), model[1].alias("model_rmse"),
        naive[0].alias("naive_mae"), naive[1].alias("naive_rmse"),
        round_half_up(F.lit(100.0) * F.avg(inside.cast("double")), 1).alias("coverage_pct"))


# Equivalent SQL (DuckDB dialect), used to test the evaluations.
SLOT_BASELINE_EVALUATION_SQL = f"""
WITH feats AS ({SLOT_FEATURE_TABLE_SQL}),
ts AS (SELECT min(week_start) AS t FROM (SELECT DISTINCT week_start FROM feats ORDER BY week_start DESC LIMIT 26) w),
sp AS (SELECT *, CASE WHEN week_start >= (SELECT t FROM ts) THEN 'test' ELSE 'train' END AS split FROM feats),
means AS (SELECT zone, dow, band, avg(n) AS m FROM sp WHERE split = 'train' GROUP BY zone, dow, band),
scored AS (SELECT sp.n, coalesce(means.m, (SELECT avg(n) FROM sp WHERE split = 'train')) AS p
           FROM sp LEFT JOIN means USING (zone, dow, band) WHERE split = 'test')
SELECT (SELECT CAST(count(DISTINCT week_start) AS BIGINT) FROM sp WHERE split = 'train') AS train_weeks,
       (SELECT CAST(count(DISTINCT week_start) AS BIGINT) FROM sp WHERE split = 'test') AS test_weeks,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT zone, dow, band FROM sp)) AS slots,
       (SELECT t FROM ts) AS test_start,
       floor(avg(abs(n - p)) * 10000 + 0.5) / 10000 AS mae,
       floor(sqrt(avg((n - p) * (n - p))) * 10000 + 0.5) / 10000 AS rmse
FROM scored
"""

DAILY_NAIVE_EVALUATION_SQL = f"""
WITH feats AS ({DAILY_FEATURE_TABLE_SQL}),
ts AS (SELECT min(date) AS t FROM (SELECT date FROM feats ORDER BY date DESC LIMIT 90) w)
SELECT CAST(count(*) FILTER (WHERE date < (SELECT t FROM ts)) AS BIGINT) AS train_days,
       CAST(count(*) FILTER (WHERE date >= (SELECT t FROM ts)) AS BIGINT) AS test_days,
       (SELECT t FROM ts) AS test_start,
       floor(avg(abs(n - lag_7)) FILTER (WHERE date >= (SELECT t FROM ts)) * 100 + 0.5) / 100 AS mae,
       floor(sqrt(avg((n - lag_7) * (n - lag_7)) FILTER (WHERE date >= (SELECT t FROM ts))) * 100 + 0.5) / 100 AS rmse
FROM feats
"""
