"""Model features of the weekly slot panel and of the daily series.

Lags and rolling means look only backwards and need a full window: a value
that would need periods before the first one is NULL, and rows with any NULL
feature are the warm-up that is dropped. The slot windows are partitioned by
slot and the zone context by zone; both are satisfied by the grid's zone
partitioning, so building features adds sorts but no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions import calendar
from beatgrid.operators.grids import DENSE_SLOT_GRID_SQL, HOLIDAY_FLAGS_SQL

SLOT_FEATURES = ("trend", "month_sin", "month_cos", "zone_code", "lag_1", "roll_4", "roll_8", "zone_ctx")
DAILY_FEATURES = ("dow", "month_sin", "month_cos", "trend", "holiday", "eve",
                  "lag_1", "lag_7", "lag_14", "roll_7", "roll_28")


def _guarded_mean(value: Column, window, periods: int, rows_per_period: int = 1) -> Column:
    """Mean over a backward frame, NULL unless the frame is complete."""
    need = periods * rows_per_period
    return F.when(F.count(value).over(window) == need, F.sum(value).over(window) / F.lit(float(periods)))


def zone_codes(grid: DataFrame) -> DataFrame:
    """0-based position of each grid zone in ascending name order."""
    from beatgrid.operators.ranking import global_row_number

    zones = grid.select("zone").distinct()
    return global_row_number(zones, [F.col("zone").asc()], "_pos").select(
        "zone", (F.col("_pos") - 1).cast("int").alias("zone_code")
    )


def _slot_windows(frame: DataFrame, first_week, codes: DataFrame) -> DataFrame:
    trend = (F.datediff("week_start", first_week) / F.lit(7)).cast("int")
    slot_w = Window.partitionBy("zone", "dow", "band").orderBy("week_start")
    zone_w = Window.partitionBy("zone").orderBy("trend")
    n = F.col("n").cast("double")
    with_trend = frame.withColumn("trend", trend)
    feats = with_trend.select(
        "week_start", "zone", "dow", "band", "n", "trend",
        calendar.month_sin("week_start").alias("month_sin"),
        calendar.month_cos("week_start").alias("month_cos"),
        F.lag(n, 1).over(slot_w).alias("lag_1"),
        *[_guarded_mean(n, slot_w.rowsBetween(-k, -1), k).alias(f"roll_{k}") for k in config.SLOT_ROLL_WEEKS],
        _guarded_mean(n, zone_w.rangeBetween(-config.ZONE_CONTEXT_WEEKS, -1),
                      config.ZONE_CONTEXT_WEEKS, config.SLOTS_PER_ZONE).alias("zone_ctx"),
    )
    return feats.join(codes, "zone")


def slot_feature_table(grid: DataFrame) -> DataFrame:
    """Training features of every grid row after the warm-up weeks."""
    first = grid.select(F.min("week_start")).scalar()
    feats = _slot_windows(grid, first, zone_codes(grid))
    return feats.dropna(subset=list(SLOT_FEATURES)).select(
        "week_start", "zone", "dow", "band", "n", *SLOT_FEATURES
    )


def next_week_features(grid: DataFrame) -> DataFrame:
    """Features of the week after the last grid week, from observed counts.

    The grid is pruned to the weeks the longest window needs, one empty week
    is appended and the same windows run, so the result equals the training
    features computed one week later.
    """
    first = grid.select(F.min("week_start")).scalar()
    last = grid.select(F.max("week_start")).scalar()
    target = F.date_add(last, 7)
    history = max(max(config.SLOT_ROLL_WEEKS), config.ZONE_CONTEXT_WEEKS)
    recent = grid.where(F.col("week_start") > F.date_sub(last, 7 * history))
    appended = (
        recent.select("zone", "dow", "band").distinct()
        .select(target.alias("week_start"), "zone", "dow", "band", F.lit(None).cast("long").alias("n"))
    )
    frame = recent.select("week_start", "zone", "dow", "band", "n").unionByName(appended)
    feats = _slot_windows(frame, first, zone_codes(grid))
    return feats.where(F.col("week_start") == target).select("week_start", "zone", "dow", "band", *SLOT_FEATURES)


def zone_history_codes(grid: DataFrame) -> DataFrame:
    """A number for each zone and week, up to the week after the last: the
    mean count of the zone's slots in all earlier weeks, NULL in the first.

    It tells any number of zones apart in one column and never sees the week
    it stands for or later ones.
    """
    weeks = grid.groupBy("zone", "week_start").agg(F.sum("n").alias("n"), F.count("*").alias("slots"))
    following = weeks.groupBy("zone").agg(F.date_add(F.max("week_start"), 7).alias("week_start"))
    earlier = Window.partitionBy("zone").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.sum("n").over(earlier).cast("double") / F.sum("slots").over(earlier)
    return weeks.unionByName(following, allowMissingColumns=True).select("week_start", "zone", mean.alias("code"))


def daily_feature_table(flags: DataFrame, keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Daily features after the 28-day warm-up, with the columns to ``keep``.

    The window runs per series key; a series is one group whose length is its
    number of days, not its number of reports.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    first = F.min("date").over(Window.partitionBy(*keys)) if keys else flags.select(F.min("date")).scalar()
    n = F.col("n").cast("double")
    feats = flags.select(
        *keys, "date", "n", *keep,
        F.weekday("date").alias("dow"),
        calendar.month_sin("date").alias("month_sin"),
        calendar.month_cos("date").alias("month_cos"),
        F.datediff("date", first).alias("trend"),
        "holiday", "eve",
        *[F.lag(n, k).over(w).alias(f"lag_{k}") for k in config.DAILY_LAGS],
        *[_guarded_mean(n, w.rowsBetween(-k, -1), k).alias(f"roll_{k}") for k in config.DAILY_ROLLS],
    )
    return feats.dropna(subset=list(DAILY_FEATURES))


# Equivalent SQL (DuckDB dialect), used to test the features.
_SLOT_WINDOWS_SQL = """
  trend, sin(2 * pi() * month(week_start) / 12) AS month_sin, cos(2 * pi() * month(week_start) / 12) AS month_cos,
  CAST(dense_rank() OVER (ORDER BY zone) - 1 AS INTEGER) AS zone_code,
  CAST(lag(n) OVER s AS DOUBLE) AS lag_1,
  CASE WHEN count(n) OVER (s ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
       THEN sum(n) OVER (s ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) / 4.0 END AS roll_4,
  CASE WHEN count(n) OVER (s ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) = 8
       THEN sum(n) OVER (s ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) / 8.0 END AS roll_8,
  CASE WHEN count(n) OVER (z RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING) = 168
       THEN sum(n) OVER (z RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING) / 4.0 END AS zone_ctx
"""

SLOT_FEATURE_TABLE_SQL = f"""
WITH grid AS ({DENSE_SLOT_GRID_SQL}),
g AS (SELECT *, CAST((week_start - (SELECT min(week_start) FROM grid)) / 7 AS INTEGER) AS trend FROM grid),
f AS (SELECT week_start, zone, dow, band, n, {_SLOT_WINDOWS_SQL}
      FROM g WINDOW s AS (PARTITION BY zone, dow, band ORDER BY week_start), z AS (PARTITION BY zone ORDER BY trend))
SELECT * FROM f WHERE lag_1 IS NOT NULL AND roll_4 IS NOT NULL AND roll_8 IS NOT NULL AND zone_ctx IS NOT NULL
"""

ZONE_HISTORY_CODES_SQL = f"""
WITH grid AS ({DENSE_SLOT_GRID_SQL}),
weeks AS (SELECT DISTINCT week_start, zone FROM grid
          UNION ALL SELECT DISTINCT CAST((SELECT max(week_start) FROM grid) + INTERVAL 7 DAY AS DATE), zone FROM grid)
SELECT w.week_start, w.zone, avg(CAST(g.n AS DOUBLE)) AS code
FROM weeks w LEFT JOIN grid g ON g.zone = w.zone AND g.week_start < w.week_start
GROUP BY w.week_start, w.zone
"""

NEXT_WEEK_FEATURES_SQL = f"""
WITH grid AS ({DENSE_SLOT_GRID_SQL}),
ext AS (SELECT week_start, zone, dow, band, n FROM grid
        UNION ALL
        SELECT DISTINCT CAST((SELECT max(week_start) FROM grid) + INTERVAL 7 DAY AS DATE), zone, dow, band, NULL FROM grid),
g AS (SELECT *, CAST((week_start - (SELECT min(week_start) FROM grid)) / 7 AS INTEGER) AS trend FROM ext),
f AS (SELECT week_start, zone, dow, band, n, {_SLOT_WINDOWS_SQL}
      FROM g WINDOW s AS (PARTITION BY zone, dow, band ORDER BY week_start), z AS (PARTITION BY zone ORDER BY trend))
SELECT week_start, zone, dow, band, trend, month_sin, month_cos, zone_code, lag_1, roll_4, roll_8, zone_ctx
FROM f WHERE n IS NULL
"""

DAILY_FEATURE_TABLE_SQL = f"""
WITH flags AS ({HOLIDAY_FLAGS_SQL}),
f AS (
  SELECT date, n, CAST(isodow(date) - 1 AS INTEGER) AS dow,
         sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
         CAST(date - (SELECT min(date) FROM flags) AS INTEGER) AS trend, holiday, eve,
         CAST(lag(n, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(n, 7) OVER w AS DOUBLE) AS lag_7,
         CAST(lag(n, 14) OVER w AS DOUBLE) AS lag_14,
         CASE WHEN count(n) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
              THEN sum(n) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7.0 END AS roll_7,
         CASE WHEN count(n) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
              THEN sum(n) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) / 28.0 END AS roll_28
  FROM flags WINDOW w AS (ORDER BY date))
SELECT * FROM f WHERE lag_14 IS NOT NULL AND roll_28 IS NOT NULL
"""
