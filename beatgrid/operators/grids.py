"""Dense panels: the week x slot grid and the daily series, zeros explicit.

The slot grid is built from the sparse weekly table: a spine of every
(week, zone, dow, band) with n = 0 is unioned with the sparse counts and the
union is hash-partitioned by zone once, then summed. Aggregating needs no
further shuffle, and every feature window downstream (per slot, per zone)
reuses the same partitioning. The grid's size is weeks x zones x 42 however
many reports there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.operators.aggregates import DAILY_TOTALS_SQL, WEEKLY_SLOTS_SQL

SLOT = ("zone", "dow", "band")


def slot_spine(zones: DataFrame, first_week, last_week) -> DataFrame:
    """Every (week_start, zone, dow, band) from ``first_week`` to ``last_week``
    for the given zones, generated with ``explode`` (no cross join)."""
    return zones.select(
        F.explode(F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
        "zone",
    ).select(
        "week_start", "zone",
        F.explode(F.sequence(F.lit(0), F.lit(config.DAYS - 1))).alias("dow"),
    ).select(
        "week_start", "zone", "dow",
        F.explode(F.sequence(F.lit(0), F.lit(config.BANDS - 1))).alias("band"),
    )


def dense_slot_grid(slots: DataFrame) -> DataFrame:
    """Every Monday from the first to the last week x every zone of ``slots``
    x 7 x 6, with n from ``slots`` or 0. Partitioned by zone."""
    first = slots.select(F.min("week_start")).scalar()
    last = slots.select(F.max("week_start")).scalar()
    zones = slots.select("zone").distinct()
    spine = slot_spine(zones, first, last).withColumn("n", F.lit(0).cast("long"))
    return (
        spine.unionByName(slots.select("week_start", "zone", "dow", "band", "n"))
        .repartition("zone")
        .groupBy("week_start", "zone", "dow", "band")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def dense_daily(daily: DataFrame, keys: Sequence[str] = (), until: Column | None = None) -> DataFrame:
    """Every date from each series' first to its last date (or to ``until``), n = 0 where absent."""
    keys = list(keys)
    bounds = daily.groupBy(*keys).agg(F.min("date").alias("_d0"), F.max("date").alias("_d1"))
    if until is not None:
        bounds = bounds.withColumn("_d1", until)
    spine = bounds.select(*keys, F.explode(F.sequence("_d0", "_d1")).alias("date"))
    return (
        spine.join(daily.select(*keys, "date", "n"), [*keys, "date"], "left")
        .select(*keys, "date", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def holiday_flags(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds holiday (the date is in the calendar) and eve (the next date is).

    The calendar is reduced to distinct non-NULL dates and each holiday
    marks itself and the day before, so one left join sets both flags.
    """
    cal = holidays.where(F.col("holiday_date").isNotNull()).select("holiday_date").distinct()
    marks = cal.select(
        F.explode(F.array(
            F.struct(F.col("holiday_date").alias("date"), F.lit(1).alias("h"), F.lit(0).alias("e")),
            F.struct(F.date_sub("holiday_date", 1).alias("date"), F.lit(0).alias("h"), F.lit(1).alias("e")),
        )).alias("m")
    ).select("m.*").groupBy("date").agg(F.max("h").alias("holiday"), F.max("e").alias("eve"))
    return daily.join(marks, "date", "left").select(
        *[c for c in daily.columns],
        F.coalesce(F.col("holiday"), F.lit(0)).cast("int").alias("holiday"),
        F.coalesce(F.col("eve"), F.lit(0)).cast("int").alias("eve"),
    )


# Equivalent SQL (DuckDB dialect), used to test the panels.
DENSE_SLOT_GRID_SQL = f"""
WITH slots AS ({WEEKLY_SLOTS_SQL}),
spine AS (
  SELECT CAST(w AS DATE) AS week_start, zone, dow, band
  FROM (SELECT DISTINCT zone FROM slots) z,
       range((SELECT min(week_start) FROM slots), (SELECT max(week_start) FROM slots) + INTERVAL 1 DAY, INTERVAL 7 DAY) t(w),
       range(7) d(dow), range(6) b(band))
SELECT s.week_start, s.zone, CAST(s.dow AS INTEGER) AS dow, CAST(s.band AS INTEGER) AS band, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM spine s LEFT JOIN slots USING (week_start, zone, dow, band)
"""

DENSE_DAILY_SQL = f"""
WITH daily AS ({DAILY_TOTALS_SQL})
SELECT CAST(d AS DATE) AS date, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM range((SELECT min(date) FROM daily), (SELECT max(date) FROM daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
LEFT JOIN daily ON daily.date = CAST(t.d AS DATE)
"""

HOLIDAY_FLAGS_SQL = f"""
WITH dense AS ({DENSE_DAILY_SQL}),
cal AS (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
SELECT date, n,
       CAST(EXISTS (SELECT 1 FROM cal WHERE holiday_date = date) AS INTEGER) AS holiday,
       CAST(EXISTS (SELECT 1 FROM cal WHERE holiday_date = date + INTERVAL 1 DAY) AS INTEGER) AS eve
FROM dense
"""
