"""Weekly slot counts, daily totals, zone totals and run metadata.

Each aggregate groups the clean incident rows once; Spark's partial (map-side)
aggregation collapses a hot zone before the shuffle, so a zone holding a third
of all lines costs no more than any other after the first stage. All of them
also take a rollup of the incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.functions import calendar
from beatgrid.operators.cleaning import CLEAN_INCIDENTS_SQL
from beatgrid.operators.rollup import with_rows
from beatgrid.session import stage

SLOT_KEYS = ("week_start", "zone", "dow", "band")


def latest_date(incidents: DataFrame):
    """The latest incident date as a scalar subquery column."""
    return incidents.select(F.max("date")).scalar()


def weekly_slots(incidents: DataFrame) -> DataFrame:
    """Sum of weight per (week_start, zone, dow, band), complete weeks only.

    Only weeks after the last complete one (the Monday of ``max(date) - 6``)
    are dropped, so a partial first week stays. The sparse result has no zero
    rows. The latest date is carried through the same aggregate, which is
    written once to the checkpoint folder: the cut then reads that small table
    instead of scanning the incidents a second time.
    """
    agg = stage(incidents.groupBy(*SLOT_KEYS).agg(
        F.sum("qty").cast("long").alias("n"), F.max("date").alias("_last_date")
    ))
    cutoff = calendar.last_complete_week(agg.select(F.max("_last_date")).scalar())
    return agg.where(F.col("week_start") <= cutoff).select(*SLOT_KEYS, "n")


def complete_weeks(incidents: DataFrame) -> DataFrame:
    """Rows of weeks up to the last complete one (the Monday of
    ``max(date) - 6``); only a partial last week is cut."""
    cutoff = calendar.last_complete_week(incidents.select(F.max("date")).scalar())
    return incidents.where(F.col("week_start") <= cutoff)


def daily_totals(incidents: DataFrame) -> DataFrame:
    """Sum of weight per calendar date, the last partial week included."""
    return incidents.groupBy("date").agg(F.sum("qty").cast("long").alias("n"))


def daily_totals_by_level(counts: DataFrame) -> DataFrame:
    """``level``, ``key``, ``date`` and ``n``: the daily totals of the city (key
    ``all``), of every district (by the rows' own number) and of every zone,
    from one shuffle."""
    sets = counts.groupingSets([["date"], ["date", "district"], ["date", "zone"]], "date", "district", "zone").agg(
        F.sum("qty").cast("long").alias("n"), F.grouping("district").alias("_all_districts"), F.grouping("zone").alias("_all_zones"))
    level = F.when(F.col("_all_zones") == 0, "zone").when(F.col("_all_districts") == 0, "district").otherwise("city")
    key = F.when(F.col("_all_zones") == 0, F.col("zone")).when(F.col("_all_districts") == 0, F.col("district").cast("string")).otherwise("all")
    return sets.select(level.alias("level"), key.alias("key"), "date", "n").where("key is not null")


def zone_weekly_totals(slots: DataFrame) -> DataFrame:
    """Each zone's total per week, summed over its slots."""
    return slots.groupBy("zone", "week_start").agg(F.sum("n").cast("long").alias("n"))


def dataset_summary(incidents: DataFrame) -> DataFrame:
    """One row of run metadata: date range, last complete week, distinct
    zones, rows kept and complete weeks with data.

    Incidents are first reduced to one row per (zone, week_start), so the
    distinct counts and the cut run over a table of zones x weeks.
    """
    per_zone_week = with_rows(incidents).groupBy("zone", "week_start").agg(
        F.min("date").alias("d0"), F.max("date").alias("d1"), F.sum("rows").alias("rows")
    )
    cutoff = calendar.last_complete_week(per_zone_week.select(F.max("d1")).scalar())
    return per_zone_week.agg(
        F.min("d0").alias("date_min"),
        F.max("d1").alias("date_max"),
        F.count_distinct("zone").alias("zones"),
        F.sum("rows").cast("long").alias("rows_kept"),
        F.count_distinct(F.when(F.col("week_start") <= cutoff, F.col("week_start"))).alias("weeks"),
    ).select(
        "date_min", "date_max",
        calendar.last_complete_week(F.col("date_max")).alias("last_complete_week"),
        "zones", "rows_kept", "weeks",
    )


# Equivalent SQL (DuckDB dialect), used to test the aggregates.

LAST_COMPLETE_WEEK_SQL = "CAST(date_trunc('week', (SELECT max(date) FROM clean) - INTERVAL 6 DAY) AS DATE)"

WEEKLY_SLOTS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT week_start, zone, dow, band, CAST(sum(qty) AS BIGINT) AS n
FROM clean WHERE week_start <= {LAST_COMPLETE_WEEK_SQL}
GROUP BY week_start, zone, dow, band
"""

DAILY_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT date, CAST(sum(qty) AS BIGINT) AS n FROM clean GROUP BY date
"""

ZONE_WEEKLY_TOTALS_SQL = f"""
WITH slots AS ({WEEKLY_SLOTS_SQL})
SELECT zone, week_start, CAST(sum(n) AS BIGINT) AS n FROM slots GROUP BY zone, week_start
"""

DATASET_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT min(date) AS date_min, max(date) AS date_max, {LAST_COMPLETE_WEEK_SQL} AS last_complete_week,
       CAST(count(DISTINCT zone) AS BIGINT) AS zones, CAST(count(*) AS BIGINT) AS rows_kept,
       CAST(count(DISTINCT week_start) FILTER (WHERE week_start <= {LAST_COMPLETE_WEEK_SQL}) AS BIGINT) AS weeks
FROM clean
"""
