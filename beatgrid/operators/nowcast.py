"""Weekly report counts corrected for reports that aren't loaded yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.functions import calendar
from beatgrid.operators.cleaning import CLEAN_INCIDENTS_SQL
from beatgrid.session import stage

#: Weeks after which all reports of a week count as loaded.
SETTLED_WEEKS = 26
_WEEK_MICROS = 7 * 86_400_000_000


def nowcast_weekly_counts(incidents: DataFrame, settled: int = SETTLED_WEEKS) -> DataFrame:
    """Known, estimated and eventual reports per week and zone, as seen on the Monday
    after the last complete week.

    Needs clean rows with ``ingested_at``. Each report counts once, where its first
    valid line put it. The share of reports loaded within so many weeks is learned
    from the settled weeks of the whole city; known counts are divided by it. All but
    the first aggregate works on counts per week, zone and weeks of delay.
    """
    first = incidents.groupBy("report_id").agg(
        F.min(F.struct("ingested_at", "week_start", "zone")).alias("line"), F.max("date").alias("last_date")).select("line.*", "last_date")
    late = F.unix_micros("ingested_at") - (F.unix_date("week_start") + F.lit(7)) * F.lit(_WEEK_MICROS // 7)
    # Weeks from the week's end to the load, rounded down; -1 for all loads before it.
    delay = F.greatest(F.floor(late / F.lit(_WEEK_MICROS)), F.lit(-1))
    counts = stage(first.groupBy("week_start", "zone", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"), F.max("last_date").alias("last_date")))
    last_week = calendar.last_complete_week(counts.select(F.max("last_date")).scalar())
    aged = counts.withColumn("age", F.floor(F.datediff(last_week, "week_start") / F.lit(7)).cast("int")).where("age >= 0")
    known = F.col("delay") < F.col("age")
    # At most one entry per week of delay.
    by_delay = aged.where((F.col("age") >= settled) & known).groupBy("delay").agg(F.sum("n").alias("n"))
    delays = by_delay.select(F.collect_list(F.struct("delay", "n"))).scalar()
    weeks = aged.groupBy("week_start", "zone", "age").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("known"), F.sum("n").alias("eventual")).withColumn("delays", delays)

    def total(entries):
        return F.aggregate(entries, F.lit(0).cast("long"), lambda s, d: s + d["n"])

    in_time = F.filter("delays", lambda d: d["delay"] < F.col("age"))
    share = F.when(F.col("age") >= settled, F.lit(1.0)).otherwise(F.try_divide(total(in_time), total(F.col("delays"))))
    return weeks.withColumn("completeness", share).select(
        "week_start", "zone", "age", "known", "completeness", F.try_divide("known", "completeness").alias("estimate"), "eventual")


# Equivalent SQL (DuckDB dialect), used to test the corrected counts.
NOWCAST_WEEKLY_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL.replace('SELECT report_id,', 'SELECT ingested_at, report_id,', 1)}),
cut AS (SELECT CAST(date_trunc('week', max(date) - 6) AS DATE) AS last_week FROM clean),
firsts AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY ingested_at) = 1),
rows AS (
  SELECT week_start, zone, CAST((last_week - week_start) / 7 AS INTEGER) AS age,
         CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded, CAST(week_start + 7 AS TIMESTAMP) AS ended,
         CAST(last_week + 7 AS TIMESTAMP) AS seen
  FROM firsts, cut WHERE week_start <= last_week),
shares AS (
  SELECT a.age, count(*) FILTER (WHERE loaded < ended + a.age * INTERVAL 7 DAY) / count(*) AS completeness
  FROM rows, (SELECT unnest(range(0, 26)) AS age) a WHERE rows.age >= 26 AND loaded < seen GROUP BY a.age),
weeks AS (SELECT week_start, zone, age, count(*) FILTER (WHERE loaded < seen) AS known, count(*) AS eventual FROM rows GROUP BY ALL)
SELECT week_start, zone, w.age, known, CASE WHEN w.age >= 26 THEN 1.0::DOUBLE ELSE completeness END AS completeness,
       known / nullif(CASE WHEN w.age >= 26 THEN 1.0::DOUBLE ELSE completeness END, 0) AS estimate, eventual
FROM weeks w LEFT JOIN shares s ON s.age = w.age
"""
