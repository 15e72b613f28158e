"""Twelve-month profiles of zones and districts.

Recent rows (the last 366 dates) are counted per level (zone, and the row's
own district), key and category in one shuffle that carries every weighted
sum a profile needs; a second, small aggregation per key builds totals, top
categories, shares, flag rates and band counts. The rows can be incidents or
a rollup of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions.rounding import round_half_up
from beatgrid.operators.cleaning import CLEAN_INCIDENTS_SQL
from beatgrid.operators.rollup import with_rows

_BAND_SUMS = [f"_b{i}" for i in range(config.BANDS)]


def trailing_window(incidents: DataFrame, days: int = config.PROFILE_LOOKBACK_DAYS) -> DataFrame:
    """Rows with ``date >= max(date) - days`` (so days + 1 dates)."""
    latest = incidents.select(F.max("date")).scalar()
    return incidents.where(F.col("date") >= F.date_sub(latest, days))


def _leveled(recent: DataFrame) -> DataFrame:
    """Each recent row once per level: by zone, and by its own district
    (rows without a district are left out of the district level)."""
    levels = F.array(
        F.struct(F.lit("zone").alias("level"), F.col("zone").alias("key")),
        F.struct(F.lit("district").alias("level"), F.col("district").cast("string").alias("key")),
    )
    return (
        recent.select(F.explode(levels).alias("_l"), "category", "qty", "flag_a", "flag_b", "band")
        .select("_l.level", "_l.key", "category", "qty", "flag_a", "flag_b", "band")
        .where(F.col("key").isNotNull())
    )


def category_sums(recent: DataFrame) -> DataFrame:
    """Weighted sums per (level, key, category), NULL category included."""
    zero = F.lit(0)
    return _leveled(recent).groupBy("level", "key", "category").agg(
        F.sum("qty").cast("long").alias("q"),
        F.sum(F.when(F.col("flag_a"), F.col("qty")).otherwise(zero)).cast("long").alias("qa"),
        F.sum(F.when(F.col("flag_b"), F.col("qty")).otherwise(zero)).cast("long").alias("qb"),
        *[F.sum(F.when(F.col("band") == i, F.col("qty")).otherwise(zero)).cast("long").alias(b)
          for i, b in enumerate(_BAND_SUMS)],
    )


def _ratio(num, den, scale: float, digits: int):
    return round_half_up(F.lit(scale) * F.try_divide(num.cast("double"), den.cast("double")), digits)


def level_profiles(recent: DataFrame, top_k: int = config.TOP_CATEGORIES) -> DataFrame:
    """One row per (level, key): total_12m, top_categories, category_share,
    flag_a_pct, flag_b_pct and band_counts."""
    sums = category_sums(recent)
    per_key = sums.groupBy("level", "key").agg(
        F.sum("q").cast("long").alias("total_12m"),
        F.sum("qa").alias("_qa"),
        F.sum("qb").alias("_qb"),
        *[F.sum(b).cast("long").alias(b) for b in _BAND_SUMS],
        F.collect_list(F.when(F.col("category").isNotNull(), F.struct(F.col("category"), F.col("q")))).alias("_cats"),
    )
    total = F.col("total_12m")
    # Heaviest first, ties by category ascending.
    ordered = F.array_sort(
        F.col("_cats"),
        lambda a, b: F.when(a["q"] > b["q"], -1).when(a["q"] < b["q"], 1)
        .when(a["category"] < b["category"], -1).when(a["category"] > b["category"], 1).otherwise(0),
    )
    top = F.transform(
        F.slice(ordered, 1, top_k),
        lambda e: F.struct(e["category"].alias("category"), _ratio(e["q"], total, 100.0, 1).alias("pct")),
    )
    shares = F.map_from_entries(
        F.transform(F.col("_cats"), lambda e: F.struct(e["category"], _ratio(e["q"], total, 1.0, 4)))
    )
    return per_key.select(
        "level", "key", "total_12m",
        top.alias("top_categories"),
        shares.alias("category_share"),
        _ratio(F.col("_qa"), total, 100.0, 1).alias("flag_a_pct"),
        _ratio(F.col("_qb"), total, 100.0, 1).alias("flag_b_pct"),
        F.array(*[F.col(b) for b in _BAND_SUMS]).alias("band_counts"),
    )


def category_shares(recent: DataFrame) -> DataFrame:
    """Weighted share of each non-NULL category per (level, key), 4 decimals;
    the total includes rows of NULL category, so shares may sum below 1."""
    sums = category_sums(recent).select("level", "key", "category", "q")
    totals = sums.groupBy("level", "key").agg(F.sum("q").alias("_total"))
    return (
        sums.where(F.col("category").isNotNull())
        .join(totals, ["level", "key"])
        .select("level", "key", "category", _ratio(F.col("q"), F.col("_total"), 1.0, 4).alias("share"))
    )


def flag_rates(recent: DataFrame) -> DataFrame:
    """Weighted percent with weapon and with motorbike per (level, key), 1 decimal."""
    return level_profiles(recent).select("level", "key", "flag_a_pct", "flag_b_pct")


def band_distribution(recent: DataFrame) -> DataFrame:
    """Six weighted band counts per (level, key), zeros filled."""
    return level_profiles(recent).select("level", "key", "band_counts")


def modal_district(recent: DataFrame) -> DataFrame:
    """Each zone's most frequent non-NULL district by row count, smallest on
    ties, NULL when none. Rows are first counted per pair, so a hot zone is
    no heavier to shuffle."""
    pairs = with_rows(recent).groupBy("zone", "district").agg(F.sum("rows").alias("rows"))
    order = F.when(F.col("district").isNotNull(), F.struct("rows", -F.col("district")))
    return pairs.groupBy("zone").agg(F.max_by("district", order).alias("district"))


def zone_profiles(recent: DataFrame) -> DataFrame:
    """Zone-level profile with the zone's modal district."""
    prof = level_profiles(recent).where(F.col("level") == "zone").drop("level").withColumnRenamed("key", "zone")
    return prof.join(modal_district(recent), "zone", "left").select(
        "zone", "total_12m", "top_categories", "category_share", "flag_a_pct", "flag_b_pct", "band_counts", "district"
    )


def district_profiles(recent: DataFrame) -> DataFrame:
    """District-level profile, grouping rows by their own district."""
    prof = level_profiles(recent).where(F.col("level") == "district")
    return prof.select(
        F.col("key").cast("int").alias("district"),
        "total_12m", "top_categories", "category_share", "flag_a_pct", "flag_b_pct", "band_counts",
    )


def category_ranking(zone_profile: DataFrame) -> DataFrame:
    """Categories ranked by sum over zones of (rounded share x total_12m);
    rank 1 is the heaviest, ties by category ascending."""
    from beatgrid.operators.ranking import global_row_number

    weights = (
        zone_profile.select(F.explode("category_share").alias("category", "share"), "total_12m")
        .groupBy("category")
        .agg(F.sum(F.col("share") * F.col("total_12m")).alias("weight"))
    )
    ranked = global_row_number(weights, [F.col("weight").desc(), F.col("category").asc()], "rank")
    return ranked.select("category", "weight", F.col("rank").cast("int").alias("rank"))


# Equivalent SQL (DuckDB dialect), used to test the profiles.
_RECENT_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
recent AS (SELECT * FROM clean WHERE date >= (SELECT max(date) FROM clean) - INTERVAL 365 DAY),
leveled AS (
  SELECT 'zone' AS level, zone AS key, * FROM recent
  UNION ALL
  SELECT 'district' AS level, CAST(district AS VARCHAR) AS key, * FROM recent WHERE district IS NOT NULL)
"""

CATEGORY_SHARES_SQL = _RECENT_SQL + """
SELECT level, key, category, floor(q / total * 10000 + 0.5) / 10000 AS share
FROM (SELECT level, key, category, sum(qty) AS q, sum(sum(qty)) OVER (PARTITION BY level, key) AS total
      FROM leveled GROUP BY level, key, category) s
WHERE category IS NOT NULL
"""

FLAG_RATES_SQL = _RECENT_SQL + """
SELECT level, key,
       floor(100.0 * sum(CASE WHEN flag_a THEN qty ELSE 0 END) / nullif(sum(qty), 0) * 10 + 0.5) / 10 AS flag_a_pct,
       floor(100.0 * sum(CASE WHEN flag_b THEN qty ELSE 0 END) / nullif(sum(qty), 0) * 10 + 0.5) / 10 AS flag_b_pct
FROM leveled GROUP BY level, key
"""

_BAND_SUMS_SQL = ", ".join(f"CAST(sum(CASE WHEN band = {b} THEN qty ELSE 0 END) AS BIGINT)" for b in range(config.BANDS))
BAND_DISTRIBUTION_SQL = _RECENT_SQL + f"""
SELECT level, key, [{_BAND_SUMS_SQL}] AS band_counts
FROM leveled GROUP BY level, key
"""

MODAL_DISTRICT_SQL = _RECENT_SQL + """
SELECT zone, (SELECT district FROM recent r2 WHERE r2.zone = z.zone AND district IS NOT NULL
              GROUP BY district ORDER BY count(*) DESC, district LIMIT 1) AS district
FROM (SELECT DISTINCT zone FROM recent) z
"""

CATEGORY_RANKING_SQL = _RECENT_SQL + """
, shares AS (
  SELECT key AS zone, category, floor(q / total * 10000 + 0.5) / 10000 AS share, total
  FROM (SELECT key, category, sum(qty) AS q, sum(sum(qty)) OVER (PARTITION BY key) AS total
        FROM leveled WHERE level = 'zone' GROUP BY key, category) s
  WHERE category IS NOT NULL)
SELECT category, sum(share * total) AS weight,
       CAST(row_number() OVER (ORDER BY sum(share * total) DESC, category) AS INTEGER) AS rank
FROM shares GROUP BY category
"""

_PROFILE_SQL = _RECENT_SQL + f"""
, cats AS (SELECT level, key, category, sum(qty) AS q FROM leveled GROUP BY level, key, category),
tot AS (SELECT level, key, sum(q) AS total FROM cats GROUP BY level, key),
prof AS (
  SELECT c.level, c.key, CAST(t.total AS BIGINT) AS total_12m,
         list({{'category': category, 'pct': floor(100.0 * q / t.total * 10 + 0.5) / 10}} ORDER BY q DESC, category)
           FILTER (WHERE category IS NOT NULL)[1:4] AS top_categories,
         map_from_entries(list({{'k': category, 'v': floor(q / t.total * 10000 + 0.5) / 10000}}) FILTER (WHERE category IS NOT NULL)) AS category_share
  FROM cats c JOIN tot t USING (level, key) GROUP BY c.level, c.key, t.total),
rates AS ({FLAG_RATES_SQL.split(_RECENT_SQL, 1)[1]}),
bands AS ({BAND_DISTRIBUTION_SQL.split(_RECENT_SQL, 1)[1]})
"""

ZONE_PROFILES_SQL = _PROFILE_SQL + f"""
, modal AS ({MODAL_DISTRICT_SQL.split(_RECENT_SQL, 1)[1]})
SELECT p.key AS zone, total_12m, coalesce(top_categories, []) AS top_categories,
       coalesce(category_share, MAP {{}}) AS category_share, flag_a_pct, flag_b_pct, band_counts, modal.district
FROM prof p JOIN rates r USING (level, key) JOIN bands b USING (level, key) LEFT JOIN modal ON modal.zone = p.key
WHERE p.level = 'zone'
"""

DISTRICT_PROFILES_SQL = _PROFILE_SQL + """
SELECT CAST(p.key AS INTEGER) AS district, total_12m, coalesce(top_categories, []) AS top_categories,
       coalesce(category_share, MAP {}) AS category_share, flag_a_pct, flag_b_pct, band_counts
FROM prof p JOIN rates r USING (level, key) JOIN bands b USING (level, key)
WHERE p.level = 'district'
"""
