"""Planning views of a slot forecast: risk index, district roll-up, weekly
matrices, map values, peak slots and export rows.

Every input here has one row per slot of the coming week (zones x 42), so
these tables are sized by the number of zones, not by the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions import labels
from beatgrid.functions.rounding import round_half_up, round_half_up_int
from beatgrid.operators.boundaries import BOUNDARY_CATALOG_SQL
from beatgrid.operators.forecasts import SLOT_MEAN_FORECAST_SQL
from beatgrid.operators.profiles import BAND_DISTRIBUTION_SQL, CATEGORY_SHARES_SQL, MODAL_DISTRICT_SQL
from beatgrid.operators.ranking import global_row_number

SLOT = ("zone", "dow", "band")


def _hundredths(c):
    return F.floor(c.cast("double") * F.lit(100.0) + F.lit(0.5)).cast("long")


def district_rollup(forecast: DataFrame, modal: DataFrame) -> DataFrame:
    """Per (district, dow, band): the sum of member zones' expectations, each
    rounded half up to 2 decimals and summed in whole hundredths, with the
    sorted member list. Zones without a modal district form a NULL district."""
    zoned = forecast.join(modal.select("zone", "district"), "zone", "left")
    return zoned.groupBy("district", "dow", "band").agg(
        (F.sum(_hundredths(F.col("expected"))).cast("double") / F.lit(100.0)).alias("expected"),
        F.array_sort(F.collect_set("zone")).alias("members"),
    )


def risk_index(forecast: DataFrame, modal: DataFrame) -> DataFrame:
    """0-100 index of every slot among all slots of its level.

    Zones rank their own expectations; districts rank roll-up sums. rank0 is
    the 0-based position in ascending expected, ties by key (NULL first),
    dow, band; risk = 100 * rank0 / (N - 1), 1 decimal, NULL when N = 1.
    """
    zones = forecast.select(F.lit("zone").alias("level"), F.col("zone").alias("key"), "dow", "band", "expected")
    districts = district_rollup(forecast, modal).select(
        F.lit("district").alias("level"), F.col("district").cast("string").alias("key"), "dow", "band", "expected"
    )
    both = zones.unionByName(districts)
    ranked = global_row_number(
        both,
        [F.col("level").asc(), F.col("expected").asc(), F.col("key").asc_nulls_first(), F.col("dow").asc(), F.col("band").asc()],
        "_pos",
    )
    # One row per level: where the level starts in the global order and its size.
    levels = ranked.groupBy("level").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_size"))
    ranked = ranked.join(F.broadcast(levels), "level")
    rank0 = F.col("_pos") - F.col("_start")
    risk = F.when(F.col("_size") > 1, round_half_up(F.lit(100.0) * rank0 / (F.col("_size") - 1), 1))
    return ranked.select("level", "key", "dow", "band", "expected", risk.alias("risk"))


def weekly_matrices(risk: DataFrame) -> DataFrame:
    """Per (level, key): 7 x 6 matrices of expected (2 decimals) and risk,
    0 for a missing slot."""
    per_key = risk.groupBy("level", "key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("dow") * config.BANDS + F.col("band"),
                                                   round_half_up(F.col("expected"), 2)))).alias("_e"),
        F.map_from_entries(F.collect_list(F.struct(F.col("dow") * config.BANDS + F.col("band"),
                                                   F.col("risk")))).alias("_r"),
    )

    def matrix(m):
        return F.transform(
            F.sequence(F.lit(0), F.lit(config.DAYS - 1)),
            lambda d: F.transform(
                F.sequence(F.lit(0), F.lit(config.BANDS - 1)),
                lambda b: F.coalesce(F.try_element_at(F.col(m), d * config.BANDS + b).cast("double"), F.lit(0.0)),
            ),
        )

    return per_key.select("level", "key", matrix("_e").alias("expected_matrix"), matrix("_r").alias("risk_matrix"))


def _zone_areas(catalog: DataFrame, layer: str, key_col: str) -> DataFrame:
    """One area per name of a layer (the lowest feature id wins)."""
    return catalog.where(F.col("layer") == layer).groupBy(F.col(key_col).alias("key")).agg(
        F.min_by("area_km2", "feature_id").alias("area_km2")
    )


def enrich_zones(risk: DataFrame, zone_profile: DataFrame, district_profile: DataFrame,
                 modal: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile, modal district and area of every (level, key) of the
    forecast, with defaults: total 0, empty lists and maps, six zero bands,
    NULL rates, area and district."""
    keys = risk.select("level", "key").distinct()
    zp = zone_profile.select(F.lit("zone").alias("level"), F.col("zone").alias("key"), "total_12m", "top_categories",
                             "category_share", "flag_a_pct", "flag_b_pct", "band_counts")
    dp = district_profile.select(F.lit("district").alias("level"), F.col("district").cast("string").alias("key"),
                                 "total_12m", "top_categories", "category_share", "flag_a_pct", "flag_b_pct", "band_counts")
    profiles = zp.unionByName(dp)
    areas = (
        _zone_areas(catalog, "zones", "name").withColumn("level", F.lit("zone"))
        .unionByName(_zone_areas(catalog, "districts", "name").withColumn("level", F.lit("district")))
    )
    districts = modal.select(F.lit("zone").alias("level"), F.col("zone").alias("key"), F.col("district").alias("_modal"))
    out = keys.join(profiles, ["level", "key"], "left").join(areas, ["level", "key"], "left").join(districts, ["level", "key"], "left")
    empty_top = F.array().cast("array<struct<category:string,pct:double>>")
    return out.select(
        "level", "key",
        F.when(F.col("level") == "zone", F.col("_modal")).otherwise(F.col("key").try_cast("int")).alias("district"),
        "area_km2",
        F.coalesce("total_12m", F.lit(0).cast("long")).alias("total_12m"),
        F.coalesce("top_categories", empty_top).alias("top_categories"),
        F.coalesce("category_share", F.create_map().cast("map<string,double>")).alias("category_share"),
        "flag_a_pct", "flag_b_pct",
        F.coalesce("band_counts", F.array(*[F.lit(0).cast("long")] * config.BANDS)).alias("band_counts"),
    )


def expected_by_category(forecast: DataFrame, zone_shares: DataFrame) -> DataFrame:
    """Each forecast slot x every category: expected x the zone's rounded
    share of it, 0 without a share. Categories come as one sorted array (the
    category vocabulary) and are exploded, so no cross join is planned."""
    cats = zone_shares.agg(F.array_sort(F.collect_set("category"))).scalar()
    per_cat = forecast.select(*SLOT, "expected", F.explode(cats).alias("category"))
    shares = zone_shares.select(F.col("key").alias("zone"), "category", "share")
    return per_cat.join(shares, ["zone", "category"], "left").select(
        *SLOT, "category", (F.col("expected") * F.coalesce(F.col("share"), F.lit(0.0))).alias("expected")
    )


def slice_slot(catalog: DataFrame, forecast: DataFrame) -> DataFrame:
    """Every boundary zone name x 7 x 6 with the forecast's expected, 0 when
    the zone has no forecast."""
    names = catalog.where(F.col("layer") == "zones").select(F.col("name").alias("zone")).distinct()
    spine = names.select(
        "zone", F.explode(F.sequence(F.lit(0), F.lit(config.DAYS - 1))).alias("dow")
    ).select("zone", "dow", F.explode(F.sequence(F.lit(0), F.lit(config.BANDS - 1))).alias("band"))
    return spine.join(forecast.select(*SLOT, "expected"), list(SLOT), "left").select(
        *SLOT, F.coalesce(F.col("expected"), F.lit(0.0)).alias("value")
    )


def capped_intensity(forecast: DataFrame, cap_quantile: float = config.MAP_CAP_QUANTILE) -> DataFrame:
    """Per (dow, band): cap = the sorted expectations' value at 0-based index
    floor(0.95 N), or 1 if that is 0; intensity = sqrt(min(expected / cap, 1)).
    Each group holds one value per zone."""
    w = Window.partitionBy("dow", "band")
    pos = F.row_number().over(w.orderBy("expected", "zone")) - 1
    ranked = forecast.select(*SLOT, "expected", pos.alias("_pos"), F.count(F.lit(1)).over(w).alias("_n"))
    at_cap = F.max(F.when(F.col("_pos") == F.floor(F.col("_n") * F.lit(cap_quantile)), F.col("expected"))).over(w)
    capped = ranked.withColumn("cap", F.when(at_cap == 0, F.lit(1.0)).otherwise(at_cap))
    return capped.select(
        *SLOT, "expected", "cap",
        F.sqrt(F.least(F.col("expected") / F.col("cap"), F.lit(1.0))).alias("intensity"),
    )


def zone_footprint(forecast: DataFrame, zone_profile: DataFrame) -> DataFrame:
    """Within-zone scales: cell = sqrt(expected / max(peak, 0.001)) and
    band_bar = round(100 * band count / max(largest band count, 1))."""
    peak = F.max("expected").over(Window.partitionBy("zone"))
    zero_bands = F.array(*[F.lit(0).cast("long")] * config.BANDS)
    joined = forecast.join(zone_profile.select("zone", "band_counts"), "zone", "left").withColumn(
        "_bc", F.coalesce("band_counts", zero_bands)
    )
    b = F.element_at("_bc", F.col("band") + 1).cast("double")
    m = F.array_max("_bc").cast("double")
    return joined.select(
        *SLOT,
        F.sqrt(F.col("expected") / F.greatest(peak, F.lit(0.001))).alias("cell"),
        round_half_up_int(F.lit(100.0) * b / F.greatest(m, F.lit(1.0))).alias("band_bar"),
    )


def risk_density(forecast: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected per km2 of every zone slot, NULL without a positive area;
    map_value falls back to the expected count."""
    areas = _zone_areas(catalog, "zones", "name").withColumnRenamed("key", "zone")
    joined = forecast.join(areas, "zone", "left")
    density = F.when(F.col("area_km2") != 0, F.col("expected") / F.col("area_km2"))
    return joined.select(*SLOT, "area_km2", density.alias("density"),
                         F.coalesce(density, F.col("expected")).alias("map_value"))


def risk_tiers(risk: DataFrame) -> DataFrame:
    """risk rounded to an integer and its tier: high >= 75, medium >= 40, low."""
    return risk.select("level", "key", "dow", "band", round_half_up_int("risk").alias("risk_int"),
                       labels.risk_tier("risk").alias("tier"))


def slot_labels(df: DataFrame) -> DataFrame:
    """Adds day (weekday name), band_label (such as 20-24) and label (zone
    name, or Comuna N for a district) to rows with level, key, dow, band."""
    return df.withColumns({
        "day": labels.day_label("dow"),
        "band_label": labels.band_label("band"),
        "label": labels.key_label(F.col("level"), F.col("key")),
    })


def peak_slot_per_zone(forecast: DataFrame, risk: DataFrame, by_category: DataFrame | None = None,
                       category: str | None = None) -> DataFrame:
    """Each zone's slot with the largest expected; earliest dow, then band,
    on ties; with that slot's zone-level risk. With a category the expected
    values are that category's (from expected_by_category)."""
    if category is not None and by_category is not None:
        forecast = by_category.where(F.col("category") == category).select(*SLOT, "expected")
    best = forecast.groupBy("zone").agg(
        F.max_by(F.struct("dow", "band", "expected"),
                 F.struct(F.col("expected"), -F.col("dow"), -F.col("band"))).alias("_p")
    ).select("zone", "_p.dow", "_p.band", "_p.expected")
    zrisk = risk.where(F.col("level") == "zone").select(F.col("key").alias("zone"), "dow", "band", "risk")
    return best.join(zrisk, list(SLOT), "left").select(*SLOT, "expected", "risk")


def top_peak_slots(peaks: DataFrame, density: DataFrame, k: int = config.TOP_PEAKS) -> DataFrame:
    """The ``k`` zones with the highest peak expected (ties by zone), ranked;
    ordering is by count, never by density."""
    top = peaks.orderBy(F.col("expected").desc(), F.col("zone").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("expected").desc(), F.col("zone").asc())))
    return ranked.join(density.select(*SLOT, "density"), list(SLOT), "left").select(
        F.col("rank").cast("int").alias("rank"), *SLOT, "expected", "risk", "density"
    )


def list_zones(risk: DataFrame) -> DataFrame:
    """Selectable keys with a 1-based position per level: zones by name,
    districts by number with the NULL district last."""
    keys = risk.select("level", "key").distinct()
    w = Window.partitionBy("level").orderBy(
        F.col("key").isNull().asc(), F.when(F.col("level") == "district", F.col("key").try_cast("long")).asc_nulls_last(), F.col("key").asc()
    )
    return keys.select("level", "key", F.row_number().over(w).cast("int").alias("position"))


def plan_export_rows(risk: DataFrame, enriched: DataFrame, level: str, shares: DataFrame | None = None,
                     category: str | None = None) -> DataFrame:
    """Text rows of the planning export of one level: label, day, band, expected
    (2 decimals), per_km2 (3 decimals, empty without an area) and the integer risk.

    With ``shares`` (category_shares) the expected count is split by the area's own
    category mix, 0 without a share, into one row per category (or for ``category``
    alone), and there is no risk. Figures are worked out on exact decimals, half up.
    """
    rows = slot_labels(risk.where(F.col("level") == level)).withColumn("_e", round_half_up(F.col("expected"), 2).cast("decimal(18,2)"))
    areas = enriched.where(F.col("level") == level).select(F.col("key").alias("_area_key"), F.col("area_km2").cast("decimal(18,6)").alias("_area"))
    rows = rows.join(areas, F.col("key").eqNullSafe(F.col("_area_key")), "left")
    names, last = [], [F.coalesce(round_half_up_int("risk").cast("string"), F.lit("")).alias("risk")]
    if shares is not None:
        vocabulary = shares.where(F.col("level") == "zone").agg(F.array_sort(F.collect_set("category"))).scalar()
        own = shares.where(F.col("level") == level).select(
            F.col("key").cast("string").alias("_share_key"), F.col("category").alias("_category"), F.col("share").cast("decimal(9,4)").alias("_share"))
        rows = rows.withColumn("category", F.explode(vocabulary))
        if category is not None:
            rows = rows.where(F.col("category") == category)
        rows = rows.join(own, (F.col("key") == F.col("_share_key")) & (F.col("category") == F.col("_category")), "left").withColumn(
            "_e", F.col("_e") * F.coalesce("_share", F.lit(0).cast("decimal(9,4)")))
        names, last = ["category"], []
    per_km2 = F.when(F.col("_area") != 0, F.round(F.col("_e") / F.col("_area"), 3).cast("decimal(18,3)").cast("string"))
    return rows.select(
        *names, "label", "day", F.col("band_label").alias("band"), F.round("_e", 2).cast("decimal(18,2)").cast("string").alias("expected"),
        F.coalesce(per_km2, F.lit("")).alias("per_km2"), *last, F.col("dow").alias("_dow"), F.col("band").alias("_band"),
    )


# Equivalent SQL (DuckDB dialect), used to test the planning views.
_PLAN_SQL = f"""
WITH fc AS ({SLOT_MEAN_FORECAST_SQL}),
modal AS ({MODAL_DISTRICT_SQL}),
rollup AS (
  SELECT district, dow, band, CAST(sum(CAST(floor(expected * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100 AS expected,
         list_sort(list(DISTINCT zone)) AS members
  FROM fc LEFT JOIN modal USING (zone) GROUP BY district, dow, band),
lv AS (
  SELECT 'zone' AS level, zone AS key, dow, band, expected FROM fc
  UNION ALL
  SELECT 'district', CAST(district AS VARCHAR), dow, band, expected FROM rollup),
risk AS (
  SELECT level, key, dow, band, expected,
         CASE WHEN count(*) OVER (PARTITION BY level) > 1 THEN
           floor(100.0 * (row_number() OVER (PARTITION BY level ORDER BY expected, key NULLS FIRST, dow, band) - 1)
                 / (count(*) OVER (PARTITION BY level) - 1) * 10 + 0.5) / 10 END AS risk
  FROM lv)
"""

DISTRICT_ROLLUP_SQL = _PLAN_SQL + "SELECT district, dow, band, expected, members FROM rollup"

RISK_INDEX_SQL = _PLAN_SQL + "SELECT level, key, dow, band, expected, risk FROM risk"

RISK_TIERS_SQL = _PLAN_SQL + """
SELECT level, key, dow, band, CAST(floor(risk + 0.5) AS INTEGER) AS risk_int,
       CASE WHEN floor(risk + 0.5) >= 75 THEN 'high' WHEN floor(risk + 0.5) >= 40 THEN 'medium'
            WHEN risk IS NOT NULL THEN 'low' END AS tier
FROM risk
"""

LIST_ZONES_SQL = _PLAN_SQL + """
SELECT level, key, CAST(row_number() OVER (PARTITION BY level ORDER BY key IS NULL, CASE WHEN level = 'district' THEN TRY_CAST(key AS BIGINT) END, key) AS INTEGER) AS position
FROM (SELECT DISTINCT level, key FROM risk) k
"""

PEAK_SLOT_PER_ZONE_SQL = _PLAN_SQL + """
SELECT p.zone, p.dow, p.band, p.expected, r.risk
FROM (SELECT zone, dow, band, expected, row_number() OVER (PARTITION BY zone ORDER BY expected DESC, dow, band) AS rn FROM fc) p
LEFT JOIN risk r ON r.level = 'zone' AND r.key = p.zone AND r.dow = p.dow AND r.band = p.band
WHERE rn = 1
"""

CAPPED_INTENSITY_SQL = f"""
WITH fc AS ({SLOT_MEAN_FORECAST_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dow, band ORDER BY expected, zone) - 1 AS pos,
             count(*) OVER (PARTITION BY dow, band) AS cnt FROM fc),
c AS (SELECT dow, band, max(expected) FILTER (WHERE pos = floor(cnt * 0.95)) AS v FROM r GROUP BY dow, band)
SELECT zone, dow, band, expected, CASE WHEN v = 0 THEN 1.0 ELSE v END AS cap,
       sqrt(least(expected / CASE WHEN v = 0 THEN 1.0 ELSE v END, 1.0)) AS intensity
FROM fc JOIN c USING (dow, band)
"""

EXPECTED_BY_CATEGORY_SQL = f"""
WITH fc AS ({SLOT_MEAN_FORECAST_SQL}),
shares AS (SELECT key AS zone, category, share FROM ({CATEGORY_SHARES_SQL}) s WHERE level = 'zone'),
cats AS (SELECT DISTINCT category FROM shares)
SELECT fc.zone, fc.dow, fc.band, cats.category, fc.expected * coalesce(shares.share, 0) AS expected
FROM fc CROSS JOIN cats LEFT JOIN shares ON shares.zone = fc.zone AND shares.category = cats.category
"""

ZONE_FOOTPRINT_SQL = f"""
WITH fc AS ({SLOT_MEAN_FORECAST_SQL}),
bands AS (SELECT key AS zone, band_counts FROM ({BAND_DISTRIBUTION_SQL}) b WHERE level = 'zone'),
j AS (SELECT fc.*, coalesce(bands.band_counts, [0, 0, 0, 0, 0, 0]) AS bc, max(expected) OVER (PARTITION BY fc.zone) AS peak
      FROM fc LEFT JOIN bands USING (zone))
SELECT zone, dow, band, sqrt(expected / greatest(peak, 0.001)) AS cell,
       CAST(floor(100.0 * bc[band + 1] / greatest(list_max(bc), 1) + 0.5) AS INTEGER) AS band_bar
FROM j
"""

_AREAS_SQL = f"SELECT name AS zone, arg_min(area_km2, feature_id) AS area_km2 FROM ({BOUNDARY_CATALOG_SQL}) c WHERE layer = 'zones' GROUP BY name"

RISK_DENSITY_SQL = f"""
WITH fc AS ({SLOT_MEAN_FORECAST_SQL}), areas AS ({_AREAS_SQL})
SELECT zone, dow, band, area_km2, CASE WHEN area_km2 <> 0 THEN expected / area_km2 END AS density,
       coalesce(CASE WHEN area_km2 <> 0 THEN expected / area_km2 END, expected) AS map_value
FROM fc LEFT JOIN areas USING (zone)
"""

SLICE_SLOT_SQL = f"""
WITH fc AS ({SLOT_MEAN_FORECAST_SQL}), names AS (SELECT DISTINCT zone FROM ({_AREAS_SQL}) a)
SELECT names.zone, CAST(d AS INTEGER) AS dow, CAST(b AS INTEGER) AS band, coalesce(fc.expected, 0.0) AS value
FROM names CROSS JOIN range(7) t(d) CROSS JOIN range(6) u(b)
LEFT JOIN fc ON fc.zone = names.zone AND fc.dow = d AND fc.band = b
"""

TOP_PEAK_SLOTS_SQL = _PLAN_SQL + f"""
, peaks AS (
  SELECT p.zone, p.dow, p.band, p.expected, r.risk
  FROM (SELECT zone, dow, band, expected, row_number() OVER (PARTITION BY zone ORDER BY expected DESC, dow, band) AS rn FROM fc) p
  LEFT JOIN risk r ON r.level = 'zone' AND r.key = p.zone AND r.dow = p.dow AND r.band = p.band WHERE rn = 1),
areas AS ({_AREAS_SQL})
SELECT CAST(row_number() OVER (ORDER BY expected DESC, zone) AS INTEGER) AS rank, zone, dow, band, expected, risk,
       CASE WHEN area_km2 <> 0 THEN expected / area_km2 END AS density
FROM peaks LEFT JOIN areas USING (zone)
ORDER BY expected DESC, zone LIMIT 10
"""

WEEKLY_MATRICES_SQL = _PLAN_SQL + """
, keyed AS (
  SELECT level, key,
         map_from_entries(list({'k': dow * 6 + band, 'v': floor(expected * 100 + 0.5) / 100})) AS em,
         map_from_entries(list({'k': dow * 6 + band, 'v': risk})) AS rm
  FROM risk GROUP BY level, key)
SELECT level, key,
       [[coalesce(CAST(em[d * 6 + b] AS DOUBLE), 0.0) FOR b IN range(6)] FOR d IN range(7)] AS expected_matrix,
       [[coalesce(CAST(rm[d * 6 + b] AS DOUBLE), 0.0) FOR b IN range(6)] FOR d IN range(7)] AS risk_matrix
FROM keyed
"""
