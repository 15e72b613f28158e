"""Zone and district boundary features: canonical names, districts, areas,
and the reconciliation of zone names between reports and boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid import config
from beatgrid.functions.geometry import shoelace_area_km2
from beatgrid.functions.names import canonical_name
from beatgrid.functions.rounding import round_half_up
from beatgrid.operators.cleaning import CLEAN_INCIDENTS_SQL, canonical_name_sql, parse_integral

_PROPS = "map<string,string>"


def _first_key(props, names) -> F.Column:
    """The first property key whose lower-case form is one of ``names``."""
    wanted = F.array(*[F.lit(n) for n in names])
    return F.try_element_at(F.filter(F.map_keys(props), lambda k: F.array_contains(wanted, F.lower(k))), F.lit(1))


def declared_area_km2(props) -> F.Column:
    """A property named area (any case) above 1000, taken as m2, in km2."""
    key = _first_key(props, ["area"])
    value = F.try_element_at(props, key).try_cast("double")
    return F.when(value > F.lit(config.DECLARED_AREA_MIN_M2), value / F.lit(1e6))


def zone_name_key(boundaries: DataFrame) -> F.Column:
    """Scalar: the name property key of the zone layer, read from its first
    feature; the query fails when that feature has none."""
    zones = boundaries.where(F.col("layer") == "zones").select(
        "feature_id", _first_key(F.from_json("properties", _PROPS), config.ZONE_NAME_KEYS).alias("_k")
    )
    key = zones.agg(F.min_by("_k", "feature_id")).scalar()
    return F.coalesce(key, F.raise_error(F.lit("zone boundaries have no barrio, nombre or name property")).cast("string"))


def boundary_catalog(boundaries: DataFrame) -> DataFrame:
    """One row per feature: canonical name, district, area in km2 (declared
    m2 above 1000, else the shoelace area of outer rings), geometry as is."""
    props = F.from_json("properties", _PROPS)
    is_zone = F.col("layer") == "zones"
    comuna = F.coalesce(F.try_element_at(F.col("_p"), F.lit("COMUNA")), F.try_element_at(F.col("_p"), F.lit("comuna")))
    district_comuna = parse_integral(F.try_element_at(F.col("_p"), F.lit("comuna")))
    name_key = zone_name_key(boundaries)
    df = boundaries.withColumn("_p", props)
    area = F.coalesce(declared_area_km2(F.col("_p")), shoelace_area_km2("geometry"))
    return df.select(
        "feature_id", "layer",
        F.when(is_zone, canonical_name(F.try_element_at(F.col("_p"), name_key)))
        .otherwise(district_comuna.cast("string")).alias("name"),
        F.when(is_zone, parse_integral(comuna)).otherwise(district_comuna).alias("district"),
        round_half_up(area, 2).alias("area_km2"),
        "geometry",
    )


def reconcile_zone_names(incidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names present on only one side: reports_only or boundaries_only."""
    report_names = incidents.select(F.col("zone").alias("name")).distinct()
    boundary_names = catalog.where(F.col("layer") == "zones").select("name").distinct()
    return (
        report_names.join(boundary_names, "name", "left_anti").withColumn("side", F.lit("reports_only"))
        .unionByName(boundary_names.join(report_names, "name", "left_anti").withColumn("side", F.lit("boundaries_only")))
    )


# Equivalent SQL (DuckDB dialect), used to test the boundary catalog.
def _area_sql() -> str:
    import math

    kx = config.KM_PER_DEGREE_LON_AT_EQUATOR * math.cos(math.radians(config.AREA_LATITUDE))
    ky = config.KM_PER_DEGREE_LAT
    ring = (f"abs(coalesce(list_sum([(r[i][1] * {kx!r}) * (r[i + 1][2] * {ky!r}) - (r[i + 1][1] * {kx!r}) * (r[i][2] * {ky!r})"
            " FOR i IN range(1, len(r))]), 0)) / 2")
    return f"list_sum([{ring.replace('r[', 'p[1][').replace('len(r)', 'len(p[1])')} FOR p IN polys])"


BOUNDARY_CATALOG_SQL = f"""
WITH b AS (
  SELECT *, json_keys(properties) AS ks,
         CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
              THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
              ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polys
  FROM boundaries),
nk AS (SELECT list_filter(ks, lambda k: lower(k) IN ('barrio', 'nombre', 'name'))[1] AS k
       FROM b WHERE layer = 'zones' ORDER BY feature_id LIMIT 1),
p AS (
  SELECT *, json_extract_string(properties, '$."' || (SELECT k FROM nk) || '"') AS raw_name,
         TRY_CAST(coalesce(json_extract_string(properties, '$.COMUNA'), json_extract_string(properties, '$.comuna')) AS DOUBLE) AS zc,
         TRY_CAST(json_extract_string(properties, '$.comuna') AS DOUBLE) AS dc,
         TRY_CAST(json_extract_string(properties, '$."' || list_filter(ks, lambda k: lower(k) = 'area')[1] || '"') AS DOUBLE) AS declared,
         {_area_sql()} AS shoelace
  FROM b)
SELECT feature_id, layer,
       CASE WHEN layer = 'zones' THEN {canonical_name_sql('raw_name')}
            ELSE CAST(CASE WHEN dc = floor(dc) THEN CAST(dc AS INTEGER) END AS VARCHAR) END AS name,
       CASE WHEN layer = 'zones' THEN CASE WHEN zc = floor(zc) THEN CAST(zc AS INTEGER) END
            ELSE CASE WHEN dc = floor(dc) THEN CAST(dc AS INTEGER) END END AS district,
       floor(CASE WHEN declared > 1000 THEN declared / 1e6 ELSE shoelace END * 100 + 0.5) / 100 AS area_km2,
       geometry
FROM p
"""

_ZONE_NAMES_SQL = f"SELECT DISTINCT name FROM ({BOUNDARY_CATALOG_SQL}) c WHERE layer = 'zones'"

RECONCILE_ZONE_NAMES_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}), rn AS (SELECT DISTINCT zone AS name FROM clean), bn AS ({_ZONE_NAMES_SQL})
SELECT name, 'reports_only' AS side FROM rn WHERE name NOT IN (SELECT name FROM bn)
UNION ALL
SELECT name, 'boundaries_only' AS side FROM bn WHERE name NOT IN (SELECT name FROM rn)
"""
