"""Where reports lie: zones found from coordinates, suggestions for zone names that
no boundary carries, an audit of each zone's district, and hotspots inside zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.functions.geometry import contains, polygons, ring_edges
from beatgrid.functions.names import canonical_name
from beatgrid.functions.rounding import round_half_up
from beatgrid.operators import cleaning
from beatgrid.operators.boundaries import BOUNDARY_CATALOG_SQL
from beatgrid.operators.cleaning import TYPED_REPORTS_SQL, canonical_name_sql
from beatgrid.operators.graphs import connected_components
from beatgrid.session import stage

#: Degrees of the square cells through which points meet the polygons near them.
LOOKUP_CELL = 0.01
#: A cell of this many times the zone's mean count per cell is dense.
DENSE_FACTOR = 3


def _zone_features(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("layer") == "zones")


def polygons_by_cell(catalog: DataFrame, cell: float = LOOKUP_CELL) -> DataFrame:
    """One row per lookup cell (``cx``, ``cy``): the zone polygons whose bounding box
    touches it, by feature id."""
    def cells(axis: int):
        ends = F.transform(F.get(F.col("polygon"), F.lit(0)), lambda p: F.floor(p[axis] / F.lit(cell)))
        return F.explode(F.sequence(F.array_min(ends), F.array_max(ends)))

    parts = _zone_features(catalog).select("feature_id", "name", F.explode(polygons("geometry")).alias("polygon"))
    placed = parts.select("*", cells(0).alias("cx")).select("*", cells(1).alias("cy")).withColumn("rings", ring_edges(F.col("polygon")))
    return placed.groupBy("cx", "cy").agg(F.sort_array(F.collect_list(F.struct("feature_id", "name", "rings"))).alias("parts"))


def locate_reports(raw: DataFrame, aliases: DataFrame, catalog: DataFrame, cell: float = LOOKUP_CELL) -> DataFrame:
    """Every raw line with a valid date and hour, the zone typed in it and the one its
    coordinates lie in.

    ``name`` is the typed zone before aliases. Lines meet the few polygons of their
    lookup cell through one equality join, so no line is compared with every polygon
    and none is repeated. Of overlapping zones the smallest feature id counts.
    """
    lines = cleaning.typed_reports(raw).where("not (no_date or bad_hour)").select(
        "report_id", "ingested_at", F.when(F.col("zone") != "", F.col("zone")).alias("name"), "lat", "lon")
    lines = cleaning.apply_aliases(lines.withColumn("typed_zone", F.col("name")), aliases, "typed_zone")
    keyed = lines.withColumns({"cx": F.floor(F.col("lon") / F.lit(cell)), "cy": F.floor(F.col("lat") / F.lit(cell))})
    around = F.filter("parts", lambda p: contains(p["rings"], F.col("lon"), F.col("lat")))
    found = keyed.join(polygons_by_cell(catalog, cell), ["cx", "cy"], "left").withColumn("located_zone", F.get(around, F.lit(0))["name"])
    typed, located = F.col("typed_zone"), F.col("located_zone")
    status = (
        F.when(typed == located, "agrees").when(typed.isNotNull() & located.isNotNull(), "differs")
        .when(located.isNotNull(), "recovered").when(typed.isNotNull(), "unlocated").otherwise("lost")
    )
    return found.select("report_id", "ingested_at", "name", "typed_zone", "lat", "lon", "located_zone",
                        F.coalesce(typed, located).alias("final_zone"), status.alias("status"))


def suggest_zone_aliases(located: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each typed name that no boundary carries, the zone most of its located lines
    lie in, and whether the hand-kept aliases agree."""
    per_zone = located.where("name is not null").groupBy("name", "located_zone").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_zone.join(_zone_features(catalog).select("name").distinct(), "name", "left_anti")
    has_zone = F.col("located_zone").isNotNull()
    best = F.min(F.when(has_zone, F.struct((-F.col("n")).alias("less"), "located_zone")))
    names = unknown.groupBy("name").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(has_zone, F.col("n"))), F.lit(0)).alias("located"), best.alias("best"))
    known = aliases.groupBy(F.col("alias").alias("name")).agg(F.min("zone").alias("known"))
    suggested = F.col("best.located_zone")
    verdict = (
        F.when(suggested.isNull(), "no_evidence").when(F.col("known").isNull(), "new")
        .when(F.col("known") == suggested, "confirmed").otherwise("conflict")
    )
    return names.join(known, "name", "left").select(
        "name", "lines", "located", suggested.alias("suggested"),
        round_half_up(F.try_divide(-F.col("best.less"), F.col("located")), 4).alias("share"), "known", verdict.alias("verdict"))


def zone_district_audit(boundaries: DataFrame, catalog: DataFrame, modal: DataFrame) -> DataFrame:
    """Each zone's district by its own boundary, by the districts' member lists and by
    the reports, and whether all that are known agree."""
    own = _zone_features(catalog).where("name is not null").groupBy(F.col("name").alias("zone")).agg(F.min("district").alias("boundary_district"))
    members = F.explode(F.split(F.get_json_object("properties", "$.barrios"), " - "))
    lists = boundaries.where("layer = 'districts'").select("feature_id", members.alias("member"))
    listed = lists.join(catalog.select("feature_id", "district"), "feature_id").select(canonical_name("member").alias("zone"), "district").where("zone != ''")
    listed = listed.groupBy("zone").agg(F.array_sort(F.collect_set("district")).alias("listed"))
    reported = modal.select("zone", F.col("district").alias("report_district"))
    joined = own.join(listed, "zone", "full").join(reported, "zone", "full").withColumn("listed_districts", F.coalesce("listed", F.array().cast("array<int>")))
    known = F.size(F.array_distinct(F.array_compact(F.concat(F.array("boundary_district", "report_district"), "listed_districts"))))
    return joined.select("zone", "boundary_district", "listed_districts", "report_district", F.when(known > 0, known == 1).alias("agree"))


def location_hotspots(reports: DataFrame, factor: int = DENSE_FACTOR) -> DataFrame:
    """Connected areas of each zone where reports concentrate.

    Reports are first counted per cell of a thousandth of a degree; everything after
    that works on cells. Dense cells of a zone that touch, also at a corner, form one
    hotspot; hotspots are ranked by their reports.
    """
    def cell(c: str):
        return F.floor(F.round(F.col(c) * F.lit(1e6)) / F.lit(1000)).alias(f"c{c}")

    cells = stage(reports.where("lat is not null and lon is not null and zone != ''").groupBy("zone", cell("lat"), cell("lon")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")))
    zones = cells.groupBy("zone").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("filled"))
    dense = stage(cells.join(zones, "zone").where(F.col("n") * F.col("filled") >= factor * F.col("total")).withColumn("node", F.monotonically_increasing_id()))
    steps = F.explode(F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in ((0, 1), (1, -1), (1, 0), (1, 1))]))
    beside = dense.select("zone", "clat", "clon", F.col("node").alias("a"), steps.alias("step")).select(
        "zone", (F.col("clat") + F.col("step.y")).alias("clat"), (F.col("clon") + F.col("step.x")).alias("clon"), "a")
    links = beside.join(dense.select("zone", "clat", "clon", F.col("node").alias("b")), ["zone", "clat", "clon"]).select("a", "b")
    spots = dense.join(connected_components(links), "node", "left").groupBy("zone", F.coalesce("component", "node").alias("spot")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n"), F.first("total").alias("total"),
        F.sum("lat").alias("lat"), F.sum("lon").alias("lon"), F.min(F.struct("clat", "clon")).alias("first_cell"))
    rank = F.row_number().over(Window.partitionBy("zone").orderBy(F.desc("n"), "first_cell")).cast("int")
    return spots.select("zone", rank.alias("hotspot"), "cells", "n", round_half_up(F.lit(100.0) * F.col("n") / F.col("total"), 1).alias("share_pct"),
                        (F.col("lat") / F.col("n")).alias("lat"), (F.col("lon") / F.col("n")).alias("lon"))


# Equivalent SQL (DuckDB dialect), used to test the spatial assignment: every distinct
# point meets every edge of every polygon.
LOCATE_REPORTS_SQL = f"""
WITH typed AS ({TYPED_REPORTS_SQL}),
lines AS (
  SELECT report_id, ingested_at, nullif({canonical_name_sql('z_raw')}, '') AS name,
         nullif(TRY_CAST(lat_raw AS DOUBLE), 0) AS lat, nullif(TRY_CAST(lon_raw AS DOUBLE), 0) AS lon
  FROM typed WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23),
features AS (
  SELECT feature_id, name, CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
         THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
         ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polys
  FROM ({BOUNDARY_CATALOG_SQL}) c WHERE layer = 'zones'),
parts AS (SELECT feature_id, name, unnest(polys) AS part, generate_subscripts(polys, 1) AS part_no FROM features),
rings AS (SELECT feature_id, name, part_no, unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no FROM parts),
edges AS (
  SELECT feature_id, name, part_no, ring_no, e[1][1] AS x1, e[1][2] AS y1, e[2][1] AS x2, e[2][2] AS y2
  FROM (SELECT *, unnest([[ring[i], ring[i + 1]] FOR i IN range(1, len(ring))]) AS e FROM rings) r),
points AS (SELECT DISTINCT lat, lon FROM lines WHERE lat IS NOT NULL AND lon IS NOT NULL),
inside AS (
  SELECT lat, lon, feature_id, name, part_no, ring_no
  FROM points JOIN edges ON (y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) / (y2 - y1) * (lat - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1),
hits AS (SELECT lat, lon, feature_id, name FROM inside GROUP BY lat, lon, feature_id, name, part_no HAVING min(ring_no) = 1 AND max(ring_no) = 1),
located AS (SELECT lat, lon, arg_min(name, feature_id) AS located_zone FROM hits GROUP BY lat, lon),
joined AS (
  SELECT report_id, ingested_at, l.name, coalesce(a.zone, l.name) AS typed_zone, l.lat, l.lon, located_zone
  FROM lines l LEFT JOIN (SELECT DISTINCT alias, zone FROM zone_aliases) a ON a.alias = l.name
  LEFT JOIN located p ON p.lat = l.lat AND p.lon = l.lon)
SELECT report_id, ingested_at, typed_zone, lat, lon, located_zone, coalesce(typed_zone, located_zone) AS final_zone,
       CASE WHEN typed_zone = located_zone THEN 'agrees' WHEN typed_zone IS NOT NULL AND located_zone IS NOT NULL THEN 'differs'
            WHEN located_zone IS NOT NULL THEN 'recovered' WHEN typed_zone IS NOT NULL THEN 'unlocated' ELSE 'lost' END AS status
FROM joined
"""

SUGGEST_ZONE_ALIASES_SQL = LOCATE_REPORTS_SQL[:LOCATE_REPORTS_SQL.rindex("SELECT report_id, ingested_at, typed_zone")].rstrip() + f""",
counts AS (SELECT name, located_zone, count(*) AS n FROM joined WHERE name IS NOT NULL
           AND name NOT IN (SELECT name FROM features WHERE name IS NOT NULL) GROUP BY ALL),
totals AS (SELECT name, sum(n) AS lines, coalesce(sum(n) FILTER (WHERE located_zone IS NOT NULL), 0) AS located FROM counts GROUP BY name),
best AS (SELECT * FROM counts WHERE located_zone IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, located_zone) = 1)
SELECT t.name, CAST(lines AS BIGINT) AS lines, CAST(located AS BIGINT) AS located, b.located_zone AS suggested,
       floor(CAST(b.n AS DOUBLE) / located * 10000 + 0.5) / 10000 AS share, a.zone AS known,
       CASE WHEN b.located_zone IS NULL THEN 'no_evidence' WHEN a.zone IS NULL THEN 'new'
            WHEN a.zone = b.located_zone THEN 'confirmed' ELSE 'conflict' END AS verdict
FROM totals t LEFT JOIN best b USING (name) LEFT JOIN (SELECT DISTINCT alias, zone FROM zone_aliases) a ON a.alias = t.name
"""
