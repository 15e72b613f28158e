"""Polygon areas of GeoJSON geometries, as Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatgrid import config

_MULTI = "array<array<array<array<double>>>>"  # polygons > rings > points > [lon, lat]
_SINGLE = "array<array<array<double>>>"


def polygons(geometry: Column | str) -> Column:
    """Polygon or MultiPolygon GeoJSON text as a list of polygons (each a list
    of rings of [lon, lat] points); NULL for other geometry types."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    kind = F.get_json_object(g, "$.type")
    coords = F.get_json_object(g, "$.coordinates")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coords, _SINGLE)))
        .when(kind == "MultiPolygon", F.from_json(coords, _MULTI))
    )


def _ring_area(ring: Column, kx: float, ky: float) -> Column:
    """Shoelace area of one closed ring of scaled points."""
    def term(acc: Column, i: Column) -> Column:
        x1, y1 = ring[i][0] * F.lit(kx), ring[i][1] * F.lit(ky)
        x2, y2 = ring[i + 1][0] * F.lit(kx), ring[i + 1][1] * F.lit(ky)
        return acc + (x1 * y2 - x2 * y1)

    twice = F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), F.lit(0.0), term)
    return F.when(F.size(ring) < 2, F.lit(0.0)).otherwise(F.abs(twice) / F.lit(2.0))


def shoelace_area_km2(geometry: Column | str, latitude: float = config.AREA_LATITUDE) -> Column:
    """Area in km2 of the outer rings of a (Multi)Polygon, holes ignored.

    Degrees are scaled to km with a flat projection at ``latitude``
    (x = lon * 111.32 * cos(latitude), y = lat * 110.57); each outer ring,
    taken as closed, goes through the shoelace formula and parts are summed.
    """
    kx = config.KM_PER_DEGREE_LON_AT_EQUATOR * math.cos(math.radians(latitude))
    ky = config.KM_PER_DEGREE_LAT
    return F.aggregate(
        polygons(geometry), F.lit(0.0), lambda total, poly: total + _ring_area(poly[0], kx, ky)
    )


def ring_edges(polygon: Column) -> Column:
    """The edges of each ring of a polygon that aren't horizontal, ready for ``contains``."""
    def edge(a: Column, b: Column) -> Column:
        slope = F.try_divide(b[0] - a[0], b[1] - a[1])
        return F.struct(a[0].alias("x"), a[1].alias("y"), b[1].alias("to_y"), slope.alias("slope"))

    def edges(ring: Column) -> Column:
        after = F.slice(ring, 2, F.size(ring))
        return F.filter(F.zip_with(F.slice(ring, 1, F.size(after)), after, edge), lambda e: e["slope"].isNotNull())

    return F.transform(polygon, edges)


def contains(rings: Column, x: Column, y: Column) -> Column:
    """Whether a point lies inside the outer ring and outside the holes of a
    polygon given by its ``ring_edges``: an odd number of edges lies to the right."""
    def inside(edges: Column) -> Column:
        crossed = F.filter(edges, lambda e: ((e["y"] > y) != (e["to_y"] > y)) & (x < e["x"] + e["slope"] * (y - e["y"])))
        return F.size(crossed) % 2 == 1

    return inside(F.get(rings, F.lit(0))) & ~F.exists(F.slice(rings, 2, F.size(rings)), inside)
