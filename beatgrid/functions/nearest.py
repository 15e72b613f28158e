"""The nearest report of each call, for the calls and reports of one zone and span of time."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from beatgrid import config

KM_EAST = config.KM_PER_DEGREE_LON_AT_EQUATOR * math.cos(math.radians(config.AREA_LATITUDE))
KM_NORTH = config.KM_PER_DEGREE_LAT
#: Calls that are compared at a time.
_CALLS = 4096


def _each(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the ranges from ``first`` to before ``end``, after the number of its range."""
    size = np.maximum(end - first, 0)
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _pairs(hour: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Hours with latitudes as complex numbers, which NumPy sorts and searches by the one, then the other."""
    both = np.empty(len(hour), complex)
    both.real, both.imag = hour, lat
    return both


def nearest_reports(calls: pa.Table, reports: pa.Table) -> pa.Table:
    """Links calls (``hour``, ``lat``, ``lon``) with ``reports`` (the same, ``report_id``) of the hour before to the hour after.

    Unknown coordinates are null. Reports lie in order of hour and latitude. A few of
    them beside the call bound the distance, and only those within that bound to the
    north and south are compared, which finds the nearest one without meeting them all.
    """
    hours, ids = reports["hour"].to_numpy(), reports["report_id"].to_numpy()
    by_id = np.lexsort((ids, hours))
    all_hours, all_ids = hours[by_id], ids[by_id]
    lats, lons = (reports[c].to_numpy() for c in ("lat", "lon"))
    placed = np.flatnonzero(reports["lat"].is_valid().to_numpy() & reports["lon"].is_valid().to_numpy())
    placed = placed[np.lexsort((ids[placed], lons[placed], lats[placed], hours[placed]))]
    at = np.stack([hours[placed], lats[placed], lons[placed]])
    placed = placed[np.append(True, (at[:, 1:] != at[:, :-1]).any(0))[:len(placed)]]  # of one place and hour, the smallest id
    hours, lats, lons, ids = hours[placed], lats[placed], lons[placed], ids[placed]
    order = _pairs(hours, lats)

    def links(part: pa.Table) -> pa.Table:
        n = len(part)
        call, gap = np.tile(np.arange(n), 3), np.repeat([-1, 0, 1], n)
        hour, lat, lon = (part[c].to_numpy()[call] for c in ("hour", "lat", "lon"))
        hour = hour + gap
        known = (part["lat"].is_valid().to_numpy() & part["lon"].is_valid().to_numpy())[call]

        def distance(probe: np.ndarray, report: np.ndarray) -> np.ndarray:
            return np.sqrt(((lon[probe] - lons[report]) * KM_EAST) ** 2 + ((lat[probe] - lats[report]) * KM_NORTH) ** 2)

        start, end = np.searchsorted(hours, hour), np.where(known, np.searchsorted(hours, hour, "right"), 0)
        beside, some = np.searchsorted(order, _pairs(hour, lat)), np.ceil(np.sqrt(np.maximum(end - start, 0)) / 2).astype(int)
        probe, report = _each(np.maximum(start, beside - some), np.minimum(end, beside + some))
        bound = np.full(n, np.inf)
        np.fmin.at(bound, call[probe], distance(probe, report))
        reach = bound[call] / KM_NORTH * (1 + 1e-9) + 1e-9
        south, north = (np.where(np.isfinite(reach), lat + s * reach, s * np.inf) for s in (-1, 1))
        probe, report = _each(np.maximum(start, np.searchsorted(order, _pairs(hour, south))),
                              np.minimum(end, np.searchsorted(order, _pairs(hour, north), "right")))

        # The smallest id of each hour stands for its reports at unknown distance.
        first, after = np.searchsorted(all_hours, hour), np.searchsorted(all_hours, hour, "right")
        other = np.flatnonzero(after > first)
        probe, far = np.append(probe, other), np.repeat([False, True], [len(probe), len(other)])
        km = np.append(distance(probe[~far], report), np.zeros(len(other)))
        found = np.append(ids[report], all_ids[first[other]])
        best = np.lexsort((found, np.abs(gap[probe]), km, far, call[probe]))
        linked, one = np.unique(call[probe][best], return_index=True)
        best = best[one]

        def column(values: np.ndarray, kind: pa.DataType, unknown: np.ndarray | bool = False) -> pa.Array:
            whole, missing = np.zeros(n, values.dtype), np.ones(n, bool)
            whole[linked], missing[linked] = values, unknown
            return pa.array(whole, kind, mask=missing)

        count = np.bincount(call, after - first, n).astype(np.int64)
        return pa.table({
            "call_id": part["call_id"], "zone": part["zone"], "candidates": count, "report_id": column(found[best], pa.int64()),
            "hour_gap": column(gap[probe[best]], pa.int32()), "distance_km": column(km[best], pa.float64(), far[best])})

    return pa.concat_tables([links(calls.slice(n, _CALLS)) for n in range(0, max(len(calls), 1), _CALLS)])
