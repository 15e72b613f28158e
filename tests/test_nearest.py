"""Calls are linked with the same reports as if every pair were compared."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from beatgrid.functions.nearest import KM_EAST, KM_NORTH, nearest_reports


def _expected(call, reports):
    """The link by definition, from all reports of the three hours."""
    found = []
    for hour, lat, lon, rid in reports:
        if abs(hour - call[0]) <= 1:
            placed = None not in (lat, lon, *call[1:])
            km = math.sqrt(((call[2] - lon) * KM_EAST) ** 2 + ((call[1] - lat) * KM_NORTH) ** 2) if placed else None
            found.append((km is None, km or 0.0, abs(hour - call[0]), rid, hour - call[0], km))
    return (len(found), *(min(found)[3:] if found else (None, None, None)))


def test_nearest_reports_equal_all_pairs():
    # Made-up places: few different ones, so that equal places and distances occur, and some unknown.
    rng = np.random.default_rng(5)

    def rows(n, steps):
        places = rng.integers(0, steps, (n, 2)) / 1000
        return [(int(h), None if u == 0 else y - 34.6, None if u == 1 else x - 58.4)
                for h, u, (y, x) in zip(rng.integers(0, 12, n), rng.integers(0, 12, n), places.tolist())]

    for steps in (4, 300):
        asked = rows(300, steps)
        reports = [(*r, int(n)) for r, n in zip(rows(900, steps), rng.permutation(900)) if r[0] not in (5, 6, 7)]
        columns = dict(zip(("hour", "lat", "lon", "report_id"), map(list, zip(*reports))))
        given = dict(zip(("hour", "lat", "lon"), map(list, zip(*asked))))
        table = pa.table({"call_id": list(range(300)), "zone": ["A"] * 300, **given})
        found = nearest_reports(table, pa.table(columns)).to_pylist()
        assert [(r["candidates"], r["report_id"], r["hour_gap"], r["distance_km"]) for r in found] == [_expected(c, reports) for c in asked]
