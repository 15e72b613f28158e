"""Hand-made cases with known answers, built as small DataFrames."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from beatgrid.operators import aggregates, cleaning, evaluation, features, forecasts, grids, locations, planning, profiles
from beatgrid.operators.boundaries import boundary_catalog
from beatgrid.operators.ranking import global_row_number
from beatgrid.sources.schemas import REPORTS

D = dt.date


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        date, hour, zone, district, cat, sub, wa, wm, lat, lon, qty = r
        full.append((i + 1, 2024, date, hour, zone, district, cat, sub, wa, wm, lat, lon, qty,
                     dt.datetime(2024, 3, 1)))
    return spark.createDataFrame(full, REPORTS)


# Raw report lines made up for the test: spaced, accented, aliased and
# doubled-space zones, an impossible date, an hour of 24 and a token hour.
CLEANING_ROWS = [
    ("2024-01-01", "0", " Núñez ", "13", "Robo", "a", "SI", "NO", "-34.54", "-58.46", "1"),
    ("2024-01-07", "23", "Boca", "4", "Hurto", "b", "NO", "SI", "0", "0", "NULL"),
    ("2024-01-08", "3.7", "San  Nicolás", "1", "S/D", "c", "NO", "NO", "-34.60", "-58.38", "2.9"),
    ("2024-02-30", "10", "Palermo", "14", "Robo", "a", "NO", "NO", "-34.58", "-58.42", "1"),
    ("2024-01-03", "24", "Palermo", "14", "Robo", "a", "NO", "NO", "-34.58", "-58.42", "1"),
    ("2024-01-03", "sd", "NULL", "14", "Robo", "a", "NO", "NO", "-34.58", "-58.42", "1"),
]


@pytest.fixture()
def cleaning_case(spark):
    raw = _raw(spark, CLEANING_ROWS)
    aliases = spark.createDataFrame([("BOCA", "LA BOCA")], "alias string, zone string")
    return raw, aliases


def test_clean_rows(cleaning_case):
    raw, aliases = cleaning_case
    got = sorted(
        (r.zone, r.dow, r.band, r.week_start, r.qty, r.category, r.lat)
        for r in cleaning.clean_incidents(raw, aliases).collect()
    )
    assert got == [
        ("LA BOCA", 6, 5, D(2024, 1, 1), 1, "Hurto", None),
        ("NUÑEZ", 0, 0, D(2024, 1, 1), 1, "Robo", -34.54),
        ("SAN NICOLAS", 0, 0, D(2024, 1, 8), 2, None, -34.60),
    ]


def test_quality_counts(cleaning_case):
    raw, _ = cleaning_case
    r = cleaning.quality_report(raw).first()
    assert (r.rows_total, r.no_date, r.no_zone, r.bad_hour, r.rows_kept, r.pct_dropped) == (6, 1, 1, 2, 3, 50.0)


def test_rejected_lists_every_rule(cleaning_case):
    raw, _ = cleaning_case
    got = sorted((r.zone, tuple(r.reasons)) for r in cleaning.rejected_reports(raw).collect())
    assert got == [("NULL", ("no_zone", "bad_hour")), ("Palermo", ("bad_hour",)), ("Palermo", ("no_date",))]


def test_weekly_daily_and_grid(cleaning_case):
    raw, aliases = cleaning_case
    inc = cleaning.clean_incidents(raw, aliases)
    slots = aggregates.weekly_slots(inc)
    assert slots.count() == 2
    assert aggregates.daily_totals(inc).count() == 3
    assert grids.dense_slot_grid(slots).count() == 84


def test_last_complete_week(spark):
    from beatgrid.functions.calendar import last_complete_week

    df = spark.createDataFrame([(D(2025, 12, 28),), (D(2025, 12, 31),)], "d date")
    assert [r[0] for r in df.select(last_complete_week("d")).collect()] == [D(2025, 12, 22)] * 2


def _zone_weeks(spark, spec):
    rows = []
    start = D(2024, 1, 1)
    for zone, ref, recent in spec:
        for w in range(16):
            value = ref if w < 12 else recent
            if value is None:
                continue
            rows.append((start + dt.timedelta(weeks=w), zone, 0, 0, value))
    # An extra zone keeps every window week present in the data.
    for w in range(16):
        rows.append((start + dt.timedelta(weeks=w), "Z", 0, 0, 1))
    return spark.createDataFrame(rows, "week_start date, zone string, dow int, band int, n long")


def test_slot_lags_and_next_week(spark):
    rows = [(D(2024, 1, 1) + dt.timedelta(weeks=w), "A", d, b, w + 1 if (d, b) == (0, 0) else 0)
            for w in range(10) for d in range(7) for b in range(6)]
    grid = spark.createDataFrame(rows, "week_start date, zone string, dow int, band int, n long")
    first = features.slot_feature_table(grid).where("dow = 0 AND band = 0").orderBy("week_start").first()
    assert (first.trend, first.lag_1, first.roll_4, first.roll_8) == (8, 8.0, 6.5, 4.5)
    nxt = features.next_week_features(grid).where("dow = 0 AND band = 0").first()
    assert (nxt.lag_1, nxt.roll_4, nxt.roll_8, nxt.trend) == (10.0, 8.5, 6.5, 10)


def test_category_shares_with_null_category(spark):
    recent = spark.createDataFrame(
        [("Z", 1, "X", 6, False, False, 0), ("Z", 1, "Y", 3, False, False, 1), ("Z", 1, None, 1, False, False, 2)],
        "zone string, district int, category string, qty int, flag_a boolean, flag_b boolean, band int",
    )
    got = {(r.level, r.category): r.share for r in profiles.category_shares(recent).collect()}
    assert got[("zone", "X")] == 0.6 and got[("zone", "Y")] == 0.3


def test_modal_district_smallest_on_ties(spark):
    recent = spark.createDataFrame([("Z", 3), ("Z", 1), ("Z", 3), ("Z", 1)], "zone string, district int")
    assert profiles.modal_district(recent).first().district == 1


def test_rollup_sums_rounded_values(spark):
    fc = spark.createDataFrame([("A", 0, 0, 0.014), ("B", 0, 0, 0.014)], "zone string, dow int, band int, expected double")
    modal = spark.createDataFrame([("A", 7), ("B", 7)], "zone string, district int")
    assert planning.district_rollup(fc, modal).first().expected == 0.02


def test_risk_index_orders_ties(spark):
    fc = spark.createDataFrame([("A", 0, 0, 0.2), ("B", 0, 0, 0.5), ("C", 0, 0, 0.5), ("D", 0, 0, 0.9)],
                               "zone string, dow int, band int, expected double")
    modal = spark.createDataFrame([], "zone string, district int")
    got = {r.key: r.risk for r in planning.risk_index(fc, modal).where("level = 'zone'").collect()}
    assert got == {"A": 0.0, "B": 33.3, "C": 66.7, "D": 100.0}


def test_capped_intensity(spark):
    fc = spark.createDataFrame([(f"z{i:02d}", 0, 0, float(i)) for i in range(1, 21)], "zone string, dow int, band int, expected double")
    assert {r.cap for r in planning.capped_intensity(fc).collect()} == {20.0}
    zeros = spark.createDataFrame([(f"z{i}", 0, 0, 0.0) for i in range(5)], "zone string, dow int, band int, expected double")
    assert {r.cap for r in planning.capped_intensity(zeros).collect()} == {1.0}


def _square(lon0, lat0, side=0.01, hole=False):
    ring = [[lon0, lat0], [lon0 + side, lat0], [lon0 + side, lat0 + side], [lon0, lat0 + side], [lon0, lat0]]
    rings = [ring]
    if hole:
        h = side / 4
        rings.append([[lon0 + h, lat0 + h], [lon0 + 2 * h, lat0 + h], [lon0 + 2 * h, lat0 + 2 * h], [lon0 + h, lat0 + h]])
    return rings


def test_polygon_areas(spark):
    feats = [
        (1, "zones", json.dumps({"BARRIO": "Uno"}), json.dumps({"type": "Polygon", "coordinates": _square(-58.4, -34.6)})),
        (2, "zones", json.dumps({"BARRIO": "Dos"}), json.dumps({"type": "Polygon", "coordinates": _square(-58.4, -34.6, hole=True)})),
        (3, "zones", json.dumps({"BARRIO": "Tres"}), json.dumps({"type": "MultiPolygon", "coordinates": [_square(-58.4, -34.6), _square(-58.3, -34.6)]})),
        (4, "zones", json.dumps({"BARRIO": "Cuatro", "AREA": 2500000}), json.dumps({"type": "Polygon", "coordinates": _square(-58.4, -34.6)})),
        (5, "zones", json.dumps({"BARRIO": "Cinco", "area": 900}), json.dumps({"type": "Polygon", "coordinates": _square(-58.4, -34.6)})),
        (6, "districts", json.dumps({"comuna": 5.0}), json.dumps({"type": "Polygon", "coordinates": _square(-58.4, -34.6)})),
    ]
    df = spark.createDataFrame(feats, "feature_id long, layer string, properties string, geometry string")
    got = {r.feature_id: (r.name, r.area_km2, r.district) for r in boundary_catalog(df).collect()}
    assert got[1] == ("UNO", 1.01, None) and got[2][1] == 1.01 and got[3][1] == 2.03
    assert got[4][1] == 2.5 and got[5][1] == 1.01 and got[6] == ("5", 1.01, 5)


def test_missing_name_property_fails(spark):
    df = spark.createDataFrame([(1, "zones", json.dumps({"X": 1}), json.dumps({"type": "Polygon", "coordinates": _square(0, 0)}))],
                               "feature_id long, layer string, properties string, geometry string")
    with pytest.raises(Exception):
        boundary_catalog(df).collect()


def test_conformal_adjustment(spark):
    cal = spark.createDataFrame([(float(i), 0.0, 0.0) for i in range(90)], "n double, lo double, hi double")
    r = evaluation.conformal_adjustment(cal).first()
    assert r.n_cal == 90 and abs(r.level - 73 / 90) < 1e-12 and abs(r.adjustment - 72.1889) < 1e-4


def test_calibrated_bounds_and_gain(spark):
    lo, hi = evaluation.calibrated_bounds(F.lit(5.0), F.lit(20.0), F.lit(8.9))
    r = spark.range(1).select(lo.alias("lo"), hi.alias("hi"),
                              evaluation.improvement_pct(F.lit(33.57), F.lit(48.81)).alias("g")).first()
    assert (r.lo, round(r.hi, 6), r.g) == (0.0, 28.9, 31.22)


def test_recursion_repeats_last_week(spark):
    days = [(D(2024, 1, 1) + dt.timedelta(days=i), i * 3 % 11) for i in range(40)]
    daily = spark.createDataFrame(days, "date date, n long")
    hol = spark.createDataFrame([], "holiday_date date, label string")
    out = sorted((r.step, r.pred) for r in forecasts.recursive_naive_forecast(daily, hol).collect())
    last_week = [float(n) for _, n in days[-7:]]
    assert [p for _, p in out] == last_week + last_week


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_row_number_matches_sort(spark, partitions):
    values = [(i % 7, f"k{i % 13:02d}", i) for i in range(200)]
    df = spark.createDataFrame(values, "v int, k string, i int")
    order = [F.col("v").asc(), F.col("k").asc(), F.col("i").asc()]
    got = {r.i: r.pos for r in global_row_number(df, order, "pos", partitions).collect()}
    want = {i: p + 1 for p, (_, _, i) in enumerate(sorted(values))}
    assert got == want


def test_results_follow_replaced_inputs(spark, tmp_path):
    """A table replaced in a folder changes the results of the same session."""
    import shutil

    from beatgrid.plans import from_folder
    from conftest import data_dir

    totals = []
    for scale in ("sf0.001", "sf0.01"):
        for name in ("reports", "zone_aliases"):
            shutil.copyfile(f"{data_dir(scale)}/{name}.parquet", tmp_path / f"{name}.parquet")
        totals.append(from_folder.weekly_slots(spark, str(tmp_path)).agg({"n": "sum"}).first()[0])
        spark.catalog.refreshByPath(str(tmp_path))
    assert totals[1] > 5 * totals[0]


def test_numbers_with_type_suffixes_are_no_numbers(spark):
    from beatgrid.operators import cleaning

    # Made-up hour texts.
    df = spark.createDataFrame([("5d",), ("5f",), (" 5 ",), ("3.7",), ("1e1",), ("Infinity",), ("",)], "hour string")
    assert [r[0] for r in df.select(cleaning.parse_hour(df.hour)).collect()] == [None, None, 5.0, 3.7, 10.0, None, None]


def test_export_by_category_uses_the_areas_own_mix(spark):
    from beatgrid.operators import planning

    # Made-up figures: a zone, its district and the district of zones without one.
    risk = spark.createDataFrame([("zone", "ALTO", 0, 0, 2.005, 40.0), ("district", "1", 0, 0, 4.0, 50.0), ("district", None, 0, 0, 1.0, 0.0)],
                                 "level string, key string, dow int, band int, expected double, risk double")
    areas = spark.createDataFrame([("zone", "ALTO", 2.0), ("district", "1", 8.0), ("district", None, None)], "level string, key string, area_km2 double")
    shares = spark.createDataFrame([("zone", "ALTO", "ROBO", 0.5), ("district", "1", "ROBO", 0.25)], "level string, key string, category string, share double")
    rows = {level: planning.plan_export_rows(risk, areas, level, shares, "ROBO").drop("_dow", "_band").collect() for level in ("zone", "district")}
    assert [tuple(r) for r in rows["zone"]] == [("ROBO", "ALTO", "Lunes", "00-04", "1.01", "0.503")]
    assert sorted(tuple(r) for r in rows["district"]) == [("ROBO", "Comuna 1", "Lunes", "00-04", "1.00", "0.125"), ("ROBO", "Comuna None", "Lunes", "00-04", "0.00", "")]


def test_points_in_holes_parts_and_overlaps(spark):
    square = lambda x0, y0, x1, y1: [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    shapes = [
        (3, "RING", {"type": "Polygon", "coordinates": [square(1, 1, 5, 5), square(2, 2, 4, 4)]}),
        (2, "PARTS", {"type": "MultiPolygon", "coordinates": [[square(7, 1, 8, 2)], [square(7, 3, 8, 4)]]}),
        (1, "OVER", {"type": "Polygon", "coordinates": [square(4.5, 1, 6, 5)]}),
    ]
    catalog = spark.createDataFrame([(n, "zones", name, json.dumps(g)) for n, name, g in shapes], "feature_id long, layer string, name string, geometry string")
    points = [(1.5, 1.5, "RING"), (3.1, 3.1, None), (7.5, 1.5, "PARTS"), (7.5, 2.5, None), (7.5, 3.5, "PARTS"), (4.7, 3.3, "OVER"), (9.5, 9.5, None)]
    raw = _raw(spark, [("2024-01-01", "1", "S/D", "", "", "", "", "", str(y), str(x), "1") for x, y, _ in points])
    aliases = spark.createDataFrame([], "alias string, zone string")
    found = {r.report_id: (r.located_zone, r.status) for r in locations.locate_reports(raw, aliases, catalog, cell=1.0).collect()}
    assert found == {n + 1: (zone, "recovered" if zone else "lost") for n, (_, _, zone) in enumerate(points)}


def test_zone_districts_from_three_sources(spark):
    boundaries = spark.createDataFrame([
        (1, "zones", '{"BARRIO": "Álamos", "COMUNA": 1}', "{}"), (2, "zones", '{"BARRIO": "Sur"}', "{}"),
        (3, "districts", '{"comuna": 1, "barrios": "Álamos -  - Norte"}', "{}"), (4, "districts", '{"comuna": 2, "barrios": "Norte - Álamos"}', "{}"),
    ], "feature_id long, layer string, properties string, geometry string")
    modal = spark.createDataFrame([("NORTE", 2), ("OESTE", 5), ("SUR", None)], "zone string, district int")
    catalog = boundary_catalog(boundaries)
    found = {r.zone: tuple(r)[1:] for r in locations.zone_district_audit(boundaries, catalog, modal).collect()}
    assert found == {"ALAMOS": (1, [1, 2], None, False), "SUR": (None, [], None, None), "NORTE": (None, [1, 2], 2, False), "OESTE": (None, [], 5, True)}


def test_hotspots_join_cells_that_touch(spark):
    def at(y, x, n, zone="A"):
        return [(zone, y / 1000 + 0.0005, x / 1000 + 0.0005)] * n

    rows = at(10, 10, 40) + at(11, 11, 30) + at(20, 20, 50) + at(10, 12, 1, "B")
    rows += [r for n in range(40) for r in at(100 + 2 * n, 50, 1)] + [("A", None, 1.0), ("", 1.0, 1.0)]
    found = locations.location_hotspots(spark.createDataFrame(rows, "zone string, lat double, lon double"), factor=3)
    spots = sorted((r.zone, r.hotspot, r.cells, r.n, r.share_pct) for r in found.collect())
    assert spots == [("A", 1, 2, 70, 43.8), ("A", 2, 1, 50, 31.3)]


def test_enriched_zones_have_defaults(spark):
    profile = "total_12m long, top_categories array<struct<category:string,pct:double>>, category_share map<string,double>, flag_a_pct double, flag_b_pct double, band_counts array<long>"
    known = (9, [("THEFT", 100.0)], {"THEFT": 1.0}, 11.1, 0.0, [9, 0, 0, 0, 0, 0])
    risk = spark.createDataFrame([("zone", "A"), ("zone", "A"), ("zone", "B"), ("district", "3")], "level string, key string")
    found = planning.enrich_zones(
        risk, spark.createDataFrame([("A", *known)], f"zone string, {profile}"), spark.createDataFrame([(3, *known)], f"district int, {profile}"),
        spark.createDataFrame([("A", 3)], "zone string, district int"),
        spark.createDataFrame([("zones", "A", 2.0, 7), ("zones", "A", 1.5, 4), ("districts", "3", 8.0, 9)], "layer string, name string, area_km2 double, feature_id long"))
    rows = {r.key: r for r in found.collect()}
    assert {k: (r.district, r.area_km2, r.total_12m, r.flag_a_pct, r.band_counts) for k, r in rows.items()} == {
        "A": (3, 1.5, 9, 11.1, known[-1]), "B": (None, None, 0, None, [0] * 6), "3": (3, 8.0, 9, 11.1, known[-1])}
    assert rows["B"].top_categories == [] and rows["B"].category_share == {}


def test_timeline_joins_history_and_forecast(spark):
    days = [dt.date(2024, 5, n) for n in (1, 2, 3)]
    history = spark.createDataFrame([(days[0], 4), (days[1], 6)], "date date, n long")
    forecast = spark.createDataFrame([(days[2], 5.5, 1.0, 9.0)], "date date, pred double, lo double, hi double")
    found = forecasts.forecast_timeline(history, forecast).orderBy("date").collect()
    assert [tuple(r) for r in found] == [(days[0], 4, None, None, None), (days[1], 6, 6.0, None, None), (days[2], None, 5.5, 1.0, 9.0)]
