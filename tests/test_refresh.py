"""The incremental refresh gives the same reports for any split and order of loads,
and loads that are repeated change nothing."""

from __future__ import annotations

import datetime as dt

from beatgrid.operators import cleaning, refresh
from beatgrid.sources.schemas import REPORTS


def _line(rid, ts, zone="Palermo", hour="5", qty="1", date="2024-01-02"):
    loaded = dt.datetime(2024, 1, 1) + dt.timedelta(days=ts)
    return (rid, 2024, date, hour, zone, "14", "Robo", None, "NO", "NO", "0", "0", qty, loaded)


# Made-up report lines: report 1 is re-issued with a new weight, report 2 is re-issued invalid
# (hour 30) after a valid version, report 3 is repeated and report 5 moves to another week.
LINES = [
    _line(1, 1), _line(1, 5, qty="3"), _line(2, 2), _line(2, 6, hour="30"), _line(3, 3), _line(3, 3), _line(4, 1, qty="2"),
    _line(5, 1), _line(5, 9, date="2024-01-14"),
]
CURRENT = [(1, 3), (3, 1), (4, 2), (5, 1)]


def _load(spark, state, lines, load):
    aliases = spark.createDataFrame([], "alias string, zone string")
    return refresh.add_load(spark, state, spark.createDataFrame(lines, REPORTS), load, aliases)


def _current(spark, state):
    return sorted((r.report_id, r.qty) for r in refresh.current_reports(spark, state).collect())


def test_split_and_order_do_not_matter(spark, tmp_path):
    splits = ([LINES], [LINES[3:], LINES[:3]], [LINES[5:], [], LINES[1:5], LINES[:1]])
    for n, loads in enumerate(splits):
        state = str(tmp_path / str(n))
        for m, lines in enumerate(loads):
            assert _load(spark, state, lines, f"{m}")
        assert _current(spark, state) == CURRENT


def test_a_finished_load_is_not_repeated(spark, tmp_path):
    state = str(tmp_path)
    assert _load(spark, state, LINES, "first") and not _load(spark, state, LINES, "first")


def test_a_load_that_stopped_is_added_again(spark, tmp_path):
    state = str(tmp_path)
    _load(spark, state, LINES[:4], "half")  # the same lines under another name stand for files of the stopped load
    _load(spark, state, LINES, "whole")
    assert _current(spark, state) == CURRENT


def test_totals_follow_the_current_versions(spark, tmp_path):
    state = str(tmp_path)
    for n, lines in enumerate((LINES[:8], LINES[8:])):
        _load(spark, state, lines, f"{n}")
        paths = refresh.write_totals(refresh.current_reports(spark, state), state)
    slots, days = (spark.read.parquet(paths[name]).collect() for name in ("weekly_slots", "daily_totals"))
    assert [(str(r.week_start), r.zone, r.n) for r in slots if r.week_start.day == 1] == [("2024-01-01", "PALERMO", 6)]
    assert sorted((str(r.date), r.n) for r in days) == [("2024-01-02", 6), ("2024-01-14", 1)]


def test_nothing_loaded(spark, tmp_path):
    state = str(tmp_path / "none")
    assert _current(spark, state) == []
    assert _load(spark, state, [], "empty") and _current(spark, state) == []


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_latest_versions_move_only_what_is_asked_for(spark):
    lines, aliases = spark.createDataFrame(LINES, REPORTS), spark.createDataFrame([], "alias string, zone string")
    found = refresh.current_versions(lines, aliases, ("report_id", "qty"))
    assert sorted(map(tuple, found.collect())) == CURRENT
    plan = _plan(found)
    moved = plan[plan.index("Aggregate"):plan.index("RepartitionByExpression")]
    assert "ingested_at" in moved and "subcategory" not in moved


def test_a_load_is_cleaned_in_one_pass(spark):
    lines, aliases = spark.createDataFrame(LINES, REPORTS), spark.createDataFrame([], "alias string, zone string")
    versions = cleaning.clean_versions(lines, aliases)
    assert "Union" not in _plan(versions)
    assert sorted((r.report_id, r.qty or 0) for r in versions.collect()) == [(1, 1), (1, 3), (2, 0), (2, 1), (3, 1), (3, 1), (4, 2), (5, 1), (5, 1)]
