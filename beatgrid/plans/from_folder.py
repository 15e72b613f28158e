"""Result tables built from a folder of input tables.

Each function takes a session and the folder holding the input tables
(reports, call_log, boundaries, holidays, zone_aliases) and returns the lazy
DataFrame of one result; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.models import series, training
from beatgrid.operators import (
    aggregates, alerts, approx, boundaries, calls, cleaning, evaluation, features, forecasts, grids, locations, nowcast,
    planning, profiles, rollup,
)
from beatgrid.operators import refresh
from beatgrid.operators.calls import call_local_slots as _call_local_slots
from beatgrid.plans import prepare_job, yearly_job
from beatgrid.session import ensure_checkpoint_dir, stage
from beatgrid.sources import schemas, sinks
from beatgrid.sources.tables import Inputs, table_path


# Staged intermediate tables (weekly slots, grid, forecasts, risk) are shared
# by every result of one folder within a session, like the fitted models
# below: they are computed and written to the checkpoint folder once.
_STAGED: dict = {}


def _version(spark: SparkSession, folder: str) -> tuple:
    """The session, the folder, and length and time of change of its input tables:
    what is kept for one version of the inputs isn't used for another."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in schemas.TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in files.listStatus(path) if files.exists(path) else ():
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return spark.sparkContext.applicationId, folder, tuple(sorted(found))


def _shared(kind: str, spark: SparkSession, folder: str, build) -> DataFrame:
    key = (kind, *_version(spark, folder))
    if key not in _STAGED:
        _STAGED[key] = build()
    return _STAGED[key]


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return cleaning.clean_incidents(i.reports, i.zone_aliases)


def _rollup(spark, folder):
    """The counts below all totals and profiles, from one scan of the reports."""
    return _shared("rollup", spark, folder, lambda: stage(rollup.activity_rollup(_incidents(spark, folder))))


def _slots(spark, folder):
    return _shared("slots", spark, folder, lambda: aggregates.weekly_slots(_rollup(spark, folder)))


def _grid(spark, folder):
    return _shared("grid", spark, folder, lambda: stage(grids.dense_slot_grid(_slots(spark, folder))))


def _recent(spark, folder):
    """The last twelve months of the rollup, for all profiles."""
    return _shared("recent", spark, folder, lambda: stage(profiles.trailing_window(_rollup(spark, folder))))


def _dense_daily(spark, folder):
    return _shared("dense_daily", spark, folder,
                   lambda: stage(grids.dense_daily(aggregates.daily_totals(_rollup(spark, folder)))))


def _holiday_flags(spark, folder):
    return grids.holiday_flags(_dense_daily(spark, folder), Inputs(spark, folder).holidays)


def _daily_features(spark, folder):
    return features.daily_feature_table(_holiday_flags(spark, folder))


def _forecast(spark, folder):
    return _shared("slot_mean_forecast", spark, folder, lambda: stage(forecasts.slot_mean_forecast(_grid(spark, folder))))


def _modal(spark, folder):
    return _shared("modal", spark, folder, lambda: stage(profiles.modal_district(_recent(spark, folder))))


def _catalog(spark, folder):
    return boundaries.boundary_catalog(Inputs(spark, folder).boundaries)


def _risk(spark, folder):
    return _shared("risk", spark, folder, lambda: stage(planning.risk_index(_forecast(spark, folder), _modal(spark, folder))))


def _zone_weeks(spark, folder):
    return aggregates.zone_weekly_totals(_slots(spark, folder))


# Cleaning and audit

def prepare_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole preparation job into a fresh folder and returns the
    staged incidents."""
    paths = prepare_job.prepare(spark, folder, f"{ensure_checkpoint_dir(spark).rstrip('/')}/prepared-{uuid.uuid4().hex[:12]}")
    return spark.read.parquet(paths["incidents"]).select(*cleaning.CLEAN_COLUMNS)


def _published(name: str, rows: DataFrame, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Writes a table into a new folder and returns its rows."""
    rows = stage(rows)
    write(rows, f"{ensure_checkpoint_dir(rows.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")
    return rows


def load_yearly_files(spark, folder):
    """Loads the published yearly files into a fresh folder and returns the incident table."""
    inputs = Inputs(spark, folder)
    out = f"{ensure_checkpoint_dir(spark).rstrip('/')}/yearly-{uuid.uuid4().hex[:12]}"
    paths = yearly_job.load_releases(spark, inputs.yearly_files, inputs.zone_aliases, out)
    return yearly_job.current_incidents(spark.read.parquet(paths["incidents"]))


def quality_report(spark, folder):
    return cleaning.quality_report(Inputs(spark, folder).reports)


def rejected_reports(spark, folder):
    return _published("quarantine", cleaning.rejected_reports(Inputs(spark, folder).reports), sinks.stage_table)


# Aggregates

def weekly_slots(spark, folder):
    return _slots(spark, folder)


def daily_totals(spark, folder):
    return aggregates.daily_totals(_rollup(spark, folder))


def zone_weekly_totals(spark, folder):
    return _zone_weeks(spark, folder)


def dataset_summary(spark, folder):
    return aggregates.dataset_summary(_rollup(spark, folder))


def call_local_slots(spark, folder):
    return _call_local_slots(Inputs(spark, folder).call_log)


def call_weekly_slots(spark, folder):
    i = Inputs(spark, folder)
    return calls.call_weekly_slots(i.call_log, i.zone_aliases)


def call_report_ratio(spark, folder):
    i = Inputs(spark, folder)
    return calls.call_report_ratio(calls.call_weekly_slots(cleaning.nullify_tokens(i.call_log, ["zone"]), i.zone_aliases), _slots(spark, folder))


def reissued_reports(spark, folder):
    return cleaning.reissued_reports(Inputs(spark, folder).reports)


# Boundaries

def boundary_catalog(spark, folder):
    return _published("boundaries", _catalog(spark, folder), sinks.write_geojson_lines)


def reconcile_zone_names(spark, folder):
    return boundaries.reconcile_zone_names(_rollup(spark, folder), _catalog(spark, folder))


# Locations

def _located(spark, folder):
    i = Inputs(spark, folder)
    return locations.locate_reports(i.reports, i.zone_aliases, _catalog(spark, folder))


def locate_reports(spark, folder):
    return _located(spark, folder).drop("name")


def suggest_zone_aliases(spark, folder):
    return locations.suggest_zone_aliases(_located(spark, folder), Inputs(spark, folder).zone_aliases, _catalog(spark, folder))


def zone_district_audit(spark, folder):
    return locations.zone_district_audit(Inputs(spark, folder).boundaries, _catalog(spark, folder), _modal(spark, folder))


def location_hotspots(spark, folder):
    i = Inputs(spark, folder)
    return locations.location_hotspots(refresh.current_versions(i.reports, i.zone_aliases, ("zone", "lat", "lon")))


def link_calls_to_reports(spark, folder):
    i = Inputs(spark, folder)
    reports = refresh.current_versions(i.reports, i.zone_aliases, ("report_id", "zone", "date", "hour", "lat", "lon"))
    return calls.link_calls_to_reports(i.call_log, reports, i.zone_aliases)


# Profiles

def category_shares(spark, folder):
    return profiles.category_shares(_recent(spark, folder))


def flag_rates(spark, folder):
    return profiles.flag_rates(_recent(spark, folder))


def band_distribution(spark, folder):
    return profiles.band_distribution(_recent(spark, folder))


def modal_district(spark, folder):
    return _modal(spark, folder)


def zone_profiles(spark, folder):
    return _published("zone-profiles", profiles.zone_profiles(_recent(spark, folder)), sinks.write_json_records)


def district_profiles(spark, folder):
    return _published("district-profiles", profiles.district_profiles(_recent(spark, folder)), sinks.write_json_records)


def category_ranking(spark, folder):
    return profiles.category_ranking(profiles.zone_profiles(_recent(spark, folder)))


# Panels and features

def dense_slot_grid(spark, folder):
    return _grid(spark, folder)


def dense_daily(spark, folder):
    return _dense_daily(spark, folder)


def holiday_flags(spark, folder):
    return _holiday_flags(spark, folder)


def slot_feature_table(spark, folder):
    return features.slot_feature_table(_grid(spark, folder))


def next_week_features(spark, folder):
    return features.next_week_features(_grid(spark, folder))


def zone_history_codes(spark, folder):
    return features.zone_history_codes(_grid(spark, folder))


def daily_feature_table(spark, folder):
    return _daily_features(spark, folder)


# Alerts

def alert_windows(spark, folder):
    return alerts.alert_windows(_slots(spark, folder))


def poisson_shift_scores(spark, folder):
    return alerts.poisson_shift_scores(_zone_weeks(spark, folder), _slots(spark, folder))


def zone_series(spark, folder):
    return alerts.zone_series(_zone_weeks(spark, folder), _slots(spark, folder))


def top_alerts(spark, folder):
    slots = _slots(spark, folder)
    zw = aggregates.zone_weekly_totals(slots)
    return alerts.top_alerts(alerts.poisson_shift_scores(zw, slots), alerts.zone_series(zw, slots))


def scaled_series(spark, folder):
    return alerts.scaled_series(top_alerts(spark, folder))


def alert_backtest(spark, folder):
    return alerts.alert_backtest(_zone_weeks(spark, folder))


def nowcast_weekly_counts(spark, folder):
    i = Inputs(spark, folder)
    return nowcast.nowcast_weekly_counts(cleaning.clean_incidents(i.reports, i.zone_aliases, keep_ingested_at=True))


# Baselines and stand-in forecasts

def slot_baseline_evaluation(spark, folder):
    return evaluation.slot_baseline_evaluation(stage(features.slot_feature_table(_grid(spark, folder))))


def daily_naive_evaluation(spark, folder):
    return evaluation.daily_naive_evaluation(_daily_features(spark, folder))


def slot_mean_forecast(spark, folder):
    return _forecast(spark, folder)


def recent_history(spark, folder):
    return forecasts.recent_history(_dense_daily(spark, folder))


def recursive_naive_forecast(spark, folder):
    return forecasts.recursive_naive_forecast(_dense_daily(spark, folder), Inputs(spark, folder).holidays)


def approx_slot_quantiles(spark, folder):
    return approx.approx_slot_quantiles(_grid(spark, folder))


def approx_distinct_reports(spark, folder):
    return rollup.distinct_reports(_shared("sketches", spark, folder, lambda: stage(rollup.report_sketches(_incidents(spark, folder)))))


# Planning views over the slot-mean forecast

def risk_index(spark, folder):
    return _risk(spark, folder)


def district_rollup(spark, folder):
    return planning.district_rollup(_forecast(spark, folder), _modal(spark, folder))


def weekly_matrices(spark, folder):
    return planning.weekly_matrices(_risk(spark, folder))


def enrich_zones(spark, folder):
    recent = _recent(spark, folder)
    return planning.enrich_zones(
        _risk(spark, folder), profiles.zone_profiles(recent), profiles.district_profiles(recent),
        profiles.modal_district(recent), _catalog(spark, folder),
    )


def expected_by_category(spark, folder):
    shares = profiles.category_shares(_recent(spark, folder)).where(F.col("level") == "zone")
    return planning.expected_by_category(_forecast(spark, folder), shares)


def slice_slot(spark, folder):
    return planning.slice_slot(_catalog(spark, folder), _forecast(spark, folder))


def capped_intensity(spark, folder):
    return planning.capped_intensity(_forecast(spark, folder))


def zone_footprint(spark, folder):
    return planning.zone_footprint(_forecast(spark, folder), profiles.zone_profiles(_recent(spark, folder)))


def risk_density(spark, folder):
    return planning.risk_density(_forecast(spark, folder), _catalog(spark, folder))


def risk_tiers(spark, folder):
    return planning.risk_tiers(_risk(spark, folder))


def peak_slot_per_zone(spark, folder):
    return planning.peak_slot_per_zone(_forecast(spark, folder), _risk(spark, folder))


def top_peak_slots(spark, folder):
    fc = _forecast(spark, folder)
    peaks = planning.peak_slot_per_zone(fc, planning.risk_index(fc, _modal(spark, folder)))
    return planning.top_peak_slots(peaks, planning.risk_density(fc, _catalog(spark, folder)))


def list_zones(spark, folder):
    return planning.list_zones(_risk(spark, folder))


def slot_labels(spark, folder):
    return planning.slot_labels(_risk(spark, folder).select("level", "key", "dow", "band")).select(
        "level", "key", "dow", "band", "label", "day", "band_label")


def _written_export(spark, name: str, rows: dict[str, DataFrame]) -> None:
    """Writes each part of an export as one text file in a new folder."""
    out = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    for part, frame in rows.items():
        sinks.write_plan_text(frame, f"{out}/{part}", include_risk="risk" in frame.columns)


def baseline_plan_export(spark, folder):
    """The planning export of both levels over the slot-mean forecast, written
    as one text file per level and returned as rows."""
    risk, enriched = _risk(spark, folder), stage(enrich_zones(spark, folder))
    rows = {level: planning.plan_export_rows(risk, enriched, level) for level in ("zone", "district")}
    _written_export(spark, "plan", rows)
    return rows["zone"].unionByName(rows["district"]).drop("_dow", "_band")


def category_plan_export(spark, folder):
    """The planning export by offence category, from each area's own category
    mix, written as one text file per level and category and returned as rows."""
    risk, enriched = _risk(spark, folder), enrich_zones(spark, folder)
    shares = profiles.category_shares(_recent(spark, folder))
    rows = {level: stage(planning.plan_export_rows(risk, enriched, level, shares)) for level in ("zone", "district")}
    categories = [r[0] for r in rows["zone"].select("category").distinct().orderBy("category").collect()]
    _written_export(spark, "category-plan", {
        f"{level}/{number}": frame.where(F.col("category") == category) for level, frame in rows.items() for number, category in enumerate(categories)})
    return rows["zone"].withColumn("level", F.lit("zone")).unionByName(rows["district"].withColumn("level", F.lit("district"))).select(
        "level", "category", "label", "day", "band", "expected", "per_km2")


# Models. Results share one fit per folder and settings within a session.

SLOT_SETTINGS = training.PUBLISHED_SLOT
DAILY_SETTINGS = training.PUBLISHED_DAILY
_FITTED: dict = {}


def _slot_split(spark, folder):
    key = ("slot_split", *_version(spark, folder))
    if key not in _FITTED:
        _FITTED[key] = stage(training.slot_split(features.slot_feature_table(_grid(spark, folder))))
    return _FITTED[key]


def _slot_model(spark, folder, settings=SLOT_SETTINGS):
    key = ("slot_model", *_version(spark, folder), settings)
    if key not in _FITTED:
        _FITTED[key] = training.fit_slot_model(_slot_split(spark, folder), settings)
    return _FITTED[key]


def _daily_split(spark, folder):
    key = ("daily_split", *_version(spark, folder))
    if key not in _FITTED:
        _FITTED[key] = stage(training.daily_split(_daily_features(spark, folder)))
    return _FITTED[key]


def _daily_models(spark, folder, settings=DAILY_SETTINGS):
    key = ("daily_models", *_version(spark, folder), settings)
    if key not in _FITTED:
        _FITTED[key] = training.fit_daily_models(_daily_split(spark, folder), settings)
    return _FITTED[key]


def fit_slot_model(spark, folder):
    split = _slot_split(spark, folder)
    return training.model_summary("slot", _slot_model(spark, folder), split.where(F.col("split") == "train"), "week_start")


def forecast_next_week(spark, folder):
    return training.forecast_next_week(_slot_model(spark, folder), features.next_week_features(_grid(spark, folder)))


def slot_model_evaluation(spark, folder):
    return training.slot_model_evaluation(_slot_split(spark, folder), _slot_model(spark, folder))


def fit_daily_model(spark, folder):
    split = _daily_split(spark, folder)
    return training.model_summary("daily", _daily_models(spark, folder).point, split.where(F.col("split") != "test"), "date")


def fit_quantile_models(spark, folder):
    split = _daily_split(spark, folder)
    models = _daily_models(spark, folder)
    train = split.where(F.col("split") == "train")
    return training.model_summary("daily_q10", models.lower, train, "date").unionByName(
        training.model_summary("daily_q90", models.upper, train, "date"))


def daily_model_evaluation(spark, folder):
    return training.daily_model_evaluation(_daily_split(spark, folder), _daily_models(spark, folder))


def conformal_adjustment(spark, folder):
    return training.conformal_adjustment(_daily_split(spark, folder), _daily_models(spark, folder))


def interval_coverage(spark, folder):
    split = _daily_split(spark, folder)
    models = _daily_models(spark, folder)
    return training.interval_coverage(split, models, training.conformal_adjustment(split, models))


def daily_forecast_14d(spark, folder):
    key = ("daily_forecast", *_version(spark, folder), DAILY_SETTINGS)
    if key not in _FITTED:
        split = _daily_split(spark, folder)
        models = _daily_models(spark, folder)
        _FITTED[key] = stage(training.daily_forecast(_dense_daily(spark, folder), Inputs(spark, folder).holidays,
                                                     models, training.conformal_adjustment(split, models)))
    return _FITTED[key]


def daily_forecast_backtest(spark, folder):
    split, models = _daily_split(spark, folder), _daily_models(spark, folder)
    return training.daily_forecast_backtest(_dense_daily(spark, folder), Inputs(spark, folder).holidays, split, models,
                                            training.conformal_adjustment(split, models))


def forecast_every_series(spark, folder):
    """Forecasts the city, every district and every zone, each by its own best method."""
    totals = aggregates.daily_totals_by_level(_rollup(spark, folder))
    return series.forecast_every_series(totals, Inputs(spark, folder).holidays)


def forecast_timeline(spark, folder):
    return forecasts.forecast_timeline(recent_history(spark, folder), daily_forecast_14d(spark, folder))


def refresh_reports(spark, folder):
    """Loads the reports table one ingestion year at a time, as yearly loads would
    arrive, counts the weekly and daily totals of the result and returns it."""
    inputs = Inputs(spark, folder)
    state = f"{ensure_checkpoint_dir(spark).rstrip('/')}/refresh-{uuid.uuid4().hex[:12]}"
    years = inputs.reports.select(F.year("ingested_at").alias("year")).distinct().orderBy("year").collect()
    for row in years:
        # Bounds on the time itself let the reader skip blocks of other years.
        first, after = (F.make_timestamp(F.lit(y), *map(F.lit, (1, 1, 0, 0, 0))) for y in (row.year, row.year + 1))
        lines = inputs.reports.where((F.col("ingested_at") >= first) & (F.col("ingested_at") < after))
        refresh.add_load(spark, state, lines, f"load-{row.year}", inputs.zone_aliases)
    current = f"{state}/current/{uuid.uuid4().hex}"
    sinks.stage_table(refresh.current_reports(spark, state), current)
    reports = spark.read.parquet(current)
    refresh.write_totals(reports, state)
    return reports


# Published results of the training job

def _model_forecast(spark, folder):
    key = ("model_forecast", *_version(spark, folder))
    if key not in _FITTED:
        _FITTED[key] = stage(forecast_next_week(spark, folder))
    return _FITTED[key]


def publish_guarded_forecast(spark, folder):
    """Next week's forecast from the slot model if its hold-out error is smaller than the
    historical mean's, else from that mean; both errors stand on every row."""
    errors = slot_model_evaluation(spark, folder).select("model_mae", "baseline_mae").first()
    better = errors.model_mae is not None and errors.baseline_mae is not None and errors.model_mae < errors.baseline_mae
    rows = _forecast(spark, folder)
    if better:
        rows = rows.drop("expected").join(_model_forecast(spark, folder).drop("week_start"), ["zone", "dow", "band"], "left")
    return rows.select("week_start", "zone", "dow", "band", "expected", F.lit("model" if better else "baseline").alias("source"),
                       F.lit(errors.model_mae).cast("double").alias("model_mae"), F.lit(errors.baseline_mae).cast("double").alias("baseline_mae"))


def evaluation_report(spark, folder):
    """One scoreboard, one row per (section, metric): split sizes, test start dates
    (in ``day``), errors and gains of both models, interval coverage, alert counts and
    data quality."""
    def melt(df, section):
        kinds = {c: t for c, t in df.dtypes if t in ("bigint", "int", "double", "date")}
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(c).alias("metric"),
                     (F.lit(None) if t == "date" else F.col(c)).cast("double").alias("value"),
                     (F.col(c) if t == "date" else F.lit(None)).cast("date").alias("day"))
            for c, t in kinds.items()])).alias("m")).select("m.*")

    slots = _slots(spark, folder)
    zw = aggregates.zone_weekly_totals(slots)
    top = alerts.top_alerts(alerts.poisson_shift_scores(zw, slots), alerts.zone_series(zw, slots))
    alert_counts = top.agg(F.count_if(F.col("direction") == "rising").alias("rising"),
                           F.count_if(F.col("direction") == "falling").alias("falling"))
    return (
        melt(slot_model_evaluation(spark, folder), "slot_model")
        .unionByName(melt(daily_model_evaluation(spark, folder), "daily_model"))
        .unionByName(melt(conformal_adjustment(spark, folder), "intervals"))
        .unionByName(melt(interval_coverage(spark, folder), "intervals"))
        .unionByName(melt(alert_counts, "alerts"))
        .unionByName(melt(quality_report(spark, folder), "data_quality"))
    )


def _plan_tables(spark, folder):
    def build():
        fc = _model_forecast(spark, folder)
        recent = _recent(spark, folder)
        modal = _modal(spark, folder)
        risk = stage(planning.risk_index(fc, modal))
        enriched = stage(planning.enrich_zones(risk, profiles.zone_profiles(recent), profiles.district_profiles(recent),
                                               modal, _catalog(spark, folder)))
        return fc, risk, enriched, modal
    return _shared("model_plan", spark, folder, build)


def export_plan_csv(spark, folder):
    """Writes the planning export of both levels over the model forecast (one
    text file per level) and returns its lines with their level."""
    _, risk, enriched, _ = _plan_tables(spark, folder)
    out = f"{ensure_checkpoint_dir(spark).rstrip('/')}/plan-export-{uuid.uuid4().hex[:12]}"
    frames = []
    for level in ("zone", "district"):
        path = f"{out}/{level}"
        sinks.write_plan_text(planning.plan_export_rows(risk, enriched, level), path)
        frames.append(spark.read.option("lineSep", "\r\n").text(path).select(F.lit(level).alias("level"), "value"))
    return frames[0].unionByName(frames[1])


def publish_prediction_bundle(spark, folder):
    """The result document as keyed records, one per section entry: run
    metadata, zones and districts with profile, area and weekly matrices,
    alerts, history and the 14-day forecast. Each payload is JSON; the same
    records are also written as one nested document."""
    from beatgrid import config

    fc, risk, enriched, modal = _plan_tables(spark, folder)
    mats = planning.weekly_matrices(risk)
    members = planning.district_rollup(fc, modal).groupBy(F.col("district").cast("string").alias("key")).agg(
        F.first("members").alias("members")).withColumn("level", F.lit("district"))

    areas = enriched
    for other in (mats, members):  # the NULL district is an area like any other
        named = other.withColumnsRenamed({"level": "_level", "key": "_key"})
        areas = areas.join(named, (F.col("level") == F.col("_level")) & F.col("key").eqNullSafe(F.col("_key")), "left").drop("_level", "_key")
    keyed = areas.select(
        F.when(F.col("level") == "zone", "zones").otherwise("districts").alias("section"), "key",
        F.to_json(F.struct(*[c for c in areas.columns if c not in ("level", "key")])).alias("payload"),
    )
    summary = dataset_summary(spark, folder)
    meta = summary.select(
        F.lit("meta").alias("section"), F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(
            F.col("date_min"), F.col("date_max"),
            F.date_add(F.col("last_complete_week"), 7).alias("forecast_week"),
            F.array(*[F.lit(b) for b in config.BAND_LABELS]).alias("bands"),
            F.array(*[F.lit(d) for d in config.DAY_LABELS]).alias("days"),
        )).alias("payload"),
    )
    slots = _slots(spark, folder)
    zw = aggregates.zone_weekly_totals(slots)
    top = alerts.top_alerts(alerts.poisson_shift_scores(zw, slots), alerts.zone_series(zw, slots))
    alert_rows = top.select(F.lit("alerts").alias("section"), F.concat_ws(":", "direction", "rank").alias("key"),
                            F.to_json(F.struct(*top.columns)).alias("payload"))
    windows = alerts.alert_windows(slots).select(F.lit("alert_windows").alias("section"), F.lit(None).cast("string").alias("key"),
                                                 F.to_json(F.struct("*")).alias("payload"))
    timeline = forecast_timeline(spark, folder)
    hist = timeline.where(F.col("observed").isNotNull()).select(
        F.lit("history").alias("section"), F.col("date").cast("string").alias("key"), F.to_json(F.struct("date", "observed")).alias("payload"))
    fut = timeline.where(F.col("observed").isNull()).select(
        F.lit("forecast").alias("section"), F.col("date").cast("string").alias("key"), F.to_json(F.struct("date", "pred", "lo", "hi")).alias("payload"))
    records = stage(meta.unionByName(keyed).unionByName(alert_rows).unionByName(windows).unionByName(hist).unionByName(fut))
    sinks.write_document(records, f"{ensure_checkpoint_dir(spark).rstrip('/')}/bundle-{uuid.uuid4().hex[:12]}")
    return records


def train_forecasts(spark, folder):
    """Runs the whole training job into a fresh output folder: features,
    models, evaluations, forecasts, alerts, planning tables and the bundle.
    Returns one row per table written with its row count."""
    out = f"{ensure_checkpoint_dir(spark).rstrip('/')}/training-{uuid.uuid4().hex[:12]}"
    fc, risk, enriched, _ = _plan_tables(spark, folder)
    tables = {
        "slot_forecast": fc,
        "risk_index": risk,
        "weekly_matrices": planning.weekly_matrices(risk),
        "enriched_zones": enriched,
        "slot_model_evaluation": slot_model_evaluation(spark, folder),
        "daily_model_evaluation": daily_model_evaluation(spark, folder),
        "conformal_adjustment": conformal_adjustment(spark, folder),
        "interval_coverage": interval_coverage(spark, folder),
        "daily_forecast": daily_forecast_14d(spark, folder),
        "alerts": top_alerts(spark, folder),
        "evaluation_report": evaluation_report(spark, folder),
        "prediction_bundle": publish_prediction_bundle(spark, folder),
    }
    written = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        sinks.write_json_records(df, path)
        # One record per line; counted as text, so nothing is inferred.
        written.append((name, path, spark.read.text(path).count()))
    return spark.createDataFrame(written, "table string, path string, rows long")
