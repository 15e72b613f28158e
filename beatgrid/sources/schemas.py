"""Declared schemas of every input, so nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_REPORT_FIELDS = (
    "date", "hour", "zone", "district", "category", "subcategory",
    "weapon_used", "motorbike_used", "lat", "lon", "qty",
)

REPORTS = T.StructType(
    [T.StructField("report_id", T.LongType(), False), T.StructField("source_year", T.IntegerType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_REPORT_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType(), False)]
)

CALL_LOG = T.StructType([
    T.StructField("call_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("time_zone", T.StringType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("handled_s", T.IntegerType(), True),
    T.StructField("logged_at", T.TimestampType(), False),
])

YEARLY_FILES = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("source_year", T.IntegerType(), False),
    T.StructField("release", T.IntegerType(), False),
    T.StructField("content", T.StringType(), False),
])

BOUNDARIES = T.StructType([
    T.StructField("feature_id", T.LongType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("properties", T.StringType(), False),
    T.StructField("geometry", T.StringType(), False),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType(), False),
    T.StructField("label", T.StringType(), True),
])

ZONE_ALIASES = T.StructType([
    T.StructField("alias", T.StringType(), False),
    T.StructField("zone", T.StringType(), False),
])

TABLES = {
    "reports": REPORTS,
    "call_log": CALL_LOG,
    "yearly_files": YEARLY_FILES,
    "boundaries": BOUNDARIES,
    "holidays": HOLIDAYS,
    "zone_aliases": ZONE_ALIASES,
}
