"""Readers of the raw source files: yearly report CSVs and GeoJSON boundaries."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.operators import releases
from beatgrid.sources.schemas import RAW_REPORT_FIELDS

# Raw CSV header names of the report fields, in field order.
RAW_CSV_COLUMNS = ("fecha", "franja", "barrio", "comuna", "tipo", "subtipo", "uso_arma", "uso_moto",
                   "latitud", "longitud", "cantidad")


def parse_files(batches: Iterator[pa.RecordBatch], keep: Sequence[str] = ()) -> Iterator[pa.RecordBatch]:
    """The lines of the files in ``content``. One file at a time becomes a Python text."""
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for n, content in enumerate(batch["content"]):
            lines = csv.reader(io.StringIO((content.as_py() or "").removeprefix("\ufeff"), newline=""))
            header = next(lines, [])
            places = [header.index(c) if c in header else len(header) for c in RAW_CSV_COLUMNS]
            for records in batched(filter(None, lines), 8192):
                fields = [pa.array([r[p] if p < min(len(r), len(header)) else None for r in records], pa.string()) for p in places]
                yield pa.record_batch([*(pa.repeat(batch[c][n], len(records)) for c in keep), *fields], [*keep, *RAW_REPORT_FIELDS])


def csv_records(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The lines of report files, every field as text, with the ``keep`` columns of their file.

    ``files`` has the whole text of a file in ``content``, since quoted fields
    may hold line breaks and each file has its own header: columns are found
    by name, others are ignored, and those that a file lacks are NULL.
    """
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in files.select(*keep).schema]
    return files.select(*keep, "content").mapInArrow(
        lambda batches: parse_files(batches, keep), ", ".join([*kept, *(f"{c} string" for c in RAW_REPORT_FIELDS)]))


def read_incident_csv(spark: SparkSession, paths: Sequence[str], year_pattern: str = r"(\d{4})") -> DataFrame:
    """Reads yearly report CSV files with a header, every field as text.

    Each line is tagged with the year found in its file's name. ``report_id``
    is a hash of the line and of its number among equal lines of that year, so
    a line has the same id whenever and with whatever other files it is read
    (two of a hundred million lines share one in about three of 10,000 cases).
    ``ingested_at`` is the time of change of the latest file with the line.
    """
    meta = F.col("_metadata")
    files = spark.read.text(list(paths), wholetext=True).select(
        F.regexp_extract(meta["file_name"], year_pattern, 1).try_cast("int").alias("source_year"),
        meta["file_modification_time"].alias("ingested_at"), F.col("value").alias("content"))
    counts = csv_records(files, ["source_year", "ingested_at"]).groupBy(*releases.LINE_KEYS).agg(
        F.count("*").alias("n"), F.max("ingested_at").alias("ingested_at"))
    lines = releases.each_copy(counts, F.col("n"))
    return lines.select(F.xxhash64(releases.line_text(F.col("copy"))).alias("report_id"), *releases.LINE_KEYS, "ingested_at")


_FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StringType()),
])))])


def read_geojson_features(spark: SparkSession, path: str, layer: str, first_id: int = 0) -> DataFrame:
    """One row per feature of a GeoJSON FeatureCollection file, in the shape of
    the boundaries table: feature_id, layer, properties and geometry as JSON
    text. The file is one JSON document, read with ``multiLine``."""
    doc = spark.read.schema(_FEATURES).option("multiLine", True).json(path)
    feats = doc.select(F.posexplode("features").alias("pos", "f"))
    return feats.select(
        (F.lit(first_id) + F.col("pos")).cast("long").alias("feature_id"),
        F.lit(layer).alias("layer"),
        F.to_json(F.col("f.properties")).alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )
