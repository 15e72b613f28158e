"""Read the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beatgrid.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (column order as declared)."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Inputs:
    """Lazily read input tables of one folder."""

    spark: SparkSession
    folder: str

    @property
    def reports(self) -> DataFrame:
        return read_table(self.spark, self.folder, "reports")

    @property
    def call_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "call_log")

    @property
    def yearly_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "yearly_files")

    @property
    def boundaries(self) -> DataFrame:
        return read_table(self.spark, self.folder, "boundaries")

    @property
    def holidays(self) -> DataFrame:
        return read_table(self.spark, self.folder, "holidays")

    @property
    def zone_aliases(self) -> DataFrame:
        return read_table(self.spark, self.folder, "zone_aliases")
