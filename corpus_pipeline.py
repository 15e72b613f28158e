"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes the session, the documents its predecessor
kept and the data folder; its result is written as Parquet and read again as the next
stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm import decontamination, exact_dedup, near_dedup, packing, quality
from beatgrid.session import ensure_checkpoint_dir
from beatgrid.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = quality.fit(docs, labels.where(~quality.is_held_out(F.col("doc_id"))))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, near_dedup.Similarity(percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without substantial benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of at most 1024 tokens, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``. Results between stages are
    written to a new folder under ``spark.checkpoint.dir``."""
    place = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
