"""Corpus results of a data folder: each function takes a session and a folder
with the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` and returns one result table. Texts and spans are given as digests and counts here; the
operators themselves return them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm import (
    conversation_trie, decontamination, exact_dedup, filter_audit, html_extraction, licenses, near_dedup, packing, quality, repeated_text,
    secret_scan, sharding, simhash,
)
from beatgrid.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ",").cast("binary"), 256)).drop("items")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_dedup.find_copies(_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, by phrases and by similarity to license templates."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    starts, labels = F.transform("places", lambda p: p["at"]), F.transform("places", lambda p: p["label"])

    def listed(values: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(labels).alias("base_labels"), listed(F.concat(labels, F.col("template_labels"))).alias("labels"), "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that never saw the held-out quarter."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~quality.is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extraction.extract_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles; the smallest id of each stays."""
    found = near_dedup.near_duplicates(_table(spark, folder, "documents"), near_dedup.Similarity(percent=85)).drop("text_hash", "component")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that occur earlier."""
    found = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each step of every order of five document filters removes, per language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"), F.col("lang"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of documents that it belongs to."""
    found = simhash.similar_fingerprints(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of the conversations, where each takes up to eight turns from the
    first of its block of five ids; how many follows from its own id."""
    conv_id = F.col("conv_id")
    base, head = conv_id - F.pmod(conv_id, F.lit(5)), F.pmod(F.crc32(conv_id.cast("string").cast("binary")), F.lit(9))
    return conversation_trie.prefix_trie(_table(spark, folder, "conversations"), base, head).withColumnRenamed("saved_bytes", "saved_tokens")
