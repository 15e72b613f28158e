"""Sharding of documents by sampled splitters.

Documents are ordered by a key that begins with a hash of the text. Keys are
sampled in proportion to document size, the quantiles of the sample are the
splitters, and every range between two splitters is measured exactly; overfull
ranges are sampled again and subdivided. The ranges, far more than there are
shards, are then dealt to the shards so that their sizes come out nearly equal.

Equal texts share the first part of the key. A group of them that fills several
ranges has these ranges to itself, and they are dealt to one shard together. Only a
group that is larger than a shard, or would make its shard too full, is spread.

The text is read once. The driver sees only the sample and one row per range, both
bounded by the parameters of ``Plan``.

Defined cases: a null text has no bytes; null ids and repeated rows are placed like
any other row; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.session import stage

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Lower bits of a key that tell equal texts apart.
_ROW_BITS = 24


@dataclass(frozen=True)
class Plan:
    """How finely the key space is cut."""

    shards: int = 40
    ranges_per_shard: int = 64
    samples_per_range: int = 16
    #: A range over this many times the mean size is subdivided.
    overfull: float = 2.0
    max_rounds: int = 4
    #: Groups of equal texts are spread where a shard would exceed the mean by more than this part.
    tolerance: float = 0.01


def sharding_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One small row per document: id, size, checksum and key."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    group = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), _ROW_BITS + 1), _ROW_BITS)
    return stage(docs.select(
        F.col(id_col), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        group.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.monotonically_increasing_id()), 64 - _ROW_BITS)).alias("key"),
    ))


def range_of(splitters: np.ndarray, key: Column) -> Column:
    """The number of the range that ``key`` falls into."""

    @F.arrow_udf("int")
    def find(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(), side="right").astype("int32"))

    return find(key)


def _sampled(keys: DataFrame, step: float, seed: int) -> np.ndarray:
    """Sorted keys, each drawn once for every ``step`` bytes of its document on average."""
    chance = F.shiftrightunsigned(F.xxhash64(F.col("key"), F.lit(seed)), 11) / float(1 << 53)
    drawn = keys.select("key", F.floor(F.col("size") / step + chance).cast("int").alias("times")).where("times > 0")
    rows = drawn.toPandas()
    return np.sort(np.repeat(rows["key"].to_numpy(np.int64), rows["times"].to_numpy(np.int64)))


def _around_groups(splitters: np.ndarray) -> np.ndarray:
    """Moves a single splitter inside a group of equal texts to the group's start.
    Where a group holds several, it also gets one at either end."""
    groups, inverse, counts = np.unique(splitters >> _ROW_BITS, return_inverse=True, return_counts=True)
    large = groups[counts > 1]
    return np.unique(np.concatenate([groups << _ROW_BITS, splitters[counts[inverse] > 1], (large + 1) << _ROW_BITS]))


def choose_ranges(keys: DataFrame, plan: Plan) -> tuple[np.ndarray, list]:
    """The splitters and one row (range, size, rows, low, high) per range."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    mean = max(1.0, total / (plan.shards * plan.ranges_per_shard))
    splitters = np.empty(0, np.int64)
    wanted, step = keys, mean / plan.samples_per_range
    for seed in range(plan.max_rounds):
        drawn = _sampled(wanted, step, seed)
        splitters = _around_groups(np.concatenate([splitters, drawn[plan.samples_per_range // 2 :: plan.samples_per_range]]))
        ranges = keys.groupBy(range_of(splitters, F.col("key")).alias("range")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"),
        ).collect()
        overfull = [r["range"] for r in ranges if r["low"] < r["high"] and r["size"] > mean * plan.overfull]
        if not overfull:
            break
        wanted, step = keys.where(range_of(splitters, F.col("key")).isin(overfull)), step / 2
    return splitters, ranges


def deal(ranges: Iterable, shards: int, tolerance: float = 0.01) -> dict[int, tuple[int, int]]:
    """Gives each range a shard and its first slot there: largest first, to the emptiest shard.

    The ranges of one group of equal texts go together. If that makes a shard too full,
    its largest group is dealt range by range instead, and all are dealt again."""
    together = defaultdict(list)
    for r in sorted(ranges, key=lambda r: r["range"]):
        group = r["low"] >> _ROW_BITS
        together[("group", group) if group == r["high"] >> _ROW_BITS else ("range", r["range"])].append(r)
    bundles = list(together.values())
    most = sum(r["size"] for r in ranges) / shards * (1 + tolerance)
    while True:
        heap, dealt = [(0, shard) for shard in range(shards)], [[] for _ in range(shards)]
        for bundle in sorted(bundles, key=lambda b: (-sum(r["size"] for r in b), b[0]["range"])):
            size, shard = heapq.heappop(heap)
            dealt[shard].append(bundle)
            heapq.heappush(heap, (size + sum(r["size"] for r in bundle), shard))
        # The first bundle of several ranges in a shard is its largest.
        spread = [next((b for b in dealt[shard] if len(b) > 1), None) for size, shard in heap if size > most]
        spread = {b[0]["range"] for b in spread if b}
        if not spread:
            break
        bundles = [part for b in bundles for part in ([[r] for r in b] if b[0]["range"] in spread else [b])]
    placed = {}
    for shard, own in enumerate(dealt):
        slot = 0
        for r in (r for bundle in own for r in bundle):
            placed[r["range"]] = (shard, slot)
            slot += r["rows"]
    return placed


def assign_shards(docs: DataFrame, plan: Plan = Plan(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its gapless position in the shard."""
    keys = sharding_keys(docs, id_col, text_col)
    splitters, ranges = choose_ranges(keys, plan)
    placed = deal(ranges, plan.shards, plan.tolerance)
    table = keys.sparkSession.createDataFrame(
        [(r, shard, first) for r, (shard, first) in placed.items()], "range int, shard int, first_slot long",
    )
    position = F.row_number().over(Window.partitionBy("range").orderBy("key", id_col)) - 1
    return (
        keys.withColumn("range", range_of(splitters, F.col("key")))
        .withColumn("position", position)
        .join(F.broadcast(table), "range")  # one row per range, a number set by the plan
        .select(id_col, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("position")).alias("slot"))
    )
