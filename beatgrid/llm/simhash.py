"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the text's
three-word shingles have it. Documents whose fingerprints differ in at most two bits are
linked, and documents that hang together by links are a component.

Equal fingerprints are one node. Of four blocks of 16 bits, two fingerprints that link have
two in common, so the nodes that agree in a pair of blocks form a shard, and every link lies
within a shard. Too large a shard is dealt out again by 16 of its other 32 bits; what then
agrees has at most 65,536 different fingerprints. Each shard becomes a BK-tree: a child hangs
from its parent by their Hamming distance, and a search for all that is within a radius
follows only the edges within that radius of the distance to the node. Each shard returns
links that join what hangs together, never all its pairs.

Defined cases: texts with one or two words are one shingle; null and blank texts have the
fingerprint zero, which is linked like any other; repeated rows are judged like any other
row; a component is named by its smallest id, and ids that are null name it only if all are.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from beatgrid.llm.text import utf8_texts
from beatgrid.operators.graphs import connected_components
from beatgrid.session import stage

SHINGLE = 3
RADIUS = 2
SEED = 42
#: Nodes of a shard that go into one tree, unless the shard has been dealt out again.
SHARD_NODES = 4096
_CHUNK = 1 << 16
#: The bits of each byte, the lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text, with A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    size = min(SHINGLE, len(words))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for first in range(0, total, _CHUNK):
        last = min(first + _CHUNK, total)
        spans = map(slice, starts[first:last].tolist(), (starts[first + size : last + size] - 1).tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), "<u8", last - first)
        counts += np.concatenate([np.bincount(column, minlength=256) @ _BITS for column in hashes.view(np.uint8).reshape(-1, 8).T])
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(t) for t in utf8_texts(texts)], np.uint64).view(np.int64))


class HammingTree:
    """A BK-tree over different 64-bit numbers. ``children[node, distance]`` is the child at that distance, or -1."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children = np.full((len(values), 65), -1, np.int32)
        waiting = np.arange(1, len(values))
        at = np.zeros(len(waiting), np.int64)
        while len(waiting):
            apart = np.bitwise_count(values[waiting] ^ values[at])
            # The first to arrive at a free place stays there; the others go on to it.
            edges, first = np.unique(at * 65 + apart, return_index=True)
            self.children.reshape(-1)[edges] = waiting[first]
            at = self.children[at, apart].astype(np.int64)
            moving = at != waiting
            waiting, at = waiting[moving], at[moving]

    def search(self, wanted: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position in ``wanted`` and a node within ``radius`` of it."""
        query, node, found = np.arange(len(wanted)), np.zeros(len(wanted), np.int64), []
        while len(query):
            apart = np.bitwise_count(wanted[query] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            found.append((query[near], node[near]))
            edges = apart[:, None] + np.arange(-radius, radius + 1)
            below = np.where((edges >= 0) & (edges <= 64), self.children[node[:, None], np.clip(edges, 0, 64)], -1)
            row, column = np.nonzero(below >= 0)
            query, node = query[row], below[row, column].astype(np.int64)
        return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def _joined(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes the smallest that it hangs together with by the links ``a``, ``b``."""
    label = np.arange(count)
    while True:
        low, old = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == old).all():
            return label


def _shard_links(shard: pa.Table) -> pa.Table:
    """Links that join the nodes of a shard that hang together."""
    nodes = np.unique(shard["node"].to_numpy())
    values = nodes.view(np.uint64)
    tree, label = HammingTree(values), np.arange(len(nodes))
    for first in range(0, len(nodes), 1024):
        query, node = tree.search(values[first : first + 1024], RADIUS)
        label = _joined(np.append(query + first, np.arange(len(nodes))), np.append(node, label), len(nodes))
    linked = label != np.arange(len(nodes))
    return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def _kept_blocks(bits: list[int], blocks: int) -> list[int]:
    """Masks of all but ``RADIUS`` of as many equal blocks of the given bits."""
    size = len(bits) // blocks
    return [sum(1 << b for n in kept for b in bits[n * size : (n + 1) * size]) for kept in combinations(range(blocks), blocks - RADIUS)]


def shards(nodes: DataFrame) -> DataFrame:
    """``mask``, ``value`` and ``node``: the nodes that agree in the bits of the mask. Shards of one node are left out."""
    masks = _kept_blocks(list(range(64)), 4)
    finer = {m: [m | more for more in _kept_blocks([b for b in range(64) if not m >> b & 1], 4)] for m in masks}

    def literal(masks: list[int]) -> Column:
        return F.array(*(F.lit(_signed(m)).cast("long") for m in masks))

    def dealt(placed: DataFrame) -> DataFrame:
        placed = placed.withColumn("value", F.col("node").bitwiseAND(F.col("mask")))
        sizes = placed.groupBy("mask", "value").agg(F.count("*").alias("members")).where("members > 1")
        return placed.join(sizes, ["mask", "value"])

    placed = stage(dealt(nodes.select("node", F.explode(literal(masks)).alias("mask"))))
    again = F.create_map(*(c for m, more in finer.items() for c in (F.lit(_signed(m)).cast("long"), literal(more))))
    large = placed.where(F.col("members") > SHARD_NODES).select("node", F.explode(again[F.col("mask")]).alias("mask")).distinct()
    return placed.where(F.col("members") <= SHARD_NODES).unionByName(dealt(large)).drop("members")


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (a signed long) and ``component_id``."""
    prints = stage(docs.select(F.col(id_col).alias("id"), _fingerprints(text_col).alias("fingerprint")))
    nodes = stage(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("lowest")))
    links = shards(nodes.select("node")).groupBy("mask", "value").applyInArrow(_shard_links, "a long, b long")
    components = stage(connected_components(links))
    named = stage(nodes.join(components, "node", "left").select("node", "lowest", F.coalesce("component", "node").alias("component")))
    names = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("node")).select(F.col("id").alias(id_col), "fingerprint", "component_id")
