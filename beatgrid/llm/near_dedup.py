"""Near-duplicate documents by HyperMinHash.

A document is the set of its distinct five-word shingles. Its sketch has a register for
each of 256 buckets of shingle hashes: the number of leading zeros of the smallest
hash in the bucket and the ten bits that follow. Runs of six registers are bands;
two sets with a Jaccard similarity of 0.8 share one of the 42 bands but for about three
pairs in a million.

Equal sets become one node first. The nodes of a band's bucket form a group under its
smallest node, and groups of different bands under the same node are one. In a group,
the similarity estimated from the registers (corrected for chance collisions) decides
which nodes need the full sets, and the full sets decide the links. Only links that
join what was apart are returned, so a group never gives all its pairs; large groups
are compared block by block. Connected components of the links are the result.

Defined cases: a text with fewer than five words is one shingle of all its words; a
null or blank text is linked with nothing; repeated rows and ids are judged like any
other row, and a component is named by its smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.exact_dedup import keep_rows
from beatgrid.llm.text import utf8_texts
from beatgrid.operators.graphs import connected_components
from beatgrid.session import stage

SHINGLE = 5
REGISTERS = 256
BAND_ROWS = 6
_BANDS = REGISTERS // BAND_ROWS
_MANTISSA_BITS = 10
_EMPTY = 0xFFFF
#: Chance that registers of different minima agree.
COLLISION = 0.1699 / 2**_MANTISSA_BITS


@dataclass(frozen=True)
class Similarity:
    """Links need ``percent`` of the union in common; estimates may err by ``slack``."""

    percent: int = 80
    slack: float = 0.12
    #: Nodes, and shingles, of a group that are compared in one block.
    block_nodes: int = 2000
    block_shingles: int = 4_000_000


_mixers = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, SHINGLE + BAND_ROWS + _BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For each bucket the order in which other buckets stand in for it when it is empty.
_stand_ins = np.array([np.random.Generator(np.random.PCG64(n)).permutation(REGISTERS) for n in range(REGISTERS)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted hashes of the distinct shingles of a text (A-Z in lower case)."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    total = np.full(len(words) - size + 1, size, np.uint64)
    for n in range(size):
        total = _mixed(total + hashes[n : n + len(total)] * _mixers[n])
    return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty."""
    buckets = shingles >> np.uint64(56)
    filled, first = np.unique(buckets, return_index=True)
    fraction, exponent = np.frexp((shingles[first] & np.uint64(2**56 - 1)).astype(float) + 0.5)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.uint16)
    sketch = np.full(REGISTERS, _EMPTY, np.uint16)
    sketch[filled.astype(int)] = np.minimum(56 - exponent, 62).astype(np.uint16) << np.uint16(_MANTISSA_BITS) | mantissa
    known = sketch != _EMPTY
    empty = np.flatnonzero(~known)
    order = _stand_ins[empty]
    sketch[empty] = sketch[order[np.arange(len(empty)), known[order].argmax(axis=1)]]
    return sketch


def estimated_jaccard(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The similarity of one sketch with each row of ``others``, without chance collisions."""
    return ((others == sketch).mean(axis=1) - COLLISION) / (1 - COLLISION)


def sketch_of(text: Column) -> Column:
    """A struct of the set's size, its digest and its registers (null for an empty set)."""
    kind = pa.struct([("n_shingles", pa.int64()), ("set_digest", pa.binary()), ("registers", pa.binary())])

    @F.arrow_udf("n_shingles long, set_digest binary, registers binary")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8_texts(texts):
            s = shingle_set(text)
            rows.append({"n_shingles": len(s), "set_digest": xxhash.xxh3_128_digest(s.tobytes()), "registers": registers(s).tobytes()}
                        if len(s) else {"n_shingles": 0, "set_digest": None, "registers": None})
        return pa.array(rows, kind)

    return sketch(text)


def band_keys(sketches: Column) -> Column:
    """One hash per band of registers."""

    @F.arrow_udf("array<long>")
    def bands(column: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)[:, : _BANDS * BAND_ROWS]
        parts = rows.reshape(-1, _BANDS, BAND_ROWS).astype(np.uint64)
        total = np.zeros(parts.shape[:2], np.uint64) + _mixers[-_BANDS:]
        for n in range(BAND_ROWS):
            total = _mixed(total + (parts[:, :, n] + np.uint64(1)) * _mixers[SHINGLE + n])
        return pa.array(list(total.view(np.int64)), pa.list_(pa.int64()))

    return bands(sketches)


def _joined(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Labels of what hangs together. ``linked(x, others)`` tells which of the ``others``, all in other groups than ``x``, link with it."""
    labels = np.arange(count)
    for x in range(count - 1):
        others = x + 1 + np.flatnonzero(labels[x + 1 :] != labels[x])
        found = others[linked(x, others)] if len(others) else others
        if len(found):
            merged = np.unique(np.append(labels[found], labels[x]))
            labels[np.isin(labels, merged)] = merged[0]
    return labels


def _likely(batch: pa.Table, least: float) -> pa.Table:
    """The nodes of a block that may have a link there, with the node that names what hangs together."""
    batch = batch.sort_by("node")
    nodes = batch["node"].to_numpy()
    sketches = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    labels = _joined(len(nodes), lambda x, others: estimated_jaccard(sketches[x], sketches[others]) >= least)
    kept = np.isin(labels, np.flatnonzero(np.bincount(labels) > 1))
    return pa.table({"block": batch["block"].filter(pa.array(kept)), "family": nodes[labels[kept]], "node": nodes[kept]})


def _links(batch: pa.Table, percent: int) -> pa.Table:
    """Links between the full sets of a family: each node with the one that names its component."""
    rows = dict(zip(batch["node"].to_pylist(), batch["shingles"].to_pylist()))
    nodes = np.array(sorted(rows), np.int64)
    vocabulary, ids = np.unique(np.concatenate([np.frombuffer(rows[n], np.uint64) for n in nodes]), return_inverse=True)
    sizes = np.array([len(rows[n]) // 8 for n in nodes])
    sets = np.split(ids, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(vocabulary), np.int64)

    def linked(x: int, others: np.ndarray) -> np.ndarray:
        result = np.zeros(len(others), bool)
        near = np.flatnonzero(100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x]))
        if len(near):
            marked[sets[x]] = 1
            starts = np.cumsum(sizes[others[near]]) - sizes[others[near]]
            common = np.add.reduceat(marked[np.concatenate([sets[y] for y in others[near]])], starts)
            marked[sets[x]] = 0
            result[near] = 100 * common >= percent * (sizes[others[near]] + sizes[x] - common)
        return result

    labels = _joined(len(nodes), linked)
    apart = labels != np.arange(len(nodes))
    return pa.table({"a": nodes[apart], "b": nodes[labels[apart]]})


def distinct_sets(sketches: DataFrame) -> DataFrame:
    """One numbered node per distinct shingle set, with one of its documents."""
    one = F.min_by(F.struct("id", "text_hash"), F.struct(F.col("id").isNull(), "id", "text_hash"))
    nodes = sketches.where("n_shingles > 0").groupBy("set_digest").agg(
        one.alias("one"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    return stage(nodes.select(F.monotonically_increasing_id().alias("node"), "set_digest", "one.*", "n_shingles", "registers"))


def candidate_blocks(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """``block`` and ``node``: nodes that share a band, in blocks of bounded size that hold every such pair."""
    bands = nodes.select("node", F.explode(band_keys(F.col("registers"))).alias("band"))
    # Heads and parts are staged, so that the joins deal their rows anew and a very large group can be split.
    heads = stage(bands.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("members")).where("members > 1"))
    members = stage(bands.join(heads, "band").select("head", "node").distinct())
    parts = stage(members.join(nodes.select("node", "n_shingles"), "node").groupBy("head").agg(
        F.ceil(F.greatest(F.count("*") / similarity.block_nodes, F.sum("n_shingles") / similarity.block_shingles)).alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(F.least(p, part).alias("p"), F.greatest(p, part).alias("q")))
    placed = members.join(parts, "head").select("head", "node", F.explode(pairs).alias("pair"))
    return placed.select(F.concat_ws(":", "head", "pair.p", "pair.q").alias("block"), "node")


def find_links(docs: DataFrame, nodes: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Links ``a``, ``b`` that join all nodes whose sets are similar."""
    least = similarity.percent / 100 - similarity.slack
    blocks = candidate_blocks(nodes, similarity).join(nodes.select("node", "registers"), "node")
    families = stage(blocks.groupBy("block").applyInArrow(lambda t: _likely(t, least), "block string, family long, node long"))

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t).tobytes() for t in utf8_texts(texts)], pa.binary())

    wanted = families.select("node").distinct().join(nodes.select("node", "id", "text_hash"), "node")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    sets = texts.join(wanted, (F.col("hash") == F.col("text_hash")) & F.col("doc").eqNullSafe(F.col("id"))).select("node", shingles("text").alias("shingles"))
    return families.join(sets, "node").groupBy("block", "family").applyInArrow(lambda t: _links(t, similarity.percent), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``text_hash`` and the number of the ``component``, null for an empty set."""
    sketches = stage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), sketch_of(F.col(text_col)).alias("s")).select("id", "text_hash", "s.*"))
    nodes = distinct_sets(sketches)
    components = stage(connected_components(find_links(docs, nodes, similarity, id_col, text_col)))
    names = components.join(nodes, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    named = stage(nodes.select("node", "set_digest", "id").join(components, "node", "left").join(names, "component", "left").select(
        F.col("set_digest").alias("digest"), F.coalesce("component_id", "id").alias("component_id"), F.coalesce("component", "node").alias("component")))
    return sketches.join(named, F.col("set_digest") == F.col("digest"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "text_hash", "component")


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, with its columns unchanged; blank texts stay."""
    found = near_duplicates(docs, similarity, id_col, text_col).select(F.col(id_col).alias("id"), "text_hash", "component")
    rows = found.groupBy("component", "id", "text_hash").agg(F.count("*").alias("repeats"))
    first = F.min_by(F.struct("id", "text_hash", "repeats"), F.struct(F.col("id").isNull(), "id", "text_hash"))
    best = rows.where("component is not null").groupBy("component").agg(first.alias("one")).select("one.*")
    return keep_rows(docs, stage(best.union(rows.where("component is null").select("id", "text_hash", "repeats"))), id_col, text_col)
