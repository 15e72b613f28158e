"""The prefix trie of conversations that branch off others.

A rebuilt conversation is the head of a base conversation (its first turns) followed by its
own later turns. Rebuilt conversations that start with the same turns share a node, so the
trie tells how much of the text is shared and where conversations part.

The fingerprint of a sequence of turns is a product of one factor per turn, so that of a
rebuilt conversation follows from those of its two parts, and no rebuilt text is ever made.
Turns are sorted and multiplied over ranges that may cut through a long conversation;
products of the ranges before give each range its start. A turn is referred to by the
digest of its role and text. Equal fingerprints with different last turns would be a
collision; the nodes are checked for it, and the work is done again with other factors.

A node is named by the smallest conversation that passes through it and by its depth. The
nodes that a conversation names are the lower end of its path, so sums over subtrees are sums
over the conversations that pass through a node, and nothing goes through the trie level by
level.

Defined cases: rows without a conversation id are left out; a null role or text is empty; a
null turn number comes first; equal turn numbers are ordered by the digest of the turn, and
repeated rows are turns of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.session import stage

#: Products are numbers below this prime, so a single turn always has one of its own.
_PRIME = 2**127 - 1
#: Conversation ids that are hashed as one piece.
_IDS = 4096


def turn_references(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, the first 120 bits of the turn's digest (``high``, ``low``) and the ``size`` of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    return turns.select("conv_id", "turn", *(F.conv(F.substring("digest", at, 15), 16, 10).cast("long").alias(name) for at, name in ((1, "high"), (16, "low"))), "size")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def prefix_products(turns: DataFrame, factor: int) -> DataFrame:
    """For the first ``n`` turns of each conversation, for every ``n``: their product, the last turn, and the bytes of text before and with it."""
    order = ("conv_id", "turn", "high", "low")
    ranges = stage(turns.repartitionByRange(*order).sortWithinPartitions(*order)).select("conv_id", "high", "low", "size")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = conv = None
        for row, high, low, size in _rows(batches):
            if row != conv:
                first, conv, n, product, length = (row if first is None else first), row, 0, 0, 0
            n, product, length = n + 1, (product * factor + (high << 60 | low)) % _PRIME, length + size
        if conv is not None:
            yield pa.record_batch([[TaskContext.get().partitionId()], [first], [conv], [n], [str(product)], [length]], ["range", "first", "last", "n", "product", "length"])

    # One row per range; a conversation goes on from the range before.
    found = ranges.mapInArrow(ends, "range long, first long, last long, n long, product string, length long").collect()
    starts, conv, state = {}, None, (0, 0, 0)
    for r in sorted(found, key=lambda r: r["range"]):
        n, product, length = state if r["first"] == conv else (0, 0, 0)
        starts[r["range"]] = (r["first"], n, product, length)
        if r["first"] != r["last"]:
            n, product, length = 0, 0, 0
        conv, state = r["last"], (n + r["n"], (product * pow(factor, r["n"], _PRIME) + int(r["product"])) % _PRIME, length + r["length"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, n, product, length = starts.get(TaskContext.get().partitionId(), (None, 0, 0, 0))
        for batch in batches:
            rows = []
            for row, high, low, size in _rows([batch]):
                if row != conv:
                    conv, n, product, length = row, 0, 0, 0
                n, product, length = n + 1, (product * factor + (high << 60 | low)) % _PRIME, length + size
                rows.append((n, product.to_bytes(16, "big"), length - size, length))
            counts, hashes, before, upto = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch([batch["conv_id"], pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()), batch["high"], batch["low"],
                                   pa.array(before, pa.int64()), pa.array(upto, pa.int64())], ["conv_id", "n", "hash", "high", "low", "before", "upto"])

    return ranges.mapInArrow(multiply, "conv_id long, n long, hash binary, high long, low long, before long, upto long")


def rebuilt_prefixes(products: DataFrame, base: Column, head: Column, factor: int) -> DataFrame:
    """Every prefix of every rebuilt conversation: ``depth``, product, last turn, bytes before and with it, and the conversation's ``length``."""
    convs = stage(products.groupBy("conv_id").agg(F.max("n").alias("turns")).select("conv_id", "turns", base.alias("base_id"), head.alias("head")))
    early = products.where(F.col("n") <= convs.select(F.max("head")).scalar()).withColumnRenamed("conv_id", "of")
    taken = convs.join(early, (F.col("base_id") == F.col("of")) & (F.col("n") <= F.col("head"))).select("conv_id", *early.columns[1:])
    joint = taken.groupBy("conv_id").agg(F.max(F.struct("n", "hash", "upto")).alias("joint"))
    cut = convs.join(early, (F.col("conv_id") == F.col("of")) & (F.col("n") == F.col("head"))).select("conv_id", F.struct("hash", "upto").alias("cut"))
    taken_turns = F.coalesce("joint.n", F.lit(0))
    convs = stage(convs.join(joint, "conv_id", "left").join(cut, "conv_id", "left").select(
        "conv_id", "head", taken_turns.alias("taken"), (taken_turns + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length"),
        F.col("joint.hash").alias("joint"), F.col("cut.hash").alias("cut"), (F.coalesce("joint.upto", F.lit(0)) - F.coalesce("cut.upto", F.lit(0))).alias("shift")))

    @F.arrow_udf("binary")
    def joined(whole: pa.Array, joint: pa.Array, cut: pa.Array, own: pa.Array) -> pa.Array:
        """The product of a taken head and of own turns, from that of all own turns and that of those left out."""
        rows = zip(whole.to_pylist(), joint.to_pylist(), cut.to_pylist(), own.to_pylist())
        return pa.array([((int.from_bytes(w) + (int.from_bytes(j or b"") - int.from_bytes(c or b"")) * pow(factor, k, _PRIME)) % _PRIME).to_bytes(16, "big")
                         for w, j, c, k in rows], pa.binary())

    own = F.col("n") - F.col("head")
    columns = ("conv_id", "depth", "hash", "high", "low", "before", "upto", "length")
    later = products.join(convs, "conv_id").where(own > 0).select(
        "conv_id", (F.col("taken") + own).alias("depth"), joined("hash", "joint", "cut", own).alias("hash"), "high", "low",
        (F.col("before") + F.col("shift")).alias("before"), (F.col("upto") + F.col("shift")).alias("upto"), "length")
    heads = taken.join(convs.select("conv_id", "length"), "conv_id").withColumnRenamed("n", "depth").select(*columns)
    zero = F.lit(0).cast("long")
    roots = convs.select("conv_id", zero.alias("depth"), F.lit(b"").alias("hash"), *(zero.alias(c) for c in columns[3:7]), "length")
    return roots.union(heads).union(later)


def _passing(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation with ``top``, the smallest conversation that has it, and whether it is a ``leaf``."""
    draw = Random(7)
    while True:
        factor = draw.randrange(2**100, _PRIME)
        prefixes = stage(rebuilt_prefixes(stage(prefix_products(turns, factor)), base, head, factor))
        nodes = stage(prefixes.groupBy("depth", "hash").agg(
            F.min("conv_id").alias("top"), (F.max("length") == F.col("depth")).alias("leaf"),
            ((F.min("high") == F.max("high")) & (F.min("low") == F.max("low"))).alias("same")))
        if nodes.where("not same").isEmpty():
            return stage(prefixes.join(nodes.drop("same"), ["depth", "hash"]).select("conv_id", "depth", "before", "upto", "length", "top", "leaf"))


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids that end at each node, in order, joined by commas."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    pieces = ends.groupBy("top", "depth", F.floor(F.col("conv_id") / _IDS).alias("piece")).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for top, depth, ids in _rows(batches):
            if (top, depth) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (top, depth), hashlib.sha256()
            digest.update(ids.encode())
            if len(done) == _IDS:
                yield pa.record_batch(list(map(list, zip(*done))), ["conv_id", "depth", "ends_sha256"])
                done = []
        if node:
            done.append((*node, digest.hexdigest()))
            yield pa.record_batch(list(map(list, zip(*done))), ["conv_id", "depth", "ends_sha256"])

    ordered = pieces.repartition("top", "depth").sortWithinPartitions("top", "depth", "piece").select("top", "depth", "ids")
    return ordered.mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The nodes of the trie. ``base`` and ``head`` give, from ``conv_id``, the conversation
    that each one branches off and how many of its turns it takes (and leaves out of its own).

    ``conv_id`` and ``depth`` name a node and ``parent_conv_id`` its parent one level up;
    ``n_convs`` conversations pass through it, and it has ``n_children`` and ``n_leaves`` below.
    ``saved_bytes`` of text below it are stored once instead of once per conversation, and
    ``ends_sha256`` is the digest of the conversations that end there.
    """
    passing = _passing(stage(turn_references(conversations)), base, head)
    shared = F.col("top") < F.col("conv_id")
    # Where each conversation leaves those with smaller ids, and whether it names a leaf.
    paths = stage(passing.groupBy("conv_id").agg(
        F.max(F.when(shared, F.col("depth"))).alias("shared"), F.max(F.when(shared, F.col("top"))).alias("above"),
        F.coalesce(F.max(F.when(shared, F.col("upto"))), F.lit(0)).alias("shared_bytes"),
        F.max((~shared & F.col("leaf")).cast("int")).alias("leaves")))
    nodes = passing.join(paths.select("conv_id", "shared_bytes", "leaves"), "conv_id").groupBy("top", "depth").agg(
        F.count("*").alias("n_convs"), F.sum("leaves").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_bytes") - F.col("before"), F.lit(0))).alias("saved_bytes"))
    parent = F.when(F.col("depth") == 0, None).when(F.col("depth") == F.col("shared") + 1, F.col("above")).otherwise(F.col("conv_id"))
    nodes = stage(nodes.withColumnRenamed("top", "conv_id").join(paths.select("conv_id", "shared", "above"), "conv_id").withColumn("parent_conv_id", parent))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    ends = _digests_of_ends(passing.where("depth = length"))
    return nodes.join(children, ["conv_id", "depth"], "left").join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
