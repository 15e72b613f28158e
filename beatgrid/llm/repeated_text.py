"""Removal of repeated text by sorting the contexts that may repeat.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in the
corpus is removed; the first occurrence stays.

A suffix order of the whole corpus would have to meet in one place. Instead, text is cut
into contexts that can be told apart first: each string of 100 bytes has an anchor, its
leftmost 24 bytes with the smallest hash, so equal strings have equal anchors. The
strings in a row that share an anchor are one context.

* Contexts whose anchor occurs once can't repeat.
* A context that occurs again as a whole is repeated as a whole.
* Different contexts with the same anchor may share some strings. They are gathered in
  blocks of bounded size, and all suffixes of a block are sorted together: their order
  is refined by the symbols that precede them, four at a time, until it is in the order
  of the first 100 bytes. Each refinement also splits the intervals of suffixes with a
  common prefix; the intervals that are left hold the repeated strings.
* An anchor with more contexts than fit in one block, such as a line that many documents
  hold in different surroundings, is taken apart first: its contexts are cut again by
  longer anchors, at last by whole strings, until each anchor fits.

Defined cases: a null text is empty; texts under 100 bytes lose nothing; rows that repeat
id and text are one document and get the same result; texts that share an id are
ordered by 33 bits of their hash; null ids come first, ordered by the text's hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.llm.text import utf8_texts
from beatgrid.session import stage

LENGTH = 100
ANCHOR = 24
#: Bytes of context whose transforms are merged at once; small enough for a processor's cache.
BLOCK_BYTES = 250_000
#: Anchors by which the contexts of too frequent anchors are cut again.
LONGER_ANCHORS = (64, LENGTH)
#: Ends a text in a transform; no byte of UTF-8.
_END = b"\xff"
_BYTE_HASHES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(0xFFFFFFF)
#: Longer texts are anchored in parts that overlap, so that memory stays bounded.
_PART = 1 << 22


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _anchors(part: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LENGTH`` bytes the place of its anchor, below bits of the anchor's
    hash; and the hash of the ``width`` bytes at each place."""
    count, done, size = len(part) - width + 1, 0, 1
    run, hashes = _BYTE_HASHES[part], np.zeros(count, np.uint64)
    while True:
        if width & size:
            hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + run[done : done + count] if done else run[:count]
            done += size
        if done == width:
            break
        left, right = run[:-size], run[size:]
        size *= 2
        run = left * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + (right ^ (right >> np.uint64(31)))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    hashes ^= hashes >> np.uint64(29)
    return _smallest(hashes & ~_PLACE_BITS | np.arange(count, dtype=np.uint64), LENGTH - width + 1), hashes


def contexts(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First start, end of the starts, and anchor hash of each context of a text."""
    for begin in range(0, max(len(text) - LENGTH + 1, 0), _PART):
        best, hashes = _anchors(np.frombuffer(text, np.uint8)[begin : begin + _PART + LENGTH - 1], ANCHOR)
        starts = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
        yield starts + begin, np.append(starts[1:], len(best)) + begin, hashes[(best[starts] & _PLACE_BITS).astype(np.int64)]


#: A place is the document's mark and, in the lower bits, a start in its text.
_START_BITS = 31
_RUN = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("doc", pa.int64()), ("place", pa.int64()), ("length", pa.int32())])
_RUN_WITH_TEXT = _RUN.append(pa.field("text", pa.binary()))
_SPAN_DDL = "doc long, place long, length int"
_RUN_DDL = "anchor long, context long, doc long, place long, length int"


def _run_rows(anchors: np.ndarray, digests: np.ndarray, rows: np.ndarray, docs: np.ndarray, places: np.ndarray,
              lengths: np.ndarray, texts: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """The contexts found in a batch. Of a context that the batch holds several times only
    the first leaves it as such; the others are known to repeat, and leave as merged
    spans without a context, each under a key of its own."""
    schema = _RUN if texts is None else _RUN_WITH_TEXT
    order = np.lexsort((places, docs, digests, anchors))
    same = np.zeros(len(order), bool)
    same[1:] = (anchors[order][1:] == anchors[order][:-1]) & (digests[order][1:] == digests[order][:-1])
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    again = np.zeros(len(order), bool)
    again[order] = (docs[order] != docs[first]) | (places[order] != places[first])
    new = ~again
    columns = [pa.array(x) for x in (anchors[new].view(np.int64), digests[new].view(np.int64), docs[new], places[new], lengths[new].astype(np.int32))]
    yield pa.record_batch(columns + ([] if texts is None else [texts.filter(pa.array(new))]), schema=schema)
    if again.any():
        docs, places, rows, stops = docs[again], places[again], rows[again], places[again] + lengths[again]
        heads = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (places[1:] > stops[:-1])]))
        tails = np.append(heads[1:], len(rows)) - 1
        docs, places, spans = docs[heads], places[heads], stops[tails] - places[heads]
        keys = (docs ^ places) * np.int64(0x5851F42D4C957F2D)
        columns = [pa.array(keys), pa.nulls(len(keys), pa.int64()), pa.array(docs), pa.array(places), pa.array(spans.astype(np.int32))]
        yield pa.record_batch(columns + ([] if texts is None else [pa.nulls(len(keys), pa.binary())]), schema=schema)


def _digests(pieces: Iterator[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, count)


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts of each document."""
    for batch in batches:
        docs, marks = (batch.column(n).to_numpy(zero_copy_only=False) for n in (0, 1))
        parts = []
        for n, text in enumerate(utf8_texts(batch.column(2))):
            for starts, ends, anchors in contexts(text):
                digests = _digests((text[a : b + LENGTH - 1] for a, b in zip(starts.tolist(), ends.tolist())), len(starts))
                parts.append((anchors, digests, np.full(len(starts), n), starts, ends - starts + LENGTH - 1))
        if parts:
            anchors, digests, rows, starts, lengths = map(np.concatenate, zip(*parts))
            yield from _run_rows(anchors, digests, rows, docs[rows], marks[rows] << _START_BITS | starts, lengths)


def _cut_again(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts contexts (``doc``, ``place``, ``text``) into those of anchors of ``width`` bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            docs, places = (batch.column(n).to_numpy(zero_copy_only=False) for n in (0, 1))
            texts = batch.column(2).to_pylist()
            joined, sizes = b"".join(texts), np.array([len(t) for t in texts])
            best, hashes = _anchors(np.frombuffer(joined, np.uint8), width)
            # Only strings within one text count, not those that run into the next.
            counts = sizes - LENGTH + 1
            rows = np.repeat(np.arange(len(texts)), counts)
            starts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.repeat(np.cumsum(sizes) - sizes, counts) + starts
            anchor = best[at]
            heads = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])]))
            lengths = np.append(heads[1:], len(rows)) - heads + LENGTH - 1
            pieces = [joined[a : a + n] for a, n in zip(at[heads].tolist(), lengths.tolist())]
            rows, starts = rows[heads], starts[heads]
            # Contexts of one string each are equal or differ as a whole; their text isn't needed again.
            kept = pa.array(pieces, pa.binary()) if width < LENGTH else pa.nulls(len(pieces), pa.binary())
            yield from _run_rows(hashes[(anchor[heads] & _PLACE_BITS).astype(np.int64)], _digests(iter(pieces), len(pieces)),
                                 rows, docs[rows], places[rows] + starts, lengths, kept)

    return cut


def merge_transforms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all texts, as positions in their concatenation with an end mark
    after each, in the order of their first ``LENGTH`` bytes; and for each the number of
    its interval, equal for suffixes that share those bytes."""
    step = 4
    joined = np.frombuffer(b"".join(t + _END for t in texts), np.uint8)
    size = len(joined)
    # What precedes a suffix: the four bytes before it. The texts are a ring, but no interval passes an end mark.
    ring = np.concatenate([joined[-step:], joined])
    grams = np.zeros(size, np.uint32)
    for n in range(step):
        grams = grams << np.uint32(8) | ring[n : n + size]
    known, symbols = np.unique(grams, return_inverse=True)
    ends = (known.view(np.uint8).reshape(-1, step) == _END[0]).any(axis=1)
    low, high = symbols.astype(np.uint16), (symbols >> 16).astype(np.uint16)
    symbols = symbols.astype(np.int32)
    suffixes, interval = np.arange(size, dtype=np.int32), np.zeros(size, np.int32)
    for _ in range(LENGTH // step):
        order = np.argsort(low[suffixes], kind="stable")
        if len(known) > 1 << 16:
            order = order[np.argsort(high[suffixes[order]], kind="stable")]
        suffixes, interval = suffixes[order], interval[order]
        preceding = symbols[suffixes]
        new = np.ones(size, bool)
        new[1:] = (preceding[1:] != preceding[:-1]) | (interval[1:] != interval[:-1]) | ends[preceding[1:]]
        interval = np.cumsum(new, dtype=np.int32)
        suffixes -= step
        suffixes[suffixes < 0] += size
    return suffixes, interval


def _repeated_in_block(block: pa.Table) -> pa.Table:
    """Spans of strings that occur earlier in the contexts of a block."""
    block = block.sort_by([("doc", "ascending"), ("place", "ascending")])
    texts = block["text"].to_pylist()
    lengths = np.array([len(t) for t in texts])
    suffixes, interval = merge_transforms(texts)
    offsets = np.cumsum(lengths + 1) - lengths - 1
    # Suffixes of an interval in the order of their documents: all but the first are repeats.
    order = np.lexsort((suffixes, interval))
    suffixes, interval = suffixes[order], interval[order]
    repeats = np.sort(suffixes[1:][interval[1:] == interval[:-1]])
    owner = np.searchsorted(offsets, repeats, side="right") - 1
    place = repeats - offsets[owner]
    whole = place <= lengths[owner] - LENGTH
    owner, place = owner[whole], place[whole]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(owner))[: len(heads)] - 1
    rows = owner[heads]
    return pa.table({
        "doc": block["doc"].take(pa.array(rows)), "place": block["place"].to_numpy()[rows] + place[heads],
        "length": (place[tails] - place[heads] + LENGTH).astype(np.int32),
    })


def _judged(runs: DataFrame) -> DataFrame:
    """Contexts that are ``repeated`` as a whole, and those that share an anchor with
    different ones; ``large`` if the different ones of the anchor exceed a block."""
    same_anchor = Window.partitionBy("anchor")
    same_context = Window.partitionBy("anchor", "context").orderBy("doc", "place")
    at = F.struct("doc", "place")
    # Dealt by anchor once, which serves both windows.
    known = runs.repartition("anchor").withColumn("repeated", F.col("context").isNull() | (at != F.first(at).over(same_context)))
    return known.select(
        "*", (F.min("context").over(same_anchor) != F.max("context").over(same_anchor)).alias("mixed"),
        (F.sum(F.when(F.col("repeated"), 0).otherwise(F.col("length"))).over(same_anchor) > BLOCK_BYTES).alias("large"),
    ).where("repeated or mixed")


def _merged(found: DataFrame, total: int) -> DataFrame:
    """Repeated spans in contexts of ``total`` bytes, merged in blocks that keep anchors whole."""
    block = F.pmod(F.xxhash64("anchor"), F.lit(total // BLOCK_BYTES + 1)).alias("block")
    return found.select(block, "doc", "place", "text").groupBy("block").applyInArrow(_repeated_in_block, _SPAN_DDL)


def _taken_apart(found: DataFrame) -> DataFrame:
    """Repeated spans in the contexts of anchors that are too frequent for one block."""
    spans = None
    for width in LONGER_ANCHORS:
        judged = stage(_judged(found.select("doc", "place", "text").mapInArrow(_cut_again(width), f"{_RUN_DDL}, text binary")))
        whole = judged.where("repeated").select("doc", "place", "length")
        spans = whole if spans is None else spans.union(whole)
        if width < LENGTH:
            rest = judged.where("not repeated and not large")
            spans = spans.union(_merged(rest, rest.agg(F.sum("length")).first()[0] or 0))
            found = judged.where("not repeated and large")
    return spans


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (``doc``, ``place``, ``length``) of repeated bytes for rows ``doc``, ``mark``, ``text``."""
    judged = _judged(texts.mapInArrow(_context_rows, _RUN_DDL))
    found = stage(judged.groupBy("doc", mark_of(F.col("place")).alias("mark")).agg(
        F.collect_list(F.when(F.col("repeated"), F.struct("place", "length"))).alias("spans"),
        F.collect_list(F.when(~F.col("repeated"), F.struct("anchor", "place", "length", "large"))).alias("mixed"),
    ))
    mixed = found.where(F.size("mixed") > 0).select("doc", "mark", "mixed")

    def size_of(large: bool) -> Column:
        return F.sum(F.aggregate(F.filter("mixed", lambda m: m["large"] == large), F.lit(0).cast("long"), lambda s, m: s + m["length"]))

    small_bytes, large_bytes = mixed.agg(size_of(False), size_of(True)).first()

    @F.arrow_udf("array<struct<anchor:long,place:long,large:boolean,text:binary>>")
    def cut_out(column: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text, parts in zip(map(zstandard.decompress, column.to_pylist()), wanted.to_pylist()):
            starts = [p["place"] & 2**_START_BITS - 1 for p in parts]
            rows.append([{"anchor": p["anchor"], "place": p["place"], "large": p["large"], "text": text[a : a + p["length"]]} for a, p in zip(starts, parts)])
        return pa.array(rows, pa.list_(pa.struct([("anchor", pa.int64()), ("place", pa.int64()), ("large", pa.bool_()), ("text", pa.binary())])))

    packed = texts.select("doc", "mark", compressed(F.col("text")).alias("packed"))
    gathered = packed.join(mixed, ["doc", "mark"]).dropDuplicates(["doc", "mark"]).select("doc", F.explode(cut_out("packed", "mixed")).alias("c")).select("doc", "c.*")
    whole = found.select("doc", F.explode("spans").alias("s")).select("doc", "s.*")
    if not large_bytes:
        return whole.union(_merged(gathered, small_bytes or 0))
    gathered = stage(gathered)
    return whole.union(_merged(gathered.where("not large"), small_bytes)).union(_taken_apart(gathered.where("large")))


def compressed(text: Column) -> Column:
    """The text's bytes in compressed form, in which whole texts are shuffled."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=1)
        return pa.array([packer.compress(t) for t in utf8_texts(texts)], pa.binary())

    return compress(text)


def mark_of(place: Column) -> Column:
    return F.shiftrightunsigned(place, _START_BITS)


def start_of(place: Column) -> Column:
    return place.bitwiseAND(F.lit(2**_START_BITS - 1)).cast("int")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``removed`` (maximal spans of bytes) and the ``kept`` bytes."""
    text_hash = F.xxhash64(text_col)
    nameless = F.lit(-(2**63)) + F.shiftrightunsigned(text_hash, 2)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), nameless).alias("doc"), mark_of(text_hash).alias("mark"), F.col(text_col).alias("text"))
    found = repeated_spans(texts.where(F.octet_length("text") >= LENGTH).select("doc", "mark", "text"))
    spans = found.groupBy("doc", mark_of(F.col("place")).alias("mark")).agg(F.collect_list(F.struct(start_of(F.col("place")).alias("start"), "length")).alias("spans"))
    kind = pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())])

    @F.arrow_udf("n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, parts in zip(map(zstandard.decompress, column.to_pylist()), found.to_pylist()):
            removed: list[dict] = []
            for start, stop in sorted((p["start"], p["start"] + p["length"]) for p in parts or ()):
                if removed and start <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(removed[-1]["stop"], stop)
                else:
                    removed.append({"start": start, "stop": stop})
            edges = [0, *(e for r in removed for e in (r["start"], r["stop"])), len(text)]
            rows.append({"n_bytes": len(text), "removed": removed, "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
        return pa.array(rows, kind)

    packed = texts.select("id", "doc", "mark", compressed(F.col("text")).alias("packed"))
    return packed.join(spans, ["doc", "mark"], "left").select(F.col("id").alias(id_col), cut("packed", "spans").alias("c")).select(id_col, "c.*")
