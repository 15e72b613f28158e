"""Benchmark decontamination by Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern as a whole. A document word inside any
occurrence of a pattern is a hit. The search moves a window over the words of a
document: the last two words of the window index a shift table, which says how
far no pattern can end; where the shift is zero, the same two words select a
bucket of patterns, and direct comparison confirms an occurrence.

The benchmark is the query set. It is read in blocks of bounded size; each block
is broadcast and searched for in all documents, so its size has no upper limit.

Defined cases: a null or empty text has no words and is clean; a null item id
counts as the empty string; items without words match nothing; repeated items
count once; an empty benchmark leaves every document clean; repeated documents
are judged row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.text import utf8_texts, words_of

#: Words of a benchmark item that must stand together in a document.
WINDOW = 13
#: UTF-8 bytes of benchmark text that are searched for, and broadcast, at once.
BLOCK_BYTES = 1 << 20
#: A document is contaminated if at least one in this many of its words is a hit.
MIN_HIT_SHARE = 20

_STATE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("mask", pa.binary())])
_STATE_DDL = "struct<n_words:long,n_hit:long,items:array<string>,mask:binary>"


class PatternTables:
    """Shift table and buckets for word patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shifts[block] = min(self.shifts.get(block, self.length), self.length - end)
        self.buckets.setdefault(pattern[-self.block :], {}).setdefault(pattern, set()).add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The end of each occurrence in ``words`` and the items it belongs to."""
        length, size = self.length, self.block
        shifts, furthest, end, total = self.shifts, length - size + 1, length, len(words)
        while end <= total:
            block = tuple(words[end - size : end])
            shift = shifts.get(block, furthest)
            if shift:
                end += shift
                continue
            items = self.buckets[block].get(tuple(words[end - length : end]))
            if items:
                yield end, items
            end += 1


def pattern_tables(items: list[tuple[str, bytes]], window: int = WINDOW) -> list[PatternTables]:
    tables: dict[int, PatternTables] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, PatternTables(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start : start + length]), item)
    return list(tables.values())


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of at most ``block_bytes`` of text, or of one item."""
    block: list[tuple[str, bytes]] = []
    size = 0
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit("")))
    for item, text in rows.toLocalIterator():
        data = text.encode()
        if block and size + len(data) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, data))
        size += len(data)
    yield block


def _search(tables: list[PatternTables], text: bytes, before: dict | None) -> dict:
    words = words_of(text)
    items = set(before["items"]) if before else set()
    mask = bytearray(before["mask"]) if before and before["mask"] else None
    for table in tables:
        for end, found in table.occurrences(words):
            mask = mask or bytearray(len(words))
            mask[end - table.length : end] = b"\x01" * table.length
            items |= found
    return {"n_words": len(words), "n_hit": mask.count(1) if mask else 0, "items": sorted(items), "mask": bytes(mask) if mask else None}


def _search_for(block: Broadcast, window: int) -> Callable[[Column, Column], Column]:
    """Adds what a block of the benchmark finds in a text to what earlier blocks found."""

    @F.arrow_udf(_STATE_DDL)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = pattern_tables(block.value, window)
        for texts, states in batches:
            yield pa.array([_search(tables, t, s) for t, s in zip(utf8_texts(texts), states.to_pylist())], _STATE)

    return search


def benchmark_hits(
    benchmark: DataFrame, text: Column, item_col: str = "item_id", benchmark_text_col: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A struct column for the document text ``text``: ``n_words``, ``n_hit``
    (words inside an occurrence), ``items`` (sorted ids of the items that
    occur) and ``mask`` (one byte a word, 1 for a hit; null without hits)."""
    context = benchmark.sparkSession.sparkContext
    state = F.lit(None).cast(_STATE_DDL)
    for block in benchmark_blocks(benchmark, item_col, benchmark_text_col, block_bytes):
        state = _search_for(context.broadcast(block), window)(text, state)
    return state


def is_contaminated(hits: Column, min_share: int = MIN_HIT_SHARE) -> Column:
    """Whether benchmark passages make up at least one ``min_share``-th of a document's words."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * min_share >= hits["n_words"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, word count, hit words, the items found and the verdict."""
    return (
        docs.select(F.col(id_col), benchmark_hits(benchmark, F.col(text_col)).alias("hits"))
        .select(
            id_col, "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
            F.col("hits.items").alias("items"), is_contaminated(F.col("hits")).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    return docs.where(~is_contaminated(benchmark_hits(benchmark, F.col(text_col))))
