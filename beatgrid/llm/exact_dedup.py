"""Exact deduplication with a cuckoo-filter index of text digests.

Texts are equal when they are identical without ASCII white space. Of equal
texts the longest original stays (in code points), then the smallest id.

Each task streams its digests through a ``DigestIndex``: a cuckoo filter says at
once that a digest is new, and a hit is verified against the full digests in the
same bucket. Every task first merges the copies it sees itself, so a group that
holds a third of all rows reaches the shuffle as one row a task; the merged
digests are then partitioned by digest and indexed again.

Defined cases: a null text counts as empty; null ids rank last; of rows that
repeat id and text one stays; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.text import utf8_texts
from beatgrid.session import stage

_SPACES = b"\t\n\x0b\x0c\r "
#: Live digests that one task indexes while it merges its own copies.
LOCAL_DIGESTS = 200_000


class DigestIndex:
    """A cuckoo filter over byte-string keys whose slots also hold the keys.

    A key has two possible buckets of four slots. A slot holds an 8-bit
    fingerprint, which the filter compares first, and the key with its value, which
    confirms a hit. Keys can be removed; when an insertion finds no room, the
    index doubles and is filled again from the stored keys.
    """

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = [b""] * buckets
        self.entries: list[list[tuple[bytes, object]]] = [[] for _ in range(buckets)]
        self.size = 0

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = key[0]
        first = int.from_bytes(key[1:7], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 & self.mask)

    def get(self, key: bytes):
        """The value of ``key``, or None."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            if mark in self.marks[bucket]:
                for known, value in self.entries[bucket]:
                    if known == key:
                        return value
        return None

    def remove(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        for bucket in (first, second):
            for slot, (known, _) in enumerate(self.entries[bucket]):
                if known == key:
                    del self.entries[bucket][slot]
                    self.marks[bucket] = self.marks[bucket][:slot] + self.marks[bucket][slot + 1 :]
                    self.size -= 1
                    return True
        return False

    def insert(self, key: bytes, value) -> None:
        """Adds a key that is not in the index; on overflow the index grows."""
        homeless = self._place(key, value)
        if homeless:
            self._grow([*self.items(), homeless])

    def _grow(self, entries: list[tuple[bytes, object]]) -> None:
        buckets = 2 * (self.mask + 1)
        while True:
            self._clear(buckets)
            if all(self._place(*entry) is None for entry in entries):
                return
            buckets *= 2

    def _place(self, key: bytes, value) -> tuple[bytes, object] | None:
        """Puts a key into one of its buckets, moving others on; returns what found no room."""
        mark, bucket, second = self._places(key)
        if len(self.entries[bucket]) >= self.SLOTS:
            bucket = second
        for move in range(self.MAX_MOVES):
            if len(self.entries[bucket]) < self.SLOTS:
                self.entries[bucket].append((key, value))
                self.marks[bucket] += bytes([mark])
                self.size += 1
                return None
            slot = move % self.SLOTS
            (key, value), self.entries[bucket][slot] = self.entries[bucket][slot], (key, value)
            marks = bytearray(self.marks[bucket])
            mark, marks[slot] = marks[slot], mark
            self.marks[bucket] = bytes(marks)
            bucket = self._other(bucket, mark)
        return key, value

    def items(self) -> Iterator[tuple[bytes, object]]:
        for bucket in self.entries:
            yield from bucket


#: ``repeats`` counts the rows with the id and the very text of the one that stays.
_GROUP_COLUMNS = ("digest", "keep_id", "keep_chars", "keep_row", "keep_hash", "group_size", "repeats")


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text without ASCII white space."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t.translate(None, _SPACES)).digest() for t in utf8_texts(texts)], pa.binary())

    return digest(text)


def _rank(group: list) -> tuple:
    """Orders what may stay: longest text, smallest id (null last), first row."""
    return -group[1], group[0] is None, group[0] if group[0] is not None else 0, group[2]


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges groups with the same digest. At most ``LOCAL_DIGESTS`` are live at
    once: beyond that the oldest half is sent on and deleted from the index."""
    index, schema, order = DigestIndex(), None, []

    def sent(keys: list[bytes]) -> pa.RecordBatch:
        rows = [[key, *index.get(key)] for key in keys]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for key, *new in zip(*(c.to_pylist() for c in batch.columns)):
            group = index.get(key)
            if group is None:
                index.insert(key, new)
                order.append(key)
                continue
            best = min(group, new, key=_rank)
            same = (group[0], group[3]) == (new[0], new[3])
            group[:] = [*best[:4], group[4] + new[4], group[5] + new[5] if same else best[5]]
        if len(order) > LOCAL_DIGESTS:
            old, order = order[: len(order) // 2], order[len(order) // 2 :]
            yield sent(old)
            for key in old:
                index.remove(key)
    if order:
        yield sent(order)


def digest_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One small row per document (id, digest, length, row number, hash), computed once."""
    return stage(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("chars"), F.monotonically_increasing_id().alias("row"),
        F.xxhash64(text_col).alias("hash"),
    ))


def copy_groups(records: DataFrame) -> DataFrame:
    """One row per distinct digest: the row that stays and the number of equal texts."""
    one = F.lit(1).cast("long")
    rows = records.select(*(c.alias(n) for c, n in zip((*map(F.col, ("digest", "id", "chars", "row", "hash")), one, one), _GROUP_COLUMNS)))
    merged = rows.mapInArrow(_merge_groups, rows.schema)
    # Sorted input keeps equal digests together, so none is deleted before its last copy.
    return merged.repartition("digest").sortWithinPartitions("digest").mapInArrow(_merge_groups, rows.schema)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``."""
    records = digest_records(docs, id_col, text_col)
    return records.join(copy_groups(records), "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, with their columns unchanged."""
    groups = stage(copy_groups(digest_records(docs, id_col, text_col)))
    return keep_rows(docs, groups.select(F.col("keep_id").alias("id"), F.col("keep_hash").alias("text_hash"), "repeats"), id_col, text_col)


def keep_rows(docs: DataFrame, keepers: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents named by ``keepers`` (``id``, ``text_hash``, ``repeats``), one row for each.
    Only where rows repeat both id and text is a further step needed to keep one of them."""
    named = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    found = named.join(keepers, (F.col("own_hash") == F.col("text_hash")) & F.col("own_id").eqNullSafe(F.col("id")), "left_semi")
    if not keepers.where("repeats > 1").isEmpty():
        found = found.dropDuplicates(["own_id", "own_hash"])
    return found.select("doc.*")
