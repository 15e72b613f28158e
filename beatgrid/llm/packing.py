"""Packing of token sequences by vector bin packing.

Every piece of a document makes three demands on a sequence: tokens, segments and
loss-bearing tokens. For the open sequence the packer takes, out of a bounded pool
of waiting pieces, the one that fits and has the largest dot product of its demands
with the room left. Documents longer than a sequence are cut; where ``cut`` allows
it, the last gap of a sequence is filled with the start of a waiting piece, so
little padding is left. Each task packs its own documents, without any shuffle.

Defined cases: a null or empty text is its end token alone; a special token spelled out
in a text is one id, as the tokenizer file has it; repeated documents are packed row by
row; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.llm.text import utf8_texts

#: Splits a text into the units inside which byte pairs are merged.
_UNITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Limits:
    """Limits of one sequence, and how pieces are chosen."""

    tokens: int = 1024
    #: With fewer segments than tokens, sequences of very short documents hold padding.
    segments: int = 1024
    loss_tokens: int = 1024
    #: Whether whole examples may be cut to fill a gap of at least ``least_cut`` tokens.
    cut: bool = True
    least_cut: int = 16
    #: Pieces that wait in a task to be chosen from.
    pool: int = 512


@cache
def byte_pair_encoder(path: str) -> Callable[[str], list[int]]:
    """The encoder of a byte-level BPE ``tokenizer.json``. It adds no special tokens but knows those in a text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    vocabulary, special = settings["model"]["vocab"], {t["content"]: t["id"] for t in settings["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(moved)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items() if token not in special and all(c in byte_of for c in token)}
    return partial(tiktoken.Encoding("byte_pairs", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens=special).encode, allowed_special="all")


@dataclass
class Piece:
    """A run of tokens of one document. ``end_tokens`` at its end bear no loss."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int
    end_tokens: int = 1

    def demands(self) -> tuple[int, int, int]:
        ends = self.end_tokens if self.start + len(self.ids) == self.doc_tokens else 0
        return len(self.ids), 1, len(self.ids) - ends

    def split(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:length], self.doc_tokens, self.end_tokens),
                Piece(self.doc, self.start + length, self.ids[length:], self.doc_tokens, self.end_tokens))


class SequencePacker:
    """Packs pieces into sequences; yields each sequence as the list of its pieces."""

    def __init__(self, limits: Limits = Limits()):
        self.limits = limits
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Piece] = []
        self.demands = np.empty((0, 3))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        while len(piece.ids) > whole:
            full, piece = piece.split(whole)
            yield [full]
        self._wait(piece)
        if len(self.waiting) >= 2 * self.limits.pool:
            while len(self.waiting) > self.limits.pool:
                yield self._sequence()

    def finish(self) -> Iterator[list[Piece]]:
        while self.waiting:
            yield self._sequence()

    def _wait(self, piece: Piece) -> None:
        if len(self.waiting) == len(self.demands):
            self.demands = np.concatenate([self.demands, np.full((max(64, len(self.demands)), 3), np.inf)])
        self.demands[len(self.waiting)] = np.array(piece.demands()) / self.capacity
        self.waiting.append(piece)

    def _take(self, slot: int) -> Piece:
        """Removes a waiting piece; the last one moves into its slot."""
        piece, last = self.waiting[slot], self.waiting.pop()
        if slot < len(self.waiting):
            self.waiting[slot] = last
        self.demands[slot] = self.demands[len(self.waiting)]
        self.demands[len(self.waiting)] = np.inf
        return piece

    def _sequence(self) -> list[Piece]:
        room, pieces = np.ones(3), []
        while self.waiting:
            demands = self.demands[: len(self.waiting)]
            fits = (demands <= room + 1e-9).all(axis=1)
            if fits.any():
                slot = int(np.argmax(np.where(fits, demands @ room, -1)))
                room = room - demands[slot]
                pieces.append(self._take(slot))
                continue
            left = int(min(round(room[0] * self.limits.tokens), round(room[2] * self.limits.loss_tokens)))
            if self.limits.cut and left >= self.limits.least_cut and round(room[1] * self.limits.segments) >= 1:
                longest = self._take(int(np.argmax(demands[:, 0])))
                head, tail = longest.split(min(left, len(longest.ids) - 1))
                pieces.append(head)
                self._wait(tail)
            break
        return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(), end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece: document, ``start`` and ``length`` in it, its ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``tokenizer`` is a byte-level BPE ``tokenizer.json``, by default
    ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``. Each document
    ends with ``end_id``. Sequence ids are unique, not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        packer, sequence, rows = SequencePacker(limits), TaskContext.get().partitionId() << 33, []

        def collected(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    rows.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1

        def sent() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            kinds = [batch.column(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                ids = np.array([*encode(text.decode("utf-8", "replace")), end_id], "<u4")
                collected(packer.add(Piece(doc, 0, ids, len(ids))))
                if len(rows) >= 4096:
                    yield sent()
        collected(packer.finish())
        if rows:
            yield sent()

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
