"""Quality classifier by compression.

Two zstandard dictionaries are built from labelled texts, one from good and one
from bad ones. A text that resembles good texts compresses better with the first.
Each text is compressed in pieces with both; the difference of the compressed sizes
per byte, beside the compressed size itself, goes through a logistic curve that is
calibrated on further labelled texts, and gives the chance that the text is good.

The fit uses a bounded sample of labelled rows (``FitSample``); every text is scored
as a whole.

Defined cases: a null or empty text is scored like any other, as zero bytes;
without labelled texts of both classes every score is the share of good labels
(one half without any); labels without a document or a value are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.text import utf8_texts

#: Bytes of a text that are compressed together, so that the dictionary counts in long texts too.
PIECE = 2048
DICTIONARY_BYTES = 112_640
#: A score from here on is a good text.
GOOD = 0.7


@dataclass(frozen=True)
class FitSample:
    """Bounds of the labelled sample, and the label that marks a good text."""

    rows_per_class: int = 4000
    #: Longer texts are left out of the fit.
    most_bytes: int = 65_536
    good_label: int = 1


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.good), _compressor(self.bad)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms(measures, self.centre, self.scale) @ np.array(self.weights), -40, 40)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=False)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def measure(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Difference of the compressed sizes (bad less good) and their sum, per byte."""
    with_good = with_bad = 0
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE]
        with_good += len(good.compress(piece))
        with_bad += len(bad.compress(piece))
    return (with_bad - with_good) / (len(text) + 20), (with_bad + with_good) / (len(text) + 20)


def _terms(measures: np.ndarray, centre, scale) -> np.ndarray:
    x = (measures - np.array(centre)) / np.array(scale)
    return np.column_stack([np.ones(len(x)), x, np.clip(x, -5, 5) ** 2])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weighted logistic regression by damped Newton steps."""
    def loss(b):
        z = np.clip(x @ b, -40, 40)
        return (weight * (np.log1p(np.exp(z)) - y * z)).sum() + ridge * (b @ b) / 2

    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -40, 40)))
        slope = x.T @ (weight * (p - y)) + ridge * b
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b)), slope)
        while loss(b - step) > loss(b) and np.abs(step).max() > 1e-9:
            step = step / 2
        b = b - step
        if np.abs(step).max() < 1e-7:
            break
    return b


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: FitSample, id_col: str, text_col: str, label_col: str) -> tuple[list[bytes], list[bytes], float]:
    """Good texts, bad texts and the share of good labels."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("labelled_id"), (F.col(label_col) == sample.good_label).alias("is_good"))
    counts = {r[0]: r[1] for r in known.groupBy("is_good").count().collect()}
    share = counts.get(True, 0) / sum(counts.values()) if counts else 0.5
    order = F.xxhash64("labelled_id")
    chosen = known.where("is_good").orderBy(order).limit(sample.rows_per_class).union(
        known.where("not is_good").orderBy(order).limit(sample.rows_per_class))
    texts = docs.select(id_col, text_col).where(F.octet_length(text_col) <= sample.most_bytes).join(
        F.broadcast(chosen), F.col(id_col) == F.col("labelled_id"),  # at most two times rows_per_class
    ).select(F.col(text_col).alias("text"), "is_good", F.xxhash64("labelled_id", text_col).alias("order"))
    rows = sorted(texts.toLocalIterator(), key=lambda r: r["order"])
    return [r["text"].encode() for r in rows if r["is_good"]], [r["text"].encode() for r in rows if not r["is_good"]], share


def fit(docs: DataFrame, labels: DataFrame, sample: FitSample = FitSample(), id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> CompressionModel:
    """Builds the dictionaries from one half of the sample and calibrates on the other."""
    good, bad, share = labelled_sample(docs, labels, sample, id_col, text_col, label_col)
    if len(good) < 2 or len(bad) < 2:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return CompressionModel(b"", b"", (0.0, 0.0), (1.0, 1.0), (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0))
    model = CompressionModel(_dictionary(good[::2]), _dictionary(bad[::2]), (), (), ())
    compressors = model.compressors()
    x = np.array([measure(t, *compressors) for t in good[1::2] + bad[1::2]])
    n_good, n_bad = len(good[1::2]), len(bad[1::2])
    y = np.repeat([1.0, 0.0], [n_good, n_bad])
    weight = np.repeat([share / n_good, (1 - share) / n_bad], [n_good, n_bad]) * len(x)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = _logistic(_terms(x, centre, scale), y, weight)
    return CompressionModel(model.good, model.bad, tuple(centre), tuple(scale), tuple(weights))


def quality_score(model: CompressionModel, text: Column) -> Column:
    """The chance, from 0 to 1, that ``text`` is a good one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in batches:
            measures = np.array([measure(t, *compressors) for t in utf8_texts(texts)]).reshape(-1, 2)
            yield pa.array(model.scores(measures), pa.float64())

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2
