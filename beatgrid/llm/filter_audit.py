"""What each document filter removes, for every order in which the filters can be applied.

A document is its mask: which filters it fails. Documents are counted per part and mask,
so the rest works on at most 32 rows a part. In a given order a document goes at the first
filter that it fails. The orders in which a mask goes at one step by one filter share their
first letters, so their ranks (an order's Lehmer code, read as a number, is its rank among
all orders) form an interval. Each mask's count is added where such an interval starts and
taken away where it ends; running sums over the ranks then give the removals of all
orders.

Failure conditions: A, under 200 words; B, fewer than half of the words distinct; C, over
3 % of the characters are A-Z; D, any of ``#$%&*|``; E, the text of a smaller id.

Defined cases: a null text counts as empty and a null part as the empty string; documents
without an id are never copies and make no copies; rows with equal id and text are no copies
of each other; documents without labels count as neither good nor toxic, and those labelled
twice count if any of their labels says so. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from beatgrid.llm.text import utf8_texts
from beatgrid.session import stage

FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that start no character
_SYMBOLS = b"#$%&*|"


def text_mask(text: bytes) -> int:
    """The filters A to D that a text fails, A in the lowest bit."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * characters,
              len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(fails << n for n, fails in enumerate(failed))


@F.arrow_udf(IntegerType())
def _text_masks(texts: pa.Array) -> pa.Array:
    return pa.array([text_mask(t) for t in utf8_texts(texts)], pa.int32())


def failed_filters(docs: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``part`` and ``mask`` of every document, without its text."""
    text = F.coalesce(text_col, F.lit(""))
    rows = stage(docs.select(F.col(id_col).alias("id"), F.coalesce(part, F.lit("")).alias("part"), _text_masks(text).alias("mask"),
                             F.unhex(F.sha2(text, 256)).alias("digest")))
    # Matching on id and digest spreads a text with many copies over all tasks.
    first = rows.where("id is not null").groupBy(F.col("digest").alias("_digest")).agg(F.min("id").alias("_id"))
    found = rows.join(first, (F.col("digest") == F.col("_digest")) & (F.col("id") == F.col("_id")), "left")
    copy = F.col("_id").isNull() & F.col("id").isNotNull()
    return found.select("id", "part", F.col("mask").bitwiseOR(copy.cast("int") * 16).alias("mask"))


def removal_intervals(mask: int, filters: int = len(FILTERS)) -> Iterator[tuple[int, int, int]]:
    """``step``, first rank and rank after the last of the orders in which ``mask`` goes at that step by one filter."""
    failed = [f for f in range(filters) if mask >> f & 1]
    passed = [f for f in range(filters) if not mask >> f & 1]
    for step in range(1, len(passed) + bool(failed) + 1):
        width = factorial(filters - step)
        for before in permutations(passed, step - 1):
            for last in failed:
                letters, left, rank = (*before, last), list(range(filters)), 0
                for place, letter in enumerate(letters):
                    rank += left.index(letter) * factorial(filters - 1 - place)
                    left.remove(letter)
                yield step, rank, rank + width


def audit_orders(masks: DataFrame) -> DataFrame:
    """The effect of every step of every order of the filters, from ``part``, ``mask`` and the
    numbers ``n``, ``good`` and ``toxic`` of documents. One row per part, order and step."""
    spark, size = masks.sparkSession, len(FILTERS)
    orders = list(permutations(range(size)))
    ends = spark.createDataFrame([(m, s, rank, sign) for m in range(2**size) for s, low, high in removal_intervals(m) for rank, sign in ((low, 1), (high, -1))],
                                 "mask int, step int, rank int, sign int")
    steps = spark.createDataFrame([(rank, "".join(FILTERS[f] for f in order), step + 1, 1 << f) for rank, order in enumerate(orders) for step, f in enumerate(order)],
                                  "rank int, filter_order string, step int, bit int")
    counts = ("n", "good", "toxic")
    masks = stage(masks.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in counts)))
    changes = masks.join(F.broadcast(ends), "mask").groupBy("part", "step", "rank").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in counts))

    each = F.explode(F.array(*(F.lit(1 << f) for f in range(size)))).alias("bit")
    fails = F.col("mask").bitwiseAND(F.col("bit")) > 0
    filters = masks.select("*", each).groupBy("part", "bit").agg(
        F.sum("n").alias("total"), F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("unique_fails"))

    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    by_step = Window.partitionBy("part", "rank").orderBy("step")
    table = filters.join(F.broadcast(steps), "bit").join(changes, ["part", "step", "rank"], "left")
    table = table.withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(by_rank) for c in counts})
    return table.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("n").over(by_step)).alias("kept"), F.col("n").alias("removed"),
        (F.col("failing") - F.col("n")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "bit")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``audit_orders`` of the documents, with ``labels`` (id, ``quality``, ``toxic``)."""
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    found = failed_filters(docs, part, id_col, text_col).join(marks, "id", "left")
    return audit_orders(found.groupBy("part", "mask").agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))))
