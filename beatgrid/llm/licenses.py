"""License scans: phrases, and an exact set-similarity join with license templates.

A text block carries a license if it contains at least a given share of a template's
distinct words. Blocks are the windows of as many words as the template has, across
line breaks, as license notices are usually wrapped; for short statements, whole lines
count as well, so that words may stand between theirs. The join compares few blocks in full: template words are
ordered by how many documents of the corpus hold them, rarest first, and a block
that reaches the threshold must hold one of the template's first words (prefix
filter), have enough words (length filter), and still be able to reach the threshold
behind the first word it shares (positional filter). What is left is verified exactly.

The templates are constants, so they are joined inside each row, by column
expressions alone; only the counts of the template words are shuffled.

Defined cases: a null or empty text has no words, no label and score 0; repeated
documents are judged row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose words stand together, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Words of license statements, and their labels.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under the gnu general public license": "gpl",
    "all rights reserved": "all-rights-reserved",
}
#: Parts of license notices, and their labels. A whole line is too loose for them: it
#: would take the Lesser General Public License for the General one.
NOTICES = {
    "under the terms of the gnu general public license": "gpl",
    "creative commons attribution noncommercial": "cc-by-nc",
}
#: Share of a template's distinct words that a block must contain.
CONTAINMENT = 0.9
#: Lines with more words than this many times the template's are judged by windows only.
LINE_LENGTHS = 3

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_blocks(text: Column) -> Column:
    """The lower-cased words of each line.

    ``lower`` also changes letters outside ASCII. Of those only the Kelvin sign turns
    into an ASCII letter, k, which no phrase or template holds.
    """
    lines = F.split(F.lower(F.coalesce(text, F.lit(""))), "\n")
    return F.transform(lines, lambda line: F.array_remove(F.split(line, _SEPARATORS), ""))


def word_ranks(blocks: DataFrame) -> dict[str, int]:
    """The words of phrases and templates in the order of how many rows of the column
    ``blocks`` hold them, rarest first. One count per word reaches the driver."""
    vocabulary = sorted({w for t in (*PHRASES, *TEMPLATES, *NOTICES) for w in t.split()})
    found = blocks.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), F.flatten("blocks"))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: rank for rank, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def phrase_places(words: Column, phrase: str, ranks: dict[str, int]) -> Column:
    """The positions, from 0, where the words of ``phrase`` stand together. Only rows with its rarest word are searched."""
    parts = phrase.split()
    rarest = min(parts, key=ranks.__getitem__)
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    found = F.filter(starts, lambda at: reduce(Column.__and__, (F.get(words, at + n) == w for n, w in enumerate(parts))))
    return F.when(F.array_contains(words, rarest) & (F.size(words) >= len(parts)), found).otherwise(F.array().cast("array<int>"))


def word_windows(words: Column, template: str) -> Column:
    """The runs of as many words as ``template`` has that start with one of its words. No other run holds more of them."""
    size, own = len(template.split()), F.array(*map(F.lit, sorted(set(template.split()))))
    starts = F.filter(F.sequence(F.lit(1), F.size(words)), lambda at: F.array_contains(own, F.get(words, at - 1)))
    return F.transform(starts, lambda at: F.slice(words, at, size))


def template_containment(blocks: Column, template: str, ranks: dict[str, int], threshold: float = CONTAINMENT) -> Column:
    """The largest share of the template's distinct words in one block, or 0 if no block reaches ``threshold``."""
    ordered = sorted(set(template.split()), key=ranks.__getitem__)
    needed = math.ceil(threshold * len(ordered))
    words, prefix = F.array(*map(F.lit, ordered)), F.array(*map(F.lit, ordered[: len(ordered) - needed + 1]))

    def candidate(block: Column) -> Column:
        return (F.size(block) >= needed) & F.arrays_overlap(block, prefix)

    def reachable(block: Column) -> Column:
        first = F.array_position(words, F.get(F.array_intersect(prefix, block), F.lit(0)))
        return F.least(F.lit(len(ordered)) - first + 1, F.size(block)) >= needed

    kept = F.filter(F.filter(blocks, candidate), reachable)
    shares = F.transform(kept, lambda block: F.size(F.array_intersect(words, block)) / len(ordered))
    return F.coalesce(F.array_max(F.filter(shares, lambda share: share >= needed / len(ordered))), F.lit(0.0))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``places`` (label and position of every
    phrase), ``template_labels`` and ``score``, the best containment (1 for a phrase)."""
    ranks = word_ranks(docs.select(word_blocks(F.col(text_col)).alias("blocks")))
    rows = docs.select(F.col(id_col).alias("id"), word_blocks(F.col(text_col)).alias("blocks"))
    rows = rows.select("id", "blocks", F.flatten("blocks").alias("words"))
    rows = rows.select("*", F.array_intersect(F.array(*map(F.lit, ranks)), "words").alias("known"))

    def labelled(starts: Column, label: str) -> Column:
        return F.transform(starts, lambda at: F.struct(F.lit(label).alias("label"), at.cast("long").alias("at")))

    places = F.flatten(F.array(*(labelled(phrase_places(F.col("words"), phrase, ranks), label) for phrase, label in PHRASES.items())))

    def share(template: str) -> Column:
        """The containment of a template. Only rows that hold enough of its words anywhere are cut into windows."""
        own = set(template.split())
        windows = word_windows(F.col("words"), template)
        lines = F.filter("blocks", lambda line: F.size(line) <= LINE_LENGTHS * len(template.split()))
        blocks = F.concat(lines, windows) if template in TEMPLATES else windows
        enough = F.size(F.array_intersect(F.array(*map(F.lit, sorted(own))), "known")) >= math.ceil(CONTAINMENT * len(own))
        return F.when(enough, template_containment(blocks, template, ranks)).otherwise(0.0)

    shares = F.array(*(F.struct(F.lit(label).alias("label"), share(template).alias("share")) for template, label in (*TEMPLATES.items(), *NOTICES.items())))
    rows = rows.select("id", F.size("words").cast("long").alias("n_words"), places.alias("places"), shares.alias("shares"))
    return rows.select(
        F.col("id").alias(id_col), "n_words", "places",
        F.transform(F.filter("shares", lambda s: s["share"] > 0), lambda s: s["label"]).alias("template_labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.array_max(F.transform("shares", lambda s: s["share"]))).alias("score"),
    )
