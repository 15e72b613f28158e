"""Exact, near and partial duplicates against brute force over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from beatgrid.llm import exact_dedup, near_dedup, repeated_text
from made_texts import SCHEMA, made_rows, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3)


def bare(text: str | None) -> str:
    return re.sub("[\x20\x09-\x0D]", "", text or "")


def test_digest_index_inserts_deletes_and_grows():
    index, keys = exact_dedup.DigestIndex(buckets=4), [hashlib.sha256(str(n).encode()).digest() for n in range(3000)]
    for n, key in enumerate(keys):
        assert index.get(key) is None
        index.insert(key, n)
    assert [index.get(k) for k in keys] == list(range(3000)) and index.size == 3000
    assert all(index.remove(k) for k in keys[::2]) and not index.remove(keys[0])
    assert [index.get(k) for k in keys] == [None if n % 2 == 0 else n for n in range(3000)]


def test_exact_copies(docs):
    rows, found = made_rows(), exact_dedup.find_copies(docs).collect()
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[bare(text)].append((-len(text or ""), doc is None, doc or 0, doc))
    expected = Counter((doc, min(groups[bare(t)])[3], len(groups[bare(t)])) for doc, t, *_ in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_one_of_each_copy_stays_with_its_columns(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(bare(r.text) for r in kept.collect()) == Counter({bare(t) for _, t, *_ in made_rows()})


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1))))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies(spark, percent):
    rows = [r for r in made_rows() if r[0] is not None]
    sets = {n: shingles(r[1]) for n, r in enumerate(rows)}
    component = {n: n for n in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = component[a], component[b]
                component = {n: new if c == old else c for n, c in component.items()}
    names = defaultdict(lambda: 10**9)
    for n, c in component.items():
        names[c] = min(names[c], rows[n][0])
    expected = Counter((rows[n][0], len(sets[n]), names[component[n]]) for n in sets)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), near_dedup.Similarity(percent))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), near_dedup.Similarity(percent))
    filled = {component[n] for n in sets if sets[n]}
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert sum(bool(shingles(r.text)) for r in kept.collect()) == len(filled)


def test_sketches_estimate_the_similarity():
    rng = np.random.default_rng(3)
    shared, own = (np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (4000, 2000))
    a, b = np.sort(np.concatenate([shared, own[:1000]])), np.sort(np.concatenate([shared, own[1000:]]))
    estimate = near_dedup.estimated_jaccard(near_dedup.registers(a), near_dedup.registers(b)[None])[0]
    assert abs(estimate - 4000 / 6000) < 0.12


def without_repeats(rows: list[tuple]) -> dict:
    seen, expected = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = True
            seen.add(data[start : start + 100])
        expected[doc] = (len(data), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return expected


def test_repeated_text(spark):
    rows = sorted({r for r in made_rows() if r[0] is not None and r[0] != 7}, key=lambda r: r[0])
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == without_repeats(rows)
    assert any(r.removed for r in found)


def test_lines_too_frequent_for_one_block(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 3000)
    rng = random.Random(5)
    lines = [sentence(rng, n) for n in (4, 9, 14, 40)]
    edges = [sentence(rng, 3) for _ in range(6)]
    rows = [(n, " ".join([sentence(rng, rng.randint(1, 20)), rng.choice(edges), rng.choice(lines), rng.choice(edges), sentence(rng, 20)]), "", 1, "")
            for n in range(300)]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == without_repeats(rows)


def test_odd_rows_and_empty_tables(spark, docs):
    assert repeated_text.remove_repeats(docs).count() == len(made_rows())
    empty = docs.limit(0)
    for result in (exact_dedup.find_copies(empty), exact_dedup.drop_copies(empty), near_dedup.near_duplicates(empty),
                   near_dedup.drop_near_duplicates(empty), repeated_text.remove_repeats(empty)):
        assert result.count() == 0
