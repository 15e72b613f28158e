"""SimHash groups against all pairs of small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from beatgrid.llm import queries, simhash
from made_texts import made_rows, sentence


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values: list[int]) -> list[int]:
    labels = list(range(len(values)))
    for a, x in enumerate(values):
        for b in range(a):
            if (x ^ values[b]).bit_count() <= 2:
                old, new = labels[a], labels[b]
                labels = [new if label == old else label for label in labels]
    return labels


def made_documents() -> list[tuple]:
    """Odd rows, and families of texts that differ in a few of many words."""
    rng = random.Random(8)
    rows = [r[:2] for r in made_rows() if r[0] is not None]
    for family in range(4):
        words = sentence(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "Changed"
            rows.append((100 + len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("shard_nodes", [simhash.SHARD_NODES, 2])
def test_groups_of_similar_fingerprints(spark, tmp_path, monkeypatch, shard_nodes):
    monkeypatch.setattr(simhash, "SHARD_NODES", shard_nodes)
    rows = made_documents()
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.similar_fingerprints(spark, str(tmp_path)).collect()
    values = [fingerprint(t) for _, t in rows]
    labels = components(values)
    names = {label: min(r[0] for r, other in zip(rows, labels) if other == label) for label in labels}
    assert len(set(values)) > len(names) > 20
    expected = sorted((r[0], f"{v:016x}", names[label]) for r, v, label in zip(rows, values, labels))
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_tree_finds_all_within_the_radius():
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, 2**63, dtype=np.uint64) ^ rng.integers(0, 2**12, 1500, dtype=np.uint64))
    found = simhash.HammingTree(values).search(values[:300], 2)
    near = np.nonzero(np.bitwise_count(values[:300, None] ^ values) <= 2)
    assert set(zip(*map(np.ndarray.tolist, found))) == set(zip(*map(np.ndarray.tolist, near)))


def test_no_documents_and_long_texts(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = sentence(random.Random(1), 70_000)
    assert simhash.fingerprint(text.encode()) == fingerprint(text)
