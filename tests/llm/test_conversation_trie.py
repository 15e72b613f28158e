"""The prefix trie against one built turn by turn. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from beatgrid.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, top string"


def made_turns() -> list[tuple]:
    rng, rows = random.Random(6), []
    for conv in (*range(0, 60), 71, 72, 94):
        for turn in range(rng.choice((1, 2, 3, 5, 9, 14))):
            rows.append((conv, turn or None, rng.choice(("user", None)), rng.choice(("Hi", "no", "é", None)), "clash"))
    return rows + [(61, n, "user", f"turn {n % 3}", "clash") for n in range(700)]


def expected(rows: list[tuple], heads: dict) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        turns[conv].append((role or "", text or ""))
    rebuilt = {c: turns.get(base, [])[:h] + turns[c][h:] for c, (base, h) in heads.items()}
    members = defaultdict(list)
    for conv, path in rebuilt.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children or not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    result = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        result.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return result


def test_trie_of_branching_conversations(spark, tmp_path):
    rows = made_turns()
    spark.createDataFrame(rows + [(None, 1, "user", "left out", "")], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/conversations.parquet")
    found = queries.conversation_prefixes(spark, str(tmp_path)).collect()
    heads = {r[0]: (r[0] - r[0] % 5, zlib.crc32(str(r[0]).encode()) % 9) for r in rows}
    nodes = expected(rows, heads)
    assert len(found) == len(nodes) and set(map(tuple, found)) == nodes


def test_conversations_longer_than_a_range(spark):
    rows = [(conv, n, "user", str(n % 7), "") for conv in (3, 8) for n in range(900)] + [(9, 0, "user", "0", "")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = conversation_trie.prefix_trie(turns, F.lit(3).cast("long"), F.when(F.col("conv_id") == 8, 400).otherwise(0)).collect()
    assert set(map(tuple, found)) == expected(rows, {3: (3, 0), 8: (3, 400), 9: (3, 0)})


def test_a_factor_that_makes_products_collide(spark, monkeypatch):
    def number(text: str) -> int:
        return int(hashlib.sha256(f"4:user{text}".encode()).hexdigest()[:30], 16)

    prime = 2**127 - 1
    bad = (number("d") - number("b")) * pow(number("a") - number("c"), -1, prime) % prime
    factors = [2**101 + 7, bad]
    monkeypatch.setattr(conversation_trie.Random, "randrange", lambda *_: factors.pop())
    rows = [(conv, n, "user", text, "") for conv, texts in ((1, "abx"), (2, "cdx"), (3, "abx")) for n, text in enumerate(texts)]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), F.col("conv_id"), F.lit(0)).collect()
    assert set(map(tuple, found)) == expected(rows, {n: (n, 0) for n in (1, 2, 3)}) and not factors


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA), F.col("conv_id"), F.lit(0)).count() == 0
