"""The audit of filter orders against a run of every order over small made-up tables."""

from __future__ import annotations

import random
import re
from itertools import permutations

from beatgrid.llm import queries
from made_texts import sentence

COLUMNS = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def made_documents() -> list[tuple]:
    rng = random.Random(4)
    texts = [sentence(rng, n) for n in (5, 150, 210, 300, 400)]
    texts += [texts[3], texts[3], "same " * 250, "same " * 250, texts[2].lower(), texts[2].lower() + " #1", "A" * 900, None, "", "", " " * 3]
    rows = [(n, t, ("en", "de", None, "")[n % 4], "x") for n, t in enumerate(texts)]
    return rows + [(None, texts[3], "en", "x"), (40, texts[4] * 30, "fr", "x")]


def failed(rows: list[tuple], row: tuple) -> str:
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = any((r[1] or "") == text and None not in (r[0], row[0]) and r[0] < row[0] for r in rows)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             bool(re.search(r"[#$%&*|]", text)), smaller)
    return "".join(f for f, fails in zip("ABCDE", tests) if fails)


def replayed(rows: list[tuple], labels: dict) -> set[tuple]:
    result = []
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], failed(rows, r)) for r in rows if (r[2] or "") == part]
        steps = []
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                steps.append([part, "".join(order), step, len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == f for d in docs),
                              sum(labels.get(d[0], (0, 0))[0] for d in gone), sum(labels.get(d[0], (0, 0))[1] for d in gone)])
        result += [(*s, sum(o[4] for o in steps if o[1][o[2] - 1] == s[1][s[2] - 1])) for s in steps]
    return set(result)


def test_every_order_is_replayed(spark, tmp_path):
    rows, labels = made_documents(), {n: (n % 2, int(n % 3 == 0)) for n in range(0, 16, 1) if n != 5}
    spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, *v) for n, v in labels.items()] + [(None, 1, 1), (5, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.filter_orders(spark, str(tmp_path)).select(*COLUMNS).collect()
    assert len(found) == 600 * 4
    assert set(map(tuple, found)) == replayed(rows, labels | {5: (0, 1)})


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.filter_orders(spark, str(tmp_path)).count() == 0
