"""Small tables made up for the tests: invented words, copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, digest string, size int, text_hash string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "Tu", "é", "7", "ren")) for _ in range(rng.randint(1, 4))) for _ in range(words))


def made_rows(seed: int = 1) -> list[tuple]:
    """Documents with exact copies, copies up to white space, near copies, a shared passage,
    null and empty texts, a null id, a repeated row and an id with two texts."""
    rng = random.Random(seed)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(25)]
    texts += [base, base, base.replace(" ", "  ", 3), base + " more", " ".join(base.split()[:-2]), passage, f"{texts[0]}\n{passage}\n{texts[1]}", f"x {passage} y"]
    texts += [None, "", " \n", "one", "one two", "aaaa " * 300]
    rows = [(n, t) for n, t in enumerate(texts)]
    rows += [rows[3], (None, texts[5]), (None, sentence(rng, 30)), (7, sentence(rng, 40))]
    return [(*r, "clash", 1, "clash") for r in rows]
