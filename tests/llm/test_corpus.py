"""Sharding, packing, quality, page texts and the pipeline."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from beatgrid.llm import html_extraction, packing, quality, sharding
from beatgrid.sources.tables import table_path
from made_texts import SCHEMA, made_rows


def test_shards_are_even_and_gapless(spark):
    rows = [(n, "word " * (n % 50), "", 1, "") for n in range(3000)] + [(n, "the same text", "", 1, "") for n in range(3000, 5000)] + made_rows()
    placed = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), sharding.Plan(shards=8)).collect()
    assert len(placed) == len(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(sizes.values()) == sum(len((r[1] or "").encode()) + 16 for r in rows)
    assert len({r.shard for r in placed if r.doc_id is not None and r.doc_id >= 3000}) == 1
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_texts_are_spread_only_where_shards_need_it(spark):
    # Six groups of equal texts that fill most of a shard each, one that fills two shards, and other texts.
    texts = [f"group {n} " * 10 for n in range(6) for _ in range(200)] + ["the largest " * 8] * 540 + [f"own text {n:03d}" * 7 for n in range(370)]
    docs = spark.createDataFrame([(n, t, "", 1, "") for n, t in enumerate(texts)], SCHEMA)
    sizes, shards = Counter(), defaultdict(set)
    for r in sharding.assign_shards(docs, sharding.Plan(shards=8)).collect():
        sizes[r.shard] += r["size"]
        shards[texts[r.doc_id]].add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert [len(shards[f"group {n} " * 10]) for n in range(6)] == [1] * 6


def test_packed_pieces_give_the_documents_back(spark):
    rows = [r for r in made_rows() if r[0] is not None and r[0] not in (3, 7)] + [(900, "long text, " * 3000, "", 1, ""), (901, "one <|endoftext|>  two<|endoftext|>", "", 1, "")]
    limits = packing.Limits(segments=5, loss_tokens=1000)
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), limits=limits).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text, *_ in rows:
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((ids for _, ids, _ in sorted(pieces[doc])), []) == whole and {n for *_, n in pieces[doc]} == {len(whole)}
    for parts in map(sorted, sequences.values()):
        assert len(parts) <= 5 and sum(n for _, n in parts) <= 1024
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]


def test_very_short_documents_fill_sequences(spark):
    docs = spark.createDataFrame([(n, "a" if n % 2 else None, "", 1, "") for n in range(6000)], SCHEMA).coalesce(1)
    lengths = packing.pack_documents(docs).groupBy("sequence_id").agg(F.sum("length")).collect()
    assert sorted(n for _, n in lengths)[1:] == [1024] * (9000 // 1024)


def test_whole_examples_are_never_cut():
    packer = packing.SequencePacker(packing.Limits(tokens=100, segments=3, loss_tokens=60, cut=False))
    examples = [packing.Piece(n, 0, np.zeros(10 + n % 50, int), 10 + n % 50, end_tokens=5) for n in range(200)]
    packed = [s for e in examples for s in packer.add(e)] + list(packer.finish())
    assert sorted(p.doc for s in packed for p in s) == list(range(200))
    assert all((np.sum([p.demands() for p in s], axis=0) <= (100, 3, 60)).all() for s in packed)


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    held_out = quality.is_held_out(F.col("doc_id"))
    model = quality.fit(docs, labels.where(~held_out))
    scored = docs.join(labels, "doc_id").where(held_out & F.col("quality").isNotNull()).select("quality", quality.quality_score(model, F.col("text")).alias("score")).toPandas()
    good = scored.score >= quality.GOOD
    assert good[scored.quality == 1].mean() > 0.97 and good[scored.quality == 0].mean() < 0.1


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame(made_rows(), SCHEMA)
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert {r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()} == {0.5}


# These pages are made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><script>var t="</p>";</script></head><body><header>Site</header><nav><ul><li>Home<li>About</ul></nav>
<div class="{box}"><h1>Title&nbsp;{n}</h1><p>First <b>bold</b>word
of {n} &lt;x&gt;<p>Second {words}<br></p></div><aside>More</aside><div class="comments"><p>I disagree</p></div><!-- <p>no</p> --><form><p>Name</p></form><footer>&copy; {n}</footer>"""


def test_main_text_of_pages(spark):
    pages = [(n, f"https://a.example/{n}", PAGE.format(n=n, box="content", words="word " * n)) for n in range(12)]
    pages += [(20, "http://b.example/", PAGE.format(n=20, box="post", words="")), (21, None, None), (22, "odd", ""), pages[3]]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title 2\nFirst boldword of 2 <x>\nSecond word word"
    assert found[20] == "Title 20\nFirst boldword of 20 <x>\nSecond"
    assert found[21] == found[22] == ""
    assert html_extraction.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def extracted(spark, pages: list[str], host: str = "a") -> list[str]:
    rows = spark.createDataFrame([(n, f"https://{host}.example/{n}", html) for n, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_extraction.extract_text(rows).orderBy("page_id").collect()]


def test_containers_named_like_asides_keep_their_text(spark):
    for box in ("content has-sidebar", "elementor-widget-container", "post comments-open"):
        pages = [f'<body><div class="{box}"><h1>Title {n}</h1><p>Text of page {n}</p><div class="ad">Buy {n}</div></div></body>' for n in range(6)]
        for some in (pages, pages[:1]):
            assert extracted(spark, some) == [f"Title {n}\nText of page {n}" for n in range(len(some))]
    notice = '<article><h1>News</h1><p class="notice">The bridge is closed</p></article><div class="comments">A comment that is longer than the article itself</div>'
    assert extracted(spark, [notice]) == ["News\nThe bridge is closed"]


def test_headings_and_leads_outside_the_body_element(spark):
    page = "<body><div class=page><header><h1>Title {n}</h1></header><p>Lead {n}</p><div class=text><p>{words}</p></div></div></body>"
    pages = [page.format(n=n, words=f"word{n} " * 100) for n in range(6)]
    assert extracted(spark, pages) == [f"Title {n}\nLead {n}\n" + " ".join([f"word{n}"] * 100) for n in range(6)]
    assert extracted(spark, ["<body><h1>Title</h1><article><p>Text</p></article></body>"]) == ["Title\nText"]


def test_text_of_the_template_is_left_out(spark):
    page = "<body><div class=top>Our town</div><div class=text><p>Text {n}</p></div><div class=legal>Printed in {year}</div></body>"
    pages = [page.format(n=n, year=2020 + n % 2) for n in range(8)]
    assert extracted(spark, pages) == [f"Text {n}" for n in range(8)]
    assert extracted(spark, pages[:1] * 8) == ["Our town\nText 0\nPrinted in 2020"] * 8


def test_pipeline_drops_copies_with_scattered_changes(spark):
    words = [f"word{n}" for n in range(500)]
    changed = [f"other{n}" if n % 50 == 25 else word for n, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words), "", 1, ""), (2, " ".join(changed), "", 1, "")], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(table_path(folder, "documents")).count()


def test_articles_keep_what_they_share(spark):
    page = "<body><div class=top>Our town</div><article><h1>Title {n}</h1><p>{text}</p></article></body>"
    texts = ["Shared", "Shared", "Own 2", "Own 3"]
    assert extracted(spark, [page.format(n=n, text=t) for n, t in enumerate(texts)]) == [f"Title {n}\n{t}" for n, t in enumerate(texts)]
