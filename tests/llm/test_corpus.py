"""Extraction, languages, quality, fingerprints, mixing and packing on small made-up rows."""

from __future__ import annotations

import random
import time
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import quality
from fleetscope.llm.fingerprints import as_string, compare_with_edits, likeness, merged, sketch
from fleetscope.llm.html_text import extract_main_text, main_text
from fleetscope.llm.language import fit, identify_languages
from fleetscope.llm.mixing import mix, plan_mixture
from fleetscope.llm.packing import best_fit, pack, token_pieces
from fleetscope.llm.tokens import tokenizer_path

PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><div class="site-header"><h1>Site</h1></div>
<nav><a href=/>Home</a></nav><div id="cookie-notice"><p>We use cookies, many cookies. Accept them, please.</p></div>
<div id="content"><h2>The &amp; title</h2><p>First   paragraph,\n with <b>bold</b> text, and more. It is long enough.<p>Second&nbsp;one.
<ul><li>item</ul></div><div class="sidebar">About</div><div class="comments"><p>Nice post, thanks, really.</p></div><footer>Foot</footer>"""


def test_main_text():
    assert main_text(PAGE) == "The & title\nFirst paragraph, with bold text, and more. It is long enough.\nSecond one.\nitem"
    assert main_text("<article><p>Short.</article><p>Other text, much longer, with commas.</p>") == "Short."


PROSE = "<p>A long paragraph, with several commas, that goes on for a while, and then ends. Another sentence follows, as prose does.</p>" * 3


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar">About us.</div></div>',
        '<div class="content has-sidebar"><article>{}</article></div><div id="comments"><article class="comment">Nice.</article></div>',
        '<form id="aspnetForm"><div>{}</div><div class="login">Name</div></form>',
        '<div class="has-sidebar">{}</div><nav>Home</nav>',
    ],
)
def test_names_around_the_text_do_not_remove_it(page):
    assert main_text(f"<body>{page.format(PROSE)}") == main_text(PROSE) != ""


def test_every_path_is_scored():
    cards = "<section><article><h3>Card</h3></article><article><h3>Other card</h3></article></section>"
    assert main_text(PROSE) in main_text(f"{cards}<div>{PROSE}</div>")
    promotion = '<div><div><a href="/more">More</a></div><div><span>Buy now</span></div></div>'
    page = f'<main><div>{PROSE * 3}</div><ul><li><a href="/x">x</a></ul>{promotion}</main>'
    assert main_text(page) == main_text(PROSE * 3)


@pytest.mark.parametrize("part", ["<a ", "<!", "<a \">\" ", "<div>", "<div>x", "<b><p>x</p>", "<form class='ad'>x", "<", "<script>", "<p title='", "</div>"])
def test_time_grows_with_the_page(part):
    page = f"<main>{PROSE}</main>"
    begin = time.process_time()
    assert main_text(page + part * (1_000_000 // len(part))).startswith(main_text(PROSE))
    assert time.process_time() - begin < 40


def test_pages_keep_their_columns(spark):
    rows = [(1, None, "x"), (None, "", "x"), (3, "<p>a", "x"), (3, "<p>a", "x"), (4, "<" * 5000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(extract_main_text(pages).collect(), key=str)[:2] == [(1, ""), (3, "a")]
    assert extract_main_text(pages.limit(0)).count() == 0


GREEK, LATIN, MIXED = "καλημέρα κόσμε και γεια σου ", "good morning world and hello to you ", "bonjour le monde et salut à tous mes amis "


def test_languages_of_mixed_text(spark):
    model = fit(spark.createDataFrame([(GREEK * 9, "el"), (LATIN * 9, "en"), (MIXED * 9, "fr"), (None, "en"), ("x", None)], "text string, lang string"))
    texts = [LATIN * 3 + MIXED * 2, GREEK, None, "123", "", LATIN]
    got = identify_languages(spark.createDataFrame(list(enumerate(texts)), "score long, text string"), model).orderBy("text").collect()
    by_text = {r["text"]: r for r in got}
    assert [by_text[t]["lang_pred"] for t in texts] == ["en", "el", "und", "und", "und", "en"]
    spans = [(s["lang"], texts[0][s["start"] : s["end"]]) for s in by_text[texts[0]]["spans"]]
    assert spans == [("en", (LATIN * 3).strip()), ("fr", (MIXED * 2).strip())]


def test_languages_without_training_rows(spark):
    none = spark.createDataFrame([], "text string, lang string")
    row = identify_languages(spark.createDataFrame([("abc",)], "text string"), fit(none)).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)


def test_languages_are_fitted_on_a_share_of_the_texts(spark):
    rows = [(f"{LATIN} {k}", "en") for k in range(2000)] + [(GREEK, "el")] * 2000
    docs = spark.createDataFrame(rows, "text string, lang string")
    once = fit(docs.distinct(), texts=5000)
    assert (fit(docs, texts=5000).weights == once.weights).all()
    some = [fit(docs.repartition(n), texts=400) for n in (1, 7)]
    assert "en" in some[0].languages and (some[0].weights == some[1].weights).all()


def test_rare_languages_are_found(spark):
    """Two languages in the same script, one of which has 3 of 6,003 different texts, each in five rows."""
    rng = random.Random(7)
    draw = lambda words, n: " ".join(rng.choices(words.split(), k=n))
    rows = [(f"{draw(LATIN, 60)} {k}", "en") for k in range(6000)] + [(draw(MIXED, 60), "fr") for _ in range(3)] * 5
    model = fit(spark.createDataFrame(rows, "text string, lang string"), texts=300)
    texts = [draw(MIXED, 30), draw(LATIN, 30)]
    got = identify_languages(spark.createDataFrame(list(enumerate(texts)), "k long, text string"), model).orderBy("k").collect()
    assert [r["lang_pred"] for r in got] == ["fr", "en"]


def test_quality_is_learned(spark):
    rng = random.Random(1)
    words = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(20, 60)))
    rows = [(k, words() + "." if k % 2 else words().replace(" ", "### "), k % 2) for k in range(400)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k < 300] + [(900, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((got[k] > 0.5) == bool(q) for k, _, q in rows[300:])
    assert got[900] == got[901]
    assert 0 < quality.score_quality(docs, quality.fit(docs, labels.limit(0))).first()["score"] < 1


def test_fingerprints(spark):
    rng = random.Random(2)
    long = " ".join(str(rng.random()) for _ in range(4000))
    docs = spark.createDataFrame([(1, long), (2, long), (3, long[:20000]), (4, None), (5, "a b"), (6, "  ")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in compare_with_edits(docs).withColumn("fp", as_string(F.col("own"))).collect()}
    assert got[1]["fp"] == got[2]["fp"] != got[3]["fp"]
    assert got[4]["own"] == got[6]["own"] == [] and len(got[5]["own"]) == 1
    assert got[2]["edited"] == long[: len(long) - len(long) // 2] + long[: len(long) // 2]
    assert got[1]["edited"] == long[: len(long) - len(long) // 2] + "  "
    sketches = docs.select("doc_id", sketch(F.col("text")).alias("s"))
    pair = sketches.where("doc_id = 1").crossJoin(sketches.where("doc_id = 3").select(F.col("s").alias("t")))
    assert pair.select(likeness(F.col("s"), F.col("t"))).first()[0] > 0.98
    assert sketches.where("doc_id in (1, 3)").agg(merged(F.col("s"))).first()[0] == sorted({*got[1]["own"], *got[3]["own"]})
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_likeness_of_short_texts(spark):
    """Made-up texts of 12 words that stand in a long one, or don't, against their true containment."""
    rng = random.Random(3)
    words = [str(rng.random()) for _ in range(6000)]
    inside = [" ".join(words[k : k + 12]) for k in range(0, 2400, 12)]
    outside = [" ".join(str(rng.random()) for _ in range(12)) for _ in range(200)]
    rows = spark.createDataFrame([(" ".join(words), t, t in inside) for t in inside + outside], "long string, short string, inside boolean")
    got = rows.select("inside", likeness(sketch(F.col("long")), sketch(F.col("short"))).alias("likeness")).collect()
    assert all(r["likeness"] >= 0.5 if r["inside"] else r["likeness"] <= 0.5 for r in got)
    assert sum(r["likeness"] == r["inside"] for r in got) > 200
    half = [(a, " ".join([*a.split()[:6], *b.split()[:6]])) for a, b in zip(inside, outside, strict=True)]
    shared = spark.createDataFrame(half, "a string, b string").select(likeness(sketch(F.col("a")), sketch(F.col("b")))).distinct().collect()
    assert [tuple(r) for r in shared] == [(2 / 8,)]


def test_kept_hashes_are_the_low_ones(spark):
    rng = random.Random(4)
    texts = [" ".join(str(rng.random()) for _ in range(n)) for n in (3, 30, 600)]
    shingles = [(k, *(t.split()[i : i + 5])) for k, t in enumerate(texts) if k for i in range(len(t.split()) - 4)]
    hashes = spark.createDataFrame(shingles, "k int, a string, b string, c string, d string, e string").select("k", F.xxhash64("a", "b", "c", "d", "e").alias("h")).collect()
    for k, text in enumerate(texts[1:], 1):
        own = sorted(r["h"] for r in hashes if r["k"] == k)
        low = [h for h in own if h < 2**61 - 2**63]
        assert spark.range(1).select(sketch(F.lit(text))).first()[0] == (low if len(low) >= 16 else own[:16])


def test_mixture_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "b", "b", "b", None]), "w " * rng.randint(0, 50)) for k in range(3000)] + [(5000, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = plan_mixture(docs).cache()
    by = {r["source"]: r for r in plan.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
    total = sum(r["size"] for r in by.values())
    assert sum(r["target"] for r in by.values()) == pytest.approx(1.5 * total)
    for row in by.values():
        assert row["target"] <= 2 * row["size"] and abs(row["taken"] - row["target"]) <= 51
    assert by["a"]["target"] == 2 * by["a"]["size"]
    assert plan.agg(F.max("copies")).first()[0] <= 2
    assert sorted(plan.collect(), key=str) == sorted(plan_mixture(docs.repartition(5)).collect(), key=str)
    assert mix(docs).count() == plan.agg(F.sum("copies")).first()[0]
    assert mix(docs.limit(0)).count() == 0


def test_packed_documents_are_whole(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefgh,'é1", k=5)) for _ in range(rng.choice([1, 5, 40, 900]))) for _ in range(60)] + [None, "", texts_end := "Don't <|endoftext|> x"]
    docs = spark.createDataFrame([*enumerate(texts), (62, texts_end)], "doc_id long, text string")
    rows = pack(token_pieces(docs, tokenizer_path(), capacity=512), capacity=512).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    for k, text in enumerate(texts[:62]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (a, len(part := ids[a : a + 512]), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))) for a in range(0, len(ids), 512)
        ]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) / 512 * 1.05 + 1
    assert pack(token_pieces(docs.limit(0), tokenizer_path())).count() == 0


def test_best_fit_places_everything_once():
    counts = {700: 3, 512: 5, 300: 11, 40: 200, 1: 90}
    places = best_fit(counts, 1000)
    used = {}
    for length, a, b, first, offset in places:
        for k in range(b - a):
            used.setdefault(first + k, []).append((offset, length))
    for spans in used.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1000
    assert sum(b - a for _, a, b, *_ in places) == sum(counts.values())


def test_many_languages(spark):
    """150 made-up languages, each with letters of its own order."""
    rng = random.Random(11)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(12)] for _ in range(150)]
    rows = [(" ".join(rng.choices(own, k=60)), f"l{k:03}") for k, own in enumerate(words) for _ in range(3)]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(f"l{k:03}", " ".join(rng.choices(own, k=30))) for k, own in enumerate(words)], "lang string, text string")
    assert identify_languages(texts, model).where("lang_pred = lang").count() == 150
