"""Duplicate finders against brute force over small made-up texts with planted copies."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetscope.llm import embedding_dedup, minhash_dedup
from fleetscope.llm.embedding_dedup import near_duplicate_vectors
from fleetscope.llm.minhash_dedup import near_duplicate_groups, one_of_each_group
from fleetscope.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages
from fleetscope.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, n_removed string"


def _texts() -> list[str | None]:
    """Made up for the test: random words, with shared passages, copies, edits and odd cases."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdéß漢", k=rng.randint(1, 6)))
    words = lambda n: [word() for _ in range(n)]
    passage, base = words(60), words(200)
    out = [" ".join(words(80) + passage + words(30)), "\n".join(words(10) + passage[:40]), "\t" + "  ".join(passage) + " "]
    for k in range(12):
        edited = base.copy()
        for at in rng.sample(range(200), k):
            edited[at] = word()
        out.append(" ".join(edited))
    out += [" ".join(base).upper(), " ".join(base), " ".join(base), "x " * 70, "", None, " \n ", "one", "One", "a b c", "y" * 900, " ".join(words(30_000))]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(_texts())], SCHEMA).repartition(3).cache()


def _covered(items: list, counts: Counter, window: int) -> list[bool]:
    out = [False] * len(items)
    for k in range(len(items) - window + 1):
        if counts[tuple(items[k : k + window])] > 1:
            out[k : k + window] = [True] * window
    return out


def test_every_shift_has_an_anchor():
    for a in range(PERIOD):
        for b in range(PERIOD):
            assert any((a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER for s in range(PERIOD))


def test_repeated_passages_match_brute_force(docs):
    split = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in enumerate(_texts())}
    counts = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs, single_spaced=True).collect()}
    assert len(got) == len(split)
    for k, words in split.items():
        gone = _covered(words, counts, 35)
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(words), sum(gone))
        assert got[k]["text"] == " ".join(w for w, g in zip(words, gone, strict=True) if not g)


def test_what_stays_keeps_its_white_space(docs):
    for row in remove_repeated_passages(docs).where("n_removed = 0").collect():
        assert row["text"] == (_texts()[row["doc_id"]] or "")


@pytest.mark.parametrize("window", [80, 400])
def test_repeated_bytes_match_brute_force(docs, window):
    raw = {k: list((t or "").encode()) for k, t in enumerate(_texts()) if len(t or "") < 9000}
    counts = Counter(tuple(b[k : k + window]) for b in raw.values() for k in range(len(b) - window + 1))
    assert any(n > 1 for n in counts.values())
    for row in remove_repeated_bytes(docs.where("length(text) < 9000 or text is null"), window=window).collect():
        gone = _covered(raw[row["doc_id"]], counts, window)
        assert bytes(row["kept"]) == bytes(b for b, g in zip(raw[row["doc_id"]], gone, strict=True) if not g)
        spans = [m.span() for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        assert [(s["start"], s["end"]) for s in row["removed"]] == spans


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups_match_brute_force(docs, size):
    sets = {}
    for k, text in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicate_groups(docs, words=size).collect()}
    assert got == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


@pytest.fixture(scope="module")
def templated(spark):
    """Made up for the test: 1,500 pages that share half their words, 40 of which have near copies."""
    rng = random.Random(12)
    words = lambda n: [str(rng.random()) for _ in range(n)]
    frame = words(100)
    pages = [words(100) + frame for _ in range(1500)]
    pages += [page[:195] for page in pages[:40]]
    return spark.createDataFrame([(k, " ".join(page)) for k, page in enumerate(pages)], "doc_id long, text string").repartition(4).cache()


def test_pages_of_one_template_do_not_gather(templated, monkeypatch):
    compared = []
    parts = minhash_dedup._parts
    monkeypatch.setattr(minhash_dedup, "_parts", lambda sized: compared.append(sized) or parts(sized))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(templated).collect()}
    assert got == {k: k - 1500 if k >= 1500 else k for k in range(1540)}
    sizes = [df.groupBy("cluster").count().agg({"count": "max"}).first()[0] for df in compared]
    assert sizes[0] > 1000 and sizes[-1] == 2


def test_documents_without_a_key(spark):
    """Near copies are linked whatever other rows of their batch lack a key, and so are rows without one."""
    rng = random.Random(8)
    words = lambda: [str(rng.random()) for _ in range(100)]
    base, other, third = words(), words(), words()
    rows = [(7, " ".join(base)), (None, " ".join(words())), (3, " ".join(base[1:])), (None, " ".join([*base, "end"]))]
    rows += [(None, " ".join(other)), (None, " ".join(other[1:])), (9, " ".join(third)), (9, " ".join(words()))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((tuple(r) for r in near_duplicate_groups(docs).drop("n_shingles").collect()), key=str)
    assert got == sorted([(7, 3, False), (3, 3, True), (None, 3, False), (None, None, True), (None, None, True), (None, None, False), (9, 9, True), (9, 9, True)], key=str)
    kept = {r["text"] for r in one_of_each_group(docs).collect()}
    assert len(kept) == 5 and {rows[k][1] for k in (1, 2, 6, 7)} < kept


def test_near_duplicate_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((30, 24))
    vectors = [list(map(float, centres[k % 30] + random_.standard_normal(24) * 0.2)) for k in range(300)]
    odd = [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    x = np.array([v for v in vectors + odd[:2]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    group = np.arange(len(x))
    for _ in range(20):
        group = np.array([group[linked[k]].min() for k in range(len(x))])
    got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    for k, _ in rows:
        want = (int(linked[k].sum()) - 1, int(group[k]), bool(group[k] == k)) if k < len(x) else (0, k, True)
        assert got[k] == want


def test_crowded_cells_are_compared_in_parts(spark, monkeypatch):
    """A third of the vectors lie close together, many of them right at the threshold."""
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 150)
    random_ = np.random.default_rng(5)
    x = random_.standard_normal((3000, 32))
    x[::3] = x[0] + random_.standard_normal((1000, 32)) * 0.16
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = np.array([r["n_links"] for r in near_duplicate_vectors(rows).orderBy("vec_id").collect()])
    assert linked.sum() > 400_000
    assert (got <= linked.sum(axis=1) - 1).all() and got.sum() >= 0.9999 * (linked.sum() - 3000)


def test_pairs_compared_for_each_vector_hardly_grow():
    def compared(rows: int) -> float:
        tables, lines = embedding_dedup.tables_and_lines(rows, 0.95)
        return tables * rows * embedding_dedup._share_a_piece(2**0.5) ** lines

    assert compared(10**9) < 10 * compared(10**5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
