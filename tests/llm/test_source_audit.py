"""The source audit against plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetscope.llm import divergence
from fleetscope.llm.transducer import Transducer

SCHEMA = "text string, lang string, source string, rank int, place string"


def _rows(seed: int = 3) -> list[tuple]:
    """Made up for the test: random terms of two languages, with nulls, copies and texts without terms."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aBcé漢", k=rng.randint(1, 3))) for _ in range(60)]
    rows = []
    for _ in range(300):
        lang, source = rng.choice(["en", "en", "fr", None, ""]), rng.choice(["web", "Web", "wiki", "é", None])
        own = words[:40] if source == "web" else words[20:]
        rows.append((rng.choice([" ", "1", "-\n"]).join(rng.choices(own, k=rng.randint(0, 30))), lang, source))
    rows += [(None, "en", "empty"), ("12 34", "fr", "digits"), ("only few", "xx", "a"), ("only few", "xx", "b"), (None, "yy", None)] + rows[:20]
    return [(*row, 1, "clash") for row in rows]


def _expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in documents[lang].items() if n >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())

        def shares(c: Counter) -> dict[str, int]:
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        p = {source: shares(c) for source, c in groups.items()}
        usual = shares(whole)
        for source in groups:
            pairs = [(sum(differ(p[source][t], p[other][t]) for t in kept), other) for other in groups if other != source]
            terms = [(differ(p[source][t], usual[t]), t) for t in kept if groups[source][t] and p[source][t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_audit_matches_plain_python(spark, monkeypatch, small_parts):
    if small_parts:  # several blocks, parts and stretches of terms for each language
        for name, value in {"BLOCK_TERMS": 7, "PART_BYTES": 200, "COMPARED_CELLS": 30}.items():
            monkeypatch.setattr(divergence, name, value)
    got = divergence.audit_sources(spark.createDataFrame(_rows(), SCHEMA).repartition(5)).collect()
    assert {tuple(row) for row in got} == (want := _expected(_rows(), 10, 10)) and len(got) == len(want)


def test_without_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_are_those_of_the_sorted_list():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 7))).encode() for _ in range(3000)})
    machine = Transducer.of(words[::2])
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    place = machine.places(data, np.append(0, ends[:-1]), ends)
    assert place.tolist() == [k // 2 if k % 2 == 0 else -1 for k in range(len(words))]
    assert len(machine.accepts) < len({w[:k] for w in words[::2] for k in range(len(w) + 1)}) / 2  # endings are shared
