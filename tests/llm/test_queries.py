"""What the whole-table jobs promise about folds, thresholds, checksums and exact columns."""

from __future__ import annotations

import hashlib
import math
import zlib

import pyarrow.parquet as pq
import pytest

from fleetscope.llm import queries


def _fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_held_out_folds_and_threshold(spark, small_dir):
    for row in queries.document_languages(spark, small_dir).collect():
        assert row["held_out"] == (_fold(row["doc_id"], 4) == 2) and 0 <= row["score"] <= 1
    for row in queries.quality_scores(spark, small_dir).collect():
        assert row["held_out"] == (_fold(row["doc_id"], 5) == 0) and row["predicted"] == (row["score"] >= 0.3)


def test_checksums_of_what_stays(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    whole = [r for r in queries.byte_strings_removed(spark, small_dir).collect() if not r["n_removed"]]
    assert whole and all(r["kept_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in whole)


def test_distances_from_the_mean_are_exact(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    steps = {r["vec_id"]: [math.floor(64 * c) + 1_000_000 for c in r["embedding"]] for r in rows}
    totals = [sum(column) for column in zip(*steps.values(), strict=True)]
    got = queries.whitened_embeddings(spark, small_dir).collect()
    assert {r["n"] for r in got} == {len(steps)} and max(r["component"] for r in got) == 32
    assert all(r["deviation"] == sum((len(steps) * x - s) ** 2 for x, s in zip(steps[r["vec_id"]], totals, strict=True)) for r in got if r["component"] == 1)
    assert got[0]["identity_error"] == pytest.approx(0, abs=1e-9)
