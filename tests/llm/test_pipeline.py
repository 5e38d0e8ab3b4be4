"""The corpus pipeline on a small made-up table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_repeated_rows_stay_once(spark, scratch_dir):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(12)]
    rows = [(k if k else None, t, "en", "web", len(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:6], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    read = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, read, scratch_dir)
    assert sorted(map(tuple, corpus_pipeline.remove_shared_passages(spark, once, scratch_dir).collect()), key=str) == sorted(rows, key=str)
    # The one source may be taken twice at most and 1.5 times on average, so every document is in the mix.
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {r[0] for r in rows}
