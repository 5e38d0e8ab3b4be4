"""The corpus operators applied to whole tables of a data folder, in digest form.

Each job takes (spark, data_dir) and returns one row per document, page or vector (or
per packed piece) with identifiers, counts and checksums instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import quality
from fleetscope.llm.divergence import audit_sources
from fleetscope.llm.embedding_dedup import near_duplicate_vectors
from fleetscope.llm.fingerprints import as_string, compare_with_edits, likeness
from fleetscope.llm.html_text import extract_main_text
from fleetscope.llm.language import fit, identify_languages
from fleetscope.llm.minhash_dedup import near_duplicate_groups
from fleetscope.llm.mixing import plan_mixture
from fleetscope.llm.packing import pack, token_pieces
from fleetscope.llm.substring_dedup import remove_repeated_passages
from fleetscope.llm.suffix_dedup import remove_repeated_bytes
from fleetscope.llm.tokens import tokenizer_path
from fleetscope.llm.url_filter import ALLOW, BLOCK, SiteRule, judge_urls
from fleetscope.llm.whitening import fit_whitening, identity_error, is_usable, whiten

#: Sites and sections whose pages are taken or left whatever words their URLs hold.
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def _remainder(parts: int) -> Column:
    """Which of `parts` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in passages found elsewhere, and a checksum of the rest."""
    docs = remove_repeated_passages(_table(spark, data_dir, "documents", "doc_id", "text"), single_spaced=True)
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def byte_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many stand in strings found elsewhere, in how many runs, and a checksum of the rest."""
    docs = remove_repeated_bytes(_table(spark, data_dir, "documents", "doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return docs.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its set of four-word shingles, its group of near-duplicates, and whether it stands for the group."""
    return near_duplicate_groups(_table(spark, data_dir, "documents", "doc_id", "text"), words=4)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes from it."""
    plan = plan_mixture(_table(spark, data_dir, "documents", "doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: where it begins, its length and checksum, and its place in a training sequence."""
    return pack(token_pieces(_table(spark, data_dir, "documents", "doc_id", "text"), tokenizer_path()))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of a half-edited copy, and how like the copy and the next document are."""
    both = compare_with_edits(_table(spark, data_dir, "documents", "doc_id", "text"))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_string(F.col("own")).alias("fingerprint"),
        as_string(F.col("of_edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("of_edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("of_next")).alias("near_next"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language and how much of it is in that language, by a model that never saw the held-out quarter."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", _remainder(4) == 2)
    model = fit(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its main text and that text's length."""
    pages = extract_main_text(_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score and class, by a model that never saw the labels of the held-out fifth."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    held_out = _remainder(5) == 0
    model = quality.fit(docs, _table(spark, data_dir, "labels", "doc_id", "quality").where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others it is linked to, its group, and whether it stands for the group."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings", "vec_id", "embedding"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its host and path, the site rule that fits it, and whether the page is taken."""
    return judge_urls(_table(spark, data_dir, "pages", "page_id", "url"), rules=SITE_RULES).drop("url")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and component, up to 32: the whitened value, with the vector's distance from the mean and the component's share.

    Entries are compared in whole steps of 1/64. `deviation` is null if it doesn't fit 64 bits.
    """
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * 64, F.lit(2.0**50)), F.lit(-(2.0**50)))) + 1_000_000)
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding").where(is_usable("embedding")).withColumn("embedding", steps)
    model = fit_whitening(vectors)
    error = identity_error(vectors, model)
    totals = F.array(*(F.lit(int(total)) for total in model.totals)).cast("array<bigint>")
    apart = F.zip_with("embedding", totals, lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.rows)), total))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source of a language: how far each other source is from it, and the terms that set it apart."""
    return audit_sources(_table(spark, data_dir, "documents", "text", "lang", "source"))
