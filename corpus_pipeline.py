"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) that works on all documents the one
before it kept. run() writes every stage's result to the cluster's shared working folder
and hands on what it reads back, so that a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.language import UNKNOWN, fit, identify_languages
from fleetscope.llm.links import written
from fleetscope.llm.minhash_dedup import one_of_each_group
from fleetscope.llm.mixing import mix
from fleetscope.llm.packing import pack, token_pieces
from fleetscope.llm.substring_dedup import remove_repeated_passages
from fleetscope.llm.tokens import tokenizer_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is found: null texts, and texts without letters.
    A missing `lang` is filled with the language found."""
    found = identify_languages(docs.select(*COLUMNS), fit(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents that share 80 % of their five-word shingles, keep the one with the lowest doc_id, once."""
    return one_of_each_group(docs.select(*COLUMNS))


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 35 words or more that stand in several places, and drop documents that were nothing else."""
    cut = remove_repeated_passages(docs.select(*COLUMNS)).where("n_removed < n_words or n_words = 0")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for: not at all, once or twice."""
    return mix(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document's tokens a place in a training sequence of 4096."""
    return pack(token_pieces(docs, tokenizer_path()))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("shared passages", remove_shared_passages),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
