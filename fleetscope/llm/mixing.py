"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: the source's target
over its size. Along the source, documents in order of size, these expectations add
up to a running total that starts at one random offset; a document enters the mix once
for every whole number that the total passes on it. Each document's copies thus differ
from its expectation by less than one, and since neighbours have nearly the same size,
the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.links import written
from fleetscope.operators.ordering import with_position

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, weigh `weights`, which repeat. Together they
    get `share` times all sizes by weight, but none over `most` times its own size; what
    is over goes to the others by weight. One row for each source meets in one task.
    """
    if not 0 < share <= most:
        raise ValueError("share must be above 0 and at most `most`")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("double")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    by_source = by_source.withColumn("limit", most * F.col("source_size")).withColumn("reach", F.col("limit") / F.col("weight"))
    # From the source that reaches its limit first: the level that the others would share if all before it stopped there.
    soonest = Window.orderBy("reach", F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = by_source.withColumn("level", (total - stopped) / others)
    level = level.withColumn("level", F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(Window.partitionBy()))
    return level.select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def plan_mixture(docs: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 17) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size, source_size, target and copies.

    A document's size is its number of words (runs of characters other than ASCII white
    space); null and empty texts have none, and never change what is taken. The same
    rows and seed give the same mix. Repeated rows are sampled one by one; an empty
    table gives an empty plan.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", "source", words.alias("size")), "mixing")
    targets = source_targets(sizes, weights=weights, share=share, most=most)
    ranked = with_position(sizes, ["size", "doc_id"], ["source"], name="rank").withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(rate * F.col("rank") + offset) - F.floor(rate * (F.col("rank") - 1) + offset)
    joined = ranked.join(targets, F.col("of").eqNullSafe(F.col("source")))
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """`docs` with each row as often as plan_mixture takes it, down to not at all.

    Rows that share a doc_id are taken as often as the one taken most. Documents without
    words carry no weight and stay out or in as their rank has it.
    """
    copies = plan_mixture(docs, **options).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    row = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    repeated = row.join(copies, F.col("key").eqNullSafe(F.col("doc_id"))).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")
