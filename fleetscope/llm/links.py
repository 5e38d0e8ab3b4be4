"""Written intermediate tables, and groups of rows connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import new_run_dir, session_conf

#: Bytes sent to a Python worker at once. Workers keep the memory of their largest batch.
BATCH_BYTES = "4m"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in the cluster's shared working folder, so that it is computed once
    and a lost executor costs nothing that came before it."""
    path = new_run_dir(df.sparkSession, name)
    with session_conf(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, name: str) -> DataFrame:
    """(node, component) of every node in `links` (a, b): the least node reachable from it.

    Each round hangs every node's larger neighbours on its least one, then its smaller
    neighbours, until all nodes hang directly on their component's least node. The
    number of rounds grows with the logarithm of a component's size. A node with very
    many neighbours is met only by aggregates and by joins that Spark can split.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = written(links, name), None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = written(small.select("link.*").where("a > b").distinct(), name)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
