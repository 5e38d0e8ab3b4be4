"""Skew-safe positions and predecessors against brute force, with one hot key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetscope.operators import ordering
from fleetscope.operators.ordering import top_rows_positioned, with_position, with_previous


def skewed(spark, n=3000):
    # A third of the rows belong to one key; ids are unique; some keys are null.
    return spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 101 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 17).cast("string"))).alias("k"),
        (F.col("id") % 5).alias("v"),
    )


def test_global_position_matches_row_number(spark):
    df = skewed(spark)
    got = {(r.id, r.position) for r in with_position(df, [F.col("v").desc(), "id"]).collect()}
    ref = df.withColumn("position", F.row_number().over(Window.orderBy(F.desc("v"), "id")))
    assert got == {(r.id, r.position) for r in ref.collect()}


def test_keyed_position_matches_row_number(spark):
    df = skewed(spark)
    got = {(r.id, r.position) for r in with_position(df, ["id"], ["k"]).collect()}
    ref = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert got == {(r.id, r.position) for r in ref.collect()}


def test_previous_matches_lag(spark):
    df = skewed(spark)
    got = {(r.id, r.prev_v, r.prev_exists) for r in with_previous(df, ["k"], ["id"], ["v"]).collect()}
    w = Window.partitionBy("k").orderBy("id")
    ref = df.select("id", F.lag("v").over(w).alias("p"), F.lag("id").over(w).isNotNull().alias("e"))
    assert got == {(r.id, r.p, r.e) for r in ref.collect()}


def test_top_rows(spark):
    df = skewed(spark)
    got = [(r.position, r.id) for r in top_rows_positioned(df, [F.col("id").desc()], 5).orderBy("position").collect()]
    assert got == [(1, 2999), (2, 2998), (3, 2997), (4, 2996), (5, 2995)]


def test_positions_do_not_depend_on_the_range_count(spark):
    df = skewed(spark, 500)
    ref = {(r.id, r.position) for r in with_position(df, ["id"], ["k"], ranges=1).collect()}
    for ranges in (3, 64, 1000):
        got = {(r.id, r.position) for r in with_position(df, ["id"], ["k"], ranges=ranges).collect()}
        assert got == ref


def test_positions_beyond_32_bits(spark, monkeypatch):
    """A range whose second row stands behind three billion others."""
    rows = spark.createDataFrame([("a", 0, 0), ("b", 0, 3_000_000_000)], "id string, _range long, _idx long")
    monkeypatch.setattr(ordering, "_numbered_ranges", lambda *_: rows)
    assert {tuple(r) for r in with_position(rows.select("id"), ["id"]).collect()} == {("a", 1), ("b", 3_000_000_001)}
