"""Column functions: exact half-up rounding, tiers, labels and time labels."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fleetscope.functions import labels, numeric
from fleetscope.operators import rollup, summary


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_exact_mean_rounds_half_up_on_the_decimal_value(spark):
    # 1.005 is stored as 1.00499999...; the decimal value rounds up.
    df = spark.createDataFrame([("a", 1.005), ("b", 1.004), ("b", 1.006), ("c", None)], "k string, x double")
    got = df.groupBy("k").agg(*numeric.exact_sum_aggs("x", "m")).select("k", numeric.exact_mean("m", 2).alias("v"))
    assert {r.k: r.v for r in got.collect()} == {"a": 1.01, "b": 1.01, "c": None}


def test_means_stay_small_enough_to_be_compiled(spark, small_dir, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which is many times slower."""
    history = spark.read.parquet(f"{small_dir}/performance_summary.parquet")
    records = spark.read.parquet(f"{small_dir}/telemetry.parquet")
    sums = records.groupBy("instance_id").agg(*rollup.rollup_aggregates()).localCheckpoint()
    state = summary.node_state(history).localCheckpoint()
    for means in (sums.select(*rollup.rollup_measures()), summary.summary_from_state(state)):
        means.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000


def test_half_up_quotient_of_counts(spark):
    # Three overloaded rows at 12 per minute: 0.25 minutes, shown as 0.3.
    df = spark.createDataFrame([(3,), (1,), (0,), (6,)], "n long")
    got = [r[0] for r in df.select(numeric.half_up_quotient(F.col("n"), F.lit(12), 1)).collect()]
    assert got == [0.3, 0.1, 0.0, 0.5]


def test_vram_status_rounds_first(spark):
    vals = [79.94, 79.95, 94.94, 94.95, 95.0, None]
    got = one_col(spark, vals, "double", labels.vram_status)
    assert got == ["Normal", "HIGH", "HIGH", "CRITICAL", "CRITICAL", "Normal"]


def test_health_and_kv_tiers(spark):
    assert one_col(spark, [20.0, 20.1, 50.0, 50.1, None], "double", labels.health_tier) == [
        "Normal", "Warning", "Warning", "Critical", "Normal"]
    assert one_col(spark, [0.6, 0.601, 0.8, 0.801, None], "double", labels.kv_hit_tier) == [
        "poor", "fair", "fair", "good", "poor"]


def test_compact_number_picks_unit_before_rounding(spark):
    vals = [999, 1000, 1150, 999999, 1000000, 2500000000, 0]
    got = one_col(spark, vals, "long", labels.compact_number)
    assert got == ["999", "1.0K", "1.2K", "1000.0K", "1.0M", "2.5B", "0"]


def test_fixed_and_percent_labels(spark):
    assert one_col(spark, [94.95, 79.949, None, 1378.5], "double", lambda c: labels.fixed_label(c, 1, "%")) == [
        "95.0%", "79.9%", "—", "1378.5%"]
    assert one_col(spark, [0.583, 0.5555, None], "double", labels.percent_label) == ["58.3%", "55.6%", "—"]
    assert one_col(spark, [419.5, 2.0], "double", lambda c: labels.fixed(c, 0)) == ["420", "2"]


def test_time_label_accepts_only_plain_local_times(spark):
    vals = [
        "2024-03-10T02:30:00", "2026-11-03 10:15:02.123456", "2026-11-03T10:15:02Z", "bad", "", "NaT", None,
        "2026-02-30T10:00:00", "2026-11-03T24:00:00", "2026-11-03T10:15:02.1234567", "2026-11-03T10:15:02\n",
    ]
    got = one_col(spark, vals, "string", labels.time_label)
    assert got == ["02:30:00", "10:15:02", "", "", "", "", "", "", "", "", ""]


def test_time_label_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one_col(spark, ["2024-03-10T02:30:00"], "string", labels.time_label) == ["02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_gauge_percent_caps_at_100(spark):
    got = one_col(spark, [1250.0, 2600.0, None], "double", lambda c: labels.gauge_percent(c, 2500))
    assert got == [50.0, 100.0, None]
