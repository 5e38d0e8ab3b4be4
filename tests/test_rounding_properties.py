"""Exact rounding against Python's decimal arithmetic on generated values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetscope.functions import numeric

two_dp = st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda i: i / 100)
groups = st.lists(st.lists(st.one_of(st.none(), two_dp), min_size=1, max_size=12), min_size=1, max_size=8)


def ref_mean(values, scale):
    vals = [Decimal(repr(v)) for v in values if v is not None]
    if not vals:
        return None
    mean = sum(vals) / Decimal(len(vals))
    return float(mean.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_exact_mean_matches_decimal(spark, data):
    rows = [(g, v) for g, vals in enumerate(data) for v in vals]
    df = spark.createDataFrame(rows, "g int, x double")
    agg = df.groupBy("g").agg(*numeric.exact_sum_aggs("x", "m"))
    got = {r.g: (r.a, r.b) for r in agg.select("g", numeric.exact_mean("m", 2).alias("a"),
                                               numeric.exact_mean("m", 1).alias("b")).collect()}
    for g, vals in enumerate(data):
        assert got[g] == (ref_mean(vals, 2), ref_mean(vals, 1))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9).map(lambda i: i / 1000), min_size=1, max_size=20))
def test_round_half_up_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(numeric.round_half_up("x", 2), numeric.round_half_up("x", 2)).collect()]
    got2 = [r[1] for r in df.select(numeric.round_half_up("x", 2), numeric.round_half_up("x", 2)).collect()]
    want = [float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want and got2 == want


def test_large_and_fine_values_keep_their_part_in_means(spark):
    rows = [(0, 1e11), (0, 1.0), (1, 0.00499999999), (2, 3.0e-16), (3, float("inf")), (3, 2.5), (4, -0.005)]
    means = spark.createDataFrame(rows, "g int, x double").groupBy("g").agg(*numeric.exact_sum_aggs("x", "m"))
    got = {r[0]: r[1] for r in means.select("g", numeric.exact_mean("m", 2)).collect()}
    assert got == {0: 50000000000.5, 1: 0.0, 2: 0.0, 3: 2.5, 4: -0.01}


def test_a_value_too_large_raises(spark):
    sums = spark.createDataFrame([(1e15,), (1.0,)], "x double").agg(*numeric.exact_sum_aggs("x", "m"))
    with pytest.raises(Exception, match="measure too large"):
        sums.collect()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=20))
def test_half_up_ratio_matches_decimal(spark, counts):
    df = spark.createDataFrame([(c,) for c in counts], "n long")
    got = [r[0] for r in df.select(numeric.half_up_ratio("n", 12, 1)).collect()]
    want = [float((Decimal(c) / Decimal(12)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) for c in counts]
    assert got == want
