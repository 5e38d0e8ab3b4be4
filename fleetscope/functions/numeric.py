"""Exact decimal arithmetic for measures.

Gauges arrive as doubles written with a few decimals (94.95, 0.583). Rounding a
double mean directly can land on the wrong side of a half (1.005 is stored as
1.00499...), so measures are summed as wide decimals and rounded half up from the
exact quotient with integral division. Results are plain doubles again: the double
nearest to the decimal answer.

A measure is read to 16 decimal places and may have 14 digits before the point. A
larger one raises an error instead of dropping out of its mean; values that are not
finite count as missing.

The expressions are written as SQL expression text over column names: Catalyst
plans them exactly like the equivalent Column calls, and each costs one call
into the JVM to build instead of dozens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WHOLE = "DECIMAL(38,0)"
_SUM = "DECIMAL(38,16)"
# Fixed-point type a single measured double is read as.
MEASURE_DECIMAL = DecimalType(30, 16)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return f"`{name}`"


def decimal_sql(x: str) -> str:
    """SQL: the decimal value of a measured double; null when null or not finite, an error when too large."""
    finite = f"abs(CAST({x} AS DOUBLE)) < double('infinity')"
    read = f"try_cast({x} AS {MEASURE_DECIMAL.simpleString()})"
    return f"(CASE WHEN {finite} THEN coalesce({read}, raise_error(concat('measure too large: ', {x}))) END)"


def is_too_large(c: str) -> Column:
    """Whether a column of measured doubles holds a finite value that `decimal_sql` would refuse."""
    return F.expr(f"coalesce(abs(CAST({_q(c)} AS DOUBLE)) >= 1e14 AND abs(CAST({_q(c)} AS DOUBLE)) < double('infinity'), false)")


def as_decimal(c: Column | str) -> Column:
    """The decimal value of one measured double for a label (null when it is null, not finite or too large)."""
    return _c(c).try_cast(DecimalType(30, 8))


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division (truncating toward zero), as a long."""
    return F.call_function("div", a, b)


def exact_sum_aggs(c: str, name: str, integral: bool = False) -> list[Column]:
    """Aggregates `<name>_sum` and `<name>_n`: the exact sum of a column and the count of its values."""
    value = f"CAST({_q(c)} AS DECIMAL(20,0))" if integral else decimal_sql(_q(c))
    return [F.expr(f"CAST(sum({value}) AS {_SUM})").alias(f"{name}_sum"), F.expr(f"count({value})").alias(f"{name}_n")]


def half_up_quotient_sql(total: str, n: str, scale: int) -> str:
    """SQL: total / n rounded half up (away from zero) to `scale` decimals, as a double.

    The total is divided by half a last digit's share of n, exactly and with a whole
    quotient; halving that one with a half added rounds it. So there is a single division
    of wide decimals, and the code of a row's means stays small enough for the JVM to
    compile. Quotients may have 15 digits before the point. Null when n is null or not positive.
    """
    halves = f"({total} div (CAST({n} AS DECIMAL(20,0)) * {0.5 / 10**scale:.{scale + 1}f}BD))"
    return f"(CASE WHEN {n} > 0 THEN CAST(({halves} + CASE WHEN {total} < 0 THEN -1 ELSE 1 END) div 2 AS DOUBLE) / {float(10**scale)} END)"


def exact_mean(name: str, scale: int) -> Column:
    """Half-up mean of an `exact_sum_aggs` measure over its non-null values."""
    return F.expr(half_up_quotient_sql(_q(f"{name}_sum"), _q(f"{name}_n"), scale))


def exact_total_rounded(name: str) -> Column:
    """The exact sum of an `exact_sum_aggs` measure rounded half up to a whole number (long)."""
    return F.expr(f"CAST(round({_q(f'{name}_sum')}, 0) AS BIGINT)")


def half_up_ratio(num: str, den: int, scale: int) -> Column:
    """round(num / den, scale) half up for a whole-number column `num` and a positive constant."""
    f = 10**scale
    x = _q(num)
    q = f"((abs(CAST({x} AS {_WHOLE})) * {2 * f} + {den}) div {2 * den})"
    return F.expr(f"CAST(CASE WHEN {x} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {float(f)}")


def half_up_quotient(num: Column | str, den: Column | str, scale: int) -> Column:
    """round(num / den, scale) half up (away from zero), as a double, for whole-number `num`.

    Null when either is null or `den` is not positive. No intermediate rounding.
    """
    num, den = _c(num), _c(den)
    f = 10**scale
    mag = (F.abs(num.cast(_WHOLE)) * F.lit(2 * f) + den.cast(_WHOLE)).cast(_WHOLE)
    q = int_div(mag, (den.cast(_WHOLE) * F.lit(2)).cast(_WHOLE))
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(f)))


def round_half_up(c: str, scale: int) -> Column:
    """A column of measured doubles rounded half up on their decimal values, as doubles."""
    return F.expr(f"CAST(round({decimal_sql(_q(c))}, {scale}) AS DOUBLE)")
