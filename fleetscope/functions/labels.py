"""Display labels the dashboards print: status badges, tiers, percentages, compact
numbers and time-of-day labels.

Numbers are formatted from their exact decimal value, rounded half up, with no
thousands separators. Missing values print as an em dash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetscope.config import DEFAULT_THRESHOLDS, MISSING, Thresholds
from fleetscope.functions.numeric import as_decimal


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c: Column | str, scale: int) -> Column:
    """A number as text with exactly `scale` decimals (half up); null stays null."""
    return F.round(as_decimal(c), scale).cast(DecimalType(38, scale)).cast("string")


def fixed_label(c: Column | str, scale: int, unit: str = "", missing: str | None = MISSING) -> Column:
    """`fixed` followed by a unit; `missing` when the value is null."""
    text = F.concat(fixed(c, scale), F.lit(unit)) if unit else fixed(c, scale)
    return text if missing is None else F.coalesce(text, F.lit(missing))


def percent_label(ratio: Column | str, scale: int = 1) -> Column:
    """A 0-1 ratio as a percentage with `scale` decimals and '%'; '—' when null."""
    pct = as_decimal(ratio) * F.lit(100)
    text = F.concat(F.round(pct, scale).cast(DecimalType(38, scale)).cast("string"), F.lit("%"))
    return F.coalesce(text, F.lit(MISSING))


def compact_number(c: Column | str) -> Column:
    """Large counts as 1.2K, 3.4M, 5.6B (1 dp, half up); smaller ones as whole numbers.

    The unit is chosen before rounding, so 999,999 prints as 1000.0K.
    """
    x = as_decimal(c)

    def one_dp(unit: int) -> Column:
        return F.round(x / F.lit(unit), 1).cast(DecimalType(38, 1)).cast("string")

    return (
        F.when(x >= F.lit(1e9), F.concat(one_dp(10**9), F.lit("B")))
        .when(x >= F.lit(1e6), F.concat(one_dp(10**6), F.lit("M")))
        .when(x >= F.lit(1e3), F.concat(one_dp(10**3), F.lit("K")))
        .otherwise(F.round(x, 0).cast(DecimalType(38, 0)).cast("string"))
    )


def vram_status(peak: Column | str, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Badge for a batch peak VRAM, judged on the peak rounded to 1 dp."""
    shown = F.round(as_decimal(peak), 1)
    return (
        F.when(shown >= F.lit(t.status_critical_pct), F.lit("CRITICAL"))
        .when(shown >= F.lit(t.status_high_pct), F.lit("HIGH"))
        .otherwise(F.lit("Normal"))
    )


def health_tier(score: Column | str, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Critical above 50, Warning above 20, otherwise (or null) Normal."""
    s = _c(score)
    return (
        F.when(s > F.lit(t.tier_critical), F.lit("Critical"))
        .when(s > F.lit(t.tier_warning), F.lit("Warning"))
        .otherwise(F.lit("Normal"))
    )


def kv_hit_tier(rate: Column | str, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """good above 0.8, fair above 0.6, otherwise (or null) poor."""
    r = _c(rate)
    return (
        F.when(r > F.lit(t.kv_good), F.lit("good"))
        .when(r > F.lit(t.kv_fair), F.lit("fair"))
        .otherwise(F.lit("poor"))
    )


def gauge_percent(value: Column | str, full_scale: float) -> Column:
    """Width of a gauge bar: min(100, 100 * value / full scale); null stays null."""
    v = _c(value)
    return F.when(v.isNotNull(), F.least(F.lit(100.0), F.lit(100.0) * v / F.lit(float(full_scale))))


# A time text qualifies for a time-of-day label when it is a plain local date-time:
# YYYY-MM-DD, 'T' or one space, HH:MM:SS, optionally '.' and 1 to 6 digits.
_LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def is_local_datetime(c: Column | str) -> Column:
    """Whether a time text is a plain local date-time on a real calendar day and time.

    The calendar is checked strictly (no 30 February, no hour 24); zone suffixes,
    other separators and garbage do not qualify. Null gives false.
    """
    s = _c(c)
    head = F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8))
    valid = s.rlike(_LOCAL_DATETIME) & F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.coalesce(valid, F.lit(False))


def time_label(c: Column | str) -> Column:
    """HH:MM:SS of a local date-time text; '' for null, garbage, or zone suffixes.

    No time zone is applied: the label is the text the node wrote.
    """
    return F.when(is_local_datetime(c), F.substring(_c(c), 12, 8)).otherwise(F.lit(""))


def node_label(instance_id: Column | str, missing: str) -> Column:
    """The node id, or `missing` when it is null or empty."""
    i = _c(instance_id)
    return F.coalesce(F.nullif(i, F.lit("")), F.lit(missing))
