"""Screen landed telemetry against the history table's storage rules.

History stores a node id that is present and not empty, and node id, GPU model and
time texts of at most 50 characters. A record that breaks the rules would fail
the history write (and fail it again on every restart), so it is set aside with a
reason instead. So is one with a measure too large to be averaged exactly: it would
stop the rollup of its whole batch. White space, case and non-ASCII characters alone never reject a
record: node identity is the exact text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_LIMITS, Limits
from fleetscope.functions.numeric import is_too_large
from fleetscope.operators.rollup import ROLLUP_MEANS

MISSING_ID = "missing_id"
TOO_LONG = "too_long"
TOO_LARGE = "too_large"


def reject_reason(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Why a landed record cannot be stored, or null when it can."""
    iid = F.col("instance_id")
    n = limits.max_text_len
    too_long = (
        (F.length(iid) > n)
        | (F.coalesce(F.length("gpu_model"), F.lit(0)) > n)
        | (F.coalesce(F.length("timestamp"), F.lit(0)) > n)
    )
    too_large = reduce(or_, (is_too_large(field) for field, _, _, integral in ROLLUP_MEANS if not integral))
    missing = iid.isNull() | (iid == F.lit(""))
    return F.when(missing, F.lit(MISSING_ID)).when(too_long, F.lit(TOO_LONG)).when(too_large, F.lit(TOO_LARGE))


def screen_telemetry(landed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> tuple[DataFrame, DataFrame]:
    """Split landed telemetry into (accepted rows unchanged, rejected rows with a reason).

    Both halves are lazy filters over the same input: a caller that needs both
    should persist or checkpoint `landed` first.
    """
    reason = reject_reason(limits)
    accepted = landed.where(reason.isNull())
    rejected = landed.select(
        "source_file", "file_modified", "timestamp", "instance_id", "gpu_model",
        reason.alias("reject_reason"),
    ).where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def accepted_telemetry(landed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Only the records history can store."""
    return landed.where(reject_reason(limits).isNull())


def rejected_telemetry(landed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Only the records history cannot store, with `reject_reason`."""
    return screen_telemetry(landed, limits)[1]
