"""Keeping old history as daily totals per node instead of single rows.

An archive row is the same mergeable state that node summaries are made of, for one node
and day. So a summary over archived days and the remaining rows has exactly the figures
it had over all rows, however often history is archived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_LIMITS, DEFAULT_THRESHOLDS, Thresholds
from fleetscope.operators.summary import STATE_MERGE, node_state, summary_from_state

BATCHES_PER_DAY = 86_400 // DEFAULT_LIMITS.batch_seconds
_MERGED = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}


def day_number(batch_id: str = "batch_id") -> Column:
    """The UTC day of a batch, in days since 1970."""
    return F.floor(F.col(batch_id) / BATCHES_PER_DAY)


def _merged(states: DataFrame, *keys: str) -> DataFrame:
    merged = [_MERGED[how](column).cast(states.schema[column].dataType).alias(column) for column, how in STATE_MERGE.items()]
    return states.groupBy(*keys).agg(*merged)


def split_by_age(history: DataFrame, keep_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """(old, recent) rows: old ones are from `keep_days` or more days before the newest batch's day."""
    newest = history.agg(F.max("batch_id")).first()[0] or 0
    first_kept = (newest // BATCHES_PER_DAY - keep_days + 1) * BATCHES_PER_DAY
    return history.where(F.col("batch_id") < first_kept), history.where(F.col("batch_id") >= first_kept)


def daily_totals(old: DataFrame, earlier: DataFrame | None = None, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row of mergeable state per node and day, with what an `earlier` archive held."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), day_number().cast("int"))
    days = node_state(old.withColumn("day", day), t, keys=("day",))
    return days if earlier is None else _merged(days.unionByName(earlier), "day", "instance_id")


def summary_with_archive(archive: DataFrame, recent: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The node summary over archived days and the rows that are still stored."""
    return summary_from_state(_merged(archive.drop("day").unionByName(node_state(recent, t)), "instance_id"), t)


def archive_report(archive: DataFrame) -> DataFrame:
    """The archive under the names of what it totals."""
    measures = {"throughput": "tput", "vram": "vram", "latency": "lat", "ttft": "ttft", "kv_hit": "kvhit", "gpu_util": "util"}
    sums = [c for name, state in measures.items() for c in (F.col(f"{state}_sum").cast("double").alias(f"{name}_sum"), F.col(f"{state}_n").cast("long").alias(f"{name}_count"))]
    names = {
        "peak_max": "peak_vram", "ttft_max": "max_ttft", "overload_rows": "vram_exceed_count", "evict_rows": "kv_eviction_count", "idle_rows": "idle_count",
        "evict_sum": "kv_evictions", "req_sum": "requests_completed", "time_min": "data_start", "time_max": "data_end",
    }
    return archive.select("instance_id", "day", F.col("rows").alias("records"), "gpu_model", *sums, *(F.col(state).alias(name) for state, name in names.items()))
