"""Per-batch rollup of telemetry into history rows.

Each micro-batch is rolled up per (node, GPU model): mean throughput, peak and mean
VRAM, mean pipeline latency, TTFT, KV hit rate and GPU utilisation, summed
evictions and completed requests, and the latest record time. Node ids and models
compare exactly and a null model is a group of its own.

Batch identity: a stream numbers its micro-batches; a backfill rebuilds them from
landing times, one batch per 5-second slot of the file's landing time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_LIMITS, Limits
from fleetscope.functions.numeric import exact_mean, exact_sum_aggs, round_half_up
from fleetscope.schema import HISTORY_COLUMNS, ROLLUP_MEASURES

GROUP_KEYS = ["batch_id", "instance_id", "gpu_model"]


def landing_batch_id(landed_at: Column | str, limits: Limits = DEFAULT_LIMITS) -> Column:
    """Arrival batch of a landing time: whole epoch seconds integer-divided by the batch width."""
    ts = F.col(landed_at) if isinstance(landed_at, str) else landed_at
    return F.call_function("div", F.unix_seconds(ts), F.lit(limits.batch_seconds)).cast("long")


# Means of the rollup: (record field, history column, decimals, integral field).
ROLLUP_MEANS = [
    ("throughput_tokens_s", "avg_throughput", 2, True),
    ("vram_usage_percent", "avg_vram_usage", 2, False),
    ("cpu_gpu_pipeline_latency_ms", "avg_pipeline_latency", 2, False),
    ("ttft_ms", "avg_ttft_ms", 2, False),
    ("kv_cache_hit_rate", "avg_kv_hit_rate", 3, False),
    ("gpu_compute_util", "avg_gpu_util", 2, False),
]


#: The record fields a rollup reads.
ROLLUP_FIELDS = [
    "timestamp", "instance_id", "gpu_model", "vram_usage_percent", "kv_cache_hit_rate", "kv_cache_evictions",
    "requests_completed", "ttft_ms", "throughput_tokens_s", "gpu_compute_util", "cpu_gpu_pipeline_latency_ms",
]


def rollup_aggregates() -> list[Column]:
    """Aggregates of one group of records: exact sums for the means, peak, totals, latest time."""
    aggs = [a for src, out, _, integral in ROLLUP_MEANS for a in exact_sum_aggs(src, f"_{out}", integral)]
    return aggs + [
        F.max("vram_usage_percent").alias("_peak"),
        F.sum(F.col("kv_cache_evictions").cast("long")).alias("kv_evictions_in_batch"),
        F.sum(F.col("requests_completed").cast("long")).alias("requests_completed"),
        F.max("timestamp").alias("last_update_time"),
    ]


def rollup_measures() -> list[Column]:
    """The ten history measures, from the columns `rollup_aggregates` produced."""
    means = {out: exact_mean(f"_{out}", d).alias(out) for _, out, d, _ in ROLLUP_MEANS}
    return [
        means["avg_throughput"],
        round_half_up("_peak", 2).alias("peak_vram_usage"),
        means["avg_vram_usage"],
        means["avg_pipeline_latency"],
        means["avg_ttft_ms"],
        means["avg_kv_hit_rate"],
        F.col("kv_evictions_in_batch"),
        means["avg_gpu_util"],
        F.col("requests_completed"),
        F.col("last_update_time"),
    ]


def batch_rollup(records: DataFrame) -> DataFrame:
    """One row per (batch_id, instance_id, gpu_model) of records that carry a `batch_id`.

    Aggregation is partial per task before the shuffle, so a hot node or a
    backlogged batch never reaches one reducer as raw records.
    """
    groups = records.groupBy(*GROUP_KEYS).agg(*rollup_aggregates())
    return groups.select(*GROUP_KEYS, *rollup_measures())


def with_arrival_id(rollup: DataFrame) -> DataFrame:
    """Give each rollup row an increasing arrival `id` = batch_id * 2^32 + rank in batch.

    The rank orders a batch's rows by node id, then GPU model, nulls first, from 1.
    It is stable on replay and needs no global sort: the window only spans one
    batch's rollup rows, at most one per (node, model) in it.
    """
    w = Window.partitionBy("batch_id").orderBy(
        F.col("instance_id").asc_nulls_first(), F.col("gpu_model").asc_nulls_first()
    )
    rank = F.row_number().over(w).cast("long")
    return rollup.withColumn("id", F.shiftleft(F.col("batch_id"), 32) + rank).select(*HISTORY_COLUMNS)


def rollup_history(records: DataFrame) -> DataFrame:
    """History rows (with arrival ids) from records that carry a `batch_id`."""
    return with_arrival_id(batch_rollup(records))


def batch_history(accepted: DataFrame, number: int, aggregates: list[Column], measures: list[Column]) -> DataFrame:
    """History rows of one micro-batch's accepted records: those of `rollup_history` for batch `number`.

    A stream builds `rollup_aggregates()` and `rollup_measures()` once and gives them for
    every micro-batch, since building them takes longer than adding up a few files. The
    number comes last, so that Spark compiles the rollup once for the whole stream. The
    records of a few files are one task's work; shuffling them would take longer, too.
    """
    nodes = accepted.coalesce(1).groupBy("instance_id", "gpu_model").agg(*aggregates)
    order = Window.orderBy(F.col("instance_id").asc_nulls_first(), F.col("gpu_model").asc_nulls_first())
    ranked = nodes.select("instance_id", "gpu_model", *measures, F.row_number().over(order).alias("_rank"))
    numbered = {"batch_id": F.lit(number).cast("long"), "id": F.lit(number << 32).cast("long") + F.col("_rank")}
    return ranked.select(*[numbered[c].alias(c) if c in numbered else c for c in HISTORY_COLUMNS])


def rollup_landed(accepted: DataFrame, landed_at: str = "file_modified", limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Backfill: history rows from accepted landed records, batched by landing time."""
    records = accepted.select(landing_batch_id(landed_at, limits).alias("batch_id"), *ROLLUP_FIELDS)
    return rollup_history(records)


def batch_row_counts(history: DataFrame) -> DataFrame:
    """Rows appended per batch and the distinct nodes each batch covered."""
    return history.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("instance_id").alias("node_count"),
    )


__all__ = [
    "GROUP_KEYS",
    "ROLLUP_MEASURES",
    "batch_history",
    "batch_rollup",
    "batch_row_counts",
    "landing_batch_id",
    "rollup_history",
    "rollup_landed",
    "rollup_aggregates",
    "rollup_measures",
    "with_arrival_id",
]
