"""Per-node cumulative summary and health score over history.

The summary is computed in two steps so it can be maintained incrementally:

* `node_state` aggregates history into mergeable per-node state - exact sums in
  two long parts with their counts, minima, maxima and threshold counts;
* `summary_from_state` turns state into the published summary: half-up rounded
  means of the (already rounded) batch means, overload and idle minutes, totals,
  the data time span and the health score.

`merge_state` combines two states of the same node, so new batches can be folded
into a stored summary without rescanning all history (`upsert_summary`).

Health score (higher is worse), capped at 100 and rounded half up to 1 dp:
  60 * overload_rows / rows + 30 * eviction_rows / rows + max(0, (avg_ttft - 200) / 10)
where the TTFT term is 0 when the node never reported TTFT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_THRESHOLDS, Thresholds
from fleetscope.functions.numeric import exact_mean, exact_sum_aggs, exact_total_rounded, half_up_ratio
from fleetscope.schema import SUMMARY_COLUMNS

# Means of the summary: (history column, state name, decimals).
SUMMARY_MEANS = [
    ("avg_throughput", "tput", 2),
    ("avg_vram_usage", "vram", 2),
    ("avg_kv_hit_rate", "kvhit", 3),
    ("avg_ttft_ms", "ttft", 2),
    ("avg_pipeline_latency", "lat", 2),
    ("avg_gpu_util", "util", 2),
]

# Mergeable state columns and how two states of one node combine.
_SUM, _MAX, _MIN, _COUNT = "sum", "max", "min", "count"
STATE_MERGE = {"gpu_model": _MAX}
for _col, _name, _d in SUMMARY_MEANS:
    STATE_MERGE.update({f"{_name}_sum": _SUM, f"{_name}_n": _COUNT})
STATE_MERGE.update({
    "overload_rows": _COUNT, "peak_max": _MAX,
    "evict_rows": _COUNT, "evict_sum": _SUM,
    "idle_rows": _COUNT,
    "ttft_max": _MAX,
    "req_sum": _SUM,
    "rows": _COUNT,
    "time_min": _MIN, "time_max": _MAX,
})
STATE_COLUMNS = ["instance_id", *STATE_MERGE]


def node_state(history: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS, keys: Sequence[str] = ()) -> DataFrame:
    """Mergeable per-node state of history rows (one row per exact instance_id, and value of `keys`)."""
    sums = [a for col, name, _ in SUMMARY_MEANS for a in exact_sum_aggs(col, name)]
    state = history.groupBy(*keys, "instance_id").agg(
        F.max("gpu_model").alias("gpu_model"),
        *sums,
        F.count_if(F.col("peak_vram_usage") > F.lit(t.vram_overload_pct)).alias("overload_rows"),
        F.max("peak_vram_usage").alias("peak_max"),
        F.count_if(F.col("kv_evictions_in_batch") > F.lit(0)).alias("evict_rows"),
        F.sum(F.col("kv_evictions_in_batch").cast("long")).alias("evict_sum"),
        F.count_if(F.col("avg_vram_usage") < F.lit(t.idle_vram_pct)).alias("idle_rows"),
        F.max("avg_ttft_ms").alias("ttft_max"),
        F.sum(F.col("requests_completed").cast("long")).alias("req_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.min("last_update_time").alias("time_min"),
        F.max("last_update_time").alias("time_max"),
    )
    return state.select(*keys, *STATE_COLUMNS)


def health_score_sql(t: Thresholds = DEFAULT_THRESHOLDS) -> str:
    """SQL: the health score from `overload_rows`, `evict_rows`, `rows` and `avg_ttft_ms`,
    as an exact fraction, capped and rounded half up to 1 dp."""
    whole = "DECIMAL(38,0)"
    scale = t.ttft_ms_per_point * 100
    # TTFT in hundredths of a millisecond: the mean is already rounded to 2 dp.
    ttft_c = f"CAST(round(try_cast(avg_ttft_ms AS DECIMAL(30,8)) * 100, 0) AS {whole})"
    excess = f"coalesce(greatest(CAST(0 AS {whole}), {ttft_c} - {t.ttft_baseline_ms * 100}), CAST(0 AS {whole}))"
    num = (
        f"((CAST(overload_rows AS {whole}) * {t.overload_weight} + CAST(evict_rows AS {whole}) * {t.eviction_weight})"
        f" * {scale} + CAST(`rows` AS {whole}) * {excess})"
    )
    den = f"(CAST(`rows` AS {whole}) * {scale})"
    rounded = f"CAST(({num} * 20 + {den}) div ({den} * 2) AS DOUBLE) / 10.0"
    return f"(CASE WHEN {num} >= {den} * {t.score_cap} THEN {float(t.score_cap)} ELSE {rounded} END)"


def summary_from_state(state: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The published per-node summary (21 columns) from node state."""
    per_min = t.rows_per_minute
    s = state.select(
        "instance_id",
        "gpu_model",
        exact_total_rounded("tput").alias("total_tokens"),
        exact_mean("tput", 2).alias("avg_throughput"),
        F.col("overload_rows").cast("long").alias("vram_exceed_count"),
        half_up_ratio("overload_rows", per_min, 1).alias("vram_high_duration_min"),
        F.col("peak_max").alias("peak_vram_usage"),
        exact_mean("vram", 2).alias("avg_vram_usage"),
        F.col("evict_rows").cast("long").alias("kv_eviction_count"),
        F.col("evict_sum").cast("long").alias("total_kv_evictions"),
        exact_mean("kvhit", 3).alias("avg_kv_hit_rate"),
        half_up_ratio("idle_rows", per_min, 1).alias("idle_duration_min"),
        exact_mean("ttft", 2).alias("avg_ttft_ms"),
        F.col("ttft_max").alias("max_ttft_ms"),
        exact_mean("lat", 2).alias("avg_pipeline_latency"),
        exact_mean("util", 2).alias("avg_gpu_util"),
        F.col("req_sum").cast("long").alias("total_requests_completed"),
        F.col("rows").cast("long").alias("record_count"),
        F.col("time_min").alias("data_start"),
        F.col("time_max").alias("data_end"),
        "overload_rows", "evict_rows", "rows",
    )
    return s.withColumn("health_score", F.expr(health_score_sql(t))).select(*SUMMARY_COLUMNS)


def node_summary(history: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per-node summary and health score over all given history rows."""
    return summary_from_state(node_state(history, t), t)


def merge_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two node states: nodes in either side, measures merged exactly."""
    a = old.select("instance_id", *[F.col(c).alias(f"_a_{c}") for c in STATE_MERGE])
    b = new.select(F.col("instance_id").alias("_b_id"), *[F.col(c).alias(f"_b_{c}") for c in STATE_MERGE])
    j = a.join(b, F.col("instance_id").eqNullSafe(F.col("_b_id")), "full_outer")
    merged = []
    for c, how in STATE_MERGE.items():
        x, y = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        if how == _COUNT:
            e = F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
        elif how == _SUM:
            e = F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y)
        elif how == _MAX:
            e = F.greatest(x, y)
        else:
            e = F.least(x, y)
        merged.append(e.cast(old.schema[c].dataType).alias(c))
    return j.select(F.coalesce(F.col("instance_id"), F.col("_b_id")).alias("instance_id"), *merged)


def upsert_summary(
    stored_summary: DataFrame, stored_state: DataFrame, new_state: DataFrame,
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Fold new per-node state into a stored summary.

    Returns (summary, state): nodes with new rows are recomputed from merged state,
    nodes seen only in the new rows are inserted, and every other node keeps its
    stored summary row untouched. No node is removed.
    """
    touched = new_state.select(F.col("instance_id").alias("_t_id")).distinct()
    old_touched = stored_state.join(touched, F.col("instance_id").eqNullSafe(F.col("_t_id")), "left_semi")
    merged_state = merge_state(old_touched, new_state).select(*STATE_COLUMNS)
    kept_summary = stored_summary.join(
        touched, F.col("instance_id").eqNullSafe(F.col("_t_id")), "left_anti"
    ).select(*SUMMARY_COLUMNS)
    kept_state = stored_state.join(
        touched, F.col("instance_id").eqNullSafe(F.col("_t_id")), "left_anti"
    ).select(*STATE_COLUMNS)
    summary = kept_summary.unionByName(summary_from_state(merged_state, t))
    state = kept_state.unionByName(merged_state)
    return summary, state


def summary_change(before: DataFrame, after: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """How each node's summary moved between two summaries: rows and health score
    before and after, the score change, the health tier on each side, and whether
    the tier changed. Nodes in either summary appear; a missing side is null."""
    from fleetscope.functions.labels import health_tier

    b = before.select(F.col("instance_id").alias("_b_id"), F.col("record_count").alias("records_before"),
                      F.col("health_score").alias("score_before"))
    a = after.select("instance_id", F.col("record_count").alias("records_after"),
                     F.col("health_score").alias("score_after"))
    j = a.join(b, F.col("instance_id") == F.col("_b_id"), "full_outer")
    delta = F.expr("CAST(round(try_cast(score_after AS DECIMAL(30,8)) - try_cast(score_before AS DECIMAL(30,8)), 1)"
                   " AS DOUBLE)")
    tier_before = F.when(F.col("score_before").isNotNull(), health_tier("score_before", t))
    tier_after = F.when(F.col("score_after").isNotNull(), health_tier("score_after", t))
    return j.select(
        F.coalesce(F.col("instance_id"), F.col("_b_id")).alias("instance_id"),
        "records_before", "records_after", "score_before", "score_after",
        delta.alias("score_change"),
        tier_before.alias("tier_before"), tier_after.alias("tier_after"),
        F.coalesce(~tier_before.eqNullSafe(tier_after), F.lit(True)).alias("tier_changed"),
    )
