"""Read views over history and the node summary: the live view, per-node history,
the node list, the fleet ranking and its re-sorts, VRAM alerts and node discovery.

"Newest" always means the highest arrival id, never the latest event time: node
clocks drift and records land late, but arrival order is what the monitor saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.config import (
    DEFAULT_LIMITS,
    DEFAULT_THRESHOLDS,
    FLEET_PREFIX,
    SORTABLE_METRICS,
    UNKNOWN_NODE_KEY,
    UNKNOWN_NODE_LABEL,
    Thresholds,
)
from fleetscope.functions.labels import node_label
from fleetscope.functions.numeric import round_half_up
from fleetscope.operators.ordering import top_rows_positioned, with_position
from fleetscope.schema import HISTORY_COLUMNS

LIVE_COLUMNS = [
    "instance_id", "gpu_model", "avg_throughput", "peak_vram_usage", "avg_vram_usage",
    "avg_pipeline_latency", "avg_ttft_ms", "avg_kv_hit_rate", "kv_evictions_in_batch",
    "avg_gpu_util", "requests_completed", "last_update_time",
]
NODE_HISTORY_COLUMNS = [
    "id", "instance_id", "gpu_model", "avg_throughput", "peak_vram_usage", "avg_vram_usage",
    "avg_pipeline_latency", "avg_ttft_ms", "avg_kv_hit_rate", "kv_evictions_in_batch",
    "avg_gpu_util", "last_update_time",
]


def _ranked(rows: DataFrame, order: list[Column | str]) -> DataFrame:
    """`rows` with an int `position`; single reads and node lists never reach its limit."""
    return with_position(rows, order).withColumn("position", F.col("position").cast("int"))


def is_listed(instance_id: Column | str = "instance_id") -> Column:
    """A node id the node list shows: present and not empty."""
    c = F.col(instance_id) if isinstance(instance_id, str) else instance_id
    return c.isNotNull() & (c != F.lit(""))


def in_fleet(instance_id: Column | str = "instance_id", prefix: str = FLEET_PREFIX) -> Column:
    """Fleet membership: the id starts with the fleet prefix, letter case ignored."""
    c = F.col(instance_id) if isinstance(instance_id, str) else instance_id
    return F.lower(F.substring(c, 1, len(prefix))) == F.lit(prefix.lower())


def newest_tail(history: DataFrame, n: int, stats=None) -> DataFrame:
    """A filter of history by `id` that keeps at least the n highest ids (all rows if fewer).

    History only grows at the top of the id range, so the newest rows sit in the
    last row groups of the store. The id span that should hold n rows is estimated
    from min, max and count (`stats`, e.g. read from Parquet footers, else one
    aggregate over the id column); `id > max - span` then prunes every older row
    group. If the tail holds
    fewer than n rows the span widens sixteen-fold and is checked again, so the
    result is exact whatever the id spacing. Meant for stored history: on a derived
    frame each probe would recompute it.
    """
    if stats is None:
        stats = history.agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count(F.lit(1)).alias("rows")).first()
    if stats is None or not stats["rows"] or stats["rows"] <= n or stats["lo"] is None:
        return history
    lo, hi, rows = stats["lo"], stats["hi"], stats["rows"]
    span = max(n, -(-2 * n * (hi - lo + 1) // rows))
    while span <= hi - lo:
        tail = history.where(F.col("id") > F.lit(hi - span))
        if tail.count() >= n:
            return tail
        span *= 16
    return history


def recent_rows(history: DataFrame, n: int = DEFAULT_LIMITS.live_horizon) -> DataFrame:
    """The n newest history rows, all columns, position 1 = newest."""
    top = top_rows_positioned(history.select(*HISTORY_COLUMNS), [F.col("id").desc()], n)
    return top.select("position", *HISTORY_COLUMNS)


def latest_per_node(history: DataFrame, horizon: int | None = DEFAULT_LIMITS.live_horizon) -> DataFrame:
    """Each node's newest row among the `horizon` newest rows, position 1 = newest.

    Null and empty ids share one group. With `horizon=None` every node's newest row
    is returned, found by a partial aggregation so a hot node never meets in one task.
    Keeps `id` and `batch_id` for callers that build on the view.
    """
    rows = history.select(*HISTORY_COLUMNS)
    if horizon is not None:
        rows = rows.orderBy(F.col("id").desc()).limit(horizon)
    key = node_label("instance_id", UNKNOWN_NODE_KEY)
    newest = rows.groupBy(key.alias("_node_key")).agg(
        F.max_by(F.struct(*HISTORY_COLUMNS), F.col("id")).alias("_row")
    ).select("_row.*")
    if horizon is not None:
        w = Window.orderBy(F.col("id").desc())
        return newest.withColumn("position", F.row_number().over(w).cast("int"))
    return _ranked(newest, [F.col("id").desc()])


def node_history(history: DataFrame, instance_id: str, limit: int = 0) -> DataFrame:
    """One node's rows (exact id), the `limit` newest when limit > 0, oldest first."""
    rows = history.where(F.col("instance_id") == F.lit(instance_id)).select(*NODE_HISTORY_COLUMNS)
    if limit > 0:
        rows = rows.orderBy(F.col("id").desc()).limit(limit)
        return rows.withColumn("position", F.row_number().over(Window.orderBy("id")).cast("int"))
    return _ranked(rows, ["id"])


def list_nodes(history: DataFrame) -> DataFrame:
    """Every distinct non-blank node id, ascending by code point, with its position."""
    ids = history.select("instance_id").where(is_listed()).distinct()
    return _ranked(ids, ["instance_id"]).select("position", "instance_id")


def listed_history(history: DataFrame) -> DataFrame:
    """History rows of the nodes the node list shows."""
    return history.where(is_listed())


def health_ranking(summary: DataFrame, prefix: str = FLEET_PREFIX) -> DataFrame:
    """Fleet nodes worst first: health score descending, then id ascending."""
    fleet = summary.where(in_fleet("instance_id", prefix))
    ranked = _ranked(fleet, [F.col("health_score").desc_nulls_last(), F.col("instance_id").asc()])
    return ranked.select("position", *[c for c in summary.columns if c != "computed_at"])


def sort_summary(ranked: DataFrame, sort_col: str = "health_score", ascending: bool = False) -> DataFrame:
    """Re-sort the ranked summary by one metric (null as 0); ties keep the ranking order."""
    if sort_col not in SORTABLE_METRICS:
        raise ValueError(f"cannot sort the summary by {sort_col!r}; choose one of {SORTABLE_METRICS}")
    value = F.coalesce(F.col(sort_col).cast("double"), F.lit(0.0))
    rows = ranked.select("instance_id", "health_score", value.alias("sort_value"))
    primary = F.col("sort_value").asc() if ascending else F.col("sort_value").desc()
    order = [primary, F.col("health_score").desc_nulls_last(), F.col("instance_id").asc()]
    return _ranked(rows, order).select("position", "instance_id", "sort_value", "health_score")


def vram_alerts(latest: DataFrame, instance_id: str | None = None, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Live rows whose unrounded batch peak VRAM is at or above the alert level."""
    rows = latest.where(F.col("peak_vram_usage") >= F.lit(t.vram_alert_pct))
    if instance_id is not None:
        rows = rows.where(F.col("instance_id") == F.lit(instance_id))
    return rows.select(
        "position",
        "instance_id",
        round_half_up("peak_vram_usage", 1).alias("peak_vram"),
        F.coalesce(F.col("kv_evictions_in_batch"), F.lit(0)).cast("long").alias("kv_evictions"),
    )


def _labelled(latest: DataFrame) -> DataFrame:
    return latest.select("position", node_label("instance_id", UNKNOWN_NODE_LABEL).alias("label"))


def known_labels(labels: DataFrame, known: DataFrame, bounded: bool) -> DataFrame:
    """The live labels that the known-node set already holds (exact text).

    The known set grows without bound, so it is never broadcast; the live labels
    are, when the live view has a horizon (at most that many rows).
    """
    wanted = labels.select(F.col("label").alias("instance_id")).distinct()
    if bounded:
        wanted = F.broadcast(wanted)
    return known.select("instance_id").join(wanted, "instance_id", "left_semi").distinct()


def new_nodes(latest: DataFrame, known: DataFrame, bounded: bool = True) -> DataFrame:
    """Live node labels ('Unknown' for a blank id) that the known set lacks, once each."""
    labels = _labelled(latest)
    seen = known_labels(labels, known, bounded).withColumnRenamed("instance_id", "label")
    fresh = labels.join(F.broadcast(seen) if bounded else seen, "label", "left_anti")
    return fresh.groupBy(F.col("label").alias("instance_id")).agg(
        F.min("position").alias("position")
    ).select("position", "instance_id")


def grow_known_nodes(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """The known set plus the newly seen labels (stamped now); nothing is removed."""
    old = known.select("instance_id", "first_seen", F.lit(False).alias("is_new"))
    new = fresh.select("instance_id", F.current_timestamp().alias("first_seen"), F.lit(True).alias("is_new"))
    return old.unionByName(new)
