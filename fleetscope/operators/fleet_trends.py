"""How the fleet's health, latency and load move over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_THRESHOLDS, Thresholds
from fleetscope.functions.numeric import decimal_sql, exact_mean, exact_sum_aggs, half_up_quotient, round_half_up
from fleetscope.operators.ordering import with_running_count
from fleetscope.operators.views import is_listed


def summary_drift(snapshots: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Changes per node between the two newest published summaries, newer minus older.

    A node missing from one of them has no score there and no changes. If a summary
    holds a node twice, the row with the highest id counts.
    """
    newest = snapshots.select("computed_at").distinct().orderBy(F.desc("computed_at")).limit(2)
    newest = newest.withColumn("age", F.row_number().over(Window.orderBy(F.desc("computed_at"))))
    fields = ["health_score", "vram_exceed_count", "kv_eviction_count", "record_count", "avg_ttft_ms"]
    rows = snapshots.join(F.broadcast(newest), "computed_at")  # two rows
    rows = rows.groupBy("age", "instance_id").agg(F.max_by(F.struct(*fields), "id").alias("s"))
    after = rows.where("age = 1").select("instance_id", F.col("s").alias("after"))
    before = rows.where("age = 2").select("instance_id", F.col("s").alias("before"))

    def share(count: str, weight: int) -> Column:
        """The change of weight * count / records, from the exact fraction."""
        whole = lambda side, name: F.col(f"{side}.{name}").cast("decimal(18,0)")
        records = {side: F.greatest(whole(side, "record_count"), F.lit(1)) for side in ("after", "before")}
        counts = {side: F.when(whole(side, "record_count") > 0, whole(side, count)).otherwise(0) for side in records}
        return half_up_quotient((counts["after"] * records["before"] - counts["before"] * records["after"]) * weight, records["after"] * records["before"], 3)

    def ttft(side: str) -> str:
        return f"coalesce(greatest(0, {decimal_sql(f'{side}.avg_ttft_ms')} - {t.ttft_baseline_ms}), 0)"

    both = F.col("after").isNotNull() & F.col("before").isNotNull()
    score = F.expr(f"CAST(round({decimal_sql('after.health_score')} - {decimal_sql('before.health_score')}, 1) AS DOUBLE)")
    slower = F.expr(f"CAST(round(({ttft('after')} - {ttft('before')}) * CAST({1 / t.ttft_ms_per_point} AS DECIMAL(4,3)), 3) AS DOUBLE)")
    return after.join(before, "instance_id", "full_outer").select(
        "instance_id",
        F.col("before.health_score").alias("score_before"),
        F.col("after.health_score").alias("score_after"),
        F.when(both, score).alias("score_change"),
        F.when(both, share("vram_exceed_count", t.overload_weight)).alias("vram_change"),
        F.when(both, share("kv_eviction_count", t.eviction_weight)).alias("eviction_change"),
        F.when(both, slower).alias("ttft_change"),
    )


def vram_incidents(history: DataFrame, level: float = 95.0) -> DataFrame:
    """Unbroken stretches of a listed node's batches whose peak VRAM is at least `level`.

    Batches without the node don't end a stretch; one with only null peaks does.
    """
    batches = history.where(is_listed()).groupBy("instance_id", "batch_id").agg(
        F.max("peak_vram_usage").alias("peak"), F.sum(F.coalesce("kv_evictions_in_batch", F.lit(0))).alias("evictions")
    )
    calm = ~F.coalesce(F.col("peak") >= level, F.lit(False))
    marked = with_running_count(batches.withColumn("calm", calm), ["instance_id"], ["batch_id"], "calm", "ended")
    newest = batches.groupBy("instance_id").agg(F.max("batch_id").alias("last"))
    found = marked.where("not calm").groupBy("instance_id", "ended").agg(
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"), F.count("*").alias("batches"),
        F.max("peak").alias("peak"), F.sum("evictions").cast("long").alias("kv_evictions"),
    ).join(newest, "instance_id")
    return found.select(
        "instance_id", "first_batch_id", "last_batch_id", "batches", round_half_up("peak", 1).alias("peak_vram"),
        "kv_evictions", (F.col("last_batch_id") == F.col("last")).alias("ongoing"),
    )


def latency_percentiles(accepted: DataFrame) -> DataFrame:
    """Per node and UTC landing day, the values that 50, 95 and 99 percent of its latencies don't exceed."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("file_modified") / 86400).cast("int"))
    ranks = [
        F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY {column}_ms)").alias(f"{column}_p{p}")
        for column in ("ttft", "tpot")
        for p in (50, 95, 99)
    ]
    return accepted.groupBy("instance_id", day.alias("day")).agg(F.count("*").alias("records"), *ranks)


def capacity_by_hour(accepted: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per UTC landing hour, how many nodes reported, were overloaded or idle, and what they did.

    Records are summed per node first, so a busy hour or node is never one task's load.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("file_modified") / 3600) * 3600)
    nodes = accepted.groupBy(hour.alias("hour"), "instance_id").agg(
        F.coalesce(F.max(F.col("vram_usage_percent") > t.vram_overload_pct), F.lit(False)).alias("overloaded"),
        *exact_sum_aggs("vram_usage_percent", "vram"),
        F.coalesce(F.sum(F.col("requests_completed").cast("long")), F.lit(0)).alias("requests"),
        F.coalesce(F.sum(F.col("kv_cache_evictions").cast("long")), F.lit(0)).alias("evictions"),
        *exact_sum_aggs("request_queue_len", "queue", integral=True),
    )
    hours = nodes.groupBy("hour").agg(
        F.count("*").alias("nodes"),
        F.count_if("overloaded").alias("overloaded_nodes"),
        F.count_if((F.col("vram_n") > 0) & (F.col("vram_sum") < F.col("vram_n") * F.lit(t.idle_vram_pct).cast("decimal(5,2)"))).alias("idle_nodes"),
        F.sum("requests").alias("requests_completed"),
        F.sum("evictions").alias("kv_evictions"),
        F.sum("queue_sum").alias("queue_sum"),
        F.sum("queue_n").alias("queue_n"),
    )
    return hours.select("hour", "nodes", "overloaded_nodes", "idle_nodes", "requests_completed", "kv_evictions", exact_mean("queue", 2).alias("avg_queue_len"))
