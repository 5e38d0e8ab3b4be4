"""Chart series per node: preloads, trend data, repeat removal, padded chart slots
and current gauge readings.

Top-N per node uses `row_number() <= n` over a per-node window: Spark plans it
with a group limit before the shuffle, so a hot node sends at most n rows per
task. Whole-history steps (repeat removal) use the skew-safe ordering helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_LIMITS, DEFAULT_THRESHOLDS, UNKNOWN_NODE_LABEL, Thresholds
from fleetscope.functions.labels import gauge_percent, node_label, time_label
from fleetscope.functions.numeric import round_half_up
from fleetscope.operators.ordering import with_previous
from fleetscope.operators.views import listed_history, node_history

SERIES_COLUMNS = [
    "id", "instance_id", "last_update_time", "avg_throughput", "peak_vram_usage",
    "avg_ttft_ms", "avg_pipeline_latency",
]


def newest_per_node(rows: DataFrame, n: int) -> DataFrame:
    """Each node's n highest-id rows, with `position` 1 = oldest kept and `kept` = their count."""
    by_node = Window.partitionBy("instance_id")
    newest_first = F.row_number().over(by_node.orderBy(F.col("id").desc()))
    top = rows.withColumn("_rn", newest_first).where(F.col("_rn") <= F.lit(n))
    kept = F.count(F.lit(1)).over(by_node)
    return (
        top.withColumn("kept", kept.cast("int"))
        .withColumn("position", (F.col("kept") - F.col("_rn") + F.lit(1)).cast("int"))
        .drop("_rn")
    )


def last_n_per_node(history: DataFrame, n: int = DEFAULT_LIMITS.chart_points) -> DataFrame:
    """Preload: every listed node's n newest rows, oldest first, in one pass."""
    rows = listed_history(history).select(*SERIES_COLUMNS)
    return newest_per_node(rows, n).select(
        "instance_id", "position", "id", "last_update_time", "avg_throughput",
        "peak_vram_usage", "avg_ttft_ms", "avg_pipeline_latency",
    )


def _trend_values(df: DataFrame) -> list:
    return [
        time_label("last_update_time").alias("time"),
        F.coalesce(F.col("peak_vram_usage"), F.lit(0.0)).alias("peak_vram"),
        F.coalesce(F.col("avg_throughput"), F.lit(0.0)).alias("throughput"),
        F.coalesce(F.col("avg_ttft_ms"), F.lit(0.0)).alias("ttft"),
    ]


def node_trend(history: DataFrame, instance_id: str, n: int = DEFAULT_LIMITS.trend_points) -> DataFrame:
    """One node's n newest points, oldest first: time-of-day label, peak VRAM, throughput, TTFT."""
    rows = node_history(history, instance_id, limit=n)
    return rows.select("position", *_trend_values(rows))


def node_trend_all_nodes(history: DataFrame, n: int = DEFAULT_LIMITS.trend_points) -> DataFrame:
    """`node_trend` for every listed node at once."""
    rows = newest_per_node(listed_history(history).select(*SERIES_COLUMNS), n)
    return rows.select("instance_id", "position", *_trend_values(rows))


def drop_repeated_points(history: DataFrame) -> DataFrame:
    """Drop a listed node's row whose time text equals that of its preceding row (by id).

    Only consecutive repeats go (A, A, B, A gives A, B, A); null times are always
    kept. The predecessor is found without gathering a node into one task.
    """
    rows = listed_history(history).select(*SERIES_COLUMNS)
    with_prev = with_previous(rows, ["instance_id"], ["id"], ["last_update_time"])
    t, p = F.col("last_update_time"), F.col("prev_last_update_time")
    repeat = F.col("prev_exists") & t.isNotNull() & p.isNotNull() & (t == p)
    return with_prev.where(~repeat).select(*SERIES_COLUMNS)


def pad_points(kept_points: DataFrame, slots: int, key: str = "instance_id") -> DataFrame:
    """Right-align each key's newest `slots` points (by id) into exactly `slots` chart slots.

    The points fill the right end oldest first; the left padding has an empty time
    label and null values. `points` is the real count on every row of the key.
    """
    rows = kept_points.withColumnRenamed(key, "instance_id") if key != "instance_id" else kept_points
    kept = newest_per_node(rows, slots)
    points = kept.select(
        "instance_id",
        (F.lit(slots) - F.col("kept") + F.col("position")).cast("int").alias("slot"),
        time_label("last_update_time").alias("time"),
        F.coalesce(F.col("avg_throughput"), F.lit(0.0)).alias("throughput"),
        F.coalesce(F.col("peak_vram_usage"), F.lit(0.0)).alias("peak_vram"),
        F.coalesce(F.col("avg_ttft_ms"), F.lit(0.0)).alias("ttft"),
        F.col("kept").alias("points"),
    )
    counts = points.where(F.col("slot") == F.lit(slots)).select("instance_id", "points")
    pads = counts.where(F.col("points") < F.lit(slots)).select(
        "instance_id",
        F.explode(F.sequence(F.lit(1), F.lit(slots) - F.col("points"))).alias("slot"),
        F.lit("").alias("time"),
        F.lit(None).cast("double").alias("throughput"),
        F.lit(None).cast("double").alias("peak_vram"),
        F.lit(None).cast("double").alias("ttft"),
        "points",
    )
    out = points.unionByName(pads)
    return out.withColumnRenamed("instance_id", key) if key != "instance_id" else out


def newest_kept_points(history: DataFrame, n: int, lookback: int = 4) -> DataFrame:
    """Rows `drop_repeated_points` keeps that are among each listed node's n newest kept.

    A row's fate depends only on its predecessor, so it is decided exactly within a
    node's newest `lookback * n + 1` rows (all but the oldest of them, which only
    serves as a predecessor). Those rows come from a per-node top-N that is limited
    before the shuffle. Only nodes whose decided suffix keeps fewer than n points
    (long runs of repeats) and that have older rows fall back to the full pass.
    """
    rows = listed_history(history).select(*SERIES_COLUMNS)
    m = lookback * n
    top = newest_per_node(rows, m + 1)
    by_node = Window.partitionBy("instance_id")
    prev = F.lag("last_update_time").over(by_node.orderBy("id"))
    t = F.col("last_update_time")
    repeat = (F.col("position") > F.lit(1)) & t.isNotNull() & prev.isNotNull() & (t == prev)
    complete = F.col("kept") <= F.lit(m)
    decided = top.withColumn("_repeat", repeat).where((F.col("position") > F.lit(1)) | complete)
    kept_count = F.sum(F.when(~F.col("_repeat"), F.lit(1)).otherwise(F.lit(0))).over(by_node)
    judged = decided.withColumn("_enough", (kept_count >= F.lit(n)) | complete).persist()
    try:
        short = judged.where(~F.col("_enough")).select(F.col("instance_id").alias("_short_id")).distinct()
        done = judged.where(F.col("_enough") & ~F.col("_repeat")).select(*SERIES_COLUMNS)
        if short.isEmpty():
            return done.checkpoint(eager=True)
        lagging = rows.join(short, F.col("instance_id") == F.col("_short_id"), "left_semi")
        rest = drop_repeated_points(lagging)
        return done.unionByName(rest.select(*SERIES_COLUMNS)).checkpoint(eager=True)
    finally:
        judged.unpersist()


def padded_series(history: DataFrame, slots: int = DEFAULT_LIMITS.chart_points) -> DataFrame:
    """Exactly `slots` right-aligned chart slots per listed node, from its newest
    de-duplicated history points."""
    return pad_points(newest_kept_points(history, slots), slots)


def with_first_poll(history: DataFrame, polls: DataFrame) -> DataFrame:
    """Rows stored by the last poll, with the newest batch stored at the first poll that found them (`_poll`)."""
    opened, closed = polls.agg(F.min("last_batch_id"), F.max("last_batch_id")).first()
    spans = with_previous(polls.select("poll_id", "last_batch_id"), [], ["last_batch_id", "poll_id"], ["last_batch_id"])
    since = F.col("prev_last_batch_id") + 1
    batches = spans.where(since <= F.col("last_batch_id")).select(
        F.explode(F.sequence(since, F.col("last_batch_id"))).alias("batch_id"), F.col("last_batch_id").alias("_poll")
    )
    stored = history.where(F.col("batch_id") <= F.lit(closed)).join(batches, "batch_id", "left")
    return stored.withColumn("_poll", F.coalesce("_poll", F.lit(opened)))


def polled_rows(history: DataFrame, polls: DataFrame, horizon: int) -> DataFrame:
    """Rows that some poll saw as their node's newest among the `horizon` newest, with the label `node`.

    A row is at its newest at the first poll after it was stored: if it isn't seen then,
    no later poll sees it. So each row is held only against the rows of the same poll.
    """
    newest_first = F.col("id").desc()
    seen = (
        with_first_poll(history, polls)
        .withColumn("_age", F.row_number().over(Window.partitionBy("_poll").orderBy(newest_first)))
        .where(F.col("_age") <= F.lit(horizon))
        .withColumn("node", node_label("instance_id", UNKNOWN_NODE_LABEL))
    )
    by_node = Window.partitionBy("_poll", "node").orderBy(newest_first)
    return seen.withColumn("_rank", F.row_number().over(by_node)).where("_rank = 1").drop("_poll", "_age", "_rank")


def live_chart_series(
    history: DataFrame,
    polls: DataFrame,
    slots: int = DEFAULT_LIMITS.chart_points,
    horizon: int = DEFAULT_LIMITS.live_horizon,
) -> DataFrame:
    """The live chart's series per node label, as the dashboard grows it over its polls.

    `polls` (poll_id, last_batch_id) says which batches were stored at each poll. At the
    first one the chart is preloaded with every listed node's `slots` newest rows; each
    poll then appends the live view's row of every node (blank ids labelled 'Unknown').
    A point whose time text repeats the series' previous point is skipped, and the
    newest `slots` points are shown right-aligned. Keyed by `node`; no polls, no series.
    """
    opened = polls.agg(F.min("last_batch_id")).first()[0]
    before = listed_history(history).where(F.col("batch_id") <= F.lit(opened))
    values = [c for c in SERIES_COLUMNS if c != "instance_id"]
    preload = newest_per_node(before.select(*SERIES_COLUMNS), slots).select(F.col("instance_id").alias("node"), *values)
    points = preload.unionByName(polled_rows(history, polls, horizon).select("node", *values)).dropDuplicates(["node", "id"])
    with_prev = with_previous(points, ["node"], ["id"], ["last_update_time"])
    t, p = F.col("last_update_time"), F.col("prev_last_update_time")
    repeat = F.col("prev_exists") & t.isNotNull() & p.isNotNull() & (t == p)
    kept = with_prev.where(~repeat).select("node", *[c for c in SERIES_COLUMNS if c != "instance_id"])
    return pad_points(kept, slots, key="node")


def current_gauges(
    series: DataFrame, slots: int = DEFAULT_LIMITS.chart_points, t: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Gauge readings from each node's right-most chart slot (its newest point).

    Throughput and TTFT are shown as whole numbers and VRAM at 1 dp; the bars are
    computed from the shown numbers. VRAM's bar is its own value, uncapped.
    """
    last = series.where(F.col("slot") == F.lit(slots))
    return last.select(
        "instance_id",
        round_half_up("throughput", 0).alias("throughput"),
        round_half_up("peak_vram", 1).alias("vram"),
        round_half_up("ttft", 0).alias("ttft"),
        F.col("points").alias("points_shown"),
    ).select(
        "instance_id", "throughput", "vram", "ttft",
        gauge_percent("throughput", t.gauge_full_throughput).alias("throughput_pct"),
        F.col("vram").alias("vram_pct"),
        gauge_percent("ttft", t.gauge_full_ttft).alias("ttft_pct"),
        "points_shown",
    )
