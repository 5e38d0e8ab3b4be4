"""Which VRAM incidents a dashboard showed that polls now and then and sees only the newest rows.

A poll sees the newest rows among all batches stored by then. Of the rows stored between two
polls, only the newest can ever be seen, so every poll brings a bounded number of rows. Days
are then replayed side by side, each starting with the newest rows of the days before it.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_LIMITS, DEFAULT_THRESHOLDS, UNKNOWN_NODE_KEY, Thresholds
from fleetscope.functions.labels import node_label
from fleetscope.operators.archive import BATCHES_PER_DAY
from fleetscope.operators.ordering import with_running_count
from fleetscope.operators.series import with_first_poll

_ROW = "id bigint, node string, instance_id string, batch_id bigint, alert boolean"


def _carried(horizon: int) -> Callable:
    """What each day starts with, from the newest rows of every day: few rows a day, however large the fleet."""

    def carry(newest: pd.DataFrame) -> pd.DataFrame:
        out, seen = [], newest.iloc[:0]
        for day, rows in newest.sort_values("day").groupby("day"):
            out.append(seen.assign(day=day))
            seen = pd.concat([seen, rows]).nlargest(horizon, "id")
        return pd.concat(out)

    return carry


def _replay(horizon: int) -> Callable:
    """The alerts that each poll of a day showed."""

    def replay(stored: pd.DataFrame, carried: pd.DataFrame) -> pd.DataFrame:
        out, seen = [], carried.drop(columns="day")
        for poll, rows in stored.sort_values("poll").groupby("poll"):
            seen = pd.concat([seen, rows[seen.columns]]).nlargest(horizon, "id")
            newest = seen.drop_duplicates("node")
            out.append(newest.loc[newest["alert"], ["instance_id", "batch_id"]].assign(poll=poll))
        return pd.concat(out) if out else pd.DataFrame({"instance_id": [], "batch_id": [], "poll": []})

    return replay


def shown_alerts(history: DataFrame, polls: DataFrame, horizon: int = DEFAULT_LIMITS.live_horizon, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """(instance_id, batch_id, polls_shown, first_shown) of every row that some poll showed as an alert."""
    times = polls.groupBy(F.col("last_batch_id").alias("poll")).agg(F.count("*").alias("polls"), F.min("polled_at").alias("polled_at"))
    rows = with_first_poll(history, polls).select(
        "id", node_label("instance_id", UNKNOWN_NODE_KEY).alias("node"), "instance_id", "batch_id",
        F.coalesce(F.col("peak_vram_usage") >= t.vram_alert_pct, F.lit(False)).alias("alert"), F.col("_poll").alias("poll"),
    )
    # Polls at which nothing new was stored still show what they see.
    empty = times.join(rows.select("poll").distinct(), "poll", "left_anti").select(
        F.lit(-(2**62)).alias("id"), F.lit("").alias("node"), F.lit("").alias("instance_id"), F.col("poll").alias("batch_id"), F.lit(False).alias("alert"), "poll"
    )
    newest = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("id")))
    rows = rows.withColumn("age", newest("poll")).where(F.col("age") <= horizon).drop("age").unionByName(empty)
    rows = rows.withColumn("day", F.floor(F.col("poll") / BATCHES_PER_DAY))
    by_day = rows.withColumn("age", newest("day")).where(F.col("age") <= horizon).drop("age", "poll")
    carried = by_day.groupBy().applyInPandas(_carried(horizon), f"{_ROW}, day bigint")
    shown = rows.groupBy("day").cogroup(carried.groupBy("day")).applyInPandas(_replay(horizon), "instance_id string, batch_id bigint, poll bigint")
    return shown.join(times, "poll").groupBy("instance_id", "batch_id").agg(F.sum("polls").alias("polls_shown"), F.min("polled_at").alias("first_shown"))


def alert_coverage(incidents: DataFrame, shown: DataFrame) -> DataFrame:
    """Per incident, how many polls showed it, when the first did, and how many seconds after its start.

    An alert belongs to the last incident of its node that began by then: they are counted
    along the node's batches, so that a node with many incidents isn't joined with itself.
    """
    starts = incidents.select("instance_id", F.col("first_batch_id").alias("batch_id"), "last_batch_id", F.lit(True).alias("starts"))
    events = starts.unionByName(shown.where("instance_id != ''").withColumn("starts", F.lit(False)), allowMissingColumns=True)
    numbered = with_running_count(events, ["instance_id"], ["batch_id", F.desc("starts")], "starts", "incident")
    found = numbered.groupBy("instance_id", "incident").agg(
        F.min("batch_id").alias("first_batch_id"), F.max("last_batch_id").alias("last_batch_id"),
        F.coalesce(F.sum("polls_shown"), F.lit(0)).alias("polls_shown"), F.min("first_shown").alias("first_shown"),
    )
    late = F.floor((F.unix_micros("first_shown") - F.col("first_batch_id") * DEFAULT_LIMITS.batch_seconds * 1_000_000) / 1_000_000)
    return found.select("instance_id", "first_batch_id", "last_batch_id", "polls_shown", "first_shown", late.alias("delay_s"))
