"""How likely a node is to reach VRAM alert level, learned from its past.

A node's share of past batches at alert level is drawn towards that of its GPU model, and
the model's towards the fleet's, as if each had been watched for a few more batches that
behaved like the larger group. So a node with a long past goes by its own, and one that
was never seen by its model's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_THRESHOLDS, Thresholds
from fleetscope.operators.archive import BATCHES_PER_DAY

#: Batches of the larger group's behaviour that count towards a smaller one's.
BORROWED_BATCHES = 5


def _drawn(alerts: str, rows: str, towards: Column) -> Column:
    seen = F.coalesce(rows, F.lit(0))
    return (F.coalesce(alerts, F.lit(0)) + BORROWED_BATCHES * towards) / (seen + BORROWED_BATCHES)


def with_alert(history: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rows that report a peak, with whether it is at `alert` level."""
    return history.where("peak_vram_usage is not null").withColumn("alert", F.col("peak_vram_usage") >= t.vram_alert_pct)


def split_newest_day(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(earlier, newest): the rows before the newest batch's UTC day, and those of that day."""
    newest = rows.agg(F.max("batch_id")).first()[0] or 0
    start = newest // BATCHES_PER_DAY * BATCHES_PER_DAY
    return rows.where(F.col("batch_id") < start), rows.where(F.col("batch_id") >= start)


def with_risk(rows: DataFrame, past: DataFrame) -> DataFrame:
    """`rows` (instance_id, gpu_model, ...) with the `risk` of an alert, from 0 to 1, as `past` rows tell it.

    Without a past nothing can be said, and no rows are returned.
    """
    totals = [F.count_if("alert").alias("alerts"), F.count("*").alias("seen")]
    alerts, seen = past.agg(*totals).first()
    if not seen:
        return rows.withColumn("risk", F.lit(0.0)).limit(0)
    models = past.groupBy(F.col("gpu_model").alias("model")).agg(*totals).withColumnsRenamed({"alerts": "model_alerts", "seen": "model_seen"})
    nodes = past.groupBy("instance_id").agg(*totals).withColumnsRenamed({"alerts": "node_alerts", "seen": "node_seen"})
    known = rows.join(nodes, "instance_id", "left").join(models, F.col("gpu_model").eqNullSafe(F.col("model")), "left")
    model_share = _drawn("model_alerts", "model_seen", F.lit(alerts / seen))
    return known.select(*rows.columns, _drawn("node_alerts", "node_seen", model_share).alias("risk"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast, and that of giving every row the true share of alerts."""
    alert = F.col("alert").cast("double")
    return forecast.agg(F.count("*").alias("rows"), F.avg((F.col("risk") - alert) ** 2).alias("error"), F.var_pop(alert).alias("constant_error"))


def next_day(rows: DataFrame) -> DataFrame:
    """Each node's risk on the day after the newest one, with its newest GPU model."""
    nodes = rows.groupBy("instance_id").agg(F.max_by("gpu_model", "id").alias("gpu_model"))
    return with_risk(nodes, rows)
