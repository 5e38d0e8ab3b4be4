"""Fleet hygiene checks that explain odd numbers on the dashboards.

* `clock_skew_by_node` — nodes whose clocks run ahead, or whose records land late.
  Times are compared as text everywhere (latest record, data span), so a node with
  its clock 8 hours ahead dominates "latest" figures; late records count in the
  batch that reads them, not the one they describe.
* `stale_nodes` — nodes that went quiet: known or listed nodes with no history in
  the last few minutes of batches, or never seen at all.
* `gpu_model_changes` — nodes whose history holds more than one GPU model. The
  summary reports the alphabetically greatest model, not the newest one.
* `ingest_quality_by_day` — per landing day, how upload files looked (empty,
  broken, arrays, JSON lines), how many records they gave, how many history can
  store and why the others were set aside, and how many bodies were uploaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.config import DEFAULT_THRESHOLDS, Thresholds
from fleetscope.functions.labels import is_local_datetime
from fleetscope.functions.numeric import exact_mean, exact_sum_aggs, half_up_quotient
from fleetscope.operators.screen import reject_reason
from fleetscope.operators.views import is_listed
from fleetscope.schema import TELEMETRY_SCHEMA
from fleetscope.sources.files import parse_listing


def event_epoch_micros(text: Column | str) -> Column:
    """Microseconds since the epoch of a plain local date-time text, read as UTC; null otherwise."""
    s = F.col(text) if isinstance(text, str) else text
    as_utc = F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 20), F.lit("Z"))
    return F.when(is_local_datetime(s), F.unix_micros(as_utc.try_cast("timestamp")))


def clock_skew_by_node(landed: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per node: records, records with a readable time, and the landing lag
    (landing time minus event time, seconds): min, max and half-up mean to 3 dp,
    with counts of late records (lag above `late_after_s`) and records from a clock
    ahead (lag below minus `ahead_after_s`)."""
    lag_us = F.unix_micros("file_modified") - event_epoch_micros("timestamp")
    rows = landed.select("instance_id", lag_us.alias("lag_us")).withColumn("lag_s", F.col("lag_us") / F.lit(1e6))
    stats = rows.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag_us").alias("timed_records"),
        F.count_if(F.col("lag_us") > F.lit(t.late_after_s * 1_000_000)).alias("late_records"),
        F.count_if(F.col("lag_us") < F.lit(-t.ahead_after_s * 1_000_000)).alias("ahead_records"),
        F.min("lag_us").alias("_min_us"),
        F.max("lag_us").alias("_max_us"),
        *exact_sum_aggs("lag_s", "_lag"),
    )
    return stats.select(
        "instance_id", "records", "timed_records", "late_records", "ahead_records",
        (F.col("_min_us") / F.lit(1e6)).alias("min_lag_s"),
        (F.col("_max_us") / F.lit(1e6)).alias("max_lag_s"),
        exact_mean("_lag", 3).alias("mean_lag_s"),
    )


def stale_nodes(
    history: DataFrame, known: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS, newest_batch: int | None = None
) -> DataFrame:
    """Every listed history node and every known node, with its last batch, how far
    behind the newest batch that is (batches and minutes, 1 dp), and whether it is
    silent: no row within the last `silent_after_batches` batches, or never seen.

    `newest_batch` may come from storage statistics; otherwise it is a scalar
    subquery over history."""
    newest = F.lit(newest_batch) if newest_batch is not None else history.agg(F.max("batch_id")).scalar()
    last = history.where(is_listed()).groupBy("instance_id").agg(F.max("batch_id").alias("last_batch_id"))
    k = known.select(F.col("instance_id").alias("_k_id"), F.lit(True).alias("known"))
    j = last.join(k, F.col("instance_id") == F.col("_k_id"), "full_outer")
    behind = (newest - F.col("last_batch_id")).cast("long")
    return j.select(
        F.coalesce(F.col("instance_id"), F.col("_k_id")).alias("instance_id"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.col("last_batch_id").isNotNull().alias("in_history"),
        "last_batch_id",
        behind.alias("batches_behind"),
        half_up_quotient(behind, F.lit(t.rows_per_minute), 1).alias("minutes_behind"),
        F.coalesce(behind > F.lit(t.silent_after_batches), F.lit(True)).alias("silent"),
    )


def gpu_model_changes(history: DataFrame) -> DataFrame:
    """Listed nodes seen with more than one GPU model (null is a model of its own):
    per (node, model) its first and last arrival id and row count, whether it is the
    model of the node's newest row, and whether the summary reports it."""
    per_model = history.where(is_listed()).groupBy("instance_id", "gpu_model").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("rows")
    )
    node = Window.partitionBy("instance_id")
    marked = per_model.select(
        "*",
        F.count(F.lit(1)).over(node).alias("_models"),
        F.max("last_id").over(node).alias("_newest"),
        F.max("gpu_model").over(node).alias("_reported"),
    )
    return marked.where(F.col("_models") > 1).select(
        "instance_id", "gpu_model", "first_id", "last_id", "rows",
        (F.col("last_id") == F.col("_newest")).alias("is_latest"),
        F.coalesce(F.col("gpu_model") == F.col("_reported"), F.lit(False)).alias("is_reported"),
    )


def body_shape(body: Column | str) -> Column:
    """How an upload body is laid out: empty, broken, array, lines (several JSON
    objects, one per line) or object."""
    b = F.col(body) if isinstance(body, str) else body
    blank = b.isNull() | b.rlike(r"^[ \t\r\n]*\z")
    parsed = F.from_json(b, T.ArrayType(TELEMETRY_SCHEMA))
    lines = F.filter(F.split(b, "\n"), lambda line: F.trim(line) != F.lit(""))
    object_lines = F.forall(
        lines, lambda line: F.ltrim(line).startswith("{") & F.from_json(line, TELEMETRY_SCHEMA).isNotNull()
    )
    return (
        F.when(blank, F.lit("empty"))
        .when(parsed.isNull(), F.lit("broken"))
        .when(F.ltrim(b).startswith("["), F.lit("array"))
        .when((F.size(lines) > 1) & object_lines, F.lit("lines"))
        .otherwise(F.lit("object"))
    )


def ingest_quality_by_day(listing: DataFrame) -> DataFrame:
    """Per UTC landing day of the upload listing: files by shape, records parsed,
    records history accepts or sets aside (by reason), and re-uploaded files (whose
    body an earlier-landed file already carried).

    Three aggregations keyed by day or by a digest of the body, each combined partially before its
    shuffle, so a body uploaded a great many times never gathers in one task; the
    per-day results are joined on the day.
    """
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modified") / F.lit(86400)).cast("int")).alias("day")
    files = listing.select(day, body_shape("body").alias("shape")).groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("shape") == "empty").alias("empty_files"),
        F.count_if(F.col("shape") == "broken").alias("broken_files"),
        F.count_if(F.col("shape") == "array").alias("array_files"),
        F.count_if(F.col("shape") == "lines").alias("lines_files"),
    )
    records = parse_listing(listing).select(day, reject_reason().alias("reason")).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "missing_id").alias("missing_id"),
        F.count_if(F.col("reason") == "too_long").alias("too_long"),
    )
    first_day = F.min_by(F.col("day"), F.struct("modified", "path")).alias("day")
    body = F.sha2(F.col("body").cast("binary"), 256).alias("body")  # whole bodies are not shuffled
    firsts = listing.select(body, "modified", "path", day).groupBy("body").agg(first_day)
    originals = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("_originals"))
    out = files.join(records, "day", "left").join(originals, "day", "left")
    return out.select(
        "day", "files", "empty_files", "broken_files", "array_files", "lines_files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "accepted", "missing_id", "too_long")],
        (F.col("files") - F.coalesce(F.col("_originals"), F.lit(0))).cast("long").alias("reuploaded_files"),
    )
