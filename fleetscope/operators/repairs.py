"""Repairs of what nodes sent or history stored: node ids in several spellings, records
quarantined for their id, and nodes that fall behind their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_LIMITS, Limits
from fleetscope.operators.rollup import GROUP_KEYS, landing_batch_id, rollup_landed
from fleetscope.operators.screen import accepted_telemetry, reject_reason

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def node_key(instance_id: Column | str) -> Column:
    """What all spellings of a node id have in common: no white space around it, "-" for every dash, a-z for A-Z."""
    trimmed = F.regexp_replace(instance_id, r"(?U)^\s+|\s+\z", "")
    return F.translate(F.regexp_replace(trimmed, r"\p{Pd}", "-"), _UPPER, _UPPER.lower())


def spellings(history: DataFrame) -> DataFrame:
    """(stored_id, instance_id, rows) of every id in history: the node's id is its most frequent
    spelling, or the first of equally frequent ones. Blank ids stay as they are."""
    ids = history.groupBy(F.col("instance_id").alias("stored_id")).agg(F.count("*").alias("rows")).withColumn("key", node_key("stored_id"))
    best = ids.where("key != ''").groupBy("key").agg(F.min(F.struct(-F.col("rows"), "stored_id")).alias("best"))
    named = ids.join(best, "key", "left")
    return named.select("stored_id", F.coalesce("best.stored_id", "stored_id").alias("instance_id"), "rows")


def with_one_id_per_node(history: DataFrame, names: DataFrame) -> DataFrame:
    """History under the ids that `spellings` chose; `stored_id` keeps each row's id as it was."""
    rows = history.withColumnRenamed("instance_id", "stored_id")
    joined = rows.join(names.select("stored_id", "instance_id"), "stored_id")
    return joined.select(*history.columns, "stored_id")


def _recovery(limits: Limits) -> tuple[Column, Column]:
    """The node id that a record's upload file names, and whether the record is rejected now but can be stored under it."""
    iid = F.col("instance_id")
    unusable = F.coalesce((iid == "") | (F.length(iid) > limits.max_text_len), F.lit(True))
    named = F.regexp_extract("source_file", rf"(?s)^raw_logs/log_(.{{1,{limits.max_text_len}}})_[0-9]+\.json\z", 1)
    return named, unusable & (F.coalesce(named, F.lit("")) != "")


def recovered_telemetry(landed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Records rejected for a missing or overlong node id, with the id from their upload file's name.

    Left out are those whose file's name holds no usable id, and those that history could
    not store for another reason.
    """
    named, can = _recovery(limits)
    return landed.where(can).withColumn("instance_id", named).where(reject_reason(limits).isNull())


def unrecovered_telemetry(landed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """All other records, with their ids as they landed."""
    named, can = _recovery(limits)
    renamed = landed.withColumn("_landed_id", F.col("instance_id")).withColumn("_can", can).withColumn("instance_id", F.when(can, named).otherwise(F.col("instance_id")))
    return renamed.where(~F.col("_can") | reject_reason(limits).isNotNull()).withColumn("instance_id", F.col("_landed_id")).select(*landed.columns)


def rebuilt_batches(landed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """History rows of every batch in which a recovered record landed, and how many each row covers (`recovered`)."""
    batch = landing_batch_id("file_modified", limits)
    found = recovered_telemetry(landed, limits)
    counts = found.withColumn("batch_id", batch).groupBy(*GROUP_KEYS).agg(F.count("*").alias("recovered"))
    touched = landed.withColumn("batch_id", batch).join(counts.select("batch_id").distinct(), "batch_id", "left_semi").select(*landed.columns)
    rows = rollup_landed(accepted_telemetry(touched, limits).unionByName(recovered_telemetry(touched, limits)), limits=limits)
    counts = counts.select(*(F.col(k).alias(f"_{k}") for k in GROUP_KEYS), "recovered")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in GROUP_KEYS]
    return rows.join(counts, same, "left").select(*rows.columns, F.coalesce("recovered", F.lit(0)).cast("long").alias("recovered"))


def throughput_against_peers(accepted: DataFrame) -> DataFrame:
    """Per node and GPU model, its mean throughput and what other nodes reach in its place.

    A record's peers are the records of other nodes with the same model and number of
    active requests; records without peers don't count. `ratio` is below 1 for a node
    that is slower than its peers, and null if those deliver nothing.
    """
    used = accepted.dropna(subset=["gpu_model", "active_requests", "throughput_tokens_s"])
    load = ["gpu_model", "active_requests"]
    own = used.groupBy("instance_id", *load).agg(F.count("*").alias("n"), F.sum("throughput_tokens_s").alias("tokens"))
    every = own.groupBy(*load).agg(F.sum("n").alias("all_n"), F.sum("tokens").alias("all_tokens"))
    peers = own.join(every, load).where("all_n > n").withColumn("expected", (F.col("all_tokens") - F.col("tokens")) / (F.col("all_n") - F.col("n")))
    nodes = peers.groupBy("instance_id", "gpu_model").agg(
        F.sum("n").alias("records"), (F.sum("tokens") / F.sum("n")).alias("avg_throughput"), (F.sum(F.col("expected") * F.col("n")) / F.sum("n")).alias("expected_throughput")
    )
    return nodes.withColumn("ratio", F.try_divide("avg_throughput", "expected_throughput"))
