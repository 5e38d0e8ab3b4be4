"""Writing the monitor's tables.

History store
    Parquet partitioned by `batch_block` (a run of consecutive batch numbers,
    an hour of 5-second batches by default). One folder per micro-batch would
    flood the file system with tiny files; a block keeps files large while still
    pruning reads by batch. Writes are idempotent by `batch_id`: batches not yet
    stored are appended; if any incoming batch is already stored (a replay or a
    rerun), the touched blocks are rebuilt from their other batches plus the new
    rows and replaced with a dynamic partition overwrite. The rebuild is
    checkpointed first, so the write never reads the folder it replaces.

Snapshot tables
    The node summary and the known-node set are replaced whole. Each publish
    writes a new version folder, and readers take the newest one whose write has
    finished (Spark marks it with _SUCCESS last). Nothing is ever replaced, so they
    see the old or the new table on any file system, never a missing or partial one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from fleetscope.sources import fs
from fleetscope.sources.tables import open_parquet, read_history, read_history_ranges

BLOCK = "batch_block"
# 720 batches of 5 seconds: one hour of history per partition folder.
BATCHES_PER_BLOCK = 720


def batch_block(batch_id: Column | str, batches_per_block: int = BATCHES_PER_BLOCK) -> Column:
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.call_function("div", b, F.lit(batches_per_block)).cast("long")


def history_exists(spark: SparkSession, path: str) -> bool:
    """Whether the store holds any block (dynamic overwrites write no _SUCCESS marker)."""
    return any(n.startswith(f"{BLOCK}=") for n in fs.list_names(spark, path))


def read_history_store(spark: SparkSession, path: str, ranges: int | None = None) -> DataFrame:
    """History rows of a store written by `write_history` (block column dropped),
    optionally as `ranges` parallel block-pruned scans of batch_id ranges."""
    if not history_exists(spark, path):
        # Nothing stored yet (or only empty writes): an empty history.
        return spark.createDataFrame([], HISTORY_SCHEMA)
    if ranges:
        return read_history_ranges(spark, path, ranges, BATCHES_PER_BLOCK)
    return read_history(spark, path)


def read_history_batches(spark: SparkSession, path: str, after: int, through: int) -> DataFrame:
    """History rows of batches in (after, through], reading only the block folders
    that can hold them."""
    if not history_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    lo_block, hi_block = (after + 1) // BATCHES_PER_BLOCK, through // BATCHES_PER_BLOCK
    rows = open_parquet(spark, path).where(
        (F.col(BLOCK) >= F.lit(lo_block)) & (F.col(BLOCK) <= F.lit(hi_block))
        & (F.col("batch_id") > F.lit(after)) & (F.col("batch_id") <= F.lit(through))
    )
    return rows.select(*HISTORY_COLUMNS)


# Most bytes one writer task should take on.
TARGET_TASK_BYTES = 128 * 1024 * 1024
# What a history row takes in memory, roughly.
ROW_BYTES = 256


def _write_blocks(df: DataFrame, path: str, mode: str, blocks: int) -> None:
    spark = df.sparkSession
    cores = max(1, spark.sparkContext.defaultParallelism)
    by_size = -(-df.count() * ROW_BYTES // TARGET_TASK_BYTES)
    # Each task writes its blocks' files one after another, so spread the blocks over
    # the cores; and never give a task more than TARGET_TASK_BYTES of rows. Range
    # partitioning keeps each task's rows in few, contiguous blocks and splits a block
    # that holds a hot burst. Within a block, rows are sorted by node so a node filter
    # skips row groups by their statistics.
    tasks = max(1, min(blocks, cores), by_size)
    (
        df.repartitionByRange(tasks, BLOCK, "batch_id")
        .sortWithinPartitions(BLOCK, "instance_id", "id")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BLOCK)
        .parquet(path)
    )


def write_history(
    new_rows: DataFrame, path: str, batches_per_block: int = BATCHES_PER_BLOCK, first_delivery: bool = False
) -> None:
    """Store history rows so that a batch delivered again replaces its rows.

    `first_delivery=True` states that none of the batches can be stored yet (the
    caller has just numbered them), which skips the replay check. The rows are read
    more than once (range bounds, replay check, write), so they are persisted for
    the duration of the call instead of being recomputed.
    """
    spark = new_rows.sparkSession
    new = new_rows.select(*HISTORY_COLUMNS).withColumn(BLOCK, batch_block("batch_id", batches_per_block))
    new = new.persist()
    try:
        # The touched blocks (one per hour of batches) are few: they size the write and,
        # as literals, prune the stored folders, so a micro-batch never scans the store.
        blocks = [r[0] for r in new.select(BLOCK).distinct().collect()]
        if not history_exists(spark, path):
            _write_blocks(new, path, "overwrite", len(blocks))
            return
        if first_delivery:
            _write_blocks(new, path, "append", len(blocks))
            return
        stored = open_parquet(spark, path).where(F.col(BLOCK).isin(blocks))
        covered = new.select(BLOCK, "batch_id").distinct()
        replay = not stored.join(covered, [BLOCK, "batch_id"], "left_semi").isEmpty()
        if not replay:
            _write_blocks(new, path, "append", len(blocks))
            return
        others = stored.join(covered, [BLOCK, "batch_id"], "left_anti")
        rebuilt = others.select(*HISTORY_COLUMNS, BLOCK).unionByName(new).checkpoint(eager=True)
        _write_blocks(rebuilt, path, "overwrite", len(blocks))
    finally:
        new.unpersist()


def append_batch(rows: DataFrame, path: str, number: int, batches_per_block: int = BATCHES_PER_BLOCK) -> None:
    """Store the history rows of one micro-batch that has just got its number, as one file.

    Its rows come in one partition, sorted by node, from `batch_history`, and can't be stored
    yet; so they need neither be counted nor compared with the store, and cost a single write.
    """
    folder = f"{path.rstrip('/')}/{BLOCK}={number // batches_per_block}"
    rows.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)


def publish_snapshot(df: DataFrame, table_dir: str, schema: StructType | None = None) -> str:
    """Replace a snapshot table whole; returns the new version folder name."""
    spark = df.sparkSession
    out = df
    if schema is not None:
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    out.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/{version}")
    return version


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The folder name of a snapshot table's newest complete version."""
    for name in sorted(fs.list_names(spark, table_dir), reverse=True):
        if name.startswith("v") and "_SUCCESS" in fs.list_names(spark, f"{table_dir.rstrip('/')}/{name}"):
            return name
    return None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current version of a snapshot table, or None before its first publish."""
    version = latest_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{version}") if version else None


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table (landed telemetry, quarantine)."""
    df.write.mode("append").parquet(path)


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON object per line from a text column."""
    df.select(column).write.mode("overwrite").text(path)


def write_history_jdbc(new_rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append history rows to a JDBC table so that a batch delivered again replaces its rows.

    The batch ids the rows cover (a handful per micro-batch) are deleted first in one
    statement per thousand ids, then the rows are appended by the executors in
    parallel. A failure between the two steps leaves the batch missing until its
    replay writes it again.
    """
    spark = new_rows.sparkSession
    rows = new_rows.select(*HISTORY_COLUMNS).persist()
    try:
        batches = [r[0] for r in rows.select("batch_id").distinct().collect()]
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in properties:
            jvm.java.lang.Class.forName(properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            for i in range(0, len(batches), 1000):
                chunk = batches[i:i + 1000]
                stmt = conn.createStatement()
                stmt.executeUpdate(f"DELETE FROM {table} WHERE batch_id IN ({', '.join(str(int(b)) for b in chunk)})")
                stmt.close()
        finally:
            conn.close()
        rows.write.jdbc(url, table, mode="append", properties=properties)
    finally:
        rows.unpersist()


def replace_summary_jdbc(summary: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a JDBC summary table's rows, keeping the table and its declared schema
    (truncate, not drop and recreate)."""
    (
        summary.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties)
    )
