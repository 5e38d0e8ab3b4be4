"""Reading the monitor's tables.

Tables live as Parquet under a data folder, one `<name>.parquet` per table, or in
the history store and snapshot tables this package writes. History can also be
read from a JDBC database in parallel ranges of `batch_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from fleetscope.session import session_conf


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def open_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Open a Parquet table, listing its folders with at most one task per core.

    A store partitioned into many folders is listed by a Spark job with one task per
    folder by default; more tasks than cores only add scheduling overhead.
    """
    cores = str(max(1, spark.sparkContext.defaultParallelism))
    with session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores):
        return spark.read.parquet(path)


def parquet_column_stats(spark: SparkSession, path: str, column: str):
    """Min, max and row count of a Parquet column, read from file footers.

    Runs through the DataSource V2 Parquet scan with aggregate pushdown, settings
    scoped to this one query, so no data page is read. Returns a Row (lo, hi, rows).
    """
    v1 = spark.conf.get("spark.sql.sources.useV1SourceList", "")
    without_parquet = ",".join(x for x in v1.split(",") if x.strip().lower() != "parquet")
    with session_conf(spark, "spark.sql.sources.useV1SourceList", without_parquet), \
            session_conf(spark, "spark.sql.parquet.aggregatePushdown", "true"):
        return spark.read.parquet(path).agg(
            F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(F.lit(1)).alias("rows")
        ).first()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """History rows from Parquet, in the stored column order and types.

    Parquet splits by file and row group, so tasks read disjoint slices in parallel;
    filters on `batch_id` or `instance_id` are pushed into the scan.
    """
    df = open_parquet(spark, path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])


def read_history_ranges(spark: SparkSession, path: str, ranges: int, block_width: int | None = None) -> DataFrame:
    """History from Parquet as `ranges` parallel scans, each over one range of `batch_id`.

    The bounds come from the column's min and max, answered from file footers;
    each range's filter is pushed into its scan, so it
    reads only the row groups - and, in a store partitioned by batch blocks
    (`block_width` batches each), only the block folders - that overlap the range.
    """
    base = open_parquet(spark, path)
    bounds = parquet_column_stats(spark, path, "batch_id")
    if bounds is None or bounds["lo"] is None or ranges <= 1:
        return read_history(spark, path)
    lo, hi = int(bounds["lo"]), int(bounds["hi"]) + 1
    step = max(1, -(-(hi - lo) // ranges))
    parts = []
    for start in range(lo, hi, step):
        end = min(start + step, hi)
        cond = (F.col("batch_id") >= F.lit(start)) & (F.col("batch_id") < F.lit(end))
        if block_width:
            block = F.col("batch_block")
            cond = cond & (block >= F.lit(start // block_width)) & (block <= F.lit((end - 1) // block_width))
        parts.append(base.where(cond))
    # Rows without a batch number belong to no range; keep them whole all the same.
    parts.append(base.where(F.col("batch_id").isNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int,
) -> DataFrame:
    """History from a JDBC table, read in `num_partitions` parallel ranges of `batch_id`.

    The bounds come from one small min/max query, so each range query reads an
    equal slice of batch numbers and the scan never funnels through one connection.
    """
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN(batch_id) AS lo, MAX(batch_id) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    df = spark.read.jdbc(
        url,
        table,
        column="batch_id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
    return df.select(*[F.col(c) for c in HISTORY_COLUMNS])
