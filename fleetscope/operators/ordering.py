"""Row positions and predecessors without pulling a group into one task.

`row_number()` over a window needs every row of a partition key in one task, and
with no key at all the whole input lands in a single partition. A hot node can
hold a large share of history, so ordered results here are numbered the way a
distributed sort works instead:

1. range-partition on (keys, order) with an explicit partition count, so a hot
   key is split across several contiguous ranges and the count is never coalesced;
2. sort within each range and take `monotonically_increasing_id()`, whose upper
   bits are the range number and lower bits the row's index inside it, and
   checkpoint the result;
3. count rows per (key, range) - at most ranges + keys rows - and turn the counts
   into offsets with a window over that small table;
4. join the offsets back (AQE broadcasts them once it sees their real size).

The range bounds come from sampling, so the numbered ranges are checkpointed
(written to the cluster's checkpoint folder) before the counts and the join read
them: both then see the same ranges, and a lost executor recomputes nothing
upstream. The order must be total within a key (end it with a unique column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _numbered_ranges(df: DataFrame, sort: Sequence[Column], ranges: int) -> DataFrame:
    """`df` in sorted ranges: adds each row's `_range` and its `_idx` inside it, checkpointed."""
    checkpoint_root(df.sparkSession)
    numbered = df.repartitionByRange(ranges, *sort).sortWithinPartitions(*sort).withColumn("_rid", F.monotonically_increasing_id())
    return (
        numbered.withColumn("_range", F.shiftright("_rid", 33))
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_rid")
        .checkpoint(eager=True)
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    name: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based long position of each row within its `keys` group, by `order`."""
    keys = list(keys)
    ranged = _numbered_ranges(df, _cols(keys) + _cols(order), ranges or _ranges(df))
    blocks = ranged.groupBy(*keys, "_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        F.col("_range").alias("_b_range"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        "_first",
    )
    cond = [F.col("_range") == F.col("_b_range")] + [
        F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys
    ]
    joined = ranged.join(blocks, cond, "inner")
    pos = F.col("_before") + F.col("_idx") - F.col("_first") + F.lit(1)
    return joined.withColumn(name, pos).drop(
        "_range", "_idx", "_before", "_first", "_b_range", *[f"_b_{k}" for k in keys]
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add the `values` of each row's immediate predecessor within its key, by `order`.

    A row finds its predecessor within its own range of the key; only the first row of a
    range takes the last one of the key's range before, from a table of one row for each
    key and range. So a hot key is spread over tasks and the rows are never joined with
    themselves. The first row of a key gets nulls, and `prefix + "exists"` tells it apart
    from a predecessor whose values are null.
    """
    keys = list(keys)
    ranged = _numbered_ranges(df, _cols(keys) + _cols(order), _ranges(df))
    row = F.struct(*values)
    carried = (
        ranged.groupBy(*keys, "_range").agg(F.max_by(row, "_idx").alias("_last"))
        .withColumn("_carried", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_range")))
        .select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_range").alias("_b_range"), "_carried")
    )
    near = ranged.withColumn("_near", F.lag(row).over(Window.partitionBy(*keys, "_range").orderBy("_idx")))
    cond = [F.col("_range") == F.col("_b_range")] + [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    joined = near.join(carried, cond).withColumn("_prev", F.coalesce("_near", "_carried"))
    return joined.select(
        *df.columns,
        *[F.col("_prev")[v].alias(prefix + v) for v in values],
        F.col("_prev").isNotNull().alias(prefix + "exists"),
    )


def with_running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], flag: str, name: str = "running") -> DataFrame:
    """Add how many rows of the key, from its first one to the row itself, have `flag`.

    Rows are counted within their own range of the key and carried on from the ranges
    before it, so a hot key is spread over tasks.
    """
    keys = list(keys)
    ranged = _numbered_ranges(df, _cols(keys) + _cols(order), _ranges(df))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*keys, "_range").agg(F.count_if(F.col(flag)).alias("_n")).select(
        *[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_range").alias("_b_range"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    near = ranged.withColumn("_near", F.count_if(F.col(flag)).over(Window.partitionBy(*keys, "_range").orderBy("_idx")))
    cond = [F.col("_range") == F.col("_b_range")] + [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    return near.join(carried, cond).select(*df.columns, (F.col("_near") + F.col("_before")).alias(name))


def top_rows_positioned(
    df: DataFrame, order: Sequence[Column | str], n: int, name: str = "position"
) -> DataFrame:
    """The first `n` rows by `order`, with their 1-based position.

    The limit runs as a distributed top-k (each task keeps its own n best), so
    only n rows per task meet in the final merge; numbering them is then cheap.
    """
    top = df.orderBy(*_cols(order)).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))
