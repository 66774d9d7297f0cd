"""Whole-table row numbering and exact quantiles without a single-task window.

A window without ``partitionBy`` sends every row to one task, and Spark's
exact ``percentile`` keeps each group's values in one task's memory.  Both
break when one group holds a large share of the rows.  Quantiles come from
counts per distinct value instead.  To number rows in a given order, they are
range-partitioned on the sort key (sampling splits hot ranges), sorted
within each partition and checkpointed to shared storage, so partition
contents are fixed.  A row's global position is then the number of rows in
earlier partitions plus its place in its own partition; only one count per
partition travels to the driver-free offset table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.runtime import checkpoint_dir


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def global_index(
    df: DataFrame,
    order: Sequence[Column],
    idx_col: str = "_idx",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``idx_col``: each row's 0-based position in the order ``order``.

    Rows that tie on ``order`` get distinct, consecutive positions in an
    unspecified order.  The sorted rows are checkpointed (a reliable
    checkpoint, so a lost executor does not lose them).
    """
    checkpoint_dir(df.sparkSession)
    n_parts = _partition_count(df, partitions)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    pid = F.spark_partition_id()
    local = ranged.withColumns({
        "_pid": pid,
        "_local": F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33),
    })
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_off")
    )
    # One row per partition: a bound set by the partition count, not the data.
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(idx_col, F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )


def _range_of(value: Column) -> Column:
    """An integer that never falls as ``value`` rises: 256 steps per doubling, so few values share one."""
    size = F.floor(F.least(F.greatest(F.log2(F.abs(value)), F.lit(-1100.0)), F.lit(1100.0)) * 256).cast("int") + 300_000
    return F.when(value == 0, 0).when(F.isnan(value), 1_000_000).when(value > 0, size).otherwise(-size)


def join_groups(rows: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join one row per group to the group's rows, a null key matching a null key."""
    renamed = stats.withColumnsRenamed({c: f"_s_{c}" for c in keys})
    same = reduce(Column.__and__, [rows[c].eqNullSafe(renamed[f"_s_{c}"]) for c in keys])
    return rows.join(renamed, same).drop(*[f"_s_{c}" for c in keys])


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct non-null values per group: ``count``, ``before`` (smaller ones) and ``n`` (all of the group).

    Equal values are counted before anything is shuffled, so one that most rows
    share is a single row.  A group's values are ranked by range of values, and
    only the counts per range come together.
    """
    keys = list(group_cols)
    counted = (
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("count"))
        .withColumn("_range", _range_of(F.col(value_col)))
    )
    below = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("count").alias("_held")).select(
        *keys, "_range", F.coalesce(F.sum("_held").over(below), F.lit(0)).alias("_below"),
        F.sum("_held").over(Window.partitionBy(*keys)).alias("n"),
    )
    within = Window.partitionBy(*keys, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counted.withColumn("_smaller", F.coalesce(F.sum("count").over(within), F.lit(0)))
    return join_groups(ranked, ranges, [*keys, "_range"]).select(
        *keys, value_col, "count", (F.col("_below") + F.col("_smaller")).alias("before"), "n"
    )


def quantiles(ranks: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles (linear interpolation at ``1 + (n - 1) p``) from :func:`value_ranks`.

    Returns the group columns, ``n`` and one column per entry of ``probs``.
    """
    found, out = [], []
    for name, p in probs.items():
        place = F.lit(1.0) + (F.col("n") - 1).cast("double") * F.lit(float(p))
        for end, rank in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            holds = (F.col("before") < rank) & (rank <= F.col("before") + F.col("count"))
            found.append(F.max(F.when(holds, F.col(value_col))).alias(f"_{end}_{name}"))
        low, high = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append((low + (place - F.floor(place)) * (high - low)).alias(name))
    return ranks.groupBy(*group_cols, "n").agg(*found).select(*group_cols, "n", *out)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact, interpolated quantiles of ``value_col`` per group."""
    return quantiles(value_ranks(df, group_cols, value_col), group_cols, value_col, probs)


def dense_numbers(df: DataFrame, col: str) -> DataFrame:
    """Number distinct rows 1, 2, ... in an order that their hash sets.

    Rows are numbered within 1,024 parts, whose sizes then shift the numbers.
    """
    key = F.xxhash64(*df.columns)
    parts = df.withColumns({"_key": key, "_part": F.shiftright(key, 54)})
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("_part").orderBy("_key", *df.columns))
    return parts.withColumn("_within", within).join(F.broadcast(sizes), "_part").select(
        *df.columns, (F.col("_before") + F.col("_within")).alias(col)
    )
