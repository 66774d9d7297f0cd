"""A uniform random shuffle of documents into shards of exact size.

Partitions and shards are linked by a communication matrix: how many rows of
each partition go to each shard, drawn from the multivariate hypergeometric
law that a uniform shuffle of all rows would follow.  Every partition permutes
its rows and deals them out by its line of the matrix, the rows are exchanged
once, and every shard permutes what it received.  Shard sizes are exact, and
no task sees more than its own partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one shard that are ordered together.
ORDERED = 50_000


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows of each partition (lines) for each shard (columns)."""
    random, total = np.random.default_rng(seed), sum(rows)
    left = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for k, need in enumerate(rows):
        rest = sum(left)
        for shard in range(shards):
            rest -= left[shard]
            taken = hypergeometric(random, left[shard], rest, need)
            matrix[k, shard] = taken
            left[shard] -= taken
            need -= taken
    return matrix


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows out of ``good + bad`` are good, for populations of any size.

    The odds of neighbouring counts have a simple ratio.  Multiplied outwards
    from the likeliest count, for ten standard deviations to both sides, these
    ratios give all odds that a double can tell from zero.
    """
    low, high, total = max(0, drawn - bad), min(drawn, good), good + bad
    if low == high:
        return low
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    reach = 30 + int(10 * (drawn * (good / total) * (bad / total) * ((total - drawn) / (total - 1))) ** 0.5)
    up = np.arange(mode, min(high, mode + reach), dtype=np.float64)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=np.float64)
    rising = np.cumprod((good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1)))
    falling = np.cumprod(down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1)))
    odds = np.cumsum(np.concatenate([falling[::-1], [1.0], rising]))
    return mode - len(down) + int(np.searchsorted(odds, random.random() * odds[-1], side="right"))


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (the row's place there, from 0).

    Shard sizes differ by one row at most, and every order of the rows over
    shards and slots is as likely.  ``docs`` must be read from storage or a
    checkpoint, so that its partitions hold the same rows whenever a task is
    run again.  Nulls are values like others, equal rows each have a place of
    their own, and an empty table stays empty.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    # The columns of docs stay in one struct, so their names can't clash with those used here.
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    order = F.xxhash64(F.lit(seed), "row")
    counted = {row[0]: row[1] for row in docs.groupBy(F.spark_partition_id()).count().collect()}
    parts = sorted(counted)
    ends = np.cumsum(communication_matrix([counted[p] for p in parts], shards, seed), axis=1)
    # One short row per partition: 100 bytes each, 100 MB for a million partitions.
    matrix = spark.createDataFrame([(p, e.tolist()) for p, e in zip(parts, ends)], "_part int, _ends array<long>")

    dealt = docs.withColumn("_order", order).sortWithinPartitions("_order").withColumn("_at", F.monotonically_increasing_id())
    dealt = (
        dealt.withColumn("_part", F.shiftright("_at", 33).cast("int")).join(F.broadcast(matrix), "_part")
        .withColumn("shard", F.expr("size(filter(_ends, e -> e <= (_at & 8589934591)))"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "_order"))
        .withColumn("_bucket", F.pmod("_order", F.lit(1 + sum(counted.values()) // (shards * ORDERED))))
        .drop("_part", "_ends", "_at")
    )
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "_bucket").count().select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_bucket").orderBy("_order")
    return (
        dealt.withColumn("slot", F.row_number().over(within).cast("long")).join(F.broadcast(first), ["shard", "_bucket"])
        .withColumn("slot", F.col("slot") - 1 + F.col("_first")).select(
            *[F.col(f"row.`{c}`").alias(c) for c in columns], "shard", "slot"
        )
    )
