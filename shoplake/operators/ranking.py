"""Ranking operators: top-k with ties, and positions in a total order.

``global_position`` numbers rows 1..N in a sort order without a window over
the whole table: a window without ``partitionBy`` would funnel every row
through one task. Instead rows are range-partitioned and sorted, each
partition counts its rows, and each row's position is its partition's offset
plus its index inside the partition.
"""

from __future__ import annotations

import decimal
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is at least the k-th largest, so ties can give more than k rows.

    Planned as a rank filter, which Spark turns into a per-partition group limit
    before the single-partition sort: only about k rows per partition move.
    """
    w = Window.orderBy(F.desc_nulls_last(value))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


def position_where(df: DataFrame, eligible: Column, order_cols: list[Column], name: str = "position") -> DataFrame:
    """1-based position of eligible rows in ``order_cols``; null for the others.

    For small results such as chart labels (one row per city or category).
    """
    w = Window.partitionBy(eligible).orderBy(*order_cols)
    return df.withColumn(name, F.when(eligible, F.row_number().over(w)))


def global_position(df: DataFrame, order_cols: list[Column], name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order_cols`` order, a 64-bit number.

    Rows tied on every sort column get distinct, arbitrary positions, so give a
    total order when positions must be repeatable. The range-partitioned rows
    are checkpointed so partition contents stay fixed between the count and
    the numbering; only one small row per partition reaches the driver.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["count"]) for r in ordered.groupBy("_pid").count().collect())
    ahead = [(pid, total - count) for (pid, count), total in zip(counts, itertools.accumulate(n for _, n in counts))]
    offsets = spark.createDataFrame(ahead, "_pid int, _ahead long")
    # monotonically_increasing_id is (partition index << 33) + row index within the partition.
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    placed = ordered.join(offsets, "_pid").withColumn(name, F.col("_ahead") + index_in_partition + 1)
    return placed.drop("_pid", "_mid", "_ahead")


def values_at_ranks(df: DataFrame, column: str, ranks: list[int]) -> list:
    """The values at the given 1-based ranks of ``column`` in ascending order; it holds no nulls.

    Equal values are counted first, so a value that most rows share is one row in
    its range. Only the values asked for and a count per range reach the driver.
    """
    counts = df.groupBy(F.col(column).alias("value")).count()
    ranges = counts.repartitionByRange("value").withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = sorted((r["_range"], r["size"]) for r in ranges.groupBy("_range").agg(F.sum("count").alias("size")).collect())
    ends = list(itertools.accumulate(size for _, size in sizes))
    found = {}
    for (number, size), end in zip(sizes, ends, strict=True):
        inside = [rank for rank in ranks if end - size < rank <= end]
        if inside:
            upto = F.sum("count").over(Window.partitionBy("_range").orderBy("value")) + (end - size)
            rows = ranges.where(F.col("_range") == number).withColumn("upto", upto)
            hit = F.array(*map(F.lit, inside))
            rows = rows.withColumn("ranks", F.filter(hit, lambda r: (r <= F.col("upto")) & (r > F.col("upto") - F.col("count"))))
            found |= {rank: r["value"] for r in rows.where(F.size("ranks") > 0).collect() for rank in r["ranks"]}
    return [found[rank] for rank in ranks]


def values_at_shares(df: DataFrame, column: str, percents: list[int]) -> list:
    """For each percentage, the smallest value of ``column`` that is still needed to reach it.

    Values are added from the largest down until they make up that part of the sum
    of all. ``column`` is a decimal; only positive values count, and without any
    each result is null. As in :func:`values_at_ranks`, equal values are added
    first, and only one sum per range and the values asked for reach the driver.
    """
    sums = df.where(F.col(column) > 0).groupBy(F.col(column).alias("value")).agg(F.sum(column).alias("amount"))
    ranges = sums.repartitionByRange(F.desc("value")).withColumn("_range", F.spark_partition_id()).checkpoint()
    amounts = sorted((r["_range"], r["amount"]) for r in ranges.groupBy("_range").agg(F.sum("amount").alias("amount")).collect())
    found = []
    with decimal.localcontext(prec=60, rounding=decimal.ROUND_CEILING):
        ends = list(itertools.accumulate(amount for _, amount in amounts))
        targets = [(ends[-1] * percent / 100).quantize(ends[-1]) for percent in percents] if ends else []
        offsets = [end - amount for end, (_, amount) in zip(ends, amounts, strict=True)]
    for target in targets:
        at = next(i for i, end in enumerate(ends) if end >= target)
        number = amounts[at][0]
        larger = F.sum("amount").over(Window.partitionBy("_range").orderBy(F.desc("value"))) - F.col("amount")
        inside = ranges.where(F.col("_range") == number).withColumn("larger", larger)
        found.append(inside.where(F.col("larger") < F.lit(target) - F.lit(offsets[at])).agg(F.min("value")).first()[0])
    return found or [None] * len(percents)
