"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into equally filled ranges, a row's ranges are a cell of a
grid, and a Hilbert curve visits the grid so that neighbours on the curve are
neighbours in every column. Runs of the curve become shards, so a filter on any
of the columns needs to open only a few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import checkpoint_root


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells, one row of coordinates below 2**bits each."""
    axes = cells.astype(np.int64).T.copy()
    for at in range(bits - 1, 0, -1):
        low = (1 << at) - 1
        for axis in axes:
            upper = (axis >> at & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    turned = np.zeros_like(axes[-1])
    for at in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> at & 1, (1 << at) - 1, 0)
    axes ^= turned
    position = np.zeros_like(turned)
    for at in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | axis >> at & 1
    return position


def ordered_number(column: Column, low: str, high: str) -> Column:
    """A number that sorts as the strings between ``low`` and ``high`` do, from the seven bytes after what all of them begin with."""
    a, b = (low or "").encode(), (high or "").encode()
    shared = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), shared + 1, 7)), 14, "0"), 16, 10).cast("long")


def curve_position(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    """Each row's place on the curve, with range borders taken from all rows."""
    text = [d for d in dimensions if isinstance(docs.schema[d].dataType, T.StringType)]
    ends = docs.agg(*[f(d).alias(f"{f.__name__}_{d}") for d in text for f in (F.min, F.max)]).first() if text else {}
    numbers = {
        d: F.coalesce(ordered_number(F.col(d), ends[f"min_{d}"], ends[f"max_{d}"]) if d in text else F.col(d).cast("double"), F.lit(0))
        for d in dimensions
    }
    shares = [i / 2**bits for i in range(1, 2**bits)]
    borders = docs.agg(*[F.percentile_approx(n, shares, 2000).alias(d) for d, n in numbers.items()]).first()

    @F.pandas_udf("long")
    def position(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells.to_numpy()), bits)) if len(cells) else pd.Series([], dtype="int64")

    def cell(dimension: str) -> Column:
        border = F.array(*[F.lit(b) for b in borders[dimension] or [0]])
        return F.size(F.filter(border, lambda b: b < numbers[dimension]))

    return position(F.array(*[cell(d) for d in dimensions]))


def shard_rows(
    docs: DataFrame,
    *,
    shards: int,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    bits: int = 5,
    key: str = "doc_id",
    overhead: int = 16,
    whole_rows: bool = False,
) -> DataFrame:
    """Cuts the curve into ``shards`` runs whose row counts differ by one at most.

    Returns ``key``, size (UTF-8 bytes of the text plus ``overhead``), text_crc32,
    curve (place on the curve), shard and slot (place in the shard, without gaps).
    Rows of one cell follow their text's checksum and then ``key``, so equal texts
    lie together. A null text counts as empty and a null dimension as the lowest.
    Repeated rows each get a slot. With fewer rows than shards some stay empty.
    ``whole_rows`` adds all columns of ``docs`` as the struct ``row``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        curve_position(docs, dimensions, bits).alias("curve"),
        *[F.struct(*docs.columns).alias("row")] * whole_rows,
    )
    order = ["curve", "text_crc32", "key"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("nth"))
        .checkpoint()
    )
    ahead, total = [], 0
    for part, count in sorted(ordered.groupBy("part").count().collect()):
        ahead.append((part, total))
        total += count
    ranked = ordered.join(F.broadcast(spark.createDataFrame(ahead, "part int, ahead long")), "part")
    placed = with_places(ranked.withColumn("rank", F.col("ahead") + F.col("nth")), total, shards)
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "curve", "shard", "slot", *["row"] * whole_rows)


def with_places(ranked: DataFrame, total: int, shards: int) -> DataFrame:
    """Adds the shard and the slot in it to rows that have a ``rank`` below ``total``."""
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", F.expr(f"cast(cast(rank as bigint) * {shards} div {max(total, 1)} as int)")).withColumn("slot", F.col("rank") - first)


def write_shards(docs: DataFrame, path: str, *, shards: int, **options: object) -> None:
    """Writes whole rows to a folder per shard, in slot order, so each file covers a small range of every dimension.

    ``options`` are those of :func:`shard_rows`. Every row is written once, also where ids repeat.
    """
    placed = shard_rows(docs, shards=shards, whole_rows=True, **options).select("row", F.col("shard").alias("shard_no"), "slot")
    ordered = placed.repartitionByRange("shard_no", "slot").sortWithinPartitions("shard_no", "slot")
    ordered.select("row.*", "shard_no").write.partitionBy("shard_no").parquet(path)
