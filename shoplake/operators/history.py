"""States of a row over time, as later drops correct it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_history(rows: DataFrame, keys: list[str], state: Column) -> DataFrame:
    """Every ``state`` that a key has had, with the drop it began in and the drop that replaced it.

    A drop's last row for a key is the key's state in that drop; a drop that repeats
    the state before it adds no row. Rows are first reduced to one per key and drop,
    so the windows only see as many rows per key as there are drops. Rows with a null
    key are left out.
    Columns: the keys, from_batch, to_batch (null for the latest) and ``state``.
    """
    named = rows.dropna(subset=keys)
    per_drop = named.groupBy(*keys, "batch_no").agg(F.max(F.struct("line_no", state.alias("state")))["state"].alias("state"))
    by_drop = Window.partitionBy(*keys).orderBy("batch_no")
    changes = per_drop.withColumn("before", F.lag("state").over(by_drop)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(*keys, F.col("batch_no").alias("from_batch"), F.lead("batch_no").over(by_drop).alias("to_batch"), "state")


def state_in_drop(batch: Column) -> Column:
    """Whether a state of :func:`state_history` was the one that held in drop ``batch``."""
    return (F.col("from_batch") <= batch) & (F.col("to_batch").isNull() | (F.col("to_batch") > batch))
