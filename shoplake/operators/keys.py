"""Foreign-key filters over raw feed rows.

Membership is a ``left_semi`` join: it never multiplies rows however often a key
repeats on the parent side, and a null key matches nothing. The cascade applies
the eight checks in dependency order, so a dropped parent drops its children.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import first_failing
from shoplake.spec import TABLES


def keep_if_parent_exists(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose ``column`` value occurs in ``parent[parent_column]``."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, child[column] == keys["_parent_key"], "left_semi")


def foreign_key_flags(child: DataFrame, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Adds ``_fk_col``: the first checked column whose value the parent does not hold.

    ``checks`` lists ``(column, parent_frame, parent_column)`` in declared order.
    Parent keys are made distinct first, so the left joins never multiply rows.
    A task holds its share of these keys and streams the child rows past them, so a
    key that very many rows refer to takes no more memory than any other.
    """
    out = child
    conds = []
    for j, (column, parent, parent_column) in enumerate(checks):
        keys = (
            parent.select(F.col(parent_column).alias(f"_fkey{j}"))
            .where(F.col(f"_fkey{j}").isNotNull())
            .distinct()
            .withColumn(f"_fhit{j}", F.lit(True))
            .hint("shuffle_hash")
        )
        out = out.join(keys, out[column] == keys[f"_fkey{j}"], "left")
        conds.append((column, F.col(f"_fhit{j}").isNull()))
    out = out.withColumn("_fk_col", first_failing(conds))
    return out.drop(*[f"_fkey{j}" for j in range(len(checks))], *[f"_fhit{j}" for j in range(len(checks))])


def cascade_flags(feed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Applies every foreign-key check to raw feed rows in load order.

    ``feed`` maps stored table names to raw rows. Returns, per stored table, the
    rows with ``_fk_col`` (null when kept); a child is checked against the
    parent's kept rows only.
    """
    kept: dict[str, DataFrame] = {}
    flagged: dict[str, DataFrame] = {}
    for spec in TABLES:
        if spec.name not in feed:
            continue
        rows = feed[spec.name]
        if spec.foreign_keys:
            checks = [(fk.column, kept[fk.parent], fk.parent_column) for fk in spec.foreign_keys]
            f = foreign_key_flags(rows, checks)
        else:
            f = rows.withColumn("_fk_col", F.lit(None).cast("string"))
        flagged[spec.name] = f
        kept[spec.name] = f.where(F.col("_fk_col").isNull())
    return flagged


def fk_cascade(feed: dict[str, DataFrame]) -> DataFrame:
    """Kept rows of the cascade as ``(table_name, line_no)``, all nine tables together."""
    flagged = cascade_flags(feed)
    parts = [
        f.where(F.col("_fk_col").isNull()).select(F.lit(name).alias("table_name"), "line_no")
        for name, f in flagged.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def fk_drop_report(feed: dict[str, DataFrame]) -> DataFrame:
    """Rows per table before and after the cascade and how many it dropped."""
    flagged = cascade_flags(feed)
    parts = [
        f.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_before"),
            F.count(F.when(F.col("_fk_col").isNull(), 1)).alias("rows_after"),
        )
        for name, f in flagged.items()
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("dropped", F.col("rows_before") - F.col("rows_after"))
