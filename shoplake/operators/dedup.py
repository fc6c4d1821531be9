"""Key resolution: first row per key, and first-come acceptance over several keys.

Both operators are written to survive skew. A key held by a third of all rows
is reduced by a partial (map-side) aggregate before any shuffle, and the only
joins are against one row per key, which adaptive execution splits when one
key's partition is far larger than the rest. No window is partitioned by a
data key, so no single key's rows ever have to sit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: list[str], order_by: str = "line_no") -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order_by``.

    Runs as an aggregate of ``min(struct(order_by, ...))``, so each map task
    keeps only its first row per key before the shuffle. Rows whose ``order_by``
    ties are copies, so whichever wins holds the same values.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.min(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, F.col(f"_first.{order_by}"), *[F.col(f"_first.{c}") for c in others])


def first_come_accept(
    rows: DataFrame,
    id_col: str,
    seq_col: str,
    key_cols: list[str],
    checkpoint: bool = True,
) -> DataFrame:
    """Rows accepted by a first-come rule over several keys.

    Going through ``rows`` by ascending ``seq_col``, a row is accepted when none
    of its non-null ``key_cols`` values is held by an already accepted row; a
    rejected row claims nothing. The result is that sequential outcome, computed
    in rounds rather than row by row (a parallel greedy maximal independent set):

    1. each still-open row that holds the smallest ``seq`` in every one of its
       key groups is accepted, since every earlier row sharing one of its keys
       has already been rejected;
    2. each open row sharing a key with a row just accepted is rejected;
    3. repeat until no row is open.

    Rows that share no key value with another row are accepted up front, so
    the rounds only see the contested rows.

    The smallest open row is always accepted, so every round settles at least
    one row and the loop ends; on real data a few rounds settle everything.
    Each round's open rows are checkpointed to the shared checkpoint folder, so
    a round's winners are derived from one checkpoint, lineage stays short and
    a lost executor recomputes one round only.

    Returns ``id_col`` and ``seq_col`` of the accepted rows.
    """
    cols = list(dict.fromkeys([id_col, seq_col, *key_cols]))
    # A row sharing no key value with any other row is accepted whatever the
    # order; only rows in a contested key group go through the rounds.
    flagged = rows.select(*cols)
    for k in key_cols:
        sizes = rows.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias(f"_n_{k}"))
        flagged = flagged.join(sizes, on=k, how="left")
    contested = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"_n_{k}") > 1, F.lit(False)) for k in key_cols])
    flagged = flagged.withColumn("_contested", contested)
    if checkpoint:
        flagged = flagged.checkpoint(eager=True)
    accepted_parts: list[DataFrame] = [flagged.where(~F.col("_contested")).select(*dict.fromkeys([id_col, seq_col]))]
    open_rows = flagged.where(F.col("_contested")).select(*cols)
    while not open_rows.isEmpty():
        scored = open_rows
        for k in key_cols:
            mins = open_rows.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(seq_col).alias(f"_min_{k}"))
            scored = scored.join(mins, on=k, how="left")
        is_first = reduce(
            lambda a, b: a & b,
            [F.col(k).isNull() | (F.col(f"_min_{k}") == F.col(seq_col)) for k in key_cols],
        )
        winners = scored.where(is_first).select(*cols)
        accepted_parts.append(winners.select(*dict.fromkeys([id_col, seq_col])))

        remaining = open_rows.join(winners.select(id_col), on=id_col, how="left_anti")
        for k in key_cols:
            taken = winners.where(F.col(k).isNotNull()).select(k).distinct()
            remaining = remaining.join(taken, on=k, how="left_anti")
        open_rows = remaining.select(*cols)
        if checkpoint:
            open_rows = open_rows.checkpoint(eager=True)
    return reduce(DataFrame.unionByName, accepted_parts)
