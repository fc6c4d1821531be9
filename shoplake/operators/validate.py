"""Row validation driven by a :class:`~shoplake.spec.TableSpec`.

A load decides, for every input row, whether it is accepted or which rule
rejects it first. The rules, in the order they are tried:

``type``
    a non-blank value that does not parse into its column's type;
``foreign_key``
    a key that no accepted parent row holds (null included);
``not_null``
    a required value that is missing;
``enum``
    a value outside its column's allowed list;
``existing_key``
    a key already held by a row stored by an earlier load;
``primary_key`` / ``unique``
    a key held by an earlier accepted row of the same load.

Every rule is a column expression or an equi-join against one row per key, so
the whole decision is one distributed plan per table; the only loop is the
first-come key resolution of :func:`shoplake.operators.dedup.first_come_accept`
for tables with several unique keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import (
    clean_text,
    first_failing,
    parse_count,
    parse_day_first,
    parse_decimal,
    parse_year_first,
)
from shoplake.operators.dedup import first_come_accept
from shoplake.spec import ColumnSpec, TableSpec

RULE_ORDER = ("type", "foreign_key", "not_null", "enum", "existing_key", "primary_key", "unique")


def typed_value(col: ColumnSpec) -> Column:
    """The stored value of one raw column."""
    raw = F.col(col.name)
    if col.kind == "id":
        return raw.try_cast("bigint")
    if col.kind == "text":
        return clean_text(raw)
    if col.kind == "count":
        return parse_count(raw, "int")
    if col.kind == "day_first":
        return parse_day_first(raw)
    if col.kind == "year_first":
        return parse_year_first(raw)
    if col.kind == "decimal":
        return parse_decimal(raw, col.precision, col.scale)
    raise ValueError(f"unknown column kind {col.kind!r}")


def type_failed(col: ColumnSpec) -> Column:
    """True when the raw value is present but does not parse into the column's type."""
    if col.kind == "text":
        return F.lit(False)
    if col.kind == "id":
        return F.col(col.name).isNotNull() & typed_value(col).isNull()
    return clean_text(F.col(col.name)).isNotNull() & typed_value(col).isNull()


def typed_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed columns of the spec plus ``_type_col``, the first column that is present but fails to parse.

    Keeps ``line_no`` and ``_load_no`` (the load a row belongs to). Each value is
    parsed once, and the check reads the result.
    """
    parsed = [c for c in spec.columns if c.kind != "text"]
    present = {c.name: F.col(c.name) if c.kind == "id" else clean_text(F.col(c.name)) for c in parsed}
    typed = rows.select(
        "line_no",
        "_load_no",
        *[typed_value(c).alias(c.name) for c in spec.columns],
        *[value.isNotNull().alias(f"_has_{name}") for name, value in present.items()],
    )
    fails = first_failing([(name, F.col(f"_has_{name}") & F.col(name).isNull()) for name in present])
    return typed.select("line_no", "_load_no", *spec.column_names, fails.alias("_type_col"))


def with_foreign_key_check(typed: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``_fk_col``: the first foreign-key column whose value no parent row holds.

    ``parents`` maps each foreign-key column to a frame of the parent's accepted
    keys (one row per key) with the ``load_no`` that stored it; a parent only
    counts for rows of the same or a later load. Each check is a left join on
    the key, which adaptive execution splits when a key is hot on the child side.
    Rows stream past the parent keys, so they need no sorting.
    """
    out = typed
    checks = []
    for j, fk in enumerate(spec.foreign_keys):
        p = parents[fk.column].select(
            F.col(fk.parent_column).alias(f"_pk{j}"), F.col("load_no").alias(f"_pl{j}")
        ).hint("shuffle_hash")
        out = out.join(p, out[fk.column] == p[f"_pk{j}"], "left")
        ok = F.col(f"_pk{j}").isNotNull() & (F.col(f"_pl{j}") <= F.col("_load_no"))
        checks.append((fk.column, ~ok))
    out = out.withColumn("_fk_col", first_failing(checks))
    return out.drop(*[f"_pk{j}" for j in range(len(spec.foreign_keys))], *[f"_pl{j}" for j in range(len(spec.foreign_keys))])


def not_null_failure(spec: TableSpec) -> Column:
    """The first required column (foreign keys excluded: they fail as foreign_key) that is null."""
    fk_cols = {fk.column for fk in spec.foreign_keys}
    return first_failing([(c.name, F.col(c.name).isNull()) for c in spec.columns if c.required and c.name not in fk_cols])


def enum_failure(spec: TableSpec) -> Column:
    """The first enum column whose present value is outside its allowed list."""
    return first_failing(
        [(c, F.col(c).isNotNull() & ~F.col(c).isin(*values)) for c, values in spec.enums.items()]
    )


def key_columns(spec: TableSpec) -> list[tuple[str, Column, str]]:
    """(internal name, key expression, reported column) for the primary key and each unique key."""
    pk = spec.primary_key
    pk_expr = F.col(pk[0]) if len(pk) == 1 else F.struct(*[F.col(c) for c in pk])
    keys = [("_k0", pk_expr, pk[0])]
    keys += [(f"_k{j + 1}", F.col(u), u) for j, u in enumerate(spec.unique)]
    return keys


def resolve_keys(cands: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """Key-stage rejects of a table with several unique keys, among rows that passed every other rule.

    Rows are taken in ``(_load_no, line_no)`` order. A row whose key is held by a
    row stored earlier (``stored``) is an ``existing_key`` reject; the rest are
    resolved first-come over all keys, a rejected row claiming nothing. Returns
    ``line_no, _key_rule, _key_col`` for the rejected rows only.
    """
    keys = key_columns(spec)
    names = [k for k, _, _ in keys]
    rows = cands.select(
        "line_no", "_load_no", F.struct("_load_no", "line_no").alias("_seq"), *[e.alias(k) for k, e, _ in keys]
    )
    rejected_parts = []
    if stored is not None:
        flagged = rows
        for k, e, _ in keys:
            held = stored.select(e.alias(k)).where(F.col(k).isNotNull()).distinct().withColumn(f"_held{k}", F.lit(True))
            flagged = flagged.join(held, on=k, how="left")
        held_col = first_failing([(rep, F.col(f"_held{k}").isNotNull()) for k, _, rep in keys])
        flagged = flagged.withColumn("_held_col", held_col)
        rejected_parts.append(
            flagged.where(F.col("_held_col").isNotNull()).select(
                "line_no", F.lit("existing_key").alias("_key_rule"), F.col("_held_col").alias("_key_col")
            )
        )
        rows = flagged.where(F.col("_held_col").isNull()).select(rows.columns)

    accepted = first_come_accept(rows, "line_no", "_seq", names).select("line_no")
    holders = rows.join(accepted, on="line_no", how="left_semi")
    losers = rows.join(accepted, on="line_no", how="left_anti")
    labelled = losers
    for k, _, _ in keys:
        h = holders.where(F.col(k).isNotNull()).select(
            k, F.col("_seq").alias(f"_hs{k}"), F.col("_load_no").alias(f"_hl{k}")
        )
        labelled = labelled.join(h, on=k, how="left")
    clash = {k: F.coalesce(F.col(f"_hs{k}") < F.col("_seq"), F.lit(False)) for k in names}
    earlier_load = {k: clash[k] & (F.col(f"_hl{k}") < F.col("_load_no")) for k in names}
    existing_col = first_failing([(rep, earlier_load[k]) for k, _, rep in keys])
    unique_col = first_failing([(rep, clash[k]) for k, _, rep in keys[1:]])
    rule = (
        F.when(existing_col.isNotNull(), F.lit("existing_key"))
        .when(clash["_k0"], F.lit("primary_key"))
        .otherwise(F.lit("unique"))
    )
    column = F.when(existing_col.isNotNull(), existing_col).when(clash["_k0"], F.lit(keys[0][2])).otherwise(unique_col)
    rejected_parts.append(labelled.select("line_no", rule.alias("_key_rule"), column.alias("_key_col")))
    return reduce(DataFrame.unionByName, rejected_parts)


def shared_keys(typed: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """The primary keys that several rows hold, stored rows included; ``_stored`` tells if an earlier load holds the key."""
    key = list(spec.primary_key)
    holders = typed.select(*key, F.lit(False).alias("_held"))
    if stored is not None:
        holders = holders.unionByName(stored.select(*key, F.lit(True).alias("_held")))
    keys = holders.groupBy(*key).agg(F.count("*").alias("_holders"), F.max("_held").alias("_stored"))
    return keys.where(F.col("_holders") > 1).drop("_holders")


def settle_shared_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds ``_key_rule`` and ``_key_col`` to rows that share their primary key with others (see :func:`shared_keys`).

    The first row of each key, joined once, decides all others: they repeat a key
    of their own load or one that an earlier load holds.
    """
    key = list(spec.primary_key)
    valid = F.col("_pre_rule").isNull()
    firsts = rows.where(valid).groupBy(*key).agg(F.min(F.struct("_load_no", "line_no")).alias("_first"))
    late = valid & (F.col("_stored") | (F.col("_first") < F.struct("_load_no", "line_no")))
    earlier_load = F.col("_stored") | (F.col("_first._load_no") < F.col("_load_no"))
    rule = F.when(earlier_load, "existing_key").otherwise("primary_key")
    return rows.join(firsts, on=key, how="left").select(
        *rows.columns, F.when(late, rule).alias("_key_rule"), F.when(late, F.lit(key[0])).alias("_key_col")
    )


@contextmanager
def validated(
    rows: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
    stored: DataFrame | None = None,
    foreign_key_rejects: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Decides every row of one table's load, and keeps the verdicts while the ``with`` block uses them.

    ``rows`` are raw feed rows with ``line_no`` and ``_load_no``. Foreign keys are
    checked against ``parents`` (see :func:`with_foreign_key_check`), or, when
    ``foreign_key_rejects`` is given (``line_no, _fk_col`` of rows already dropped
    by a raw-feed cascade), that verdict is used and ranks before every other rule.

    Gives the typed columns plus ``line_no``, ``_load_no``, ``rule`` and
    ``column_name`` (both null for an accepted row). Rows are cached, never
    written: what an executor takes with it is computed again from the feed and
    from earlier loads, which a load does not change.
    """
    t = typed = typed_rows(rows, spec)
    fk_first = foreign_key_rejects is not None
    if fk_first:
        t = t.join(foreign_key_rejects.select("line_no", "_fk_col"), on="line_no", how="left")
    elif spec.foreign_keys:
        t = with_foreign_key_check(t, spec, parents or {})
    else:
        t = t.withColumn("_fk_col", F.lit(None).cast("string"))
    t = t.withColumn("_nn_col", not_null_failure(spec)).withColumn("_enum_col", enum_failure(spec))
    order = [("foreign_key", "_fk_col"), ("type", "_type_col")] if fk_first else [("type", "_type_col"), ("foreign_key", "_fk_col")]
    order += [("not_null", "_nn_col"), ("enum", "_enum_col")]
    first_rule = first_failing([(name, F.col(col).isNotNull()) for name, col in order])
    t = t.withColumn("_pre_rule", first_rule).withColumn("_pre_col", F.coalesce(*[F.col(c) for _, c in order]))
    t = t.drop("_type_col", "_fk_col", "_nn_col", "_enum_col")
    verdict = [F.coalesce("_pre_rule", "_key_rule").alias("rule"), F.coalesce("_pre_col", "_key_col").alias("column_name")]
    columns = ["line_no", "_load_no", *spec.column_names]
    if spec.unique:
        kept = t = t.persist()
        keyed = t.join(resolve_keys(t.where(F.col("_pre_rule").isNull()), spec, stored), on="line_no", how="left")
        settled = decided = keyed.select(*columns, *verdict).persist()
    else:
        # Few rows share their key. Only they are compared; all others are decided by now.
        shared = shared_keys(typed, spec, stored).hint("shuffle_hash")
        t = t.join(shared, on=list(spec.primary_key), how="left")
        # Spark compresses each cached column, which takes longer than parsing. A struct is kept as it is.
        apart = ["line_no", "_load_no", "_pre_rule", "_pre_col", "_stored"]
        kept = t.select(*apart, F.struct(*spec.column_names).alias("_values")).persist()
        kept.count()  # the two parts below would else each compute the rows they read
        t = kept.select(*apart, "_values.*")
        settled = settle_shared_keys(t.where(F.col("_stored").isNotNull()), spec).select(*columns, *verdict).persist()
        alone = t.where(F.col("_stored").isNull())
        decided = alone.select(*columns, F.col("_pre_rule").alias("rule"), F.col("_pre_col").alias("column_name")).unionByName(settled)
    try:
        yield decided
    finally:
        settled.unpersist()
        kept.unpersist()
