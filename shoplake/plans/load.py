"""Loading the feed into the stored tables.

A load validates each table's rows (see :mod:`shoplake.operators.validate`)
parents first, appends the accepted rows, logs every rejected row with its
first failing rule, and records rows read and accepted per table. Three ways
to run it:

* :func:`load_feed` loads the whole feed as one batch (a full load). Keys that
  earlier loads stored are rejected, so a second run over the same feed adds
  nothing.
* ``compat=True`` reproduces the original loader's order: foreign keys are
  filtered on the raw batch before any other check, so children of a parent
  rejected for another reason get in as orphans.
* :func:`load_drops` loads the monthly drops in ``batch_no`` order, each drop
  checked against what earlier drops stored. All pending drops are decided in
  one distributed pass ordered by ``(batch_no, line_no)``: a row's key is taken
  by the first accepted row in that order, which is exactly what loading the
  drops one after another gives, and a foreign key only counts a parent stored
  by the same or an earlier drop.

Each load's rows go to partition ``load_no`` of every table, written with
dynamic partition overwrite, and the load log is written last. A stopped run is
rerun under the same load number and replaces whatever it left behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.keys import cascade_flags
from shoplake.operators.validate import validated
from shoplake.plans.store import LOAD_LOG, REJECT_LOG, TableStore
from shoplake.sources.csv import read_csv_feed
from shoplake.sources.feed import read_feed
from shoplake.spec import TABLES, TableSpec, with_parents

TABLES_AT_ONCE = 4


def read_feed_tables(spark: SparkSession, feed_dir: str, specs: list[TableSpec]) -> dict[str, DataFrame]:
    """Raw feed rows per stored table name."""
    return {s.name: read_feed(spark, feed_dir, s.feed) for s in specs}


def load_tables(
    store: TableStore,
    feed: dict[str, DataFrame],
    load_no: Column,
    loads: list[int],
    specs: list[TableSpec] | None = None,
    compat: bool = False,
) -> list[tuple[str, int, int, int]]:
    """Validates and stores each table of ``feed`` in load order.

    ``load_no`` gives each row's load number (a literal for a full load, the
    drop for drop-by-drop loading) and ``loads`` lists them in order. Rows
    stored by loads below the first are the earlier loads every key is checked
    against; what the store holds of ``loads`` themselves is replaced. Returns
    ``(table_name, load_no, rows_read, rows_accepted)`` per table and load.
    """
    specs = specs or [s for s in TABLES if s.name in feed]
    store.create_tables()
    rows = {name: df.withColumn("_load_no", load_no.cast("int")) for name, df in feed.items()}
    first_load = loads[0]
    fk_flags = cascade_flags(rows) if compat else None
    has_earlier = any(n < first_load for n in store.completed_loads())
    log_writes = Lock()

    def load_table(spec: TableSpec) -> list[tuple[str, int, int, int]]:
        parents = {fk.column: store.read(fk.parent, with_load=True) for fk in spec.foreign_keys}
        stored = store.read(spec.name, before=first_load) if has_earlier else None
        fk_rejects = fk_flags[spec.name].where(F.col("_fk_col").isNotNull()) if compat else None
        with validated(rows[spec.name], spec, parents, stored, fk_rejects) as decided:
            accepted = F.col("rule").isNull()
            per_load = decided.groupBy("_load_no").agg(F.count("*").alias("read"), F.count_if(accepted).alias("accepted"))
            counts = [(spec.name, r["_load_no"], r["read"], r["accepted"]) for r in per_load.collect()]
            n_read, n_accepted = (sum(c[i] for c in counts) for i in (2, 3))
            stored_rows = decided.where(accepted).select(*spec.column_names, F.col("_load_no").alias("load_no"))
            store.write(spec.name, stored_rows, loads, n_rows=n_accepted)
            rejected = decided.where(~accepted).select(
                "line_no", "rule", "column_name", F.col("_load_no").alias("load_no"), F.lit(spec.name).alias("table_name")
            )
            with log_writes:
                store.write(REJECT_LOG, rejected, loads, spec.name, n_rows=n_read - n_accepted)
        return counts

    counts: list[tuple[str, int, int, int]] = []
    with ThreadPoolExecutor(max_workers=TABLES_AT_ONCE) as pool:
        for level in parents_first(specs):
            counts += chain.from_iterable(pool.map(load_table, level))
    return counts


def parents_first(specs: list[TableSpec]) -> Iterator[list[TableSpec]]:
    """The tables in groups that can load side by side, each after the groups with its parents."""
    waiting = list(specs)
    while waiting:
        names = {s.name for s in waiting}
        yield [s for s in waiting if not any(fk.parent in names for fk in s.foreign_keys)]
        waiting = [s for s in waiting if any(fk.parent in names for fk in s.foreign_keys)]


def counts_per_load(counts: list[tuple[str, int, int, int]], loads: list[int], specs: list[TableSpec]) -> list[tuple[str, int, int, int]]:
    """Rows read and accepted for every table and load, zero where a load had no rows."""
    seen = {(t, n): (r, a) for t, n, r, a in counts}
    return [(s.name, *seen.get((s.name, n), (0, 0)), n) for n in loads for s in specs]


def record(store: TableStore, counts: list[tuple[str, int, int, int]], loads: list[int], specs: list[TableSpec]) -> None:
    """Writes the load log, which marks the loads as complete."""
    rows = counts_per_load(counts, loads, specs)
    store.write(LOAD_LOG, store.spark.createDataFrame(rows, store.schema(LOAD_LOG)), loads)


def next_load_no(store: TableStore) -> int:
    """The number of the next load: one past the last complete load."""
    store.create_tables()
    done = store.completed_loads()
    return (done[-1] + 1) if done else 1


def load_feed(
    spark: SparkSession,
    feed_dir: str,
    target: str,
    tables: list[str] | None = None,
    compat: bool = False,
) -> DataFrame:
    """Loads the whole feed as one batch into the stored tables under ``target``.

    ``tables`` limits the load to those tables and the parents they need.
    Returns ``table_name, rows_read, rows_accepted, rows_rejected`` per table.
    """
    specs = with_parents(tables) if tables else list(TABLES)
    store = TableStore(spark, target)
    n = next_load_no(store)
    feed = read_feed_tables(spark, feed_dir, specs)
    counts = load_tables(store, feed, F.lit(n), [n], specs, compat)
    record(store, counts, [n], specs)
    return load_counts(store, n)


def load_csv_feed(spark: SparkSession, csv_dir: str, target: str, multi_line: bool = False) -> DataFrame:
    """The whole load from CSV files, as :func:`load_feed`; see :func:`shoplake.sources.csv.read_csv_feed` for their layout.

    Returns ``table_name, rows_read, rows_accepted, rows_rejected`` per table.
    """
    specs = list(TABLES)
    store = TableStore(spark, target)
    n = next_load_no(store)
    by_feed = read_csv_feed(spark, csv_dir, multi_line=multi_line)
    feed = {s.name: by_feed[s.feed] for s in specs}
    counts = load_tables(store, feed, F.lit(n), [n], specs)
    record(store, counts, [n], specs)
    return load_counts(store, n)


def load_counts(store: TableStore, load_no: int) -> DataFrame:
    """Rows read, accepted and rejected per table in one load."""
    return (
        store.read(LOAD_LOG, with_load=True)
        .where(F.col("load_no") == load_no)
        .select(
            "table_name",
            "rows_read",
            "rows_accepted",
            (F.col("rows_read") - F.col("rows_accepted")).alias("rows_rejected"),
        )
    )


def load_drops(spark: SparkSession, feed_dir: str, target: str, tables: list[str] | None = None) -> DataFrame:
    """Loads every drop not yet loaded, in ``batch_no`` order, and returns the load log.

    Drops recorded as loaded are skipped, so a restart resumes at the first
    unloaded drop and rerunning a finished drop adds nothing. Returns
    ``table_name, batch_no, rows_read, rows_accepted`` for every table and drop.
    """
    specs = with_parents(tables) if tables else list(TABLES)
    store = TableStore(spark, target)
    first = next_load_no(store)
    feed = {name: df.where(F.col("batch_no") >= first) for name, df in read_feed_tables(spark, feed_dir, specs).items()}
    drops = sorted(
        {r["batch_no"] for name in feed for r in feed[name].select("batch_no").distinct().collect()}
    )
    if drops:
        counts = load_tables(store, feed, F.col("batch_no"), drops, specs)
        record(store, counts, drops, specs)
    return store.read(LOAD_LOG, with_load=True).select(
        "table_name", F.col("load_no").alias("batch_no"), "rows_read", "rows_accepted"
    )


def reject_log(store: TableStore) -> DataFrame:
    """Every rejected row of every load: table_name, line_no, rule, column_name."""
    return store.read(REJECT_LOG).select("table_name", "line_no", "rule", "column_name")


def csv_rejects(spark: SparkSession, csv_dir: str, target: str) -> DataFrame:
    """Loads a folder of CSV files and lists its rejected rows by their place in the file.

    Values may hold line breaks; a row counts once whatever its length. ``row_no``
    starts at 1 after the header. Columns: table_name, row_no, rule, column_name.
    """
    load_csv_feed(spark, csv_dir, target, multi_line=True)
    store = TableStore(spark, target)
    latest = store.read(REJECT_LOG, with_load=True).where(F.col("load_no") == store.completed_loads()[-1])
    return latest.select("table_name", F.col("line_no").alias("row_no"), "rule", "column_name")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows counted per table, rule and column."""
    return rejects.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("rejected_rows"))


def catalog_scan(store: TableStore) -> DataFrame:
    """Each stored table with its declared column count and its rows, read whole."""
    parts = []
    for name in store.list_tables():
        spec = next(s for s in TABLES if s.name == name)
        parts.append(
            store.read(name).agg(
                F.lit(name).alias("table_name"),
                F.lit(len(spec.columns)).cast("int").alias("column_count"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

