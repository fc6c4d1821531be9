"""The distributed load agrees with a row-at-a-time insert loop.

Checked on the smallest regular tables and on the odd tables (nulls, copies of
lines, repeated keys), in both the default and the original-order mode.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.plans import load
from shoplake.plans.store import TableStore
from shoplake.sources.feed import read_feed
from shoplake.spec import TABLES, with_parents
from shoplake.streaming.order_ingest import streaming_order_ingest
from tests.sequential_load import sequential_load


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def _assert_store_matches(store, expected_accepted, expected_rejects):
    for spec in TABLES:
        got = _rows(store.read(spec.name).collect())
        exp = _rows(tuple(r[c] for c in spec.column_names) for r in expected_accepted[spec.name])
        assert got == exp, spec.name
    got_rejects = {(r["table_name"], r["line_no"]): (r["rule"], r["column_name"]) for r in load.reject_log(store).collect()}
    diff = {k: (got_rejects.get(k), expected_rejects.get(k)) for k in set(got_rejects) | set(expected_rejects) if got_rejects.get(k) != expected_rejects.get(k)}
    assert not diff, list(diff.items())[:10]


@pytest.mark.parametrize("compat", [False, True], ids=["default", "original_order"])
@pytest.mark.parametrize("which", ["small_feed", "odd_feed"])
def test_full_load_matches_sequential_rules(spark, request, scratch, which, compat):
    feed_dir = request.getfixturevalue(which)
    target = tempfile.mkdtemp(dir=scratch)
    counts = {r["table_name"]: r for r in load.load_feed(spark, feed_dir, target, compat=compat).collect()}
    store = TableStore(spark, target)
    accepted, rejects = sequential_load(feed_dir, compat=compat)
    _assert_store_matches(store, accepted, rejects)
    for spec in TABLES:
        c = counts[spec.name]
        assert c["rows_accepted"] == len(accepted[spec.name])
        assert c["rows_read"] == c["rows_accepted"] + c["rows_rejected"]
    assert {r["table_name"]: r["row_count"] for r in load.catalog_scan(store).collect()} == {n: len(rows) for n, rows in accepted.items()}
    summary = load.reject_summary(load.reject_log(store)).collect()
    assert {tuple(r)[:3]: r["rejected_rows"] for r in summary} == Counter((table, *why) for (table, _), why in rejects.items())

    # Loading the same feed again adds nothing, and every row is rejected.
    again = {r["table_name"]: r for r in load.load_feed(spark, feed_dir, target, compat=compat).collect()}
    assert all(r["rows_accepted"] == 0 for r in again.values())
    for spec in TABLES:
        assert store.read(spec.name).count() == len(accepted[spec.name])


def _sequential_drops(feed_dir):
    """Every drop inserted row by row, one after the other."""
    stored, rejects = {s.name: [] for s in TABLES}, {}
    drops = {r["batch_no"] for s in TABLES for r in pq.read_table(f"{feed_dir}/{s.feed}.parquet", columns=["batch_no"]).to_pylist()}
    for drop in sorted(drops):
        accepted, rejected = sequential_load(feed_dir, stored=stored, batch=drop)
        rejects |= rejected
        stored = {name: stored[name] + accepted[name] for name in stored}
    return stored, rejects


def test_drop_by_drop_load_matches_sequential_rules(spark, odd_feed, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    log = load.load_drops(spark, odd_feed, target).collect()
    accepted, rejects = _sequential_drops(odd_feed)
    _assert_store_matches(TableStore(spark, target), accepted, rejects)
    assert sum(r["rows_accepted"] for r in log) == sum(map(len, accepted.values()))


def test_rerun_replaces_what_a_stopped_load_left(spark, small_feed, odd_feed, scratch):
    """A load that stopped before its log entry is replaced, also in tables that have no accepted rows any more."""
    target = tempfile.mkdtemp(dir=scratch)
    store = TableStore(spark, target)
    specs = with_parents(["product"])
    load.load_tables(store, load.read_feed_tables(spark, odd_feed, specs), F.lit(1), [1], specs)
    assert store.read("product").count() > 0
    feed = load.read_feed_tables(spark, small_feed, specs)
    load.load_tables(store, feed | {"product": feed["product"].limit(0)}, F.lit(1), [1], specs)
    accepted, _ = sequential_load(small_feed, tables=[s.name for s in specs])
    assert store.read("product").count() == 0
    assert store.read("supplier").count() == len(accepted["supplier"])
    assert {r["table_name"] for r in load.reject_log(store).collect()} <= {"supplier", "category"}


def test_load_from_plain_csv_files(spark, scratch):
    """Files named for the stored tables, without drop or line numbers. The rows are made up for the test."""
    folder = Path(tempfile.mkdtemp(dir=scratch))
    for spec in TABLES:
        (folder / f"{spec.name}.csv").write_text(",".join(spec.column_names) + "\n")
    rows = ["1,Toys,For play,", "2,Dolls,,1", "x3,Bad id,,", "2,Second,,1", "4,Cars,,one"]
    with (folder / "category.csv").open("a") as f:
        f.write("\n".join(rows) + "\n")
    target = tempfile.mkdtemp(dir=scratch)
    load.load_csv_feed(spark, str(folder), target).collect()
    store = TableStore(spark, target)
    assert sorted((r["category_id"], r["category_name"]) for r in store.read("category").collect()) == [(1, "Toys"), (2, "Dolls")]
    assert sorted(tuple(r) for r in load.reject_log(store).collect()) == [
        ("category", 3, "type", "category_id"),
        ("category", 4, "primary_key", "category_id"),
        ("category", 5, "type", "parent_category_id"),
    ]


def test_rejects_by_place_in_the_file(spark, scratch):
    """A value with a line break is one row of the file. The rows are made up for the test."""
    folder = Path(tempfile.mkdtemp(dir=scratch))
    for spec in TABLES:
        (folder / f"{spec.name}.csv").write_text(",".join(spec.column_names) + "\n")
    (folder / "category.csv").write_text(
        'category_name,category_id,parent_category_id,category_description\n'
        '"Toys, old",1,,"For ""play""\nand show"\nDolls,x2,1,\nNA,3,1,\n'
    )
    target = tempfile.mkdtemp(dir=scratch)
    rejects = load.csv_rejects(spark, str(folder), target).collect()
    assert _rows(rejects) == [("category", 2, "type", "category_id"), ("category", 3, "not_null", "category_name")]
    assert _rows(TableStore(spark, target).read("category").collect()) == [(1, "Toys, old", 'For "play"\nand show', None)]


def test_stream_takes_drops_in_any_files(spark, small_feed, scratch):
    """Drops in two files each, one drop without lines, lines read before their orders: the rows are those of the batch load."""
    work = tempfile.mkdtemp(dir=scratch)
    last = 4
    for name in ("purchase", "order_line"):
        rows = read_feed(spark, small_feed, name).where((F.col("batch_no") <= last) & ~((F.col("batch_no") == 2) & F.lit(name == "order_line")))
        for drop in range(last, 0, -1) if name == "purchase" else range(1, last + 1):
            rows.where(F.col("batch_no") == drop).repartition(2).write.mode("append").parquet(f"{work}/{name}")
    streaming_order_ingest(spark, small_feed, f"{work}/purchase", f"{work}/order_line", f"{work}/job", 3)
    streamed = TableStore(spark, f"{work}/job/tables")
    load.load_drops(spark, small_feed, f"{work}/batch", ["order_details"])
    batch = TableStore(spark, f"{work}/batch")
    orders = _rows(streamed.read("orders").collect())
    assert orders
    assert orders == _rows(batch.read("orders", upto=last).collect())
    lines = batch.read("order_details", upto=last, with_load=True).where("load_no != 2").drop("load_no")
    assert set(_rows(streamed.read("order_details").collect())) >= set(_rows(lines.collect()))
