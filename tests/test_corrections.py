"""Stored daily revenue over corrections, stops and reruns, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans.corrections import revenue_entries, stored_daily_revenue, touched_rows
from shoplake.session import new_work_dir
from shoplake.sources.feed import read_feed

MAY_1, MAY_2 = dt.date(2021, 5, 1), dt.date(2021, 5, 2)


@pytest.fixture(scope="module")
def small_shop(spark):
    """Two orders, two products, and a correction of every kind, made up for this test."""
    purchase = [
        (1, "01/05/2021", "Processed", 1, 1),
        (2, "01/05/2021", "Cancelled", 2, 1),
        (1, "02/05/2021", "Processed", 3, 3),  # moved to the next day
        (2, "01/05/2021", " Processed", 4, 4),  # no longer cancelled
        (None, "01/05/2021", "Processed", 5, 4),
    ]
    order_line = [
        (1, 10, "2", 1, 1),
        (2, 10, "1", 2, 1),
        (1, 20, "1", 3, 2),
        (1, 20, "two", 4, 5),  # the correction can't be read, so the line earns nothing
        (1, 10, "2", 5, 5),  # sent again unchanged
        (1, None, "9", 6, 5),
    ]
    product = [(10, "5.00", 1, 1), (20, "0.10", 2, 2), (10, "6.00", 3, 6)]
    return (
        spark.createDataFrame(purchase, "order_id long, order_date string, status_of_order string, line_no long, batch_no int"),
        spark.createDataFrame(order_line, "order_id long, product_id long, quantity string, line_no long, batch_no int"),
        spark.createDataFrame(product, "product_id long, product_price string, line_no long, batch_no int"),
    )


EXPECTED = [
    (1, MAY_1, 10.0, 10.0),
    (2, MAY_1, 10.1, 0.1),
    (3, MAY_1, 0.0, -10.1),
    (3, MAY_2, 10.1, 10.1),
    (4, MAY_1, 5.0, 5.0),
    (5, MAY_2, 10.0, -0.1),
    (6, MAY_1, 6.0, 1.0),
    (6, MAY_2, 12.0, 2.0),
]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_every_kind_of_correction(spark, small_shop):
    assert rows(stored_daily_revenue(*small_shop, new_work_dir(spark, "revenue"))) == EXPECTED


@pytest.mark.parametrize("stops", [[1, 2, 3, 4, 5], [2, 2, 5]])
def test_drop_by_drop(spark, small_shop, stops):
    target = new_work_dir(spark, "revenue")
    for last in stops:
        known = [t.where(F.col("batch_no") <= last) for t in small_shop]
        assert rows(stored_daily_revenue(*known, target)) == [r for r in EXPECTED if r[0] <= last]
    assert rows(stored_daily_revenue(*small_shop, target)) == EXPECTED
    assert rows(stored_daily_revenue(*small_shop, target)) == EXPECTED


def test_resumed_like_one_run(spark, odd_feed):
    tables = [read_feed(spark, odd_feed, name) for name in ("purchase", "order_line", "product")]
    target = new_work_dir(spark, "revenue")
    stored_daily_revenue(*[t.where(F.col("batch_no") <= 40) for t in tables], target)
    assert rows(stored_daily_revenue(*tables, target)) == rows(stored_daily_revenue(*tables, new_work_dir(spark, "revenue")))


def test_a_later_drop_reads_only_touched_orders(spark, small_shop):
    purchase, order_line, _ = touched_rows(*small_shop, after=4)
    assert {r["order_id"] for r in order_line.collect()} == {1, 2}  # drop 6 gives product 10 another price
    purchase, order_line, _ = touched_rows(*[t.where("batch_no < 6") for t in small_shop], after=4)
    assert {r["order_id"] for r in purchase.union(purchase).collect()} == {1}
    assert revenue_entries(*[t.limit(0) for t in small_shop]).count() == 0
