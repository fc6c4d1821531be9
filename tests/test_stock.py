"""Stock cover on a small shop whose demand is easy to work out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.plans.stock import stock_cover
from shoplake.plans.typed import ShopData

LAST = dt.date(2023, 12, 31)


def shop(spark, orders, lines, products):
    tables = {
        "orders": spark.createDataFrame(orders, "order_id long, order_date date, status_of_order string"),
        "lines": spark.createDataFrame(lines, "order_id long, product_id long, quantity long"),
        "products": spark.createDataFrame([p[:2] for p in products], "product_id long, product_price double"),
    }
    return ShopData(tables.get), spark.createDataFrame([(p[0], p[2]) for p in products], "product_id long, stock long")


def test_steady_demand_needs_no_reserve(spark):
    orders = [(day, LAST - dt.timedelta(day), "Processed") for day in range(366)] + [(900, LAST, "Cancelled"), (901, None, "Processed")]
    lines = [(day, product, 1) for day in range(366) for product in (1, 2, 3)] + [(900, 1, 50), (901, 1, 50), (5, 4, -2), (5, 5, None)]
    products = [(1, 100.0, 20), (2, 10.0, 10), (3, 1e9, None), (4, 5.0, 0), (5, None, 7)]
    found = stock_cover(*shop(spark, orders, lines, products))
    assert sorted(map(tuple, found.collect())) == [
        (1, "A", 20, 365, 20, 14, 0),
        (2, "B", 10, 365, 10, 14, 34),
        (3, "C", None, 365, None, 14, None),
        (4, "C", 0, 0, None, 0, 0),
        (5, "C", 7, 0, None, 0, 0),
    ]


@pytest.mark.parametrize("products", [[], [(1, 2.0, -3)]], ids=["no products", "no orders"])
def test_shop_without_sales(spark, products):
    found = stock_cover(*shop(spark, [], [], products)).collect()
    assert list(map(tuple, found)) == [(1, "C", -3, 0, None, 0, 3)] * len(products)
