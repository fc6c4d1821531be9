"""Every analysis matches its reference SQL, on the regular and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so they exercise the
missing-value and first-row rules the regular tables rarely hit.
"""

from __future__ import annotations

import math

import pytest

from shoplake import jobs
from shoplake.plans import customers, orders, products, sales
from shoplake.sources.feed import FEED_TABLES
from tests.oracle import duckdb_rows


TABLES = (*FEED_TABLES, "events")


@pytest.mark.parametrize("which", ["feed", "odd_feed"])
def test_median_rank_within_one_percent(spark, request, which):
    feed_dir = request.getfixturevalue(which)
    _, rows = duckdb_rows(feed_dir, sales.CITY_ORDER_SALES_SQL)
    per_city: dict = {}
    for city, sale in rows:
        per_city.setdefault(city, []).append(sale)
    got = {r["customer_city"]: r for r in jobs.city_median_order_value(spark, feed_dir).collect()}
    assert set(got) == set(per_city)
    for city, sales_list in per_city.items():
        n = len(sales_list)
        assert got[city]["orders"] == n
        m = got[city]["median_order_sale"]
        ordered = sorted(sales_list)
        # Any rank the value occupies must lie within the allowed distance of n/2;
        # totals are float sums, so equal means equal up to summation order.
        ranks = [i + 1 for i, v in enumerate(ordered) if math.isclose(v, m, rel_tol=1e-9, abs_tol=1e-6)]
        assert ranks, f"{m} is not one of the city's order totals"
        allowed = max(1, 0.01 * n)
        assert min(abs(r - n / 2) for r in ranks) <= allowed + 0.5


@pytest.mark.parametrize("which", ["feed", "odd_feed"])
def test_buyers_within_five_percent(spark, request, which):
    feed_dir = request.getfixturevalue(which)
    expected = {row[:3]: row[3] for row in duckdb_rows(feed_dir, customers.BUYERS_BY_PERIOD_SQL)[1]}
    found = {tuple(r)[:3]: r["buyers"] for r in jobs.buyers_by_period(spark, feed_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(n - expected[span]) <= max(1, 0.05 * expected[span]) for span, n in found.items())
