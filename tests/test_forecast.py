"""Forecasts against a plain calculation, and their error against repeating last year."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from shoplake import jobs
from shoplake.plans.forecast import demand_forecast
from shoplake.plans.typed import ShopData


def shop(spark, sold):
    """A shop where each (category, month from 2020 on, units) is one processed order of one line."""
    orders = [(n, 1, dt.date(2020 + m // 12, m % 12 + 1, 5), "Processed") for n, (_, m, _) in enumerate(sold)]
    tables = {
        "orders": spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, status_of_order string"),
        "lines": spark.createDataFrame([(n, c, u) for n, (c, _, u) in enumerate(sold)], "order_id long, product_id long, quantity long"),
        "products": spark.createDataFrame([(c, c) for c in {c for c, *_ in sold}], "product_id long, category_id long"),
    }
    return ShopData(tables.__getitem__)


def forecasts(data):
    found = defaultdict(dict)
    for r in demand_forecast(data).collect():
        found[r["category_id"]][(r["month"].year - 2020) * 12 + r["month"].month - 1] = (r["units"], r["forecast"])
    return found


def test_steady_growth_is_continued(spark):
    found = forecasts(shop(spark, [(c, m, c * (10 + m)) for c in (1, 2) for m in range(48)] + [(3, 40, 5)]))
    assert set(found) == {1, 2}, "category 3 was first sold in the last twelve months"
    for c, months in found.items():
        assert sorted(months) == list(range(36, 60))
        for m, (units, forecast) in months.items():
            assert units == (c * (10 + m) if m < 48 else None)
            assert forecast == pytest.approx(c * (10 + m))


def test_seasons_are_repeated(spark):
    season = [5, 5, 5, 5, 5, 90, 90, 5, 5, 5, 5, 300]
    found = forecasts(shop(spark, [(7, m, season[m % 12]) for m in range(48)]))
    assert {m: f for m, (_, f) in found[7].items()} == {m: season[m % 12] for m in range(36, 60)}


def test_shared_trend(spark):
    """Uneven sales of many categories follow their share of the whole shop's trend."""
    rng = np.random.default_rng(4)
    units = rng.poisson(np.linspace(2, 6, 48), (30, 48))
    units[:, 0] += 1
    found = forecasts(shop(spark, [(c, m, int(units[c, m])) for c in range(30) for m in range(48)]))
    for end in (36, 48):
        line = np.polyfit(np.arange(end), units[:, :end].sum(0), 1)
        share = units[:, :end].sum(1) / units[:, :end].sum()
        for c in range(30):
            for m in range(end, end + 12):
                assert found[c][m][1] == pytest.approx(share[c] * np.polyval(line, m))


def test_nothing_to_forecast(spark):
    assert forecasts(shop(spark, [(1, 0, 4), (1, 5, 4)])) == {}


@pytest.mark.parametrize("which", ["small_feed", "feed", "odd_feed"])
def test_better_than_last_year(spark, request, which):
    rows = jobs.demand_forecast(spark, request.getfixturevalue(which)).collect()
    assert all(r["forecast"] >= 0 for r in rows)
    assert len(rows) == 24 * len({r["category_id"] for r in rows})
    data = ShopData.from_feed(spark, request.getfixturevalue(which))
    before = defaultdict(int)
    sold = data.lines.join(data.orders, "order_id").join(data.products, "product_id").where("status_of_order = 'Processed'")
    for r in sold.select("category_id", "order_date", "quantity").collect():
        if r["order_date"] and r["quantity"]:
            before[r["category_id"], r["order_date"].year + 1, r["order_date"].month] += r["quantity"]
    past = [r for r in rows if r["units"] is not None]
    assert len(past) * 2 == len(rows)
    assert all(r["units"] == before[r["category_id"], r["month"].year + 1, r["month"].month] for r in past)
    repeated = sum(abs(r["units"] - before[r["category_id"], r["month"].year, r["month"].month]) for r in past)
    assert sum(abs(r["units"] - r["forecast"]) for r in past) < repeated
