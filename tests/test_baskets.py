"""Frequent sets against a count of every set, and central products against a dense solution."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoplake.plans.baskets import central_products, product_sets
from shoplake.sources.feed import read_feed


def baskets_in(order_line):
    baskets = defaultdict(set)
    for r in order_line.select("order_id", "product_id").collect():
        if None not in tuple(r):
            baskets[r["order_id"]].add(r["product_id"])
    return baskets


def lines(spark, baskets):
    rows = [(order, product) for order, products in enumerate(baskets) for product in products]
    return spark.createDataFrame([*rows, *rows[:5], (None, 1), (7, None)], "order_id long, product_id long")


@pytest.mark.parametrize("min_share", [0.05, 0.1, 0.25, 1.0])
def test_sets_like_every_count(spark, min_share):
    chance = random.Random(2)
    baskets = [{p for p in range(12) if chance.random() < (0.6 if p < 3 else 0.2)} | {20 + n % 3} for n in range(200)]
    counts = Counter(s for b in baskets for size in range(2, len(b) + 1) for s in combinations(sorted(b), size))
    found = product_sets(lines(spark, baskets), min_share).collect()
    assert {tuple(r["product_ids"]): r["orders"] for r in found} == {s: n for s, n in counts.items() if n >= min_share * 200}
    assert len(found) == len({tuple(r["product_ids"]) for r in found})
    assert all(r["share"] == r["orders"] / 200 for r in found)


def test_no_lines(spark):
    assert product_sets(lines(spark, [{1}]).limit(0)).collect() == []
    assert central_products(lines(spark, [{1}]).limit(0)).collect() == []


def dense_scores(baskets, damping):
    products = sorted(set().union(*baskets))
    at = {p: n for n, p in enumerate(products)}
    held = np.zeros((len(baskets), len(products)))
    for row, basket in zip(held, baskets, strict=True):
        row[[at[p] for p in basket]] = 1
    step = (held / held.sum(axis=0)).T @ (held / held.sum(axis=1, keepdims=True))
    scores = np.linalg.solve(np.eye(len(products)) - damping * step.T, np.full(len(products), 1 - damping))
    return dict(zip(products, scores, strict=True))


def test_central_products_like_a_dense_solution(spark, small_feed):
    alone = [{1, 2}, {2, 3}, {2, 4, 5}, {9}, {9}, *[{2, n} for n in range(20, 60)]]
    feed_lines = read_feed(spark, small_feed, "order_line")
    for order_line, baskets, damping in ((lines(spark, alone), alone, 0.5), (feed_lines, list(baskets_in(feed_lines).values()), 0.85)):
        found = {r["product_id"]: r["score"] for r in central_products(order_line, damping).collect()}
        assert found == pytest.approx(dense_scores(baskets, damping), rel=0.001)
        assert sum(found.values()) == pytest.approx(len(found), rel=0.001)
