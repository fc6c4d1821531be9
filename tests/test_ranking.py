"""Values at ranks against a sorted list, where most rows may share one value."""

from __future__ import annotations

import random

import pytest

from shoplake.operators.ranking import values_at_ranks, values_at_shares


@pytest.mark.parametrize("values", [[], [5], [7] * 50 + [1, 2, 9], random.Random(3).choices(range(1000), k=400)], ids=["none", "one", "ties", "many"])
def test_values_at_ranks(spark, values):
    ranks = [-(-step * len(values) // 5) for step in range(1, 5)] if values else []
    rows = spark.createDataFrame([(v,) for v in values], "amount long")
    assert values_at_ranks(rows, "amount", ranks) == [sorted(values)[rank - 1] for rank in ranks]


@pytest.mark.parametrize("values", [[], [0, -3], [5], [7] * 50 + [1, 2, 900, 0, -4], [10**30 + 7, 10**30 + 1, 3], random.Random(4).choices(range(1000), k=400)], ids=["none", "not positive", "one", "ties", "huge", "many"])
def test_values_at_shares(spark, values):
    rows = spark.createDataFrame([(str(v),) for v in values], "amount string").selectExpr("cast(amount as decimal(38, 6)) as amount")
    positive = sorted((v for v in values if v > 0), reverse=True)
    needed = [[v for v in positive if 100 * sum(w for w in positive if w > v) < percent * sum(positive)] for percent in (50, 80, 100)]
    assert values_at_shares(rows, "amount", [50, 80, 100]) == [min(n, default=None) for n in needed]
