"""Account groups match a row-at-a-time union, and category trees end on loops."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from shoplake import jobs
from shoplake.plans.products import category_members
from tests.sequential_load import clean


def _groups(feed_dir):
    """Group and size per customer, joining accounts one contact at a time."""
    first = {}
    for r in sorted(pq.read_table(f"{feed_dir}/shopper.parquet").to_pylist(), key=lambda r: r["line_no"]):
        first.setdefault(r["customer_id"], r)
    group = {c: {c} for c in first}
    holder = {}
    for c, r in first.items():
        email, phone = clean(r["customer_email"]), clean(r["customer_phone"])
        for contact in (email and email.lower(), phone and re.sub("[^0-9]", "", phone)):
            if contact:
                other = group[holder.setdefault(contact, c)]
                if other is not group[c]:
                    other |= group[c]
                    for member in other:
                        group[member] = other
    return {(c, min(g), len(g)) for c, g in group.items()}


@pytest.mark.parametrize("which", ["feed", "odd_feed"])
def test_account_groups(spark, request, which):
    feed_dir = request.getfixturevalue(which)
    rows = jobs.customer_account_groups(spark, feed_dir).collect()
    assert len(rows) == len({r["customer_id"] for r in rows})
    assert {tuple(r) for r in rows} == _groups(feed_dir)


def test_category_members_end_on_loops(spark):
    """A chain of five, a loop of three and a category without a known parent; made up for the test."""
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 10: 12, 11: 10, 12: 11, 20: 99}
    rows = spark.createDataFrame(list(parents.items()), "category_id long, parent_category_id long")
    found = {tuple(r) for r in category_members(rows).collect()}
    chain = {(a, b) for a in range(1, 6) for b in range(a, 6)}
    loop = {(a, b) for a in (10, 11, 12) for b in (10, 11, 12)}
    assert found == chain | loop | {(20, 20), (99, 20)}
