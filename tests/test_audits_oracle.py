"""Audits and single load rules match their reference SQL on regular and odd tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shoplake import jobs
from shoplake.plans import audits, feed_checks
from tests.oracle import assert_same_rows
from tests.sequential_load import clean

CASES = [
    (jobs.audit_category_parent, audits.AUDIT_CATEGORY_PARENT_SQL),
    (jobs.audit_empty_category, audits.AUDIT_EMPTY_CATEGORY_SQL),
    (jobs.audit_one_per_order, audits.AUDIT_ONE_PER_ORDER_SQL),
    (jobs.audit_delivery_cost, audits.AUDIT_DELIVERY_COST_SQL),
    (jobs.audit_delivery_dates, audits.AUDIT_DELIVERY_DATES_SQL),
    (jobs.audit_delivery_status, audits.AUDIT_DELIVERY_STATUS_SQL),
    (jobs.audit_text_length, audits.AUDIT_TEXT_LENGTH_SQL),
    (jobs.audit_card_format, audits.AUDIT_CARD_FORMAT_SQL),
    (jobs.date_parse_audit, audits.DATE_PARSE_AUDIT_SQL),
    (jobs.date_format_match, audits.DATE_FORMAT_MATCH_SQL),
    (jobs.row_counts, feed_checks.ROW_COUNTS_SQL),
    (jobs.type_conform, feed_checks.TYPE_CONFORM_SQL),
    (jobs.not_null_check, feed_checks.NOT_NULL_CHECK_SQL),
    (jobs.enum_check, feed_checks.ENUM_CHECK_SQL),
    (jobs.primary_key_dedup, feed_checks.PRIMARY_KEY_DEDUP_SQL),
    (jobs.composite_key_dedup, feed_checks.COMPOSITE_KEY_DEDUP_SQL),
    (jobs.existing_key_reject, feed_checks.EXISTING_KEY_REJECT_SQL),
    (jobs.fk_filter, feed_checks.FK_FILTER_SQL),
    (jobs.fk_filter_multi, feed_checks.FK_FILTER_MULTI_SQL),
    (jobs.fk_cascade, feed_checks.FK_CASCADE_SQL),
    (jobs.fk_drop_report, feed_checks.FK_DROP_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["feed", "odd_feed"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    feed_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, feed_dir), feed_dir, sql)


def _sequential_unique_keys(feed_dir):
    rows = pq.read_table(f"{feed_dir}/shopper.parquet").to_pylist()
    first = {}
    for r in rows:
        first.setdefault(r["line_no"], r)
    held = [set(), set(), set()]
    accepted = []
    for line in sorted(first):
        r = first[line]
        keys = [r["customer_id"], clean(r["customer_email"]), clean(r["customer_phone"])]
        if any(k is not None and k in h for k, h in zip(keys, held)):
            continue
        accepted.append((line, r["customer_id"]))
        for k, h in zip(keys, held):
            if k is not None:
                h.add(k)
    return sorted(accepted)


@pytest.mark.parametrize("which", ["feed", "odd_feed"])
def test_unique_keys_dedup_equals_sequential_rule(spark, request, which):
    feed_dir = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in jobs.unique_keys_dedup(spark, feed_dir).collect())
    assert got == _sequential_unique_keys(feed_dir)


def test_unique_keys_chain(spark):
    # Made-up shoppers: B clashes with A on email; C clashes only with B on phone,
    # so C is accepted because the rejected B claimed nothing.
    rows = [
        (1, 10, "a@x", "01"),
        (2, 11, "a@x", "02"),
        (3, 12, "b@x", "02"),
        (4, 10, "c@x", "03"),
        (5, 13, None, "04"),
        (6, 14, "  ", "04"),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, customer_id bigint, customer_email string, customer_phone string")
    got = sorted(tuple(r) for r in feed_checks.unique_keys_dedup(df).collect())
    assert got == [(1, 10), (3, 12), (5, 13)]
