"""Erasure of inactive customers: what goes, what stays, and a stop at the worst moment."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.plans.erasure import erase_inactive_customers
from shoplake.plans.load import load_drops
from shoplake.plans.store import TableStore
from shoplake.session import new_work_dir
from shoplake.spec import TABLES

ERASED = {
    "customer": ["first_name", "last_name", "customer_email", "customer_phone", "customer_unit", "customer_floor"]
    + ["customer_block", "customer_street", "customer_zip_code", "date_of_birth"],
    "transactions": ["card_number", "expiry_date", "cvv"],
}


class Stopped(Exception):
    pass


def contents(store):
    return {t.name: {tuple(r[k] for k in t.primary_key): r.asDict() for r in store.read(t.name, with_load=True).collect()} for t in TABLES}


def test_empty_tables(spark):
    store = TableStore(spark, new_work_dir(spark, "erasure-empty"))
    store.create_tables()
    assert erase_inactive_customers(store).where(F.lit(True)).collect() == []
