"""Only rows that share their primary key are compared; all others pass the load without being sorted."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.operators.validate import validated, with_foreign_key_check
from shoplake.plans.store import TableStore
from shoplake.spec import TABLES_BY_NAME

ORDERS = TABLES_BY_NAME["orders"]
RAW = "order_id long, customer_id long, order_date string, status_of_order string, line_no long, _load_no int"


def test_rows_are_not_sorted_to_find_their_parents(spark):
    rows = spark.range(100).selectExpr("id line_no", "1 _load_no", "id % 7 customer_id")
    parents = spark.range(5).selectExpr("id customer_id", "1 load_no")
    checked = with_foreign_key_check(rows, ORDERS, {"customer_id": parents})
    assert checked.where("_fk_col is null").count() == 72
    assert "ShuffledHashJoin" in checked._jdf.queryExecution().executedPlan().toString()


def test_first_valid_row_keeps_a_shared_key(spark):
    # Made up for the test: (order, status, line, load) and the rule that rejects the row.
    cases = [
        ((1, "Processed", 9, 2), None),
        ((2, "Lost", 1, 2), "enum"),
        ((2, "Processed", 3, 2), None),
        ((2, "Processed", 4, 2), "primary_key"),
        ((2, "Processed", 2, 3), "existing_key"),
        ((3, "Processed", 5, 2), "existing_key"),
        ((None, "Processed", 6, 2), "not_null"),
        ((None, "Processed", 7, 2), "not_null"),
    ]
    rows = spark.createDataFrame([(order, 1, "5/1/2023", status, line, load) for (order, status, line, load), _ in cases], RAW)
    parents = {"customer_id": spark.createDataFrame([(1, 1)], "customer_id long, load_no int")}
    stored = spark.createDataFrame([(3,), (4,)], "order_id long")
    with validated(rows, ORDERS, parents, stored) as decided:
        found = {r["line_no"]: r["rule"] for r in decided.collect()}
    assert found == {line: rule for (_, _, line, _), rule in cases}


def test_one_load_is_written_without_moving_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 1000, 1, 4).select(F.col("id").alias("category_id"), F.lit("x").alias("category_name"), F.lit(1).alias("load_no"))
    store.write("category", rows, [1], n_rows=1000)
    assert store.read("category").count() == 1000
    assert len(list(tmp_path.glob("category/load_no=1/*.parquet"))) == 1
