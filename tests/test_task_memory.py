"""Steps that hold much in memory give each task a bounded share, however large the tables and frequent the keys."""

from __future__ import annotations

import pytest

from shoplake.operators.keys import foreign_key_flags
from shoplake.plans import baskets, products, sales
from shoplake.plans.typed import ShopData
from shoplake.session import partitions_for


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_referring_to_a_frequent_key_are_not_sorted(spark):
    children = spark.range(1000).selectExpr("id line_no", "if(id % 10 = 0, id, 1) parent_id")
    parents = spark.range(500).selectExpr("id parent_id").union(spark.range(500).selectExpr("id parent_id"))
    flagged = foreign_key_flags(children, [("parent_id", parents, "parent_id")])
    assert flagged.where("_fk_col is null").count() == 950
    assert flagged.count() == 1000
    assert "SortMergeJoin" not in physical_plan(flagged)


def test_partitions_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(spark.range(0), 10) == cores
    assert partitions_for(spark.range(1001), 10) == 101


def test_baskets_are_paired_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(products, "LINES_PER_TASK", 10)
    lines = spark.range(300).selectExpr("id div 3 order_id", "id % 7 product_id")
    assert ", 30), REPARTITION_BY_NUM" in physical_plan(products.products_bought_together(lines))


def test_orders_are_summed_in_bounded_tasks(spark, small_feed, monkeypatch):
    data = ShopData.from_feed(spark, small_feed)
    monkeypatch.setattr(sales, "ORDERS_PER_TASK", 10)
    tasks = -(-data.orders.count() // 10)
    plan = physical_plan(sales.sales_cube(data))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan
    assert "ShuffledHashJoin [product_id" in plan


def test_order_lines_stay_in_place_during_a_walk(spark):
    lines = spark.range(300).selectExpr("id div 3 order_id", "id % 7 product_id")
    by_product, by_order = (lines.repartition(4, c).persist() for c in ("product_id", "order_id"))
    assert by_product.count() == by_order.count() == 300  # from now on Spark knows how they are partitioned
    scores = lines.groupBy("product_id").count().selectExpr("product_id", "count orders", "1D score")
    walked = baskets.one_step(by_product, by_order, scores, 4)
    plan = physical_plan(walked).splitlines()
    scans = [n for n, node in enumerate(plan) if "InMemoryTableScan" in node]
    assert len(scans) == 2
    assert not any("Exchange" in node for n in scans for node in plan[n - 2 : n])
    assert sum(r["walked"] for r in walked.collect()) == pytest.approx(7)
