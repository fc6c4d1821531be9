"""Customers scored by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import present_sum
from shoplake.operators.ranking import values_at_ranks
from shoplake.plans.sales import priced_lines
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V
from shoplake.plans.typed import ShopData
from shoplake.session import checkpoint_root

SCORES = {"recency_score": "last_order", "frequency_score": "orders", "money_score": "spent"}


def customer_purchases(data: ShopData) -> DataFrame:
    """last_order, orders and spent (an exact decimal) of every customer with a processed, dated order."""
    processed = data.orders.where((F.col("status_of_order") == "Processed") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    sales = priced_lines(data.lines, data.products).groupBy("order_id").agg(present_sum("revenue").alias("sale"))
    return (
        processed.join(sales, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"), present_sum("sale").alias("spent"))
    )


def customer_scores(data: ShopData, steps: int = 5) -> DataFrame:
    """Scores from 1 to ``steps`` for each customer's latest order, number of orders and spending.

    A score is 1 plus the whole part of ``steps`` times the share of customers with
    a strictly lower value, so equal values score alike. It rises just above the
    values at ``steps - 1`` ranks. Only those are looked up, so customers are never
    sorted in one task.
    """
    checkpoint_root(data.orders.sparkSession)
    customers = scored = customer_purchases(data).checkpoint()
    total = customers.count()
    ranks = [-(-step * total // steps) for step in range(1, steps)] if total else []
    for score, value in SCORES.items():
        scored = scored.withColumn(score, score_above(F.col(value), values_at_ranks(customers, value, ranks)))
    return scored.withColumn("spent", F.col("spent").cast("double"))


def score_above(value: Column, borders: list) -> Column:
    """1 plus the number of borders below the value."""
    return sum(((value > F.lit(border)).cast("int") for border in borders), F.lit(1))


CUSTOMER_SCORES_SQL = f"""{_V}, sales AS (
  SELECT order_id, sum(CAST(quantity AS DECIMAL(17, 0)) * CAST(product_price AS DECIMAL(20, 6))) AS sale
  FROM lines_t JOIN products_t USING (product_id) GROUP BY order_id
), purchases AS (
  SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, coalesce(sum(sale), 0) AS spent
  FROM orders_t LEFT JOIN sales USING (order_id)
  WHERE status_of_order = 'Processed' AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_order, orders, CAST(spent AS DOUBLE) AS spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INT) AS money_score
FROM purchases"""
