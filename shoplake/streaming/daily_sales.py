"""Daily revenue kept current while purchases and order lines stream in as monthly drops.

Each micro-batch (one drop of each table):

1. keeps the first row per order id and per (order, product) pair within the
   drop, and drops ids already seen in earlier drops, so a later row never
   replaces an earlier one;
2. prices what became visible: new lines of any known order (earlier or this
   drop), plus waiting lines whose order only arrives now (late orders);
3. appends, per order date, the revenue sum and the counts of lines and of
   unpriced lines.

The current result is the per-date sum of those deltas; a day with any
unpriced line has a missing total, exactly as the batch ``daily_sales``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.typed import line_revenue
from shoplake.plans.typed import typed_order_lines, typed_orders
from shoplake.streaming.drops import EpochState, rows_of, run_to_end, tagged_drops

STATE_SCHEMAS = {
    "orders": T.StructType([T.StructField("order_id", T.LongType()), T.StructField("order_date", T.DateType())]),
    "lines": T.StructType(
        [T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()), T.StructField("quantity", T.LongType())]
    ),
    # Lines whose order had not arrived by their own micro-batch.
    "waiting": T.StructType(
        [T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()), T.StructField("quantity", T.LongType())]
    ),
    "daily_delta": T.StructType(
        [
            T.StructField("order_date", T.DateType()),
            T.StructField("revenue", T.DecimalType(38, 6)),
            T.StructField("lines", T.LongType()),
            T.StructField("unpriced", T.LongType()),
        ]
    ),
}


def _revenue_by_date(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    priced = lines.join(orders, on="order_id", how="inner").join(products, on="product_id", how="inner")
    rev = line_revenue("quantity", "product_price")
    return priced.groupBy("order_date").agg(
        F.sum(rev).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(rev.isNull(), 1)).alias("unpriced"),
    )


def daily_sales_handler(state: EpochState, products: DataFrame):
    """The per-micro-batch step: new orders and lines, then the revenue that became visible."""
    prices = products.select("product_id", "product_price")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        new_orders = (
            typed_orders(rows_of(batch, "orders"))
            .select("order_id", "order_date")
            .join(state.read("orders", before=epoch).select("order_id"), on="order_id", how="left_anti")
        )
        new_lines = typed_order_lines(rows_of(batch, "order_details")).join(
            state.read("lines", before=epoch).select("order_id", "product_id"), on=["order_id", "product_id"], how="left_anti"
        )
        state.write("orders", new_orders, epoch)
        state.write("lines", new_lines, epoch)
        batch.unpersist()
        lines, known = state.read("lines", only=epoch), state.read("orders", upto=epoch)
        state.write("waiting", lines.join(known.select("order_id"), on="order_id", how="left_anti"), epoch)
        # An order arrives once, so a waiting line is priced at most once.
        late = _revenue_by_date(state.read("waiting", before=epoch), state.read("orders", only=epoch), prices)
        state.write("daily_delta", _revenue_by_date(lines, known, prices).unionByName(late), epoch)

    return handle


def current_daily_sales(state: EpochState) -> DataFrame:
    """Revenue per order date from every delta so far; missing when any line of the day is unpriced."""
    return state.read("daily_delta").groupBy("order_date").agg(
        F.when(F.sum("unpriced") == 0, F.sum("revenue")).cast("double").alias("total_revenue")
    )


def streaming_daily_sales(
    spark: SparkSession,
    purchase_dir: str,
    order_line_dir: str,
    products: DataFrame,
    work_dir: str,
    drops_per_trigger: int = 1,
) -> DataFrame:
    """Streams every drop available in the landing folders and returns the daily revenue.

    ``products`` are typed products (one row per id). ``work_dir`` holds the
    stream checkpoint and the state; running again resumes after the last
    finished drop without counting any drop twice.
    """
    state = EpochState(spark, f"{work_dir}/state", STATE_SCHEMAS)
    stream = tagged_drops(spark, {"orders": purchase_dir, "order_details": order_line_dir}, drops_per_trigger)
    run_to_end(stream, daily_sales_handler(state, products), f"{work_dir}/checkpoint")
    return current_daily_sales(state)
