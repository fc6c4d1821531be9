"""Customer growth per quarter kept current while purchases stream in as monthly drops.

Each micro-batch:

1. keeps the first row per order id within the micro-batch (smallest
   ``line_no``) and drops order ids seen by earlier micro-batches, so a later
   row never replaces an earlier one;
2. takes, per customer with a shopper row, the earliest date among the new
   orders, and compares it with the customer's first purchase so far;
3. where the new date is earlier (or the customer is new), records the new
   first purchase and writes per-quarter changes: +1 for the new quarter and
   -1 for the quarter the customer leaves.

The current growth is the sum of the changes per quarter, quarters whose sum
is zero left out, with the running total over all years: after the whole
table has streamed it equals the batch ``cumulative_customers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.plans.customers import running_growth
from shoplake.plans.typed import typed_orders
from shoplake.streaming.drops import EpochState, feed_schema, read_drops, run_to_end

STATE_SCHEMAS = {
    "orders": T.StructType([T.StructField("order_id", T.LongType())]),
    "first": T.StructType(
        [T.StructField("customer_id", T.LongType()), T.StructField("first_purchase_date", T.DateType())]
    ),
    "quarter_delta": T.StructType(
        [T.StructField("year", T.IntegerType()), T.StructField("_q", T.IntegerType()), T.StructField("delta", T.LongType())]
    ),
}


def _quarter_changes(moved: DataFrame) -> DataFrame:
    """+1 at each new first-purchase quarter, -1 at the quarter left behind, summed per quarter."""
    plus = moved.select(
        F.year("first_purchase_date").alias("year"), F.quarter("first_purchase_date").alias("_q"), F.lit(1).alias("d")
    )
    minus = moved.where(F.col("old_first").isNotNull()).select(
        F.year("old_first").alias("year"), F.quarter("old_first").alias("_q"), F.lit(-1).alias("d")
    )
    return (
        plus.unionByName(minus)
        .groupBy("year", "_q")
        .agg(F.sum("d").cast("long").alias("delta"))
        .select(F.col("year").cast("int").alias("year"), F.col("_q").cast("int").alias("_q"), "delta")
    )


def customer_growth_handler(state: EpochState, customers: DataFrame):
    """The per-micro-batch step; ``customers`` are the typed shopper rows (one per id)."""
    known_customers = customers.select("customer_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        seen = state.read("orders", before=epoch)
        new_orders = typed_orders(batch).join(
            seen, on="order_id", how="left_anti"
        )
        state.write("orders", new_orders.select("order_id"), epoch)
        candidate = (
            new_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_purchase_date"))
            .join(known_customers, on="customer_id", how="left_semi")
        )
        before = (
            state.read("first", before=epoch)
            .join(candidate.select("customer_id"), on="customer_id", how="left_semi")
            .groupBy("customer_id")
            .agg(F.min("first_purchase_date").alias("old_first"))
        )
        moved = candidate.join(before, on="customer_id", how="left").where(
            F.col("old_first").isNull() | (F.col("first_purchase_date") < F.col("old_first"))
        )
        state.write("first", moved.select("customer_id", "first_purchase_date"), epoch)
        state.write("quarter_delta", _quarter_changes(moved), epoch)
        batch.unpersist()

    return handle


def current_growth(state: EpochState) -> DataFrame:
    """New customers per quarter and the running total, from every change so far."""
    per_q = (
        state.read("quarter_delta")
        .groupBy("year", "_q")
        .agg(F.sum("delta").cast("bigint").alias("cust_quarter"))
        .where(F.col("cust_quarter") != 0)
    )
    return running_growth(per_q)


def streaming_customer_growth(
    spark: SparkSession,
    purchase_dir: str,
    customers: DataFrame,
    work_dir: str,
    drops_per_trigger: int = 1,
) -> DataFrame:
    """Streams every purchase drop available in ``purchase_dir`` and returns the growth per quarter.

    ``customers`` are typed shopper rows (one per id), read as a static table.
    ``work_dir`` holds the stream checkpoint and the state; running again
    resumes after the last finished micro-batch without counting any drop twice.
    """
    state = EpochState(spark, f"{work_dir}/state", STATE_SCHEMAS)
    stream = read_drops(spark, purchase_dir, feed_schema("orders"), drops_per_trigger)
    run_to_end(stream, customer_growth_handler(state, customers), f"{work_dir}/checkpoint")
    return current_growth(state)
