"""Orders that are still unpaid some days later, kept current while orders and card payments stream in.

Each micro-batch of drops:

1. keeps the first row per order and per payment that no earlier drop had;
2. lists new orders that no payment known so far settles in time;
3. notes which orders listed earlier a new payment settles.

The current list is what was listed and never settled, of orders whose time is up on
the latest order date seen. A payment counts however late it arrives, so nothing is
decided for good and no watermark may drop it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.typed import clean_text, parse_year_first
from shoplake.operators.dedup import first_row_per_key
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V
from shoplake.plans.typed import YEAR_FIRST_SQL, typed_orders
from shoplake.streaming.drops import EpochState, rows_of, run_to_end, tagged_drops

STATE_SCHEMAS = {
    "orders": T.StructType().add("order_id", "long").add("order_date", "date"),
    "payments": T.StructType().add("transaction_id", "long").add("order_id", "long").add("transaction_date", "date").add("settled", "boolean"),
    "listed": T.StructType().add("order_id", "long").add("customer_id", "long").add("order_date", "date").add("due_date", "date"),
    "settled": T.StructType().add("order_id", "long"),
}


def typed_card_payments(payment: DataFrame) -> DataFrame:
    """One row per transaction id: its order, date, and whether it is settled."""
    rows = payment.where(F.col("transaction_id").isNotNull()).select("transaction_id", "line_no", "order_id", "transaction_date", "payment_status")
    settled = F.coalesce(clean_text("payment_status") == "Processed", F.lit(False))
    return first_row_per_key(rows, ["transaction_id"]).select(
        "transaction_id", "order_id", parse_year_first("transaction_date").alias("transaction_date"), settled.alias("settled")
    )


def settles(order: str, payment: str) -> Column:
    """Whether a payment settles an order in time; one without a date does."""
    paid = F.col(f"{payment}.transaction_date")
    return (F.col(f"{order}.order_id") == F.col(f"{payment}.order_id")) & (paid.isNull() | (paid <= F.col(f"{order}.due_date")))


def unpaid_orders_handler(state: EpochState, days: int):
    """The per-micro-batch step: new orders and payments, then what they change in the list."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        orders = typed_orders(rows_of(batch, "orders")).join(state.read("orders", before=epoch), "order_id", "left_anti")
        payments = typed_card_payments(rows_of(batch, "transactions")).join(
            state.read("payments", before=epoch).select("transaction_id"), "transaction_id", "left_anti"
        )
        state.write("payments", payments, epoch)
        owed = orders.where((F.col("status_of_order") == "Processed") & F.col("order_date").isNotNull())
        owed = owed.select("order_id", "customer_id", "order_date", F.date_add("order_date", days).alias("due_date"))
        known = state.read("payments", upto=epoch).where("settled")
        state.write("listed", owed.alias("o").join(known.alias("p"), settles("o", "p"), "left_anti"), epoch)
        state.write("orders", orders.select("order_id", "order_date"), epoch)
        batch.unpersist()
        new = state.read("payments", only=epoch).where("settled")
        paid = state.read("listed", before=epoch).alias("o").join(new.alias("p"), settles("o", "p"), "left_semi")
        state.write("settled", paid.select("order_id"), epoch)

    return handle


def current_unpaid_orders(state: EpochState) -> DataFrame:
    """Orders past their due date on the latest order date seen, without a payment in time."""
    latest = F.lit(state.read("orders").agg(F.max("order_date")).first()[0]).cast("date")
    return state.read("listed").join(state.read("settled"), "order_id", "left_anti").where(F.col("due_date") < latest)


def streaming_unpaid_orders(
    spark: SparkSession, purchase_dir: str, payment_dir: str, work_dir: str, days: int = 7, drops_per_trigger: int = 1
) -> DataFrame:
    """Streams every drop available in the landing folders and returns the orders unpaid after ``days`` days.

    ``work_dir`` holds the stream's checkpoint and state; running again resumes after
    the last finished drop. Columns: order_id, customer_id, order_date, due_date.
    """
    state = EpochState(spark, f"{work_dir}/state", STATE_SCHEMAS)
    stream = tagged_drops(spark, {"orders": purchase_dir, "transactions": payment_dir}, drops_per_trigger)
    run_to_end(stream, unpaid_orders_handler(state, days), f"{work_dir}/checkpoint")
    return current_unpaid_orders(state)


# Reference SQL (DuckDB dialect) over the raw feed tables, for seven days.
UNPAID_ORDERS_SQL = f"""{_V}, paid AS (
  SELECT order_id, {YEAR_FIRST_SQL.format(c='transaction_date')} AS paid_date FROM payment
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1 AND trim(payment_status) = 'Processed'
)
SELECT order_id, customer_id, order_date, order_date + 7 AS due_date FROM orders_t o
WHERE status_of_order = 'Processed' AND order_date + 7 < (SELECT max(order_date) FROM orders_t)
  AND NOT EXISTS (SELECT 1 FROM paid p WHERE p.order_id = o.order_id AND coalesce(paid_date <= o.order_date + 7, true))"""
