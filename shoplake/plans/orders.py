"""Order follow-up: corrections over time, payments and deliveries of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import clean_text, parse_day_first, quarter_label
from shoplake.operators.dedup import first_row_per_key
from shoplake.operators.history import state_history, state_in_drop
from shoplake.plans.sales import order_totals
from shoplake.plans.typed import DAY_FIRST_SQL, ShopData
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V


def order_history(purchase: DataFrame) -> DataFrame:
    """Every state an order has had, with the drop it began in and the drop that replaced it.

    Columns: order_id, from_batch, to_batch (null for the latest), customer_id, order_date, status_of_order.
    """
    state = F.struct(
        "customer_id",
        parse_day_first("order_date").alias("order_date"),
        clean_text("status_of_order").alias("status_of_order"),
    )
    return state_history(purchase, ["order_id"], state).select("order_id", "from_batch", "to_batch", "state.*")


def order_state_at_delivery(purchase: DataFrame, delivery: DataFrame) -> DataFrame:
    """What was known of each delivery's order in the drop that reported the delivery.

    An order has one state in a drop, so a delivery meets at most one; later
    corrections don't count. The state is null for orders that are missing, unknown or
    arrive later.
    Columns: delivery_id, order_id, batch_no, from_batch, order_date, status_of_order.
    """
    reported = first_row_per_key(
        delivery.where(F.col("delivery_id").isNotNull()).select("delivery_id", "line_no", "order_id", "batch_no"), ["delivery_id"]
    )
    states = order_history(purchase).withColumnRenamed("order_id", "known_id")
    known = (F.col("order_id") == F.col("known_id")) & state_in_drop(F.col("batch_no"))
    return reported.join(states, known, "left").select("delivery_id", "order_id", "batch_no", "from_batch", "order_date", "status_of_order")


def payment_reconciliation(data: ShopData) -> DataFrame:
    """Orders whose card payments do not fit them, each with the first problem that applies.

    ``unknown_order``: payments for an order that does not exist; ``paid_cancelled``:
    a settled payment of a cancelled order; ``paid_twice``: several settled payments;
    ``unpaid``: a processed order without a settled payment.
    Columns: order_id, problem, payments, settled_payments, order_sale.
    """
    settled = F.col("payment_status") == "Processed"
    paid = (
        data.payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), F.count_if(settled).alias("settled_payments"))
    )
    orders = data.orders.select("order_id", "status_of_order", F.lit(True).alias("known"))
    matched = orders.join(paid, "order_id", "full").fillna(0, ["payments", "settled_payments"])
    status, times = F.col("status_of_order"), F.col("settled_payments")
    problem = (
        F.when(F.col("known").isNull(), "unknown_order")
        .when((status == "Cancelled") & (times > 0), "paid_cancelled")
        .when(times > 1, "paid_twice")
        .when((status == "Processed") & (times == 0), "unpaid")
    )
    found = matched.select("order_id", problem.alias("problem"), "payments", "settled_payments").where("problem is not null")
    return found.join(order_totals(data), "order_id", "left")


def delivery_on_time_rate(data: ShopData, days: int = 7) -> DataFrame:
    """Share of deliveries of processed orders delivered at most ``days`` days after the order.

    Columns: year and quarter of the order, delivery_type, deliveries, delivered,
    on_time, on_time_rate (null while nothing is delivered).
    """
    orders = data.orders.where((F.col("status_of_order") == "Processed") & F.col("order_date").isNotNull())
    deliveries = data.deliveries.select("order_id", "delivery_type", "delivered_date")
    return (
        deliveries.join(orders.select("order_id", "order_date"), "order_id")
        .groupBy(F.year("order_date").alias("year"), quarter_label("order_date").alias("quarter"), "delivery_type")
        .agg(
            F.count("*").alias("deliveries"),
            F.count("delivered_date").alias("delivered"),
            F.count_if(F.datediff("delivered_date", "order_date") <= days).alias("on_time"),
        )
        .withColumn("on_time_rate", F.try_divide("on_time", "delivered"))
    )


# Reference SQL (DuckDB dialect) over the raw feed tables.

ORDER_HISTORY_SQL = f"""WITH states AS (
  SELECT order_id, batch_no, customer_id,
         {DAY_FIRST_SQL.format(c='order_date')} AS order_date,
         CASE WHEN trim(status_of_order) NOT IN ('', 'NA') THEN trim(status_of_order) END AS status_of_order
  FROM purchase WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, batch_no ORDER BY line_no DESC) = 1
), changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY order_id ORDER BY batch_no)
  QUALIFY row_number() OVER w = 1
       OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
       OR order_date IS DISTINCT FROM lag(order_date) OVER w
       OR status_of_order IS DISTINCT FROM lag(status_of_order) OVER w
)
SELECT order_id, batch_no AS from_batch, lead(batch_no) OVER (PARTITION BY order_id ORDER BY batch_no) AS to_batch,
       customer_id, order_date, status_of_order
FROM changes"""

ORDER_STATE_AT_DELIVERY_SQL = f"""WITH history AS ({ORDER_HISTORY_SQL}), reported AS (
  SELECT delivery_id, order_id, batch_no FROM delivery WHERE delivery_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) = 1
)
SELECT delivery_id, r.order_id, batch_no, from_batch, order_date, status_of_order
FROM reported r LEFT JOIN history h ON h.order_id = r.order_id AND from_batch <= batch_no
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY from_batch DESC NULLS LAST) = 1"""

PAYMENT_RECONCILIATION_SQL = f"""{_V},
paid AS (
  SELECT order_id, count(*) AS payments, count(*) FILTER (WHERE payment_status = 'Processed') AS settled
  FROM payments_t WHERE order_id IS NOT NULL GROUP BY order_id
),
totals AS (
  SELECT order_id, CASE WHEN count(*) = count(quantity * product_price) THEN sum(quantity * product_price) END AS order_sale
  FROM lines_t LEFT JOIN products_t USING (product_id) GROUP BY order_id
),
problems AS (
  SELECT order_id, 'unknown_order' AS problem FROM paid WHERE order_id NOT IN (SELECT order_id FROM orders_t)
  UNION ALL
  SELECT order_id, CASE WHEN status_of_order = 'Cancelled' AND settled > 0 THEN 'paid_cancelled'
                        WHEN settled > 1 THEN 'paid_twice'
                        WHEN status_of_order = 'Processed' AND coalesce(settled, 0) = 0 THEN 'unpaid' END
  FROM orders_t LEFT JOIN paid USING (order_id)
)
SELECT order_id, problem, coalesce(payments, 0) AS payments, coalesce(settled, 0) AS settled_payments, order_sale
FROM problems LEFT JOIN paid USING (order_id) LEFT JOIN totals USING (order_id) WHERE problem IS NOT NULL"""

DELIVERY_ON_TIME_RATE_SQL = f"""{_V}
SELECT CAST(year(order_date) AS INT) AS year, 'Q' || quarter(order_date) AS quarter, delivery_type,
       count(*) AS deliveries, count(delivered_date) AS delivered,
       count(*) FILTER (WHERE delivered_date - order_date <= 7) AS on_time,
       count(*) FILTER (WHERE delivered_date - order_date <= 7) / nullif(count(delivered_date), 0) AS on_time_rate
FROM deliveries_t JOIN orders_t USING (order_id)
WHERE status_of_order = 'Processed' AND order_date IS NOT NULL GROUP BY ALL"""
