"""How long each product's stock will last, and how much of it to order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import line_revenue, parse_count
from shoplake.operators.dedup import first_row_per_key
from shoplake.operators.ranking import values_at_shares
from shoplake.plans.typed import COUNT_SQL, ShopData
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V
from shoplake.session import checkpoint_root

DAYS = 365
PRICE_LIMIT = 10**8  # the stored price column has eight digits before the point; longer prices are typing errors
# Products that make the first 80 % of revenue, the next 15 % and the rest, each with the
# normal quantile of the share of delivery periods that its stock should outlast (99, 95, 90 %).
CLASSES = {"A": (80, 2.326), "B": (95, 1.645), "C": (100, 1.282)}


def product_stock(product: DataFrame) -> DataFrame:
    """One row per product id of the feed with its stock as a number."""
    first = first_row_per_key(product.where(F.col("product_id").isNotNull()).select("product_id", "line_no", "product_stock"), ["product_id"])
    return first.select("product_id", parse_count("product_stock").alias("stock"))


def product_demand(data: ShopData, days: int = DAYS) -> DataFrame:
    """units_sold and day_squares (squared units a day, added up) of each product sold in the last ``days`` days.

    The last day is that of the latest processed order. Lines without a positive
    quantity are left out. Lines are added up by product and day first, so a
    best-seller is at most ``days`` rows afterwards.
    """
    processed = data.orders.where(F.col("status_of_order") == "Processed")
    last = processed.agg(F.max("order_date")).first()[0]
    recent = processed.where(F.col("order_date") > F.date_sub(F.lit(last).cast("date"), days)).select("order_id", "order_date")
    daily = data.lines.where(F.col("quantity") > 0).join(recent, "order_id").groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units"))
    units = F.col("units").cast("double")
    return daily.groupBy("product_id").agg(F.sum("units").alias("units_sold"), F.sum(units * units).alias("day_squares"))


def stock_cover(data: ShopData, stock: DataFrame, days: int = DAYS, lead_days: int = 14, cover_days: int = 30) -> DataFrame:
    """For every product its class, stock, units sold, days left, reorder level and units to order.

    ``stock`` gives the stock by product_id. A product's class says how much of the
    last ``days`` days' revenue hangs on it (see ``CLASSES``); products of equal revenue
    share one, and those without revenue or a possible price are in C. The reorder level is the demand
    expected in the ``lead_days`` that a delivery takes, plus a reserve for its
    variation from day to day, larger for the more important classes. At or below that
    level, units_to_order fill the stock up to it and ``cover_days`` more of demand;
    above it they are 0. days_left is null without sales, and both are null if the
    stock is unknown. A negative stock, sold but not yet there, has no days left.
    """
    checkpoint_root(stock.sparkSession)
    price = F.when(F.abs("product_price") < PRICE_LIMIT, F.col("product_price"))
    products = data.products.select("product_id", "product_price").join(stock, "product_id", "left").join(product_demand(data, days), "product_id", "left")
    products = products.fillna(0, ["units_sold", "day_squares"]).withColumn("revenue", line_revenue("units_sold", price)).checkpoint()
    border_a, border_b = values_at_shares(products, "revenue", [CLASSES["A"][0], CLASSES["B"][0]])
    value_class = F.when(F.col("revenue") >= F.lit(border_a), "A").when(F.col("revenue") >= F.lit(border_b), "B").otherwise("C")
    reserve = F.element_at(F.create_map(*[F.lit(x) for name, (_, z) in CLASSES.items() for x in (name, z)]), F.col("value_class"))
    sold = F.col("units_sold").cast("double")
    deviation = F.sqrt(F.greatest(days * F.col("day_squares") - sold * sold, F.lit(0.0)) * lead_days)
    wanted = F.col("reorder_level") + F.ceil(sold * cover_days / days) - F.col("stock")
    return (
        products.withColumn("value_class", value_class)
        .withColumn("reorder_level", F.ceil((sold * lead_days + reserve * deviation) / days))
        .select(
            "product_id",
            "value_class",
            "stock",
            "units_sold",
            F.when(sold > 0, F.floor(F.greatest("stock", F.lit(0)) * F.lit(float(days)) / sold)).alias("days_left"),
            "reorder_level",
            F.when(F.col("stock") > F.col("reorder_level"), 0).when(F.col("stock").isNotNull(), wanted).alias("units_to_order"),
        )
        .withColumn("days_left", F.when(F.col("stock").isNotNull(), F.col("days_left")))
    )


STOCK_COVER_SQL = f"""{_V}, stock AS (
  SELECT product_id, {COUNT_SQL.format(c='product_stock')} AS stock FROM product WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
), processed AS (
  SELECT order_id, order_date FROM orders_t WHERE status_of_order = 'Processed' AND order_date IS NOT NULL
), daily AS (
  SELECT product_id, order_date, sum(quantity) AS units FROM lines_t JOIN processed USING (order_id)
  WHERE quantity > 0 AND order_date > (SELECT max(order_date) FROM processed) - 365 GROUP BY ALL
), demand AS (
  SELECT product_id, CAST(sum(units) AS DOUBLE) AS sold, CAST(sum(units * units) AS DOUBLE) AS squares FROM daily GROUP BY product_id
), earned AS (
  SELECT product_id, stock, coalesce(sold, 0) AS sold, coalesce(squares, 0) AS squares,
         CASE WHEN abs(product_price) < 1e8 AND sold > 0
              THEN CAST(CAST(sold AS DECIMAL(17, 0)) * CAST(product_price AS DECIMAL(20, 6)) AS DECIMAL(30, 6)) ELSE 0 END AS revenue
  FROM products_t JOIN stock USING (product_id) LEFT JOIN demand USING (product_id)
), shares AS (
  SELECT *, (SELECT coalesce(sum(m.revenue), 0) FROM earned m WHERE m.revenue > e.revenue) AS larger,
         (SELECT sum(revenue) FROM earned WHERE revenue > 0) AS total
  FROM earned e
), classed AS (
  SELECT *, CASE WHEN revenue <= 0 THEN 'C' WHEN larger * 100 < total * 80 THEN 'A' WHEN larger * 100 < total * 95 THEN 'B' ELSE 'C' END AS value_class
  FROM shares
), levels AS (
  SELECT *, CAST(ceil((sold * 14 + CASE value_class WHEN 'A' THEN 2.326::DOUBLE WHEN 'B' THEN 1.645::DOUBLE ELSE 1.282::DOUBLE END
                       * sqrt(greatest(365 * squares - sold * sold, 0) * 14)) / 365) AS BIGINT) AS reorder_level
  FROM classed
)
SELECT product_id, value_class, stock, CAST(sold AS BIGINT) AS units_sold,
       CASE WHEN sold > 0 AND stock IS NOT NULL THEN CAST(floor(greatest(stock, 0) * 365.0::DOUBLE / sold) AS BIGINT) END AS days_left, reorder_level,
       CASE WHEN stock > reorder_level THEN 0 WHEN stock IS NOT NULL THEN reorder_level + CAST(ceil(sold * 30 / 365) AS BIGINT) - stock END AS units_to_order
FROM levels"""
