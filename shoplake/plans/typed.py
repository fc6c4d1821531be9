"""Typed, de-duplicated views of the shop's tables for analysis.

Analyses start from a :class:`ShopData`, which holds one typed DataFrame per
table with each id once. It can be built two ways:

* :meth:`ShopData.from_feed` reads the raw feed with the typed-reading rules
  (see :mod:`shoplake.functions.typed`) and keeps the first row (smallest
  ``line_no``) per id, ignoring rows with a null id;
* :meth:`ShopData.from_store` reads the validated stored tables, where every
  row is already typed and each id appears once.

Only the columns the analyses use are read, so Parquet column pruning keeps
long text such as descriptions off the wire.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.typed import (
    clean_text,
    parse_count,
    parse_day_first,
    parse_number,
    parse_year_first,
    quarter_label,
)
from shoplake.operators.dedup import first_row_per_key
from shoplake.sources.feed import read_feed


def typed_orders(purchase: DataFrame) -> DataFrame:
    """One row per order id: customer, parsed order date, year, quarter label and status."""
    first = first_row_per_key(
        purchase.where(F.col("order_id").isNotNull()).select("order_id", "line_no", "customer_id", "order_date", "status_of_order"),
        ["order_id"],
    )
    d = parse_day_first("order_date")
    return first.select(
        "order_id",
        "customer_id",
        d.alias("order_date"),
        F.year(d).alias("order_year"),
        quarter_label(d).alias("order_quarter"),
        clean_text("status_of_order").alias("status_of_order"),
    )


def typed_order_lines(order_line: DataFrame) -> DataFrame:
    """First line per (order_id, product_id) among lines with both ids, with a parsed quantity."""
    first = first_row_per_key(
        order_line.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
            "order_id", "product_id", "line_no", "quantity"
        ),
        ["order_id", "product_id"],
    )
    return first.select("order_id", "product_id", parse_count("quantity").alias("quantity"))


def typed_products(product: DataFrame) -> DataFrame:
    """One row per product id with its supplier, category, price and rating as numbers."""
    first = first_row_per_key(
        product.where(F.col("product_id").isNotNull()).select(
            "product_id", "line_no", "supplier_id", "category_id", "product_price", "rating"
        ),
        ["product_id"],
    )
    return first.select(
        "product_id",
        "supplier_id",
        "category_id",
        parse_number("product_price").alias("product_price"),
        parse_number("rating").alias("rating"),
    )


def typed_customers(shopper: DataFrame) -> DataFrame:
    """One row per customer id with the trimmed city and parsed birth date."""
    first = first_row_per_key(
        shopper.where(F.col("customer_id").isNotNull()).select("customer_id", "line_no", "customer_city", "date_of_birth"),
        ["customer_id"],
    )
    return first.select(
        "customer_id",
        clean_text("customer_city").alias("customer_city"),
        parse_day_first("date_of_birth").alias("date_of_birth"),
    )


def typed_categories(category: DataFrame) -> DataFrame:
    """One row per category id with its name and parent."""
    first = first_row_per_key(
        category.where(F.col("category_id").isNotNull()).select("category_id", "line_no", "category_name", "parent_category_id"),
        ["category_id"],
    )
    return first.select("category_id", clean_text("category_name").alias("category_name"), "parent_category_id")


def typed_deliveries(delivery: DataFrame) -> DataFrame:
    """One row per delivery id with its order, parsed dates, type, status and cost."""
    first = first_row_per_key(
        delivery.where(F.col("delivery_id").isNotNull()).select(
            "delivery_id", "line_no", "order_id", "delivery_type", "dispatched_date", "delivered_date",
            "delivery_status", "delivery_cost",
        ),
        ["delivery_id"],
    )
    return first.select(
        "delivery_id",
        "order_id",
        clean_text("delivery_type").alias("delivery_type"),
        parse_year_first("dispatched_date").alias("dispatched_date"),
        parse_year_first("delivered_date").alias("delivered_date"),
        clean_text("delivery_status").alias("delivery_status"),
        parse_number("delivery_cost").alias("delivery_cost"),
    )


def typed_payments(payment: DataFrame) -> DataFrame:
    """One row per transaction id with its order and status; no card data."""
    first = first_row_per_key(
        payment.where(F.col("transaction_id").isNotNull()).select("transaction_id", "line_no", "order_id", "payment_status"),
        ["transaction_id"],
    )
    return first.select("transaction_id", "order_id", clean_text("payment_status").alias("payment_status"))


def typed_adverts(advert: DataFrame) -> DataFrame:
    """One row per advert id with its product and parsed dates."""
    first = first_row_per_key(
        advert.where(F.col("ad_id").isNotNull()).select("ad_id", "line_no", "product_id", "ad_start_date", "ad_end_date"),
        ["ad_id"],
    )
    return first.select(
        "ad_id",
        "product_id",
        parse_year_first("ad_start_date").alias("ad_start_date"),
        parse_year_first("ad_end_date").alias("ad_end_date"),
    )


@dataclass
class ShopData:
    """Typed tables for analysis, each with one row per id.

    Columns:

    * ``orders``: order_id, customer_id, order_date, order_year, order_quarter, status_of_order
    * ``lines``: order_id, product_id, quantity
    * ``products``: product_id, supplier_id, category_id, product_price (double), rating (double)
    * ``customers``: customer_id, customer_city, date_of_birth
    * ``categories``: category_id, category_name, parent_category_id
    * ``deliveries``: delivery_id, order_id, delivery_type, dispatched_date, delivered_date,
      delivery_status, delivery_cost
    * ``payments``: transaction_id, order_id, payment_status
    * ``adverts``: ad_id, product_id, ad_start_date, ad_end_date
    """

    loader: object

    @cached_property
    def orders(self) -> DataFrame:
        return self.loader("orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.loader("lines")

    @cached_property
    def products(self) -> DataFrame:
        return self.loader("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.loader("customers")

    @cached_property
    def categories(self) -> DataFrame:
        return self.loader("categories")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.loader("deliveries")

    @cached_property
    def payments(self) -> DataFrame:
        return self.loader("payments")

    @cached_property
    def adverts(self) -> DataFrame:
        return self.loader("adverts")

    @classmethod
    def from_feed(cls, spark: SparkSession, feed_dir: str) -> "ShopData":
        """Typed reading of the raw feed, first row per id."""
        readers = {
            "orders": lambda: typed_orders(read_feed(spark, feed_dir, "purchase")),
            "lines": lambda: typed_order_lines(read_feed(spark, feed_dir, "order_line")),
            "products": lambda: typed_products(read_feed(spark, feed_dir, "product")),
            "customers": lambda: typed_customers(read_feed(spark, feed_dir, "shopper")),
            "categories": lambda: typed_categories(read_feed(spark, feed_dir, "category")),
            "deliveries": lambda: typed_deliveries(read_feed(spark, feed_dir, "delivery")),
            "payments": lambda: typed_payments(read_feed(spark, feed_dir, "payment")),
            "adverts": lambda: typed_adverts(read_feed(spark, feed_dir, "advert")),
        }
        return cls(lambda name: readers[name]())

    @classmethod
    def from_store(cls, store, upto: int | None = None) -> "ShopData":
        """The validated stored tables of a :class:`shoplake.plans.store.TableStore`.

        ``upto`` keeps the loads up to that number: the tables as they stood
        after that load.
        """

        def read(name: str) -> DataFrame:
            return store.read(name, upto=upto)

        def load(name: str) -> DataFrame:
            if name == "orders":
                o = read("orders")
                return o.select(
                    "order_id",
                    "customer_id",
                    "order_date",
                    F.year("order_date").alias("order_year"),
                    quarter_label("order_date").alias("order_quarter"),
                    "status_of_order",
                )
            if name == "lines":
                return read("order_details").select("order_id", "product_id", F.col("quantity").cast("bigint").alias("quantity"))
            if name == "products":
                return read("product").select(
                    "product_id",
                    "supplier_id",
                    "category_id",
                    F.col("product_price").cast("double").alias("product_price"),
                    F.col("rating").cast("double").alias("rating"),
                )
            if name == "customers":
                return read("customer").select("customer_id", "customer_city", "date_of_birth")
            if name == "categories":
                return read("category").select("category_id", "category_name", "parent_category_id")
            if name == "deliveries":
                return read("delivery").select(
                    "delivery_id", "order_id", "delivery_type", "dispatched_date", "delivered_date",
                    "delivery_status", F.col("delivery_cost").cast("double").alias("delivery_cost"),
                )
            if name == "payments":
                return read("transactions").select("transaction_id", "order_id", "payment_status")
            if name == "adverts":
                return read("advertisement").select("ad_id", "product_id", "ad_start_date", "ad_end_date")
            raise KeyError(name)

        return cls(load)


# Reference SQL (DuckDB dialect) for the typed reading above, as a WITH clause
# that query statements extend. Tables are the raw feed tables under their names.
DAY_FIRST_SQL = (
    "CASE WHEN regexp_matches(trim({c}), '^[0-9]{{1,2}}[/.-][0-9]{{1,2}}[/.-][0-9]{{4}}$') "
    "THEN CAST(try_strptime(regexp_replace(trim({c}), '[.-]', '/', 'g'), '%d/%m/%Y') AS DATE) END"
)
YEAR_FIRST_SQL = (
    "CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}[/-][0-9]{{1,2}}[/-][0-9]{{1,2}}$') "
    "THEN CAST(try_strptime(regexp_replace(trim({c}), '/', '-', 'g'), '%Y-%m-%d') AS DATE) END"
)
_TEXT_SQL = "CASE WHEN trim({c}) IN ('', 'NA') THEN NULL ELSE trim({c}) END"
NUMBER_SQL = "CASE WHEN regexp_matches(trim({c}), '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
COUNT_SQL = "CASE WHEN regexp_matches(trim({c}), '^-?[0-9]+$') THEN TRY_CAST(trim({c}) AS BIGINT) END"

TYPED_FEED_VIEWS_SQL = f"""
WITH
orders_t AS (
  SELECT order_id, customer_id, {DAY_FIRST_SQL.format(c='order_date')} AS order_date,
         {_TEXT_SQL.format(c='status_of_order')} AS status_of_order
  FROM purchase WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
),
lines_t AS (
  SELECT order_id, product_id, {COUNT_SQL.format(c='quantity')} AS quantity
  FROM order_line WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_no) = 1
),
products_t AS (
  SELECT product_id, supplier_id, category_id, {NUMBER_SQL.format(c='product_price')} AS product_price,
         {NUMBER_SQL.format(c='rating')} AS rating
  FROM product WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
),
customers_t AS (
  SELECT customer_id, {_TEXT_SQL.format(c='customer_city')} AS customer_city,
         {DAY_FIRST_SQL.format(c='date_of_birth')} AS date_of_birth
  FROM shopper WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
),
categories_t AS (
  SELECT category_id, {_TEXT_SQL.format(c='category_name')} AS category_name, parent_category_id
  FROM category WHERE category_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY line_no) = 1
),
deliveries_t AS (
  SELECT delivery_id, order_id, {_TEXT_SQL.format(c='delivery_type')} AS delivery_type,
         {YEAR_FIRST_SQL.format(c='dispatched_date')} AS dispatched_date,
         {YEAR_FIRST_SQL.format(c='delivered_date')} AS delivered_date,
         {_TEXT_SQL.format(c='delivery_status')} AS delivery_status,
         {NUMBER_SQL.format(c='delivery_cost')} AS delivery_cost
  FROM delivery WHERE delivery_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) = 1
),
payments_t AS (
  SELECT transaction_id, order_id, {_TEXT_SQL.format(c='payment_status')} AS payment_status
  FROM payment WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
),
adverts_t AS (
  SELECT ad_id, product_id, {YEAR_FIRST_SQL.format(c='ad_start_date')} AS ad_start_date,
         {YEAR_FIRST_SQL.format(c='ad_end_date')} AS ad_end_date
  FROM advert WHERE ad_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY line_no) = 1
),
year_t AS (SELECT CAST(max(year(order_date)) AS INT) AS y FROM orders_t),
current_t AS (
  SELECT o.* FROM orders_t o, year_t
  WHERE o.order_date BETWEEN make_date(year_t.y, 1, 1) AND make_date(year_t.y, 12, 31)
    AND o.status_of_order = 'Processed'
),
sales_lines_t AS (
  SELECT l.order_id, l.product_id, o.order_date, l.quantity * p.product_price AS revenue
  FROM lines_t l JOIN orders_t o USING (order_id) JOIN products_t p USING (product_id)
)"""
