"""Single load rules applied on their own to raw feed rows.

These are the building blocks of the load, exposed one at a time so a data team
can inspect what each rule catches: row counts, typing, required values,
allowed values, first row per key, first-come acceptance over several keys,
rejection of already-stored keys and the foreign-key filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import clean_text, first_failing
from shoplake.operators.dedup import first_come_accept, first_row_per_key
from shoplake.operators.keys import keep_if_parent_exists
from shoplake.operators.validate import type_failed, typed_value
from shoplake.sources.feed import FEED_TABLES, FEED_TO_STORED
from shoplake.spec import CUSTOMER, DELIVERY, ORDERS, PRODUCT, TRANSACTIONS, TableSpec


def row_counts(feed: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed table, repeated rows and rows with nulls included."""
    parts = [feed[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in FEED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def type_conform(rows: DataFrame, spec: TableSpec = PRODUCT) -> DataFrame:
    """Every row with its typed columns and ``failed_column``, the first column whose text fails its type.

    With the product spec this gives line_no, product_id, product_price,
    product_stock, rating and failed_column.
    """
    typed = [c for c in spec.columns if c.kind not in ("id", "text")]
    failed = first_failing([(c.name, type_failed(c)) for c in typed])
    ids = [c.name for c in spec.columns if c.name in spec.primary_key]
    return rows.select(
        "line_no", *ids, *[typed_value(c).alias(c.name) for c in typed], failed.alias("failed_column")
    )


def not_null_check(rows: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Rows missing a required value: line_no, the primary key, and the first missing column."""
    required = [c.name for c in spec.columns if c.required]
    missing = first_failing([(c, clean_text(F.col(c).cast("string")).isNull()) for c in required])
    return (
        rows.select("line_no", *spec.primary_key, missing.alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def enum_check(feed: dict[str, DataFrame]) -> DataFrame:
    """Order, delivery and payment rows whose status or type is outside its list, one row per (row, column)."""
    parts = []
    for spec in (ORDERS, DELIVERY, TRANSACTIONS):
        rows = feed[spec.feed]
        for col, values in spec.enums.items():
            v = clean_text(col)
            parts.append(
                rows.where(v.isNotNull() & ~v.isin(*values)).select(
                    F.lit(spec.feed).alias("table_name"), "line_no", F.lit(col).alias("column_name"), v.alias("value")
                )
            )
    return reduce(DataFrame.unionByName, parts)


def primary_key_dedup(purchase: DataFrame) -> DataFrame:
    """The first purchase row per order id, raw columns unchanged."""
    first = first_row_per_key(
        purchase.where(F.col("order_id").isNotNull()).select("order_id", "line_no", "customer_id", "order_date", "status_of_order"),
        ["order_id"],
    )
    return first.select("order_id", "line_no", "customer_id", "order_date", "status_of_order")


def composite_key_dedup(order_line: DataFrame) -> DataFrame:
    """The first order line per (order_id, product_id), quantities of repeats not added."""
    rows = order_line.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    first = first_row_per_key(rows.select("order_id", "product_id", "line_no", "quantity"), ["order_id", "product_id"])
    return first.select("order_id", "product_id", "line_no", "quantity")


def unique_keys_dedup(shopper: DataFrame) -> DataFrame:
    """Shopper rows accepted first-come on id, email and phone; a rejected row claims nothing.

    Keys are trimmed and compared exactly; a blank key clashes with nothing.
    """
    rows = shopper.select(
        "line_no",
        "customer_id",
        F.col("customer_id").alias("_k_id"),
        clean_text("customer_email").alias("_k_email"),
        clean_text("customer_phone").alias("_k_phone"),
    )
    accepted = first_come_accept(rows, "line_no", "line_no", ["_k_id", "_k_email", "_k_phone"])
    return rows.join(accepted.select("line_no"), on="line_no", how="left_semi").select("line_no", "customer_id")


def existing_key_reject(purchase: DataFrame, stored_upto_batch: int = 24) -> DataFrame:
    """Rows of the drops after ``stored_upto_batch`` whose order id is not already stored.

    Stored ids are those of rows in drops up to ``stored_upto_batch``. Repeats
    inside the new drops are kept here; first-row-per-key is a separate rule.
    """
    stored = purchase.where(F.col("batch_no") <= stored_upto_batch).select("order_id").where(F.col("order_id").isNotNull())
    new = purchase.where(F.col("batch_no") > stored_upto_batch)
    return new.join(stored.distinct(), on="order_id", how="left_anti").select("order_id", "line_no", "batch_no")


def fk_filter(purchase: DataFrame, shopper: DataFrame) -> DataFrame:
    """Purchase rows whose customer exists in the shopper feed; never multiplies rows."""
    return keep_if_parent_exists(purchase, "customer_id", shopper, "customer_id").select(
        "line_no", "order_id", "customer_id"
    )


def fk_filter_multi(order_line: DataFrame, purchase: DataFrame, product: DataFrame) -> DataFrame:
    """Order lines whose order and product both exist in their feeds."""
    kept = keep_if_parent_exists(order_line, "order_id", purchase, "order_id")
    kept = keep_if_parent_exists(kept, "product_id", product, "product_id")
    return kept.select("line_no", "order_id", "product_id")


def feed_by_stored_name(feed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw feed rows keyed by stored table name."""
    return {FEED_TO_STORED[n]: df for n, df in feed.items()}


# Reference SQL (DuckDB dialect) over the raw feed tables, one statement per rule.
_TEXT = "CASE WHEN trim({c}) IN ('', 'NA') THEN NULL ELSE trim({c}) END"

ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in FEED_TABLES)


def _fits(c: str, whole: int, scale: int) -> str:
    return f"regexp_matches({_TEXT.format(c=c)}, '^-?[0-9]{{1,{whole}}}([.][0-9]{{1,{scale}}})?$')"


_STOCK_OK = (
    f"regexp_matches({_TEXT.format(c='product_stock')}, '^-?[0-9]+$') "
    f"AND TRY_CAST({_TEXT.format(c='product_stock')} AS INT) IS NOT NULL"
)
TYPE_CONFORM_SQL = f"""
SELECT DISTINCT line_no, product_id,
  CASE WHEN {_fits('product_price', 8, 2)} THEN CAST({_TEXT.format(c='product_price')} AS DECIMAL(10,2)) END AS product_price,
  CASE WHEN {_STOCK_OK} THEN CAST({_TEXT.format(c='product_stock')} AS INT) END AS product_stock,
  CASE WHEN {_fits('rating', 1, 2)} THEN CAST({_TEXT.format(c='rating')} AS DECIMAL(3,2)) END AS rating,
  CASE
    WHEN {_TEXT.format(c='product_price')} IS NOT NULL AND NOT {_fits('product_price', 8, 2)} THEN 'product_price'
    WHEN {_TEXT.format(c='product_stock')} IS NOT NULL AND NOT ({_STOCK_OK}) THEN 'product_stock'
    WHEN {_TEXT.format(c='rating')} IS NOT NULL AND NOT {_fits('rating', 1, 2)} THEN 'rating'
  END AS failed_column
FROM product"""

_REQUIRED_CUSTOMER = [c.name for c in CUSTOMER.columns if c.required]
NOT_NULL_CHECK_SQL = f"""
SELECT DISTINCT line_no, customer_id, column_name FROM (
  SELECT line_no, customer_id, CASE
    {' '.join(f"WHEN {_TEXT.format(c=f'CAST({c} AS VARCHAR)')} IS NULL THEN '{c}'" for c in _REQUIRED_CUSTOMER)}
  END AS column_name FROM shopper
) WHERE column_name IS NOT NULL"""

ENUM_CHECK_SQL = " UNION ".join(
    f"SELECT '{spec.feed}' AS table_name, line_no, '{col}' AS column_name, {_TEXT.format(c=col)} AS value "
    f"FROM {spec.feed} WHERE {_TEXT.format(c=col)} IS NOT NULL "
    f"AND {_TEXT.format(c=col)} NOT IN ({', '.join(repr(v) for v in values)})"
    for spec in (ORDERS, DELIVERY, TRANSACTIONS)
    for col, values in spec.enums.items()
)

PRIMARY_KEY_DEDUP_SQL = """
SELECT order_id, line_no, customer_id, order_date, status_of_order FROM purchase
WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1"""

COMPOSITE_KEY_DEDUP_SQL = """
SELECT order_id, product_id, line_no, quantity FROM order_line
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_no) = 1"""

EXISTING_KEY_REJECT_SQL = """
SELECT DISTINCT order_id, line_no, batch_no FROM purchase p
WHERE batch_no > 24
  AND NOT EXISTS (SELECT 1 FROM purchase s WHERE s.batch_no <= 24 AND s.order_id = p.order_id)"""

FK_FILTER_SQL = """
SELECT DISTINCT line_no, order_id, customer_id FROM purchase p
WHERE EXISTS (SELECT 1 FROM shopper s WHERE s.customer_id = p.customer_id)"""

FK_FILTER_MULTI_SQL = """
SELECT DISTINCT line_no, order_id, product_id FROM order_line l
WHERE EXISTS (SELECT 1 FROM purchase o WHERE o.order_id = l.order_id)
  AND EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id)"""

_CASCADE = """
WITH
k_customer AS (SELECT DISTINCT line_no, customer_id FROM shopper),
k_supplier AS (SELECT DISTINCT line_no, supplier_id FROM merchant),
k_category AS (SELECT DISTINCT line_no, category_id FROM category),
k_product AS (
  SELECT DISTINCT line_no, product_id FROM product p
  WHERE EXISTS (SELECT 1 FROM k_supplier s WHERE s.supplier_id = p.supplier_id)
    AND EXISTS (SELECT 1 FROM k_category c WHERE c.category_id = p.category_id)
),
k_advertisement AS (
  SELECT DISTINCT line_no FROM advert a WHERE EXISTS (SELECT 1 FROM k_product p WHERE p.product_id = a.product_id)
),
k_orders AS (
  SELECT DISTINCT line_no, order_id FROM purchase o
  WHERE EXISTS (SELECT 1 FROM k_customer c WHERE c.customer_id = o.customer_id)
),
k_order_details AS (
  SELECT DISTINCT line_no FROM order_line l
  WHERE EXISTS (SELECT 1 FROM k_orders o WHERE o.order_id = l.order_id)
    AND EXISTS (SELECT 1 FROM k_product p WHERE p.product_id = l.product_id)
),
k_delivery AS (
  SELECT DISTINCT line_no FROM delivery d WHERE EXISTS (SELECT 1 FROM k_orders o WHERE o.order_id = d.order_id)
),
k_transactions AS (
  SELECT DISTINCT line_no FROM payment t WHERE EXISTS (SELECT 1 FROM k_orders o WHERE o.order_id = t.order_id)
),
kept AS (
  SELECT 'customer' AS table_name, line_no FROM k_customer UNION ALL
  SELECT 'supplier', line_no FROM k_supplier UNION ALL
  SELECT 'category', line_no FROM k_category UNION ALL
  SELECT 'product', line_no FROM k_product UNION ALL
  SELECT 'advertisement', line_no FROM k_advertisement UNION ALL
  SELECT 'orders', line_no FROM k_orders UNION ALL
  SELECT 'order_details', line_no FROM k_order_details UNION ALL
  SELECT 'delivery', line_no FROM k_delivery UNION ALL
  SELECT 'transactions', line_no FROM k_transactions
),
before AS (
  SELECT 'customer' AS table_name, count(DISTINCT line_no) AS n FROM shopper UNION ALL
  SELECT 'supplier', count(DISTINCT line_no) FROM merchant UNION ALL
  SELECT 'category', count(DISTINCT line_no) FROM category UNION ALL
  SELECT 'product', count(DISTINCT line_no) FROM product UNION ALL
  SELECT 'advertisement', count(DISTINCT line_no) FROM advert UNION ALL
  SELECT 'orders', count(DISTINCT line_no) FROM purchase UNION ALL
  SELECT 'order_details', count(DISTINCT line_no) FROM order_line UNION ALL
  SELECT 'delivery', count(DISTINCT line_no) FROM delivery UNION ALL
  SELECT 'transactions', count(DISTINCT line_no) FROM payment
)"""

FK_CASCADE_SQL = _CASCADE + " SELECT table_name, line_no FROM kept"

FK_DROP_REPORT_SQL = _CASCADE + """
SELECT b.table_name, b.n AS rows_before, count(k.line_no) AS rows_after, b.n - count(k.line_no) AS dropped
FROM before b LEFT JOIN kept k USING (table_name) GROUP BY b.table_name, b.n"""
