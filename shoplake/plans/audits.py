"""Audits of rules the shop states but its load never enforces.

Each audit returns the offending rows (or counts) and changes nothing. They read
the raw feed with the typed-reading rules, first row per id unless stated, and
each is a single pass of filters, one aggregate or one anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.typed import clean_text, parse_date_format, parse_day_first, parse_year_first
from shoplake.operators.dedup import first_row_per_key
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V
from shoplake.plans.typed import typed_categories, typed_deliveries, typed_products
from shoplake.sources.feed import read_feed

# Declared text lengths per feed table and column, as the shop's schema states them.
DECLARED_LENGTHS = {
    "shopper": {
        "first_name": 60, "last_name": 60, "customer_city": 60, "customer_country": 40,
        "customer_email": 50, "customer_phone": 30, "customer_unit": 10, "customer_block": 20,
        "customer_street": 100, "customer_zip_code": 20,
    },
    "merchant": {
        "supplier_name": 255, "supplier_city": 60, "supplier_country": 40, "supplier_email": 50,
        "supplier_phone": 30, "supplier_unit": 10, "supplier_block": 20, "supplier_street": 100,
        "supplier_zip_code": 20,
    },
    "category": {"category_name": 20},
    "product": {"product_name": 60, "product_description": 255},
    "advert": {"ad_url": 255},
    "payment": {"card_number": 16, "cvv": 3},
}

# Date columns per feed table and the form each is written in.
DATE_COLUMNS = {
    "shopper": {"date_of_birth": "day_first"},
    "purchase": {"order_date": "day_first"},
    "advert": {"ad_start_date": "year_first", "ad_end_date": "year_first"},
    "delivery": {"dispatched_date": "year_first", "delivered_date": "year_first"},
    "payment": {"transaction_date": "year_first", "expiry_date": "year_first"},
}


def audit_category_parent(category: DataFrame) -> DataFrame:
    """Categories whose parent id is set but names no category."""
    cats = typed_categories(category)
    ids = cats.select(F.col("category_id").alias("parent_category_id"))
    return (
        cats.where(F.col("parent_category_id").isNotNull())
        .join(ids, on="parent_category_id", how="left_anti")
        .select("category_id", "parent_category_id")
    )


def audit_empty_category(category: DataFrame, product: DataFrame) -> DataFrame:
    """Categories no product is filed under directly (children's products do not count)."""
    cats = typed_categories(category)
    used = typed_products(product).select("category_id").where(F.col("category_id").isNotNull()).distinct()
    return cats.join(used, on="category_id", how="left_anti").select("category_id", "category_name")


def audit_one_per_order(delivery: DataFrame, payment: DataFrame) -> DataFrame:
    """Orders with more than one delivery or more than one payment; reports only.

    One partial aggregate per table, so an order with very many rows is
    counted map-side before the shuffle.
    """
    deliveries = typed_deliveries(delivery).select("order_id")
    payments = first_row_per_key(
        payment.where(F.col("transaction_id").isNotNull()).select("transaction_id", "line_no", "order_id"),
        ["transaction_id"],
    ).select("order_id")

    def multiples(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "order_id", "row_count")
        )

    return multiples(deliveries, "delivery").unionByName(multiples(payments, "transactions"))


def audit_delivery_cost(delivery: DataFrame) -> DataFrame:
    """Delivery types charged more than one distinct cost (3.99 and 3.990 are one cost)."""
    d = typed_deliveries(delivery)
    return (
        d.where(F.col("delivery_cost").isNotNull())
        .groupBy("delivery_type")
        .agg(F.count_distinct("delivery_cost").alias("cost_count"))
        .where(F.col("cost_count") > 1)
    )


def audit_delivery_dates(delivery: DataFrame) -> DataFrame:
    """Deliveries dated on or before their dispatch."""
    d = typed_deliveries(delivery)
    return d.where(F.col("delivered_date") <= F.col("dispatched_date")).select(
        "delivery_id", "dispatched_date", "delivered_date"
    )


def expected_delivery_status():
    """Status implied by the dates: Pending, Shipped once dispatched, Delivered once delivered."""
    return (
        F.when(F.col("dispatched_date").isNull(), F.lit("Pending"))
        .when(F.col("delivered_date").isNull(), F.lit("Shipped"))
        .otherwise(F.lit("Delivered"))
    )


def audit_delivery_status(delivery: DataFrame) -> DataFrame:
    """Deliveries whose status disagrees with the status their dates imply (null status included)."""
    d = typed_deliveries(delivery).withColumn("expected_status", expected_delivery_status())
    return d.where(~F.col("delivery_status").eqNullSafe(F.col("expected_status"))).select(
        "delivery_id", "delivery_status", "expected_status"
    )


def audit_text_length(feed: dict[str, DataFrame]) -> DataFrame:
    """Values longer than their declared length, counted per table and column.

    One aggregate pass per table counts every column at once.
    """
    parts = []
    for table, limits in DECLARED_LENGTHS.items():
        counts = feed[table].agg(
            *[
                F.count(F.when(F.length(F.trim(F.col(c))) > n, 1)).alias(c)
                for c, n in limits.items()
            ]
        )
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("row_count")) for c in limits])
            ).alias("s")
        )
        parts.append(
            stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.row_count").where(F.col("row_count") > 0)
        )
    return reduce(DataFrame.unionByName, parts)


def audit_card_format(payment: DataFrame) -> DataFrame:
    """Payments whose card number is not 16 digits or whose cvv is present and not 3 digits.

    Only the transaction id, line number and two flags come out; no card text.
    """
    card = clean_text("card_number")
    cvv = clean_text("cvv")
    bad_card = F.coalesce(~card.rlike(r"^[0-9]{16}\z"), F.lit(True))
    bad_cvv = F.coalesce(~cvv.rlike(r"^[0-9]{3}\z"), F.lit(False))
    return (
        payment.select("transaction_id", "line_no", bad_card.alias("bad_card"), bad_cvv.alias("bad_cvv"))
        .where(F.col("bad_card") | F.col("bad_cvv"))
    )


def date_parse_audit(feed: dict[str, DataFrame]) -> DataFrame:
    """Per date column: non-blank values that are not valid dates in the column's form, and all non-blank values."""
    parts = []
    for table, cols in DATE_COLUMNS.items():
        aggs = []
        for c, form in cols.items():
            present = clean_text(c).isNotNull()
            parsed = parse_day_first(c) if form == "day_first" else parse_year_first(c)
            aggs += [
                F.count(F.when(present & parsed.isNull(), 1)).alias(f"{c}__bad"),
                F.count(F.when(present, 1)).alias(f"{c}__total"),
            ]
        counts = feed[table].agg(*aggs)
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"{c}__bad").alias("bad_values"),
                            F.col(f"{c}__total").alias("total_values"),
                        )
                        for c in cols
                    ]
                )
            ).alias("s")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.bad_values", "s.total_values"))
    return reduce(DataFrame.unionByName, parts)


def date_format_match(feed: dict[str, DataFrame], formats: tuple[str, ...] = ("dd/mm/yyyy", "yyyy-mm-dd")) -> DataFrame:
    """How many values of each date column are written in each fixed format, to choose one before a load.

    One aggregate pass per table counts every column and format at once.
    Columns: table_name, column_name, date_format, matching_values, total_values.
    """
    parts = []
    for table, columns in DATE_COLUMNS.items():
        totals = [F.count(clean_text(c)).alias(c) for c in columns]
        matches = [F.count(parse_date_format(c, f)).alias(f"{c} {f}") for c in columns for f in formats]
        each = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(f).alias("date_format"),
                F.col(f"{c} {f}").alias("matching_values"),
                F.col(c).alias("total_values"),
            )
            for c in columns
            for f in formats
        ]
        parts.append(feed[table].agg(*totals, *matches).select(F.inline(F.array(*each))))
    return reduce(DataFrame.unionByName, parts)


def read_tables(spark: SparkSession, feed_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_feed(spark, feed_dir, n) for n in names}


# Reference SQL (DuckDB dialect) over the raw feed tables, one statement per audit.
AUDIT_CATEGORY_PARENT_SQL = f"""{_V}
SELECT category_id, parent_category_id FROM categories_t c
WHERE parent_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories_t p WHERE p.category_id = c.parent_category_id)"""

AUDIT_EMPTY_CATEGORY_SQL = f"""{_V}
SELECT category_id, category_name FROM categories_t c
WHERE NOT EXISTS (SELECT 1 FROM products_t p WHERE p.category_id = c.category_id)"""

AUDIT_ONE_PER_ORDER_SQL = f"""{_V}
SELECT 'delivery' AS table_name, order_id, count(*) AS row_count FROM deliveries_t
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions', order_id, count(*) FROM payments_t
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

AUDIT_DELIVERY_COST_SQL = f"""{_V}
SELECT delivery_type, count(DISTINCT delivery_cost) AS cost_count FROM deliveries_t
WHERE delivery_cost IS NOT NULL GROUP BY delivery_type HAVING count(DISTINCT delivery_cost) > 1"""

AUDIT_DELIVERY_DATES_SQL = f"""{_V}
SELECT delivery_id, dispatched_date, delivered_date FROM deliveries_t WHERE delivered_date <= dispatched_date"""

AUDIT_DELIVERY_STATUS_SQL = f"""{_V}, e AS (
  SELECT delivery_id, delivery_status,
         CASE WHEN dispatched_date IS NULL THEN 'Pending' WHEN delivered_date IS NULL THEN 'Shipped'
              ELSE 'Delivered' END AS expected_status
  FROM deliveries_t
)
SELECT delivery_id, delivery_status, expected_status FROM e WHERE delivery_status IS DISTINCT FROM expected_status"""

AUDIT_TEXT_LENGTH_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length(trim({c})) > {n}) AS row_count FROM {t}"
    for t, cols in DECLARED_LENGTHS.items()
    for c, n in cols.items()
) + ") WHERE row_count > 0"

_TEXT = "CASE WHEN trim({c}) IN ('', 'NA') THEN NULL ELSE trim({c}) END"
AUDIT_CARD_FORMAT_SQL = f"""
SELECT DISTINCT transaction_id, line_no, bad_card, bad_cvv FROM (
  SELECT transaction_id, line_no,
         coalesce(NOT regexp_matches({_TEXT.format(c='card_number')}, '^[0-9]{{16}}$'), true) AS bad_card,
         coalesce(NOT regexp_matches({_TEXT.format(c='cvv')}, '^[0-9]{{3}}$'), false) AS bad_cvv
  FROM payment
) WHERE bad_card OR bad_cvv"""

_DAY_FIRST = (
    "CAST(try_strptime(regexp_replace(trim({c}), '[.-]', '/', 'g'), '%d/%m/%Y') AS DATE) IS NOT NULL "
    "AND regexp_matches(trim({c}), '^[0-9]{{1,2}}[/.-][0-9]{{1,2}}[/.-][0-9]{{4}}$')"
)
_YEAR_FIRST = (
    "CAST(try_strptime(regexp_replace(trim({c}), '/', '-', 'g'), '%Y-%m-%d') AS DATE) IS NOT NULL "
    "AND regexp_matches(trim({c}), '^[0-9]{{4}}[/-][0-9]{{1,2}}[/-][0-9]{{1,2}}$')"
)
DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_TEXT.format(c=c)} IS NOT NULL AND NOT ({(_DAY_FIRST if form == 'day_first' else _YEAR_FIRST).format(c=c)})) AS bad_values, "
    f"count({_TEXT.format(c=c)}) AS total_values FROM {t}"
    for t, cols in DATE_COLUMNS.items()
    for c, form in cols.items()
)

_FORMAT_SQL = {
    "dd/mm/yyyy": ("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%d/%m/%Y"),
    "yyyy-mm-dd": ("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "%Y-%m-%d"),
}
DATE_FORMAT_MATCH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{f}' AS date_format, "
    f"count(*) FILTER (WHERE regexp_matches(trim({c}), '{pattern}') AND try_strptime(trim({c}), '{form}') IS NOT NULL) AS matching_values, "
    f"count({_TEXT.format(c=c)}) AS total_values FROM {t}"
    for t, cols in DATE_COLUMNS.items()
    for c in cols
    for f, (pattern, form) in _FORMAT_SQL.items()
)
