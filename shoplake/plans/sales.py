"""Sales analyses: revenue per order, city, category, quarter and period.

Revenue of an order line is its quantity times its product's list price; it is
missing when either is missing or the product is unknown. It is summed as a decimal,
so equal revenues tie, and given as a double. "Current orders" of a
year are the processed orders dated in that calendar year; every yearly report
starts from them. The year defaults to the latest year of any order.

Plan notes. Lines are restricted to the year's current orders with a semi join
before any pricing, so the costly line-level work only touches one year. Joins
to products and customers are plain equi-joins: adaptive execution broadcasts
a side only once it is measured to be small, and splits the partition of a hot
key (a best-selling product, a guest-checkout customer) on the large side.
Per-order totals are aggregated before they are joined to cities, so the city
join sees one row per order, not per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed import line_revenue, present_sum, strict_sum, thousands_label, year_quarter_label
from shoplake.operators.ranking import position_where, top_k_with_ties
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V
from shoplake.plans.typed import ShopData
from shoplake.session import partitions_for

ORDERS_PER_TASK = 200_000


def latest_year_frame(data: ShopData) -> DataFrame:
    """One row, ``max_year``: the latest calendar year of any dated order, cancelled ones included."""
    return data.orders.agg(F.max("order_year").cast("int").alias("max_year"))


def latest_year(data: ShopData) -> int | None:
    """The latest order year as a Python value, resolved once and reused as a literal."""
    return latest_year_frame(data).first()["max_year"]


def resolve_year(data: ShopData, year: int | None) -> int | None:
    return latest_year(data) if year is None else int(year)


def year_bounds(year: int | None):
    """First and last day of ``year`` as literal dates (null bounds for no year)."""
    if year is None:
        return F.lit(None).cast("date"), F.lit(None).cast("date")
    return F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))


def current_orders(data: ShopData, year: int | None = None) -> DataFrame:
    """Processed orders dated in ``year`` (default: the latest year).

    Columns: order_id, customer_id, order_date, order_quarter. The status must be
    exactly ``Processed`` after trimming; orders with a missing date or status
    are never current.
    """
    y = resolve_year(data, year)
    lo, hi = year_bounds(y)
    return data.orders.where(
        F.col("order_date").between(lo, hi) & (F.col("status_of_order") == F.lit("Processed"))
    ).select("order_id", "customer_id", "order_date", "order_quarter")


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with the product's category and ``revenue`` = quantity x price.

    A line whose product is unknown keeps a null category and a null revenue.
    """
    p = products.select("product_id", "category_id", "product_price")
    return lines.join(p, on="product_id", how="left").withColumn("revenue", line_revenue("quantity", "product_price"))


def order_totals(data: ShopData) -> DataFrame:
    """Revenue per order over all years and statuses; one unpriced line makes the total null.

    Columns: order_id, order_sale. Orders without lines are absent; orders that
    only appear on lines are present.
    """
    return priced_lines(data.lines, data.products).groupBy("order_id").agg(strict_sum("revenue").cast("double").alias("order_sale"))


def _current_order_sales(data: ShopData, year: int | None) -> DataFrame:
    """Current orders with their city and order_sale (null when no line or an unpriced line)."""
    cur = current_orders(data, year)
    cur_lines = data.lines.join(cur.select("order_id"), on="order_id", how="left_semi")
    totals = priced_lines(cur_lines, data.products).groupBy("order_id").agg(strict_sum("revenue").alias("order_sale"))
    cities = data.customers.select("customer_id", "customer_city")
    return cur.join(totals, on="order_id", how="left").join(cities, on="customer_id", how="left")


def city_sales(data: ShopData, year: int | None = None) -> DataFrame:
    """Current-order revenue per customer city; an order with no total adds 0, a missing city is a group."""
    return _current_order_sales(data, year).groupBy("customer_city").agg(
        present_sum("order_sale").cast("double").alias("city_sale")
    )


def top_cities(data: ShopData, year: int | None = None, n: int = 10) -> DataFrame:
    """The n cities with the most current-order revenue in a year, ties included.

    Columns: customer_city, city_sale.
    """
    return top_k_with_ties(city_sales(data, year), "city_sale", n)


def city_label_order(data: ShopData, year: int | None = None, n: int = 10) -> DataFrame:
    """Top cities with their chart position: ascending sales, ties by name; null city unranked."""
    tc = top_cities(data, year, n)
    return position_where(
        tc, F.col("customer_city").isNotNull(), [F.col("city_sale").asc(), F.col("customer_city").asc()]
    ).select("customer_city", "city_sale", "position")


def sales_labels_thousands(data: ShopData, year: int | None = None, n: int = 10) -> DataFrame:
    """Top cities with a label in thousands, such as ``1,234K``."""
    return top_cities(data, year, n).withColumn("label", thousands_label("city_sale"))


def sales_by_category(data: ShopData, year: int | None = None) -> DataFrame:
    """Current-order revenue per product category (not rolled up to parents).

    Columns: category_id, category_name, cat_sale. Lines of unknown products form
    the null category; one missing revenue makes a category's total null.
    """
    cur = current_orders(data, year)
    cur_lines = data.lines.join(cur.select("order_id"), on="order_id", how="left_semi")
    per_cat = priced_lines(cur_lines, data.products).groupBy("category_id").agg(strict_sum("revenue").cast("double").alias("cat_sale"))
    names = data.categories.select("category_id", "category_name")
    return per_cat.join(names, on="category_id", how="left").select("category_id", "category_name", "cat_sale")


def category_label_order(data: ShopData, year: int | None = None) -> DataFrame:
    """Categories with their chart position: ascending sales (missing last), then name, then id."""
    sc = sales_by_category(data, year)
    return position_where(
        sc,
        F.col("category_name").isNotNull(),
        [F.col("cat_sale").asc_nulls_last(), F.col("category_name").asc(), F.col("category_id").asc()],
    ).select("category_id", "category_name", "cat_sale", "position")


def delivery_fulfillment_days(data: ShopData) -> DataFrame:
    """Signed days from order to delivery for every delivery of a known order.

    Columns: delivery_id, order_id, order_date, delivered_date, fulfillment_days.
    """
    d = data.deliveries.where(F.col("order_id").isNotNull()).select("delivery_id", "order_id", "delivered_date")
    o = data.orders.select("order_id", "order_date")
    return d.join(o, on="order_id", how="inner").select(
        "delivery_id",
        "order_id",
        "order_date",
        "delivered_date",
        F.datediff("delivered_date", "order_date").alias("fulfillment_days"),
    )


def avg_fulfillment(data: ShopData, year: int | None = None) -> DataFrame:
    """Mean days from order to delivery for a year's current orders, per order quarter.

    Every delivery row of a current order counts, whatever its status; quarters
    with current orders but no dated delivery get a null mean.
    """
    cur = current_orders(data, year).select("order_id", "order_date", "order_quarter")
    d = data.deliveries.select("order_id", "delivered_date")
    return (
        cur.join(d, on="order_id", how="left")
        .groupBy(F.col("order_quarter").alias("quarter"))
        .agg(F.avg(F.datediff("delivered_date", "order_date")).alias("mean_ful_time"))
    )


def avg_order_value(data: ShopData, year: int | None = None, per_line: bool = False) -> DataFrame:
    """Average revenue per current order with lines, per quarter of a year.

    ``order_sale`` sums present line revenues; ``number_of_sales`` counts distinct
    orders, or order lines when ``per_line`` (how the original report divided).
    Aggregated per order first, then per quarter, so the distinct count needs
    no extra shuffle.
    """
    cur = current_orders(data, year).select("order_id", "order_quarter")
    lines = data.lines.join(cur, on="order_id", how="inner")
    per_order = priced_lines(lines, data.products).groupBy("order_id", "order_quarter").agg(
        F.sum("revenue").alias("_sale"), F.count(F.lit(1)).alias("_lines")
    )
    count = F.sum("_lines") if per_line else F.count(F.lit(1))
    return (
        per_order.groupBy(F.col("order_quarter").alias("quarter"))
        .agg(present_sum("_sale").cast("double").alias("order_sale"), count.cast("bigint").alias("number_of_sales"))
        .withColumn("avg_sale", F.col("order_sale") / F.col("number_of_sales"))
    )


def avg_rating_by_category(data: ShopData) -> DataFrame:
    """Mean product rating per category over all products; null when no product has a rating."""
    per_cat = data.products.groupBy("category_id").agg(F.avg("rating").alias("avg_rating"))
    names = data.categories.select("category_id", "category_name")
    return per_cat.join(names, on="category_id", how="left").select("category_id", "category_name", "avg_rating")


def sales_lines(data: ShopData) -> DataFrame:
    """Revenue per order line of a known order and known product, all years and statuses.

    Columns: order_id, product_id, order_date, revenue.
    """
    return dated_revenue(data).withColumn("revenue", F.col("revenue").cast("double"))


def dated_revenue(data: ShopData) -> DataFrame:
    """The rows of :func:`sales_lines` with ``revenue`` as an exact decimal, to be summed."""
    o = data.orders.select("order_id", "order_date")
    p = data.products.select("product_id", "product_price")
    return (
        data.lines.join(o, on="order_id", how="inner")
        .join(p, on="product_id", how="inner")
        .select(
            "order_id",
            "product_id",
            "order_date",
            line_revenue("quantity", "product_price").alias("revenue"),
        )
    )


def daily_sales(data: ShopData) -> DataFrame:
    """Total revenue per order date; a day with one missing revenue has a null total."""
    return dated_revenue(data).groupBy("order_date").agg(strict_sum("revenue").cast("double").alias("total_revenue"))


def monthly_sales(data: ShopData) -> DataFrame:
    """Total revenue per calendar month, keyed by the first day, with the year as text."""
    return (
        dated_revenue(data)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(strict_sum("revenue").cast("double").alias("total_revenue"))
        .withColumn("year", F.date_format("month", "yyyy"))
    )


def yearly_sales(data: ShopData) -> DataFrame:
    """Total revenue per calendar year, keyed by 1 January."""
    return dated_revenue(data).groupBy(F.trunc("order_date", "year").alias("year")).agg(
        strict_sum("revenue").cast("double").alias("total_revenue")
    )


def daily_sales_in_year(data: ShopData, year: int | None = None) -> DataFrame:
    """Daily revenue within one year (default: the latest)."""
    lo, hi = year_bounds(resolve_year(data, year))
    return daily_sales(data).where(F.col("order_date").between(lo, hi))


def city_category_sales(data: ShopData, year: int | None = None) -> DataFrame:
    """Current-order revenue of a year by customer city and product category together.

    Columns: customer_city, category_id, revenue (present revenues, 0 if none), lines.
    The city is attached per order before the orders meet their lines.
    """
    cur = current_orders(data, year).select("order_id", "customer_id")
    cities = data.customers.select("customer_id", "customer_city")
    cur_city = cur.join(cities, on="customer_id", how="left").select("order_id", "customer_city")
    lines = data.lines.join(cur_city, on="order_id", how="inner")
    return priced_lines(lines, data.products).groupBy("customer_city", "category_id").agg(
        present_sum("revenue").cast("double").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def sales_cube(data: ShopData) -> DataFrame:
    """Sales of processed orders by customer city, product category and quarter, with every subtotal.

    Lines are summed per order and category, then per order, so an order counts once
    in each row without a distinct count. A task sums a bounded number of
    orders, whose sums it holds in memory. Customers and products are held in shares and the
    rows stream past them, so best-sellers need no large sort. The subtotals then come from
    the few finest rows.
    Columns: all_cities, all_categories, all_quarters (true where totalled), customer_city,
    category_id, year_quarter, revenue, orders, lines.
    """
    sold = data.orders.where((F.col("status_of_order") == "Processed") & F.col("order_date").isNotNull())
    quarter = year_quarter_label("order_year", "order_quarter").alias("year_quarter")
    customers, products = (rows.hint("shuffle_hash") for rows in (data.customers, data.products))
    orders = sold.join(customers, "customer_id", "left").select("order_id", "customer_city", quarter)
    tasks = partitions_for(data.orders, ORDERS_PER_TASK)
    lines = priced_lines(data.lines.join(orders, "order_id"), products).repartition(tasks, "order_id")
    kept = ["customer_city", "year_quarter"]

    per_category = lines.groupBy("order_id", *kept, "category_id").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("lines"))
    per_order = per_category.groupBy("order_id", *kept).agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))

    def finest(sums: DataFrame, *category: str) -> DataFrame:
        return sums.groupBy(*kept, *category).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"), F.sum("lines").alias("lines"))

    def subtotals(rows: DataFrame, *category: str) -> DataFrame:
        sets = [[*cities, *category, *quarters] for cities in ([], kept[:1]) for quarters in ([], kept[1:])]
        sums = [present_sum("revenue").cast("double").alias("revenue"), F.sum("orders").alias("orders"), F.sum("lines").alias("lines")]
        totalled = [(F.grouping(c) == 1).alias(name) for c, name in zip(kept, ("all_cities", "all_quarters"), strict=True)]
        return rows.groupingSets(sets, *kept, *category).agg(*totalled, *sums).withColumn("all_categories", F.lit(not category))

    by_category = subtotals(finest(per_category, "category_id"), "category_id")
    together = subtotals(finest(per_order)).where(F.col("lines").isNotNull())
    return by_category.unionByName(together, allowMissingColumns=True).select(
        "all_cities", "all_categories", "all_quarters", "customer_city", "category_id", "year_quarter", "revenue", "orders", "lines"
    )


def city_median_order_value(data: ShopData, year: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate median order_sale of a year's current orders per customer city.

    Only orders with a present total count. ``percentile_approx`` is a mergeable
    sketch, so a city holding most orders is still summarised map-side; its rank
    error is at most ``orders / accuracy``.
    """
    per_order = _current_order_sales(data, year).where(F.col("order_sale").isNotNull())
    return per_order.groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("order_sale").cast("double"), 0.5, accuracy).alias("median_order_sale"),
    )


# Reference SQL (DuckDB dialect) over the raw feed tables, one statement per
# analysis above, for the latest year and n = 10. Tests compare each analysis
# with its statement.

_CURRENT_ORDER_SALES_SQL = f"""{_V},
cur_lines AS (
  SELECT l.order_id, l.quantity * p.product_price AS revenue
  FROM lines_t l JOIN current_t c USING (order_id) LEFT JOIN products_t p USING (product_id)
),
totals AS (
  SELECT order_id, CASE WHEN count(*) = count(revenue) THEN sum(revenue) END AS order_sale
  FROM cur_lines GROUP BY order_id
),
per_order AS (
  SELECT c.order_id, cu.customer_city, t.order_sale
  FROM current_t c LEFT JOIN totals t USING (order_id) LEFT JOIN customers_t cu ON cu.customer_id = c.customer_id
),
top_t AS (
  SELECT customer_city, sum(coalesce(order_sale, 0)) AS city_sale FROM per_order GROUP BY customer_city
  QUALIFY rank() OVER (ORDER BY sum(coalesce(order_sale, 0)) DESC) <= 10
)"""

LATEST_YEAR_SQL = f"{_V} SELECT y AS max_year FROM year_t"

TYPED_ORDERS_SQL = f"""{_V}
SELECT order_id, customer_id, order_date, CAST(year(order_date) AS INT) AS order_year,
       'Q' || quarter(order_date) AS order_quarter, status_of_order
FROM orders_t"""

CURRENT_ORDERS_SQL = f"{_V} SELECT order_id, customer_id, order_date FROM current_t"

ORDER_TOTALS_SQL = f"""{_V}
SELECT l.order_id,
       CASE WHEN count(*) = count(l.quantity * p.product_price) THEN sum(l.quantity * p.product_price) END AS order_sale
FROM lines_t l LEFT JOIN products_t p USING (product_id) GROUP BY l.order_id"""

TOP_CITIES_SQL = f"{_CURRENT_ORDER_SALES_SQL} SELECT customer_city, city_sale FROM top_t"

CITY_LABEL_ORDER_SQL = f"""{_CURRENT_ORDER_SALES_SQL}
SELECT customer_city, city_sale,
       CASE WHEN customer_city IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY customer_city IS NULL ORDER BY city_sale, customer_city) AS INT) END AS position
FROM top_t"""

SALES_LABELS_THOUSANDS_SQL = f"""{_CURRENT_ORDER_SALES_SQL}
SELECT customer_city, city_sale, format('{{:,}}', CAST(round(city_sale / 1000) AS BIGINT)) || 'K' AS label FROM top_t"""

_SALES_BY_CATEGORY_BODY = """
SELECT p.category_id, cat.category_name,
       CASE WHEN count(*) = count(l.quantity * p.product_price) THEN sum(l.quantity * p.product_price) END AS cat_sale
FROM lines_t l JOIN current_t c USING (order_id) LEFT JOIN products_t p USING (product_id)
LEFT JOIN categories_t cat ON cat.category_id = p.category_id
GROUP BY p.category_id, cat.category_name"""

SALES_BY_CATEGORY_SQL = f"{_V} {_SALES_BY_CATEGORY_BODY}"

CATEGORY_LABEL_ORDER_SQL = f"""{_V}, sc AS ({_SALES_BY_CATEGORY_BODY})
SELECT category_id, category_name, cat_sale,
       CASE WHEN category_name IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY category_name IS NULL ORDER BY cat_sale NULLS LAST, category_name, category_id) AS INT) END AS position
FROM sc"""

AVG_FULFILLMENT_SQL = f"""{_V}
SELECT 'Q' || quarter(c.order_date) AS quarter,
       avg(CAST(date_diff('day', c.order_date, d.delivered_date) AS DOUBLE)) AS mean_ful_time
FROM current_t c LEFT JOIN deliveries_t d USING (order_id) GROUP BY 1"""

_AVG_ORDER_VALUE_TEMPLATE = f"""{_V}, x AS (
  SELECT c.order_id, 'Q' || quarter(c.order_date) AS quarter, l.quantity * p.product_price AS revenue
  FROM current_t c JOIN lines_t l USING (order_id) LEFT JOIN products_t p USING (product_id)
)
SELECT quarter, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS order_sale, {{count}} AS number_of_sales,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) / {{count}} AS avg_sale
FROM x GROUP BY quarter"""

AVG_ORDER_VALUE_SQL = _AVG_ORDER_VALUE_TEMPLATE.replace("{count}", "count(DISTINCT order_id)")
AVG_ORDER_VALUE_PER_LINE_SQL = _AVG_ORDER_VALUE_TEMPLATE.replace("{count}", "count(*)")

AVG_RATING_BY_CATEGORY_SQL = f"""{_V}
SELECT p.category_id, cat.category_name, avg(p.rating) AS avg_rating
FROM products_t p LEFT JOIN categories_t cat ON cat.category_id = p.category_id
GROUP BY p.category_id, cat.category_name"""

SALES_LINES_SQL = f"{_V} SELECT order_id, product_id, order_date, revenue FROM sales_lines_t"

_STRICT_REVENUE = "CASE WHEN count(*) = count(revenue) THEN sum(revenue) END"

DAILY_SALES_SQL = f"{_V} SELECT order_date, {_STRICT_REVENUE} AS total_revenue FROM sales_lines_t GROUP BY order_date"

MONTHLY_SALES_SQL = f"""{_V}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, {_STRICT_REVENUE} AS total_revenue,
       strftime(CAST(date_trunc('month', order_date) AS DATE), '%Y') AS year
FROM sales_lines_t GROUP BY 1"""

YEARLY_SALES_SQL = f"""{_V}
SELECT CAST(date_trunc('year', order_date) AS DATE) AS year, {_STRICT_REVENUE} AS total_revenue
FROM sales_lines_t GROUP BY 1"""

DAILY_SALES_IN_YEAR_SQL = f"""{_V}
SELECT order_date, {_STRICT_REVENUE} AS total_revenue FROM sales_lines_t, year_t
WHERE order_date BETWEEN make_date(year_t.y, 1, 1) AND make_date(year_t.y, 12, 31)
GROUP BY order_date"""

CITY_CATEGORY_SALES_SQL = f"""{_V}
SELECT cu.customer_city, p.category_id,
       CAST(coalesce(sum(l.quantity * p.product_price), 0) AS DOUBLE) AS revenue, count(*) AS lines
FROM current_t c JOIN lines_t l USING (order_id) LEFT JOIN products_t p USING (product_id)
LEFT JOIN customers_t cu ON cu.customer_id = c.customer_id
GROUP BY cu.customer_city, p.category_id"""

SALES_CUBE_SQL = f"""{_V}
SELECT grouping(customer_city) = 1 AS all_cities, grouping(category_id) = 1 AS all_categories, grouping(year_quarter) = 1 AS all_quarters,
       customer_city, category_id, year_quarter,
       CAST(coalesce(sum(CAST(quantity * product_price AS DECIMAL(38, 6))), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM (
  SELECT l.*, p.category_id, p.product_price, cu.customer_city, year(order_date) || '-Q' || quarter(order_date) AS year_quarter
  FROM lines_t l JOIN orders_t o USING (order_id) LEFT JOIN products_t p USING (product_id) LEFT JOIN customers_t cu USING (customer_id)
  WHERE status_of_order = 'Processed' AND order_date IS NOT NULL
)
GROUP BY CUBE (customer_city, category_id, year_quarter)"""

DELIVERY_FULFILLMENT_DAYS_SQL = f"""{_V}
SELECT d.delivery_id, d.order_id, o.order_date, d.delivered_date,
       CAST(date_diff('day', o.order_date, d.delivered_date) AS INT) AS fulfillment_days
FROM deliveries_t d JOIN orders_t o ON o.order_id = d.order_id"""

# The exact per-city order totals the approximate median is checked against.
CITY_ORDER_SALES_SQL = f"{_CURRENT_ORDER_SALES_SQL} SELECT customer_city, order_sale FROM per_order WHERE order_sale IS NOT NULL"
