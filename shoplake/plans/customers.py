"""Customer growth: first purchases, cohorts, age at first purchase and growth per quarter.

``text_order=True`` reproduces the original report's first purchase, which took
the smallest ``dd/mm/yyyy`` text rather than the earliest date, so day of month
decides before month and year. The default is the earliest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.typed import clean_text
from shoplake.operators.components import connected_components
from shoplake.operators.dedup import first_row_per_key
from shoplake.operators.ranking import global_position
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V
from shoplake.plans.typed import ShopData

COHORT_KEYS = ["first_purchase_date", "customer_city", "date_of_birth"]


def first_purchase(data: ShopData, text_order: bool = False) -> DataFrame:
    """Each customer's first order date over all orders, cancelled ones included.

    Columns: customer_id, first_purchase_date. One partial aggregate per
    customer, so a customer with a third of all orders costs no more than any
    other once map-side combining has run.
    """
    o = data.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    if text_order:
        first = F.min_by("order_date", F.date_format("order_date", "dd/MM/yyyy"))
    else:
        first = F.min("order_date")
    return o.groupBy("customer_id").agg(first.alias("first_purchase_date"))


def cohort_counts(data: ShopData, text_order: bool = False) -> DataFrame:
    """New customers per (first_purchase_date, customer_city, date_of_birth).

    Customers without a shopper row drop out; null is a value of each key.
    """
    fp = first_purchase(data, text_order)
    return (
        fp.join(data.customers, on="customer_id", how="inner")
        .groupBy(*COHORT_KEYS)
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def customer_cohorts(data: ShopData, text_order: bool = False) -> DataFrame:
    """Cohorts with ``position``: their 1-based rank by the three keys ascending, nulls last."""
    counts = cohort_counts(data, text_order)
    return global_position(counts, [F.asc_nulls_last(c) for c in COHORT_KEYS]).select(
        *COHORT_KEYS, "new_customers", F.col("position").cast("int").alias("position")
    )


def with_age(cohorts: DataFrame) -> DataFrame:
    """Adds age_at_first_purchase: purchase year minus birth year, whatever the birthday."""
    return cohorts.withColumn(
        "age_at_first_purchase", (F.year("first_purchase_date") - F.year("date_of_birth")).cast("int")
    )


def age_at_first_purchase(data: ShopData, text_order: bool = False) -> DataFrame:
    """Cohorts with their age in calendar years at first purchase."""
    return with_age(customer_cohorts(data, text_order))


def customer_age_histogram(data: ShopData, text_order: bool = False, count_rows: bool = False) -> DataFrame:
    """New customers per age at first purchase, every age from youngest to oldest, gaps as 0.

    ``count_rows`` counts cohort rows instead of customers, as the original chart did.
    """
    ages = with_age(cohort_counts(data, text_order)).where(F.col("age_at_first_purchase").isNotNull())
    measure = F.count(F.lit(1)) if count_rows else F.sum("new_customers")
    per_age = ages.groupBy(F.col("age_at_first_purchase").alias("age")).agg(measure.cast("bigint").alias("customer_count"))
    bounds = per_age.agg(F.min("age").alias("lo"), F.max("age").alias("hi"))
    every_age = bounds.select(F.explode(F.sequence("lo", "hi")).alias("age"))
    return every_age.join(per_age, on="age", how="left").select(
        F.col("age").cast("int").alias("age"), F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count")
    )


def quarterly_growth(cohorts: DataFrame) -> DataFrame:
    """New customers per (year, quarter) and the running total over all years.

    The running total is a window over one row per quarter present, a set
    bounded by the calendar, so ordering it in one partition is cheap.
    """
    per_q = (
        cohorts.where(F.col("first_purchase_date").isNotNull())
        .groupBy(F.year("first_purchase_date").alias("year"), F.quarter("first_purchase_date").alias("_q"))
        .agg(F.sum("new_customers").cast("bigint").alias("cust_quarter"))
    )
    return running_growth(per_q)


def running_growth(per_q: DataFrame, *within: str) -> DataFrame:
    """Labels per-quarter counts (``year``, ``_q``, ``cust_quarter``) and adds the running total, one for each value of ``within``."""
    w = Window.partitionBy(*within).orderBy("year", "_q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_q.select(
        *within,
        F.col("year").cast("int").alias("year"),
        F.concat(F.lit("Q"), F.col("_q")).alias("quarter"),
        "cust_quarter",
        F.sum("cust_quarter").over(w).cast("bigint").alias("cumulative_customers"),
        F.concat_ws("-", F.col("year").cast("string"), F.concat(F.lit("Q"), F.col("_q"))).alias("year_quarter"),
    )


def cumulative_customers(data: ShopData, text_order: bool = False) -> DataFrame:
    """New customers per quarter and their running total, not restarting each year."""
    return quarterly_growth(cohort_counts(data, text_order))


def customer_retention(data: ShopData) -> DataFrame:
    """How many customers of each first-purchase month ordered in each month after it.

    Orders are first reduced to one row per customer and month, so a customer's
    window holds no more rows than there are months.
    Columns: cohort_month, months_later, cohort_size, active_customers, retention.
    """
    orders = data.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer is active in the first month of the cohort.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_later",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def second_order_time(data: ShopData) -> DataFrame:
    """The share of customers who have ordered again within each number of days.

    A survival estimate: who hasn't returned yet counts among those waiting for as
    long as their orders could be seen, up to the latest order of all. A customer's
    dates are at most as many as there are days, and so are the result's rows.
    Columns: days, returned, waiting, share_returned.
    """
    orders = data.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    dates = orders.groupBy("customer_id").agg(F.array_sort(F.collect_set("order_date")).alias("dates"))
    first, second = (F.get("dates", F.lit(n)) for n in (0, 1))
    latest = F.lit(orders.agg(F.max("order_date")).first()[0]).cast("date")
    followed = dates.groupBy(F.datediff(F.coalesce(second, latest), first).alias("days"))
    counts = followed.agg(F.count(second).alias("returned"), F.count("*").alias("customers"))
    at_least = Window.orderBy(F.desc("days"))
    returns = counts.withColumn("waiting", F.sum("customers").over(at_least)).where("returned > 0")
    stayed_away = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.orderBy("days"))
    return returns.select("days", "returned", "waiting", (1 - stayed_away).alias("share_returned"))


def monthly_buyers(data: ShopData, accuracy: int = 14) -> DataFrame:
    """A sketch of each category's different customers in each calendar month: category_id, month, buyers.

    Sketches of months can be joined without counting a customer twice. With ``2 **
    accuracy`` registers their standard error is about 0.8% by default.
    """
    orders = data.orders.where((F.col("status_of_order") == "Processed") & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    products = data.products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
    bought = data.lines.join(orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("month")), "order_id")
    sketch = F.hll_sketch_agg("customer_id", accuracy).alias("buyers")
    return bought.join(products, "product_id").groupBy("category_id", "month").agg(sketch)


def buyers_in_spans(summaries: DataFrame) -> DataFrame:
    """Different customers in every span of months, from the sketches of :func:`monthly_buyers` alone.

    Columns: category_id, from_month, to_month, buyers.
    """
    starts = summaries.select("category_id", F.col("month").alias("from_month"))
    spans = starts.join(summaries, "category_id").where(F.col("month") >= F.col("from_month"))
    so_far = Window.partitionBy("category_id", "from_month").orderBy("month")
    buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far))
    return spans.select("category_id", "from_month", F.col("month").alias("to_month"), buyers.alias("buyers"))


def buyers_by_period(data: ShopData, target: str) -> DataFrame:
    """Stores the monthly sketches under ``target`` and reads every span of months from them."""
    monthly_buyers(data).write.mode("overwrite").parquet(target)
    return buyers_in_spans(data.orders.sparkSession.read.parquet(target))


def customer_account_groups(shopper: DataFrame) -> DataFrame:
    """Accounts that share an email or phone, directly or through other accounts.

    Emails are compared in lower case and phones by their digits. Each account is
    linked to the smallest one with the same contact, so a contact of many
    accounts gives one link each, not all pairs.
    Columns: customer_id, group_id (the smallest id of the group), group_size.
    """
    rows = shopper.where(F.col("customer_id").isNotNull()).select("customer_id", "line_no", "customer_email", "customer_phone")
    accounts = first_row_per_key(rows, ["customer_id"])
    email = F.lower(clean_text("customer_email"))
    digits = F.regexp_replace(clean_text("customer_phone"), "[^0-9]", "")
    ways = F.array(F.concat(F.lit("email "), email), F.when(digits != "", F.concat(F.lit("phone "), digits)))
    contacts = accounts.select("customer_id", F.explode(ways).alias("contact")).where(F.col("contact").isNotNull())
    links = contacts.join(contacts.groupBy("contact").agg(F.min("customer_id").alias("first_id")), "contact")
    groups = connected_components(links, "customer_id", "first_id").toDF("customer_id", "group_id")
    grouped = accounts.select("customer_id").join(groups, "customer_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "customer_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "customer_id", "group_id", "group_size"
    )


# Reference SQL (DuckDB dialect) over the raw feed tables. ``{first}`` picks the
# first purchase: the earliest date, or the date whose dd/mm/yyyy text sorts first.

_EARLIEST = "min(order_date)"
_TEXT_FIRST = "arg_min(order_date, strftime(order_date, '%d/%m/%Y'))"

_COHORTS_TEMPLATE = f"""{_V},
fp AS (
  SELECT customer_id, {{first}} AS first_purchase_date FROM orders_t
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
),
co AS (
  SELECT fp.first_purchase_date, cu.customer_city, cu.date_of_birth, count(*) AS new_customers
  FROM fp JOIN customers_t cu USING (customer_id) GROUP BY 1, 2, 3
),
cohorts AS (
  SELECT *, CAST(row_number() OVER (ORDER BY first_purchase_date NULLS LAST, customer_city NULLS LAST,
                                             date_of_birth NULLS LAST) AS INT) AS position
  FROM co
),
aged AS (
  SELECT *, CAST(year(first_purchase_date) - year(date_of_birth) AS INT) AS age_at_first_purchase FROM cohorts
)"""


def _with_first(template: str, text_order: bool) -> str:
    return template.replace("{first}", _TEXT_FIRST if text_order else _EARLIEST)


_FIRST_PURCHASE_TEMPLATE = f"""{_V}
SELECT customer_id, {{first}} AS first_purchase_date FROM orders_t
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id"""
FIRST_PURCHASE_SQL = _with_first(_FIRST_PURCHASE_TEMPLATE, False)
FIRST_PURCHASE_TEXT_ORDER_SQL = _with_first(_FIRST_PURCHASE_TEMPLATE, True)

_COHORTS_SELECT = " SELECT first_purchase_date, customer_city, date_of_birth, new_customers, position FROM cohorts"
CUSTOMER_COHORTS_SQL = _with_first(_COHORTS_TEMPLATE, False) + _COHORTS_SELECT
CUSTOMER_COHORTS_TEXT_ORDER_SQL = _with_first(_COHORTS_TEMPLATE, True) + _COHORTS_SELECT

_AGED_SELECT = (
    " SELECT first_purchase_date, customer_city, date_of_birth, new_customers, position, age_at_first_purchase FROM aged"
)
AGE_AT_FIRST_PURCHASE_SQL = _with_first(_COHORTS_TEMPLATE, False) + _AGED_SELECT
AGE_AT_FIRST_PURCHASE_TEXT_ORDER_SQL = _with_first(_COHORTS_TEMPLATE, True) + _AGED_SELECT

_HISTOGRAM_SELECT = """,
per_age AS (
  SELECT age_at_first_purchase AS age, {measure} AS customer_count FROM aged
  WHERE age_at_first_purchase IS NOT NULL GROUP BY 1
),
every_age AS (SELECT unnest(range(min(age), max(age) + 1)) AS age FROM per_age)
SELECT CAST(e.age AS INT) AS age, CAST(coalesce(p.customer_count, 0) AS BIGINT) AS customer_count
FROM every_age e LEFT JOIN per_age p USING (age)"""
CUSTOMER_AGE_HISTOGRAM_SQL = _with_first(_COHORTS_TEMPLATE, False) + _HISTOGRAM_SELECT.replace("{measure}", "sum(new_customers)")
CUSTOMER_AGE_HISTOGRAM_ROWS_SQL = _with_first(_COHORTS_TEMPLATE, True) + _HISTOGRAM_SELECT.replace("{measure}", "count(*)")

_GROWTH_SELECT = """,
per_q AS (
  SELECT CAST(year(first_purchase_date) AS INT) AS y, quarter(first_purchase_date) AS q,
         sum(new_customers) AS c
  FROM cohorts WHERE first_purchase_date IS NOT NULL GROUP BY 1, 2
)
SELECT y AS year, 'Q' || q AS quarter, CAST(c AS BIGINT) AS cust_quarter,
       CAST(sum(c) OVER (ORDER BY y, q ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_customers,
       y || '-Q' || q AS year_quarter
FROM per_q"""
CUMULATIVE_CUSTOMERS_SQL = _with_first(_COHORTS_TEMPLATE, False) + _GROWTH_SELECT
CUMULATIVE_CUSTOMERS_TEXT_ORDER_SQL = _with_first(_COHORTS_TEMPLATE, True) + _GROWTH_SELECT

CUSTOMER_RETENTION_SQL = f"""{_V}, active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM orders_t WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""

SECOND_ORDER_TIME_SQL = f"""{_V}, dated AS (
  SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first, max(order_date) OVER () AS latest
  FROM orders_t WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), followed AS (
  SELECT customer_id, coalesce(min(order_date) FILTER (WHERE order_date > first), latest) - first AS days,
         count(*) FILTER (WHERE order_date > first) > 0 AS back
  FROM dated GROUP BY customer_id, first, latest
), returns AS (
  SELECT days, count(*) AS returned, (SELECT count(*) FROM followed f WHERE f.days >= r.days) AS waiting
  FROM followed r WHERE back GROUP BY days
)
SELECT CAST(days AS INT) AS days, returned, waiting, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS share_returned FROM returns"""

# The exact numbers that the sketches of buyers estimate.
BUYERS_BY_PERIOD_SQL = f"""{_V}, bought AS (
  SELECT DISTINCT category_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM lines_t JOIN orders_t USING (order_id) JOIN products_t USING (product_id)
  WHERE status_of_order = 'Processed' AND order_date IS NOT NULL AND customer_id IS NOT NULL AND category_id IS NOT NULL
), months AS (SELECT DISTINCT category_id, month FROM bought)
SELECT category_id, a.month AS from_month, b.month AS to_month, count(DISTINCT customer_id) AS buyers
FROM months a JOIN months b USING (category_id) JOIN bought c USING (category_id)
WHERE a.month <= b.month AND c.month BETWEEN a.month AND b.month GROUP BY ALL"""
