"""Ready-to-run jobs: each takes a Spark session and the folder holding the feed.

Every function here has the signature ``(spark, feed_dir) -> DataFrame`` and
runs one analysis, audit or load over the whole feed with its default
parameters. They are the entry points a scheduler or notebook calls; the
functions they wrap take DataFrames and parameters for other uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import keys
from shoplake.plans import (
    audits,
    baskets,
    corrections,
    customers,
    erasure,
    feed_checks,
    forecast,
    load,
    orders,
    products,
    report,
    sales,
    scores,
    stock,
)
from shoplake.plans import visits as visit_plans
from shoplake.plans.store import TableStore
from shoplake.plans.typed import ShopData
from shoplake.session import new_work_dir
from shoplake.sources.feed import FEED_TABLES, read_feed


def _data(spark: SparkSession, feed_dir: str) -> ShopData:
    return ShopData.from_feed(spark, feed_dir)


# Sales analyses -----------------------------------------------------------


def latest_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The latest calendar year of any order; the default year of yearly reports."""
    return sales.latest_year_frame(_data(spark, feed_dir))


def typed_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders typed for analysis, one row per order id."""
    return _data(spark, feed_dir).orders


def current_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The latest year's processed orders."""
    return sales.current_orders(_data(spark, feed_dir)).select("order_id", "customer_id", "order_date")


def order_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per order over all years and statuses."""
    return sales.order_totals(_data(spark, feed_dir))


def top_cities(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten cities with the most revenue in the latest year, ties included."""
    return sales.top_cities(_data(spark, feed_dir))


def city_label_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Chart order of the top cities."""
    return sales.city_label_order(_data(spark, feed_dir))


def sales_labels_thousands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top-city sales labelled in thousands."""
    return sales.sales_labels_thousands(_data(spark, feed_dir))


def sales_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest-year revenue per product category."""
    return sales.sales_by_category(_data(spark, feed_dir))


def category_label_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Chart order of the categories by sales."""
    return sales.category_label_order(_data(spark, feed_dir))


def avg_fulfillment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean days from order to delivery per quarter of the latest year."""
    return sales.avg_fulfillment(_data(spark, feed_dir))


def delivery_fulfillment_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days from order to delivery for every delivery of a known order."""
    return sales.delivery_fulfillment_days(_data(spark, feed_dir))


def avg_order_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average revenue per order, per quarter of the latest year."""
    return sales.avg_order_value(_data(spark, feed_dir))


def avg_order_value_per_line(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quarterly revenue divided by the number of order lines, as the original report computed it."""
    return sales.avg_order_value(_data(spark, feed_dir), per_line=True)


def avg_rating_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean product rating per category."""
    return sales.avg_rating_by_category(_data(spark, feed_dir))


def sales_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per order line with its order date."""
    return sales.sales_lines(_data(spark, feed_dir))


def daily_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per order date."""
    return sales.daily_sales(_data(spark, feed_dir))


def monthly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per calendar month."""
    return sales.monthly_sales(_data(spark, feed_dir))


def yearly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per calendar year."""
    return sales.yearly_sales(_data(spark, feed_dir))


def daily_sales_in_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily revenue within the latest year."""
    return sales.daily_sales_in_year(_data(spark, feed_dir))


def city_category_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest-year revenue by customer city and product category."""
    return sales.city_category_sales(_data(spark, feed_dir))


def city_median_order_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate median order value per city in the latest year."""
    return sales.city_median_order_value(_data(spark, feed_dir))


def sales_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales by city, category and quarter with every subtotal."""
    return sales.sales_cube(_data(spark, feed_dir))


# Products and orders -------------------------------------------------------


def advert_sales_lift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales of each advertised product while its advert ran and just before."""
    return products.advert_sales_lift(_data(spark, feed_dir))


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten products most often ordered together with each product."""
    return products.products_bought_together(_feed(spark, feed_dir, "order_line"))


def product_sets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All sets of products that a thousandth of all orders contain."""
    return baskets.product_sets(_feed(spark, feed_dir, "order_line"))


def central_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How central each product is in what customers buy together."""
    return baskets.central_products(_feed(spark, feed_dir, "order_line"))


def category_tree_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest-year sales per category with all categories below it."""
    return products.category_tree_sales(_data(spark, feed_dir))


def order_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every state an order has had, as later drops corrected it."""
    return orders.order_history(_feed(spark, feed_dir, "purchase"))


def order_state_at_delivery(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What was known of each order when its delivery was reported."""
    return orders.order_state_at_delivery(_feed(spark, feed_dir, "purchase"), _feed(spark, feed_dir, "delivery"))


def revenue_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily revenue kept right over all drops: every day that each drop changed."""
    tables = [_feed(spark, feed_dir, name) for name in ("purchase", "order_line", "product")]
    return corrections.stored_daily_revenue(*tables, new_work_dir(spark, "daily-revenue"))


def payment_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders that are unpaid, paid twice, paid though cancelled, or unknown."""
    return orders.payment_reconciliation(_data(spark, feed_dir))


def delivery_on_time_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of deliveries within seven days of the order, per quarter and delivery type."""
    return orders.delivery_on_time_rate(_data(spark, feed_dir))


# Customer growth ----------------------------------------------------------


def first_purchase(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each customer's earliest order date."""
    return customers.first_purchase(_data(spark, feed_dir))


def first_purchase_text_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each customer's order date whose dd/mm/yyyy text sorts first."""
    return customers.first_purchase(_data(spark, feed_dir), text_order=True)


def customer_cohorts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """New customers per first-purchase date, city and birth date, with their sort position."""
    return customers.customer_cohorts(_data(spark, feed_dir))


def customer_cohorts_text_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer cohorts on the text-sorted first purchase."""
    return customers.customer_cohorts(_data(spark, feed_dir), text_order=True)


def age_at_first_purchase(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cohorts with the age in calendar years at first purchase."""
    return customers.age_at_first_purchase(_data(spark, feed_dir))


def age_at_first_purchase_text_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Age at first purchase on the text-sorted first purchase."""
    return customers.age_at_first_purchase(_data(spark, feed_dir), text_order=True)


def customer_age_histogram(spark: SparkSession, feed_dir: str) -> DataFrame:
    """New customers per age at first purchase, gaps filled with zero."""
    return customers.customer_age_histogram(_data(spark, feed_dir))


def customer_age_histogram_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cohort rows per age on the text-sorted first purchase, as the original chart counted."""
    return customers.customer_age_histogram(_data(spark, feed_dir), text_order=True, count_rows=True)


def cumulative_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """New customers per quarter and their running total."""
    return customers.cumulative_customers(_data(spark, feed_dir))


def cumulative_customers_text_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer growth per quarter on the text-sorted first purchase."""
    return customers.cumulative_customers(_data(spark, feed_dir), text_order=True)


def customer_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers of each first-purchase month who order again in later months."""
    return customers.customer_retention(_data(spark, feed_dir))


def second_order_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The share of customers who have ordered again within each number of days."""
    return customers.second_order_time(_data(spark, feed_dir))


def customer_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they buy."""
    return scores.customer_scores(_data(spark, feed_dir))


def demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units per category forecast for the last twelve months and the twelve to come."""
    return forecast.demand_forecast(_data(spark, feed_dir))


def stock_cover(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How long each product's stock will last and how much of it to order."""
    return stock.stock_cover(_data(spark, feed_dir), stock.product_stock(read_feed(spark, feed_dir, "product")))


def buyers_by_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many different customers bought from each category in any span of months."""
    return customers.buyers_by_period(_data(spark, feed_dir), new_work_dir(spark, "monthly-buyers"))


def visits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Users' visits to the shop and the purchases in each."""
    return visit_plans.visits(_feed(spark, feed_dir, "events"))


def customer_account_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer accounts that share an email or phone, directly or through others."""
    return customers.customer_account_groups(_feed(spark, feed_dir, "shopper"))


# Audits --------------------------------------------------------------------


def _feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return read_feed(spark, feed_dir, name)


def audit_category_parent(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Categories whose parent does not exist."""
    return audits.audit_category_parent(_feed(spark, feed_dir, "category"))


def audit_empty_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Categories no product is filed under."""
    return audits.audit_empty_category(_feed(spark, feed_dir, "category"), _feed(spark, feed_dir, "product"))


def audit_one_per_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders with several deliveries or several payments."""
    return audits.audit_one_per_order(_feed(spark, feed_dir, "delivery"), _feed(spark, feed_dir, "payment"))


def audit_delivery_cost(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivery types charged more than one cost."""
    return audits.audit_delivery_cost(_feed(spark, feed_dir, "delivery"))


def audit_delivery_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deliveries not dated after their dispatch."""
    return audits.audit_delivery_dates(_feed(spark, feed_dir, "delivery"))


def audit_delivery_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deliveries whose status disagrees with their dates."""
    return audits.audit_delivery_status(_feed(spark, feed_dir, "delivery"))


def audit_text_length(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values longer than their declared length, per table and column."""
    return audits.audit_text_length(audits.read_tables(spark, feed_dir, audits.DECLARED_LENGTHS))


def audit_card_format(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Card numbers or cvvs of the wrong shape, without their text."""
    return audits.audit_card_format(_feed(spark, feed_dir, "payment"))


def date_parse_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unparseable dates per date column."""
    return audits.date_parse_audit(audits.read_tables(spark, feed_dir, audits.DATE_COLUMNS))


def date_format_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values of each date column that are written in each of two common formats."""
    return audits.date_format_match(audits.read_tables(spark, feed_dir, audits.DATE_COLUMNS))


# Single load rules -----------------------------------------------------------


def row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows per feed table."""
    return feed_checks.row_counts(audits.read_tables(spark, feed_dir, FEED_TABLES))


def type_conform(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The product feed cast to its declared types, with the first failing column."""
    return feed_checks.type_conform(_feed(spark, feed_dir, "product"))


def not_null_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Shopper rows missing a required value."""
    return feed_checks.not_null_check(_feed(spark, feed_dir, "shopper"))


def enum_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Statuses and types outside their allowed lists."""
    return feed_checks.enum_check(audits.read_tables(spark, feed_dir, ["purchase", "delivery", "payment"]))


def primary_key_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First purchase row per order id."""
    return feed_checks.primary_key_dedup(_feed(spark, feed_dir, "purchase"))


def composite_key_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First order line per order and product."""
    return feed_checks.composite_key_dedup(_feed(spark, feed_dir, "order_line"))


def unique_keys_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Shopper rows accepted first-come on id, email and phone."""
    return feed_checks.unique_keys_dedup(_feed(spark, feed_dir, "shopper"))


def existing_key_reject(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Purchase rows of drops after the 24th whose order id the first 24 drops did not store."""
    return feed_checks.existing_key_reject(_feed(spark, feed_dir, "purchase"))


def fk_filter(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Purchases whose customer exists."""
    return feed_checks.fk_filter(_feed(spark, feed_dir, "purchase"), _feed(spark, feed_dir, "shopper"))


def fk_filter_multi(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines whose order and product exist."""
    return feed_checks.fk_filter_multi(
        _feed(spark, feed_dir, "order_line"), _feed(spark, feed_dir, "purchase"), _feed(spark, feed_dir, "product")
    )


def _raw_by_stored_name(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    return feed_checks.feed_by_stored_name(audits.read_tables(spark, feed_dir, FEED_TABLES))


def fk_cascade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows kept by the eight foreign-key filters applied in dependency order."""
    return keys.fk_cascade(_raw_by_stored_name(spark, feed_dir))


def fk_drop_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows per table before and after the foreign-key cascade."""
    return keys.fk_drop_report(_raw_by_stored_name(spark, feed_dir))


# Loads ---------------------------------------------------------------------
#
# Each load job writes into a fresh folder under the session's shared
# checkpoint folder, so it starts from empty tables as its description says.


def _fresh_store(spark: SparkSession, label: str) -> str:
    return new_work_dir(spark, label)


def _load_and_read(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    target = _fresh_store(spark, f"load-{table}")
    load.load_feed(spark, feed_dir, target, tables=[table])
    return TableStore(spark, target).read(table)


def load_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored customer table after validating the shopper feed."""
    return _load_and_read(spark, feed_dir, "customer")


def load_suppliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored supplier table after validating the merchant feed."""
    return _load_and_read(spark, feed_dir, "supplier")


def load_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored category table."""
    return _load_and_read(spark, feed_dir, "category")


def load_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored product table, suppliers and categories loaded first."""
    return _load_and_read(spark, feed_dir, "product")


def load_adverts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored advertisement table, products loaded first."""
    return _load_and_read(spark, feed_dir, "advertisement")


def load_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored orders table, customers loaded first."""
    return _load_and_read(spark, feed_dir, "orders")


def load_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored order_details table, orders and products loaded first."""
    return _load_and_read(spark, feed_dir, "order_details")


def load_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored delivery table, orders loaded first."""
    return _load_and_read(spark, feed_dir, "delivery")


def load_payments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored transactions table, orders loaded first."""
    return _load_and_read(spark, feed_dir, "transactions")


def load_all_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole load into empty tables: rows read, accepted and rejected per table."""
    return load.load_feed(spark, feed_dir, _fresh_store(spark, "load-all"))


def load_all_tables_original_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole load with foreign keys filtered on the raw batch first, as the original loader did."""
    return load.load_feed(spark, feed_dir, _fresh_store(spark, "load-all-original"), compat=True)


def reject_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every row the whole load rejects, with its first failing rule and column."""
    target = _fresh_store(spark, "load-rejects")
    load.load_feed(spark, feed_dir, target)
    return load.reject_log(TableStore(spark, target))


def reject_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rejected rows counted per table, rule and column."""
    return load.reject_summary(reject_log(spark, feed_dir))


def catalog_scan(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored tables after a full load, each read whole: column and row counts."""
    target = _fresh_store(spark, "load-catalog")
    load.load_feed(spark, feed_dir, target)
    return load.catalog_scan(TableStore(spark, target))


def erase_inactive_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loads everything, then erases personal and card data of customers without an order for two years."""
    store = TableStore(spark, _fresh_store(spark, "erasure"))
    load.load_feed(spark, feed_dir, store.root)
    return erasure.erase_inactive_customers(store)


def incremental_batch_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The feed loaded drop by drop: rows read and accepted per table and drop."""
    return load.load_drops(spark, feed_dir, _fresh_store(spark, "load-drops"))


# Reports -------------------------------------------------------------------


def report_export(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The nine report results of the latest year, written under a fresh folder."""
    return report.report_export(spark, feed_dir, _fresh_store(spark, "report"))


def load_and_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The scheduled full run: load every feed, then report from the stored tables."""
    return report.load_and_report(spark, feed_dir, _fresh_store(spark, "load-and-report"))


def monthly_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The monthly job over every drop: load it, then report on the stored tables."""
    return report.monthly_refresh(spark, feed_dir, _fresh_store(spark, "monthly"))
