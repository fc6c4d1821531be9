"""Product analyses: sales around adverts, products bought together, sales of category trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.typed import line_revenue, present_sum
from shoplake.plans.sales import current_orders, priced_lines
from shoplake.plans.typed import TYPED_FEED_VIEWS_SQL as _V
from shoplake.plans.typed import ShopData
from shoplake.session import checkpoint_root, partitions_for

LINES_PER_TASK = 500_000


def advert_sales_lift(data: ShopData) -> DataFrame:
    """Each dated advert's product sales while it ran and in as many days just before.

    Sales are summed per product and day first, so an advert of a best-seller
    meets one row a day rather than every order line.
    Columns: ad_id, product_id, days, sale_before, sale_during, sale_ratio (null without earlier sales).
    """
    adverts = data.adverts.where(F.col("product_id").isNotNull() & (F.col("ad_start_date") <= F.col("ad_end_date")))
    adverts = adverts.withColumn("days", F.datediff("ad_end_date", "ad_start_date") + 1)
    orders = data.orders.where(F.col("status_of_order") == "Processed").select("order_id", "order_date")
    advertised = data.lines.join(adverts.select("product_id"), "product_id", "left_semi")
    daily = (
        advertised.join(orders, "order_id")
        .join(data.products.select("product_id", "product_price"), "product_id")
        .groupBy("product_id", "order_date")
        .agg(F.sum(line_revenue("quantity", "product_price")).alias("sale"))
    )
    first_day = F.date_sub(F.col("ad_start_date"), F.col("days"))
    near = (adverts["product_id"] == daily["product_id"]) & daily["order_date"].between(first_day, F.col("ad_end_date"))
    during = F.col("order_date") >= F.col("ad_start_date")
    lift = adverts.join(daily, near, "left").groupBy("ad_id", adverts["product_id"], "days").agg(
        present_sum(F.when(~during, F.col("sale"))).alias("before"), present_sum(F.when(during, F.col("sale"))).alias("during")
    )
    before, during = F.col("before").cast("double"), F.col("during").cast("double")
    return lift.select(
        "ad_id",
        "product_id",
        "days",
        before.alias("sale_before"),
        during.alias("sale_during"),
        F.when(F.col("before") > 0, during / before).alias("sale_ratio"),
    )


def products_bought_together(order_line: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` products that share the most orders with it.

    The baskets are shuffled by order once, for the distinct lines and for both
    sides of the join. A task gets a bounded number of lines, since their pairs take many
    times the lines' memory. Each pair is counted once and then read from both products.
    Columns: product_id, companion_id, orders_together, position, share.
    """
    baskets = (
        order_line.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .repartition(partitions_for(order_line, LINES_PER_TASK), "order_id")
        .distinct()
    )
    pairs = baskets.toDF("order_id", "a").join(baskets.toDF("order_id", "b"), "order_id").where("a < b")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    sides = [F.struct(F.col(x).alias("product_id"), F.col(y).alias("companion_id")) for x, y in ("ab", "ba")]
    companions = counts.select(F.inline(F.array(*sides)), "orders_together")
    ranking = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = companions.withColumn("position", F.row_number().over(ranking)).where(F.col("position") <= n)
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    return top.join(orders, "product_id").select(
        "product_id", "companion_id", "orders_together", "position", (F.col("orders_together") / F.col("orders")).alias("share")
    )


def category_members(categories: DataFrame) -> DataFrame:
    """``root, member``: each category with itself and every category below it, at any depth.

    Each round joins the known paths end to end and so doubles their length. Loops
    add no new pair and end the search.
    """
    checkpoint_root(categories.sparkSession)
    ids = F.col("category_id")
    steps = categories.select(F.explode(F.array(ids, "parent_category_id")).alias("root"), ids.alias("member"))
    members = steps.where(F.col("root").isNotNull()).distinct().checkpoint()
    found, known = members.count(), 0
    while found > known:
        members = members.toDF("root", "via").join(members.toDF("via", "member"), "via").select("root", "member").distinct().checkpoint()
        found, known = members.count(), found
    return members


def category_tree_sales(data: ShopData, year: int | None = None) -> DataFrame:
    """A year's current-order revenue per category, alone and with all categories below it.

    Columns: category_id, category_name, own_sale, tree_sale; 0 without sales.
    """
    lines = data.lines.join(current_orders(data, year).select("order_id"), "order_id", "left_semi")
    own = priced_lines(lines, data.products).groupBy("category_id").agg(F.sum("revenue").alias("sale"))
    sales = category_members(data.categories).join(own.withColumnRenamed("category_id", "member"), "member", "left")
    of_root = F.when(F.col("root") == F.col("member"), F.col("sale"))
    per_root = sales.groupBy(F.col("root").alias("category_id")).agg(
        present_sum(of_root).cast("double").alias("own_sale"), present_sum("sale").cast("double").alias("tree_sale")
    )
    return data.categories.select("category_id", "category_name").join(per_root, "category_id")


# Reference SQL (DuckDB dialect) over the raw feed tables. Revenues are summed as
# decimals where the result depends on an exact zero.

ADVERT_SALES_LIFT_SQL = f"""{_V}, sold AS (
  SELECT product_id, order_date, CAST(quantity * product_price AS DECIMAL(38, 6)) AS revenue
  FROM lines_t JOIN orders_t USING (order_id) JOIN products_t USING (product_id) WHERE status_of_order = 'Processed'
), a AS (
  SELECT ad_id, product_id, ad_start_date AS first, ad_end_date AS last, ad_end_date - ad_start_date + 1 AS days
  FROM adverts_t WHERE product_id IS NOT NULL AND ad_start_date <= ad_end_date
), s AS (
  SELECT ad_id, a.product_id, CAST(days AS INT) AS days,
         coalesce(sum(revenue) FILTER (WHERE order_date < first), 0) AS before,
         coalesce(sum(revenue) FILTER (WHERE order_date >= first), 0) AS during
  FROM a LEFT JOIN sold ON sold.product_id = a.product_id AND order_date BETWEEN first - CAST(days AS INT) AND last
  GROUP BY ALL
)
SELECT ad_id, product_id, days, CAST(before AS DOUBLE) AS sale_before, CAST(during AS DOUBLE) AS sale_during,
       CASE WHEN before > 0 THEN CAST(during AS DOUBLE) / CAST(before AS DOUBLE) END AS sale_ratio
FROM s"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_line WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
together AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders_together
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id != y.product_id GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INT) AS position
  FROM together
)
SELECT product_id, companion_id, orders_together, position, orders_together / orders AS share
FROM ranked JOIN orders USING (product_id) WHERE position <= 10"""

CATEGORY_TREE_SALES_SQL = f"""{_V.replace("WITH", "WITH RECURSIVE", 1)},
tree AS (
  SELECT category_id AS root, category_id AS member FROM categories_t
  UNION
  SELECT root, category_id FROM tree JOIN categories_t ON parent_category_id = member
),
own AS (
  SELECT category_id AS member, sum(quantity * product_price) AS sale
  FROM lines_t JOIN current_t USING (order_id) JOIN products_t USING (product_id) GROUP BY 1
)
SELECT category_id, category_name, coalesce(sum(sale) FILTER (WHERE member = category_id), 0) AS own_sale,
       coalesce(sum(sale), 0) AS tree_sale
FROM categories_t JOIN tree ON root = category_id LEFT JOIN own USING (member) GROUP BY ALL"""
