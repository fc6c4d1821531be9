"""Daily revenue that stays right while later drops correct orders, lines and products.

An order line earns its quantity times its product's price on its order's date, for
as long as none of the three changes. When a drop changes one, what the line earned
before is taken back and what it earns now is added. A day's revenue is the sum of
these entries, so a drop costs no more than the rows it touches.

The entries of each drop are stored per day, in a partition of their own. Running
again goes on after the last finished drop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.typed import clean_text, line_revenue, parse_count, parse_day_first, parse_number
from shoplake.operators.history import state_history
from shoplake.plans.typed import COUNT_SQL, NUMBER_SQL, DAY_FIRST_SQL

NEVER = (1 << 31) - 1
STORED = "order_date date, revenue decimal(38,6), change decimal(38,6), batch_no int"


def revenue_entries(purchase: DataFrame, order_line: DataFrame, product: DataFrame) -> DataFrame:
    """What each drop adds to and takes from each day's revenue: batch_no, order_date, change."""
    earning = F.when(clean_text("status_of_order") == "Processed", parse_day_first("order_date"))
    orders = state_history(purchase, ["order_id"], F.struct(earning.alias("order_date")))
    lines = state_history(order_line, ["order_id", "product_id"], F.struct(parse_count("quantity").alias("quantity")))
    products = state_history(product, ["product_id"], F.struct(parse_number("product_price").alias("price")))

    def side(states: DataFrame, *names: str) -> DataFrame:
        held = states.select("*", "state.*").dropna(subset=[states.schema["state"].dataType.names[0]])
        return held.select(*names, F.struct("from_batch", F.coalesce("to_batch", F.lit(NEVER)).alias("to_batch")).alias(names[-1] + "_held"))

    priced = (
        side(lines, "order_id", "product_id", "quantity")
        .join(side(orders, "order_id", "order_date"), "order_id")
        .join(side(products, "product_id", "price"), "product_id")
    )
    held = [F.col(f"{name}_held") for name in ("quantity", "order_date", "price")]
    begin, end = F.greatest(*[h["from_batch"] for h in held]), F.least(*[h["to_batch"] for h in held])
    earned = priced.select("order_date", line_revenue("quantity", "price").alias("revenue"), begin.alias("begin"), end.alias("end")).where("begin < end")
    turns = [("begin", F.col("revenue")), ("end", -F.col("revenue"))]
    entries = F.array(*[F.struct(F.col(at).alias("batch_no"), change.alias("change")) for at, change in turns])
    moves = earned.select("order_date", F.inline(entries)).where(F.col("batch_no") < NEVER)
    return moves.groupBy("batch_no", "order_date").agg(F.sum("change").cast("decimal(38,6)").alias("change"))


def touched_rows(purchase: DataFrame, order_line: DataFrame, product: DataFrame, after: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows of the orders that drops later than ``after`` can have changed, and all products."""
    new = F.col("batch_no") > after
    repriced = order_line.join(product.where(new).select("product_id").distinct(), "product_id", "left_semi")
    touched = reduce(DataFrame.union, [rows.select("order_id") for rows in (purchase.where(new), order_line.where(new), repriced)]).distinct()
    return purchase.join(touched, "order_id", "left_semi"), order_line.join(touched, "order_id", "left_semi"), product


def stored_daily_revenue(purchase: DataFrame, order_line: DataFrame, product: DataFrame, target: str) -> DataFrame:
    """Brings the revenue stored under ``target`` up to the latest drop; returns every day that a drop changed.

    The row of an order, of an order's product or of a product that came last stands
    whole. Only processed orders earn; lines without quantity or price earn nothing.
    A drop is finished when its partition is there, with a row without a date that
    marks it. A stopped run goes on with the first drop that has none, and
    looks only at orders that the drops from there on touch.
    Columns: batch_no, order_date, revenue (after the drop) and change (by the drop).
    """
    spark = purchase.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    stored = spark.read.schema(STORED).parquet(target)
    drops = reduce(DataFrame.union, [rows.select("batch_no") for rows in (purchase, order_line, product)]).distinct()
    open_drops = [r["batch_no"] for r in drops.join(stored.where("order_date is null"), "batch_no", "left_anti").collect()]
    if open_drops:
        after = min(open_drops) - 1
        before = stored.where((F.col("batch_no") <= after) & F.col("order_date").isNotNull())
        rows = (purchase, order_line, product) if before.isEmpty() else touched_rows(purchase, order_line, product, after)
        changes = revenue_entries(*rows).where((F.col("batch_no") > after) & (F.col("change") != 0))
        # One row per day stands for all finished drops, ahead of the new ones.
        opening = before.groupBy("order_date").agg(F.sum("change").cast("decimal(38,6)").alias("change")).withColumn("batch_no", F.lit(after))
        so_far = Window.partitionBy("order_date").orderBy("batch_no")
        running = changes.unionByName(opening).withColumn("revenue", F.sum("change").over(so_far).cast("decimal(38,6)"))
        marks = drops.where(F.col("batch_no") > after)
        new = running.where(F.col("batch_no") > after).unionByName(marks, allowMissingColumns=True)
        new.select("order_date", "revenue", "change", "batch_no").hint("rebalance", "batch_no").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_no").parquet(target)
        stored = spark.read.schema(STORED).parquet(target)
    as_double = [F.col(c).cast("double").alias(c) for c in ("revenue", "change")]
    return stored.where(F.col("order_date").isNotNull()).select("batch_no", "order_date", *as_double)


# Reference SQL (DuckDB dialect) over the raw feed tables: the whole revenue again after every drop.
REVENUE_CORRECTIONS_SQL = f"""WITH drops AS (
  SELECT batch_no AS b FROM purchase UNION SELECT batch_no FROM order_line UNION SELECT batch_no FROM product
), o AS (
  SELECT b, order_id, {DAY_FIRST_SQL.format(c='order_date')} AS order_date, trim(status_of_order) AS status
  FROM purchase JOIN drops ON batch_no <= b WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b, order_id ORDER BY batch_no DESC, line_no DESC) = 1
), l AS (
  SELECT b, order_id, product_id, {COUNT_SQL.format(c='quantity')} AS quantity
  FROM order_line JOIN drops ON batch_no <= b WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b, order_id, product_id ORDER BY batch_no DESC, line_no DESC) = 1
), p AS (
  SELECT b, product_id, {NUMBER_SQL.format(c='product_price')} AS price
  FROM product JOIN drops ON batch_no <= b WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b, product_id ORDER BY batch_no DESC, line_no DESC) = 1
), daily AS (
  SELECT b, order_date, sum(CAST(quantity * price AS DECIMAL(38, 6))) AS revenue
  FROM l JOIN o USING (b, order_id) JOIN p USING (b, product_id) WHERE status = 'Processed' AND order_date IS NOT NULL GROUP BY ALL
), every_day AS (
  SELECT b, order_date, coalesce(revenue, 0) AS revenue,
         coalesce(revenue, 0) - coalesce(lag(revenue) OVER (PARTITION BY order_date ORDER BY b), 0) AS change
  FROM (SELECT b, order_date FROM drops, (SELECT DISTINCT order_date FROM daily)) LEFT JOIN daily USING (b, order_date)
)
SELECT CAST(b AS INT) AS batch_no, order_date, CAST(revenue AS DOUBLE) AS revenue, CAST(change AS DOUBLE) AS change
FROM every_day WHERE change != 0"""
