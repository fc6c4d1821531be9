"""Units each category will sell in the next twelve months, and how well last year would have been forecast.

Three rules compete: the same month a year earlier, the category's own straight
trend, and its share of the trend of all sales. A forecast uses the rule that
would have erred least in the twelve months before it, so steady shops get a
smooth trend and seasonal ones repeat their year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.plans.typed import ShopData
from shoplake.session import checkpoint_root

YEAR = 12
RULES = ("same_month", "own_trend", "shared_trend")


def month_number(date: Column) -> Column:
    """Months since year 0, so that months can be added and fitted."""
    return F.year(date) * 12 + F.month(date) - 1


def monthly_units(data: ShopData) -> DataFrame:
    """Units sold per category and month, every month from the first processed order to the last; missing ones are 0.

    Only categories with a line before the last twelve months are kept.
    """
    orders = data.orders.where((F.col("status_of_order") == "Processed") & F.col("order_date").isNotNull())
    orders = orders.select("order_id", month_number(F.col("order_date")).alias("month"))
    first, last = (F.lit(month).cast("int") for month in orders.agg(F.min("month"), F.max("month")).first())
    categories = data.products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
    sold = data.lines.join(orders, "order_id").join(categories, "product_id")
    sold = sold.groupBy("category_id", "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    known = sold.groupBy("category_id").agg(F.min("month").alias("begin")).where(F.col("begin") <= last - YEAR)
    months = known.select("category_id", last.alias("last"), F.explode(F.sequence(first, last)).alias("month"))
    return months.join(sold, ["category_id", "month"], "left").fillna(0, ["units"])


def forecasts_by_rule(units: DataFrame) -> DataFrame:
    """What each rule forecasts for the twelve months from each ``origin`` on, from the months before it only.

    Origins are the month after the last, and one and two years before that.
    """
    origins = F.explode(F.array(*[F.col("last") + 1 - YEAR * back for back in range(3)]))
    past = units.withColumn("origin", origins).where(F.col("month") < F.col("origin"))
    fitted = past.groupBy("origin", "category_id").agg(
        F.sum("units").alias("sold"),
        F.coalesce(F.regr_slope("units", "month"), F.lit(0.0)).alias("slope"),
        F.avg("month").alias("middle"),
        F.avg("units").alias("level"),
        F.max("last").alias("last"),
    )
    # Straight lines fitted over the same months add up to the line of the sum.
    shop = fitted.groupBy("origin").agg(*[F.sum(c).alias(f"all_{c}") for c in ("sold", "slope", "level")])
    ahead = fitted.join(shop, "origin").withColumn("month", F.explode(F.sequence(F.col("origin"), F.col("origin") + YEAR - 1)))
    year_before = units.select("category_id", (F.col("month") + YEAR).alias("month"), F.col("units").alias("same_month"))
    later = F.col("month") - F.col("middle")
    share = F.coalesce(F.try_divide("sold", "all_sold"), F.lit(0.0))
    rules = {
        "same_month": F.coalesce("same_month", F.lit(0)).cast("double"),
        "own_trend": F.col("level") + F.col("slope") * later,
        "shared_trend": share * (F.col("all_level") + F.col("all_slope") * later),
    }
    return ahead.join(year_before, ["category_id", "month"], "left").select(
        "category_id", "month", "origin", "last", *[F.greatest(rules[name], F.lit(0.0)).alias(name) for name in RULES]
    )


def demand_forecast(data: ShopData) -> DataFrame:
    """Forecasts for the last twelve months, beside the units sold, and for the twelve to come.

    Forecasts for past months use only orders dated before the first of them. Where
    no earlier year can tell the rules apart, the same month a year earlier counts.
    Columns: category_id, month (its first day), units (null for months to come), forecast.
    """
    checkpoint_root(data.orders.sparkSession)
    units = monthly_units(data).checkpoint()
    ahead = forecasts_by_rule(units).join(units.select("category_id", "month", "units"), ["category_id", "month"], "left")
    errors = ahead.groupBy((F.col("origin") + YEAR).alias("origin")).agg(*[F.sum(F.abs(F.col(r) - F.col("units"))).alias(f"{r}_error") for r in RULES])
    least = F.least(*[f"{r}_error" for r in RULES])
    best = F.coalesce(*[F.when(F.col(f"{r}_error") == least, F.col(r)) for r in RULES], F.col(RULES[0]))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    recent = ahead.where(F.col("month") > F.col("last") - YEAR).join(errors, "origin", "left")
    return recent.select("category_id", first_day.alias("month"), "units", best.alias("forecast"))
