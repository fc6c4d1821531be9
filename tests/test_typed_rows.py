"""Raw rows are typed right, and each value is parsed only once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shoplake.operators.validate import typed_rows
from shoplake.spec import TABLES_BY_NAME

# Made up for the test: dates as people write them, some impossible.
DATES = {
    "5/1/2023": date(2023, 1, 5),
    " 05-01.2023 ": date(2023, 1, 5),
    "29.02.2024": date(2024, 2, 29),
    "29/02/2023": None,
    "2023-01-05": None,
    "1/13/2023": None,
    "NA": None,
}


def test_each_date_is_parsed_once(spark):
    rows = spark.createDataFrame([(n, 1, text, "Processed", n) for n, text in enumerate(DATES)], "order_id long, customer_id long, order_date string, status_of_order string, line_no long")
    typed = typed_rows(rows.withColumn("_load_no", F.lit(1)), TABLES_BY_NAME["orders"])
    found = {r["order_id"]: (r["order_date"], r["_type_col"]) for r in typed.collect()}
    assert found == {n: (day, "order_date" if day is None and text != "NA" else None) for n, (text, day) in enumerate(DATES.items())}
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
