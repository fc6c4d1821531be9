"""Personal and card data of customers who stopped ordering, erased from the stored tables.

Rows are replaced partition by partition, and a stop in between must lose none. So
the new rows are first written beside the tables, then listed as ready, and only
then put in place. A restart puts ready rows in place before anything else.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.plans.store import TableStore

STAGED = "_erasure"
READY = f"{STAGED}/ready"
READY_SCHEMA = "table_name string, load_no int"


def replacements(table: str) -> dict[str, Column]:
    """New values, made from the id alone; optional fields become null. Of the birth date the year stays."""
    if table == "transactions":
        return {"card_number": F.lit("erased"), "expiry_date": F.lit(None), "cvv": F.lit(None)}
    name = F.concat(F.lit("erased-"), F.col("customer_id").cast("string"))
    required = ("first_name", "last_name", "customer_street", "customer_zip_code")
    return {
        **{column: F.lit("erased") for column in required},
        **{column: F.lit(None) for column in ("customer_unit", "customer_floor", "customer_block")},
        "customer_email": F.concat(name, F.lit("@erased.invalid")),
        "customer_phone": name,
        "date_of_birth": F.trunc("date_of_birth", "year"),
    }


def inactive_customers(store: TableStore, years: int) -> DataFrame:
    """Customers whose last order, of any status, is over ``years`` older than the latest of all: customer_id, last_order_date."""
    orders = store.read("orders")
    latest = orders.agg(F.max("order_date")).first()[0]
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    return last.where(F.col("last_order_date") < F.add_months(F.lit(latest).cast("date"), -12 * years))


def stage(store: TableStore, table: str, key: str, erased: DataFrame) -> list[tuple[str, int]]:
    """Writes the partitions that hold data to erase anew beside the table; returns them."""
    new = replacements(table)
    rows = store.read(table, with_load=True).join(erased.select(key, F.lit(True).alias("_erase")), key, "left")
    differs = reduce(or_, [~F.col(c).eqNullSafe(value) for c, value in new.items()])
    loads = [r["load_no"] for r in rows.where(F.col("_erase") & differs).select("load_no").distinct().collect()]
    if loads:
        schema = store.schema(table)
        values = [F.when(F.col("_erase"), new[f.name]).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) if f.name in new else f.name for f in schema]
        rows.where(F.col("load_no").isin(loads)).select(values).write.mode("overwrite").parquet(store.path(f"{STAGED}/{table}"))
    return [(table, n) for n in loads]


def put_in_place(store: TableStore) -> None:
    """Replaces the partitions listed as ready, then empties the list and the rows kept beside the tables."""
    spark = store.spark
    ready = spark.read.schema(READY_SCHEMA).parquet(store.path(READY)).collect()
    for table in ("customer", "transactions"):
        path, schema = store.path(f"{STAGED}/{table}"), store.schema(table)
        loads = [r["load_no"] for r in ready if r["table_name"] == table]
        if loads:
            store.write(table, spark.read.schema(schema).parquet(path), loads)
    for name, schema in ((READY, READY_SCHEMA), *[(f"{STAGED}/{t}", store.schema(t)) for t in ("customer", "transactions")]):
        if not spark.read.schema(schema).parquet(store.path(name)).isEmpty():
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(store.path(name))


def erase_inactive_customers(store: TableStore, years: int = 2) -> DataFrame:
    """Replaces names, contacts, addresses and cards of customers without an order for ``years``.

    Ids, city, country and year of birth stay, so every report gives the same
    results. Customers who never ordered stay as they are. Returns one row per
    inactive customer: customer_id, last_order_date, transactions (stored ones of
    their orders). A rerun returns the same rows.
    """
    store.create_folders([READY, f"{STAGED}/customer", f"{STAGED}/transactions"])
    put_in_place(store)
    inactive = inactive_customers(store, years)
    orders = store.read("orders").select("order_id", "customer_id").join(inactive, "customer_id")
    ready = stage(store, "customer", "customer_id", inactive) + stage(store, "transactions", "order_id", orders)
    if ready:
        store.spark.createDataFrame(ready, READY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(store.path(READY))
        put_in_place(store)
    paid = store.read("transactions").select("order_id").join(orders, "order_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    return inactive.join(paid, "customer_id", "left").fillna(0, ["transactions"])
