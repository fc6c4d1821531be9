"""Orders and order lines ingested from streams of monthly drops into the stored tables.

The store first holds the accepted customers and products (with the
suppliers and categories they need), each under the number of the drop it
came in. The stream then loads ``orders`` and ``order_details`` as
:mod:`shoplake.streaming.feed_ingest` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.load import counts_per_load, load_tables, next_load_no, read_feed_tables, record
from shoplake.plans.store import LOAD_LOG, TableStore
from shoplake.spec import TABLES_BY_NAME, TableSpec, with_parents
from shoplake.streaming.drops import run_to_end, tagged_drops
from shoplake.streaming.feed_ingest import drops_of, ingest_handler

STREAMED = [TABLES_BY_NAME["orders"], TABLES_BY_NAME["order_details"]]


def load_static_parents(spark: SparkSession, feed_dir: str, store: TableStore) -> None:
    """Loads customers and products (and their parents) of every drop that is not loaded yet.

    They are loaded as the drop-by-drop load stores them: each accepted row
    keeps its drop number as its load number, so an order only finds a
    customer that had arrived by the order's own drop, exactly as when the
    drops are loaded one after another.
    """
    specs = with_parents(["customer", "product"])
    first = next_load_no(store)
    feed = {name: df.where(F.col("batch_no") >= first) for name, df in read_feed_tables(spark, feed_dir, specs).items()}
    if drops := drops_of(feed):
        record(store, load_tables(store, feed, F.col("batch_no"), drops, specs), drops, specs)


def log_counts(store: TableStore, counts: list[tuple[str, int, int, int]], drops: list[int], specs: list[TableSpec]) -> None:
    """Writes rows read and accepted per streamed table and drop, kept apart from the load log.

    The load log marks the drops whose customers and products are stored; the
    stream's own progress is its checkpoint, and this log only reports counts.
    """
    (
        store.spark.createDataFrame(counts_per_load(counts, drops, specs), store.schema(LOAD_LOG))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_no")
        .parquet(f"{store.root}/_ingest_log")
    )


def stored_order_lines(store: TableStore) -> DataFrame:
    """One row per stored order line with its order's date and status."""
    orders = store.read("orders").select("order_id", "order_date", "status_of_order")
    return (
        store.read("order_details")
        .join(orders, on="order_id", how="inner")
        .select(
            "order_id",
            "product_id",
            F.col("quantity").cast("int").alias("quantity"),
            "order_date",
            "status_of_order",
        )
    )


def streaming_order_ingest(
    spark: SparkSession,
    feed_dir: str,
    purchase_dir: str,
    order_line_dir: str,
    target: str,
    drops_per_trigger: int = 1,
) -> DataFrame:
    """Loads the static parents from ``feed_dir``, streams the drops, returns the stored order lines.

    ``target`` holds the stored tables (``<target>/tables``) and the stream
    checkpoint (``<target>/checkpoint``); running again resumes after the last
    finished micro-batch.
    """
    store = TableStore(spark, f"{target}/tables")
    load_static_parents(spark, feed_dir, store)
    stream = tagged_drops(spark, {"orders": purchase_dir, "order_details": order_line_dir}, drops_per_trigger)
    run_to_end(stream, ingest_handler(store, STREAMED, log_counts), f"{target}/checkpoint")
    return stored_order_lines(store)
