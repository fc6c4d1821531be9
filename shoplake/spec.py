"""Declarative description of the nine stored tables.

A :class:`TableSpec` lists a table's columns with their kind, which of them are
required, the allowed values of enum columns, the primary key, further unique
keys and foreign keys. The validation operators in
:mod:`shoplake.operators.validate` work from a spec alone, so the nine tables
below are just one instance of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One stored column.

    ``kind`` is one of ``id`` (64-bit integer, taken as given), ``text``
    (trimmed; blank or ``NA`` is missing), ``count`` (whole number that fits
    INT), ``day_first`` / ``year_first`` (dates) or ``decimal`` (with
    ``precision`` and ``scale``; must fit without rounding).
    """

    name: str
    kind: str = "text"
    required: bool = False
    precision: int = 0
    scale: int = 0

    @property
    def spark_type(self) -> T.DataType:
        return {
            "id": T.LongType(),
            "text": T.StringType(),
            "count": T.IntegerType(),
            "day_first": T.DateType(),
            "year_first": T.DateType(),
        }.get(self.kind) or T.DecimalType(self.precision, self.scale)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    feed: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    enums: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)


def _c(name, kind="text", required=False, precision=0, scale=0):
    return ColumnSpec(name, kind, required, precision, scale)


# Allowed values of the enum columns, compared exactly after trimming.
ORDER_STATUSES = ("Processed", "Cancelled")
DELIVERY_TYPES = ("Standard", "Premium")
DELIVERY_STATUSES = ("Pending", "Shipped", "Delivered")
PAYMENT_TYPES = ("Debit Card", "Credit Card")
PAYMENT_STATUSES = ("Pending", "Processing", "Processed")

CUSTOMER = TableSpec(
    "customer",
    "shopper",
    (
        _c("customer_id", "id", True),
        _c("first_name", required=True),
        _c("last_name", required=True),
        _c("date_of_birth", "day_first", True),
        _c("customer_country", required=True),
        _c("customer_email", required=True),
        _c("customer_phone", required=True),
        _c("customer_unit"),
        _c("customer_floor", "count"),
        _c("customer_block"),
        _c("customer_street", required=True),
        _c("customer_city"),
        _c("customer_zip_code", required=True),
    ),
    primary_key=("customer_id",),
    unique=("customer_email", "customer_phone"),
)

SUPPLIER = TableSpec(
    "supplier",
    "merchant",
    (
        _c("supplier_id", "id", True),
        _c("supplier_name", required=True),
        _c("supplier_country", required=True),
        _c("supplier_email", required=True),
        _c("supplier_phone", required=True),
        _c("supplier_unit"),
        _c("supplier_floor", "count"),
        _c("supplier_block"),
        _c("supplier_street", required=True),
        _c("supplier_city"),
        _c("supplier_zip_code", required=True),
    ),
    primary_key=("supplier_id",),
    unique=("supplier_email", "supplier_phone"),
)

CATEGORY = TableSpec(
    "category",
    "category",
    (
        _c("category_id", "id", True),
        _c("category_name", required=True),
        _c("category_description"),
        _c("parent_category_id", "id"),
    ),
    primary_key=("category_id",),
)

PRODUCT = TableSpec(
    "product",
    "product",
    (
        _c("product_id", "id", True),
        _c("supplier_id", "id", True),
        _c("category_id", "id", True),
        _c("product_name", required=True),
        _c("product_description"),
        _c("product_price", "decimal", True, 10, 2),
        _c("product_stock", "count", True),
        _c("rating", "decimal", False, 3, 2),
    ),
    primary_key=("product_id",),
    foreign_keys=(ForeignKey("supplier_id", "supplier", "supplier_id"), ForeignKey("category_id", "category", "category_id")),
)

ADVERTISEMENT = TableSpec(
    "advertisement",
    "advert",
    (
        _c("ad_id", "id", True),
        _c("product_id", "id", True),
        _c("ad_url"),
        _c("ad_start_date", "year_first"),
        _c("ad_end_date", "year_first"),
        _c("discount", "decimal", False, 6, 4),
    ),
    primary_key=("ad_id",),
    unique=("product_id",),
    foreign_keys=(ForeignKey("product_id", "product", "product_id"),),
)

ORDERS = TableSpec(
    "orders",
    "purchase",
    (
        _c("order_id", "id", True),
        _c("customer_id", "id", True),
        _c("order_date", "day_first", True),
        _c("status_of_order", required=True),
    ),
    primary_key=("order_id",),
    foreign_keys=(ForeignKey("customer_id", "customer", "customer_id"),),
    enums={"status_of_order": ORDER_STATUSES},
)

ORDER_DETAILS = TableSpec(
    "order_details",
    "order_line",
    (
        _c("order_id", "id", True),
        _c("product_id", "id", True),
        _c("quantity", "count", True),
    ),
    primary_key=("order_id", "product_id"),
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"), ForeignKey("product_id", "product", "product_id")),
)

DELIVERY = TableSpec(
    "delivery",
    "delivery",
    (
        _c("delivery_id", "id", True),
        _c("order_id", "id", True),
        _c("delivery_type", required=True),
        _c("dispatched_date", "year_first"),
        _c("delivered_date", "year_first"),
        _c("delivery_status", required=True),
        _c("delivery_cost", "decimal", True, 6, 2),
    ),
    primary_key=("delivery_id",),
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
    enums={"delivery_type": DELIVERY_TYPES, "delivery_status": DELIVERY_STATUSES},
)

TRANSACTIONS = TableSpec(
    "transactions",
    "payment",
    (
        _c("transaction_id", "id", True),
        _c("order_id", "id", True),
        _c("transaction_date", "year_first", True),
        _c("payment_type", required=True),
        _c("card_number", required=True),
        _c("expiry_date", "year_first"),
        _c("cvv"),
        _c("payment_status", required=True),
    ),
    primary_key=("transaction_id",),
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
    enums={"payment_type": PAYMENT_TYPES, "payment_status": PAYMENT_STATUSES},
)

# The nine tables in load order: every parent before its children.
TABLES = (CUSTOMER, SUPPLIER, CATEGORY, PRODUCT, ADVERTISEMENT, ORDERS, ORDER_DETAILS, DELIVERY, TRANSACTIONS)
TABLES_BY_NAME = {t.name: t for t in TABLES}
TABLES_BY_FEED = {t.feed: t for t in TABLES}


def with_parents(names: list[str]) -> list[TableSpec]:
    """The named tables plus every table they depend on, in load order."""
    needed: set[str] = set()

    def add(name: str) -> None:
        if name not in needed:
            needed.add(name)
            for fk in TABLES_BY_NAME[name].foreign_keys:
                add(fk.parent)

    for n in names:
        add(n)
    return [t for t in TABLES if t.name in needed]
