"""Declared schemas of the store's tables.

Every job reads its inputs through :func:`larder.sources.tables.read_table`, which conforms the stored columns
to these types, so operators can rely on exact column types (decimals for money, ``timestamp_ntz`` for the
shop's local clock) whatever engine wrote the files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
DEMAND = DecimalType(8, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", LongType()),
    ("sku", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("unit", StringType()),
    ("selling_price", PRICE),
    ("reorder_threshold", IntegerType()),
    ("is_active", BooleanType()),
)

VENDORS = _schema(
    ("vendor_id", LongType()),
    ("name", StringType()),
    ("contact", StringType()),
    ("address", StringType()),
    ("lead_time_days", IntegerType()),
)

SALE_HEADERS = _schema(
    ("sale_id", LongType()),
    ("sale_date", TimestampNTZType()),
    ("total_amount", AMOUNT),
)

SALE_ITEMS = _schema(
    ("id", LongType()),
    ("sale_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE),
)

PURCHASES = _schema(
    ("purchase_id", LongType()),
    ("vendor_id", LongType()),
    ("purchase_date", TimestampNTZType()),
    ("total_amount", AMOUNT),
    ("status", StringType()),
)

PURCHASE_ITEMS = _schema(
    ("id", LongType()),
    ("purchase_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("cost_price", PRICE),
)

INVENTORY_LEDGER = _schema(
    ("product_id", LongType()),
    ("transaction_type", StringType()),
    ("reference_id", LongType()),
    ("quantity_change", IntegerType()),
    ("transaction_date", TimestampNTZType()),
)

FORECASTS = _schema(
    ("product_id", LongType()),
    ("forecast_date", DateType()),
    ("avg_daily_demand", DEMAND),
    ("predicted_demand", DEMAND),
    ("model_type", StringType()),
)

REORDER_SUGGESTIONS = _schema(
    ("product_id", LongType()),
    ("recommended_quantity", LongType()),
    ("generated_date", TimestampNTZType()),
    ("status", StringType()),
)

PRODUCT_VENDORS = _schema(
    ("product_id", LongType()),
    ("vendor_id", LongType()),
)

CART_LINES = _schema(
    ("cart_id", LongType()),
    ("line_no", IntegerType()),
    ("cart_type", StringType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("vendor_id", LongType()),
    ("cost_price", PRICE),
    ("po_date", DateType()),
    ("status", StringType()),
)

PRODUCT_UPLOADS = _schema(
    ("row_id", LongType()),
    ("upload_file", StringType()),
    ("sku", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("unit", StringType()),
    ("price", StringType()),
    ("reorder_pt", StringType()),
)

# Cart lines that a posting refused, with the reason. Jobs write this table; a new store starts without rows in it.
REJECTED_CART_LINES = _schema(
    ("cart_id", LongType()),
    ("line_no", IntegerType()),
    ("cart_type", StringType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("vendor_id", LongType()),
    ("cost_price", PRICE),
    ("po_date", DateType()),
    ("status", StringType()),
    ("reason", StringType()),
)

HOLIDAYS = _schema(("holiday_date", DateType()))

TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "vendor_master": VENDORS,
    "sale_headers": SALE_HEADERS,
    "sale_items": SALE_ITEMS,
    "purchases": PURCHASES,
    "purchase_items": PURCHASE_ITEMS,
    "inventory_ledger": INVENTORY_LEDGER,
    "forecasts": FORECASTS,
    "reorder_suggestions": REORDER_SUGGESTIONS,
    "product_vendors": PRODUCT_VENDORS,
    "cart_lines": CART_LINES,
    "product_uploads": PRODUCT_UPLOADS,
}

# Tables that jobs add to a writable store.
WRITTEN_TABLES: dict[str, StructType] = {"rejected_cart_lines": REJECTED_CART_LINES}
