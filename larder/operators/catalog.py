"""Catalog views: pick lists, the searchable catalog with stock, quick lookup, counts and display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import money_text, name_or_sku_contains
from larder.operators.stock import ledger_balances
from larder.policy import DEFAULT_POLICY, Policy

PRODUCT_COLUMNS = ["product_id", "sku", "name", "category", "unit", "selling_price", "reorder_threshold", "is_active"]


def active_products(products: DataFrame) -> DataFrame:
    """Active products with the columns pick lists and the forecast run use."""
    return products.filter(F.col("is_active")).select("product_id", "sku", "name", "category", "selling_price")


def product_catalog(products: DataFrame, ledger: DataFrame, search: str | None = None,
                    category: str | None = None, active: bool | None = None) -> DataFrame:
    """Every product column plus ``stock_qty``, filtered by search term, exact category and activity.

    Filters are applied to the catalog before the stock join, and the ledger is aggregated before it, so the
    join carries one row per product. Display order is newest product first.
    """
    rows = products
    if search:
        rows = rows.filter(name_or_sku_contains(search))
    if category is not None:
        rows = rows.filter(F.col("category") == category)
    if active is not None:
        rows = rows.filter(F.col("is_active") == F.lit(active))
    balances = ledger_balances(ledger).withColumnRenamed("current_stock", "stock_qty")
    return (rows.join(balances, "product_id", "left")
            .select(*PRODUCT_COLUMNS, F.coalesce("stock_qty", F.lit(0).cast("long")).alias("stock_qty"))
            .orderBy(F.col("product_id").desc()))


def product_lookup(products: DataFrame, ledger: DataFrame, term: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The product with the smallest id whose name or SKU contains ``term`` (inactive included), with stock.

    Only the chosen product's ledger rows are summed: the one-row pick is joined to the ledger, not the other way.
    """
    pick = (products.filter(name_or_sku_contains(term))
            .orderBy("product_id").limit(1)
            .select("product_id", "name", "sku", "category", "selling_price"))
    moves = ledger.join(F.broadcast(pick.select("product_id")), "product_id", "left_semi")
    stock = ledger_balances(moves)
    return (pick.join(stock, "product_id", "left")
            .select("product_id", "name", "sku", "category", "selling_price",
                    F.coalesce("current_stock", F.lit(0).cast("long")).alias("stock"))
            .withColumn("well_stocked", F.col("stock") > policy.well_stocked_level))


def filter_by_name_or_sku(rows: DataFrame, term: str | None) -> DataFrame:
    """Rows of a result (any DataFrame with name and sku) whose name or SKU contains ``term``, case ignored.

    Applied to a result as shown, for example the five urgent reorders after their limit; no term keeps all rows.
    """
    return rows.filter(name_or_sku_contains(term)) if term else rows


def vendor_directory(vendors: DataFrame) -> DataFrame:
    """Every vendor's id and name, by name (code point order) then id."""
    return vendors.select("vendor_id", "name").orderBy("name", "vendor_id")


def catalog_counts(products: DataFrame) -> DataFrame:
    return products.agg(F.count_if(F.col("is_active")).alias("active_products"),
                        F.count(F.lit(1)).alias("total_products"))


def product_labels(products: DataFrame) -> DataFrame:
    """Pick-list label '[sku] name', price text and Active/Inactive label per product."""
    return products.select(
        "product_id",
        F.concat(F.lit("["), F.col("sku"), F.lit("] "), F.col("name")).alias("pick_label"),
        F.when(F.col("selling_price").isNotNull(), money_text(F.col("selling_price"))).alias("price_text"),
        F.when(F.col("is_active"), "Active").otherwise("Inactive").alias("status_label"),
    )


ACTIVE_PRODUCTS_SQL = "SELECT product_id, sku, name, category, selling_price FROM products WHERE is_active"

PRODUCT_CATALOG_SQL = """
SELECT p.*, CAST(COALESCE(b.s, 0) AS BIGINT) AS stock_qty
FROM products p
LEFT JOIN (SELECT product_id, SUM(quantity_change) AS s FROM inventory_ledger GROUP BY product_id) b
  ON p.product_id = b.product_id
WHERE (contains(lower(p.name), 'tea') OR contains(lower(p.sku), 'tea')) AND p.category = 'Beverages'
ORDER BY p.product_id DESC"""

PRODUCT_LOOKUP_SQL = """
WITH pick AS (
  SELECT product_id, name, sku, category, selling_price FROM products
  WHERE contains(lower(name), 'chai') OR contains(lower(sku), 'chai')
  ORDER BY product_id LIMIT 1)
SELECT pick.*, CAST(COALESCE((SELECT SUM(quantity_change) FROM inventory_ledger l
                              WHERE l.product_id = pick.product_id), 0) AS BIGINT) AS stock,
       COALESCE((SELECT SUM(quantity_change) FROM inventory_ledger l WHERE l.product_id = pick.product_id), 0) > 10
         AS well_stocked
FROM pick"""

VENDOR_DIRECTORY_SQL = "SELECT vendor_id, name FROM vendor_master ORDER BY name COLLATE C, vendor_id"

CATALOG_COUNTS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_products,
       CAST(COUNT(*) AS BIGINT) AS total_products FROM products"""

PRODUCT_LABELS_SQL = """
SELECT product_id, '[' || sku || '] ' || name AS pick_label,
       CASE WHEN selling_price IS NOT NULL THEN '₹' || format('{:,.2f}', selling_price) END AS price_text,
       CASE WHEN is_active THEN 'Active' ELSE 'Inactive' END AS status_label
FROM products"""
