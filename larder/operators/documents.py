"""Sales and purchase orders side by side, each with its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.policy import PURCHASE, SALE


def documents_with_lines(sales: DataFrame, sale_items: DataFrame, purchases: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """One row per line of a sale or purchase order, and one per document without lines.

    Lines whose header is missing keep NULL header fields. Lines are joined to their headers from the left, so one document with very many
    lines can be split between tasks; documents without lines are found apart from that.
    """
    def listed(headers: DataFrame, lines: DataFrame, kind: str, key: str, date: str, vendor: Column, status: Column, price: str) -> DataFrame:
        heads = headers.select(F.col(key).alias("doc_id"), F.col(date).alias("doc_date"), vendor.cast("long").alias("vendor_id"),
                               status.cast("string").alias("status"), "total_amount")
        items = lines.select(F.col(key).alias("doc_id"), F.col("id").alias("line_id"), "product_id", "quantity", F.col(price).alias("price"))
        alone = heads.join(items.select("doc_id").distinct(), "doc_id", "left_anti")
        return items.join(heads, "doc_id", "left").unionByName(alone, allowMissingColumns=True).select(
            F.lit(kind).alias("doc_type"), "doc_id", "doc_date", "vendor_id", "status", "total_amount", "line_id", "product_id", "quantity", "price")

    none = F.lit(None)
    return listed(sales, sale_items, SALE, "sale_id", "sale_date", none, none, "unit_price").unionByName(
        listed(purchases, purchase_items, PURCHASE, "purchase_id", "purchase_date", F.col("vendor_id"), F.col("status"), "cost_price"))


DOCUMENTS_WITH_LINES_SQL = """
SELECT 'SALE' AS doc_type, COALESCE(h.sale_id, i.sale_id) AS doc_id, h.sale_date AS doc_date, CAST(NULL AS BIGINT) AS vendor_id,
       CAST(NULL AS VARCHAR) AS status, h.total_amount, i.id AS line_id, i.product_id, i.quantity, i.unit_price AS price
FROM sale_headers h FULL JOIN sale_items i ON i.sale_id = h.sale_id
UNION ALL
SELECT 'PURCHASE', COALESCE(h.purchase_id, i.purchase_id), h.purchase_date, h.vendor_id, h.status, h.total_amount, i.id, i.product_id,
       i.quantity, i.cost_price
FROM purchases h FULL JOIN purchase_items i ON i.purchase_id = h.purchase_id"""
