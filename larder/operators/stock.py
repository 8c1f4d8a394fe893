"""Stock on hand and the alerts and KPIs built on it.

Stock is never stored: it is the sum of the signed ledger (sales negative, receipts positive, manual adjustments
either way). The ledger is aggregated to one row per product *before* it meets the catalog, so the join is
one-to-one and a best-selling product's many ledger rows are combined map-side instead of landing in one task.

Each ``*_SQL`` constant is the same result written as plain SQL over the stored tables, used to test the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.policy import DEFAULT_POLICY, Policy


def ledger_balances(ledger: DataFrame) -> DataFrame:
    """One row per product_id in the ledger with the sum of its movements (known product or not)."""
    return ledger.groupBy("product_id").agg(F.sum("quantity_change").cast("long").alias("current_stock"))


def stock_levels(products: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every product with its current stock (0 without movements) and effective reorder threshold."""
    balances = ledger_balances(ledger)
    return products.join(balances, "product_id", "left").select(
        "product_id", "sku", "name", "category", "selling_price", "is_active",
        F.coalesce("current_stock", F.lit(0).cast("long")).alias("current_stock"),
        F.coalesce("reorder_threshold", F.lit(policy.default_threshold)).cast("int").alias("threshold"),
    )


def _active(stock: DataFrame) -> DataFrame:
    return stock.filter(F.col("is_active"))


def is_sold_out() -> F.Column:
    return F.col("current_stock") <= 0


def is_low() -> F.Column:
    return (F.col("current_stock") > 0) & (F.col("current_stock") <= F.col("threshold"))


def needs_reorder() -> F.Column:
    return F.col("current_stock") <= F.col("threshold")


def is_overstocked(policy: Policy = DEFAULT_POLICY) -> F.Column:
    return ((F.col("current_stock") > F.col("threshold") * policy.overstock_factor)
            & (F.col("current_stock") > policy.overstock_floor))


def low_stock(stock: DataFrame) -> DataFrame:
    """Active products with stock left but at or below threshold (the dashboard's 'low')."""
    return _active(stock).filter(is_low()).select(
        "product_id", "name", "sku", "category", "threshold", "current_stock")


def out_of_stock(stock: DataFrame) -> DataFrame:
    """Active products with stock at or below zero, including products that never moved."""
    return _active(stock).filter(is_sold_out()).select("product_id", "name", "sku", "category", "current_stock")


def reorder_needed(stock: DataFrame) -> DataFrame:
    """Active products at or below their static threshold, sold-out included; forecasts are not consulted."""
    return _active(stock).filter(needs_reorder()).select(
        "product_id", "name", "sku", "category", "threshold", "current_stock")


def stock_alerts(stock: DataFrame) -> DataFrame:
    """Reorder-needed products as alerts: HIGH 'Out of stock!' at or below zero, else MEDIUM."""
    sold_out = is_sold_out()
    return _active(stock).filter(needs_reorder()).select(
        "product_id",
        F.concat(F.col("name"), F.lit(" ("), F.col("sku"), F.lit(")")).alias("label"),
        "current_stock",
        "threshold",
        F.when(sold_out, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.when(sold_out, "Out of stock!").otherwise("Stock critically low").alias("message"),
    )


def overstock_alerts(stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Active products far above threshold, with the sales value their stock locks up (exact decimal)."""
    return _active(stock).filter(is_overstocked(policy)).select(
        "product_id", "name", "current_stock", "threshold",
        F.lit("LOW").alias("severity"),
        F.lit("Overstocked").alias("status"),
        (F.col("current_stock").cast("decimal(20,0)") * F.coalesce("selling_price", F.lit(0).cast("decimal(12,2)")))
        .cast("decimal(38,2)").alias("value_locked"),
    )


def stock_kpis(stock: DataFrame) -> DataFrame:
    """One row: sold-out and low-stock counts over active products, and their total."""
    active = F.col("is_active")
    return stock.agg(
        F.count_if(active & is_sold_out()).alias("out_of_stock"),
        F.count_if(active & is_low()).alias("low_stock"),
    ).withColumn("reorder_count", F.col("out_of_stock") + F.col("low_stock"))


def health_score(stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: share of active products needing no reorder, as a whole number (100 with none active)."""
    active = F.col("is_active")
    counts = stock.agg(
        F.count_if(active).alias("active_products"),
        F.count_if(active & (is_sold_out() | is_low())).alias("reorder_count"),
    )
    # Exact integer division: 29 healthy of 100 scores 29.
    score = F.when(F.col("active_products") > 0,
                   F.expr("(active_products - reorder_count) * 100 div active_products")
                   ).otherwise(100).cast("int")
    return counts.withColumn("health_score", score).withColumn(
        "healthy", F.col("health_score") > policy.healthy_score)


def quantity_on_hand(ledger: DataFrame) -> DataFrame:
    """One row: the sum of the whole ledger, every product included; 0 when empty."""
    return ledger.agg(F.coalesce(F.sum("quantity_change"), F.lit(0)).cast("long").alias("units_on_hand"))


def urgent_reorders(stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The k reorder-needed products with the lowest stock, ties by product_id (a top-k report)."""
    return (_active(stock).filter(needs_reorder())
            .orderBy("current_stock", "product_id").limit(policy.top_k)
            .select("product_id", "name", "sku", "current_stock", "threshold"))


STOCK_CTE = """
stock AS (
  SELECT p.product_id, p.sku, p.name, p.category, p.selling_price, p.is_active,
         CAST(COALESCE(b.s, 0) AS BIGINT) AS current_stock,
         CAST(COALESCE(p.reorder_threshold, 10) AS INTEGER) AS threshold
  FROM products p
  LEFT JOIN (SELECT product_id, SUM(quantity_change) AS s FROM inventory_ledger GROUP BY product_id) b
    ON p.product_id = b.product_id
)"""

STOCK_LEVELS_SQL = f"WITH {STOCK_CTE} SELECT * FROM stock"

LOW_STOCK_SQL = f"""WITH {STOCK_CTE}
SELECT product_id, name, sku, category, threshold, current_stock FROM stock
WHERE is_active AND current_stock > 0 AND current_stock <= threshold"""

OUT_OF_STOCK_SQL = f"""WITH {STOCK_CTE}
SELECT product_id, name, sku, category, current_stock FROM stock WHERE is_active AND current_stock <= 0"""

REORDER_NEEDED_SQL = f"""WITH {STOCK_CTE}
SELECT product_id, name, sku, category, threshold, current_stock FROM stock
WHERE is_active AND current_stock <= threshold"""

STOCK_ALERTS_SQL = f"""WITH {STOCK_CTE}
SELECT product_id, name || ' (' || sku || ')' AS label, current_stock, threshold,
       CASE WHEN current_stock <= 0 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       CASE WHEN current_stock <= 0 THEN 'Out of stock!' ELSE 'Stock critically low' END AS message
FROM stock WHERE is_active AND current_stock <= threshold"""

OVERSTOCK_ALERTS_SQL = f"""WITH {STOCK_CTE}
SELECT product_id, name, current_stock, threshold, 'LOW' AS severity, 'Overstocked' AS status,
       CAST(CAST(current_stock AS DECIMAL(20,0)) * COALESCE(selling_price, 0) AS DECIMAL(38,2)) AS value_locked
FROM stock WHERE is_active AND current_stock > 5 * threshold AND current_stock > 50"""

STOCK_KPIS_SQL = f"""WITH {STOCK_CTE}
SELECT CAST(COUNT(*) FILTER (WHERE is_active AND current_stock <= 0) AS BIGINT) AS out_of_stock,
       CAST(COUNT(*) FILTER (WHERE is_active AND current_stock > 0 AND current_stock <= threshold) AS BIGINT)
         AS low_stock,
       CAST(COUNT(*) FILTER (WHERE is_active AND current_stock <= threshold) AS BIGINT) AS reorder_count
FROM stock"""

HEALTH_SCORE_SQL = f"""WITH {STOCK_CTE},
c AS (SELECT CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_products,
             CAST(COUNT(*) FILTER (WHERE is_active AND current_stock <= threshold) AS BIGINT) AS reorder_count
      FROM stock)
SELECT active_products, reorder_count,
       CAST(CASE WHEN active_products > 0 THEN (100 * (active_products - reorder_count)) // active_products
                 ELSE 100 END AS INTEGER) AS health_score,
       CASE WHEN active_products > 0 THEN (100 * (active_products - reorder_count)) // active_products
            ELSE 100 END > 70 AS healthy
FROM c"""

QUANTITY_ON_HAND_SQL = """
SELECT CAST(COALESCE(SUM(quantity_change), 0) AS BIGINT) AS units_on_hand FROM inventory_ledger"""

URGENT_REORDERS_SQL = f"""WITH {STOCK_CTE}
SELECT product_id, name, sku, current_stock, threshold FROM stock
WHERE is_active AND current_stock <= threshold ORDER BY current_stock, product_id LIMIT 5"""


def stock_value_by_category(stock: DataFrame) -> DataFrame:
    """Per category of active products: products, units on hand (positive balances only) and their sales value.

    Negative balances are shortfalls, not stock, so they add nothing to the value; a NULL price counts as 0 and a
    NULL category forms its own group.
    """
    units = F.greatest(F.col("current_stock"), F.lit(0).cast("long"))
    value = units.cast("decimal(20,0)") * F.coalesce("selling_price", F.lit(0).cast("decimal(12,2)"))
    return (stock.filter(F.col("is_active")).groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"), F.sum(units).cast("long").alias("units_on_hand"),
                 F.sum(value).cast("decimal(38,2)").alias("stock_value")))


STOCK_VALUE_BY_CATEGORY_SQL = f"""WITH {STOCK_CTE}
SELECT category, CAST(COUNT(*) AS BIGINT) AS products, CAST(SUM(GREATEST(current_stock, 0)) AS BIGINT) AS units_on_hand,
       CAST(SUM(CAST(GREATEST(current_stock, 0) AS DECIMAL(20,0)) * COALESCE(selling_price, 0)) AS DECIMAL(38,2))
         AS stock_value
FROM stock WHERE is_active GROUP BY category"""
