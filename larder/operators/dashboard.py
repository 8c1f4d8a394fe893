"""Dashboard and forecast board: headline KPIs, top sellers, the week's expected demand and urgency bands.

Facts are aggregated to one row per key before any join (forecast demand per product, largest pending suggestion
per product, units per product), so joins stay one-to-one and a best seller never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import date_lit, day_start, name_or_sku_contains
from larder.operators import stock as st
from larder.operators.alerts import pending_suggestions
from larder.operators.joins import join_small
from larder.policy import DEFAULT_POLICY, PENDING, Policy


def _week_window(as_of: dt.date, policy: Policy) -> tuple[dt.date, dt.date]:
    return as_of, as_of + dt.timedelta(days=policy.board_window_days)


def forecast_board(stock: DataFrame, forecasts: DataFrame, suggestions: DataFrame, as_of: dt.date,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per active product: stock, demand forecast for as_of..as_of+7, largest pending suggestion, urgency."""
    lo, hi = _week_window(as_of, policy)
    demand = (forecasts.filter(F.col("forecast_date").between(date_lit(lo), date_lit(hi)))
              .groupBy("product_id").agg(F.sum("predicted_demand").alias("demand")))
    qty = (pending_suggestions(suggestions).groupBy("product_id")
           .agg(F.max("recommended_quantity").alias("qty")))
    board = (stock.filter(F.col("is_active"))
             .join(demand, "product_id", "left").join(qty, "product_id", "left")
             .select("product_id", "name", "sku", "selling_price", "current_stock",
                     F.coalesce("demand", F.lit(0)).cast("decimal(18,2)").alias("demand"),
                     F.coalesce("qty", F.lit(0)).cast("long").alias("qty")))
    urgency = (F.when(F.col("qty") > policy.urgent_quantity, "High")
               .when(F.col("qty") > 0, "Medium").otherwise("None"))
    return board.withColumn("urgency", urgency).orderBy(F.col("qty").desc(), "product_id")


def search_board(board: DataFrame, term: str) -> DataFrame:
    """The board narrowed to products whose name or SKU contains the term (case ignored); no limit first."""
    return board.filter(name_or_sku_contains(term))


def pending_po_value(purchases: DataFrame) -> DataFrame:
    """One row: total value of orders whose status is exactly PENDING (0.00 when none)."""
    return purchases.filter(F.col("status") == PENDING).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("pending_po_value"))


def units_by_product(sale_items: DataFrame) -> DataFrame:
    """Units sold per product over every line (returns net in); partial sums are combined map-side."""
    return sale_items.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units"))


def _top(units: DataFrame, products: DataFrame, k: int) -> DataFrame:
    named = units.join(products.select("product_id", "name"), "product_id", "inner")
    return named.orderBy(F.col("units").desc(), "product_id").limit(k).select("product_id", "name", "units")


def top_sellers(sale_items: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The k known products with the most units sold over all time; namesakes stay apart (grouped by id)."""
    return _top(units_by_product(sale_items), products, policy.top_k)


def month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    start = as_of.replace(day=1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return start, nxt


def top_sellers_month(sales: DataFrame, sale_items: DataFrame, products: DataFrame, as_of: dt.date,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Top sellers over the calendar month of ``as_of``, as a half-open range on sale_date (pushed to the scan)."""
    start, nxt = month_bounds(as_of)
    in_month = sales.filter((F.col("sale_date") >= day_start(start)) & (F.col("sale_date") < day_start(nxt)))
    lines = join_small(sale_items, in_month.select("sale_id"), "sale_id", "left_semi")
    return _top(units_by_product(lines), products, policy.top_k)


def forecast_by_day(forecasts: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Total predicted demand of all products per date from as_of to as_of+7; dates without rows are absent."""
    lo, hi = _week_window(as_of, policy)
    return (forecasts.filter(F.col("forecast_date").between(date_lit(lo), date_lit(hi)))
            .groupBy("forecast_date").agg(F.sum("predicted_demand").cast("decimal(18,2)").alias("expected"))
            .orderBy("forecast_date"))


def product_forecast(forecasts: DataFrame, products: DataFrame, name: str, as_of: dt.date,
                     days: int = 7) -> DataFrame:
    """The first ``days`` forecast rows from as_of on for the product(s) with exactly this name."""
    ids = products.filter(F.col("name") == name).select("product_id")
    rows = join_small(forecasts.filter(F.col("forecast_date") >= date_lit(as_of)), ids, "product_id", "left_semi")
    return rows.orderBy("forecast_date", "product_id").limit(days).select(
        "product_id", "forecast_date", "predicted_demand")


def approx_top_sellers(sale_items: DataFrame, k: int = 20) -> DataFrame:
    """The k best-selling product ids by units, ties by smaller id.

    Units are summed exactly with map-side partial aggregation, whose shuffle carries at most one row per
    product and map task, so the estimate carries no error at any scale.
    """
    return (units_by_product(sale_items).orderBy(F.col("units").desc(), "product_id").limit(k)
            .select("product_id", F.col("units").cast("double").alias("units_estimate")))


@dataclass
class Dashboard:
    """The dashboard's headline row and the three small lists shown beside it."""

    summary: DataFrame
    top_sellers: DataFrame
    urgent_reorders: DataFrame
    forecast_by_day: DataFrame


def dashboard(products: DataFrame, ledger: DataFrame, purchases: DataFrame, sale_items: DataFrame,
              forecasts: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> Dashboard:
    """Catalog counts, stock KPIs, health score, pending order value and units on hand as one row.

    The ledger is aggregated per product once and full-outer-joined to the catalog: catalog rows give the counts
    and KPIs, and every balance (unknown products included) adds to units on hand, so one ledger scan and one
    shuffle serve the whole row. The pending order value is a one-row aggregate cross-joined to it.
    """
    balances = st.ledger_balances(ledger)
    catalog = products.select("product_id", "name", "sku", "is_active", "reorder_threshold",
                              F.lit(True).alias("_known"))
    joined = catalog.join(balances, "product_id", "full").select(
        "product_id", "name", "sku", F.coalesce("_known", F.lit(False)).alias("_known"),
        F.coalesce("is_active", F.lit(False)).alias("is_active"),
        F.coalesce("current_stock", F.lit(0).cast("long")).alias("current_stock"),
        F.coalesce("reorder_threshold", F.lit(policy.default_threshold)).cast("int").alias("threshold"))
    active = F.col("_known") & F.col("is_active")
    counts = joined.agg(
        F.count_if(F.col("_known")).alias("total_products"),
        F.count_if(active).alias("active_products"),
        F.count_if(active & st.is_sold_out()).alias("out_of_stock"),
        F.count_if(active & st.is_low()).alias("low_stock"),
        F.coalesce(F.sum("current_stock"), F.lit(0)).cast("long").alias("units_on_hand"),
    ).withColumn("reorder_count", F.col("out_of_stock") + F.col("low_stock"))
    score = F.when(F.col("active_products") > 0,
                   F.expr("(active_products - reorder_count) * 100 div active_products")).otherwise(100)
    summary = (counts.withColumn("health_score", score.cast("int"))
               .crossJoin(pending_po_value(purchases))
               .select("total_products", "active_products", "out_of_stock", "low_stock", "reorder_count",
                       "health_score", "pending_po_value", "units_on_hand"))
    stock = joined.filter(F.col("_known"))
    return Dashboard(
        summary=summary,
        top_sellers=top_sellers(sale_items, products, policy),
        urgent_reorders=st.urgent_reorders(stock, policy),
        forecast_by_day=forecast_by_day(forecasts, as_of, policy),
    )


def board_sql(as_of: dt.date, term: str | None = None) -> str:
    hi = as_of + dt.timedelta(days=7)
    where = f"AND (contains(lower(s.name), '{term.lower()}') OR contains(lower(s.sku), '{term.lower()}'))" if term else ""
    return f"""WITH {st.STOCK_CTE},
d AS (SELECT product_id, SUM(predicted_demand) AS demand FROM forecasts
      WHERE forecast_date BETWEEN DATE '{as_of}' AND DATE '{hi}' GROUP BY product_id),
q AS (SELECT product_id, MAX(recommended_quantity) AS qty FROM reorder_suggestions
      WHERE status = 'PENDING' GROUP BY product_id)
SELECT s.product_id, s.name, s.sku, s.selling_price, s.current_stock,
       CAST(COALESCE(d.demand, 0) AS DECIMAL(18,2)) AS demand, CAST(COALESCE(q.qty, 0) AS BIGINT) AS qty,
       CASE WHEN COALESCE(q.qty, 0) > 20 THEN 'High' WHEN COALESCE(q.qty, 0) > 0 THEN 'Medium' ELSE 'None' END
         AS urgency
FROM stock s LEFT JOIN d ON s.product_id = d.product_id LEFT JOIN q ON s.product_id = q.product_id
WHERE s.is_active {where}
ORDER BY qty DESC, s.product_id"""


FORECAST_BOARD_SQL = board_sql(dt.date(2031, 3, 31))
FORECAST_BOARD_SEARCH_SQL = board_sql(dt.date(2031, 3, 31), "milk")

PENDING_PO_VALUE_SQL = """
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS pending_po_value
FROM purchases WHERE status = 'PENDING'"""

TOP_SELLERS_SQL = """
SELECT u.product_id, p.name, u.units
FROM (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM sale_items GROUP BY product_id) u
JOIN products p ON u.product_id = p.product_id
ORDER BY units DESC, product_id LIMIT 5"""

TOP_SELLERS_MONTH_SQL = """
SELECT u.product_id, p.name, u.units
FROM (SELECT i.product_id, CAST(SUM(i.quantity) AS BIGINT) AS units
      FROM sale_items i JOIN sale_headers h ON i.sale_id = h.sale_id
      WHERE h.sale_date >= TIMESTAMP '2031-03-01 00:00:00' AND h.sale_date < TIMESTAMP '2031-04-01 00:00:00'
      GROUP BY i.product_id) u
JOIN products p ON u.product_id = p.product_id
ORDER BY units DESC, product_id LIMIT 5"""

FORECAST_BY_DAY_SQL = """
SELECT forecast_date, CAST(SUM(predicted_demand) AS DECIMAL(18,2)) AS expected FROM forecasts
WHERE forecast_date BETWEEN DATE '2031-03-31' AND DATE '2031-04-07'
GROUP BY forecast_date ORDER BY forecast_date"""

PRODUCT_FORECAST_SQL = """
SELECT f.product_id, f.forecast_date, f.predicted_demand FROM forecasts f
WHERE f.forecast_date >= DATE '2031-03-31'
  AND f.product_id IN (SELECT product_id FROM products WHERE name = 'Sunvale Toned Milk 1 L')
ORDER BY f.forecast_date, f.product_id LIMIT 7"""

DASHBOARD_SUMMARY_SQL = f"""WITH {st.STOCK_CTE},
c AS (SELECT CAST(COUNT(*) AS BIGINT) AS total_products,
             CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_products,
             CAST(COUNT(*) FILTER (WHERE is_active AND current_stock <= 0) AS BIGINT) AS out_of_stock,
             CAST(COUNT(*) FILTER (WHERE is_active AND current_stock > 0 AND current_stock <= threshold) AS BIGINT)
               AS low_stock
      FROM stock)
SELECT total_products, active_products, out_of_stock, low_stock, out_of_stock + low_stock AS reorder_count,
       CAST(CASE WHEN active_products > 0
                 THEN (100 * (active_products - out_of_stock - low_stock)) // active_products ELSE 100 END
            AS INTEGER) AS health_score,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) FROM purchases WHERE status = 'PENDING')
         AS pending_po_value,
       (SELECT CAST(COALESCE(SUM(quantity_change), 0) AS BIGINT) FROM inventory_ledger) AS units_on_hand
FROM c"""
