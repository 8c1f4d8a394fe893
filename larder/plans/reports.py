"""Catalog, alert, dashboard and register reports as runnable jobs.

Each job reads the tables under ``location`` and returns its result lazily; parameters default to the store's
reporting date and saved report views (``larder.policy.SAVED_VIEWS``) and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators import alerts, catalog, dashboard, profit, registers
from larder.operators import stock as st
from larder.policy import DEFAULT_AS_OF, DEFAULT_POLICY, SAVED_VIEWS, Policy
from larder.sources.tables import Tables
from larder.sources.sinks import publish, run_folder
from larder.sources.uploads import upload_previews, upload_rows


def active_products(spark: SparkSession, location: str) -> DataFrame:
    """Active products for pick lists and the forecast run."""
    return catalog.active_products(Tables(spark, location).products)


def product_catalog(spark: SparkSession, location: str, search: str | None = SAVED_VIEWS.catalog_search,
                    category: str | None = SAVED_VIEWS.catalog_category, active: bool | None = None) -> DataFrame:
    """Catalog with stock, filtered by search term, category and activity (None = all)."""
    t = Tables(spark, location)
    return catalog.product_catalog(t.products, t.ledger, search, category, active)


def product_lookup(spark: SparkSession, location: str, term: str = SAVED_VIEWS.lookup_term) -> DataFrame:
    """The first product matching a search term, with its stock."""
    t = Tables(spark, location)
    return catalog.product_lookup(t.products, t.ledger, term)


def vendor_directory(spark: SparkSession, location: str) -> DataFrame:
    """Vendor pick list ordered by name."""
    return catalog.vendor_directory(Tables(spark, location).vendors)


def catalog_counts(spark: SparkSession, location: str) -> DataFrame:
    """Active and total product counts."""
    return catalog.catalog_counts(Tables(spark, location).products)


def product_labels(spark: SparkSession, location: str) -> DataFrame:
    """Display labels of catalog rows."""
    return catalog.product_labels(Tables(spark, location).products)


def read_table(spark: SparkSession, location: str, name: str = "inventory_ledger") -> DataFrame:
    """A stored table conformed to its declared schema (the stock ledger by default)."""
    return Tables(spark, location).read(name)


def read_product_csv(spark: SparkSession, location: str, run_id: str | None = None) -> DataFrame:
    """Stored catalog upload rows as text, fields bound by name; writes each file's three-row preview beside."""
    rows = upload_rows(Tables(spark, location).product_uploads)
    publish(upload_previews(rows), run_folder(spark, "read_product_csv", run_id), "previews")
    return rows


def pending_reorders(spark: SparkSession, location: str) -> DataFrame:
    """Pending reorder suggestions of active products."""
    t = Tables(spark, location)
    return alerts.pending_reorders(t.suggestions, t.products)


def alert_feed(spark: SparkSession, location: str, alert_type: str = SAVED_VIEWS.alert_type,
               severity: str = SAVED_VIEWS.alert_severity,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One alert list filtered by type and severity."""
    t = Tables(spark, location)
    stock = st.stock_levels(t.products, t.ledger, policy)
    return alerts.alert_feed(stock, t.suggestions, t.products, alert_type, severity, policy)


def alert_counts(spark: SparkSession, location: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counters of the alert page."""
    t = Tables(spark, location)
    return alerts.alert_counts(st.stock_levels(t.products, t.ledger, policy), t.suggestions, t.products, policy)


def forecast_board(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per active product: next-week demand, pending reorder quantity, stock and urgency."""
    t = Tables(spark, location)
    return dashboard.forecast_board(st.stock_levels(t.products, t.ledger, policy), t.forecasts, t.suggestions,
                                    as_of, policy)


def forecast_board_search(spark: SparkSession, location: str, term: str = SAVED_VIEWS.board_search,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The forecast board narrowed by a search term."""
    return dashboard.search_board(forecast_board(spark, location, as_of), term)


def pending_po_value(spark: SparkSession, location: str) -> DataFrame:
    """Total value of pending purchase orders."""
    return dashboard.pending_po_value(Tables(spark, location).purchases)


def dashboard_bundle(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                     policy: Policy = DEFAULT_POLICY) -> dashboard.Dashboard:
    t = Tables(spark, location)
    return dashboard.dashboard(t.products, t.ledger, t.purchases, t.sale_items, t.forecasts, as_of, policy)


def dashboard_summary(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """The dashboard's headline row; writes its three side lists (top sellers, urgent reorders, forecast by day) beside."""
    bundle, folder = dashboard_bundle(spark, location, as_of), run_folder(spark, "dashboard_summary", run_id)
    for name in ("top_sellers", "urgent_reorders", "forecast_by_day"):
        publish(getattr(bundle, name), folder, name)
    return bundle.summary


def top_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Five products with the most units sold."""
    t = Tables(spark, location)
    return dashboard.top_sellers(t.sale_items, t.products)


def top_sellers_month(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Five best sellers of the reporting month."""
    t = Tables(spark, location)
    return dashboard.top_sellers_month(t.sales, t.sale_items, t.products, as_of)


def forecast_by_day(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected demand of all products per day for the coming week."""
    return dashboard.forecast_by_day(Tables(spark, location).forecasts, as_of)


def product_forecast(spark: SparkSession, location: str, name: str = SAVED_VIEWS.featured_product,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Next seven forecast rows of a product chosen by name."""
    t = Tables(spark, location)
    return dashboard.product_forecast(t.forecasts, t.products, name, as_of)


def approx_top_sellers(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """The twenty best sellers by units."""
    return dashboard.approx_top_sellers(Tables(spark, location).sale_items, k)


def sales_register(spark: SparkSession, location: str, period: str = SAVED_VIEWS.sales_period,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales of the period with line counts, newest first."""
    t = Tables(spark, location)
    return registers.sales_register(t.sales, t.sale_items, period, as_of)


def sales_register_search(spark: SparkSession, location: str, term: str = SAVED_VIEWS.sales_search,
                          period: str = "All", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales found by sale number or product name."""
    t = Tables(spark, location)
    return registers.search_sales(t.sales, t.sale_items, t.products, term, period, as_of)


def sales_summary(spark: SparkSession, location: str, term: str = SAVED_VIEWS.sales_search,
                  period: str = "All") -> DataFrame:
    """Revenue and transactions over the searched sales register."""
    return registers.sales_summary(sales_register_search(spark, location, term, period))


def purchase_register(spark: SparkSession, location: str) -> DataFrame:
    """All purchase orders with vendor name, total and line count."""
    t = Tables(spark, location)
    return registers.purchase_register(t.purchases, t.purchase_items, t.vendors)


def purchase_register_search(spark: SparkSession, location: str, term: str = SAVED_VIEWS.purchase_search,
                             vendor: str | None = None, status: str | None = SAVED_VIEWS.purchase_status) -> DataFrame:
    """Purchase register searched by order number or vendor name, filtered by vendor and status."""
    t = Tables(spark, location)
    return registers.purchase_register(t.purchases, t.purchase_items, t.vendors, term, vendor, status)


def purchase_summary(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Value ordered today, pending count and total spend over the purchase register."""
    return registers.purchase_summary(purchase_register(spark, location), as_of)


def register_labels(spark: SparkSession, location: str) -> DataFrame:
    """Display labels of purchase orders."""
    return registers.register_labels(Tables(spark, location).purchases)


def sale_labels(spark: SparkSession, location: str) -> DataFrame:
    """Display labels of sales."""
    return registers.sale_labels(Tables(spark, location).sales)


def vendor_spend(spark: SparkSession, location: str) -> DataFrame:
    """Orders, spend, received and open value per vendor, biggest spend first."""
    t = Tables(spark, location)
    return registers.vendor_spend(t.purchases, t.vendors)


def monthly_profit(spark: SparkSession, location: str) -> DataFrame:
    """Gross profit per product and month, first in, first out."""
    t = Tables(spark, location)
    return profit.monthly_profit(t.sales, t.sale_items, t.purchases, t.purchase_items)
