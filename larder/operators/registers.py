"""Sales and purchase registers with search, summaries and display labels.

Line counts are aggregated per document id before they meet the headers, so each join is one-to-one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import contains_ci, date_lit, date_text, day_start, money_text
from larder.operators.joins import join_small
from larder.policy import DEFAULT_POLICY, PENDING, RECEIVED, Policy

UNKNOWN_VENDOR = "Unknown Vendor"
SALE_STATUS = "Completed"
PERIODS = ("All", "Today", "Last 7 Days")


def _line_counts(items: DataFrame, key: str) -> DataFrame:
    return items.groupBy(key).agg(F.count(F.lit(1)).alias("items_count"))


def _sales_in_period(sales: DataFrame, period: str, as_of: dt.date, policy: Policy) -> DataFrame:
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}")
    if period == "Today":
        return sales.filter(F.to_date("sale_date") == date_lit(as_of))
    if period == "Last 7 Days":
        # No upper bound: sales dated after the reporting date stay in.
        return sales.filter(F.col("sale_date") >= day_start(as_of - dt.timedelta(days=policy.register_days)))
    return sales


def sales_register(sales: DataFrame, sale_items: DataFrame, period: str = "All", as_of: dt.date | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per sale in the period with its line count (0 without lines), newest first."""
    rows = _sales_in_period(sales, period, as_of, policy)
    lines = sale_items
    if rows is not sales:
        # A short period selects few sales: their ids are broadcast (size-checked), so the lines are not shuffled.
        lines = join_small(lines, rows.select("sale_id"), "sale_id", "left_semi")
    counts = _line_counts(lines, "sale_id")
    return (rows.join(counts, "sale_id", "left")
            .select("sale_id", "sale_date", "total_amount",
                    F.coalesce("items_count", F.lit(0).cast("long")).alias("items_count"),
                    F.lit(SALE_STATUS).alias("status"))
            .orderBy(F.col("sale_id").desc()))


def search_sales(sales: DataFrame, sale_items: DataFrame, products: DataFrame, term: str, period: str = "All",
                 as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sales whose number contains ``term`` or that have a line whose product name contains it (case ignored).

    A sale found by number counts all its lines; one found only by product name counts just the matching lines.
    The name test is decided once per product; the lines of the matching products are picked with a semi join
    against that (size-checked, usually broadcast) id set, so no line is shuffled by product. Both line counts are
    reduced per sale before they meet the headers.
    """
    rows = _sales_in_period(sales, period, as_of, policy)
    matched = products.filter(contains_ci("name", term)).select("product_id").distinct()
    name_lines = (join_small(sale_items.select("sale_id", "product_id"), matched, "product_id", "left_semi")
                  .groupBy("sale_id").agg(F.count(F.lit(1)).alias("name_lines")))
    id_match = F.col("sale_id").cast("string").contains(term)
    by_id = rows.filter(id_match).select("sale_id")
    all_lines = _line_counts(join_small(sale_items, by_id, "sale_id", "left_semi"), "sale_id").withColumnRenamed(
        "items_count", "lines")
    joined = (rows.join(name_lines, "sale_id", "left").join(all_lines, "sale_id", "left")
              .withColumn("_id_match", id_match))
    return (joined.filter(F.col("_id_match") | (F.coalesce("name_lines", F.lit(0)) > 0))
            .select("sale_id", "sale_date", "total_amount",
                    F.when(F.col("_id_match"), F.coalesce("lines", F.lit(0)))
                    .otherwise(F.col("name_lines")).cast("long").alias("items_count"),
                    F.lit(SALE_STATUS).alias("status"))
            .orderBy(F.col("sale_id").desc()))


def sales_summary(register: DataFrame) -> DataFrame:
    """One row: revenue (NULL totals as 0) and number of sales over a (filtered) register."""
    return register.agg(
        F.coalesce(F.sum(F.coalesce("total_amount", F.lit(0))), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"))


def _vendor_name() -> F.Column:
    name = F.col("vendor_name")
    return F.when(name.isNull() | (name == ""), UNKNOWN_VENDOR).otherwise(name)


def order_number(term: str) -> int | None:
    """The order id a search term names: all digits, or 'PO-' (any case) then digits; else None."""
    text = term
    if text.upper().startswith("PO-"):
        text = text[3:]
    elif not text.isdigit():
        return None
    return int(text) if text.isdigit() and text.isascii() else None


def purchase_register(purchases: DataFrame, purchase_items: DataFrame, vendors: DataFrame,
                      search: str | None = None, vendor: str | None = None,
                      status: str | None = None) -> DataFrame:
    """One row per order with vendor name, total (NULL as 0), line count; newest first, with optional filters.

    A search of digits or 'PO-<digits>' selects one order by id; 'PO-' followed by anything else filters nothing;
    any other text keeps orders whose vendor name contains it (case ignored). Vendor and status are equalities.
    """
    orders = purchases
    if status is not None:
        orders = orders.filter(F.col("status") == status)
    by_name = None
    if search:
        number = order_number(search)
        if number is not None:
            orders = orders.filter(F.col("purchase_id") == number)
        elif not (search.isdigit() or search.upper().startswith("PO-")):
            by_name = search
    names = vendors.select("vendor_id", F.col("name").alias("vendor_name"))
    if by_name is not None:
        names = names.filter(contains_ci("vendor_name", by_name))
    if vendor is not None:
        names = names.filter(F.col("vendor_name") == vendor)
    how = "inner" if (by_name is not None or vendor is not None) else "left"
    lines = purchase_items
    if orders is not purchases:
        lines = join_small(lines, orders.select("purchase_id"), "purchase_id", "left_semi")
    counts = _line_counts(lines, "purchase_id")
    return (join_small(orders, names, "vendor_id", how).join(counts, "purchase_id", "left")
            .select("purchase_id", "purchase_date",
                    F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)")).alias("total_amount"),
                    "status", _vendor_name().alias("vendor_name"),
                    F.coalesce("items_count", F.lit(0).cast("long")).alias("items_count"))
            .orderBy(F.col("purchase_id").desc()))


def purchase_summary(register: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: value of orders dated as_of, number of PENDING orders and total spend (all statuses)."""
    amount = F.coalesce("total_amount", F.lit(0))
    return register.agg(
        F.coalesce(F.sum(F.when(F.to_date("purchase_date") == date_lit(as_of), amount)), F.lit(0))
        .cast("decimal(28,2)").alias("value_today"),
        F.count_if(F.col("status") == PENDING).alias("pending_orders"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
    )


def status_label() -> F.Column:
    s = F.col("status")
    return F.when(s == RECEIVED, "Received").when(s == PENDING, "Pending").otherwise("Cancelled")


def register_labels(purchases: DataFrame) -> DataFrame:
    """Display labels per order: PO number, date text ('N/A' when missing), amount text and status label."""
    return purchases.select(
        "purchase_id",
        F.format_string("PO-%03d", F.col("purchase_id")).alias("po_label"),
        F.coalesce(date_text(F.col("purchase_date")), F.lit("N/A")).alias("date_text"),
        money_text(F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))).alias("amount_text"),
        status_label().alias("status_label"),
    )


def sale_labels(sales: DataFrame) -> DataFrame:
    """Display labels per sale: sale number, date text and amount text."""
    return sales.select(
        "sale_id",
        F.concat(F.lit("SALE-"), F.col("sale_id").cast("string")).alias("sale_label"),
        date_text(F.col("sale_date")).alias("date_text"),
        money_text(F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))).alias("amount_text"),
    )


SALES_REGISTER_SQL = """
SELECT h.sale_id, h.sale_date, h.total_amount, CAST(COALESCE(c.n, 0) AS BIGINT) AS items_count,
       'Completed' AS status
FROM sale_headers h LEFT JOIN (SELECT sale_id, COUNT(*) AS n FROM sale_items GROUP BY sale_id) c
  ON h.sale_id = c.sale_id
WHERE h.sale_date >= TIMESTAMP '2031-03-24 00:00:00'
ORDER BY h.sale_id DESC"""

_SALES_SEARCH_CTE = """
pairs AS (
  SELECT h.sale_id, h.sale_date, h.total_amount, i.id AS line_id,
         contains(CAST(h.sale_id AS VARCHAR), '12') OR COALESCE(contains(lower(p.name), '12'), false) AS hit
  FROM sale_headers h
  LEFT JOIN sale_items i ON i.sale_id = h.sale_id
  LEFT JOIN products p ON p.product_id = i.product_id),
found AS (
  SELECT sale_id, sale_date, total_amount, CAST(COUNT(line_id) AS BIGINT) AS items_count, 'Completed' AS status
  FROM pairs WHERE hit GROUP BY sale_id, sale_date, total_amount)"""

SALES_REGISTER_SEARCH_SQL = f"WITH {_SALES_SEARCH_CTE} SELECT * FROM found ORDER BY sale_id DESC"

SALES_SUMMARY_SQL = f"""WITH {_SALES_SEARCH_CTE}
SELECT CAST(COALESCE(SUM(COALESCE(total_amount, 0)), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS transactions FROM found"""

_PURCHASE_REGISTER_SELECT = """
SELECT p.purchase_id, p.purchase_date, COALESCE(p.total_amount, 0) AS total_amount, p.status,
       CASE WHEN v.name IS NULL OR v.name = '' THEN 'Unknown Vendor' ELSE v.name END AS vendor_name,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS items_count
FROM purchases p
LEFT JOIN vendor_master v ON p.vendor_id = v.vendor_id
LEFT JOIN (SELECT purchase_id, COUNT(*) AS n FROM purchase_items GROUP BY purchase_id) c
  ON p.purchase_id = c.purchase_id"""

PURCHASE_REGISTER_SQL = f"{_PURCHASE_REGISTER_SELECT} ORDER BY p.purchase_id DESC"

PURCHASE_REGISTER_SEARCH_SQL = f"""{_PURCHASE_REGISTER_SELECT}
WHERE contains(lower(v.name), 'riverbend') AND p.status = 'PENDING'
ORDER BY p.purchase_id DESC"""

PURCHASE_SUMMARY_SQL = """
SELECT CAST(COALESCE(SUM(COALESCE(total_amount, 0)) FILTER (WHERE CAST(purchase_date AS DATE) = DATE '2031-03-31'),
                     0) AS DECIMAL(28,2)) AS value_today,
       CAST(COUNT(*) FILTER (WHERE status = 'PENDING') AS BIGINT) AS pending_orders,
       CAST(COALESCE(SUM(COALESCE(total_amount, 0)), 0) AS DECIMAL(28,2)) AS total_spend
FROM purchases"""

REGISTER_LABELS_SQL = """
SELECT purchase_id,
       'PO-' || CASE WHEN purchase_id < 100 AND purchase_id >= 0 THEN lpad(CAST(purchase_id AS VARCHAR), 3, '0')
                     ELSE CAST(purchase_id AS VARCHAR) END AS po_label,
       COALESCE(strftime(purchase_date, '%d %b %Y, %I:%M %p'), 'N/A') AS date_text,
       '₹' || format('{:,.2f}', COALESCE(total_amount, 0)) AS amount_text,
       CASE WHEN status = 'RECEIVED' THEN 'Received' WHEN status = 'PENDING' THEN 'Pending' ELSE 'Cancelled' END
         AS status_label
FROM purchases"""

SALE_LABELS_SQL = """
SELECT sale_id, 'SALE-' || CAST(sale_id AS VARCHAR) AS sale_label,
       strftime(sale_date, '%d %b %Y, %I:%M %p') AS date_text,
       '₹' || format('{:,.2f}', COALESCE(total_amount, 0)) AS amount_text
FROM sale_headers"""


def vendor_spend(purchases: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor: orders placed, total spend (every status), value received, value still open, last order date.

    Orders are reduced per vendor with map-side partial sums before they meet the vendor list, so a vendor with a
    large share of the orders is combined inside each map task. Vendors without orders show zeros; orders of no known
    vendor are one row without an id.
    """
    amount = F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))
    per_vendor = purchases.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(amount).alias("total_spend"),
        F.sum(F.when(F.col("status") == RECEIVED, amount)).alias("received_value"),
        F.sum(F.when(F.col("status") == PENDING, amount)).alias("open_value"),
        F.max("purchase_date").alias("last_order_date"))
    unknown = per_vendor.join(vendors, "vendor_id", "left_anti").agg(
        F.sum("orders").alias("orders"), *(F.sum(c).alias(c) for c in ("total_spend", "received_value", "open_value")),
        F.max("last_order_date").alias("last_order_date")).where("orders > 0").select(
        F.lit(None).cast(vendors.schema["vendor_id"].dataType).alias("vendor_id"), F.lit(UNKNOWN_VENDOR).alias("name"), "*")
    zero = F.lit(0).cast("decimal(28,2)")
    return (vendors.select("vendor_id", "name").join(per_vendor, "vendor_id", "left").unionByName(unknown)
            .select("vendor_id", "name",
                    F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
                    F.coalesce(F.col("total_spend").cast("decimal(28,2)"), zero).alias("total_spend"),
                    F.coalesce(F.col("received_value").cast("decimal(28,2)"), zero).alias("received_value"),
                    F.coalesce(F.col("open_value").cast("decimal(28,2)"), zero).alias("open_value"),
                    "last_order_date")
            .orderBy(F.col("total_spend").desc(), F.col("vendor_id").asc_nulls_last()))


VENDOR_SPEND_SQL = """
WITH o AS (
  SELECT vendor_id, COUNT(*) AS orders, SUM(COALESCE(total_amount, 0)) AS total_spend,
         SUM(COALESCE(total_amount, 0)) FILTER (WHERE status = 'RECEIVED') AS received_value,
         SUM(COALESCE(total_amount, 0)) FILTER (WHERE status = 'PENDING') AS open_value,
         MAX(purchase_date) AS last_order_date
  FROM (SELECT * REPLACE (CASE WHEN vendor_id IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL)
                          THEN vendor_id END AS vendor_id) FROM purchases) GROUP BY vendor_id)
SELECT v.vendor_id, v.name, CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(o.total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
       CAST(COALESCE(o.received_value, 0) AS DECIMAL(28,2)) AS received_value,
       CAST(COALESCE(o.open_value, 0) AS DECIMAL(28,2)) AS open_value, o.last_order_date
FROM vendor_master v LEFT JOIN o ON o.vendor_id = v.vendor_id
UNION ALL
SELECT vendor_id, 'Unknown Vendor', orders, total_spend, COALESCE(received_value, 0), COALESCE(open_value, 0), last_order_date
FROM o WHERE vendor_id IS NULL
ORDER BY total_spend DESC, vendor_id NULLS LAST"""
