"""Posting open carts and receiving purchase orders.

Carts arrive as a table of lines from many carts. Every posting returns the new rows for each affected table (with
ids above the table's current maximum, see :mod:`larder.operators.ids`) and the rejected input lines with a reason,
instead of writing row by row. Per-cart figures are aggregated and joined back on the cart key rather than computed
in a window, so a very large cart is combined map-side like any other hot key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import first_failure, ts_lit
from larder.operators.ids import allocate_ids, max_id
from larder.operators.joins import join_small
from larder.policy import DEFAULT_POLICY, PENDING, PURCHASE, RECEIVED, SALE, Policy
from larder.sources.sinks import replace_by_key

CART_COLUMNS = ["cart_id", "line_no", "product_id", "quantity", "vendor_id", "cost_price", "po_date", "status"]

# A stage materializes an intermediate result that several outputs share (for example by writing it and reading it
# back), so that ids are allocated once. The default keeps the plan lazy.
Stage = Callable[[DataFrame, str], DataFrame]


def lazy(df: DataFrame, name: str) -> DataFrame:
    return df


@dataclass
class Posting:
    """New rows produced by a posting, and the input lines it refused."""

    lines: DataFrame
    headers: DataFrame
    items: DataFrame
    ledger: DataFrame
    rejects: DataFrame


def _split(checked: DataFrame, cart_type: str) -> tuple[DataFrame, DataFrame]:
    accepted = checked.filter(F.col("reason").isNull()).drop("reason")
    rejects = checked.filter(F.col("reason").isNotNull()).select(*CART_COLUMNS, F.lit(cart_type).alias("cart_type"), "reason")
    return accepted, rejects


def post_sales(products: DataFrame, sales: DataFrame, sale_items: DataFrame, cart_lines: DataFrame,
               now: dt.datetime, stage: Stage = lazy) -> Posting:
    """Price SALE cart lines at the current price and create one sale per cart with accepted lines.

    A line needs an active product with a price and quantity >= 1; stock is not checked. Each accepted line also
    takes its units out of stock with a SALE ledger row dated ``now``.
    """
    lines = cart_lines.filter(F.col("cart_type") == SALE).select(*CART_COLUMNS)
    catalog = products.select("product_id", F.lit(True).alias("_known"), "is_active", "selling_price")
    checked = lines.join(catalog, "product_id", "left").withColumn("reason", first_failure(
        (F.col("quantity") >= 1, "quantity below 1"),
        (F.col("_known"), "unknown product"),
        (F.col("is_active"), "inactive product"),
        (F.col("selling_price").isNotNull(), "no selling price")))
    accepted, rejects = _split(checked, SALE)
    priced = accepted.select(
        "cart_id", "line_no", "product_id", "quantity", F.col("selling_price").alias("unit_price"),
        (F.col("selling_price") * F.col("quantity")).cast("decimal(22,2)").alias("line_total"))
    totals = priced.groupBy("cart_id").agg(F.sum("line_total").cast("decimal(28,2)").alias("sale_total"))
    headers = stage(allocate_ids(totals, ["cart_id"], "sale_id", max_id(sales, "sale_id")).select(
        "sale_id", "cart_id", ts_lit(now).alias("sale_date"), "sale_total"), "new_sales")
    out = stage(allocate_ids(priced.join(headers, "cart_id"), ["cart_id", "line_no"], "id",
                             max_id(sale_items, "id")), "posted_lines")
    view = out.select("cart_id", "line_no", "product_id", "quantity", "unit_price", "line_total", "sale_total",
                      "sale_date")
    items = out.select("id", "sale_id", "product_id", "quantity", "unit_price")
    ledger = out.select("product_id", F.lit(SALE).alias("transaction_type"), F.col("sale_id").alias("reference_id"),
                        (-F.col("quantity")).cast("int").alias("quantity_change"),
                        F.col("sale_date").alias("transaction_date"))
    header_rows = headers.select("sale_id", "sale_date", F.col("sale_total").cast("decimal(18,2)").alias(
        "total_amount"))
    return Posting(view, header_rows, items, ledger, rejects)


def _purchase_checks(products: DataFrame, vendors: DataFrame, lines: DataFrame) -> DataFrame:
    catalog = products.select("product_id", F.lit(True).alias("_known"), "is_active")
    known_vendors = vendors.select("vendor_id", F.lit(True).alias("_vendor"))
    return (lines.join(catalog, "product_id", "left").join(known_vendors, "vendor_id", "left")
            .withColumn("reason", first_failure(
                (F.col("vendor_id").isNotNull(), "no vendor"),
                (F.col("_vendor"), "unknown vendor"),
                (F.col("_known"), "unknown product"),
                (F.col("is_active"), "inactive product"),
                (F.col("quantity") >= 1, "quantity below 1"),
                (F.col("cost_price").isNotNull(), "no cost price"),
                (F.col("cost_price") >= 0, "negative cost price"))))


def purchase_cart_lines(cart_lines: DataFrame) -> DataFrame:
    return cart_lines.filter(F.col("cart_type") == PURCHASE).select(*CART_COLUMNS)


def posted_carts_removed(cart_lines: DataFrame, cart_type: str) -> DataFrame:
    """The open carts after posting those of ``cart_type``."""
    return cart_lines.filter(~F.col("cart_type").eqNullSafe(cart_type))


def split_purchase_orders(products: DataFrame, vendors: DataFrame, purchases: DataFrame,
                          purchase_items: DataFrame, lines: DataFrame, now: dt.datetime,
                          number_within_cart: bool = True, stage: Stage = lazy) -> Posting:
    """One order per cart and vendor, vendors in order of first appearance, with lines and totals.

    ``lines`` are purchase cart lines (cart_id, line_no, product_id, quantity, vendor_id, cost_price, po_date,
    status). An order takes its cart's status and the cart's date at the time of day of ``now``. Orders created
    as RECEIVED also yield stock receipts, dated at the order date (see :func:`receipts_for_new_orders`).
    """
    accepted, rejects = _split(_purchase_checks(products, vendors, lines), PURCHASE)
    accepted = accepted.select(*CART_COLUMNS)

    def of_first_line(column: str) -> Column:
        """The cart's value: that of the first of all its lines, refused ones included, that has one."""
        given = F.when(F.col(column).isNotNull(), F.struct("line_no", column))
        return F.min(given)[column].alias(column)

    carts = lines.groupBy("cart_id").agg(of_first_line("po_date"), of_first_line("status"))
    orders = accepted.groupBy("cart_id", "vendor_id").agg(
        F.min("line_no").alias("first_line"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("cost_price") * F.col("quantity")).cast("decimal(18,2)").alias("total_amount"),
    ).join(carts, "cart_id")
    orders = allocate_ids(orders, ["cart_id", "first_line"], "purchase_id", max_id(purchases, "purchase_id"))
    at = F.make_timestamp_ntz(F.year("po_date"), F.month("po_date"), F.dayofmonth("po_date"),
                              F.lit(now.hour), F.lit(now.minute), F.lit(now.second))
    orders = orders.withColumn("purchase_date", at)
    if number_within_cart:
        seq = F.row_number().over(Window.partitionBy("cart_id").orderBy("first_line"))
        orders = orders.withColumn("order_seq", seq.cast("int"))
    orders = stage(orders, "new_orders")
    lines_out = accepted.drop("po_date", "status").join(
        orders.select("cart_id", "vendor_id", "purchase_id", "purchase_date", "status"), ["cart_id", "vendor_id"])
    items = stage(allocate_ids(lines_out, ["cart_id", "line_no"], "id", max_id(purchase_items, "id")),
                  "new_order_lines")
    headers = orders.select("purchase_id", "vendor_id", "purchase_date", "total_amount", "status")
    ledger = receipts_for_new_orders(items)
    view = orders.select("cart_id", "vendor_id", *(["order_seq"] if number_within_cart else []), "line_count",
                         "units", "total_amount", "purchase_date", "status")
    return Posting(view, headers, items.select("id", "purchase_id", "product_id", "quantity", "cost_price",
                                               "cart_id", "line_no", "purchase_date", "status"),
                   ledger, rejects)


def receipts_for_new_orders(items: DataFrame) -> DataFrame:
    """PURCHASE ledger rows for lines of orders saved as RECEIVED, dated at the order date."""
    return items.filter(F.col("status") == RECEIVED).select(
        "cart_id", "line_no", "product_id", F.lit(PURCHASE).alias("transaction_type"),
        F.col("purchase_id").alias("reference_id"), F.col("quantity").cast("int").alias("quantity_change"),
        F.col("purchase_date").alias("transaction_date"))


@dataclass
class Receipt:
    """The orders that a receipt marks as received, and the ledger rows it adds."""

    before: DataFrame
    received: DataFrame
    ledger: DataFrame

    @property
    def purchases(self) -> DataFrame:
        """All orders after the receipt."""
        return replace_by_key(self.before, self.received, self.received, ["purchase_id"])


def receive_purchases(purchases: DataFrame, purchase_items: DataFrame, requested: DataFrame,
                      now: dt.datetime) -> Receipt:
    """Receive the requested orders that are exactly PENDING: mark them RECEIVED, add a ledger row per line.

    The status test is part of the job, so receiving an order twice adds nothing the second time.
    """
    due = purchases.filter(F.col("status") == PENDING).join(requested.select("purchase_id").distinct(), "purchase_id", "left_semi")
    received = due.withColumn("status", F.lit(RECEIVED)).select(*purchases.columns)
    # The due orders are usually few: a size-checked broadcast keeps the line table from shuffling.
    ledger = join_small(purchase_items, due.select("purchase_id"), "purchase_id", "left_semi").select(
        F.col("id").alias("purchase_item_id"), "product_id", F.lit(PURCHASE).alias("transaction_type"),
        F.col("purchase_id").alias("reference_id"), F.col("quantity").alias("quantity_change"),
        ts_lit(now).alias("transaction_date"))
    return Receipt(purchases, received, ledger)


def pending_order_receipts(purchases: DataFrame, purchase_items: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger rows that receiving every PENDING order now would add (lines of missing orders excluded)."""
    rec = receive_purchases(purchases, purchase_items, purchases.select("purchase_id"), now)
    return rec.ledger.drop("purchase_item_id")


def cart_totals(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart as entered: type, line count and grand total (cost on purchase lines, current price on sales).

    Lines are first reduced per cart and product (so a product on many lines meets the catalog once per cart), then
    priced and summed per cart. A line with an unknown price adds 0.
    """
    is_purchase = F.col("cart_type") == PURCHASE
    per_product = cart_lines.groupBy("cart_id", "product_id").agg(
        F.max("cart_type").alias("cart_type"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~is_purchase, F.col("quantity"))).alias("sale_units"),
        F.sum(F.when(is_purchase, F.coalesce(F.col("cost_price") * F.col("quantity"), F.lit(0)))).alias("cost"))
    priced = per_product.join(products.select("product_id", "selling_price"), "product_id", "left")
    amount = (F.coalesce(F.col("cost"), F.lit(0))
              + F.coalesce(F.col("selling_price") * F.col("sale_units"), F.lit(0)))
    return priced.groupBy("cart_id").agg(
        F.max("cart_type").alias("cart_type"),
        F.sum("lines").alias("line_count"),
        F.sum(amount).cast("decimal(28,2)").alias("grand_total"))


def draft_purchase_lines(suggestions: DataFrame, products: DataFrame, product_vendors: DataFrame,
                         policy: Policy = DEFAULT_POLICY, cost_ratio: float | None = None,
                         overrides: DataFrame | None = None) -> DataFrame:
    """Purchase lines for pending suggestions of active products, at a default cost share of the price.

    ``cost_ratio`` defaults to the policy's share (the alert page drafts at 70%; the forecast board drafts at the
    full price, ratio 1). ``overrides`` (product_id, quantity, cost_price) replaces the drafted quantity or cost of
    a product where given; NULL keeps the default.
    """
    pending = suggestions.filter((F.col("status") == PENDING) & (F.col("recommended_quantity") > 0))
    active = products.filter(F.col("is_active")).select("product_id", "selling_price")
    ratio = F.lit(str(policy.draft_cost_ratio if cost_ratio is None else cost_ratio)).cast("decimal(5,4)")
    cost = F.round(F.coalesce("selling_price", F.lit(0).cast("decimal(12,2)")) * ratio, 2).cast("decimal(12,2)")
    lines = (pending.join(active, "product_id", "inner")
             .join(product_vendors.select("product_id", "vendor_id"), "product_id", "left")
             .select("product_id", "vendor_id", F.col("recommended_quantity").alias("quantity"),
                     cost.alias("cost_price")))
    if overrides is not None:
        changes = overrides.select("product_id", F.col("quantity").cast("long").alias("_qty"),
                                   F.col("cost_price").cast("decimal(12,2)").alias("_cost"))
        lines = lines.join(changes, "product_id", "left").select(
            "product_id", "vendor_id", F.coalesce("_qty", "quantity").alias("quantity"),
            F.coalesce("_cost", "cost_price").alias("cost_price"))
    return lines.withColumn("line_total", (F.col("cost_price") * F.col("quantity")).cast("decimal(28,2)"))


def drafts_as_cart(drafts: DataFrame, now: dt.datetime, cart_id: int = 0) -> DataFrame:
    """Drafted lines as one PENDING purchase cart dated ``now``, numbered in a stable order."""
    numbered = allocate_ids(drafts, ["product_id", "vendor_id", "quantity", "cost_price"], "_line")
    return numbered.select(
        F.lit(cart_id).cast("long").alias("cart_id"), F.col("_line").cast("int").alias("line_no"), "product_id",
        F.col("quantity").cast("int").alias("quantity"), "vendor_id", "cost_price",
        F.lit(now.date().isoformat()).cast("date").alias("po_date"), F.lit(PENDING).alias("status"))


CART_TOTALS_SQL = """
SELECT c.cart_id, MAX(c.cart_type) AS cart_type, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(COALESCE(CASE WHEN c.cart_type = 'PURCHASE' THEN c.cost_price ELSE p.selling_price END * c.quantity,
                         0)) AS DECIMAL(28,2)) AS grand_total
FROM cart_lines c LEFT JOIN products p ON p.product_id = c.product_id
GROUP BY c.cart_id"""

DRAFT_PURCHASE_LINES_SQL = """
SELECT s.product_id, v.vendor_id, s.recommended_quantity AS quantity,
       CAST(round(COALESCE(p.selling_price, 0) * 0.70, 2) AS DECIMAL(12,2)) AS cost_price,
       CAST(CAST(round(COALESCE(p.selling_price, 0) * 0.70, 2) AS DECIMAL(12,2)) * s.recommended_quantity
            AS DECIMAL(28,2)) AS line_total
FROM reorder_suggestions s JOIN products p ON p.product_id = s.product_id
LEFT JOIN product_vendors v ON v.product_id = s.product_id
WHERE s.status = 'PENDING' AND s.recommended_quantity > 0 AND p.is_active"""

_ACCEPTED_PURCHASE_LINES = """
carts AS (
  SELECT cart_id, arg_min(po_date, line_no) FILTER (WHERE po_date IS NOT NULL) AS cart_date,
         arg_min(status, line_no) FILTER (WHERE status IS NOT NULL) AS cart_status
  FROM cart_lines WHERE cart_type = 'PURCHASE' GROUP BY cart_id),
ok AS (
  SELECT c.cart_id, c.line_no, c.product_id, c.quantity, c.vendor_id, c.cost_price,
         k.cart_date AS po_date, k.cart_status AS status
  FROM cart_lines c
  JOIN carts k ON k.cart_id = c.cart_id
  JOIN products p ON p.product_id = c.product_id AND p.is_active
  WHERE c.cart_type = 'PURCHASE' AND c.quantity >= 1 AND c.cost_price >= 0
    AND c.vendor_id IN (SELECT vendor_id FROM vendor_master))"""

POST_SALES_SQL = """
WITH ok AS (
  SELECT c.cart_id, c.line_no, c.product_id, c.quantity, p.selling_price AS unit_price,
         CAST(p.selling_price * c.quantity AS DECIMAL(22,2)) AS line_total
  FROM cart_lines c JOIN products p ON p.product_id = c.product_id
  WHERE c.cart_type = 'SALE' AND c.quantity >= 1 AND p.is_active AND p.selling_price IS NOT NULL)
SELECT ok.*, CAST(SUM(line_total) OVER (PARTITION BY cart_id) AS DECIMAL(28,2)) AS sale_total,
       TIMESTAMP '2031-03-31 18:00:00' AS sale_date
FROM ok"""

SPLIT_PURCHASE_ORDERS_SQL = f"""
WITH {_ACCEPTED_PURCHASE_LINES},
o AS (
  SELECT cart_id, vendor_id, MIN(line_no) AS first_line, CAST(COUNT(*) AS BIGINT) AS line_count,
         CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(cost_price * quantity) AS DECIMAL(18,2)) AS total_amount,
         MAX(po_date) AS po_date, MAX(status) AS status
  FROM ok GROUP BY cart_id, vendor_id)
SELECT cart_id, vendor_id, CAST(row_number() OVER (PARTITION BY cart_id ORDER BY first_line) AS INTEGER) AS order_seq,
       line_count, units, total_amount, CAST(po_date AS TIMESTAMP) + INTERVAL 18 HOUR AS purchase_date, status
FROM o"""

POST_PURCHASE_RECEIPTS_SQL = f"""
WITH {_ACCEPTED_PURCHASE_LINES}
SELECT cart_id, line_no, product_id, 'PURCHASE' AS transaction_type, quantity AS quantity_change,
       CAST(po_date AS TIMESTAMP) + INTERVAL 18 HOUR AS transaction_date
FROM ok WHERE status = 'RECEIVED'"""


TRADING_DAY_SQL = f"""
WITH {_ACCEPTED_PURCHASE_LINES},
sold AS (
  SELECT c.product_id, SUM(c.quantity) AS units FROM cart_lines c JOIN products p ON p.product_id = c.product_id
  WHERE c.cart_type = 'SALE' AND c.quantity >= 1 AND p.is_active AND p.selling_price IS NOT NULL GROUP BY c.product_id),
arrived AS (
  SELECT product_id, SUM(quantity) AS units FROM (
    SELECT product_id, quantity FROM ok WHERE status IN ('RECEIVED', 'PENDING')
    UNION ALL
    SELECT i.product_id, i.quantity FROM purchase_items i JOIN purchases p ON p.purchase_id = i.purchase_id WHERE p.status = 'PENDING')
  GROUP BY product_id),
opening AS (SELECT product_id, SUM(quantity_change) AS units FROM inventory_ledger GROUP BY product_id)
SELECT p.product_id, CAST(COALESCE(o.units, 0) AS BIGINT) AS opening_stock, CAST(COALESCE(s.units, 0) AS BIGINT) AS sold,
       CAST(COALESCE(a.units, 0) AS BIGINT) AS received,
       CAST(COALESCE(o.units, 0) - COALESCE(s.units, 0) + COALESCE(a.units, 0) AS BIGINT) AS closing_stock
FROM products p LEFT JOIN opening o ON o.product_id = p.product_id LEFT JOIN sold s ON s.product_id = p.product_id
LEFT JOIN arrived a ON a.product_id = p.product_id"""


_DRAFTED = """
d AS (
  SELECT s.product_id, v.vendor_id, s.recommended_quantity AS quantity,
         CAST(round(COALESCE(p.selling_price, 0) * 0.70, 2) AS DECIMAL(12,2)) AS cost_price
  FROM reorder_suggestions s JOIN products p ON p.product_id = s.product_id
  JOIN product_vendors v ON v.product_id = s.product_id
  WHERE s.status = 'PENDING' AND s.recommended_quantity > 0 AND p.is_active
    AND v.vendor_id IN (SELECT vendor_id FROM vendor_master))"""

REORDER_PURCHASE_ORDERS_SQL = f"""
WITH {_DRAFTED}
SELECT vendor_id, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(cost_price * quantity) AS DECIMAL(18,2)) AS total_amount, 'PENDING' AS status,
       TIMESTAMP '2031-03-31 18:00:00' AS purchase_date
FROM d GROUP BY vendor_id"""

SUGGEST_TO_RECEIVE_SQL = f"""
WITH {_DRAFTED},
r AS (SELECT product_id, SUM(quantity) AS received FROM d GROUP BY product_id),
b AS (SELECT product_id, SUM(quantity_change) AS s FROM inventory_ledger GROUP BY product_id)
SELECT p.product_id, CAST(COALESCE(b.s, 0) AS BIGINT) AS stock_before, CAST(COALESCE(r.received, 0) AS BIGINT) AS received,
       CAST(COALESCE(b.s, 0) + COALESCE(r.received, 0) AS BIGINT) AS stock_after
FROM products p LEFT JOIN b ON b.product_id = p.product_id LEFT JOIN r ON r.product_id = p.product_id
WHERE p.is_active"""
