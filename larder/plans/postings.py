"""Posting jobs: open carts become sales and purchase orders, orders are received, stock rises.

On a writable store (``store:<folder>``) a job changes the tables: all rows of one run appear together, posted carts are emptied, and
repeating a run with the same ``run_id`` adds nothing. Tables at any other location are left as they are, and the job changes a
copy in its run folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import postings
from larder.operators.stock import ledger_balances
from larder.policy import DEFAULT_NOW, PENDING, PURCHASE, SALE
from larder.sources.sinks import publish, run_folder
from larder.sources.store import Changes, Store, writable
from larder.sources.tables import Tables


def _stage(spark: SparkSession, job: str) -> postings.Stage:
    """Writes what several outputs share, such as new ids, once for each attempt of a run."""
    folder = run_folder(spark, f"{job}-steps")
    return lambda df, name: publish(df, folder, name)


def _post_sales(store: Store, now: dt.datetime, run_id: str) -> postings.Posting:
    def work(t: Tables) -> Changes:
        posting = postings.post_sales(t.products, t.sales, t.sale_items, t.cart_lines, now, stage=_stage(store.spark, "post_sales"))
        return Changes(
            append={"sale_headers": posting.headers, "sale_items": posting.items, "inventory_ledger": posting.ledger, "rejected_cart_lines": posting.rejects},
            replace={"cart_lines": postings.posted_carts_removed(t.cart_lines, SALE)}, results={"posted_lines": posting.lines})

    done = store.apply(run_id, work)
    return postings.Posting(done["posted_lines"], done["sale_headers"], done["sale_items"], done["inventory_ledger"], done["rejected_cart_lines"])


def post_sales_run(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW, run_id: str | None = None) -> postings.Posting:
    return _post_sales(writable(spark, location, "post_sales", run_id), now, run_id or uuid.uuid4().hex)


def post_sales(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Post every open sale cart; returns the priced lines with their sale totals."""
    return post_sales_run(spark, location, now).lines


def _order(store: Store, now: dt.datetime, run_id: str, drafted: bool = False) -> postings.Posting:
    """Orders for the open purchase carts, or for lines drafted from all pending suggestions."""
    def work(t: Tables) -> Changes:
        if drafted:
            lines = postings.drafts_as_cart(postings.draft_purchase_lines(t.suggestions, t.products, t.product_vendors), now)
        else:
            lines = postings.purchase_cart_lines(t.cart_lines)
        posting = postings.split_purchase_orders(t.products, t.vendors, t.purchases, t.purchase_items, lines, now,
                                                 number_within_cart=not drafted, stage=_stage(store.spark, "split_purchase_orders"))
        return Changes(
            append={"purchases": posting.headers, "purchase_items": posting.items, "inventory_ledger": posting.ledger, "rejected_cart_lines": posting.rejects},
            replace={} if drafted else {"cart_lines": postings.posted_carts_removed(t.cart_lines, PURCHASE)},
            results={"orders": posting.lines, "receipts": posting.ledger})

    done = store.apply(run_id, work)
    return postings.Posting(done["orders"], done["purchases"], done["purchase_items"], done["receipts"], done["rejected_cart_lines"])


def split_purchase_orders_run(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW,
                              run_id: str | None = None) -> postings.Posting:
    return _order(writable(spark, location, "split_purchase_orders", run_id), now, run_id or uuid.uuid4().hex)


def split_purchase_orders(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Split every open purchase cart into one order per vendor; returns the orders."""
    return split_purchase_orders_run(spark, location, now).lines


def post_purchase_receipts(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Stock receipts of orders saved as RECEIVED, dated at the order date."""
    ledger = split_purchase_orders_run(spark, location, now).ledger
    return ledger.select("cart_id", "line_no", "product_id", "transaction_type", "quantity_change",
                         "transaction_date")


def _receive(store: Store, now: dt.datetime, run_id: str, requested: DataFrame | None = None) -> DataFrame:
    """Receive the requested orders, or all, that are PENDING; returns the ledger rows."""
    def work(t: Tables) -> Changes:
        receipt = postings.receive_purchases(t.purchases, t.purchase_items, t.purchases if requested is None else requested, now)
        received = _stage(store.spark, "receive_purchases")(receipt.received, "received")
        return Changes(remove={"purchases": received}, append={"purchases": received, "inventory_ledger": receipt.ledger}, results={"receipts": receipt.ledger})

    return store.apply(run_id, work)["receipts"]


def receive_purchases(spark: SparkSession, location: str, requested: DataFrame, now: dt.datetime = DEFAULT_NOW,
                      run_id: str | None = None) -> DataFrame:
    """Receive the requested orders (a DataFrame of purchase_id) that are PENDING: marks them as received, adds one ledger row
    per line at receipt time, and returns those rows."""
    return _receive(writable(spark, location, "receive_purchases", run_id), now, run_id or uuid.uuid4().hex, requested)


def append_ledger_rows(spark: SparkSession, location: str, batch: DataFrame, run_id: str | None = None) -> DataFrame:
    """Append ``batch`` (ledger rows) to the ledger and return the ledger: only the batch is written, all earlier rows are untouched."""
    store = writable(spark, location, "append_ledger_rows", run_id)
    store.apply(run_id or uuid.uuid4().hex, lambda t: Changes(append={"inventory_ledger": batch}))
    return store.tables().ledger


def trading_day(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW, run_id: str | None = None) -> DataFrame:
    """Post a day's open carts, receive all pending orders, and show each product's stock before and after.

    Sales come first, then orders with the receipts of those saved as received, then the receipt of every PENDING order, new ones
    included. A run that stopped half-way goes on with the next of these steps.
    """
    run_id = run_id or uuid.uuid4().hex
    store = writable(spark, location, "trading_day", run_id)
    sold = _post_sales(store, now, f"{run_id}/sales").items.select("product_id", F.col("quantity").alias("sold"), F.lit(0).alias("received"))
    arrived = _order(store, now, f"{run_id}/orders").ledger.select("product_id", "quantity_change").unionByName(
        _receive(store, now, f"{run_id}/receipts").select("product_id", "quantity_change"))
    moved = sold.unionByName(arrived.select("product_id", F.lit(0).alias("sold"), F.col("quantity_change").alias("received"))).groupBy(
        "product_id").agg(F.sum("sold").alias("sold"), F.sum("received").alias("received"))
    t = store.tables()
    closing = F.coalesce("current_stock", F.lit(0).cast("long"))
    sold_units, received_units = (F.coalesce(c, F.lit(0).cast("long")) for c in ("sold", "received"))
    return t.products.select("product_id").join(ledger_balances(t.ledger), "product_id", "left").join(moved, "product_id", "left").select(
        "product_id", (closing + sold_units - received_units).alias("opening_stock"), sold_units.alias("sold"),
        received_units.alias("received"), closing.alias("closing_stock"))


def cart_totals(spark: SparkSession, location: str) -> DataFrame:
    """Line count and grand total of every open cart as entered."""
    t = Tables(spark, location)
    return postings.cart_totals(t.cart_lines, t.products)


def draft_purchase_lines(spark: SparkSession, location: str) -> DataFrame:
    """Purchase cart lines drafted from pending reorder suggestions."""
    t = Tables(spark, location)
    return postings.draft_purchase_lines(t.suggestions, t.products, t.product_vendors)


def reorder_purchase_orders(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW, run_id: str | None = None) -> DataFrame:
    """Place pending purchase orders for all pending suggestions, one per vendor."""
    posting = _order(writable(spark, location, "reorder_purchase_orders", run_id), now, run_id or uuid.uuid4().hex, drafted=True)
    return posting.lines.select("vendor_id", "line_count", "units", "total_amount", "status", "purchase_date")


def suggest_to_receive(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW,
                       run_id: str | None = None) -> DataFrame:
    """Order all pending suggestions, receive the orders at ``now`` and show each active product's stock rise."""
    run_id = run_id or uuid.uuid4().hex
    store = writable(spark, location, "suggest_to_receive", run_id)
    orders = _order(store, now, f"{run_id}/orders", drafted=True).headers.filter(F.col("status") == PENDING)
    gained = _receive(store, now, f"{run_id}/receipts", orders).groupBy("product_id").agg(F.sum("quantity_change").cast("long").alias("received"))
    t = store.tables()
    after, received = (F.coalesce(c, F.lit(0).cast("long")) for c in ("current_stock", "received"))
    return (t.products.filter(F.col("is_active")).select("product_id")
            .join(ledger_balances(t.ledger), "product_id", "left").join(gained, "product_id", "left")
            .select("product_id", (after - received).alias("stock_before"), received.alias("received"), after.alias("stock_after")))
