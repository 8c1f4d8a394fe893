"""Jobs about vendors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import vendors
from larder.sources.sinks import publish, run_folder
from larder.sources.store import Changes, writable
from larder.sources.tables import Tables


def merge_vendors(spark: SparkSession, location: str, run_id: str | None = None) -> DataFrame:
    """Merge vendors that were entered more than once, and move their orders, products and open carts to the one that stays.

    Returns the vendors that stay with the number of merged rows and of orders. Running it again changes nothing.
    """
    def work(t: Tables) -> Changes:
        folder = run_folder(spark, "merge_vendors-steps")
        groups = publish(vendors.vendor_groups(t.vendors), folder, "groups")
        moved = groups.filter("vendor_id <> stays")
        staying = publish(vendors.merged_vendors(t.vendors, groups), folder, "staying")
        merged = staying.filter("merged > 1")
        orders = publish(vendors.with_staying_vendor(t.purchases, moved), folder, "orders")
        products = publish(vendors.with_staying_vendor(t.product_vendors, moved), folder, "products")
        carts = t.cart_lines.join(moved, "vendor_id", "left").withColumn("vendor_id", F.coalesce("stays", "vendor_id"))
        return Changes(remove={"vendor_master": moved.select("vendor_id").unionByName(merged.select("vendor_id")), "purchases": orders,
                               "product_vendors": products},
                       append={"vendor_master": merged, "purchases": orders, "product_vendors": products},
                       replace={"cart_lines": carts}, results={"staying": staying})

    store = writable(spark, location, "merge_vendors", run_id)
    staying = store.apply(run_id or uuid.uuid4().hex, work)["staying"]
    orders = store.tables().purchases.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("orders"))
    return staying.join(orders, "vendor_id", "left").select(
        "vendor_id", "name", "contact", "address", "lead_time_days", "merged", F.coalesce("orders", F.lit(0)).alias("orders"))


def delivery_times(spark: SparkSession, location: str) -> DataFrame:
    """How long each vendor takes to deliver, against the lead time entered for it."""
    t = Tables(spark, location)
    return vendors.delivery_times(t.purchases, t.ledger, t.vendors)
