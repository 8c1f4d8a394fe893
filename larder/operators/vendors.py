"""Vendors entered twice, and how long vendors take to deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.policy import PURCHASE, RECEIVED


def vendor_groups(vendors: DataFrame) -> DataFrame:
    """For every vendor the id of the vendor that stays: the smallest of those with the same name, give or take case and spaces at the ends.

    Vendors with a blank name stay as they are. Names are combined to one row each before the vendors meet them.
    """
    named = vendors.select("vendor_id", F.lower(F.trim("name")).alias("_name"))
    first = named.filter("_name <> ''").groupBy("_name").agg(F.min("vendor_id").alias("_first"))
    return named.join(first, "_name", "left").select("vendor_id", F.coalesce("_first", "vendor_id").alias("stays"))


def merged_vendors(vendors: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per vendor that stays, with ``merged``, the number of rows it stands for.

    Contact, address and lead time come from the first vendor of the group that has them. Vendors without namesakes keep what they have.
    """
    def first_given(column: str) -> Column:
        given = F.when(F.trim(F.col(column).cast("string")) != "", F.struct("vendor_id", column))
        return F.when(F.count(F.lit(1)) > 1, F.min(given)[column]).otherwise(F.min(column)).alias(column)

    return vendors.join(groups, "vendor_id").groupBy(F.col("stays").alias("vendor_id")).agg(
        F.min(F.struct("vendor_id", "name"))["name"].alias("name"), *map(first_given, ("contact", "address", "lead_time_days")),
        F.count(F.lit(1)).cast("int").alias("merged"))


def with_staying_vendor(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """The rows whose vendor was merged into another one, now with that one. ``moved`` holds such vendors with the one that ``stays``."""
    return join_small(rows, moved, "vendor_id").withColumn("vendor_id", F.col("stays")).select(*rows.columns)


def delivery_times(purchases: DataFrame, ledger: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor: deliveries, the median and longest days they took, and how many took longer than the lead time entered.

    An order arrives with its first receipt in the ledger. Orders saved as already received carry one time for both and don't count.
    """
    receipts = ledger.filter((F.col("transaction_type") == PURCHASE) & F.col("reference_id").isNotNull()).groupBy(
        F.col("reference_id").alias("purchase_id")).agg(F.min("transaction_date").alias("receipt"))
    orders = purchases.filter(F.col("status") == RECEIVED).select("purchase_id", "vendor_id", "purchase_date")
    took = orders.join(receipts, "purchase_id").filter("receipt > purchase_date").select(
        "vendor_id", F.datediff(F.to_date("receipt"), F.to_date("purchase_date")).alias("days"))
    # Few distinct numbers of days per vendor are left to join and to take the median of.
    counted = took.groupBy("vendor_id", "days").agg(F.count(F.lit(1)).alias("n"))
    lead = vendors.select("vendor_id", "lead_time_days")
    return lead.join(counted, "vendor_id", "left").groupBy("vendor_id", "lead_time_days").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("deliveries"), F.percentile("days", F.lit(0.5), F.coalesce("n", F.lit(1))).alias("median_days"),
        F.max("days").alias("longest_days"),
        F.when(F.col("lead_time_days").isNotNull(), F.sum(F.when(F.col("days") > F.col("lead_time_days"), F.col("n")).otherwise(0))).alias("late"))


MERGE_VENDORS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN trim(name) = '' THEN vendor_id ELSE MIN(vendor_id) OVER (PARTITION BY lower(trim(name))) END AS stays
  FROM vendor_master),
o AS (SELECT g.stays, COUNT(*) AS orders FROM purchases p JOIN g ON g.vendor_id = p.vendor_id GROUP BY g.stays)
SELECT g.stays AS vendor_id, arg_min(name, g.vendor_id) AS name,
       CASE WHEN COUNT(*) = 1 THEN MIN(contact) ELSE arg_min(contact, g.vendor_id) FILTER (WHERE trim(contact) <> '') END AS contact,
       CASE WHEN COUNT(*) = 1 THEN MIN(address) ELSE arg_min(address, g.vendor_id) FILTER (WHERE trim(address) <> '') END AS address,
       arg_min(lead_time_days, g.vendor_id) FILTER (WHERE lead_time_days IS NOT NULL) AS lead_time_days,
       CAST(COUNT(*) AS INTEGER) AS merged, CAST(COALESCE(MAX(o.orders), 0) AS BIGINT) AS orders
FROM g LEFT JOIN o ON o.stays = g.stays GROUP BY g.stays"""

DELIVERY_TIMES_SQL = """
WITH r AS (
  SELECT reference_id, MIN(transaction_date) AS receipt FROM inventory_ledger WHERE transaction_type = 'PURCHASE' GROUP BY reference_id),
d AS (
  SELECT p.vendor_id, date_diff('day', CAST(p.purchase_date AS DATE), CAST(r.receipt AS DATE)) AS days
  FROM purchases p JOIN r ON r.reference_id = p.purchase_id WHERE p.status = 'RECEIVED' AND r.receipt > p.purchase_date)
SELECT v.vendor_id, v.lead_time_days, COUNT(d.days) AS deliveries, median(d.days) AS median_days, CAST(MAX(d.days) AS INTEGER) AS longest_days,
       CASE WHEN v.lead_time_days IS NOT NULL THEN COUNT(*) FILTER (WHERE d.days > v.lead_time_days) END AS late
FROM vendor_master v LEFT JOIN d ON d.vendor_id = v.vendor_id GROUP BY v.vendor_id, v.lead_time_days"""
