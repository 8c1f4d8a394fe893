"""Looking back over the ledger: how long products were out of stock, and whether the ledger agrees with the documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import ts_lit
from larder.policy import PURCHASE, RECEIVED, SALE


def stockout_history(products: DataFrame, ledger: DataFrame, as_of: dt.date, days: int = 91) -> DataFrame:
    """Active products that ended a day of the window with stock of 0 or less: how many days, the longest spell, and the last day.

    The window is the ``days`` dates up to ``as_of``. A ledger row counts from its own date on, wherever it stands in the table. Balances
    only change on days with movements, so a product has a row for each of these (and one for all that came before the window), which
    lasts until the next one; neighbouring rows without stock make up a spell.
    """
    first = as_of - dt.timedelta(days=days - 1)
    before, end = (F.lit((d).isoformat()).cast("date") for d in (first - dt.timedelta(days=1), as_of + dt.timedelta(days=1)))
    active = products.filter("is_active").select("product_id")
    moves = ledger.filter(F.col("transaction_date") < ts_lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time()))).select(
        "product_id", F.greatest(F.to_date("transaction_date"), before).alias("day"), "quantity_change")
    daily = moves.unionByName(active.select("product_id", before.alias("day"), F.lit(0).alias("quantity_change"))).groupBy("product_id", "day").agg(
        F.sum("quantity_change").alias("units")).join(active, "product_id", "left_semi")
    in_time = Window.partitionBy("product_id").orderBy("day")
    spans = (daily.withColumn("stock", F.sum("units").over(in_time))
             .withColumn("until", F.coalesce(F.lead("day").over(in_time), end))
             .withColumn("spell", F.sum(F.when(F.col("stock") > 0, 1).otherwise(0)).over(in_time))
             .withColumn("days", F.datediff("until", F.greatest("day", F.date_add(before, 1))))
             .filter((F.col("stock") <= 0) & (F.col("days") > 0)))
    spells = spans.groupBy("product_id", "spell").agg(F.sum("days").alias("days"), F.max("until").alias("until"))
    return spells.groupBy("product_id").agg(
        F.sum("days").cast("int").alias("days_out"), F.max("days").cast("int").alias("longest_spell"),
        F.date_sub(F.max("until"), 1).alias("last_day_out"))


def ledger_reconciliation(ledger: DataFrame, sale_items: DataFrame, purchases: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """Documents and products whose units in the ledger differ from those on the document's lines.

    Sales take units out, orders with the status RECEIVED bring them in. A receipt posted twice, a line never posted and a ledger row without
    a document all show up; ledger rows without a reference are reported per type and product. Both sides go into one
    aggregation, so no row of one is joined to a row of the other.
    """
    def side(rows: DataFrame, kind, reference: str, expected, posted) -> DataFrame:
        return rows.select(kind.alias("transaction_type"), F.col(reference).alias("reference_id"), "product_id",
                           expected.cast("long").alias("expected"), posted.cast("long").alias("posted"))

    none = F.lit(0)
    received = purchase_items.join(purchases.filter(F.col("status") == RECEIVED).select("purchase_id"), "purchase_id", "left_semi")
    both = (side(ledger.filter(F.col("transaction_type").isin(SALE, PURCHASE)), F.col("transaction_type"), "reference_id", none, F.col("quantity_change"))
            .unionByName(side(sale_items.filter("sale_id is not null"), F.lit(SALE), "sale_id", -F.col("quantity"), none))
            .unionByName(side(received, F.lit(PURCHASE), "purchase_id", F.col("quantity"), none)))
    return both.groupBy("transaction_type", "reference_id", "product_id").agg(
        F.sum("expected").alias("expected_units"), F.sum("posted").alias("posted_units")).filter("expected_units <> posted_units")


STOCKOUT_HISTORY_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2030-12-31', DATE '2031-04-01', INTERVAL 1 DAY)),
moves AS (
  SELECT product_id, GREATEST(CAST(transaction_date AS DATE), DATE '2030-12-31') AS day, SUM(quantity_change) AS units
  FROM inventory_ledger WHERE transaction_date < TIMESTAMP '2031-04-01' GROUP BY ALL),
closing AS (
  SELECT p.product_id, d.day, SUM(COALESCE(m.units, 0)) OVER (PARTITION BY p.product_id ORDER BY d.day) AS stock
  FROM products p CROSS JOIN days d LEFT JOIN moves m ON m.product_id = p.product_id AND m.day = d.day
  WHERE p.is_active),
dry AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS spell FROM closing WHERE stock <= 0),
spells AS (SELECT product_id, COUNT(*) AS days, MAX(day) AS last_day FROM dry GROUP BY product_id, spell)
SELECT product_id, CAST(SUM(days) AS INTEGER) AS days_out, CAST(MAX(days) AS INTEGER) AS longest_spell, MAX(last_day) AS last_day_out
FROM spells GROUP BY product_id"""

LEDGER_RECONCILIATION_SQL = """
WITH expected AS (
  SELECT 'SALE' AS transaction_type, sale_id AS reference_id, product_id, -SUM(quantity) AS units FROM sale_items GROUP BY ALL
  UNION ALL
  SELECT 'PURCHASE', i.purchase_id, i.product_id, SUM(i.quantity) FROM purchase_items i
  JOIN purchases p ON p.purchase_id = i.purchase_id AND p.status = 'RECEIVED' GROUP BY ALL),
posted AS (
  SELECT transaction_type, reference_id, product_id, SUM(quantity_change) AS units FROM inventory_ledger
  WHERE transaction_type IN ('SALE', 'PURCHASE') GROUP BY ALL)
SELECT COALESCE(e.transaction_type, l.transaction_type) AS transaction_type, COALESCE(e.reference_id, l.reference_id) AS reference_id,
       COALESCE(e.product_id, l.product_id) AS product_id, CAST(COALESCE(e.units, 0) AS BIGINT) AS expected_units,
       CAST(COALESCE(l.units, 0) AS BIGINT) AS posted_units
FROM expected e FULL JOIN posted l
  ON e.transaction_type = l.transaction_type AND e.reference_id = l.reference_id AND e.product_id = l.product_id
WHERE COALESCE(e.units, 0) <> COALESCE(l.units, 0)"""
