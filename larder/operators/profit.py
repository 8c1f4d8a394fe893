"""Gross profit, with sold units costed first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.policy import RECEIVED


def monthly_profit(sales: DataFrame, sale_items: DataFrame, purchases: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """Units sold, revenue, cost and profit per product and month of sale; units sold beyond all received stock cost nothing and are counted.

    The cost of a month is that of all units sold by its end less that of all sold by its start, so returns lower it. To find what the first n
    units cost, receipts are added up per day. Only the day in which unit n arrived is then looked at line by line, so the
    many receipts of a best seller are never in one place.
    """
    sold = sale_items.join(sales.select("sale_id", F.trunc("sale_date", "month").alias("month")), "sale_id").groupBy("product_id", "month").agg(
        F.sum("quantity").alias("units_sold"), F.sum(F.col("quantity") * F.coalesce("unit_price", F.lit(0))).cast("decimal(38,2)").alias("revenue"))
    by_month = Window.partitionBy("product_id").orderBy("month")
    months = sold.withColumn("until", F.greatest(F.sum("units_sold").over(by_month), F.lit(0)))

    orders = purchases.filter(F.col("status") == RECEIVED).select("purchase_id", "purchase_date")
    received = purchase_items.filter("quantity > 0 and cost_price is not null").join(orders, "purchase_id").select(
        "product_id", F.coalesce(F.to_date("purchase_date"), F.lit("9999-12-31").cast("date")).alias("day"), "purchase_date", "id", "quantity", "cost_price")
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = received.groupBy("product_id", "day").agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("cost_price")).alias("cost")).select(
        "product_id", "day", "units", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("cost").over(earlier), F.lit(0)).cast("decimal(38,2)").alias("cost_before"))

    # The day that starts at or before a number of units, for each number that a month ends with.
    points = months.select("product_id", "until").distinct()
    in_order = Window.partitionBy("product_id").orderBy("at", F.col("until").isNotNull(), "day")
    placed = days.withColumn("at", F.col("before")).unionByName(points.withColumn("at", F.col("until")), allowMissingColumns=True).withColumn(
        "in_day", F.last(F.when(F.col("day").isNotNull(), F.struct("day", "units", "before", "cost_before")), ignorenulls=True).over(in_order)).filter(
        "until is not null").select("product_id", "until", "in_day.*")
    within = Window.partitionBy("product_id", "day").orderBy("purchase_date", "id").rowsBetween(Window.unboundedPreceding, -1)
    lines = received.withColumn("start", F.coalesce(F.sum("quantity").over(within), F.lit(0))).select("product_id", "day", "start", "quantity", "cost_price")
    taken = F.greatest(F.least(F.col("until") - F.col("before") - F.col("start"), F.col("quantity")), F.lit(0))
    costs = placed.join(lines, ["product_id", "day"], "left").groupBy("product_id", "until").agg(
        (F.coalesce(F.min("cost_before"), F.lit(0)) + F.coalesce(F.sum(taken * F.col("cost_price")), F.lit(0))).cast("decimal(38,2)").alias("cost_until"),
        F.greatest(F.col("until") - F.coalesce(F.min(F.col("before") + F.col("units")), F.lit(0)), F.lit(0)).alias("uncosted_until"))

    def in_month(total: str) -> F.Column:
        return F.col(total) - F.coalesce(F.lag(total).over(by_month), F.lit(0))

    return months.join(costs, ["product_id", "until"]).select(
        "product_id", "month", "units_sold", "revenue", in_month("cost_until").cast("decimal(38,2)").alias("cost"),
        in_month("uncosted_until").cast("long").alias("uncosted_units")).withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(38,2)"))


MONTHLY_PROFIT_SQL = """
WITH m AS (
  SELECT i.product_id, CAST(date_trunc('month', h.sale_date) AS DATE) AS month, CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
         SUM(i.quantity * COALESCE(i.unit_price, 0)) AS revenue
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id GROUP BY ALL),
s AS (SELECT *, GREATEST(SUM(units_sold) OVER (PARTITION BY product_id ORDER BY month), 0) AS total FROM m),
r AS (
  SELECT i.product_id, i.quantity, i.cost_price,
         SUM(i.quantity) OVER (PARTITION BY i.product_id ORDER BY p.purchase_date NULLS LAST, i.id) - i.quantity AS start
  FROM purchase_items i JOIN purchases p ON p.purchase_id = i.purchase_id
  WHERE p.status = 'RECEIVED' AND i.quantity > 0 AND i.cost_price IS NOT NULL),
c AS (
  SELECT s.product_id, s.month, s.units_sold, s.revenue, s.total,
         COALESCE(SUM(LEAST(s.total - r.start, r.quantity) * r.cost_price) FILTER (WHERE r.start < s.total), 0) AS cost,
         GREATEST(s.total - COALESCE(SUM(r.quantity), 0), 0) AS beyond
  FROM s LEFT JOIN r ON r.product_id = s.product_id
  GROUP BY s.product_id, s.month, s.units_sold, s.revenue, s.total),
d AS (
  SELECT *, cost - COALESCE(lag(cost) OVER w, 0) AS month_cost, beyond - COALESCE(lag(beyond) OVER w, 0) AS month_beyond
  FROM c WINDOW w AS (PARTITION BY product_id ORDER BY month))
SELECT product_id, month, units_sold, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(month_cost AS DECIMAL(38,2)) AS cost,
       CAST(month_beyond AS BIGINT) AS uncosted_units, CAST(revenue - month_cost AS DECIMAL(38,2)) AS profit
FROM d"""
