"""What would have happened to each product's stock if the nightly reorder rule had been followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import date_lit, day_start
from larder.operators.demand import clamp_demand, daily_sales
from larder.operators.replenishment import reorder_quantity
from larder.policy import DEFAULT_POLICY, Policy


def _days(history: Column, days: int, policy: Policy) -> Column:
    """Per day of the replay its number, the units wanted, and the mean daily demand known by its end.

    ``history`` holds a product's days with sales in order, numbered from the first day of the replay on.
    """
    known = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.struct(
        day.alias("day"), F.filter(history, lambda s: s["day"].between(day - policy.lookback_days, day)).alias("sales")))

    def summary(at: Column) -> Column:
        first, last = F.get(at["sales"], F.lit(0)), F.get(at["sales"], F.size(at["sales"]) - 1)
        units = F.aggregate(at["sales"], F.lit(0).cast("long"), lambda total, s: total + s["units"])
        mean = F.coalesce(units / (at["day"] - first["day"] + 1), F.lit(0.0))
        return F.struct(at["day"].alias("day"), F.when(last["day"] == at["day"], last["units"]).otherwise(0).alias("demand"),
                        clamp_demand(mean, policy).alias("mean"))

    return F.transform(known, summary)


def reorder_replay(products: DataFrame, sales: DataFrame, sale_items: DataFrame, ledger: DataFrame, product_vendors: DataFrame,
                   vendors: DataFrame, as_of: dt.date, days: int = 91, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each active product's last ``days`` days up to ``as_of``, replayed with an order whenever the reorder rule asks for one.

    Stock starts with the ledger's sum before the first day, at least 0. Every day an order that is due arrives first, then stock serves
    the units sold that day in reality, and what it can't serve is lost. At night, unless an order is open, :func:`reorder_quantity`
    decides with the mean daily demand known by then. An order arrives after the vendor's lead time, or the next day if that is unknown
    or below 1. Products without sales or stock take part as well.

    A product is one row with at most a number for each day of the replay and of the look-back window before it, so the replay is
    a fold over a short array and products are independent of each other.
    """
    first = as_of - dt.timedelta(days=days - 1)
    sold = daily_sales(sales, sale_items, first, policy).filter(F.col("sale_day") <= date_lit(as_of)).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct(F.datediff("sale_day", date_lit(first)).alias("day"), "units"))).alias("history"))
    opening = ledger.filter(F.col("transaction_date") < day_start(first)).groupBy("product_id").agg(F.sum("quantity_change").alias("opening"))
    lead = product_vendors.join(vendors, "vendor_id").select("product_id", "lead_time_days")
    rows = (products.filter("is_active").select("product_id", F.coalesce("reorder_threshold", F.lit(policy.default_threshold)).alias("threshold"))
            .join(sold, "product_id", "left").join(opening, "product_id", "left").join(lead, "product_id", "left")
            .repartition(products.sparkSession.sparkContext.defaultParallelism, F.xxhash64("product_id"))  # few bytes, but much to work out
            .withColumn("lead", F.greatest(F.coalesce("lead_time_days", F.lit(1)), F.lit(1)))
            .withColumn("days", _days(F.coalesce("history", F.array().cast("array<struct<day:int,units:bigint>>")), days, policy)))

    def state(**values: Column) -> Column:
        return F.struct(*(F.coalesce(value, F.lit(0)).cast("long").alias(name) for name, value in values.items()))

    def next_day(s: Column, today: Column) -> Column:
        arrived = s["stock"] + F.when(s["due"] == today["day"], s["coming"]).otherwise(0)
        stock = F.greatest(arrived - today["demand"], F.lit(0))
        wanted = reorder_quantity(policy.week_days * today["mean"], policy.horizon_days * today["mean"], stock, F.col("threshold"), policy)
        order = F.when(s["due"] > today["day"], 0).otherwise(F.greatest(wanted, F.lit(0)))
        return state(stock=stock, coming=F.when(order > 0, order).otherwise(s["coming"]),
                     due=F.when(order > 0, today["day"] + F.col("lead")).otherwise(s["due"]),
                     demand=s["demand"] + today["demand"], lost=s["lost"] + F.greatest(today["demand"] - arrived, F.lit(0)),
                     orders=s["orders"] + F.when(order > 0, 1).otherwise(0), ordered=s["ordered"] + F.coalesce(order, F.lit(0)),
                     out=s["out"] + F.when(stock == 0, 1).otherwise(0))

    none = F.lit(0)
    start = state(stock=F.greatest("opening", none), coming=none, due=F.lit(-1), demand=none, lost=none, orders=none, ordered=none, out=none)
    return rows.select("product_id", F.aggregate("days", start, next_day).alias("end")).select(
        "product_id", "end.demand", F.col("end.lost").alias("lost_units"), F.col("end.orders").cast("int").alias("orders"),
        F.col("end.ordered").alias("ordered_units"), F.col("end.out").cast("int").alias("days_out"), F.col("end.stock").alias("closing_stock"))


REORDER_REPLAY_SQL = """
WITH RECURSIVE sold AS (
  SELECT i.product_id, CAST(h.sale_date AS DATE) - DATE '2030-12-31' AS day, GREATEST(SUM(i.quantity), 0) AS units
  FROM sale_items i JOIN sale_headers h ON i.sale_id = h.sale_id
  WHERE CAST(h.sale_date AS DATE) BETWEEN DATE '2030-10-02' AND DATE '2031-03-31' GROUP BY 1, 2),
opening AS (
  SELECT product_id, SUM(quantity_change) AS stock FROM inventory_ledger
  WHERE transaction_date < TIMESTAMP '2030-12-31' GROUP BY product_id),
active AS (
  SELECT p.product_id, COALESCE(p.reorder_threshold, 10) AS threshold, GREATEST(COALESCE(v.lead_time_days, 1), 1) AS lead,
         CAST(GREATEST(COALESCE(o.stock, 0), 0) AS BIGINT) AS stock
  FROM products p LEFT JOIN opening o ON o.product_id = p.product_id
  LEFT JOIN product_vendors pv ON pv.product_id = p.product_id LEFT JOIN vendor_master v ON v.vendor_id = pv.vendor_id
  WHERE p.is_active),
known AS (
  SELECT a.product_id, d.range AS day, CAST(COALESCE(SUM(s.units) FILTER (WHERE s.day = d.range), 0) AS BIGINT) AS demand,
         LEAST(COALESCE(SUM(s.units) / (d.range - MIN(s.day) + 1), 0), 999999.99) AS mean
  FROM active a CROSS JOIN range(91) d LEFT JOIN sold s ON s.product_id = a.product_id AND s.day BETWEEN d.range - 90 AND d.range
  GROUP BY a.product_id, d.range),
replay AS (
  SELECT product_id, threshold, lead, CAST(-1 AS BIGINT) AS day, stock, CAST(0 AS BIGINT) AS coming, CAST(-1 AS BIGINT) AS due,
         CAST(0 AS BIGINT) AS demand, CAST(0 AS BIGINT) AS lost, CAST(0 AS BIGINT) AS ordered
  FROM active
  UNION ALL
  SELECT product_id, threshold, lead, day, stock, CASE WHEN qty > 0 THEN qty ELSE coming END,
         CASE WHEN qty > 0 THEN day + lead ELSE due END, demand, lost, qty
  FROM (
    SELECT *, CASE WHEN due <= day AND stock <= GREATEST(round(8.4 * mean, 6), threshold)
                   THEN CAST(GREATEST(ceil(GREATEST(round(29.4 * mean - stock, 6), 2 * threshold)), 0) AS BIGINT) ELSE 0 END AS qty
    FROM (
      SELECT r.product_id, r.threshold, r.lead, k.day, k.demand, k.mean, r.coming, r.due,
             GREATEST(r.stock + CASE WHEN r.due = k.day THEN r.coming ELSE 0 END - k.demand, 0) AS stock,
             GREATEST(k.demand - r.stock - CASE WHEN r.due = k.day THEN r.coming ELSE 0 END, 0) AS lost
      FROM replay r JOIN known k ON k.product_id = r.product_id AND k.day = r.day + 1)))
SELECT product_id, CAST(SUM(demand) AS BIGINT) AS demand, CAST(SUM(lost) AS BIGINT) AS lost_units,
       CAST(COUNT(*) FILTER (WHERE ordered > 0) AS INTEGER) AS orders, CAST(SUM(ordered) AS BIGINT) AS ordered_units,
       CAST(COUNT(*) FILTER (WHERE stock = 0) AS INTEGER) AS days_out, CAST(MAX(stock) FILTER (WHERE day = 90) AS BIGINT) AS closing_stock
FROM replay WHERE day >= 0 GROUP BY product_id"""
