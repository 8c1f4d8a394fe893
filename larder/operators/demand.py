"""Demand history and the model-free parts of the forecast.

Sale lines are joined to their headers for the date and summed per product and day with map-side partial
aggregation, so a best seller's lines are combined before the shuffle. A second aggregation gathers each
product's window of at most ``lookback_days + 1`` daily values into one row; that bounded row is both the
gap-filled series (exploded when a long form is wanted) and the model's input. No step collects an unbounded
group: a product contributes at most one value per day of the window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import date_lit, day_start, is_fixed_holiday, is_weekend
from larder.operators.joins import join_small
from larder.policy import DEFAULT_POLICY, Policy
from larder.schemas import HOLIDAYS
from larder.sources.tables import conform


def _window_start(as_of: dt.date, policy: Policy) -> dt.date:
    return as_of - dt.timedelta(days=policy.lookback_days)


def daily_sales(sales: DataFrame, sale_items: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Units per product and calendar day from as_of - lookback on (no upper bound); negative days become 0."""
    start = _window_start(as_of, policy)
    headers = sales.filter(F.col("sale_date") >= day_start(start)).select(
        "sale_id", F.to_date("sale_date").alias("sale_day"))
    # The window's headers are broadcast when small enough (size-checked); otherwise a sort-merge join on sale_id.
    lines = join_small(sale_items.select("sale_id", "product_id", "quantity"), headers, "sale_id", "inner")
    return (lines.groupBy("product_id", "sale_day")
            .agg(F.sum("quantity").cast("long").alias("units"))
            .withColumn("units", F.greatest(F.col("units"), F.lit(0).cast("long"))))


def demand_series(daily: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per product with sales in [as_of - lookback, as_of]: its first such day and the gap-filled units.

    ``units`` holds one value per day from ``first_day`` through ``as_of`` (0 on days without lines); later
    days are dropped.
    """
    start = _window_start(as_of, policy)
    in_window = daily.filter(F.col("sale_day").between(date_lit(start), date_lit(as_of)))
    per_product = in_window.groupBy("product_id").agg(
        F.min("sale_day").alias("first_day"),
        F.map_from_entries(F.collect_list(F.struct("sale_day", "units"))).alias("_by_day"))
    days = F.sequence(F.col("first_day"), date_lit(as_of))
    return per_product.select(
        "product_id", "first_day",
        F.transform(days, lambda d: F.coalesce(F.element_at("_by_day", d), F.lit(0).cast("long"))).alias("units"),
    )


def fill_daily_gaps(series: DataFrame) -> DataFrame:
    """Long form of :func:`demand_series`: one row per product and day, missing days as 0."""
    return series.select("product_id", "first_day", F.posexplode("units").alias("pos", "units")).select(
        "product_id", F.date_add("first_day", F.col("pos")).alias("day"), "units")


def holiday_flag(rows: DataFrame, holidays: DataFrame | None) -> tuple[DataFrame, Callable[[Column], Column]]:
    """``rows``, and a function that tells for a date whether it is a holiday (1 or 0).

    ``holidays`` is a table of ``holiday_date``; without one, the fixed national days count. The dates of the table, a few
    hundred at most, go along with every row as one array, so dates inside arrays can be looked up, too.
    """
    if holidays is None:
        return rows, is_fixed_holiday
    dates = conform(holidays, HOLIDAYS, "holidays").agg(F.collect_set("holiday_date").alias("_holidays"))
    return rows.crossJoin(F.broadcast(dates)), lambda day: F.coalesce(F.array_contains("_holidays", day), F.lit(False)).cast("int")


def calendar_features(days: DataFrame, day_col: str = "day", holidays: DataFrame | None = None) -> DataFrame:
    """Weekend (Saturday, Sunday) and holiday flags for each distinct day."""
    rows, is_holiday = holiday_flag(days.select(F.col(day_col).alias("day")).distinct(), holidays)
    return rows.select("day", is_weekend(F.col("day")).alias("is_weekend"), is_holiday(F.col("day")).alias("is_holiday"))


def sale_days(sales: DataFrame) -> DataFrame:
    return sales.select(F.to_date("sale_date").alias("day"))


def with_calendar(rows: DataFrame, day_col: str = "day", holidays: DataFrame | None = None) -> DataFrame:
    """Add weekend and holiday flags."""
    day = F.col(day_col)
    rows, is_holiday = holiday_flag(rows, holidays)
    return rows.withColumn("is_weekend", is_weekend(day)).withColumn("is_holiday", is_holiday(day)).drop("_holidays")


def active_ids(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_active")).select("product_id")


def history_features(products: DataFrame, series: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """The model input in long form: active products' gap-filled days with calendar flags."""
    active = series.join(active_ids(products), "product_id", "left_semi")
    return with_calendar(fill_daily_gaps(active), holidays=holidays)


def clamp_demand(value: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """NaN, infinities and NULL to 0, then clip to [0, cap] (replacing first, so NaN never reaches the clip)."""
    bad = value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    clean = F.when(bad, F.lit(0.0)).otherwise(value)
    return F.least(F.greatest(clean, F.lit(0.0)), F.lit(policy.demand_cap))


def average_daily_demand(products: DataFrame, series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per active product: history length and mean of its gap-filled series (0 and 0 without sales)."""
    stats = series.select(
        "product_id",
        F.size("units").alias("history_days"),
        (F.aggregate("units", F.lit(0).cast("long"), lambda acc, x: acc + x).cast("double")
         / F.size("units")).alias("mean"))
    return (active_ids(products).join(stats, "product_id", "left")
            .select("product_id",
                    F.coalesce("history_days", F.lit(0)).cast("int").alias("history_days"),
                    clamp_demand(F.coalesce("mean", F.lit(0.0)), policy).alias("avg_daily_demand")))


def horizon_dates(as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> Column:
    """Array of (step, date) structs for the forecast horizon as_of+1 .. as_of+horizon."""
    steps = F.sequence(F.lit(1), F.lit(policy.horizon_days))
    return F.transform(steps, lambda s: F.struct(s.alias("step"), F.date_add(date_lit(as_of), s).alias("forecast_date")))


def mean_forecast(averages: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The mean daily demand repeated on each horizon day: 28 rows per product."""
    return averages.select("product_id", "avg_daily_demand", F.explode(horizon_dates(as_of, policy)).alias("h")).select(
        "product_id", "h.forecast_date", "h.step", F.col("avg_daily_demand").alias("predicted_demand"))


def demand_horizons(forecasts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per product in ``forecasts``: week1 = sum of its 7 earliest rows by date, month = sum of all rows.

    Each product's rows are gathered (a horizon's worth per product), sorted by date and the first week sliced.
    """
    per_product = forecasts.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("forecast_date", "predicted_demand"))).alias("_rows"),
        F.sum("predicted_demand").alias("month"))
    week = F.slice("_rows", 1, policy.week_days)
    zero = F.lit(0).cast("decimal(18,2)")
    return per_product.select(
        "product_id",
        F.aggregate(week, zero, lambda acc, r: (acc + r["predicted_demand"]).cast("decimal(18,2)")).alias("week1"),
        F.col("month").cast("decimal(18,2)").alias("month"))


DAILY_SALES_SQL = """
SELECT i.product_id, CAST(h.sale_date AS DATE) AS sale_day, CAST(GREATEST(SUM(i.quantity), 0) AS BIGINT) AS units
FROM sale_items i JOIN sale_headers h ON i.sale_id = h.sale_id
WHERE CAST(h.sale_date AS DATE) >= DATE '2030-12-31'
GROUP BY i.product_id, CAST(h.sale_date AS DATE)"""

GAPS_CTE = """
daily AS (
  SELECT i.product_id, CAST(h.sale_date AS DATE) AS day, GREATEST(SUM(i.quantity), 0) AS units
  FROM sale_items i JOIN sale_headers h ON i.sale_id = h.sale_id
  WHERE CAST(h.sale_date AS DATE) BETWEEN DATE '2030-12-31' AND DATE '2031-03-31'
  GROUP BY 1, 2),
first AS (SELECT product_id, MIN(day) AS d0 FROM daily GROUP BY product_id),
filled AS (
  SELECT f.product_id, CAST(g.day AS DATE) AS day, CAST(COALESCE(d.units, 0) AS BIGINT) AS units
  FROM first f, generate_series(CAST(f.d0 AS TIMESTAMP), TIMESTAMP '2031-03-31', INTERVAL 1 DAY) g(day)
  LEFT JOIN daily d ON d.product_id = f.product_id AND d.day = CAST(g.day AS DATE))"""

FILL_DAILY_GAPS_SQL = f"WITH {GAPS_CTE} SELECT product_id, day, units FROM filled"

CALENDAR_FEATURES_SQL = """
SELECT DISTINCT CAST(sale_date AS DATE) AS day,
       CAST(isodow(CAST(sale_date AS DATE)) >= 6 AS INTEGER) AS is_weekend,
       CAST(strftime(CAST(sale_date AS DATE), '%m-%d') IN ('01-26', '08-15', '10-02') AS INTEGER) AS is_holiday
FROM sale_headers"""

DEMAND_HISTORY_FEATURES_SQL = f"""WITH {GAPS_CTE}
SELECT f.product_id, f.day, f.units, CAST(isodow(f.day) >= 6 AS INTEGER) AS is_weekend,
       CAST(strftime(f.day, '%m-%d') IN ('01-26', '08-15', '10-02') AS INTEGER) AS is_holiday
FROM filled f JOIN products p ON p.product_id = f.product_id WHERE p.is_active"""

AVERAGE_DAILY_DEMAND_SQL = f"""WITH {GAPS_CTE},
stats AS (SELECT product_id, COUNT(*) AS n, AVG(units) AS mean FROM filled GROUP BY product_id)
SELECT p.product_id, CAST(COALESCE(s.n, 0) AS INTEGER) AS history_days,
       LEAST(GREATEST(COALESCE(s.mean, 0.0), 0.0), 999999.99) AS avg_daily_demand
FROM products p LEFT JOIN stats s ON s.product_id = p.product_id WHERE p.is_active"""

MEAN_FORECAST_SQL = f"""WITH {GAPS_CTE},
stats AS (SELECT product_id, AVG(units) AS mean FROM filled GROUP BY product_id)
SELECT p.product_id, CAST(DATE '2031-03-31' + CAST(k AS INTEGER) AS DATE) AS forecast_date, CAST(k AS INTEGER) AS step,
       LEAST(GREATEST(COALESCE(s.mean, 0.0), 0.0), 999999.99) AS predicted_demand
FROM products p LEFT JOIN stats s ON s.product_id = p.product_id, range(1, 29) r(k)
WHERE p.is_active"""

DEMAND_HORIZONS_SQL = """
WITH ranked AS (
  SELECT product_id, predicted_demand,
         row_number() OVER (PARTITION BY product_id ORDER BY forecast_date) AS rn FROM forecasts)
SELECT product_id, CAST(SUM(predicted_demand) FILTER (WHERE rn <= 7) AS DECIMAL(18,2)) AS week1,
       CAST(SUM(predicted_demand) AS DECIMAL(18,2)) AS month
FROM ranked GROUP BY product_id"""


def days_of_cover(stock: DataFrame, averages: DataFrame) -> DataFrame:
    """Per active product: how many days its stock lasts at its mean daily demand, soonest first.

    ``stock`` is the stock levels table, ``averages`` the output of :func:`average_daily_demand`. Cover is NULL
    when there is no demand (stock never runs out by selling) and 0 when nothing is on hand.
    """
    cover = (F.when(F.col("current_stock") <= 0, F.lit(0.0))
             .when(F.col("avg_daily_demand") > 0, F.col("current_stock") / F.col("avg_daily_demand")))
    return (stock.filter(F.col("is_active")).select("product_id", "name", "current_stock")
            .join(averages.select("product_id", "avg_daily_demand"), "product_id", "left")
            .select("product_id", "name", "current_stock",
                    F.coalesce("avg_daily_demand", F.lit(0.0)).alias("avg_daily_demand"),
                    cover.alias("days_of_cover"))
            .orderBy(F.col("days_of_cover").asc_nulls_last(), "product_id"))


DAYS_OF_COVER_SQL = f"""WITH {GAPS_CTE},
stats AS (SELECT product_id, AVG(units) AS mean FROM filled GROUP BY product_id),
b AS (SELECT product_id, SUM(quantity_change) AS s FROM inventory_ledger GROUP BY product_id)
SELECT p.product_id, p.name, CAST(COALESCE(b.s, 0) AS BIGINT) AS current_stock,
       LEAST(GREATEST(COALESCE(s.mean, 0.0), 0.0), 999999.99) AS avg_daily_demand,
       CASE WHEN COALESCE(b.s, 0) <= 0 THEN 0.0
            WHEN COALESCE(s.mean, 0) > 0 THEN COALESCE(b.s, 0) / LEAST(s.mean, 999999.99) END AS days_of_cover
FROM products p LEFT JOIN b ON b.product_id = p.product_id LEFT JOIN stats s ON s.product_id = p.product_id
WHERE p.is_active
ORDER BY days_of_cover ASC NULLS LAST, p.product_id"""
