"""Forecast assembly and the reorder policy.

The forecast for an active product is the seasonal model's, cleaned; or its mean daily demand when the history is
shorter than ``min_history_days``, the fit failed, or the cleaned forecast reaches the divergence level. The reorder
policy turns first-week and four-week demand, stock and threshold into an order quantity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import ts_lit
from larder.operators.demand import clamp_demand, horizon_dates
from larder.policy import DEFAULT_POLICY, MODEL_TYPE, PENDING, Policy


def sanitize_forecast(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean raw predictions (NaN and infinities to 0, clip to [0, cap]) and flag diverged products.

    A product has diverged when its largest cleaned value reaches the divergence level; the flag is a maximum over
    the product's horizon rows, a window bounded by the horizon length.
    """
    clean = raw.withColumn("predicted_demand", clamp_demand(F.col("predicted_demand"), policy))
    peak = F.max("predicted_demand").over(Window.partitionBy("product_id"))
    return clean.withColumn("diverged", peak >= policy.divergence_level)


def forecast_demand(averages: DataFrame, model: DataFrame | None, as_of: dt.date,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Horizon rows for every product in ``averages``: the usable model forecast, else the mean.

    ``averages`` comes from :func:`larder.operators.demand.average_daily_demand` (one row per active product);
    ``model`` is the output of :func:`sanitize_forecast` (None to forecast every product by its mean). Columns:
    product_id, forecast_date, step, predicted_demand (unrounded), avg_daily_demand, model_type and
    fallback_reason (NULL when the model was used).
    """
    base = averages.select("product_id", "history_days", F.col("avg_daily_demand").alias("mean_demand"),
                           F.explode(horizon_dates(as_of, policy)).alias("h")).select(
        "product_id", "history_days", "mean_demand", "h.forecast_date", "h.step")
    short = F.col("history_days") < policy.min_history_days
    if model is None:
        joined = base.withColumn("model_demand", F.lit(None).cast("double")).withColumn(
            "fit_ok", F.lit(None).cast("boolean")).withColumn("diverged", F.lit(None).cast("boolean"))
    else:
        usable = model.select("product_id", "step", F.col("predicted_demand").alias("model_demand"),
                              "fit_ok", "diverged")
        joined = base.join(usable, ["product_id", "step"], "left")
    reason = (F.when(short, "short history")
              .when(F.col("fit_ok").isNull(), "not fitted")
              .when(~F.col("fit_ok"), "fit failed")
              .when(F.col("diverged"), "diverged"))
    return joined.select(
        "product_id", "forecast_date", "step",
        F.when(reason.isNull(), F.col("model_demand")).otherwise(F.col("mean_demand")).alias("predicted_demand"),
        F.col("mean_demand").alias("avg_daily_demand"),
        F.lit(MODEL_TYPE).alias("model_type"),
        reason.alias("fallback_reason"),
    )


def forecast_rows(forecast: DataFrame) -> DataFrame:
    """Forecast rows in the stored layout: demand rounded half up to 2 places."""
    return forecast.select(
        "product_id", "forecast_date",
        F.round("avg_daily_demand", 2).cast("decimal(8,2)").alias("avg_daily_demand"),
        F.round("predicted_demand", 2).cast("decimal(8,2)").alias("predicted_demand"),
        "model_type")


def horizons_from_forecast(forecast: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """week1 and month demand per product from unrounded horizon rows (steps 1..7 and all steps)."""
    return forecast.groupBy("product_id").agg(
        F.sum(F.when(F.col("step") <= policy.week_days, F.col("predicted_demand")).otherwise(0.0)).alias("week1"),
        F.sum("predicted_demand").alias("month"))


def reorder_quantity(week1: Column, month: Column, stock: Column, threshold: Column,
                     policy: Policy = DEFAULT_POLICY) -> Column:
    """Order quantity, or NULL when not triggered.

    safety = ratio * week1; triggered when stock <= max(week1 + safety, threshold); then
    ceil(max(month + safety - stock, multiple * threshold)). Values are rounded to ``reorder_rounding`` places
    before the comparison and the ceiling, so float noise cannot move an exact integer.
    """
    digits = policy.reorder_rounding
    w1 = week1.cast("double")
    safety = w1 * policy.safety_ratio
    trigger = F.greatest(F.round(w1 + safety, digits), threshold.cast("double"))
    target = F.round(month.cast("double") + safety - stock.cast("double"), digits)
    qty = F.ceil(F.greatest(target, (threshold * policy.min_order_multiple).cast("double"))).cast("long")
    return F.when(stock.cast("double") <= trigger, qty)


def reorder_suggestions(stock: DataFrame, horizons: DataFrame, now: dt.datetime,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """PENDING suggestions for active products whose policy quantity is above 0.

    ``stock`` is :func:`larder.operators.stock.stock_levels`; ``horizons`` has product_id, week1, month
    (products without a row count 0 demand).
    """
    rows = stock.filter(F.col("is_active")).join(horizons, "product_id", "left")
    qty = reorder_quantity(F.coalesce("week1", F.lit(0)), F.coalesce("month", F.lit(0)),
                           F.col("current_stock"), F.col("threshold"), policy)
    return (rows.select("product_id", qty.alias("recommended_quantity"))
            .filter(F.col("recommended_quantity") > 0)
            .select("product_id", "recommended_quantity", ts_lit(now).alias("generated_date"),
                    F.lit(PENDING).alias("status")))


def lead_time_reorder(stock: DataFrame, horizons: DataFrame, product_vendors: DataFrame, vendors: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reorder quantities that also cover the demand expected while the product's vendor delivers.

    The rule of :func:`reorder_quantity` in exact decimals, with the first week's demand, spread over the vendor's lead time, added to both the
    reorder point and the order. An unknown vendor or lead time, or one below 0, adds nothing.
    """
    rows = (stock.filter("is_active").join(horizons, "product_id", "left").join(product_vendors.select("product_id", "vendor_id"), "product_id", "left")
            .join(vendors.select("vendor_id", "lead_time_days"), "vendor_id", "left"))
    lead = F.greatest(F.coalesce("lead_time_days", F.lit(0)), F.lit(0))
    week, month = (F.coalesce(c, F.lit(0)).cast("decimal(18,2)") for c in ("week1", "month"))
    extra = (week * lead / policy.week_days).cast("decimal(30,10)") + week * F.lit(str(policy.safety_ratio)).cast("decimal(4,2)")
    point = F.greatest(F.round(week + extra, 6), F.col("threshold").cast("decimal(38,6)")).cast("decimal(38,6)")
    wanted = F.greatest(F.round(month + extra - F.col("current_stock"), 6), (F.col("threshold") * policy.min_order_multiple).cast("decimal(38,6)"))
    return rows.select("product_id", "vendor_id", lead.cast("int").alias("lead_time_days"), "current_stock", point.alias("reorder_point"),
                       F.ceil(wanted).cast("long").alias("recommended_quantity")).filter(
        (F.col("current_stock") <= F.col("reorder_point")) & (F.col("recommended_quantity") > 0))


LEAD_TIME_REORDER_SQL = """
WITH f AS (
  SELECT product_id, SUM(predicted_demand) FILTER (WHERE n <= 7) AS week1, SUM(predicted_demand) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY forecast_date) AS n FROM forecasts) GROUP BY product_id),
s AS (SELECT product_id, SUM(quantity_change) AS units FROM inventory_ledger GROUP BY product_id),
x AS (
  SELECT p.product_id, pv.vendor_id, GREATEST(COALESCE(v.lead_time_days, 0), 0) AS lead, CAST(COALESCE(s.units, 0) AS BIGINT) AS stock,
         COALESCE(p.reorder_threshold, 10) AS threshold, CAST(COALESCE(f.week1, 0) AS DOUBLE) AS w, CAST(COALESCE(f.month, 0) AS DOUBLE) AS m
  FROM products p LEFT JOIN f ON f.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id
  LEFT JOIN product_vendors pv ON pv.product_id = p.product_id LEFT JOIN vendor_master v ON v.vendor_id = pv.vendor_id WHERE p.is_active)
SELECT * FROM (
  SELECT product_id, vendor_id, lead AS lead_time_days, stock AS current_stock,
         CAST(GREATEST(round(w + w * lead / 7 + 0.2 * w, 6), threshold) AS DECIMAL(38,6)) AS reorder_point,
         CAST(ceil(GREATEST(round(m + w * lead / 7 + 0.2 * w - stock, 6), 2 * threshold)) AS BIGINT) AS recommended_quantity
  FROM x)
WHERE current_stock <= reorder_point AND recommended_quantity > 0"""


def reorder_sql(week1: str, month: str, source: str) -> str:
    """Reference SQL of the reorder policy over a CTE ``h`` (product_id, week1, month) given in ``source``."""
    return f"""WITH stock AS (
  SELECT p.product_id, p.is_active, CAST(COALESCE(b.s, 0) AS BIGINT) AS current_stock,
         COALESCE(p.reorder_threshold, 10) AS threshold
  FROM products p
  LEFT JOIN (SELECT product_id, SUM(quantity_change) AS s FROM inventory_ledger GROUP BY product_id) b
    ON p.product_id = b.product_id),
{source},
q AS (
  SELECT s.product_id, CAST(COALESCE({week1}, 0) AS DOUBLE) AS w1, CAST(COALESCE({month}, 0) AS DOUBLE) AS mo,
         s.current_stock, s.threshold
  FROM stock s LEFT JOIN h ON h.product_id = s.product_id WHERE s.is_active),
r AS (
  SELECT product_id,
         CASE WHEN current_stock <= GREATEST(round(w1 + 0.2 * w1, 6), threshold)
              THEN CAST(ceil(GREATEST(round(mo + 0.2 * w1 - current_stock, 6), 2 * threshold)) AS BIGINT) END AS qty
  FROM q)
SELECT product_id, qty AS recommended_quantity, TIMESTAMP '2031-03-31 18:00:00' AS generated_date,
       'PENDING' AS status
FROM r WHERE qty > 0"""


COMPUTE_REORDER_SUGGESTIONS_SQL = reorder_sql("h.week1", "h.month", """h AS (
  SELECT product_id, SUM(predicted_demand) FILTER (WHERE rn <= 7) AS week1, SUM(predicted_demand) AS month
  FROM (SELECT product_id, predicted_demand,
               row_number() OVER (PARTITION BY product_id ORDER BY forecast_date) AS rn FROM forecasts)
  GROUP BY product_id)""")


def _mean_cte() -> str:
    from larder.operators.demand import GAPS_CTE
    return f"""{GAPS_CTE},
h AS (SELECT product_id, SUM(units) AS total, COUNT(*) AS n,
             LEAST(GREATEST(AVG(units), 0.0), 999999.99) AS mean FROM filled GROUP BY product_id)"""


MEAN_DEMAND_PLAN_SQL = reorder_sql("7 * h.mean", "28 * h.mean", _mean_cte())

# Mean rounded half up to cents in exact integer arithmetic: floor((200 * total + n) / (2 * n)) cents.
REPLACE_FORECASTS_SQL = f"""WITH {_mean_cte()},
fresh AS (
  SELECT p.product_id, CAST(DATE '2031-03-31' + CAST(k AS INTEGER) AS DATE) AS forecast_date,
         CAST(COALESCE((200 * h.total + h.n) // (2 * h.n), 0) AS DECIMAL(10,0)) * 0.01 AS demand
  FROM products p LEFT JOIN h ON h.product_id = p.product_id, range(1, 29) r(k)
  WHERE p.is_active)
SELECT product_id, forecast_date, avg_daily_demand, predicted_demand, model_type FROM forecasts
WHERE product_id NOT IN (SELECT product_id FROM products WHERE is_active)
UNION ALL
SELECT product_id, forecast_date, CAST(demand AS DECIMAL(8,2)), CAST(demand AS DECIMAL(8,2)), 'SARIMA' FROM fresh"""


def forecast_accuracy(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Score horizon forecasts against what was then sold: one row per method.

    ``forecast`` is :func:`forecast_demand` output made at a cutoff (model rows carry a NULL ``fallback_reason``;
    ``avg_daily_demand`` is the mean forecast of every product); ``daily`` is daily units sold (negative days as
    0). Days without sales count as 0 sold. Errors are summed per product first, then over products, so a best
    seller adds one row per product to the final sum, not one per sale.
    """
    actual = daily.select("product_id", F.col("sale_day").alias("forecast_date"), F.col("units").alias("_sold"))
    scored = forecast.join(actual, ["product_id", "forecast_date"], "left").withColumn(
        "_sold", F.coalesce(F.col("_sold").cast("double"), F.lit(0.0)))
    per_product = scored.groupBy("product_id").agg(
        F.max(F.col("fallback_reason").isNull()).alias("_modelled"),
        F.sum(F.abs(F.col("predicted_demand") - F.col("_sold"))).alias("_err_used"),
        F.sum(F.abs(F.col("avg_daily_demand") - F.col("_sold"))).alias("_err_mean"),
        F.sum(F.col("predicted_demand") - F.col("_sold")).alias("_bias_used"),
        F.sum("_sold").alias("_sold"),
        F.count(F.lit(1)).alias("_days"))
    modelled = per_product.filter(F.col("_modelled"))
    return modelled.agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("_days").alias("product_days"),
        (F.sum("_err_used") / F.sum("_days")).alias("mae_model"),
        (F.sum("_err_mean") / F.sum("_days")).alias("mae_mean"),
        (F.sum("_bias_used") / F.sum("_days")).alias("bias_model"),
        (F.sum("_sold") / F.sum("_days")).alias("mean_units_sold"))
