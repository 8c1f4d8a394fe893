"""Demand history, forecasting and replenishment jobs.

The nightly run (:func:`refresh_plan`) forecasts every active product with the seasonal model or its mean
fallback, then replaces the forecasts and reorder suggestions of those products; :func:`mean_demand_plan` is the
same run without the model. Both write new snapshots of the two tables into a run folder under the cluster's
shared checkpoint folder, never over their input, and a rerun with the same ``run_id`` reuses what a stopped run
already published instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import demand, replay, replenishment, seasonal
from larder.operators.stock import stock_levels
from larder.policy import DEFAULT_AS_OF, DEFAULT_NOW, DEFAULT_POLICY, Policy
from larder.sources.sinks import publish, replace_by_key, run_folder
from larder.sources.store import Changes, writable
from larder.sources.tables import STORE_PREFIX, Tables


def _series(t: Tables, as_of: dt.date, policy: Policy) -> DataFrame:
    return demand.demand_series(demand.daily_sales(t.sales, t.sale_items, as_of, policy), as_of, policy)


def daily_sales(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Units per product and day from the start of the look-back window on."""
    t = Tables(spark, location)
    return demand.daily_sales(t.sales, t.sale_items, as_of, policy)


def fill_daily_gaps(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Gap-filled daily series of every product sold in the window."""
    return demand.fill_daily_gaps(_series(Tables(spark, location), as_of, policy))


def calendar_features(spark: SparkSession, location: str, holidays: DataFrame | None = None) -> DataFrame:
    """Weekend and holiday flags of every date with sales."""
    return demand.calendar_features(demand.sale_days(Tables(spark, location).sales), holidays=holidays)


def demand_history_features(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                            policy: Policy = DEFAULT_POLICY, holidays: DataFrame | None = None) -> DataFrame:
    """The model's input in long form: active products' gap-filled days with calendar flags."""
    t = Tables(spark, location)
    return demand.history_features(t.products, _series(t, as_of, policy), holidays)


def average_daily_demand(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mean daily demand and history length of every active product."""
    t = Tables(spark, location)
    return demand.average_daily_demand(t.products, _series(t, as_of, policy), policy)


def mean_forecast(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The fallback forecast: each active product's mean over the horizon."""
    return demand.mean_forecast(average_daily_demand(spark, location, as_of, policy), as_of, policy)


def _model_input(t: Tables, as_of: dt.date, policy: Policy) -> DataFrame:
    return seasonal.model_input(_series(t, as_of, policy), t.products, as_of, policy)


def sarimax_forecast(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Raw seasonal-model forecasts of every active product with enough history."""
    return seasonal.sarimax_forecast(_model_input(Tables(spark, location), as_of, policy), as_of, policy)


def sanitize_forecast(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Model forecasts cleaned and clipped, with each product's divergence flag."""
    return replenishment.sanitize_forecast(sarimax_forecast(spark, location, as_of, policy), policy)


def _forecast(t: Tables, as_of: dt.date, policy: Policy, use_model: bool, stage=None, holidays: DataFrame | None = None) -> DataFrame:
    """Horizon forecasts of the active products. ``stage`` (optional) materializes the demand series, which both
    the mean and the model branch read; without it Spark may compute the series once per branch."""
    series = _series(t, as_of, policy)
    if stage is not None and use_model:  # without the model one branch reads it
        series = stage(series, "demand_series")
    averages = demand.average_daily_demand(t.products, series, policy)
    model = None
    if use_model:
        raw = seasonal.sarimax_forecast(seasonal.model_input(series, t.products, as_of, policy, holidays), as_of, policy)
        model = replenishment.sanitize_forecast(raw, policy)
    return replenishment.forecast_demand(averages, model, as_of, policy)


def forecast_demand(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY, holidays: DataFrame | None = None) -> DataFrame:
    """Horizon forecasts of every active product: the seasonal fit or its mean fallback, with the reason."""
    return _forecast(Tables(spark, location), as_of, policy, use_model=True, holidays=holidays)


def demand_horizons(spark: SparkSession, location: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First-week and four-week demand per product from the stored forecasts."""
    return demand.demand_horizons(Tables(spark, location).forecasts, policy)


def compute_reorder_suggestions(spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reorder suggestions of active products from the stored forecasts, stock and threshold."""
    t = Tables(spark, location)
    return replenishment.reorder_suggestions(stock_levels(t.products, t.ledger, policy),
                                             demand.demand_horizons(t.forecasts, policy), now, policy)


def lead_time_reorder(spark: SparkSession, location: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reorder quantities from the stored forecasts that also cover each vendor's delivery time."""
    t = Tables(spark, location)
    return replenishment.lead_time_reorder(stock_levels(t.products, t.ledger, policy), demand.demand_horizons(t.forecasts, policy),
                                           t.product_vendors, t.vendors, policy)


def reorder_replay(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The past quarter day by day, as if every nightly suggestion had been ordered: what would still have been lost."""
    t = Tables(spark, location)
    return replay.reorder_replay(t.products, t.sales, t.sale_items, t.ledger, t.product_vendors, t.vendors, as_of, policy=policy)


@dataclass
class PlanRun:
    """Outcome of a replenishment run: the fresh suggestions, both new table snapshots and the processed count."""

    folder: str
    forecast: DataFrame
    suggestions: DataFrame
    forecasts_table: DataFrame
    suggestions_table: DataFrame
    processed: DataFrame


def run_plan(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, now: dt.datetime = DEFAULT_NOW,
             use_model: bool = True, run_id: str | None = None, policy: Policy = DEFAULT_POLICY,
             holidays: DataFrame | None = None) -> PlanRun:
    """Forecast all active products, then replace their forecasts and suggestions.

    On a writable store both tables change together, and only where active products have rows; tables elsewhere are written
    as new snapshots. ``holidays`` (a table of ``holiday_date``) replaces the fixed national days in the model.

    The fresh forecast is published first: it feeds both outputs, and reading it back means a lost executor
    later costs a file read instead of refitting the models.
    """
    t = Tables(spark, location)
    run_id = run_id or uuid.uuid4().hex
    folder = run_folder(spark, "refresh_plan" if use_model else "mean_demand_plan", run_id)

    def stage(df: DataFrame, name: str) -> DataFrame:
        return publish(df, folder, name)

    fresh = publish(_forecast(t, as_of, policy, use_model, stage, holidays), folder, "fresh_forecast")
    processed_ids = demand.active_ids(t.products)
    horizons = replenishment.horizons_from_forecast(fresh, policy)
    fresh_suggestions = replenishment.reorder_suggestions(stock_levels(t.products, t.ledger, policy), horizons,
                                                          now, policy)
    if location.startswith(STORE_PREFIX):
        store = writable(spark, location, "refresh_plan")
        store.apply(run_id, lambda _: Changes(
            remove={"forecasts": processed_ids, "reorder_suggestions": processed_ids},
            append={"forecasts": replenishment.forecast_rows(fresh), "reorder_suggestions": fresh_suggestions}))
        forecasts_table, suggestions_table = store.tables().forecasts, store.tables().suggestions
    else:
        forecasts_table = publish(replace_by_key(t.forecasts, replenishment.forecast_rows(fresh), processed_ids, ["product_id"]), folder, "forecasts")
        suggestions_table = publish(replace_by_key(t.suggestions, fresh_suggestions, processed_ids, ["product_id"]),
                                    folder, "reorder_suggestions")
    # Every row of a processed product in the new table is a fresh one.
    suggestions = suggestions_table.join(processed_ids, "product_id", "left_semi")
    # Report: products processed, and how many were forecast by the model or fell back to the mean, and why.
    per_product = fresh.groupBy("product_id").agg(F.max("fallback_reason").alias("fallback_reason"))
    processed = publish(per_product.agg(
        F.count(F.lit(1)).alias("products_processed"),
        F.count_if(F.col("fallback_reason").isNull()).alias("model_forecasts"),
        F.count_if(F.col("fallback_reason") == "short history").alias("short_history"),
        F.count_if(F.col("fallback_reason") == "fit failed").alias("fit_failed"),
        F.count_if(F.col("fallback_reason") == "diverged").alias("diverged")), folder, "report")
    return PlanRun(folder, fresh, suggestions, forecasts_table, suggestions_table, processed)


def mean_demand_plan(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                     now: dt.datetime = DEFAULT_NOW, run_id: str | None = None) -> DataFrame:
    """Model-free replenishment run; returns the fresh reorder suggestions."""
    return run_plan(spark, location, as_of, now, use_model=False, run_id=run_id).suggestions


def refresh_plan(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                 now: dt.datetime = DEFAULT_NOW, run_id: str | None = None) -> DataFrame:
    """Nightly replenishment run with the seasonal model; returns the fresh reorder suggestions."""
    return run_plan(spark, location, as_of, now, use_model=True, run_id=run_id).suggestions


def replace_forecasts(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                      run_id: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replace every active product's forecast rows by a fresh mean forecast; returns the new forecasts table."""
    t = Tables(spark, location)
    folder = run_folder(spark, "replace_forecasts", run_id)
    fresh = replenishment.forecast_rows(_forecast(t, as_of, policy, use_model=False))
    return publish(replace_by_key(t.forecasts, fresh, demand.active_ids(t.products), ["product_id"]),
                   folder, "forecasts")


def days_of_cover(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Days each active product's stock lasts at its mean daily demand, soonest first."""
    t = Tables(spark, location)
    averages = demand.average_daily_demand(t.products, _series(t, as_of, policy), policy)
    return demand.days_of_cover(stock_levels(t.products, t.ledger, policy), averages)


def forecast_accuracy(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Held-out accuracy: forecast from ``horizon_days`` before ``as_of`` with the history up to then, and compare
    the seasonal model and the mean fallback with the units actually sold afterwards (products the model fitted)."""
    t = Tables(spark, location)
    cutoff = as_of - dt.timedelta(days=policy.horizon_days)
    forecast = _forecast(t, cutoff, policy, use_model=True)
    return replenishment.forecast_accuracy(forecast, demand.daily_sales(t.sales, t.sale_items, cutoff, policy))
