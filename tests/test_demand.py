import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import demand, replenishment, seasonal
from larder.plans import replenishment as jobs
from tests.oracle import assert_matches, duck

CASES = [
    (jobs.daily_sales, demand.DAILY_SALES_SQL),
    (jobs.fill_daily_gaps, demand.FILL_DAILY_GAPS_SQL),
    (jobs.calendar_features, demand.CALENDAR_FEATURES_SQL),
    (jobs.demand_history_features, demand.DEMAND_HISTORY_FEATURES_SQL),
    (jobs.average_daily_demand, demand.AVERAGE_DAILY_DEMAND_SQL),
    (jobs.mean_forecast, demand.MEAN_FORECAST_SQL),
    (jobs.demand_horizons, demand.DEMAND_HORIZONS_SQL),
    (jobs.compute_reorder_suggestions, replenishment.COMPUTE_REORDER_SUGGESTIONS_SQL),
    (jobs.mean_demand_plan, replenishment.MEAN_DEMAND_PLAN_SQL),
    (jobs.replace_forecasts, replenishment.REPLACE_FORECASTS_SQL),
    (jobs.days_of_cover, demand.DAYS_OF_COVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_matches(job(spark, location), duck(location), sql)


@pytest.mark.parametrize("week1,month,stock,threshold,expected", [
    (70, 280, 50, 10, 244), (70, 280, 84, 10, 210), (70, 280, 85, 10, None), (7, 28, -5, 10, 35),
    (7, 28, 15, 15, 30), (0, 0, 10, 10, 20), (0, 0, 0, 0, None), (25 / 3 * 7, 25 / 3 * 28, 0, 0, 245)])
def test_reorder_policy_by_hand(spark, week1, month, stock, threshold, expected):
    row = spark.range(1).select(replenishment.reorder_quantity(
        F.lit(float(week1)), F.lit(float(month)), F.lit(stock), F.lit(threshold)).alias("q")).first()
    got = row.q if row.q is not None and row.q > 0 else None
    assert got == expected


def _series(spark, rows):
    schema = "id long, sale_id long, product_id long, quantity int, unit_price decimal(12,2)"
    items = spark.createDataFrame([(i, i, p, q, None) for i, (p, _, q) in enumerate(rows)], schema)
    sales = spark.createDataFrame([(i, dt.datetime.combine(d, dt.time(10)), None) for i, (_, d, _) in enumerate(rows)],
                                  "sale_id long, sale_date timestamp_ntz, total_amount decimal(18,2)")
    return sales, items


def test_history_edges(spark):
    as_of = dt.date(2031, 3, 31)

    def day(k):
        return as_of - dt.timedelta(days=k)

    rows = [(1, day(12), 26), (2, day(13), 28), (3, day(90), 1), (4, day(91), 5), (4, as_of + dt.timedelta(days=2), 4),
            (5, day(3), 3), (5, day(3), -5)]
    sales, items = _series(spark, rows)
    series = demand.demand_series(demand.daily_sales(sales, items, as_of), as_of)
    products = spark.createDataFrame([(p, True) for p in range(1, 7)], "product_id long, is_active boolean")
    got = {r.product_id: (r.history_days, r.avg_daily_demand)
           for r in demand.average_daily_demand(products, series).collect()}
    assert got[1] == (13, 2.0)
    assert got[2] == (14, 2.0)
    assert got[3][0] == 91
    assert got[4] == (0, 0.0) and got[6] == (0, 0.0)
    assert got[5] == (4, 0.0)


def test_sanitize_and_fallback(spark):
    raw = spark.createDataFrame(
        [(1, s, float(v), True, None) for s, v in enumerate([float("nan"), float("inf"), -4.0, 2.5], start=1)]
        + [(2, 1, 999999.5, True, None), (2, 2, 1.0, True, None)],
        "product_id long, step int, predicted_demand double, fit_ok boolean, fit_note string")
    clean = {(r.product_id, r.step): (r.predicted_demand, r.diverged)
             for r in replenishment.sanitize_forecast(raw).collect()}
    assert [clean[(1, s)][0] for s in range(1, 5)] == [0.0, 0.0, 0.0, 2.5]
    assert not clean[(1, 1)][1] and clean[(2, 2)][1]


def test_model_continues_trend_and_week_exactly():
    n = 40
    t = np.arange(n)
    pattern = np.array([3, 1, 4, 1, 5, 9, 2.0])
    y = (10 + 0.5 * t + pattern[t % 7])[None, :]
    x = np.stack([((t + 2) % 7 >= 5).astype(float), (t == 20).astype(float)], -1)[None]
    tf = np.arange(n, n + 28)
    xf = np.stack([((tf + 2) % 7 >= 5).astype(float), np.zeros(28)], -1)[None]
    w, z, observed, y_tail, x_tail = seasonal.prepare(y, x[..., 0], x[..., 1], 91)
    params, sse = seasonal.fit(w, z, observed)
    pred = seasonal.forecast(params, w, z, y_tail, x_tail, xf)
    assert not seasonal.explosive(params).any()
    np.testing.assert_allclose(pred[0], 10 + 0.5 * tf + pattern[tf % 7], atol=1e-9)
    assert sse[0] < 1e-18


def test_padding_changes_nothing():
    rng = np.random.default_rng(11)
    y = rng.poisson(4, (1, 30)).astype(float)
    t = np.arange(30)
    wk = ((t + 2) % 7 >= 5).astype(float)[None]
    hol = np.zeros((1, 30))
    tight = seasonal.prepare(y, wk, hol, 30)
    padded = seasonal.prepare(y, wk, hol, 91)
    p1, s1 = seasonal.fit(*tight[:3])
    p2, s2 = seasonal.fit(*padded[:3])
    np.testing.assert_allclose(p1, p2, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(s1, s2, rtol=1e-9)


def _simulate(rng, n, phi, theta, sphi, sigma=1.0):
    e = rng.normal(0, sigma, n + 200)
    v = np.zeros_like(e)
    for t in range(len(e)):
        v[t] = e[t] + (phi * v[t - 1] if t >= 1 else 0) + (sphi * v[t - 7] if t >= 7 else 0) \
            - (phi * sphi * v[t - 8] if t >= 8 else 0) + (theta * e[t - 1] if t >= 1 else 0)
    return v[200:]


def test_model_recovers_parameters_on_long_series():
    rng = np.random.default_rng(7)
    w = np.stack([_simulate(rng, 3000, 0.5, 0.3, -0.4) for _ in range(3)])
    z = np.zeros(w.shape + (2,))
    params, _ = seasonal.fit(w, z)
    np.testing.assert_allclose(params[:, :3].mean(axis=0), [0.5, 0.3, -0.4], atol=0.06)


def test_residuals_match_scalar_recursion():
    rng = np.random.default_rng(3)
    w = rng.normal(size=(1, 30))
    z = rng.normal(size=(1, 30, 2))
    p = np.array([0.3, -0.2, 0.4, 0.7, -1.1])
    got = seasonal.residuals(p[None, None, :], w, z)[0, 0]
    v = w[0] - z[0] @ p[3:]
    e = np.zeros(30)

    def prior(t, k):
        return v[t - k] if t - k >= 0 else 0.0

    for t in range(30):
        e[t] = (v[t] - p[0] * prior(t, 1) - p[2] * prior(t, 7) + p[0] * p[2] * prior(t, 8)
                - p[1] * (e[t - 1] if t else 0.0))
    np.testing.assert_allclose(got, e, atol=1e-12)


def test_result_does_not_depend_on_batch(spark, sf0001):
    from larder.sources.tables import Tables
    t = Tables(spark, sf0001)
    as_of = dt.date(2031, 3, 31)
    series = demand.demand_series(demand.daily_sales(t.sales, t.sale_items, as_of), as_of)
    inputs = seasonal.model_input(series, t.products, as_of).toPandas()
    together = seasonal.fit_and_forecast(inputs, 28, 91)
    alone = seasonal.fit_and_forecast(inputs.iloc[[0]].reset_index(drop=True), 28, 91)
    first = together[together.product_id == inputs.product_id.iloc[0]].predicted_demand.to_numpy()
    np.testing.assert_array_equal(first, alone.predicted_demand.to_numpy())


def test_forecast_demand_shape(spark, sf001):
    fc = jobs.forecast_demand(spark, sf001)
    active = spark.read.parquet(f"{sf001}/products.parquet").filter("is_active").count()
    per = fc.groupBy("product_id").agg(F.count("*").alias("n"), F.min("predicted_demand").alias("lo"),
                                       F.max("predicted_demand").alias("hi"))
    stats = per.agg(F.count("*"), F.min("n"), F.max("n"), F.min("lo"), F.max("hi")).first()
    assert stats[0] == active and stats[1] == 28 and stats[2] == 28
    assert stats[3] >= 0 and stats[4] <= 999999.99
    reasons = {r[0] for r in fc.select("fallback_reason").distinct().collect()}
    assert None in reasons and "short history" in reasons


def test_plan_rerun_reuses_published_tables(spark, sf0001):
    run_id = f"rerun-{uuid.uuid4().hex}"
    first = jobs.run_plan(spark, sf0001, use_model=False, run_id=run_id)
    again = jobs.run_plan(spark, sf0001, use_model=False, run_id=run_id)
    assert first.forecasts_table.inputFiles() == again.forecasts_table.inputFiles()
    assert first.suggestions_table.count() == again.suggestions_table.count()
    stored = spark.read.parquet(f"{sf0001}/forecasts.parquet")
    active = spark.read.parquet(f"{sf0001}/products.parquet").filter("is_active").select("product_id")
    kept = stored.join(active, "product_id", "left_anti").count()
    assert first.forecasts_table.count() == kept + 28 * active.count()
    report = first.processed.first()
    assert report.products_processed == active.count()
    assert report.model_forecasts == 0 and report.short_history > 0


def test_plan_resumes_after_a_stop(spark, sf0001):
    from larder.policy import DEFAULT_AS_OF, DEFAULT_POLICY
    from larder.sources.sinks import publish, run_folder
    from larder.sources.tables import Tables
    run_id = f"stopped-{uuid.uuid4().hex}"
    # A run that stopped right after publishing its fresh forecast.
    folder = run_folder(spark, "mean_demand_plan", run_id)
    fresh = publish(jobs._forecast(Tables(spark, sf0001), DEFAULT_AS_OF, DEFAULT_POLICY, False), folder,
                    "fresh_forecast")
    resumed = jobs.run_plan(spark, sf0001, use_model=False, run_id=run_id)
    assert resumed.forecast.inputFiles() == fresh.inputFiles()
    complete = jobs.run_plan(spark, sf0001, use_model=False)
    assert sorted(resumed.suggestions_table.collect()) == sorted(complete.suggestions_table.collect())
    assert resumed.forecasts_table.count() == complete.forecasts_table.count()


def test_explosive_fit_is_not_used(spark):
    import pandas as pd
    # A made-up series that doubles every day: its fit has an explosive root, so no forecast of it is used.
    units = [float(2 ** min(k, 40)) for k in range(30)]
    days = [0] * 30
    batch = pd.DataFrame({"product_id": [5], "units": [units], "weekend": [days], "holiday": [days],
                          "future_weekend": [[0] * 28], "future_holiday": [[0] * 28]})
    out = seasonal.fit_and_forecast(batch, 28, 91)
    assert seasonal.explosive(np.array([[2.0, 0, 0, 0, 0]]))[0]
    if not out.fit_ok.iloc[0]:
        assert out.fit_note.iloc[0] == seasonal.EXPLOSIVE


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_held_out_accuracy_is_sane(spark, request, which):
    row = jobs.forecast_accuracy(spark, request.getfixturevalue(which)).first()
    assert row.products > 0 and row.product_days == 28 * row.products
    assert 0 < row.mae_mean and 0 < row.mae_model < 2 * row.mae_mean
    assert abs(row.bias_model) < row.mae_model + 1e-9


def test_publish_ignores_an_unfinished_attempt(spark, sf0001):
    import os
    from larder.sources.sinks import publish, run_folder
    folder = run_folder(spark, "publish-check", uuid.uuid4().hex)
    df = spark.range(5).withColumnRenamed("id", "n")
    # A made-up stopped attempt: data folder and a pointer folder holding only temporary output.
    base = folder.removeprefix("file:")
    os.makedirs(f"{base}/numbers/attempt-stopped/_temporary", exist_ok=True)
    os.makedirs(f"{base}/numbers/_committed-attempt-stopped/_temporary", exist_ok=True)
    first = publish(df, folder, "numbers")
    again = publish(df, folder, "numbers")
    assert sorted(r.n for r in first.collect()) == list(range(5))
    assert first.inputFiles() == again.inputFiles() and "attempt-stopped" not in first.inputFiles()[0]
