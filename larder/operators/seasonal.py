"""Seasonal demand model: regression on calendar flags with weekly seasonal ARIMA errors.

For each product the daily units y are modelled as

    y[t] = b1 * weekend[t] + b2 * holiday[t] + u[t]
    (1 - phi B)(1 - Phi B^7)(1 - B)(1 - B^7) u[t] = (1 + theta B) e[t]

an ARIMA(1,1,1)(1,1,0) with period 7 and no constant, stationarity and invertibility not enforced. Parameters are
estimated by conditional least squares (zero pre-sample values, Box and Jenkins) with damped Gauss-Newton
(Levenberg-Marquardt) steps, each series stopping once it no longer improves, within a fixed iteration budget. A
coefficient whose differenced regressor is identically
zero (the weekend flag has period 7, so seasonal differencing removes it; the holiday flag when no holiday falls in
the history) cannot be estimated and is held at 0.

The estimator is pure NumPy and vectorized over many series: Spark groups each product's window into one bounded
row (see :mod:`larder.operators.demand`), and :func:`sarimax_forecast` hands Arrow batches of those rows to
``mapInPandas``. Every series is left-padded with zeros to the fixed window length, which under zero pre-sample
values changes nothing in the estimate, so a batch is fitted as one array and a product's result does not depend on
which other products share its batch. A failure is caught per product, and a fit with an autoregressive coefficient
of magnitude 1 or more (exponential extrapolation) is reported as not usable, so the product falls back to its mean.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import date_lit, is_weekend
from larder.operators.demand import holiday_flag, horizon_dates
from larder.policy import DEFAULT_POLICY, Policy

N_ARMA = 3  # phi, theta, Phi
N_PARAMS = N_ARMA + 2  # plus the two regression coefficients
SEASON = 7
ITERATIONS = 40
STEP = 1e-6
TOLERANCE = 1e-10

def difference(x: np.ndarray) -> np.ndarray:
    """(1 - B)(1 - B^7) along the last axis: drops the first 8 points."""
    d = x[..., SEASON:] - x[..., :-SEASON]
    return d[..., 1:] - d[..., :-1]


def residuals(params: np.ndarray, w: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Conditional residuals e[t] for parameter sets ``params`` (..., 5) on differenced data.

    ``w`` is (S, M) differenced units and ``z`` (S, M, 2) differenced regressors; ``params`` is (S, K, 5) and the
    result (S, K, M). Pre-sample values of v and e are zero.
    """
    phi, theta, sphi = params[..., 0], params[..., 1], params[..., 2]
    beta = params[..., 3:]
    v = w[:, None, :] - np.einsum("skj,smj->skm", beta, z)
    s, k, m = v.shape
    e = np.zeros((s, k, m))
    prev_e = np.zeros((s, k))
    for t in range(m):
        ar = phi * v[..., t - 1] if t >= 1 else 0.0
        if t >= SEASON:
            ar = ar + sphi * v[..., t - SEASON]
        if t >= SEASON + 1:
            ar = ar - phi * sphi * v[..., t - SEASON - 1]
        cur = v[..., t] - ar - theta * prev_e
        e[..., t] = cur
        prev_e = cur
    return e


def _start_values(w: np.ndarray, z: np.ndarray, free: np.ndarray) -> np.ndarray:
    s = w.shape[0]
    p = np.zeros((s, N_PARAMS))
    zz = np.einsum("smi,smj->sij", z, z) + np.eye(2) * (~free[:, None, N_ARMA:]) + 1e-12 * np.eye(2)
    zw = np.einsum("smi,sm->si", z, w) * free[:, N_ARMA:]
    p[:, N_ARMA:] = np.linalg.solve(zz, zw[..., None])[..., 0] * free[:, N_ARMA:]
    return p


def fit(w: np.ndarray, z: np.ndarray, observed: np.ndarray | None = None,
        iterations: int = ITERATIONS) -> tuple[np.ndarray, np.ndarray]:
    """Conditional least squares for S differenced series; returns parameters (S, 5) and SSE (S,).

    Series shorter than the array are left-padded with zeros: with zero pre-sample values the padding contributes
    exactly nothing, so one array length serves every series. ``observed`` gives each series' true differenced
    length (default: the full width).
    """
    s, m = w.shape
    observed = np.full(s, m) if observed is None else observed
    free = np.ones((s, N_PARAMS), dtype=bool)
    free[:, N_ARMA:] = np.abs(z).sum(axis=1) > 1e-12
    # Without a full season of differenced data the seasonal AR term is not informed.
    free[:, 2] = observed > SEASON
    with np.errstate(all="ignore"):
        return _levenberg_marquardt(w, z, free, iterations)


def _levenberg_marquardt(w: np.ndarray, z: np.ndarray, free: np.ndarray, iterations: int):
    """Damped Gauss-Newton steps, each series on its own: a series stops once a step no longer lowers its SSE
    by a relative ``TOLERANCE``, and later iterations only work on the series still moving. A series' path never
    depends on the others, so its result does not depend on its batch."""
    s = w.shape[0]
    p = _start_values(w, z, free)
    lam = np.full(s, 1e-3)
    eye = np.eye(N_PARAMS)
    cur = residuals(p[:, None, :], w, z)[:, 0, :]
    sse = np.einsum("sm,sm->s", cur, cur)
    active = np.flatnonzero(sse > 0)
    for _ in range(iterations):
        if not len(active):
            break
        wa, za, fa, pa, ca = w[active], z[active], free[active], p[active], cur[active]
        bumped = pa[:, None, :] + STEP * eye[None, :, :]
        jac = (residuals(bumped, wa, za) - ca[:, None, :]) / STEP  # (S, 5, M)
        jac = np.where(np.isfinite(jac), jac, 0.0) * fa[:, :, None]
        a = np.einsum("sim,sjm->sij", jac, jac)
        g = np.einsum("sim,sm->si", jac, ca)
        diag = np.einsum("sii->si", a)
        damp = lam[active, None, None] * (diag[:, :, None] * eye) + eye * (1e-10 + (~fa)[:, :, None])
        step = -np.linalg.solve(a + damp, g[..., None])[..., 0] * fa
        trial = pa + step
        res = residuals(trial[:, None, :], wa, za)[:, 0, :]
        new_sse = np.einsum("sm,sm->s", res, res)
        old_sse = sse[active]
        better = np.isfinite(new_sse) & (new_sse < old_sse)
        p[active] = np.where(better[:, None], trial, pa)
        cur[active] = np.where(better[:, None], res, ca)
        sse[active] = np.where(better, new_sse, old_sse)
        lam[active] = np.clip(np.where(better, lam[active] / 3.0, lam[active] * 4.0), 1e-12, 1e12)
        settled = (better & (old_sse - new_sse <= TOLERANCE * (1.0 + old_sse))) | (lam[active] >= 1e12)
        active = active[~settled]
    return p, sse


def forecast(params: np.ndarray, w: np.ndarray, z: np.ndarray, y_tail: np.ndarray, x_tail: np.ndarray,
             x_future: np.ndarray) -> np.ndarray:
    """Point forecasts (S, H) from fitted ``params``.

    ``w``/``z`` are the (padded) differenced units and regressors the model was fitted on; ``y_tail``/``x_tail``
    are the last 8 levels of units and regressors; ``x_future`` (S, H, 2) the horizon's regressors. Future
    innovations are 0: the ARMA part runs forward on the differenced errors, which are then integrated back.
    """
    phi, theta, sphi = params[:, 0], params[:, 1], params[:, 2]
    beta = params[:, N_ARMA:]
    v = w - np.einsum("smj,sj->sm", z, beta)
    e = residuals(params[:, None, :], w, z)[:, 0, :]
    horizon = x_future.shape[1]
    lag = SEASON + 1
    u_all = np.concatenate([y_tail - np.einsum("snj,sj->sn", x_tail, beta), np.zeros((len(w), horizon))], axis=1)
    v_all = np.concatenate([v, np.zeros((len(w), horizon))], axis=1)
    m = v.shape[1]
    for h in range(horizon):
        t = m + h
        vt = phi * v_all[:, t - 1] + sphi * v_all[:, t - SEASON] - phi * sphi * v_all[:, t - SEASON - 1]
        if h == 0:
            vt = vt + theta * e[:, -1]
        v_all[:, t] = vt
        i = lag + h
        u_all[:, i] = vt + u_all[:, i - 1] + u_all[:, i - SEASON] - u_all[:, i - SEASON - 1]
    return u_all[:, lag:] + np.einsum("shj,sj->sh", x_future, beta)


def _left_pad(rows: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width) + rows[0].shape[1:])
    for i, r in enumerate(rows):
        if len(r):
            out[i, width - len(r):] = r
    return out


def _differenced_regressors(x: np.ndarray) -> np.ndarray:
    return difference(x.transpose(0, 2, 1)).transpose(0, 2, 1)


def prepare(units, weekend, holiday, width: int):
    """Differenced, left-padded model arrays of a list of series (each at most ``width`` days long)."""
    ys = [np.asarray(u, dtype=float) for u in units]
    xs = [np.stack([np.asarray(a, dtype=float), np.asarray(b, dtype=float)], axis=-1) for a, b in zip(weekend, holiday)]
    ws = [difference(y) for y in ys]
    zs = [_differenced_regressors(x[None])[0] for x in xs]
    lag = SEASON + 1
    m = max(width - lag, lag)  # at least one season of (zero) history before the forecast origin
    return (_left_pad(ws, m), _left_pad(zs, m), np.array([len(w) for w in ws]),
            np.stack([y[-lag:] for y in ys]), np.stack([x[-lag:] for x in xs]))


EXPLOSIVE = "explosive autoregressive root"


def explosive(params: np.ndarray) -> np.ndarray:
    """True where a fitted regular or seasonal AR coefficient has |value| >= 1.

    Such a fit extrapolates exponentially; its forecast is not used, though the estimate itself is unconstrained.
    """
    return (np.abs(params[:, 0]) >= 1.0) | (np.abs(params[:, 2]) >= 1.0)


def _fit_group(group: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts for a group of series and a flag per series for an explosive fit; raises if it cannot be fitted."""
    if int(group["units"].map(len).max()) > width:
        raise ValueError(f"series longer than the {width}-day window")
    w, z, observed, y_tail, x_tail = prepare(group["units"], group["weekend"], group["holiday"], width)
    xf = np.stack([np.stack([np.asarray(a, dtype=float), np.asarray(b, dtype=float)], axis=-1)
                   for a, b in zip(group["future_weekend"], group["future_holiday"])])
    params, _ = fit(w, z, observed)
    with np.errstate(over="ignore", invalid="ignore"):
        return forecast(params, w, z, y_tail, x_tail, xf), explosive(params)


def fit_and_forecast(batch: pd.DataFrame, horizon: int, width: int) -> pd.DataFrame:
    """Fit every series of a pandas batch (one row per product) and return ``horizon`` forecasts each.

    All series are padded to ``width`` days (the look-back window), a constant, so a product's numbers do not
    depend on its batch. If the batch fails, it is retried one product at a time, so a bad series marks only
    itself as failed.
    """
    pids = batch["product_id"].to_numpy()
    if not len(pids):
        return pd.DataFrame({c: [] for c in ("product_id", "step", "predicted_demand", "fit_ok", "fit_note")})
    try:
        pred, wild = _fit_group(batch, width)
        ok = [not x for x in wild]
        notes = [EXPLOSIVE if x else None for x in wild]
    except Exception:
        pred, ok, notes = [], [], []
        for j in range(len(batch)):
            try:
                one, wild = _fit_group(batch.iloc[[j]], width)
                pred.append(one[0])
                ok.append(not wild[0])
                notes.append(EXPLOSIVE if wild[0] else None)
            except Exception as exc:
                pred.append(np.full(horizon, np.nan))
                ok.append(False)
                notes.append(f"{type(exc).__name__}: {exc}"[:200])
        pred = np.array(pred)
    return pd.DataFrame({
        "product_id": np.repeat(pids.astype(np.int64), horizon),
        "step": np.tile(np.arange(1, horizon + 1, dtype=np.int32), len(pids)),
        "predicted_demand": np.asarray(pred, dtype=float).reshape(-1),
        "fit_ok": np.repeat(ok, horizon),
        "fit_note": np.repeat(np.array(notes, dtype=object), horizon)})


def model_input(series: DataFrame, products: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                holidays: DataFrame | None = None) -> DataFrame:
    """Rows for the model: active products with at least ``min_history_days`` days, with calendar arrays."""
    active = products.filter(F.col("is_active")).select("product_id")
    rows = series.join(active, "product_id", "left_semi").filter(F.size("units") >= policy.min_history_days)
    days = F.sequence(F.col("first_day"), date_lit(as_of))
    future = horizon_dates(as_of, policy)
    rows, is_holiday = holiday_flag(rows, holidays)
    return rows.select(
        "product_id",
        F.transform("units", lambda u: u.cast("double")).alias("units"),
        F.transform(days, lambda d: is_weekend(d)).alias("weekend"),
        F.transform(days, lambda d: is_holiday(d)).alias("holiday"),
        F.transform(future, lambda h: is_weekend(h["forecast_date"])).alias("future_weekend"),
        F.transform(future, lambda h: is_holiday(h["forecast_date"])).alias("future_holiday"),
    )


def sarimax_forecast(inputs: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                     partitions: int | None = None) -> DataFrame:
    """Raw model forecasts for every input row: ``horizon_days`` rows per product, NaN where a fit failed.

    The input is small in bytes but heavy in CPU, so it is spread explicitly over ``partitions`` tasks (default:
    the cluster's parallelism); byte-based adaptive coalescing would otherwise pack it into a few tasks.
    """
    spark = inputs.sparkSession
    if partitions is None:
        try:
            partitions = spark.sparkContext.defaultParallelism
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, partitions)
    horizon = policy.horizon_days

    width = policy.lookback_days + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield fit_and_forecast(batch, horizon, width)

    # Partition on a hash of the key, not the key itself: the input is already partitioned by product_id, so a
    # plain repartition would be elided and adaptive execution could then pack every series into one task.
    raw = inputs.repartition(n, F.xxhash64("product_id")).mapInPandas(
        run, "product_id long, step int, predicted_demand double, fit_ok boolean, fit_note string")
    return raw.withColumn("forecast_date", F.date_add(date_lit(as_of), F.col("step"))).select(
        "product_id", "step", "forecast_date", "predicted_demand", "fit_ok", "fit_note")
