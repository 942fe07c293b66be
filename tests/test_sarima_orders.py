"""Seasonal ARIMA fits against dense covariance matrices and plain searches."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerlens.operators import sarima
from ledgerlens.plans.orders import write_order_tables


def simulated(n: int, ar: float, ma: float, sma: float, season: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 400)
    u = e.copy()
    u[1:] += ma * e[:-1]
    u[season:] += sma * e[:-season]
    u[season + 1 :] += ma * sma * e[: -season - 1]
    w = np.zeros_like(u)
    for t in range(1, len(u)):
        w[t] = ar * w[t - 1] + u[t]
    return w[-n:] * 100


def dense_likelihood(w: np.ndarray, params, season: int) -> float:
    """From the covariance matrix of a long moving average."""
    ar, ma, sma = params
    moving = np.zeros(3000)
    for lag, weight in ((0, 1.0), (1, ma), (season, sma), (season + 1, ma * sma)):
        moving[lag] += weight
    psi = np.zeros_like(moving)
    for k in range(len(psi)):
        psi[k] = moving[k] + (ar * psi[k - 1] if k else 0)
    gamma = np.array([psi[: len(psi) - k] @ psi[k:] for k in range(len(w))])
    matrix = gamma[np.abs(np.subtract.outer(np.arange(len(w)), np.arange(len(w))))]
    shocks = w @ np.linalg.solve(matrix, w) / len(w)
    return -0.5 * (len(w) * np.log(2 * np.pi * shocks) + np.linalg.slogdet(matrix)[1] + len(w))


@pytest.mark.parametrize("params", [(0, 0, 0), (0.7, 0, 0), (0, -0.6, 0.4), (-0.5, 0.8, -0.9), (0.9, -1.0, 0.3)])
@pytest.mark.parametrize("season", [4, 52])
def test_likelihood_equals_the_dense_one(params, season):
    w = simulated(90, 0.3, 0.2, 0.1, season, 3)
    value, _ = sarima.likelihoods(w, np.array([params], float), season)
    assert value[0] == pytest.approx(dense_likelihood(w, params, season), rel=1e-9)


@pytest.mark.parametrize("seed", range(4))
def test_no_random_coefficients_are_likelier(seed):
    rng = np.random.default_rng(seed)
    w = simulated(95, *rng.uniform(-0.9, 0.9, 3), 52, seed)
    best, value, _ = sarima.best_coefficients(w, (1, 1, 1), 52)
    others, _ = sarima.likelihoods(w, rng.uniform(-0.999, 0.999, (20_000, 3)), 52)
    near, _ = sarima.likelihoods(w, np.clip(best + rng.normal(0, 0.01, (2000, 3)), -0.9999, 0.9999), 52)
    assert max(others.max(), near.max()) <= value + 1e-4


def test_forecasts_are_conditional_expectations():
    y = np.cumsum(simulated(60, 0.6, 0.3, 0.5, 7, 1))
    params = np.array([0.6, 0.3, 0.5])
    w = np.diff(y)
    gamma = sarima.autocovariances(params[None], 7, len(w) + 5)[0]
    matrix = gamma[np.abs(np.subtract.outer(np.arange(len(w) + 5), np.arange(len(w) + 5)))]
    expected = matrix[len(w) :, : len(w)] @ np.linalg.solve(matrix[: len(w), : len(w)], w)
    assert np.allclose(sarima.forecast(y, params, 7, 5), y[-1] + np.cumsum(expected))


def test_job_chooses_forecasts_and_reports(spark, tmp_path):
    start = dt.date(2023, 1, 1)
    revenue = {
        "walk": 500 + np.cumsum(simulated(40, 0.8, 0, 0, 4, 5)) / 100,
        None: 500 + np.cumsum(simulated(40, 0, -0.7, 0, 4, 6)) / 100,
        "flat": np.full(30, 5.0),
        "new": np.arange(10.0),
    }
    rows = [(c, False, start + dt.timedelta(weeks=k), float(v)) for c, y in revenue.items() for k, v in enumerate(y)]
    series = spark.createDataFrame(rows, "country string, is_total boolean, period date, revenue double")
    orders = [(0, 0, 0), (1, 0, 0), (0, 1, 0)]
    paths = write_order_tables(series, str(tmp_path), orders, holdout=4, horizon=3, level=0.5, season=4)
    tables = {name: spark.read.parquet(path).toPandas() for name, path in paths.items()}
    fits = tables["orders"]
    assert dict(tables["status"].set_index("country")["status"]) == {"walk": "ok", None: "ok", "flat": "constant", "new": "too_short"}
    assert len(fits[fits["status"] == "ok"]) == 6 and fits["chosen"].sum() == 2
    walk = fits[(fits["country"] == "walk") & fits["chosen"]].iloc[0]
    assert (walk.p, walk.q) == (1, 0) and 0.4 < walk.ar < 1 and np.isnan(walk.ma)
    assert walk.aic == fits[fits["country"] == "walk"]["aic"].min()
    ahead = tables["forecasts"].sort_values("step")
    assert ahead.groupby("country", dropna=False)["step"].apply(list).tolist() == [[1, 2, 3], [1, 2, 3]]
    assert (ahead["lower"] < ahead["forecast"]).all() and ahead["period"].min() == start + dt.timedelta(weeks=40)
    assert tables["residuals"].groupby("country", dropna=False).size().tolist() == [39, 39]
