"""Seasonal ARIMA fits of several orders by exact likelihood.

The differences w of a series follow (1 − ar·B) w = (1 + ma·B)(1 + sma·B^s) ε.
For given coefficients their autocovariances are known in closed form, and the
Durbin-Levinson recursion turns these into one-step predictions, their errors
and the exact Gaussian likelihood. Many coefficient sets go through the
recursion together, so a fit is a search over a grid, narrowed around several
best points at once.

A series is short (one value per week of history), so each pair of series and
order is one group of rows and one fit; Spark spreads these over the tasks.
"""

from __future__ import annotations

import math
import sys
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Python workers need not have this package installed: its functions travel
# with the pandas functions that call them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS = tuple(product((0, 1), repeat=3))
MIN_PERIODS = 8

#: The likelihood of a stationary process ends where ar reaches 1; that of a moving average does not.
MOST = np.array([0.9999, 1.0, 1.0])
STARTS = 6


def autocovariances(params: np.ndarray, season: int, n: int) -> np.ndarray:
    """Of lags 0 to n − 1, for shocks of variance 1; one row per (ar, ma, sma)."""
    ar, ma, sma = params.T[:, :, None]
    lags = np.arange(n)
    total = np.zeros((len(params), n))
    near = {-1: ma, 0: 1 + ma**2, 1: ma}
    seasonal = {-season: sma, 0: 1 + sma**2, season: sma}
    for (i, x), (j, y) in product(near.items(), seasonal.items()):
        total += x * y * ar ** np.abs(lags - i - j)
    return total / (1 - ar**2)


def predictions(w: np.ndarray, covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Predictions of each value from those before it, and their variances.

    Values beyond the end of ``w`` are predicted from the predictions before
    them, which makes them conditional expectations given all of ``w``.
    """
    sets, n = covariances.shape
    x = np.zeros((sets, n))
    x[:, : len(w)] = w
    weights, variance = np.zeros((sets, n)), covariances[:, 0].copy()
    expected, variances = np.zeros((sets, n)), np.empty((sets, n))
    variances[:, 0] = variance
    for t in range(1, n):
        old = weights[:, : t - 1]
        last = (covariances[:, t] - (old * covariances[:, t - 1 : 0 : -1]).sum(axis=1)) / variance
        weights[:, : t - 1] = old - last[:, None] * old[:, ::-1]
        weights[:, t - 1] = last
        variance = variance * (1 - last**2)
        variances[:, t] = variance
        expected[:, t] = (weights[:, :t] * x[:, t - 1 :: -1]).sum(axis=1)
        if t >= len(w):
            x[:, t] = expected[:, t]
    return expected, variances


def likelihoods(w: np.ndarray, params: np.ndarray, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact log-likelihood of each set of coefficients at its best shock
    variance, and that variance."""
    with np.errstate(all="ignore"):
        expected, variances = predictions(w, autocovariances(params, season, len(w)))
        shocks = ((w - expected) ** 2 / variances).mean(axis=1)
        value = -0.5 * (len(w) * (math.log(2 * math.pi) + 1 + np.log(shocks)) + np.log(variances).sum(axis=1))
    return np.where(np.isfinite(value), value, -np.inf), shocks


def best_coefficients(w: np.ndarray, order: tuple[int, int, int], season: int) -> tuple[np.ndarray, float, float]:
    """(ar, ma, sma) of greatest likelihood, with the log-likelihood and the
    shock variance. Coefficients that the order lacks are 0, and so is the
    seasonal one of a series without two values a season apart."""
    free = np.array(order, bool) & [True, True, len(w) > season]
    grid = np.array(list(product(*[np.linspace(-0.9, 0.9, 7) if f else [0.0] for f in free])))
    grid = np.vstack([np.zeros(3), grid])
    value, _ = likelihoods(w, grid, season)
    top = np.argsort(-value, kind="stable")[:STARTS]
    centres, value = grid[top], value[top]
    moves = np.array(list(product(*[(-1, 0, 1) if f else (0,) for f in free])), float)
    steps = np.full(len(centres), 0.15)
    while (steps > 1e-7).any() and free.any():
        tried = np.clip(centres[:, None] + steps[:, None, None] * moves, -MOST, MOST)
        found = likelihoods(w, tried.reshape(-1, 3), season)[0].reshape(len(centres), -1)
        at = found.argmax(axis=1)
        better = found.max(axis=1) > value + 1e-9
        centres = np.where(better[:, None], tried[np.arange(len(centres)), at], centres)
        value = np.where(better, found.max(axis=1), value)
        steps = np.where(better, np.minimum(2 * steps, 0.15), steps / 2)
    best = centres[[value.argmax()]]
    value, shocks = likelihoods(w, best, season)
    return best[0], float(value[0]), float(shocks[0])


def forecast(y: np.ndarray, params: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Conditional expectations of the next values of a series."""
    w = np.diff(y)
    expected, _ = predictions(w, autocovariances(params[None], season, len(w) + horizon))
    return y[-1] + np.cumsum(expected[0, len(w) :])


def forecast_deviations(params: np.ndarray, shocks: float, season: int, horizon: int) -> np.ndarray:
    """Standard deviations of forecasts 1 to ``horizon`` steps ahead."""
    ar, ma, sma = params
    moving = np.zeros(horizon + season + 2)
    for lag, weight in ((0, 1.0), (1, ma), (season, sma), (season + 1, ma * sma)):
        moving[lag] += weight
    effect = np.zeros(horizon)
    for step in range(horizon):
        effect[step] = moving[step] + (ar * effect[step - 1] if step else 0.0)
    return np.sqrt(shocks * np.cumsum(np.cumsum(effect) ** 2))


def errors_of(actual: np.ndarray, expected: np.ndarray) -> tuple[float | None, float | None]:
    """Mean absolute percentage error (over actual values that aren't 0) and
    root mean squared error; null without values."""
    if not len(actual):
        return None, None
    gap, counted = np.abs(actual - expected), np.abs(actual) >= 1e-9
    percent = 100 * float(np.mean(gap[counted] / np.abs(actual[counted]))) if counted.any() else None
    return percent, float(np.sqrt(np.mean(gap**2)))


def slices(spark: SparkSession) -> int:
    """Fits are slow and their rows few: without a number, Spark would put
    most of them into one task for their small size."""
    return 4 * spark.sparkContext.defaultParallelism


def order_fits(split: DataFrame, keys: list[str], orders=ORDERS, season: int = 52) -> DataFrame:
    """Each order fitted to the train part of every series and tried on its
    test part (``part`` is 'train' or 'test'); ``chosen`` marks a series' order
    with the lowest AIC, of equals the smallest.

    A series with fewer than eight train periods, or equal ones only, has one row whose
    ``status`` says so, and a fit that fails has the status 'failed'.
    """
    names = ["p", "q", "seasonal_q"]
    results = ["ar", "ma", "sma", "log_likelihood", "aic", "mape", "rmse", "status"]
    spark = split.sparkSession
    orders_table = spark.createDataFrame([tuple(map(int, o)) for o in orders], "p int, q int, seasonal_q int")
    rows = split.select(*keys, "period", "part", F.col("revenue").cast("double").alias("revenue"))
    in_train = F.when(F.col("part") == "train", F.col("revenue"))
    known = rows.groupBy(*keys).agg(
        F.when(F.count(in_train) < MIN_PERIODS, "too_short").when(F.min(in_train) == F.max(in_train), "constant").alias("reason"),
        F.sort_array(F.collect_list(F.struct("period", "part", "revenue"))).alias("history"),
    )

    def run(batches):
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                order = (row.p, row.q, row.seasonal_q)
                y = np.array([x["revenue"] for x in row.history])
                n = sum(x["part"] == "train" for x in row.history)
                try:
                    params, value, _ = best_coefficients(np.diff(y[:n]), order, season)
                    tried = forecast(y[:n], params, season, len(y) - n) if len(y) > n else y[n:]
                    aic = 2 * (sum(order) + 1) - 2 * value
                    shown = [float(c) if used else None for c, used in zip(params, order, strict=True)]
                    found.append((*shown, value, aic, *errors_of(y[n:], tried), "ok"))
                except (ArithmeticError, ValueError, np.linalg.LinAlgError):
                    found.append((*[None] * 7, "failed"))
            yield pd.concat([batch[[*keys, *names]], pd.DataFrame(found, columns=results, index=batch.index)], axis=1)

    types = {f.name: f.dataType.simpleString() for f in split.schema}
    schema = ", ".join(
        [f"{k} {types[k]}" for k in keys]
        + [f"{n} int" for n in names]
        + [f"{r} {'string' if r == 'status' else 'double'}" for r in results]
    )
    wanted = known.filter("reason IS NULL").drop("reason").crossJoin(F.broadcast(orders_table))
    fits = wanted.repartition(slices(spark), *keys, *names).mapInPandas(run, schema)
    missing = known.filter("reason IS NOT NULL").select(*keys, F.col("reason").alias("status"))
    best = Window.partitionBy(*keys).orderBy(F.col("aic").asc_nulls_last(), *names)
    ranked = fits.withColumn("chosen", (F.row_number().over(best) == 1) & F.col("aic").isNotNull())
    return ranked.unionByName(missing.withColumn("chosen", F.lit(False)), allowMissingColumns=True)


def refits(series: DataFrame, chosen: DataFrame, keys: list[str], season: int, horizon: int, level: float) -> DataFrame:
    """The chosen order of each series fitted to all its weeks: one row per
    past week with the one-step ``residual``, and one per coming week (``step``
    1 to ``horizon``) with forecast and interval."""
    width = NormalDist().inv_cdf(0.5 + level / 2)
    types = {f.name: f.dataType.simpleString() for f in series.schema}
    columns = [*keys, "period", "step", "forecast", "lower", "upper", "residual"]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("period")
        y, first = group["revenue"].to_numpy(float), group.iloc[0]
        w = np.diff(y)
        params, _, shocks = best_coefficients(w, (first.p, first.q, first.seasonal_q), season)
        expected, _ = predictions(w, autocovariances(params[None], season, len(w)))
        ahead = forecast(y, params, season, horizon)
        half = width * forecast_deviations(params, shocks, season, horizon)
        coming = [(pd.Timestamp(group["period"].iloc[-1]) + pd.Timedelta(weeks=k + 1)).date() for k in range(horizon)]
        past = pd.DataFrame({"period": group["period"].iloc[1:].to_numpy(), "residual": w - expected[0]})
        future = {"period": coming, "step": range(1, horizon + 1), "forecast": ahead, "lower": ahead - half, "upper": ahead + half}
        found = pd.concat([past, pd.DataFrame(future)], ignore_index=True).astype({"step": "Int32"})
        for key in keys:
            found[key] = first[key]
        return found[columns]

    known = [F.col(k).eqNullSafe(F.col(f"chosen_{k}")) for k in keys]
    orders = chosen.select(*[F.col(k).alias(f"chosen_{k}") for k in keys], "p", "q", "seasonal_q")
    rows = series.select(*keys, "period", F.col("revenue").cast("double").alias("revenue")).join(orders, known)
    schema = ", ".join(
        [f"{k} {types[k]}" for k in keys]
        + ["period date", "step int", "forecast double", "lower double", "upper double", "residual double"]
    )
    dealt = rows.drop(*[f"chosen_{k}" for k in keys]).repartition(slices(series.sparkSession), *keys)
    return dealt.groupBy(*keys).applyInPandas(run, schema)
