"""Recency, frequency and monetary value per customer, and the scaled
points that the segment models work on."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clip, elapsed_days
from ledgerlens.functions.stats import exact_quantiles
from ledgerlens.session import checkpointed

# Python workers need not have this package installed: its functions travel
# with the Arrow functions that call them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rfm(registered: DataFrame) -> DataFrame:
    """One row per customer: days from the last purchase to the snapshot
    (latest timestamp plus one day), distinct invoices and total revenue.

    ``registered`` holds clean lines with a customer number. The customers'
    sums are written before the snapshot is taken from them, so that the lines
    are cleaned and read once.
    """
    per_customer = checkpointed(
        registered.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("_last"),
            F.count_distinct("invoice").alias("frequency"),
            F.sum("revenue").cast("decimal(38,4)").alias("monetary"),
        )
    )
    snapshot = per_customer.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
    return per_customer.crossJoin(F.broadcast(snapshot)).select(
        "customer_id",
        elapsed_days("_last", "_snapshot").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def winsorize(df: DataFrame, cols: list[str], pct: float = 99.0, suffix: str = "_w") -> DataFrame:
    """Clip each column to its [1 − q, q] linear-interpolation quantiles,
    q = pct / 100, into ``<col><suffix>``; nulls stay null; 100 turns the
    clipping off."""
    if pct >= 100:
        return df.select("*", *[F.col(c).cast("double").alias(c + suffix) for c in cols])
    q = pct / 100.0
    bounds = exact_quantiles(df, {c: [1.0 - q, q] for c in cols})
    out = df.crossJoin(F.broadcast(bounds))
    return out.select(
        *df.columns,
        *[clip(F.col(c).cast("double"), F.col(f"{c}__q0"), F.col(f"{c}__q1")).alias(c + suffix) for c in cols],
    )


def _boxcox_expr(x, lam: float):
    if lam == 0.0:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - F.lit(1.0)) / F.lit(lam)


# Values that are transformed at once; with all λ of a grid they fit a core's cache.
ROWS_AT_ONCE = 512


def _curved(logs: np.ndarray, lambdas: np.ndarray) -> np.ndarray:
    """Box-Cox values of exp(``logs``), with a row per λ."""
    lam = lambdas[:, None]
    return np.where(lam == 0, logs, np.expm1(lam * logs) / np.where(lam == 0, 1.0, lam))


def _curved_variances(logs: DataFrame, grids: dict[str, list[float]]) -> dict[str, list[float]]:
    """Per column of logarithms, the population variance of its Box-Cox values
    for every λ of its grid. Each task adds up its own rows; nulls are left out."""
    lambdas = {c: np.array(grid) for c, grid in grids.items()}

    def run(batches):
        sums = {c: np.zeros((len(grid), 3)) for c, grid in lambdas.items()}
        with np.errstate(all="ignore"):
            for batch in batches:
                for c, grid in lambdas.items():
                    values = batch.column(c).drop_null().to_numpy(zero_copy_only=False)
                    for i in range(0, len(values), ROWS_AT_ONCE):
                        y = _curved(values[i : i + ROWS_AT_ONCE], grid)
                        sums[c] += np.column_stack([np.full(len(y), y.shape[1]), y.sum(axis=1), (y * y).sum(axis=1)])
        for c, found in sums.items():
            columns = [pa.array([c] * len(found)), pa.array(np.arange(len(found)), pa.int32()), *map(pa.array, found.T)]
            yield pa.RecordBatch.from_arrays(columns, ["name", "place", "n", "total", "squares"])

    found = logs.select(*grids).mapInArrow(run, "name string, place int, n double, total double, squares double")
    mean = F.sum("total") / F.sum("n")
    rows = found.groupBy("name", "place").agg((F.sum("squares") / F.sum("n") - mean * mean).alias("variance")).collect()
    at = {(r["name"], r["place"]): r["variance"] for r in rows}
    return {c: [at[c, i] for i in range(len(grid))] for c, grid in grids.items()}


def fit_box_cox_lambdas(
    df: DataFrame,
    cols: list[str],
    lo: float = -5.0,
    hi: float = 5.0,
    points: int = 41,
    tol: float = 1e-6,
) -> dict[str, float | None]:
    """Maximum-likelihood Box-Cox λ per column, searched in [lo, hi].

    Dividing x by its geometric mean turns the likelihood into the
    population variance of the transformed values, which is unimodal in λ.
    Each round evaluates ``points`` values of λ for every column in one
    aggregate pass and narrows the bracket around the best; the driver
    holds only the λ values. A constant column gets ``None``. Inputs must
    be positive.
    """
    stats = df.agg(
        *[F.avg(F.log(F.col(c))).alias(f"{c}__lg") for c in cols],
        *[F.min(c).alias(f"{c}__min") for c in cols],
        *[F.max(c).alias(f"{c}__max") for c in cols],
    ).first()
    active = [c for c in cols if stats[f"{c}__min"] is not None and stats[f"{c}__min"] != stats[f"{c}__max"]]
    result: dict[str, float | None] = {c: None for c in cols}
    if not active:
        return result
    logs = df.select(*[(F.log(F.col(c)) - F.lit(stats[f"{c}__lg"])).alias(c) for c in active])
    brackets = {c: (lo, hi) for c in active}
    best: dict[str, float] = {}
    while True:
        grids = {}
        for c in active:
            a, b = brackets[c]
            grids[c] = [a + (b - a) * i / (points - 1) for i in range(points)]
        variances = _curved_variances(logs, grids)
        done = True
        for c in active:
            vals = [v if math.isfinite(v) else math.inf for v in variances[c]]
            k = min(range(points), key=lambda i: vals[i])
            best[c] = grids[c][k]
            step = grids[c][1] - grids[c][0]
            brackets[c] = (max(lo, best[c] - step), min(hi, best[c] + step))
            if step > tol:
                done = False
        if done:
            break
    result.update(best)
    return result


def box_cox(df: DataFrame, cols: dict[str, str], lambdas: dict[str, float | None], shifts: dict[str, float] | None = None) -> DataFrame:
    """Apply y = (x^λ − 1)/λ (ln x at λ = 0) to ``x = col + shift``; a
    column whose λ is ``None`` (constant input) becomes 0. ``cols`` maps an
    input column to its output column."""
    shifts = shifts or {}
    out = []
    for c, name in cols.items():
        lam = lambdas.get(c)
        x = F.col(c) + F.lit(shifts.get(c, 0.0))
        if lam is None:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(name))
        else:
            out.append(_boxcox_expr(x, lam).alias(name))
    return df.select("*", *out)


def standardize(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Population z-scores, dividing by 1 where the deviation is 0."""
    stats = df.agg(
        *[F.avg(c).alias(f"{c}__mu") for c in cols],
        *[F.stddev_pop(c).alias(f"{c}__sd") for c in cols],
    )
    joined = df.crossJoin(F.broadcast(stats))
    return joined.select(
        *df.columns,
        *[
            ((F.col(c) - F.col(f"{c}__mu")) / F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd"))).alias(z)
            for c, z in cols.items()
        ],
    )


def rfm_points(rfm_table: DataFrame, pct: float = 99.0) -> DataFrame:
    """Model-ready points: winsorised R, F, M; Box-Cox of recency + 1,
    frequency and monetary with fitted λ; population z-scores. The table is
    read twice, so pass one that is already written."""
    base = rfm_table.select(
        "customer_id",
        F.col("recency").cast("double").alias("recency"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )
    w = winsorize(base, ["recency", "frequency", "monetary"], pct).select(
        "customer_id", "recency_w", "frequency_w", "monetary_w"
    )
    w = w.withColumn("_xr", F.col("recency_w") + F.lit(1.0)).withColumn("_xf", F.col("frequency_w")).withColumn(
        "_xm", F.col("monetary_w")
    )
    w = checkpointed(w)
    lambdas = fit_box_cox_lambdas(w, ["_xr", "_xf", "_xm"])
    t = box_cox(w, {"_xr": "_yr", "_xf": "_yf", "_xm": "_ym"}, lambdas)
    z = standardize(t, {"_yr": "r_z", "_yf": "f_z", "_ym": "m_z"})
    return z.select(
        "customer_id",
        "recency_w",
        "frequency_w",
        "monetary_w",
        F.lit(lambdas["_xr"]).cast("double").alias("lambda_r"),
        F.lit(lambdas["_xf"]).cast("double").alias("lambda_f"),
        F.lit(lambdas["_xm"]).cast("double").alias("lambda_m"),
        "r_z",
        "f_z",
        "m_z",
    )
