"""Customer lifetime value: weekly purchase summaries, the BG/NBD purchase
model and the Gamma-Gamma spend model (Fader, Hardie and Lee 2005), and
discounted CLV.

Model formulas are Spark column expressions. Fits keep only parameters on
the driver: every likelihood evaluation is an aggregate over the customers
(or over distinct (x, t_x, T) triples with their counts), and each
optimiser step evaluates all its probe points in one job.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import elapsed_days, lgamma, week_index
from ledgerlens.functions.stats import exact_quantiles
from ledgerlens.session import checkpointed

# Python workers need not have this package installed: the series helper
# travels with the pandas function that calls it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEKS_PER_MONTH = 4.345


def clv_summary(registered: DataFrame, end: DataFrame | None = None) -> DataFrame:
    """Per customer, in Monday-to-Sunday weeks: repeat purchase weeks
    (frequency), weeks from first to last purchase (recency), weeks from
    first purchase to the end (age) and mean revenue of the repeat weeks.

    ``end``, one row with the column ``end``, defaults to the latest
    timestamp of the lines.
    """
    weekly = registered.groupBy("customer_id", week_index("invoice_ts").alias("week")).agg(F.sum("revenue").cast("double").alias("rev"))
    per = weekly.groupBy("customer_id").agg(
        F.min("week").alias("_first"),
        F.max("week").alias("_last"),
        F.count(F.lit(1)).alias("_weeks"),
        F.sum("rev").alias("_total"),
        F.min_by("rev", "week").alias("_first_rev"),
    )
    if end is None:
        end = registered.agg(F.max("invoice_ts").alias("end"))
    j = per.crossJoin(F.broadcast(end.select(week_index("end").alias("_end_week"))))
    freq = (F.col("_weeks") - 1).cast("bigint")
    return j.select(
        "customer_id",
        freq.alias("frequency"),
        (F.col("_last") - F.col("_first")).cast("double").alias("recency"),
        (F.col("_end_week") - F.col("_first")).cast("double").alias("age"),
        F.when(freq > 0, (F.col("_total") - F.col("_first_rev")) / freq).otherwise(F.lit(0.0)).alias("monetary_value"),
    )


# ---------------------------------------------------------------- formulas

def bgnbd_loglik(r, alpha, a, b, x, tx, T) -> Column:
    """Individual BG/NBD log-likelihood (log-sum-exp form)."""
    x = x.cast("double")
    head = lgamma(r + x) - lgamma(r) + r * F.log(alpha) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    t1 = -(r + x) * F.log(alpha + T)
    t2 = F.log(a) - F.log(b + x - 1) - (r + x) * F.log(alpha + tx)
    hi = F.when(x > 0, F.greatest(t1, t2)).otherwise(t1)
    tail = F.when(x > 0, hi + F.log(F.exp(t1 - hi) + F.exp(t2 - hi))).otherwise(t1)
    return head + tail


def prob_alive(r, alpha, a, b, x, tx, T) -> Column:
    x = x.cast("double")
    odds = a / (b + x - 1) * F.pow((alpha + T) / (alpha + tx), r + x)
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + odds)).otherwise(F.lit(1.0))


def _hyp2f1_series(A: np.ndarray, B: np.ndarray, C: np.ndarray, z: np.ndarray, tol: float = 1e-16, max_terms: int = 1_000_000) -> np.ndarray:
    total = np.ones_like(z)
    term = np.ones_like(z)
    live = z > 0
    j = 0
    while live.any() and j < max_terms:
        term = np.where(live, term * (A + j) * (B + j) / ((C + j) * (j + 1)) * z, 0.0)
        total = total + term
        j += 1
        if j % 8 == 0:
            live = live & (np.abs(term) > tol * np.abs(total))
    return total


def _hyp2f1_values(A: pd.Series, B: pd.Series, C: pd.Series, z: pd.Series) -> pd.Series:
    return pd.Series(_hyp2f1_series(A.to_numpy(float), B.to_numpy(float), C.to_numpy(float), z.to_numpy(float)))


_UDFS: dict[str, object] = {}


def _hyp2f1_batch(*cols: Column) -> Column:
    if "hyp2f1" not in _UDFS:
        _UDFS["hyp2f1"] = F.pandas_udf(_hyp2f1_values, "double")
    return _UDFS["hyp2f1"](*cols)


def hyp2f1(A: Column, B: Column, C: Column, z: Column) -> Column:
    """Gauss hypergeometric series Σ u_j, u_{j+1} = u_j (A+j)(B+j)/((C+j)(j+1)) z,
    for 0 ≤ z < 1, summed until the terms no longer change the total.

    The series has a data-dependent length, which Spark SQL can only run
    as an interpreted higher-order function; it is summed instead for a
    whole Arrow batch at a time with NumPy."""
    return F.when(z <= 0, F.lit(1.0)).otherwise(_hyp2f1_batch(A, B, C, z))


def expected_purchases(r, alpha, a, b, x, tx, T, t) -> Column:
    """Conditional expected purchases in the next t weeks (Euler-transformed
    hypergeometric form, finite for large x)."""
    x = x.cast("double")
    z = t / (alpha + T + t)
    f = hyp2f1(a + b - 1 - r, a - 1, a + b + x - 1, z)
    body = (a + b + x - 1) / (a - 1) * (F.lit(1.0) - F.pow(F.lit(1.0) - z, a - 1) * f)
    return F.when(t <= 0, F.lit(0.0)).otherwise(prob_alive(r, alpha, a, b, x, tx, T) * body)


def gg_loglik(p, q, v, x, m) -> Column:
    x = x.cast("double")
    return (
        lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * F.log(v) + (p * x - 1) * F.log(m) + p * x * F.log(x)
        - (p * x + q) * F.log(v + x * m)
    )


def expected_spend(p, q, v, x, m) -> Column:
    x = x.cast("double")
    return p * (v + x * m) / (p * x + q - 1)


def monthly_discount(annual_rate: float) -> float:
    return (1.0 + annual_rate) ** (1.0 / 12.0) - 1.0


def discounted_purchase_factor(r, alpha, a, b, x, tx, T, months: int = 3, annual_rate: float = 0.035) -> Column:
    """Σ_i (E[Y(4.345 i)] − E[Y(4.345 (i−1))]) / (1 + d)^i for i = 1 … months."""
    d = monthly_discount(annual_rate)
    ey = [expected_purchases(r, alpha, a, b, x, tx, T, F.lit(WEEKS_PER_MONTH * i)) for i in range(months + 1)]
    total = F.lit(0.0)
    for i in range(1, months + 1):
        total = total + (ey[i] - ey[i - 1]) / F.lit((1.0 + d) ** i)
    return total


# -------------------------------------------------------------- optimiser

def _maximise(evaluate, theta0: np.ndarray, lo: float = -12.0, hi: float = 12.0, max_iter: int = 60, h: float = 1e-4):
    """Levenberg-Marquardt ascent on log-parameters. ``evaluate`` takes a
    list of parameter vectors and returns their objective values from one
    Spark job. Returns (theta, value, converged)."""
    d = len(theta0)
    theta = np.clip(np.asarray(theta0, float), lo, hi)
    lam = 1e-3
    f0 = None
    converged = False
    for _ in range(max_iter):
        pts = [theta.copy()]
        for i in range(d):
            for s in (1, -1):
                p = theta.copy()
                p[i] += s * h
                pts.append(p)
        pairs = []
        for i in range(d):
            for j in range(i + 1, d):
                for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                    p = theta.copy()
                    p[i] += si * h
                    p[j] += sj * h
                    pts.append(p)
                pairs.append((i, j))
        vals = evaluate(pts)
        f0 = vals[0]
        g = np.zeros(d)
        H = np.zeros((d, d))
        for i in range(d):
            fp, fm = vals[1 + 2 * i], vals[2 + 2 * i]
            g[i] = (fp - fm) / (2 * h)
            H[i, i] = (fp - 2 * f0 + fm) / (h * h)
        k = 1 + 2 * d
        for i, j in pairs:
            fpp, fpm, fmp, fmm = vals[k : k + 4]
            H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
            k += 4
        scale = max(1.0, float(np.max(np.abs(np.diag(H)))))
        trials = []
        for mult in (1e-4, 1e-2, 1.0, 1e2, 1e4):
            m = -H + lam * mult * scale * np.eye(d)
            try:
                step = np.linalg.solve(m, g)
            except np.linalg.LinAlgError:
                continue
            norm = np.linalg.norm(step)
            if norm > 2.0:
                step = step * (2.0 / norm)
            trials.append(np.clip(theta + step, lo, hi))
        tv = evaluate(trials) if trials else []
        best = int(np.argmax(tv)) if tv else -1
        if best >= 0 and np.isfinite(tv[best]) and tv[best] > f0:
            improvement = tv[best] - f0
            moved = np.max(np.abs(trials[best] - theta))
            theta, f0 = trials[best], tv[best]
            lam = max(lam / 10.0, 1e-9)
            if improvement < 1e-10 * max(1.0, abs(f0)) and moved < 1e-7:
                converged = True
                break
        else:
            lam *= 100.0
            if np.linalg.norm(g) < 1e-6 * max(1.0, abs(f0)) or lam > 1e12:
                converged = np.linalg.norm(g) < 1e-3 * max(1.0, abs(f0))
                break
    return theta, f0, converged


def _batch_eval(data: DataFrame, names: list[str], loglik, weight: str | None, penalty: float):
    spark = data.sparkSession

    def evaluate(points):
        rows = [(i, *[float(math.exp(t)) for t in p]) for i, p in enumerate(points)]
        cand = spark.createDataFrame(rows, ["_cid", *names])
        ll = loglik(*[F.col(n) for n in names])
        w = F.col(weight) if weight else F.lit(1.0)
        out = data.crossJoin(F.broadcast(cand)).groupBy("_cid").agg(F.sum(ll * w).alias("ll")).collect()
        got = {r["_cid"]: (r["ll"] if r["ll"] is not None and math.isfinite(r["ll"]) else -math.inf) for r in out}
        return [got.get(i, -math.inf) - penalty * float(np.sum(np.square(p))) for i, p in enumerate(points)]

    return evaluate


def fit_bgnbd(summary: DataFrame, penalty: float = 1e-4, start: tuple[float, ...] = (0.5, 10.0, 0.8, 2.5)) -> dict:
    """Maximum-likelihood BG/NBD parameters on rows with frequency > 0.

    Customers are first reduced to distinct (x, t_x, T) with counts; in
    weeks these are bounded by the data span, not by the number of
    customers. Returns r, alpha, a, b, n, the unpenalised log-likelihood
    and whether the optimiser converged.
    """
    rep = summary.filter(F.col("frequency") > 0)
    triples = checkpointed(
        rep.groupBy(F.col("frequency").cast("double").alias("x"), F.col("recency").alias("tx"), F.col("age").alias("T")).agg(
            F.count(F.lit(1)).cast("double").alias("_w")
        )
    )
    n = int(triples.agg(F.sum("_w")).first()[0] or 0)
    names = ["r", "alpha", "a", "b"]

    def ll(r, al, a, b):
        return bgnbd_loglik(r, al, a, b, F.col("x"), F.col("tx"), F.col("T"))

    evaluate = _batch_eval(triples, names, ll, "_w", penalty)
    theta, _, conv = _maximise(evaluate, np.log(np.array(start)))
    params = dict(zip(names, np.exp(theta).tolist()))
    if abs(params["a"] - 1.0) < 1e-6:
        params["a"] = 1.0 + 1e-6
    exact = _batch_eval(triples, names, ll, "_w", 0.0)([np.log([params[k] for k in names])])[0]
    return {**params, "n": n, "log_likelihood": exact, "converged": bool(conv)}


def fit_gamma_gamma(population: DataFrame, penalty: float = 1e-4, start: tuple[float, float] = (2.0, 3.0)) -> dict:
    """Maximum-likelihood Gamma-Gamma parameters p, q, v on (x, m) rows
    (x = frequency > 0, m = monetary value > 0)."""
    data = checkpointed(population.select(F.col("frequency").cast("double").alias("x"), F.col("m").cast("double").alias("m")))
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg("m").alias("mu")).first()
    n = int(stats["n"] or 0)
    names = ["p", "q", "v"]

    def ll(p, q, v):
        return gg_loglik(p, q, v, F.col("x"), F.col("m"))

    evaluate = _batch_eval(data, names, ll, None, penalty)
    v0 = float(stats["mu"] or 1.0)
    theta, _, conv = _maximise(evaluate, np.log(np.array([start[0], start[1], max(v0, 1e-3)])))
    params = dict(zip(names, np.exp(theta).tolist()))
    exact = _batch_eval(data, names, ll, None, 0.0)([np.log([params[k] for k in names])])[0]
    return {**params, "n": n, "log_likelihood": exact, "converged": bool(conv)}


# ------------------------------------------------------------------ scoring

def params_frame(spark, params: dict) -> DataFrame:
    keys = ["r", "alpha", "a", "b", "p", "q", "v"]
    return spark.createDataFrame([tuple(float(params[k]) for k in keys)], keys)


HISTORY = ["frequency", "recency", "age"]


def modelled_customers(summary: DataFrame, cap_q: float = 0.99) -> DataFrame:
    """Customers with repeat purchases, and ``_m``, their mean spend capped
    at its ``cap_q`` quantile over them."""
    modelled = summary.filter(F.col("frequency") > 0)
    cap = exact_quantiles(modelled, {"monetary_value": [cap_q]}).select(F.col("monetary_value__q0").alias("_cap"))
    return modelled.crossJoin(F.broadcast(cap)).withColumn("_m", F.least("monetary_value", "_cap")).drop("_cap")


def purchase_terms(modelled: DataFrame, params: DataFrame, months: int, annual_rate: float) -> DataFrame:
    """What depends on a customer's purchase history alone: predicted
    purchases, P(alive) and the discounted purchase factor ``_disc``, once per
    distinct (x, t_x, T) and row of ``params``, with its p, q and v.

    ``params`` (r, alpha, a, b, p, q, v) has a fixed size and is broadcast.
    """
    triples = modelled.select(*HISTORY).distinct().crossJoin(F.broadcast(params))
    P = {k: F.col(k) for k in ["r", "alpha", "a", "b"]}
    x, tx, T = F.col("frequency"), F.col("recency"), F.col("age")
    d = monthly_discount(annual_rate)
    ey = triples.select(
        *HISTORY,
        "p",
        "q",
        "v",
        prob_alive(P["r"], P["alpha"], P["a"], P["b"], x, tx, T).alias("prob_alive"),
        *[
            expected_purchases(P["r"], P["alpha"], P["a"], P["b"], x, tx, T, F.lit(WEEKS_PER_MONTH * i)).alias(f"_ey{i}")
            for i in range(1, months + 1)
        ],
    )
    disc = F.lit(0.0)
    for i in range(1, months + 1):
        prev = F.col(f"_ey{i - 1}") if i > 1 else F.lit(0.0)
        disc = disc + (F.col(f"_ey{i}") - prev) / F.lit((1.0 + d) ** i)
    return ey.select(
        *HISTORY, "p", "q", "v", F.col(f"_ey{months}").alias("predicted_purchases"), "prob_alive", disc.alias("_disc")
    )


def score_clv(summary: DataFrame, params: DataFrame, months: int = 3, annual_rate: float = 0.035) -> DataFrame:
    """Predicted purchases, P(alive), expected spend and discounted CLV of
    modelled customers for the single row of ``params``."""
    modelled = modelled_customers(summary)
    scored = modelled.join(purchase_terms(modelled, params, months, annual_rate), HISTORY)
    aov = expected_spend(F.col("p"), F.col("q"), F.col("v"), F.col("frequency"), F.col("_m"))
    return scored.select(
        "customer_id",
        "predicted_purchases",
        "prob_alive",
        aov.alias("expected_aov"),
        F.greatest(aov * F.col("_disc"), F.lit(0.0)).alias("clv"),
    )


def clv_table(summary: DataFrame, params: DataFrame, months: int = 3, annual_rate: float = 0.035) -> DataFrame:
    """Predictions attached to all customers; unmodelled customers get
    null purchases and P(alive) and 0 spend and CLV."""
    pred = score_clv(summary, params, months, annual_rate)
    j = summary.join(pred, "customer_id", "left")
    return j.select(
        "customer_id",
        "frequency",
        "recency",
        "age",
        "monetary_value",
        "predicted_purchases",
        "prob_alive",
        F.coalesce(F.col("expected_aov"), F.lit(0.0)).alias("expected_aov"),
        F.coalesce(F.col("clv"), F.lit(0.0)).alias("clv"),
    )


def clv_intervals(summary: DataFrame, draws: DataFrame, months: int = 3, annual_rate: float = 0.035) -> DataFrame:
    """Per-customer 5th and 95th percentile of CLV over parameter draws,
    floored at 0; 0 for unmodelled customers. Customers with the same
    purchase history share one array of draws, and the percentiles are taken
    within the customer's row."""
    modelled = modelled_customers(summary)
    terms = purchase_terms(modelled, draws.select("r", "alpha", "a", "b", "p", "q", "v"), months, annual_rate)
    shared = terms.groupBy(*HISTORY).agg(F.collect_list(F.struct("p", "q", "v", "_disc")).alias("_draws"))
    values = F.transform(
        "_draws",
        lambda d: F.greatest(expected_spend(d["p"], d["q"], d["v"], F.col("frequency"), F.col("_m")) * d["_disc"], F.lit(0.0)),
    )
    ordered = modelled.join(shared, HISTORY).select("customer_id", F.sort_array(values).alias("_clv"))
    bounds = ordered.select("customer_id", *[quantile_of(F.col("_clv"), q).alias(c) for c, q in (("_low", 0.05), ("_high", 0.95))])
    return summary.select("customer_id").join(bounds, "customer_id", "left").select(
        "customer_id",
        F.coalesce("_low", F.lit(0.0)).alias("clv_p05"),
        F.coalesce("_high", F.lit(0.0)).alias("clv_p95"),
    )


def quantile_of(ordered: Column, q: float) -> Column:
    """Linearly interpolated quantile of a sorted array."""
    at = (F.size(ordered) - 1) * F.lit(q)
    low = F.get(ordered, F.floor(at).cast("int"))
    return low + (F.get(ordered, F.ceil(at).cast("int")) - low) * (at - F.floor(at))


def calibration_holdout(registered: DataFrame, fraction: float = 0.75) -> DataFrame:
    """Split each customer's history at ``fraction`` of the data span:
    calibration summary up to ``cal_end`` and distinct purchase weeks after."""
    bounds = registered.agg(F.min("invoice_ts").alias("_first"), F.max("invoice_ts").alias("_last"))
    bounds = bounds.select(
        "_last",
        (F.col("_first") + F.make_dt_interval(F.floor(elapsed_days("_first", "_last") * F.lit(fraction)).cast("int"))).alias("_cal_end"),
    )
    b = F.broadcast(bounds)
    lines = registered.crossJoin(b)
    cal = clv_summary(lines.filter(F.col("invoice_ts") <= F.col("_cal_end")), bounds.select(F.col("_cal_end").alias("end")))
    test = (
        lines.filter(F.col("invoice_ts") > F.col("_cal_end"))
        .groupBy("customer_id")
        .agg(F.count_distinct(week_index("invoice_ts")).cast("bigint").alias("_tf"))
    )
    j = cal.join(test, "customer_id", "left").crossJoin(b)
    return j.select(
        "customer_id",
        F.col("frequency").alias("frequency_cal"),
        F.col("recency").alias("recency_cal"),
        F.col("age").alias("age_cal"),
        F.col("monetary_value").alias("monetary_value_cal"),
        F.coalesce(F.col("_tf"), F.lit(0)).cast("bigint").alias("test_frequency"),
        (elapsed_days("_cal_end", "_last") / F.lit(7.0)).alias("holdout_weeks"),
    )
