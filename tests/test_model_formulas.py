"""Scaling, cluster indices, segment names, classifier curves, lifetime
value formulas and forecasting rules on small hand-built inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import churn as ch
from ledgerlens.operators import clv as cv
from ledgerlens.operators import rfm as ro
from ledgerlens.operators import segments as seg
from ledgerlens.plans.clv import concentration


def test_winsorize(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 100)], "x double")
    got = sorted(r.x_w for r in ro.winsorize(df, ["x"], 99).collect())
    assert got == pytest.approx([1.03, 2, 3, 97.09])


def test_box_cox_lambda_zero(spark):
    df = spark.createDataFrame([(math.exp(-1),), (1.0,), (math.e,)], "x double")
    assert ro.fit_box_cox_lambdas(df, ["x"])["x"] == pytest.approx(0.0, abs=1e-4)


def test_box_cox_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert ro.fit_box_cox_lambdas(df, ["x"])["x"] is None


def _points(spark, rows):
    return spark.createDataFrame(rows, "model string, customer_id string, cluster int, r_z double, f_z double, m_z double")


def _named(spark, f3):
    means = [(0, 10, 20, 1000), (2, 50, 8, 400), (1, 100, 2, 100)]
    if f3 is not None:
        means.append((3, 95, f3, 150))
    rows = [("m", str(c), c, float(r), float(f), float(m)) for c, r, f, m in means]
    df = spark.createDataFrame(rows, "model string, customer_id string, cluster int, recency_w double, frequency_w double, monetary_w double")
    return {r.cluster: (r.segment, r.segment_rank) for r in seg.label_segments(df).collect()}


def test_segment_names(spark):
    assert _named(spark, None) == {0: ("High spend, Recent", 1), 2: ("Mid spend, Active", 2), 1: ("Low spend, Dormant", 3)}
    with3 = _named(spark, 10)
    assert with3[3][0] == "Low spend, Dormant, Regular" and with3[0][0] == "High spend, Recent, Frequent"
    assert with3[1][0] == "Low spend, Dormant, Infrequent"
    ranked = _named(spark, 3)
    assert ranked[0][0] == "High spend, Recent, Frequent (1)"
    assert {v[0][-3:] for v in ranked.values()} == {"(1)", "(2)", "(3)", "(4)"}


def _scores(spark):
    rows = [("a", 0.9, 1), ("b", 0.9, 0), ("c", 0.5, 1), ("d", 0.4, 0), ("e", 0.1, 0)]
    return spark.createDataFrame(rows, "customer_id string, churn_prob double, churned int")


def test_roc_and_pr_areas(spark):
    s = _scores(spark)
    roc = ch.roc_curve(s).collect()
    assert roc[0].auc == pytest.approx(0.75) and len(roc) == 5
    assert any(r.threshold is None and r.fpr == 0 and r.tpr == 0 for r in roc)
    pr = ch.precision_recall_curve(s).collect()
    assert pr[0].pr_auc == pytest.approx(0.666667, abs=1e-6)


def test_threshold_metrics(spark):
    s = _scores(spark)
    m = ch.threshold_metrics(s, 0.5).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (2, 1, 2, 0)
    assert m.precision == pytest.approx(2 / 3) and m.recall == 1.0
    z = ch.threshold_metrics(s, 0.95).first()
    assert z.precision == 0.0 and z.recall == 0.0


PARAMS = dict(r=0.243, alpha=4.414, a=0.793, b=2.426, p=6.25, q=3.74, v=15.44)


def _clv_row(spark, x=2, tx=30.43, T=38.86, m=22.35):
    return spark.createDataFrame([(x, tx, T, m, *PARAMS.values())], "x bigint, tx double, T double, m double, r double, alpha double, a double, b double, p double, q double, v double")


def test_bgnbd_and_gamma_gamma_formulas(spark):
    df = _clv_row(spark)
    c = {k: F.col(k) for k in ["r", "alpha", "a", "b", "p", "q", "v", "x", "tx", "T", "m"]}
    bg = [c["r"], c["alpha"], c["a"], c["b"], c["x"], c["tx"], c["T"]]
    row = df.select(
        cv.bgnbd_loglik(*bg).alias("ll"),
        cv.prob_alive(*bg).alias("pa"),
        cv.expected_purchases(*bg, F.lit(39.0)).alias("ey"),
        cv.gg_loglik(c["p"], c["q"], c["v"], c["x"], c["m"]).alias("gll"),
        cv.expected_spend(c["p"], c["q"], c["v"], c["x"], c["m"]).alias("es"),
        *[cv.expected_purchases(*bg, F.lit(cv.WEEKS_PER_MONTH * i)).alias(f"m{i}") for i in (1, 2, 3)],
        (cv.expected_spend(c["p"], c["q"], c["v"], c["x"], c["m"]) * cv.discounted_purchase_factor(*bg, 3, 0.035)).alias("clv"),
    ).first()
    assert row.ll == pytest.approx(-9.458606, abs=1e-6)
    assert row.pa == pytest.approx(0.726579, abs=1e-6)
    assert row.ey == pytest.approx(1.226028, abs=1e-6)
    assert row.gll == pytest.approx(-3.551317, abs=1e-6)
    assert row.es == pytest.approx(24.663714, abs=1e-6)
    assert (row.m1, row.m2, row.m3) == pytest.approx((0.159744, 0.312282, 0.458362), abs=1e-6)
    assert row.clv == pytest.approx(11.241280, abs=1e-6)


def test_expected_purchases_stays_finite_for_heavy_buyers(spark):
    df = _clv_row(spark, 1500, 38.0, 38.0)
    bg = [F.col(k) for k in ["r", "alpha", "a", "b", "x", "tx", "T"]]
    assert df.select(cv.expected_purchases(*bg, F.lit(52.0)).alias("e")).first().e == pytest.approx(1305.409549, abs=1e-5)


def test_lorenz_shares(spark):
    df = spark.createDataFrame([(f"c{i:02d}", float(i)) for i in range(1, 11)], "customer_id string, clv double")
    row = concentration(df).first()
    assert row.top20_share_ref == pytest.approx(18.18, abs=0.01)
    assert row.top20_share == pytest.approx(34.55, abs=0.01)


def test_ranked_quantiles_equal_percentile(spark):
    from ledgerlens.functions.stats import exact_quantiles, quantiles_by

    rng = np.random.default_rng(3)
    rows = [(str(i % 3), float(v)) for i, v in enumerate(np.round(rng.exponential(10, 500), 1))]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    direct = exact_quantiles(df, {"x": probs}).first()
    ranked = exact_quantiles(df, {"x": probs}, map_limit=0).first()
    assert [ranked[f"x__q{i}"] for i in range(6)] == pytest.approx([direct[f"x__q{i}"] for i in range(6)])
    assert [ranked[f"x__q{i}"] for i in range(6)] == pytest.approx(list(np.percentile([r[1] for r in rows], [100 * p for p in probs])))
    by = {r.g: r.x__q1 for r in quantiles_by(df, ["g"], {"x": [0.5, 0.9]}, map_limit=0).collect()}
    for g in "012":
        assert by[g] == pytest.approx(np.percentile([r[1] for r in rows if r[0] == g], 90))
