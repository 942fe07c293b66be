"""Fits of the purchase and spend models to histories drawn for the test, and
reports on lifetime values."""

import math

import numpy as np
import pytest

from ledgerlens.operators import clv
from ledgerlens.plans import clv as reports


def purchase_likelihood(r, alpha, a, b, history):
    """BG/NBD log-likelihood in plain Python."""
    total = 0.0
    for x, last, age in history:
        level = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        alive = math.lgamma(a + b) + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x) - (r + x) * math.log(alpha + age)
        gone = math.lgamma(a + b) + math.lgamma(b + x - 1) + math.log(a) - math.lgamma(b) - math.lgamma(a + b + x) - (r + x) * math.log(alpha + last)
        total += level + np.logaddexp(alive, gone)
    return total


def test_purchase_fit_is_the_best_nearby(spark):
    rng = np.random.default_rng(2)
    history = []
    for rate, leaves in zip(rng.gamma(1.5, 1 / 8, 1500), rng.beta(1.2, 4, 1500)):
        age, at, x = float(rng.integers(30, 60)), 0.0, 0
        while (gap := rng.exponential(1 / rate)) + at < age:
            at, x = at + gap, x + 1
            if rng.random() < leaves:
                break
        if x:
            history.append((x, float(math.ceil(at)), age))
    fit = clv.fit_bgnbd(spark.createDataFrame(history, "frequency int, recency double, age double").coalesce(1))
    found = [fit[k] for k in ("r", "alpha", "a", "b")]
    best = purchase_likelihood(*found, history)
    assert fit["converged"] and fit["n"] == len(history)
    assert fit["log_likelihood"] == pytest.approx(best)
    for i in range(4):
        for factor in (0.9, 1.1):
            assert purchase_likelihood(*[v * factor if j == i else v for j, v in enumerate(found)], history) < best


def test_spend_fit_recovers_its_parameters(spark):
    rng = np.random.default_rng(4)
    p, q, v, n = 6.0, 4.0, 15.0, 20000
    x = rng.integers(1, 12, n)
    m = rng.gamma(p * x) / (x * rng.gamma(q, 1 / v, n))
    fit = clv.fit_gamma_gamma(spark.createDataFrame([*zip(x.tolist(), m.tolist())], "frequency int, m double"))
    assert fit["converged"] and fit["n"] == n
    assert [fit["p"], fit["q"], fit["v"]] == pytest.approx([p, q, v], rel=0.1)


def test_history_is_split_at_three_quarters_of_the_time(spark):
    days = [0, 14, 28, 80, 81, 100]
    rows = spark.createDataFrame([("a", str(d), d, 10.0) for d in days], "customer_id string, invoice string, d int, revenue double")
    lines = rows.selectExpr("customer_id", "invoice", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(d) AS invoice_ts", "CAST(revenue AS DECIMAL(29, 4)) AS revenue")
    row = clv.calibration_holdout(lines).first()
    assert (row["frequency_cal"], row["recency_cal"], row["test_frequency"]) == (2, 4, 2)
    assert row["holdout_weeks"] == pytest.approx(25 / 7)


def test_predictions_by_earlier_purchases(spark):
    rows = [(1, 2, 1.0), (1, 0, 2.0), (7, 5, 4.0), (30, 7, 8.0)]
    bins = reports.calibration_bins(spark.createDataFrame(rows, "frequency_cal long, test_frequency long, predicted double"))
    assert {tuple(r) for r in bins.collect()} == {(1, 2, 1.0, 1.5), (7, 2, 6.0, 6.0)}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(f"c{i:03}", i % 3, 5.0, 4.0 + i % 5, 10.0, 1.0, 0.5, 20.0, float(i)) for i in range(101)]
    columns = "frequency long, recency double, age double, monetary_value double, predicted_purchases double, prob_alive double, expected_aov double"
    return spark.createDataFrame(rows, f"customer_id string, {columns}, clv double").coalesce(1)


def test_histogram_has_a_bin_for_the_largest(values):
    bins = {r["bin"]: (r["lower"], r["upper"], r["customers"]) for r in reports.histogram(values, 9).collect()}
    assert bins[0] == (0, 11, 11) and bins[8] == (88, 99, 12) and bins[9] == (99, None, 1)
    assert sum(n for _, _, n in bins.values()) == 101


def test_most_valuable_customers(values):
    top = reports.top_by_clv(values, 3).collect()
    assert [(r["rank"], r["customer_id"], r["clv"], r["weeks_since_last"]) for r in top] == [(1, "c100", 100, 0), (2, "c099", 99, 3), (3, "c098", 98, 2)]


def test_totals_and_medians(values):
    bounds = values.selectExpr("customer_id", "clv / 2 AS clv_p05", "clv * 2 AS clv_p95")
    row = reports.kpis(values, bounds).first().asDict()
    assert (row["customers"], row["modelled_customers"], row["total_clv"], row["median_prob_alive"]) == (101, 67, 5050, 0.5)
    assert (row["total_p05"], row["total_p95"], row["median_p05"], row["median_p95"]) == (2525, 10100, 25, 100)
    assert row["median_clv"] == np.median([i for i in range(101) if i % 3])


def test_spend_that_rises_with_purchases_is_reported(spark):
    rows = [(x, 10.0 * x) for x in range(1, 9)] + [(0, 5.0), (3, 0.0)]
    row = reports.spend_independence(spark.createDataFrame(rows, "frequency long, monetary_value double")).first()
    assert row["n"] == 8 and row["cap"] == pytest.approx(79.3) and row["pearson_r"] > 0.99 and row["dependent"]
