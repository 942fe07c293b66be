"""Segment reports, exports and projections on a few made-up customers."""

import csv
from pathlib import Path

import numpy as np
import pytest
from ledgerlens.operators import segments as seg

BEST, REST = "High spend, Recent", "Low spend, Dormant"


@pytest.fixture(scope="module")
def customers(spark):
    rows = [("kmeans", f"a{i}", BEST, 1, r, f, m) for i, (r, f, m) in enumerate([(10, 4, 100.0), (20, 6, 300.0)])]
    rows += [("kmeans", f"b{i}", REST, 2, 30, 1, m) for i, m in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])]
    rows = [(*r, float(r[4]), float(r[5]), r[6]) for r in rows]
    names = "model string, customer_id string, segment string, segment_rank int, recency int, frequency int, monetary double"
    return spark.createDataFrame(rows, f"{names}, recency_w double, frequency_w double, monetary_w double").coalesce(1)


def by_segment(df):
    """Values after the model and segment columns, by segment."""
    return {r["segment"]: tuple(v for k, v in r.asDict().items() if k not in ("model", "segment")) for r in df.collect()}


def test_profiles(customers):
    assert by_segment(seg.segment_profiles(customers)) == {BEST: (1, 2, 15.0, 5.0, 200.0, 400.0), REST: (2, 5, 30.0, 1.0, 22.0, 110.0)}
    relative = by_segment(seg.segment_relative_profile(customers))
    assert relative[BEST] == pytest.approx((0.5, 1, 1)) and relative[REST] == pytest.approx((0, 0.2, 0.11))
    scores = by_segment(seg.segment_profile_zscores(customers))
    assert scores[BEST] == pytest.approx((-1, 1, 1)) and scores[REST] == pytest.approx((1, -1, -1))


def test_shares_and_spend(customers):
    share = by_segment(seg.segment_customer_share(customers))
    assert share[BEST] == pytest.approx((2, 200 / 7)) and share[REST] == pytest.approx((5, 500 / 7))
    revenue = by_segment(seg.segment_revenue_share(customers))
    assert revenue[BEST] == pytest.approx((400, 40000 / 510)) and revenue[REST] == pytest.approx((110, 11000 / 510))
    spend = by_segment(seg.segment_spend_distribution(customers))
    assert spend == {BEST: (2, 150, 200, 250, 100, 300, 0), REST: (5, 2, 3, 4, 1, 4, 1)}


def test_models_side_by_side(spark):
    rows = [("a", BEST), ("a", BEST), ("b", "Cluster 0"), ("b", seg.OUTLIERS)]
    table = seg.segment_model_crosstab(spark.createDataFrame(rows, "model string, segment string"), ["a", "b"])
    found = sorted(map(tuple, table.collect()), key=lambda r: r[-1])
    assert found == [(BEST, 2, None, 1), ("Cluster 0", None, 1, 2), (seg.OUTLIERS, None, 1, 3)]


def test_confidence_histogram(spark):
    rows = [(0, 1.0), (0, 0.5), (1, 0.625), (-1, 0.9)]
    bins = seg.assignment_confidence(spark.createDataFrame(rows, "cluster int, confidence double"), bins=8).collect()
    assert {r["bin"]: r["customers"] for r in bins} == {0: 1, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 0, 7: 1}
    assert {r["low_pct"] for r in bins} == {50.0}


def test_noise_is_named_and_ranked_last(spark):
    schema = "model string, cluster int, recency_w double, frequency_w double, monetary_w double"
    rows = [("noisy", 0, 1.0, 9.0, 90.0), ("noisy", 1, 80.0, 1.0, 5.0), ("noisy", -1, 0.0, 99.0, 999.0), ("whole", 0, 1.0, 1.0, 1.0)]
    named = seg.label_segments_with_outliers(spark.createDataFrame(rows, schema))
    found = {(r["model"], r["cluster"]): (r["segment"], r["segment_rank"]) for r in named.collect()}
    assert found == {("noisy", 0): (BEST, 1), ("noisy", 1): (REST, 2), ("noisy", -1): (seg.OUTLIERS, 3), ("whole", 0): ("Cluster 0", 1)}


def csv_rows(folder):
    return [row for part in Path(folder).glob("*.csv") for row in csv.reader(part.open())]
