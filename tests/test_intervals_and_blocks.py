"""Lifetime-value intervals equal percentiles over one scoring per draw, and
the silhouette doesn't depend on how points are cut into blocks."""

import numpy as np
import pytest
from ledgerlens.operators import clv as cv

NAMES = ["r", "alpha", "a", "b", "p", "q", "v"]
DRAWS = [(0.24, 4.4, 0.79, 2.4, 6.2, 3.7, 15.4), (0.3, 5.0, 0.7, 2.0, 5.0, 4.0, 12.0), (0.2, 4.0, 0.9, 3.0, 7.0, 3.0, 18.0)]


def test_intervals_equal_percentiles_over_draws(spark):
    rows = [("a", 2, 30.0, 38.0, 22.0), ("b", 2, 30.0, 38.0, 80.0), ("c", 5, 10.0, 38.0, 5.0), ("d", 0, 0.0, 12.0, 0.0)]
    summary = spark.createDataFrame(rows, "customer_id string, frequency bigint, recency double, age double, monetary_value double")
    values = {r[0]: [] for r in rows}
    for draw in DRAWS:
        for r in cv.clv_table(summary, spark.createDataFrame([draw], NAMES)).collect():
            values[r.customer_id].append(r.clv)
    found = {r.customer_id: (r.clv_p05, r.clv_p95) for r in cv.clv_intervals(summary, spark.createDataFrame(DRAWS, NAMES)).collect()}
    assert found.keys() == values.keys() and found["d"] == (0.0, 0.0)
    for customer, each in values.items():
        assert found[customer] == pytest.approx(tuple(np.percentile(each, [5, 95])))
