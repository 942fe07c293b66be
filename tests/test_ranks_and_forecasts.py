"""Ranks over data that Spark has to sample, and rules of the forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import running_totals


def test_running_totals_on_many_rows_in_several_files(spark):
    rows = spark.range(0, 200_000, 1, 8).select("id", (F.xxhash64("id") % 1_000_003).alias("score"), (F.col("id") % 3).alias("x"))
    found = running_totals(rows, [F.col("score"), F.col("id")], ["x"], slices=16).toPandas()
    expected = found.sort_values(["score", "id"])
    assert expected["_rank"].tolist() == list(range(1, 200_001))
    assert (expected["_cum_x"].to_numpy() == np.cumsum(expected["x"].to_numpy())).all()
