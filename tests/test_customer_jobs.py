"""Jobs on baskets, removed lines, scores and segment moves: their laws on the
tables, and single results against the plain analyses."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import churn, cleaning, rfm
from ledgerlens.operators import segments as seg
from ledgerlens.plans import inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_reasons_are_the_first_that_apply(spark):
    day = dt.datetime(2023, 1, 5, 10)
    lines = {  # made up: line id -> invoice, code, description, quantity, time, price, customer, country, reason
        1: ("1", "10", "MUG", 2, day, "1.00", "7.0", "EIRE", "netted"),
        2: ("1", "10", "MUG", 2, day, "1.00", "7", "Ireland", None),
        3: ("C2", "10", "MUG", -2, day, "1.00", "7", "Ireland", "cancellation"),
        4: ("1", "10", "MUG", 2, day, "1.00", "7.0", "EIRE", "duplicate"),
        5: ("3", "POST", "TAG", 1, day, "1.00", None, "Korea", "excluded_country"),
        6: ("C3", "post", "TAG", 1, day, "1.00", None, None, "non_product"),
        7: ("4", "11", "TAG", 1, None, "1.00", None, None, "invalid"),
        8: ("4", "11", "TAG", 1, day, None, None, None, "invalid"),
        9: ("4", None, "TAG", 1, day, "0.01", None, None, None),
        10: ("c5", "11", None, 1, day, "5", None, None, "non_product"),
    }
    raw = spark.createDataFrame(
        [(i, *row[:-1]) for i, row in lines.items()] + [(9, *lines[9][:-1])],
        "line_id long, invoice string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz, "
        "price string, customer_id string, country string",
    ).withColumn("price", F.col("price").cast("decimal(18,4)"))
    found = sorted((r.line_id, r.reason) for r in cleaning.quarantined_lines(raw).collect())
    assert found == sorted([(i, row[-1]) for i, row in lines.items() if row[-1]] + [(9, "duplicate")])
    assert sorted(r.line_id for r in cleaning.clean_lines(raw).collect()) == [2, 9]


def test_a_missing_class_gives_no_area(spark):
    scored = spark.createDataFrame([(0, 0.3, 0), (0, 0.5, 0), (1, 0.2, 0), (1, 0.9, 1)], "fold int, churn_prob double, churned int")
    assert {r.fold: r.auc for r in churn.auc_by(scored, keys=["fold"]).collect()} == {0: None, 1: 1.0}


def test_segment_names_follow_each_snapshot(spark):
    rows = [("2022-03-31", 0, 1.0, 5.0, 9.0), ("2022-03-31", 1, 9.0, 1.0, 1.0), ("2022-06-30", 0, 9.0, 1.0, 1.0), ("2022-06-30", 1, 1.0, 5.0, 9.0)]
    assigned = spark.createDataFrame(rows, "snapshot string, cluster int, recency_w double, frequency_w double, monetary_w double")
    ranks = {(r.snapshot, r.cluster): r.segment_rank for r in seg.label_segments(assigned, ["snapshot"]).collect()}
    assert ranks == {("2022-03-31", 0): 1, ("2022-03-31", 1): 2, ("2022-06-30", 0): 2, ("2022-06-30", 1): 1}
