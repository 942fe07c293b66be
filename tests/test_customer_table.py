"""The customer table, its scaled points and churn labels: read once, and right."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import churn as labels
from ledgerlens.operators import cleaning
from ledgerlens.operators import rfm as ro
from ledgerlens.plans import churn, clv, inputs

LINES = (
    "line_id long, invoice string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz, "
    "price string, customer_id string, country string"
)


def counted(df, rows):
    """``df``, adding the rows that pass to the accumulator ``rows``."""

    def run(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema)


def test_customer_table_reads_the_lines_once(spark):
    day = dt.datetime(2023, 1, 5, 10)
    lines = spark.createDataFrame(
        [(str(i % 7), str(i), day + dt.timedelta(days=i), i) for i in range(50)],
        "customer_id string, invoice string, invoice_ts timestamp_ntz, revenue int",
    )
    rows = spark.sparkContext.accumulator(0)
    table = ro.rfm(counted(lines, rows))
    assert {r.customer_id: (r.recency, r.frequency) for r in table.collect()} == {
        str(c): (1 + (49 - c) % 7, len(range(c, 50, 7))) for c in range(7)
    }
    assert rows.value == 50


def test_churn_labels_take_three_passes_over_the_lines(spark):
    day = dt.datetime(2023, 1, 5, 10)
    # Customer, product and day; the cutoff is day 70.
    bought = [("1", "A", 0), ("1", "A", 0), ("1", "B", 70), ("1", "C", 71), ("2", "A", 9), ("2", None, 9), ("3", "A", 100), (None, "A", 5)]
    lines = spark.createDataFrame(
        [(c, f"{c}-{d}", p, 2, day + dt.timedelta(days=d), 5) for c, p, d in bought] + [("2", "x", "Z", 1, None, 5)],
        "customer_id string, invoice string, stock_code string, quantity int, invoice_ts timestamp_ntz, revenue int",
    )
    rows = spark.sparkContext.accumulator(0)
    table = labels.churn_dataset(counted(lines, rows), lines.limit(0), 30).collect()
    assert {r.customer_id: (r.recency_days, r.frequency, r.monetary, r.unique_products, r.churned) for r in table} == {
        "1": (0, 2, 15.0, 2, 0),
        "2": (61, 1, 10.0, 1, 1),
    }
    assert rows.value == 3 * lines.count()


def test_churn_diagnostics_read_the_scores_once(spark):
    scored = spark.createDataFrame(
        [(i % 10 / 10, int(i % 10 > 4), "test" if i % 5 == 0 else "train", i % 3) for i in range(60)] + [(0.3, None, None, None)],
        "churn_prob double, churned int, split string, fold int",
    )
    rows = spark.sparkContext.accumulator(0)
    found = labels.churn_fit_diagnostics(counted(scored, rows)).first()
    assert tuple(found) == pytest.approx((1, 1, 0, False, 1, 1, 1, 0))
    assert rows.value == scored.count()


@pytest.mark.parametrize("query", [churn.churn_rate_by_segment, clv.clv_by_segment])
def test_reports_by_segment_clean_the_lines_once(spark, tables_dir, monkeypatch, query):
    rows = spark.sparkContext.accumulator(0)
    clean = cleaning.clean_amounts
    monkeypatch.setattr(cleaning, "clean_amounts", lambda raw: counted(clean(raw), rows))
    expected = inputs.registered(spark, tables_dir).count()
    before = rows.value
    assert query(spark, tables_dir).count() > 1
    assert rows.value - before == expected


def test_lines_that_differ_in_their_description_alone_stay_apart(spark):
    day = dt.datetime(2023, 1, 5, 10)
    texts = ["MUG", "MUG", "Mug", "TEST MUG", None]  # made up
    raw = spark.createDataFrame([(i, "1", "10", t, 2, day, "1.00", "7", "France") for i, t in enumerate(texts)], LINES)
    raw = raw.withColumn("price", F.col("price").cast("decimal(18,4)"))
    found = cleaning.clean_amounts(raw)
    assert sorted(r.line_id for r in found.collect()) == [0, 2]
    assert found.exceptAll(cleaning.clean_lines(raw).drop("description")).count() == 0


def test_box_cox_of_columns_with_gaps(spark):
    rng = np.random.default_rng(4)
    a, b = rng.gamma(3.0, 2.0, 3000), rng.lognormal(2.0, 0.7, 3000)
    rows = [(float(x), None if i % 3 else float(y), 2.0) for i, (x, y) in enumerate(zip(a, b))]
    found = ro.fit_box_cox_lambdas(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    for name, x in {"a": a, "b": b[::3]}.items():
        def likelihood(lam, x=x):
            return (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(np.var((x**lam - 1) / lam))

        assert likelihood(found[name]) >= max(likelihood(found[name] + d) for d in (-1e-3, 1e-3))
    assert found["c"] is None
