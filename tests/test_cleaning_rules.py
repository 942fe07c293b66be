"""Cleaning, KPI and summary rules on a hand-sized extract.

The rows below are made up for the test: they plant a cancellation that
removes the earliest matching sale at another price, a duplicate line, a
partial return, a guest return, noise descriptions, a postage code, a
zero price, a negative write-off, an excluded country, a null country and
a null date.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, sales
from ledgerlens.operators.churn import churn_dataset
from ledgerlens.operators.clv import clv_summary
from ledgerlens.operators.rfm import rfm
from ledgerlens.sources.invoice_lines import typed_lines

ROWS = [
    (1, "1001", "A", "MUG", 2, "2011-01-03 10:00:00", "5.00", "1.0", "United Kingdom"),
    (2, "1002", "A", "MUG", 2, "2011-01-10 10:00:00", "6.00", "1.0", "United Kingdom"),
    (3, "C1003", "A", "MUG", -2, "2011-01-11 09:00:00", "6.00", "1.0", "United Kingdom"),
    (4, "1004", "B", "LAMP", 1, "2011-01-16 15:00:00", "20.00", "1.0", "United Kingdom"),
    (5, "1005", "B", "LAMP", 3, "2011-03-07 12:00:00", "20.00", "1.0", "United Kingdom"),
    (6, "1006", "A", "MUG", 4, "2011-01-20 18:00:00", "5.00", "2.0", "EIRE"),
    (7, "1006", "A", "MUG", 4, "2011-01-20 18:00:00", "5.00", "2.0", "EIRE"),
    (8, "C1007", "A", "MUG", -1, "2011-01-21 09:00:00", "5.00", "2.0", "EIRE"),
    (9, "1008", "B", "LAMP", 1, "2011-02-01 11:00:00", "20.00", None, "France"),
    (10, "C1009", "B", "LAMP", -1, "2011-02-02 11:00:00", "20.00", None, "France"),
    (11, "1010", "D", "strap adjustment kit", 10, "2011-02-08 08:00:00", "0.01", "3.0", "France"),
    (12, "1010", "E", "CUTEST BEAR", 1, "2011-02-08 08:00:00", "9.00", "3.0", "France"),
    (13, "1010", "post1", "CARRIAGE", 1, "2011-02-08 08:00:00", "4.00", "3.0", "France"),
    (14, "1010", "F", None, 1, "2011-02-08 08:00:00", "4.00", "3.0", "France"),
    (15, "1010", "G", "Adjustment by ops", 1, "2011-02-08 08:00:00", "4.00", "3.0", "France"),
    (16, "1010", "H", "Adjust bad debt", 1, "2011-02-08 08:00:00", "4.00", "3.0", "France"),
    (17, "1010", "I", "FREE GIFT", 1, "2011-02-08 08:00:00", "0.00", "3.0", "France"),
    (18, "1011", "J", "DAMAGED", -5, "2011-02-09 08:00:00", "1.00", None, "United Kingdom"),
    (19, "1012", "A", "MUG", 1, "2011-02-10 08:00:00", "5.00", "4.0", "Unspecified"),
    (20, "1013", "A", "MUG", 1, "2011-03-09 09:00:00", "5.00", "3.0", None),
    (21, "1014", "B", "LAMP", 1, None, "20.00", "3.0", "France"),
]


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(
        ROWS,
        "line_id bigint, invoice string, stock_code string, description string, quantity int, ts string, price string, customer_id string, country string",
    ).withColumn("invoice_ts", F.to_timestamp_ntz("ts"))
    return typed_lines(df)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_lines(raw).cache()


def test_clean_lines_keep_expected_rows(clean):
    assert sorted(r.line_id for r in clean.collect()) == [2, 4, 5, 6, 9, 11, 20]


def test_stage_counts(raw):
    filtered = cleaning.line_filters(raw)
    assert filtered.count() == 15
    assert cleaning.net_cancellations(filtered).count() == 11


def test_derived_columns(clean):
    row = {r.line_id: r for r in clean.collect()}
    assert row[6].country == "Ireland" and row[6].customer_id == "2"
    assert row[9].is_guest and row[9].customer_id is None
    assert row[11].revenue == Decimal("0.1000")
    assert row[20].country is None and row[20].month == "2011-03"


def test_headline_and_monthly(clean):
    h = sales.headline_kpis(clean).first()
    assert h.revenue == Decimal("137.1000")
    assert (h.customers, h.invoices, h.span_days) == (3, 7, 57)
    m = {r.month: (float(r.revenue), r.customers, r.orders) for r in sales.monthly_kpis(clean).collect()}
    assert m == {"2011-01": (52.0, 2, 3), "2011-02": (20.1, 1, 2), "2011-03": (65.0, 2, 2)}


def test_rfm(clean):
    got = {r.customer_id: (r.recency, r.frequency, float(r.monetary)) for r in rfm(clean.filter("customer_id is not null")).collect()}
    assert got == {"1": (2, 3, 92.0), "2": (48, 1, 20.0), "3": (1, 2, 5.1)}


def test_clv_summary(clean):
    got = {
        r.customer_id: (r.frequency, r.recency, r.age, round(r.monetary_value, 6))
        for r in clv_summary(clean.filter("customer_id is not null")).collect()
    }
    assert got == {"1": (1, 8.0, 8.0, 60.0), "2": (0, 0.0, 7.0, 0.0), "3": (1, 4.0, 4.0, 5.0)}


def test_cohorts(clean):
    c = sales.cohort_retention(clean.filter("customer_id is not null"))
    got = {(str(r.cohort), r.period_number): (r.cohort_size, r.retention_pct) for r in c.collect()}
    assert got[("2011-01-01", 0)] == (2, 100.0)
    assert ("2011-01-01", 1) not in got
    assert got[("2011-01-01", 2)] == (2, 50.0)
    assert got[("2011-02-01", 1)] == (1, 100.0)


def test_churn_dataset_thirty_days(raw, clean):
    cancels = cleaning.cancellation_lines(cleaning.line_filters(raw))
    d = {r.customer_id: r for r in churn_dataset(clean.filter("customer_id is not null"), cancels, 30).collect()}
    assert set(d) == {"1", "2"}
    one = d["1"]
    assert (one.recency_days, one.tenure_days, one.frequency, one.unique_products, one.n_returns, one.churned) == (21, 27, 2, 2, 1, 0)
    assert one.monetary == pytest.approx(32) and one.avg_order_value == pytest.approx(16)
    assert one.avg_items_per_order == pytest.approx(1.5) and one.orders_per_month == pytest.approx(2)
    assert one.return_rate == pytest.approx(1 / 3)
    two = d["2"]
    assert (two.recency_days, two.frequency, two.churned) == (17, 1, 1)
    assert two.avg_items_per_order == pytest.approx(4) and two.return_rate == pytest.approx(0.5)


def test_scope_filter_inclusive_end(clean):
    s = sales.scope_filter(clean, start=dt.date(2011, 1, 10), end=dt.date(2011, 1, 16), registered_only=True)
    assert sorted(r.line_id for r in s.collect()) == [2, 4]
