"""The overview job on made-up invoice lines, with guests, null countries and
descriptions, repeated lines and an invoice of two customers."""

import pytest

from ledgerlens.operators import sales
from ledgerlens.plans import inputs

LINES = """
SELECT id AS line_id, CASE WHEN id % 17 = 0 THEN 'C' ELSE '' END || CAST(id DIV 6 AS STRING) AS invoice,
       CAST(id % 5 AS STRING) AS stock_code, IF(id % 13 = 0, NULL, 'MUG ' || id % 4) AS description, 1 AS quantity,
       IF(id % 19 = 0, NULL, timestamp_ntz'2024-01-30 10:00:00' + make_dt_interval(id DIV 12)) AS invoice_ts,
       CAST(1 + id % 7 AS DECIMAL(18, 4)) AS price, IF(id % 4 = 0, NULL, CAST(id DIV 9 AS STRING)) AS customer_id,
       element_at(array('France', 'EIRE', NULL), CAST(1 + id DIV 12 % 3 AS INT)) AS country
FROM range(120)
"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sales"))
    lines = spark.sql(LINES)
    lines.union(lines.filter("line_id < 20")).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("country", [None, "Ireland", "Nowhere"])
def test_reports_by_invoice_equal_those_by_line(spark, tables, country):
    raw, lines = inputs.raw_lines(spark, tables), sales.scope_filter(inputs.clean(spark, tables), country).cache()
    invoices = sales.invoice_totals(lines)
    assert invoices.count() < lines.count() or country == "Nowhere"
    assert rows(sales.headline_kpis(invoices)) == rows(sales.headline_kpis(lines))
    assert rows(sales.monthly_kpis(invoices)) == rows(sales.monthly_kpis(lines))
    assert rows(sales.top_by_revenue(invoices, "country")) == rows(sales.top_by_revenue(lines, "country"))
    quality = sales.data_quality_summary(raw, invoices, "line_count")
    assert rows(quality) == rows(sales.data_quality_summary(raw, lines))
    assert quality.first()["raw_rows"] == 140 and quality.first()["clean_rows"] == lines.count()
