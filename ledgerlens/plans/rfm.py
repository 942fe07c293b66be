"""RFM analyses over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import rfm as rfm_ops
from ledgerlens.plans import inputs
from ledgerlens.plans.cleaning import CLEAN_LINES_SQL
from ledgerlens.session import written

# DuckDB statement of recency, frequency and spend per registered
# customer over the clean lines (``clean`` view).
RFM_TABLE_SQL = """
WITH reg AS (SELECT * FROM clean WHERE customer_id IS NOT NULL),
snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS s FROM reg)
SELECT customer_id,
       CAST(floor(epoch(snap.s - max(invoice_ts)) / 86400) AS BIGINT) AS recency,
       count(DISTINCT invoice) AS frequency,
       CAST(sum(revenue) AS DECIMAL(38, 4)) AS monetary
FROM reg, snap GROUP BY customer_id, snap.s
"""


def with_clean(sql: str) -> str:
    """Prefix a statement over ``clean`` with the clean-lines statement."""
    return f"WITH clean AS ({CLEAN_LINES_SQL})\nSELECT * FROM ({sql})"


def rfm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency (days), frequency (invoices) and spend per registered
    customer after cleaning: who the most valuable customers are. The table
    is written to the shared folder and read back."""
    return written(rfm_ops.rfm(inputs.registered(spark, tables_dir)), "rfm_table")


def rfm_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winsorised, Box-Cox transformed and z-scored RFM points."""
    return rfm_ops.rfm_points(rfm_table(spark, tables_dir))


def approx_rfm_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st and 99th percentiles of R, F and M (the winsorising
    bounds) from mergeable sketches, for very many customers."""
    t = rfm_table(spark, tables_dir)
    metrics = ["recency", "frequency", "monetary"]
    row = t.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), F.array(F.lit(0.01), F.lit(0.99)), accuracy).alias(m)
            for m in metrics
        ]
    )
    stacked = row.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m)[0].alias("q01"), F.col(m)[1].alias("q99")) for m in metrics])
        ).alias("s")
    )
    return stacked.select("s.metric", "s.q01", "s.q99")
