"""Whether the cleaned data are large enough for each analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import elapsed_days
from ledgerlens.operators import series as sr
from ledgerlens.operators.churn import churn_dataset
from ledgerlens.plans import inputs

# Minimum input sizes: customers for segments and lifetime value,
# labelled customers for churn, weeks for forecasts.
LINE_COLUMNS = ["customer_id", "invoice", "invoice_ts", "stock_code", "quantity", "revenue"]
REQUIRED = {"segments": 3, "churn": 100, "clv": 50, "forecast": 8}


def analysis_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per analysis: input size, the minimum it needs, whether it
    is enough (churn also needs both outcomes), and the largest allowed
    parameter (segments: k; churn: window in days)."""
    lines = inputs.lines_once(spark, tables_dir, *LINE_COLUMNS)
    reg = lines.filter(F.col("customer_id").isNotNull())
    cust = reg.agg(
        F.count_distinct("customer_id").cast("bigint").alias("n"),
        elapsed_days(F.min("invoice_ts"), F.max("invoice_ts")).alias("span"),
    )
    churn = churn_dataset(reg, inputs.cancels(spark, tables_dir), 90).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("churned").alias("classes"),
    )
    weekly = sr.keyed_series(lines, None, "W", True)
    weeks = sr.drop_partial_period(weekly, sr.last_sales(lines, None, True), "series", "W").agg(
        F.count(F.lit(1)).cast("bigint").alias("weeks")
    )
    one = cust.crossJoin(churn).crossJoin(weeks)

    def row(name, size, enough, upper):
        return one.select(
            F.lit(name).alias("analysis"),
            size.cast("bigint").alias("input_size"),
            F.lit(REQUIRED[name]).cast("bigint").alias("required"),
            enough.alias("enough"),
            upper.cast("bigint").alias("upper_bound"),
        )

    n = F.col("n")
    return (
        row("segments", n, n >= REQUIRED["segments"], F.least(F.lit(6), n - 1))
        .unionByName(
            row(
                "churn",
                F.col("rows"),
                (F.col("rows") >= REQUIRED["churn"]) & (F.col("classes") == 2),
                F.greatest(F.lit(30), F.least(F.lit(365), F.floor(F.col("span") / 3))),
            )
        )
        .unionByName(row("clv", n, n >= REQUIRED["clv"], F.lit(None)))
        .unionByName(row("forecast", F.col("weeks"), F.col("weeks") >= REQUIRED["forecast"], F.lit(None)))
    )
