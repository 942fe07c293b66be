"""Shared inputs of the analyses, built from a folder of tables.

Every analysis starts from the same chain: typed raw lines, the line
filters, netting, validation and deduplication. These helpers build that
chain lazily so that each analysis is one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from ledgerlens.session import checkpointed
from ledgerlens.sources.invoice_lines import read_lines_table, read_table


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_table(spark, tables_dir)


def filtered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.line_filters(raw_lines(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_lines(raw_lines(spark, tables_dir))


def registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered customers' clean lines without descriptions. Guests' lines
    never net or collapse with theirs, so they are left out first."""
    return cleaning.clean_amounts(raw_lines(spark, tables_dir).filter(F.col("customer_id").isNotNull()))


def lines_once(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Columns of the clean lines, written to the shared folder, for analyses
    that read the lines several times: they are cleaned only once."""
    return checkpointed(clean(spark, tables_dir).select(*columns))


def registered_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of :func:`registered`, written like those of :func:`lines_once`."""
    return checkpointed(registered(spark, tables_dir))


def cancels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cancellation_lines(filtered_lines(spark, tables_dir))


def segment_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_centroids").select(
        "model", F.col("cluster").cast("int").alias("cluster"), "recency_z", "frequency_z", "monetary_z"
    ).dropDuplicates(["model", "cluster"])


def clv_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clv_draws")
