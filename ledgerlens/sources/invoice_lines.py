"""Reading the raw invoice-line extract and the saved model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight source columns of an invoice line plus its file position, with
# the types the analysis expects. Other columns of the extract are ignored.
INVOICE_LINE_TYPES = {
    "line_id": "bigint",
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_ts": "timestamp_ntz",
    "price": "decimal(18,4)",
    "customer_id": "string",
    "country": "string",
}

SOURCE_COLUMNS = [c for c in INVOICE_LINE_TYPES if c != "line_id"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def typed_lines(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the invoice-line columns by name and cast them to their types."""
    cols = [F.col(c).cast(t).alias(c) for c, t in INVOICE_LINE_TYPES.items()]
    return df.select(*cols, *[F.col(c) for c in extra])


def read_invoice_lines(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Typed scan of an invoice-line extract.

    Parquet is read with its own schema; CSV is read as text (``header``,
    double-quote escaping) and cast. Columns are chosen by name, so the
    scan reads only these columns.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return typed_lines(raw, extra)


def read_lines_table(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"), extra=extra)


def raw_row_count(raw: DataFrame) -> DataFrame:
    """Rows before any cleaning, re-delivered copies and junk included."""
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
