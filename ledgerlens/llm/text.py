"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after telling its session to hand rows to Python tasks in
    batches of at most 4 MB: with a fixed number of rows, long texts would fill
    an executor's memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return docs


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body``
    (or a lambda inside it) refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than white space, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shingle_hashes(w: Column, length: int) -> Column:
    """64-bit hashes of all runs of ``length`` neighbouring elements of ``w``,
    in order; a shorter array counts as one run, an empty one has none."""
    shifted = [w, *[F.slice(w, k + 1, F.greatest(F.size(w) - k, F.lit(0))) for k in range(1, length)]]
    runs = F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size(w) - length + 1, F.lit(1)))
    return F.transform(runs, lambda run: F.xxhash64(run))
