"""Ordered ranks and running sums without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here rows are range-partitioned on (keys…, order…) instead, so each
task holds a contiguous slice of the order; ranks and running sums are
computed inside each slice, and the totals of earlier slices, one small
row per (key, slice), are added back with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


def running_totals(
    df: DataFrame,
    order: list[Column],
    sums: list[str],
    keys: list[str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``_rank`` (row number, 1-based) and ``_cum_<col>`` (inclusive
    running sum) per group of ``keys`` in the given order.

    ``order`` must make rows unique within a key for ranks to be
    repeatable (break ties with a key column).
    """
    keys = keys or []
    df = checkpointed(df)
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    # The slice is written with the rows: ranks and slice totals must refer to
    # the same division, which Spark would otherwise sample anew for each.
    sliced = checkpointed(
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn("_slice", F.spark_partition_id())
    )
    w = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.select(
        "*",
        F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)).alias("_lrank"),
        *[F.sum(c).over(w).alias(f"_lcum_{c}") for c in sums],
    )
    totals = sliced.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums]
    )
    wk = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_slice",
        F.coalesce(F.sum("_n").over(wk), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(wk), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    joined = local.join(F.broadcast(offsets), [*keys, "_slice"]) if not keys else local.join(offsets, [*keys, "_slice"])
    return joined.select(
        *df.columns,
        (F.col("_lrank") + F.col("_off_n")).alias("_rank"),
        *[(F.col(f"_lcum_{c}") + F.col(f"_off_{c}")).alias(f"_cum_{c}") for c in sums],
    )
