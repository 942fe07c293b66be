"""Sales KPIs, scope filters and simple rankings over clean lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import elapsed_days, month_start


def scope_filter(
    lines: DataFrame,
    country: str | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    registered_only: bool = False,
) -> DataFrame:
    """Keep one country (exact text; a null country never matches), an
    inclusive calendar-date range and, optionally, registered customers.

    The date test is written on the timestamp itself (``ts >= start`` and
    ``ts < end + 1 day``) so that it can reach the scan as a pushed filter.
    """
    out = lines
    if country is not None:
        out = out.filter(F.col("country") == F.lit(country))
    if start is not None:
        out = out.filter(F.col("invoice_ts") >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        end_excl = F.to_timestamp_ntz(F.lit(str(end))) + F.expr("INTERVAL 1 DAY")
        out = out.filter(F.col("invoice_ts") < end_excl)
    if registered_only:
        out = out.filter(F.col("customer_id").isNotNull())
    return out


def scope_options(lines: DataFrame) -> DataFrame:
    """Per non-null country and overall: first and last sale date and the
    number of clean lines, from one rollup pass."""
    agg = lines.rollup("country").agg(
        F.grouping("country").alias("_g"),
        F.to_date(F.min("invoice_ts")).alias("first_date"),
        F.to_date(F.max("invoice_ts")).alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.filter((F.col("_g") == 1) | F.col("country").isNotNull()).select(
        "country",
        (F.col("_g") == 1).alias("is_total"),
        "first_date",
        "last_date",
        F.col("lines").cast("bigint").alias("lines"),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Revenue and number of lines (``line_count``) per invoice, time, customer
    and country. KPIs, rankings by country and the quality summary come out the
    same from these far fewer rows as from the lines."""
    return lines.groupBy("month", "country", "customer_id", "invoice", "invoice_ts").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("line_count")
    )


def headline_kpis(lines: DataFrame) -> DataFrame:
    """Revenue, customers, invoices, span in elapsed days and mean invoice
    value, in one aggregate."""
    agg = lines.agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        F.min("invoice_ts").alias("_first"),
        F.max("invoice_ts").alias("_last"),
    )
    return agg.select(
        "revenue",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("invoices").cast("bigint").alias("invoices"),
        elapsed_days("_first", "_last").alias("span_days"),
        F.try_divide(F.col("revenue").cast("double"), F.col("invoices").cast("double")).alias("avg_invoice_value"),
    )


def data_quality_summary(raw: DataFrame, lines: DataFrame, line_count: str | None = None) -> DataFrame:
    """Row accounting from the raw extract to the clean lines. A row of
    ``lines`` is one line, or as many as its column ``line_count`` says."""
    n = F.lit(1) if line_count is None else F.col(line_count)
    r = raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    c = lines.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), n)), F.lit(0)).cast("bigint").alias("guest_rows"),
    )
    return r.crossJoin(c).select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        F.try_divide(F.lit(100.0) * (F.col("raw_rows") - F.col("clean_rows")), F.col("raw_rows").cast("double")).alias(
            "removed_pct"
        ),
        "customers",
        "first_ts",
        "last_ts",
        "guest_rows",
        F.try_divide(F.lit(100.0) * F.col("guest_rows"), F.col("clean_rows").cast("double")).alias("guest_pct"),
        (F.col("clean_rows") - F.col("guest_rows")).alias("registered_rows"),
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Per observed month: revenue, customers, orders and revenue per order."""
    agg = lines.groupBy("month").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct("invoice").cast("bigint").alias("orders"),
    )
    return agg.select(
        "month",
        "revenue",
        "customers",
        "orders",
        F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double")).alias("avg_order_value"),
    )


def trailing_months(monthly: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` latest observed months, newest first (rank 1); a null
    order value becomes 0."""
    top = monthly.orderBy(F.col("month").desc()).limit(n)
    w = Window.orderBy(F.col("month").desc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "month",
        "revenue",
        "customers",
        "orders",
        F.coalesce(F.col("avg_order_value"), F.lit(0.0)).alias("avg_order_value"),
    )


def top_by_revenue(lines: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` values of ``key`` with the largest revenue (null key left
    out), ties broken by the key ascending; rank 1 is the largest.

    The global top n is a ``TakeOrderedAndProject``: each task keeps its own
    n best groups, so only n rows per task reach the final step.
    """
    agg = (
        lines.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    )
    top = agg.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "revenue")


def preview_lines(lines: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` clean lines in file order."""
    return lines.orderBy("line_id").limit(n)


def invoice_rollup(registered: DataFrame) -> DataFrame:
    """Per (customer, invoice, timestamp): revenue, items and distinct
    products; an invoice whose lines carry two timestamps gives two rows."""
    return registered.groupBy("customer_id", "invoice", "invoice_ts").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("order_revenue"),
        F.sum("quantity").cast("bigint").alias("order_items"),
        F.count_distinct("stock_code").cast("bigint").alias("order_products"),
    )


def approx_distinct_customers_monthly(registered: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct registered customers per month from mergeable HLL sketches.

    Small months are counted exactly (the sketch keeps a list of hashes
    until it fills); large ones are estimated within about 1%.
    """
    return registered.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_k)).cast("bigint").alias("customers_approx")
    )


def cohort_retention(registered: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort buying in
    each later calendar month.

    Lines are first reduced to distinct (customer, month) pairs, so the
    per-customer window sees at most one row per month of history.
    """
    active = registered.select("customer_id", month_start("invoice_ts").alias("m")).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort", F.min("m").over(w))
    period = (
        (F.year("m") * 12 + F.month("m")) - (F.year("cohort") * 12 + F.month("cohort"))
    ).cast("int")
    counts = with_cohort.groupBy("cohort", period.alias("period_number")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    sizes = counts.filter(F.col("period_number") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort",
        "period_number",
        "customers",
        "cohort_size",
        (F.lit(100.0) * F.col("customers") / F.col("cohort_size")).alias("retention_pct"),
    )


def cohort_matrix(cohorts: DataFrame, periods: int = 25) -> DataFrame:
    """Cohort × period matrix of retention; empty cells stay null."""
    wide = (
        cohorts.groupBy("cohort", "cohort_size")
        .pivot("period_number", list(range(periods)))
        .agg(F.first("retention_pct"))
    )
    return wide.select(
        "cohort", "cohort_size", *[F.col(str(p)).cast("double").alias(f"p{p}") for p in range(periods)]
    )
