"""From raw invoice lines to clean sale lines.

The order of the steps matters and is kept: country and non-product
filters, then netting of cancellations against sales, then the quantity,
price and date checks, then removal of lines keyed twice, then derived
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import customer_key

# Country spellings that are renamed before anything else.
COUNTRY_ALIASES = {"EIRE": "Ireland"}

# Country values that are not a real destination; their lines are dropped.
EXCLUDED_COUNTRIES = ["European Community", "Korea", "West Indies", "Unspecified"]

# Descriptions of non-product lines: exact text, a case-sensitive
# substring, and upper-case substrings (postage, web fees, bank charges,
# manual corrections, marketplace fees, charity commission, samples, tests).
BAD_DEBT_DESCRIPTION = "Adjust bad debt"
ADJUSTMENT_SUBSTRING = "Adjustment"
NOISE_TERMS = ["POSTAGE", "DOTCOM", "BANK CHARGES", "MANUAL", "AMAZONFEE", "CRUK", "SAMPLES", "TEST"]

# Upper-cased stock codes starting with this prefix are postage lines.
POSTAGE_CODE_PREFIX = "POST"

# Invoices starting with this letter (case-sensitive) are cancellations.
CANCEL_PREFIX = "C"

MIN_PRICE = "0.01"

SOURCE_KEY = ["invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer_id", "country"]

CLEAN_COLUMNS = [
    "line_id",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "is_guest",
    "revenue",
    "month",
]


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def normalize_countries(
    raw: DataFrame,
    aliases: dict[str, str] | None = None,
    excluded: list[str] | None = None,
) -> DataFrame:
    """Rename country aliases and drop excluded countries; a null country
    is kept (it is not one of the excluded values)."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    excluded = EXCLUDED_COUNTRIES if excluded is None else excluded
    country = F.col("country")
    renamed = country
    for old, new in aliases.items():
        renamed = F.when(country == old, F.lit(new)).otherwise(renamed)
    out = raw.withColumn("country", renamed)
    if excluded:
        out = out.filter(~_false_if_null(F.col("country").isin(excluded)))
    return out


def is_non_product_line(
    noise_terms: list[str] | None = None,
    code_prefix: str = POSTAGE_CODE_PREFIX,
) -> Column:
    """True for fee, postage, adjustment and test lines (and a null
    description); never null."""
    terms = NOISE_TERMS if noise_terms is None else noise_terms
    desc = F.col("description")
    # One pattern for all terms: each description is upper-cased and read once.
    noisy = F.upper(desc).rlike("|".join(rf"\Q{t}\E" for t in terms)) if terms else F.lit(False)
    return (
        desc.isNull()
        | _false_if_null(desc == BAD_DEBT_DESCRIPTION)
        | _false_if_null(desc.contains(ADJUSTMENT_SUBSTRING))
        | _false_if_null(noisy)
        | _false_if_null(F.upper(F.col("stock_code")).startswith(code_prefix))
    )


def drop_non_product_lines(raw: DataFrame, noise_terms: list[str] | None = None) -> DataFrame:
    return raw.filter(~is_non_product_line(noise_terms))


def line_filters(raw: DataFrame) -> DataFrame:
    """Country renaming and exclusions, then the non-product filter."""
    return drop_non_product_lines(normalize_countries(raw))


def is_cancellation() -> Column:
    return F.col("invoice").startswith(CANCEL_PREFIX)


def cancellation_lines(filtered: DataFrame) -> DataFrame:
    """Registered customers' cancellation lines with a date, copies kept.

    ``filtered`` is the output of :func:`line_filters`.
    """
    return filtered.filter(is_cancellation() & F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()).select(
        customer_key("customer_id").alias("customer_id"), "invoice_ts", "invoice"
    )


# Columns that spread sale lines over tasks by what they can net and collapse
# with: customer number, product, quantity, and for guests a slice of invoices.
NETTING_KEY = ["_customer", "stock_code", "_quantity", "_slice"]


def _keyed_sales(filtered: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Sale lines with ``is_netted`` and the columns of ``NETTING_KEY``.

    Sales and cancellations of a key are read in one sorted pass, the
    cancellations first, so the lines are read and shuffled once. Guests'
    keys are the largest; as they never match, they are cut into slices.
    """
    cancels = is_cancellation()
    matched = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("quantity").isNotNull()
    lines = filtered.filter(~cancels | (cancels & matched)).withColumns(
        {
            "_customer": customer_key("customer_id"),
            "_quantity": F.when(cancels, F.abs("quantity")).otherwise(F.col("quantity")),
            "_slice": F.when(F.col("customer_id").isNull(), F.pmod(F.xxhash64("invoice"), F.lit(salt_buckets))).otherwise(F.lit(0)),
            "_sale": F.when(cancels, 0).otherwise(1),
        }
    )
    in_order = Window.partitionBy(*NETTING_KEY).orderBy("_sale", "line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sales_so_far, lines_so_far = F.sum("_sale").over(in_order), F.count(F.lit(1)).over(in_order)
    return (
        lines.withColumn("is_netted", sales_so_far <= lines_so_far - sales_so_far)
        .filter(F.col("_sale") == 1)
        .select(*filtered.columns, "is_netted", *[c for c in NETTING_KEY if c not in filtered.columns])
    )


def marked_sales(filtered: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Sale lines with ``is_netted``: whether a cancellation removes them.

    Lines match on (customer number, stock code, quantity = |cancelled
    quantity|). A key with n cancellation rows loses its n sale rows with
    the smallest ``line_id``; price and time are ignored and guests never
    match. Every row counts, re-delivered copies included.
    """
    return _keyed_sales(filtered, salt_buckets).select(*filtered.columns, "is_netted")


def net_cancellations(filtered: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Remove, for each cancellation, the earliest matching sale line, as
    marked by :func:`marked_sales`."""
    return marked_sales(filtered, salt_buckets).filter(~F.col("is_netted")).drop("is_netted")


def is_valid_sale(min_price: str = MIN_PRICE) -> Column:
    return _false_if_null(
        (F.col("quantity") > 0)
        & (F.col("price") >= F.lit(min_price).cast("decimal(18,4)"))
        & F.col("invoice_ts").isNotNull()
    )


def valid_sale_lines(df: DataFrame, min_price: str = MIN_PRICE) -> DataFrame:
    """Positive quantity, price of at least ``min_price`` (compared as a
    decimal) and a known invoice time."""
    return df.filter(is_valid_sale(min_price))


def dedupe_lines(keyed: DataFrame) -> DataFrame:
    """Rows equal in the eight source columns (customer number normalised,
    nulls equal) collapse to the one with the smallest ``line_id``.

    ``keyed`` has the columns of ``NETTING_KEY`` too. Equal lines share them,
    so they collapse where netting left them, without another shuffle.
    """
    named = keyed.drop("customer_id").withColumnRenamed("_customer", "customer_id")
    return named.groupBy(*SOURCE_KEY, "_quantity", "_slice").agg(F.min("line_id").alias("line_id")).select("line_id", *SOURCE_KEY)


def derive_line_columns(df: DataFrame) -> DataFrame:
    """Guest flag, integer-string customer id, line revenue and month."""
    return df.select(
        "line_id",
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        "price",
        customer_key("customer_id").alias("customer_id"),
        "country",
        F.col("customer_id").isNull().alias("is_guest"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(29,4)").alias("revenue"),
        F.date_format("invoice_ts", "yyyy-MM").alias("month"),
    )


def clean_filtered_lines(filtered: DataFrame) -> DataFrame:
    """From the output of :func:`line_filters` to clean sale lines."""
    unnetted = _keyed_sales(filtered).filter(~F.col("is_netted"))
    return derive_line_columns(dedupe_lines(valid_sale_lines(unnetted)))


def clean_lines(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain from typed raw lines to clean sale lines."""
    return clean_filtered_lines(line_filters(raw))


def clean_amounts(raw: DataFrame) -> DataFrame:
    """The lines of :func:`clean_lines` without their descriptions, the widest
    column. Lines keyed twice are told apart by a 64-bit hash of it instead."""
    hashed = line_filters(raw).withColumn("description", F.xxhash64("description"))
    return clean_filtered_lines(hashed).drop("description")


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Every raw row that :func:`clean_lines` leaves out, as delivered, with
    the first ``reason`` that applies: excluded_country, non_product,
    cancellation, netted, invalid or duplicate.

    A row keeps its delivered country and customer number beside the cleaned
    ones through all steps, so re-delivered rows with the same ``line_id`` stay apart.
    """
    delivered = [F.col("_country").alias("country") if c == "country" else F.col(c) for c in raw.columns]
    named = normalize_countries(raw.withColumn("_country", F.col("country")), excluded=[])
    early = (
        F.when(_false_if_null(F.col("country").isin(EXCLUDED_COUNTRIES)), "excluded_country")
        .when(is_non_product_line(), "non_product")
        .when(is_cancellation(), "cancellation")
    )
    dropped = named.select(*delivered, early.alias("reason")).filter(F.col("reason").isNotNull())
    counted = ~F.col("is_netted") & is_valid_sale()
    alike = [c for c in SOURCE_KEY if c != "customer_id"]
    copies = Window.partitionBy("_customer", *alike, "_quantity", "_slice", "_counted").orderBy("line_id")
    sales = (
        _keyed_sales(line_filters(raw.withColumn("_country", F.col("country"))))
        .withColumn("_counted", counted)
        .withColumn("_copy", F.row_number().over(copies))
    )
    late = F.when(F.col("is_netted"), "netted").when(~F.col("_counted"), "invalid").when(F.col("_copy") > 1, "duplicate")
    removed = sales.select(*delivered, late.alias("reason")).filter(F.col("reason").isNotNull())
    return dropped.unionByName(removed)
