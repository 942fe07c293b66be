"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark SQL built-ins, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_key(c: Column | str) -> Column:
    """Customer number as an integer string: ``10000471.0`` and ``10000471``
    both give ``10000471``; null stays null (a guest).

    Ids that are not numbers are kept as written rather than turned into
    guests.
    """
    c = col_(c)
    as_int = c.try_cast("double").try_cast("bigint").cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(as_int, c))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (23:00 to the
    next day's 01:00 is 0), as BIGINT."""
    return F.timestamp_diff("DAY", col_(start), col_(end)).cast("bigint")


def week_index(ts: Column | str) -> Column:
    """Whole Monday-to-Sunday weeks since Monday 1969-12-29 of the date."""
    return F.floor((F.unix_date(F.to_date(col_(ts))) + F.lit(3)) / F.lit(7)).cast("bigint")


def week_ending(ts: Column | str) -> Column:
    """The Sunday (a DATE) that closes the Monday-to-Sunday week of ``ts``."""
    d = F.to_date(col_(ts))
    return F.date_add(d, F.lit(6) - F.weekday(d))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts`` as a DATE (no time zone)."""
    return F.trunc(F.to_date(col_(ts)), "month")


def clip(c: Column | str, lower: Column | None, upper: Column | None) -> Column:
    """Clip to [lower, upper], keeping nulls null (``least``/``greatest``
    alone would skip a null input)."""
    c = col_(c)
    out = c
    if lower is not None:
        out = F.greatest(out, lower)
    if upper is not None:
        out = F.least(out, upper)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI mode would raise)."""
    return F.try_divide(num, den)


def pearson_r_agg(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation as an aggregate; null when fewer than two
    rows or when either column is constant (``corr`` raises on those in
    ANSI mode)."""
    x, y = col_(x), col_(y)
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(den > 0, F.try_divide(F.covar_samp(x, y), den))


_HALF_LN_2PI = 0.5 * math.log(2.0 * math.pi)


def lgamma(x: Column | str) -> Column:
    """ln Γ(x) for x > 0, accurate to about 1e-13.

    Spark SQL has no log-gamma, so shift the argument up by 6 with the
    recurrence Γ(x+1) = x·Γ(x) and apply Stirling's series there.
    """
    x = col_(x)
    z = x + F.lit(6.0)
    zi = F.lit(1.0) / z
    zi2 = zi * zi
    series = zi * (
        F.lit(1.0 / 12.0)
        - zi2 * (F.lit(1.0 / 360.0) - zi2 * (F.lit(1.0 / 1260.0) - zi2 * (F.lit(1.0 / 1680.0) - zi2 * F.lit(1.0 / 1188.0))))
    )
    stirling = (z - F.lit(0.5)) * F.log(z) - z + F.lit(_HALF_LN_2PI) + series
    shift = F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    return stirling - shift


def width_bucket_clamped(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 0 … bins−1 on [lo, hi]; the maximum goes to the last
    bin; a zero-width range puts everything in bin 0."""
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((value - lo) / width)
    return (
        F.when(hi <= lo, F.lit(0))
        .otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
        .cast("int")
    )
