"""Statistical aggregates returned as one-row (or one-row-per-group)
DataFrames.

A one-row result is joined back with ``crossJoin(broadcast(...))``, whose
size is fixed, so no statistic passes through the driver.

Exact linear-interpolation quantiles take one of two routes, chosen by a
measured bound. Spark's ``percentile`` keeps one counter per distinct
value of a group in the task that merges it; it is used when a cheap
distinct-count sketch shows at most ``map_limit`` distinct values per
group. Above that the values are ranked by range partitioning
(:func:`ledgerlens.functions.ranking.running_totals`) and the two ranks
around each quantile position are read off, so no task ever holds a
whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_LIMIT = 1_000_000


def _percentile_aggs(spec: dict[str, list[float]]):
    aggs = []
    for c, probs in spec.items():
        x = F.col(c).cast("double")
        for i, p in enumerate(probs):
            aggs.append(F.percentile(x, F.lit(float(p))).alias(f"{c}__q{i}"))
    return aggs


def _ranked_quantiles(df: DataFrame, keys: list[str], c: str, probs: list[float]) -> DataFrame:
    from ledgerlens.functions.ranking import running_totals

    vals = df.select(*keys, F.col(c).cast("double").alias("_v")).filter(F.col("_v").isNotNull()).withColumn("_one", F.lit(1))
    ranked = running_totals(vals, [F.col("_v")], ["_one"], keys)
    n = ranked.groupBy(*keys).agg(F.max("_rank").alias("_n"))
    j = ranked.join(F.broadcast(n), keys) if keys else ranked.crossJoin(F.broadcast(n))
    aggs = []
    conds = None
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo = F.floor(pos) + 1
        hi = F.least(lo + 1, F.col("_n"))
        frac = pos - F.floor(pos)
        a = F.max(F.when(F.col("_rank") == lo, F.col("_v")))
        b = F.max(F.when(F.col("_rank") == hi, F.col("_v")))
        f = F.max(F.when(F.col("_rank") == lo, frac))
        aggs.append((a + f * (b - a)).alias(f"{c}__q{i}"))
        hit = (F.col("_rank") == lo) | (F.col("_rank") == hi)
        conds = hit if conds is None else conds | hit
    return j.filter(conds).groupBy(*keys).agg(*aggs)


def _distinct_bound(df: DataFrame, keys: list[str], cols: list[str]) -> int:
    per = df.groupBy(*keys).agg(*[F.approx_count_distinct(c, 0.02).alias(c) for c in cols])
    row = per.agg(*[F.max(c).alias(c) for c in cols]).first()
    return max([(row[c] or 0) for c in cols] + [0])


def quantiles_by(df: DataFrame, keys: list[str], spec: dict[str, list[float]], map_limit: int = MAP_LIMIT) -> DataFrame:
    """Exact linear-interpolation quantiles (position (n − 1)·p) of each
    column per group of ``keys``; columns ``<col>__q<i>``."""
    if _distinct_bound(df, keys, list(spec)) * 1.1 <= map_limit:
        return df.groupBy(*keys).agg(*_percentile_aggs(spec))
    out = None
    for c, probs in spec.items():
        q = _ranked_quantiles(df, keys, c, probs)
        if out is None:
            out = q
        elif keys:
            out = out.join(q, keys, "full")
        else:
            out = out.crossJoin(q)
    return out


def exact_quantiles(df: DataFrame, spec: dict[str, list[float]], accuracy: int | None = None, map_limit: int = MAP_LIMIT) -> DataFrame:
    """One-row exact quantiles of each column; with ``accuracy`` set,
    ``percentile_approx`` sketches are used instead."""
    if accuracy is not None:
        return df.agg(
            *[
                F.percentile_approx(F.col(c).cast("double"), F.lit(float(p)), accuracy).alias(f"{c}__q{i}")
                for c, probs in spec.items()
                for i, p in enumerate(probs)
            ]
        )
    return quantiles_by(df, [], spec, map_limit)


def exact_quantiles_by(df: DataFrame, keys: list[str], spec: dict[str, list[float]], map_limit: int = MAP_LIMIT) -> DataFrame:
    return quantiles_by(df, keys, spec, map_limit)


def median_exact(c: str):
    """Median that averages the two middle values (aggregate expression for
    columns whose distinct values are bounded)."""
    return F.percentile(F.col(c).cast("double"), F.lit(0.5))
