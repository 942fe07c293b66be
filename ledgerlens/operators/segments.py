"""Naming, scoring and profiling customer segments.

Assignments are long tables ``(model, customer_id, cluster, …)``; every
operator here works on all models at once and keeps per-cluster statistics
as small aggregates that are joined back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import exact_quantiles_by

# Tier names by scaled value (>= 0.6, >= 0.3, below) for spend, recency
# (scored as 1 − scaled recency) and frequency.
SPEND_TIERS = ["High spend", "Mid spend", "Low spend"]
RECENCY_TIERS = ["Recent", "Active", "Dormant"]
FREQUENCY_TIERS = ["Frequent", "Regular", "Infrequent"]
TIER_CUTS = (0.6, 0.3)

OUTLIERS = "Outliers"
NOISE = -1


def nearest_centroid(points: DataFrame, centroids: DataFrame, max_centroids: int = 100_000) -> DataFrame:
    """Assign each point to the nearest centroid of every saved model.

    ``centroids`` is a saved model table (model, cluster, recency_z,
    frequency_z, monetary_z). Its size is checked and it is broadcast as
    one array per model; each point then picks its nearest centroid
    (ties to the lower cluster) with array functions, without a shuffle.
    """
    n = centroids.count()
    if n > max_centroids:
        raise ValueError(f"centroid table has {n} rows, more than the {max_centroids} that are broadcast")
    models = centroids.groupBy("model").agg(
        F.collect_list(F.struct("cluster", "recency_z", "frequency_z", "monetary_z")).alias("_cents")
    )
    joined = points.crossJoin(F.broadcast(models))
    dist = F.transform(
        "_cents",
        lambda c: F.struct(
            (
                F.pow(F.col("r_z") - c["recency_z"], 2)
                + F.pow(F.col("f_z") - c["frequency_z"], 2)
                + F.pow(F.col("m_z") - c["monetary_z"], 2)
            ).alias("d2"),
            c["cluster"].alias("cluster"),
        ),
    )
    best = F.array_min(dist)
    return joined.select(
        "model", *points.columns, best["cluster"].alias("cluster"), F.sqrt(best["d2"]).alias("centroid_distance")
    )


def _tier(v, names):
    return F.when(v >= TIER_CUTS[0], F.lit(names[0])).when(v >= TIER_CUTS[1], F.lit(names[1])).otherwise(F.lit(names[2]))


def label_segments(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Name and rank each cluster of each model from its mean winsorised
    recency, frequency and spend.

    Means are min-max scaled across the model's clusters (a zero range
    divides by 1); the score (1 − r) + f + m ranks clusters (1 = best,
    ties to the lower cluster). The name is '<spend>, <recency>'; if two
    clusters of a model share it, all gain ', <frequency>', and if names
    still collide all gain ' (<rank>)'. Cluster −1 (noise) is not named
    here; see :func:`label_segments_with_outliers`.
    """
    keys = keys or ["model"]
    stats = assigned.groupBy(*keys, "cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("recency_w").alias("mean_recency_w"),
        F.avg("frequency_w").alias("mean_frequency_w"),
        F.avg("monetary_w").alias("mean_monetary_w"),
    )
    wm = Window.partitionBy(*keys)

    def scaled(c):
        lo = F.min(c).over(wm)
        rng = F.max(c).over(wm) - lo
        return (F.col(c) - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)

    s = stats.select(
        "*",
        scaled("mean_recency_w").alias("_r"),
        scaled("mean_frequency_w").alias("_f"),
        scaled("mean_monetary_w").alias("_m"),
    )
    s = s.withColumn("_score", (F.lit(1.0) - F.col("_r")) + F.col("_f") + F.col("_m"))
    s = s.withColumn(
        "segment_rank",
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_score").desc(), F.col("cluster").asc())).cast("int"),
    )
    base = F.concat_ws(", ", _tier(F.col("_m"), SPEND_TIERS), _tier(F.lit(1.0) - F.col("_r"), RECENCY_TIERS))
    s = s.withColumn("_name1", base)
    s = s.withColumn("_name2", F.concat_ws(", ", F.col("_name1"), _tier(F.col("_f"), FREQUENCY_TIERS)))
    s = s.withColumn("_n", F.count(F.lit(1)).over(wm))
    s = s.withColumn("_d1", F.size(F.collect_set("_name1").over(wm)))
    s = s.withColumn("_d2", F.size(F.collect_set("_name2").over(wm)))
    name = (
        F.when(F.col("_d1") == F.col("_n"), F.col("_name1"))
        .when(F.col("_d2") == F.col("_n"), F.col("_name2"))
        .otherwise(F.concat(F.col("_name2"), F.lit(" ("), F.col("segment_rank").cast("string"), F.lit(")")))
    )
    return s.select(
        *keys, "cluster", "customers", "mean_recency_w", "mean_frequency_w", "mean_monetary_w",
        name.alias("segment"), "segment_rank",
    )


def label_segments_with_outliers(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Segment naming when a model marks noise (cluster −1).

    Other clusters are named by :func:`label_segments` on non-noise
    customers only; noise is 'Outliers', ranked after all others. A model
    with exactly one cluster and no noise names it 'Cluster 0'.
    """
    keys = keys or ["model"]
    named = label_segments(assigned.filter(F.col("cluster") != NOISE), keys)
    noise = assigned.filter(F.col("cluster") == NOISE).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    max_rank = named.groupBy(*keys).agg(F.max("segment_rank").alias("_max"), F.count(F.lit(1)).alias("_k"))
    noise_rows = noise.join(max_rank, keys, "left").select(
        *keys,
        F.lit(NOISE).cast("int").alias("cluster"),
        "customers",
        F.lit(None).cast("double").alias("mean_recency_w"),
        F.lit(None).cast("double").alias("mean_frequency_w"),
        F.lit(None).cast("double").alias("mean_monetary_w"),
        F.lit(OUTLIERS).alias("segment"),
        (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("int").alias("segment_rank"),
    )
    has_noise = noise.select(*keys, F.lit(True).alias("_has_noise"))
    single = named.join(max_rank, keys).join(has_noise, keys, "left")
    renamed = single.select(
        *keys, "cluster", "customers", "mean_recency_w", "mean_frequency_w", "mean_monetary_w",
        F.when((F.col("_k") == 1) & F.col("_has_noise").isNull(), F.lit("Cluster 0")).otherwise(F.col("segment")).alias("segment"),
        "segment_rank",
    )
    return renamed.unionByName(noise_rows)


def attach_segments(assigned: DataFrame, labels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Join segment names and ranks to every assigned customer. Density models
    may have many clusters, so Spark decides by size whether to broadcast."""
    keys = keys or ["model"]
    return assigned.join(labels.select(*keys, "cluster", "segment", "segment_rank"), [*keys, "cluster"])


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Per (model, segment): customers, mean raw R, F, M and total spend,
    rounded half-to-even to one decimal."""
    agg = segments.groupBy("model", "segment", "segment_rank").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("r"),
        F.avg(F.col("frequency").cast("double")).alias("f"),
        F.avg(F.col("monetary").cast("double")).alias("m"),
        F.sum(F.col("monetary")).cast("double").alias("t"),
    )
    return agg.select(
        "model", "segment", "segment_rank", "customers",
        F.bround("r", 1).alias("avg_recency"),
        F.bround("f", 1).alias("avg_frequency"),
        F.bround("m", 1).alias("avg_monetary"),
        F.bround("t", 1).alias("total_revenue"),
    )


def segment_relative_profile(segments: DataFrame) -> DataFrame:
    """Segment means of raw R, F, M scaled by the model's largest segment
    mean: 1 − R/max, F/max, M/max; a zero maximum leaves the mean."""
    agg = segments.groupBy("model", "segment").agg(
        F.avg(F.col("recency").cast("double")).alias("r"),
        F.avg(F.col("frequency").cast("double")).alias("f"),
        F.avg(F.col("monetary").cast("double")).alias("m"),
    )
    w = Window.partitionBy("model")

    def rel(c, invert=False):
        mx = F.max(c).over(w)
        ratio = F.col(c) / mx
        return F.when(mx == 0, F.col(c)).otherwise(F.lit(1.0) - ratio if invert else ratio)

    return agg.select(
        "model", "segment",
        rel("r", True).alias("recency_score"),
        rel("f").alias("frequency_score"),
        rel("m").alias("monetary_score"),
    )


def segment_spend_distribution(segments: DataFrame) -> DataFrame:
    """Box-plot statistics of raw spend per (model, segment)."""
    vals = segments.select("model", "segment", F.col("monetary").cast("double").alias("v"))
    q = exact_quantiles_by(vals, ["model", "segment"], {"v": [0.25, 0.5, 0.75]}).select(
        "model", "segment", F.col("v__q0").alias("q1"), F.col("v__q1").alias("median"), F.col("v__q2").alias("q3")
    )
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    j = vals.join(F.broadcast(q), ["model", "segment"])
    return j.groupBy("model", "segment", "q1", "median", "q3").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).cast("bigint").alias("n_outliers"),
    ).select("model", "segment", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def segment_customer_share(segments: DataFrame) -> DataFrame:
    """Share of each model's customers in each segment (outliers included)."""
    agg = segments.groupBy("model", "segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    w = Window.partitionBy("model")
    return agg.select("model", "segment", "customers", (F.lit(100.0) * F.col("customers") / F.sum("customers").over(w)).alias("pct"))


def segment_profile_zscores(segments: DataFrame) -> DataFrame:
    """Mean winsorised R, F, M per (model, segment), z-scored across all
    those rows (population deviation; 0 replaced by 1)."""
    agg = segments.groupBy("model", "segment").agg(
        F.avg("recency_w").alias("r"), F.avg("frequency_w").alias("f"), F.avg("monetary_w").alias("m")
    )
    stats = agg.agg(*[F.avg(c).alias(f"{c}_mu") for c in "rfm"], *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"])
    j = agg.crossJoin(F.broadcast(stats))

    def z(c):
        sd = F.col(f"{c}_sd")
        return (F.col(c) - F.col(f"{c}_mu")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)

    return j.select("model", "segment", z("r").alias("recency_z"), z("f").alias("frequency_z"), z("m").alias("monetary_z"))


def segment_revenue_share(segments: DataFrame) -> DataFrame:
    """Share of winsorised spend per segment within each model; a model
    whose total is not positive has no rows."""
    agg = segments.groupBy("model", "segment").agg(F.sum("monetary_w").alias("spend"))
    total = F.sum("spend").over(Window.partitionBy("model"))
    out = agg.select("model", "segment", "spend", total.alias("_t"))
    return out.filter(F.col("_t") > 0).select("model", "segment", "spend", (F.lit(100.0) * F.col("spend") / F.col("_t")).alias("pct"))


def segment_model_crosstab(segments: DataFrame, models: list[str]) -> DataFrame:
    """Customers per segment name under each model, side by side; null
    where a model has no such segment. Spend-tier names first
    (alphabetically), then other names, then 'Outliers'."""
    wide = segments.groupBy("segment").pivot("model", models).agg(F.count(F.lit(1)))
    group = (
        F.when(F.col("segment") == OUTLIERS, F.lit(2))
        .when(F.col("segment").rlike("^(High|Mid|Low) spend"), F.lit(0))
        .otherwise(F.lit(1))
    )
    w = Window.orderBy(group, F.col("segment"))
    return wide.select(
        "segment", *[F.col(m).cast("bigint").alias(m) for m in models], F.row_number().over(w).cast("int").alias("row_order")
    )


def assignment_confidence(assigned: DataFrame, bins: int = 30, low: float = 0.6) -> DataFrame:
    """Histogram of soft-assignment confidence on [0, 1] in equal bins
    (1 goes to the last bin; noise counts as 0), with the share strictly
    below ``low``."""
    conf = F.when(F.col("cluster") == NOISE, F.lit(0.0)).otherwise(F.col("confidence"))
    b = F.least(F.floor(conf * bins), F.lit(bins - 1)).cast("int")
    counts = assigned.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    share = assigned.agg((F.lit(100.0) * F.avg(F.when(conf < low, 1.0).otherwise(0.0))).alias("low_pct"))
    grid = assigned.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .crossJoin(F.broadcast(share))
        .select(
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("lower"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("customers"),
            "low_pct",
        )
    )
