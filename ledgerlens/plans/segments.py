"""Segment analyses: scoring customers with the saved k-means segment
models, naming segments, profiles, shares and validity indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cluster_metrics as cm
from ledgerlens.operators import rfm as rfm_ops
from ledgerlens.operators import segments as seg
from ledgerlens.plans import inputs
from ledgerlens.plans.rfm import rfm_table
from ledgerlens.session import checkpointed, run_dir
from ledgerlens.sources.exports import export_segments as write_segments_csv

SAVED_MODELS = ["kmeans4", "kmeans6"]


def assigned_points(spark: SparkSession, tables_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Every registered customer's point assigned to its nearest centroid
    under each saved model (kept in the shared folder, as several reports
    read it). ``customers`` is their written RFM table, if the caller has it."""
    pts = rfm_ops.rfm_points(rfm_table(spark, tables_dir) if customers is None else customers)
    return checkpointed(seg.nearest_centroid(pts, inputs.segment_centroids(spark, tables_dir)))


def _labelled(assigned: DataFrame) -> DataFrame:
    return seg.attach_segments(assigned, seg.label_segments(assigned))


def nearest_centroid_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer scored by each saved model: cluster and segment."""
    a = _labelled(assigned_points(spark, tables_dir))
    return a.select("model", "customer_id", "cluster", "r_z", "f_z", "m_z", "segment", "segment_rank")


def label_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and ranks of each saved model's clusters."""
    return seg.label_segments(assigned_points(spark, tables_dir))


def _segments_with_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = rfm_table(spark, tables_dir)
    return _labelled(assigned_points(spark, tables_dir, customers)).join(customers, "customer_id")


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_profiles(_segments_with_rfm(spark, tables_dir))


def segment_relative_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_relative_profile(_segments_with_rfm(spark, tables_dir))


def segment_spend_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_spend_distribution(_segments_with_rfm(spark, tables_dir))


def segment_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_customer_share(_labelled(assigned_points(spark, tables_dir)))


def segment_profile_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_profile_zscores(_labelled(assigned_points(spark, tables_dir)))


def segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_revenue_share(_labelled(assigned_points(spark, tables_dir)))


def segment_model_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.segment_model_crosstab(_labelled(assigned_points(spark, tables_dir)), SAVED_MODELS)


def export_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmented customers of the four-segment model written as CSV with a
    header; returns the file read back."""
    customers = rfm_table(spark, tables_dir)
    a = _labelled(assigned_points(spark, tables_dir, customers)).filter(F.col("model") == "kmeans4")
    rows = customers.join(a.select("customer_id", "segment"), "customer_id")
    return write_segments_csv(rows, run_dir(spark, "export_segments"))


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.silhouette(assigned_points(spark, tables_dir), ["model"])


def sampled_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.sampled_silhouette(assigned_points(spark, tables_dir), ["model"], 2000)


def davies_bouldin_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.davies_bouldin(assigned_points(spark, tables_dir), ["model"])


def calinski_harabasz_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cm.calinski_harabasz(assigned_points(spark, tables_dir), ["model"])


def scorecard(assigned: DataFrame, keys: list[str]) -> DataFrame:
    """One row per model: clusters, silhouette, Davies-Bouldin,
    Calinski-Harabasz, outlier share and smallest segment share."""
    sizes = assigned.groupBy(*keys, "cluster").agg(F.count(F.lit(1)).alias("n"))
    shares = sizes.groupBy(*keys).agg(
        F.sum("n").alias("_all"),
        F.sum(F.when(F.col("cluster") == cm.NOISE, F.col("n")).otherwise(0)).alias("_noise"),
        F.min(F.when(F.col("cluster") != cm.NOISE, F.col("n"))).alias("_small"),
        F.count(F.when(F.col("cluster") != cm.NOISE, 1)).alias("n_clusters"),
    )
    sil = cm.silhouette(assigned, keys).select(*keys, "silhouette")
    db = cm.davies_bouldin(assigned, keys).select(*keys, "davies_bouldin")
    ch = cm.calinski_harabasz(assigned, keys).select(*keys, "calinski_harabasz")
    return (
        shares.join(sil, keys, "left")
        .join(db, keys, "left")
        .join(ch, keys, "left")
        .select(
            *keys,
            F.col("n_clusters").cast("bigint").alias("n_clusters"),
            "silhouette",
            "davies_bouldin",
            "calinski_harabasz",
            (F.lit(100.0) * F.col("_noise") / F.col("_all")).alias("outlier_pct"),
            F.try_divide(F.lit(100.0) * F.col("_small"), (F.col("_all") - F.col("_noise")).cast("double")).alias(
                "smallest_segment_pct"
            ),
        )
    )


def clustering_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard(assigned_points(spark, tables_dir), ["model"])
