"""Segment models fitted on this data: k-means segmentation job, elbow
sweep, Gaussian mixture, Ward and density segmentations, the comparison
job, and the principal-component views."""

from __future__ import annotations

import time
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cluster_metrics as cm
from ledgerlens.operators import clustering as cl
from ledgerlens.operators import rfm as rfm_ops
from ledgerlens.operators import segments as seg
from ledgerlens.operators.density import density_clusters
from ledgerlens.plans.rfm import rfm_points, rfm_table
from ledgerlens.plans.segments import SAVED_MODELS, _labelled, assigned_points, scorecard
from ledgerlens.session import checkpointed, run_dir
from ledgerlens.sources.exports import export_segments as write_segments_csv


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkpointed(rfm_points(spark, tables_dir))


def _kmeans_assign(points: DataFrame, k: int, restarts: int = 10) -> DataFrame:
    fit = cl.kmeans_restarts(points, [k], restarts)[k]
    return cl.assign_to_centres(points, fit["centres"])


def rfm_segmentation_job(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Whole segmentation job: RFM points, k-means (best of ten starts),
    named segments joined to raw R, F, M; writes the CSV export, the
    partition's silhouette by squared distances and the segment profiles."""
    out = run_dir(spark, "rfm_segmentation_job")
    customers = rfm_table(spark, tables_dir)
    pts = checkpointed(rfm_ops.rfm_points(customers))
    n = pts.count()
    k_eff = max(1, min(k, n - 1)) if n < 5 else k
    assigned = checkpointed(_kmeans_assign(pts, k_eff).withColumn("model", F.lit("kmeans")))
    labels = seg.label_segments(assigned)
    named = seg.attach_segments(assigned, labels)
    rows = customers.join(named.select("customer_id", "cluster", "segment", "segment_rank"), "customer_id")
    rows.write.mode("overwrite").parquet(f"{out}/segments")
    result = spark.read.parquet(f"{out}/segments").select(
        "customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int").alias("cluster"), "segment", "segment_rank"
    )
    write_segments_csv(result, out)
    spark.createDataFrame([(cm.squared_silhouette(assigned),)], "squared_silhouette double").write.parquet(f"{out}/silhouette")
    seg.segment_profiles(result.withColumn("model", F.lit("kmeans"))).write.mode("overwrite").parquet(f"{out}/segment_profiles")
    return result


def elbow_curve(spark: SparkSession, tables_dir: str, max_k: int = 6, restarts: int = 10) -> DataFrame:
    """Inertia and exact silhouette of the best of ten k-means fits for
    k = 2 … min(max_k, n − 1), all fits stepped together."""
    pts = _points(spark, tables_dir)
    n = pts.count()
    ks = list(range(2, min(max_k, n - 1) + 1))
    if not ks:
        return spark.createDataFrame([], "k int, inertia double, silhouette double")
    fits = cl.kmeans_restarts(pts, ks, restarts)
    parts = [cl.assign_to_centres(pts, fits[k]["centres"], {"k": k}) for k in ks]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    sil = cm.silhouette(checkpointed(allp), ["k"])
    inert = spark.createDataFrame([(k, float(fits[k]["inertia"])) for k in ks], "k int, inertia double")
    return inert.join(sil.select(F.col("k").cast("int").alias("k"), "silhouette"), "k").select("k", "inertia", "silhouette")


def gmm_fit(spark: SparkSession, tables_dir: str, k: int = 4, restarts: int = 5):
    pts = _points(spark, tables_dir)
    return pts, cl.gmm_fit(pts, k, restarts)


def gmm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagonal Gaussian mixture (k = 4, best of 5 starts): most probable
    component and its posterior; the parameters, their log-likelihood and
    whether the fit converged are written beside the assignments."""
    out = run_dir(spark, "gmm_segments")
    pts, fit = gmm_fit(spark, tables_dir)
    rows = [
        (j, float(fit["w"][j]), *[float(v) for v in fit["mu"][j]], *[float(v) for v in fit["var"][j]], float(fit["log_likelihood"]), fit["converged"])
        for j in range(fit["k"])
    ]
    spark.createDataFrame(
        rows, "component int, weight double, mu_r double, mu_f double, mu_m double, var_r double, var_f double, var_m double, log_likelihood double, converged boolean"
    ).write.mode("overwrite").parquet(f"{out}/parameters")
    return cl.gmm_assign(pts.select("customer_id", *cl.COORDS), fit).select("customer_id", "cluster", "confidence")


def assignment_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the mixture's assignment confidence (30 bins) and the
    share of customers below 0.6."""
    return seg.assignment_confidence(gmm_segments(spark, tables_dir), 30, 0.6)


def _micro_model(pts: DataFrame, micro: int = 256):
    assigned, centres, weights = cl.micro_clusters(pts, micro)
    return checkpointed(assigned), centres, weights


def _map_micro(assigned: DataFrame, labels: np.ndarray) -> DataFrame:
    spark = assigned.sparkSession
    m = spark.createDataFrame([(i, int(label)) for i, label in enumerate(labels)], "cluster int, _final int")
    return assigned.join(F.broadcast(m), "cluster").select("customer_id", *cl.COORDS, F.col("_final").alias("cluster"), F.lit(1.0).alias("confidence"))


def ward_assignments(pts: DataFrame, k: int = 4) -> DataFrame:
    assigned, centres, weights = _micro_model(pts)
    labels = cl.ward_merge(centres, weights, min(k, int((weights > 0).sum())))
    return _map_micro(assigned, labels)


def ward_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward-linkage segmentation cut at four clusters. Customers are first
    reduced by k-means to 256 weighted micro-clusters, which Ward's
    criterion then merges; approximate by design."""
    pts = _points(spark, tables_dir)
    a = ward_assignments(pts).withColumn("model", F.lit("ward"))
    w = a.join(pts.select("customer_id", "recency_w", "frequency_w", "monetary_w"), "customer_id")
    named = seg.attach_segments(w, seg.label_segments(w))
    return named.select("customer_id", "cluster", "segment", "segment_rank")


def density_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density-based hierarchical segmentation (minimum cluster size 30):
    noise is −1 and confidence is membership strength. All customers take
    part; their distances are told apart by factors of two."""
    pts = _points(spark, tables_dir)
    w = checkpointed(density_clusters(pts).withColumn("model", F.lit("density")))
    named = seg.attach_segments(w, seg.label_segments_with_outliers(w))
    return named.select("customer_id", "cluster", "confidence", "segment", "segment_rank")


def cluster_comparison_job(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """k-means, Gaussian mixture, Ward and density clustering of the same
    points, with one scorecard that also tells how long each took; customer
    shares and profile z-scores are written beside it."""
    out = run_dir(spark, "cluster_comparison_job")
    pts = _points(spark, tables_dir)
    xyz = pts.select("customer_id", *cl.COORDS)
    models = {
        "kmeans": lambda: _kmeans_assign(xyz, k).withColumn("confidence", F.lit(1.0)),
        "gmm": lambda: cl.gmm_assign(xyz, cl.gmm_fit(xyz, k, 5)),
        "ward": lambda: ward_assignments(xyz, k),
        "density": lambda: density_clusters(xyz),
    }
    found, seconds = [], []
    for name, assign in models.items():
        start = time.monotonic()
        found.append(checkpointed(assign().select(F.lit(name).alias("model"), "customer_id", "cluster", "confidence", *cl.COORDS)))
        seconds.append((name, time.monotonic() - start))
    allm = reduce(DataFrame.unionByName, found)
    allm = checkpointed(allm.join(pts.select("customer_id", "recency_w", "frequency_w", "monetary_w"), "customer_id"))
    named = seg.attach_segments(allm, seg.label_segments_with_outliers(allm))
    named.write.mode("overwrite").parquet(f"{out}/assignments")
    seg.segment_customer_share(named).write.mode("overwrite").parquet(f"{out}/segment_customer_share")
    seg.segment_profile_zscores(named).write.mode("overwrite").parquet(f"{out}/segment_profile_zscores")
    times = spark.createDataFrame(seconds, "model string, fit_seconds double")
    scorecard(allm, ["model"]).join(times, "model").write.mode("overwrite").parquet(f"{out}/scorecard")
    return spark.read.parquet(f"{out}/scorecard")


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores on the first two principal components of the standardized
    RFM points, with explained-variance ratios."""
    pts = _points(spark, tables_dir)
    return cl.pca_project(pts, *cl.pca_fit(pts))


def segment_hulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convex outline of each saved model's segments in the projection."""
    assigned = assigned_points(spark, tables_dir)
    # Each saved model holds every customer once.
    pts = assigned.filter(F.col("model") == SAVED_MODELS[0])
    proj = cl.pca_project(pts, *cl.pca_fit(pts))
    segs = _labelled(assigned).select("model", "customer_id", "segment")
    j = proj.join(segs, "customer_id").filter(F.col("segment") != seg.OUTLIERS)
    return cl.convex_hulls(j.select("model", "segment", "customer_id", "pc1", "pc2"), ["model", "segment"])
