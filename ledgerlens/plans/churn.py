"""Churn analyses over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import churn as ch
from ledgerlens.operators.rfm import rfm
from ledgerlens.plans import inputs
from ledgerlens.plans.segments import _labelled, assigned_points
from ledgerlens.session import checkpointed, run_dir
from ledgerlens.sources.exports import export_churn_scores as write_scores_csv

WINDOW_DAYS = 90

# DuckDB statement of the labelled churn table over ``clean`` and the
# cancellation lines (``cancels``).
CHURN_DATASET_SQL = """
WITH reg AS (SELECT * FROM clean WHERE customer_id IS NOT NULL),
cut AS (SELECT max(invoice_ts) - INTERVAL 90 DAY AS cutoff FROM reg),
hist AS (SELECT reg.* FROM reg, cut WHERE invoice_ts <= cutoff),
orders AS (SELECT customer_id, invoice, invoice_ts, CAST(sum(revenue) AS DOUBLE) AS rev,
                  CAST(sum(quantity) AS DOUBLE) AS items, CAST(count(DISTINCT stock_code) AS DOUBLE) AS prods
           FROM hist GROUP BY ALL),
po AS (SELECT customer_id, count(DISTINCT invoice) AS frequency, sum(rev) AS monetary, avg(rev) AS aov,
              avg(items) AS aipo, avg(prods) AS aup, max(invoice_ts) AS last, min(invoice_ts) AS first
       FROM orders GROUP BY customer_id),
up AS (SELECT customer_id, count(DISTINCT stock_code) AS unique_products FROM hist GROUP BY customer_id),
ret AS (SELECT customer_id, count(DISTINCT invoice) AS n FROM cancels, cut WHERE invoice_ts <= cutoff GROUP BY customer_id),
later AS (SELECT DISTINCT customer_id FROM reg, cut WHERE invoice_ts > cutoff)
SELECT po.customer_id,
       CAST(floor(epoch(cutoff - last) / 86400) AS BIGINT) AS recency_days,
       CAST(floor(epoch(cutoff - first) / 86400) AS BIGINT) AS tenure_days,
       frequency, monetary, aov AS avg_order_value, aipo AS avg_items_per_order, aup AS avg_unique_products,
       unique_products,
       frequency / greatest(floor(epoch(cutoff - first) / 86400) / 30.0, 1.0) AS orders_per_month,
       coalesce(ret.n, 0) AS n_returns,
       coalesce(ret.n, 0) / (frequency + coalesce(ret.n, 0)) AS return_rate,
       CASE WHEN later.customer_id IS NULL THEN 1 ELSE 0 END AS churned
FROM po JOIN up USING (customer_id) CROSS JOIN cut
LEFT JOIN ret ON ret.customer_id = po.customer_id
LEFT JOIN later ON later.customer_id = po.customer_id
"""


def dataset(spark: SparkSession, tables_dir: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    return ch.churn_dataset(inputs.registered_once(spark, tables_dir), inputs.cancels(spark, tables_dir), window_days)


def churn_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered customers' features up to a cutoff 90 days before the
    data end, and whether they bought afterwards."""
    return dataset(spark, tables_dir)


def churn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = inputs.registered_once(spark, tables_dir)
    return ch.churn_summary(reg, ch.churn_dataset(reg, inputs.cancels(spark, tables_dir), WINDOW_DAYS), WINDOW_DAYS)


def run_churn_model(spark: SparkSession, tables_dir: str, out_dir: str, trees: int = 100, depth: int = 6) -> dict[str, str]:
    """Label, split, train the holdout forest and three fold forests, score
    every customer out of fold, and write scores, metrics, importances and
    the CSV export under ``out_dir``."""
    data = checkpointed(ch.stratified_split(dataset(spark, tables_dir)))
    assembler, holdout = ch.fit_forest(data.filter(F.col("split") == "train"), trees=trees, depth=depth)
    holdout_scores = ch.score_forest(assembler, holdout, data)
    split_auc = ch.auc_by(holdout_scores, keys=["split"])
    gaps = split_auc.groupBy().pivot("split", ["train", "test"]).agg(F.first("auc")).select(
        F.col("train").alias("train_auc"),
        F.col("test").alias("test_auc"),
        ((F.col("train") - F.col("test")) > 0.08).alias("overfit"),
    )
    gaps.write.mode("overwrite").parquet(f"{out_dir}/fit_metrics")
    ch.threshold_metrics(holdout_scores.filter(F.col("split") == "test"), 0.5).write.mode("overwrite").parquet(
        f"{out_dir}/threshold_metrics"
    )
    spark.createDataFrame(ch.feature_importances(holdout), "feature string, importance double").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/feature_importances")
    oof = ch.out_of_fold_scores(data, trees=trees, depth=depth)
    oof.write.mode("overwrite").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    write_scores_csv(scored, out_dir)
    return {"scores": f"{out_dir}/scores", "csv": f"{out_dir}/churn_scores_csv"}


def churn_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole churn job: label with a 90-day window, train a random forest
    (100 trees, depth 6, balanced classes), score each customer out of
    fold, report metrics and export."""
    out = run_dir(spark, "churn_prediction_job")
    paths = run_churn_model(spark, tables_dir, out)
    return spark.read.parquet(paths["scores"]).select(
        "customer_id", "recency_days", "frequency", "monetary", "churned", "split", "churn_prob"
    )


def at_risk_customers(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The customers with the highest out-of-fold churn probability."""
    out = run_dir(spark, "at_risk_customers")
    scored = spark.read.parquet(run_churn_model(spark, tables_dir, out)["scores"])
    top = scored.orderBy(F.col("churn_prob").desc(), F.col("customer_id").asc()).limit(n)
    return top.select(
        "customer_id",
        "churn_prob",
        F.when(F.col("churned") == 1, F.lit("Churned")).otherwise(F.lit("Retained")).alias("status"),
        "recency_days",
        "frequency",
        "monetary",
        "avg_order_value",
        "tenure_days",
        "orders_per_month",
        "unique_products",
        "n_returns",
        "return_rate",
    )


def export_churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored customer written as CSV; returns the file read back."""
    out = run_dir(spark, "export_churn_scores")
    paths = run_churn_model(spark, tables_dir, out)
    scored = spark.read.parquet(paths["scores"])
    return write_scores_csv(scored, out)


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of each segment of the saved four-segment model."""
    lines = inputs.registered_once(spark, tables_dir)
    segs = _labelled(assigned_points(spark, tables_dir, checkpointed(rfm(lines)))).filter(F.col("model") == "kmeans4")
    labels = ch.churn_dataset(lines, inputs.cancels(spark, tables_dir), WINDOW_DAYS)
    j = labels.join(segs.select("customer_id", "segment", "segment_rank"), "customer_id")
    agg = j.groupBy("segment", "segment_rank").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.count_if(F.col("churned") == 1).cast("bigint").alias("churners")
    )
    return agg.select("segment", "segment_rank", "customers", "churners", (F.col("churners") / F.col("customers")).alias("churn_rate"))
