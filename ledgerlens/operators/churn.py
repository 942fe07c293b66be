"""Churn labelling, features, model and evaluation curves.

A customer is labelled by a time cutoff: behaviour up to the cutoff gives
the features, and no clean purchase after it marks the customer churned.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import elapsed_days
from ledgerlens.functions.ranking import running_totals
from ledgerlens.session import checkpointed

# The eight features the forest learns from.
MODEL_FEATURES = [
    "recency_days",
    "tenure_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "avg_items_per_order",
    "unique_products",
    "return_rate",
]

DATASET_COLUMNS = [
    "customer_id",
    "recency_days",
    "tenure_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "avg_items_per_order",
    "avg_unique_products",
    "unique_products",
    "orders_per_month",
    "n_returns",
    "return_rate",
    "churned",
]


def churn_cutoff(registered: DataFrame, window_days: int = 90) -> DataFrame:
    """One row: the latest registered timestamp and the cutoff before it."""
    return registered.agg(F.max("invoice_ts").alias("latest_ts")).select(
        (F.col("latest_ts") - F.make_dt_interval(F.lit(window_days))).alias("cutoff"), "latest_ts"
    )


def churn_dataset(registered: DataFrame, cancels: DataFrame, window_days: int = 90) -> DataFrame:
    """Features from purchases up to the cutoff, returns up to the cutoff,
    and the churn label; customers first seen after the cutoff are absent."""
    cut = F.broadcast(churn_cutoff(registered, window_days).select("cutoff"))
    lines = registered.crossJoin(cut)
    history = lines.filter(F.col("invoice_ts") <= F.col("cutoff"))
    orders = history.groupBy("customer_id", "invoice", "invoice_ts").agg(
        F.sum("revenue").cast("double").alias("_rev"),
        F.sum("quantity").cast("double").alias("_items"),
        F.count_distinct("stock_code").cast("double").alias("_prods"),
    )
    per_order = orders.groupBy("customer_id").agg(
        F.count_distinct("invoice").cast("bigint").alias("frequency"),
        F.sum("_rev").alias("monetary"),
        F.avg("_rev").alias("avg_order_value"),
        F.avg("_items").alias("avg_items_per_order"),
        F.avg("_prods").alias("avg_unique_products"),
        F.max("invoice_ts").alias("_last"),
        F.min("invoice_ts").alias("_first"),
    )
    later = F.col("invoice_ts") > F.col("cutoff")
    customers = lines.groupBy("customer_id").agg(
        F.count_distinct(F.when(~later, F.col("stock_code"))).cast("bigint").alias("unique_products"), F.bool_or(later).alias("_later")
    )
    returns = (
        cancels.crossJoin(cut)
        .filter(F.col("invoice_ts") <= F.col("cutoff"))
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice").cast("bigint").alias("_returns"))
    )
    feats = (
        per_order.join(customers, "customer_id")
        .join(returns, "customer_id", "left")
        .crossJoin(cut)
    )
    tenure = elapsed_days("_first", "cutoff")
    n_returns = F.coalesce(F.col("_returns"), F.lit(0)).cast("bigint")
    return feats.select(
        "customer_id",
        elapsed_days("_last", "cutoff").alias("recency_days"),
        tenure.alias("tenure_days"),
        "frequency",
        "monetary",
        "avg_order_value",
        "avg_items_per_order",
        "avg_unique_products",
        "unique_products",
        (F.col("frequency") / F.greatest(tenure / F.lit(30.0), F.lit(1.0))).alias("orders_per_month"),
        n_returns.alias("n_returns"),
        (n_returns / (F.col("frequency") + n_returns)).cast("double").alias("return_rate"),
        F.when(F.col("_later"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("churned"),
    )


def churn_summary(registered: DataFrame, dataset: DataFrame, window_days: int = 90) -> DataFrame:
    """Cutoff, data end, window, customers, churners and churn rate."""
    counts = dataset.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.count_if(F.col("churned") == 1).cast("bigint").alias("churners")
    )
    return churn_cutoff(registered, window_days).crossJoin(counts).select(
        "cutoff",
        "latest_ts",
        F.lit(window_days).cast("int").alias("window_days"),
        "customers",
        "churners",
        F.try_divide(F.col("churners").cast("double"), F.col("customers").cast("double")).alias("churn_rate"),
    )


def _score_counts(scored: DataFrame, score: str, label: str, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("_neg"),
    )


def _cumulative(scored: DataFrame, score: str, label: str, keys: list[str]) -> DataFrame:
    counts = _score_counts(scored, score, label, keys)
    cum = running_totals(counts, [F.col("threshold").desc()], ["_pos", "_neg"], keys)
    totals = counts.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    j = cum.join(F.broadcast(totals), keys) if keys else cum.crossJoin(F.broadcast(totals))
    return j.withColumn("_tp", F.col("_cum__pos")).withColumn("_fp", F.col("_cum__neg"))


def auc_by(scored: DataFrame, score: str = "churn_prob", label: str = "churned", keys: list[str] | None = None) -> DataFrame:
    """Trapezoid ROC area per group (tied scores form one step); null when
    a class is absent."""
    keys = keys or []
    c = _cumulative(scored, score, label, keys)
    tp_prev = F.col("_tp") - F.col("_pos")
    # Where a class is absent its count is 0 and the area null.
    area = F.try_divide(F.col("_neg"), F.col("_N")) * F.try_divide(tp_prev + F.col("_tp"), F.col("_P")) / F.lit(2.0)
    agg = c.groupBy(*keys).agg(F.sum(area).alias("auc"), F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    return agg.select(*keys, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("auc")).alias("auc"))


def roc_curve(scored: DataFrame, score: str = "churn_prob", label: str = "churned") -> DataFrame:
    """One row per distinct score t (predict positive when score ≥ t) with
    false and true positive rates, a first row (null, 0, 0), and the
    trapezoid area repeated on every row."""
    c = _cumulative(scored, score, label, [])
    ok = (F.col("_P") > 0) & (F.col("_N") > 0)
    tp_prev = F.col("_tp") - F.col("_pos")
    # Where a class is absent its count is 0 and the area null.
    area = F.try_divide(F.col("_neg"), F.col("_N")) * F.try_divide(tp_prev + F.col("_tp"), F.col("_P")) / F.lit(2.0)
    rows = c.select(
        "threshold",
        F.when(ok, F.col("_fp") / F.col("_N")).alias("fpr"),
        F.when(ok, F.col("_tp") / F.col("_P")).alias("tpr"),
        F.when(ok, area).alias("_area"),
    )
    auc = rows.agg(F.sum("_area").alias("auc"))
    classes = c.agg(F.max(F.when(ok, 1)).alias("_ok"))
    spark = scored.sparkSession
    first = spark.range(1).crossJoin(F.broadcast(classes)).select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("_ok") == 1, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_ok") == 1, F.lit(0.0)).alias("tpr"),
    )
    body = rows.select("threshold", "fpr", "tpr")
    return body.unionByName(first).crossJoin(F.broadcast(auc))


def precision_recall_curve(scored: DataFrame, score: str = "churn_prob", label: str = "churned") -> DataFrame:
    """Precision and recall per distinct score, a final row (null, 1, 0),
    and the trapezoid area in recall order starting from (0, 1)."""
    c = _cumulative(scored, score, label, [])
    tp_prev = F.col("_tp") - F.col("_pos")
    fp_prev = F.col("_fp") - F.col("_neg")
    prec = F.col("_tp") / (F.col("_tp") + F.col("_fp"))
    prec_prev = F.when(tp_prev + fp_prev == 0, F.lit(1.0)).otherwise(tp_prev / (tp_prev + fp_prev))
    rec = F.try_divide(F.col("_tp").cast("double"), F.col("_P").cast("double"))
    rec_prev = F.try_divide(tp_prev.cast("double"), F.col("_P").cast("double"))
    rows = c.select(
        "threshold",
        prec.alias("precision"),
        rec.alias("recall"),
        ((rec - rec_prev) * (prec + prec_prev) / F.lit(2.0)).alias("_area"),
    )
    area = rows.agg(F.sum("_area").alias("pr_auc"))
    spark = scored.sparkSession
    last = spark.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return rows.select("threshold", "precision", "recall").unionByName(last).crossJoin(F.broadcast(area))


def threshold_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "churn_prob", label: str = "churned") -> DataFrame:
    """Confusion matrix at ``score ≥ threshold``, with precision and recall
    (0 on a zero denominator)."""
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    agg = scored.agg(
        F.count_if(pred & pos).cast("bigint").alias("tp"),
        F.count_if(pred & ~pos).cast("bigint").alias("fp"),
        F.count_if(~pred & ~pos).cast("bigint").alias("tn"),
        F.count_if(~pred & pos).cast("bigint").alias("fn"),
    )
    return agg.select(
        F.lit(float(threshold)).alias("threshold"),
        "tp",
        "fp",
        "tn",
        "fn",
        F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0)).alias("recall"),
    )


def predicted_churn_rate(scored: DataFrame, threshold: float = 0.5, score: str = "churn_prob", label: str = "churned") -> DataFrame:
    """Share predicted to churn against the actual share, and the gap in
    percentage points."""
    agg = scored.agg(
        F.avg(F.when(F.col(score) >= F.lit(threshold), 1.0).otherwise(0.0)).alias("predicted_rate"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("actual_rate"),
    )
    return agg.select("predicted_rate", "actual_rate", (F.lit(100.0) * (F.col("predicted_rate") - F.col("actual_rate"))).alias("gap_points"))


def churn_fit_diagnostics(scored: DataFrame, score: str = "churn_prob", label: str = "churned") -> DataFrame:
    """Train and test AUC, overfit flag (gap > 0.08), per-fold AUCs and
    their population deviation; ``scored`` carries ``split`` and ``fold``.

    The scores are written once, as every area reads them several times."""
    scored = checkpointed(scored.select("split", "fold", score, label))
    by_split = auc_by(scored, score, label, ["split"])
    by_fold = auc_by(scored, score, label, ["fold"])
    s = by_split.groupBy().pivot("split", ["train", "test"]).agg(F.first("auc"))
    f = by_fold.groupBy().pivot("fold", [0, 1, 2]).agg(F.first("auc"))
    j = s.crossJoin(f)
    folds = [F.col("0"), F.col("1"), F.col("2")]
    mean = (folds[0] + folds[1] + folds[2]) / 3.0
    std = F.sqrt(((folds[0] - mean) ** 2 + (folds[1] - mean) ** 2 + (folds[2] - mean) ** 2) / 3.0)
    gap = F.col("train") - F.col("test")
    return j.select(
        F.col("train").alias("train_auc"),
        F.col("test").alias("test_auc"),
        gap.alias("gap"),
        (gap > 0.08).alias("overfit"),
        F.col("0").alias("fold_auc_0"),
        F.col("1").alias("fold_auc_1"),
        F.col("2").alias("fold_auc_2"),
        std.alias("fold_auc_std"),
    )


def stratified_split(df: DataFrame, label: str = "churned", test: float = 0.2, folds: int = 3, seed: int = 10) -> DataFrame:
    """Class-preserving holdout and folds from a seeded hash rank within
    each class: the first round(test × n_class) ranks are 'test'; the fold
    is the rank modulo ``folds``. Ranks come from range slices, so no class
    is ranked in a single task."""
    h = F.xxhash64(F.col("customer_id"), F.lit(seed))
    keyed = df.withColumn("_h", h).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, [F.col("_h"), F.col("customer_id")], ["_one"], [label])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(sizes), label)
    n_test = F.round(F.col("_n") * F.lit(test))
    return j.select(
        *df.columns,
        F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        ((F.col("_rank") - 1) % folds).cast("int").alias("fold"),
    )


def _with_class_weights(train: DataFrame, label: str) -> DataFrame:
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_t"), F.count(F.lit(1)).alias("_k"))
    w = counts.crossJoin(total).select(label, (F.col("_t") / (F.col("_k") * F.col("_c"))).alias("_w"))
    return train.join(F.broadcast(w), label)


def fit_forest(train: DataFrame, label: str = "churned", trees: int = 100, depth: int = 6, min_split: int = 5, balance: bool = True, seed: int = 10):
    """Random forest on the eight model features, with balanced class
    weights computed on the training rows."""
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_features", handleInvalid="keep")
    data = assembler.transform(train.withColumn("_label", F.col(label).cast("double")))
    if balance:
        data = _with_class_weights(data, label)
    rf = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=max(1, min_split // 2),
        featureSubsetStrategy="sqrt",
        maxBins=64,
        seed=seed,
        **({"weightCol": "_w"} if balance else {}),
    )
    model = rf.fit(data)
    return assembler, model


def score_forest(assembler, model, df: DataFrame) -> DataFrame:
    """Add ``churn_prob``; 0 if no training row had churned."""
    out = model.transform(assembler.transform(df))
    churned = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return out.withColumn("churn_prob", churned).drop("_features", "rawPrediction", "probability", "prediction")


def out_of_fold_scores(df: DataFrame, folds: int = 3, **fit_args) -> DataFrame:
    """Each row's churn probability from a forest that did not train on it."""
    parts = []
    for k in range(folds):
        assembler, model = fit_forest(df.filter(F.col("fold") != k), **fit_args)
        parts.append(score_forest(assembler, model, df.filter(F.col("fold") == k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importances(model) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray().tolist()
    return sorted(zip(MODEL_FEATURES, imp), key=lambda t: -t[1])
