"""Splits, forests and scores of churn on customers made up for the test:
those who last bought more than 40 days ago have churned."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import churn


@pytest.fixture(scope="module")
def split(spark):
    rows = [(str(i), i / 10, 100.0, i % 7, 50.0, 10.0, 3.0, i % 5, 0.0, int(i > 400)) for i in range(1, 601)]
    names = ["customer_id", *churn.MODEL_FEATURES, "churned"]
    return churn.stratified_split(spark.createDataFrame(rows, names).coalesce(1)).cache()


def test_split_keeps_the_share_of_churners(split):
    sizes = {(r["churned"], r["split"]): r["count"] for r in split.groupBy("churned", "split").count().collect()}
    assert sizes == {(0, "test"): 80, (0, "train"): 320, (1, "test"): 40, (1, "train"): 160}
    folds = {(r["churned"], r["fold"]): r["count"] for r in split.groupBy("churned", "fold").count().collect()}
    assert {folds[0, k] for k in range(3)} == {133, 134} and {folds[1, k] for k in range(3)} == {66, 67}


def test_weights_balance_the_classes(split):
    weights = churn._with_class_weights(split, "churned").groupBy("churned").agg(F.sum("_w").alias("w"), F.max("_w").alias("each"))
    assert {r["churned"]: (r["w"], r["each"]) for r in weights.collect()} == {0: (300, 0.75), 1: (300, 1.5)}


def test_forest_learns_what_decides(split):
    assembler, model = churn.fit_forest(split.filter("split = 'train'"), trees=15, depth=3)
    importances = churn.feature_importances(model)
    assert importances[0][0] == "recency_days" and sum(v for _, v in importances) == pytest.approx(1)
    unseen = churn.score_forest(assembler, model, split.filter("split = 'test'"))
    assert churn.auc_by(unseen).first()["auc"] > 0.95


def test_every_customer_is_scored_out_of_fold(split):
    scored = churn.out_of_fold_scores(split, trees=10, depth=3)
    assert scored.select("customer_id").distinct().count() == scored.count() == 600
    assert churn.auc_by(scored).first()["auc"] > 0.9


def test_nobody_churned(split):
    stayed = split.filter("churned = 0")
    assembler, model = churn.fit_forest(stayed, trees=2, depth=2)
    scored = churn.score_forest(assembler, model, stayed)
    assert {r[0] for r in scored.select("churn_prob").distinct().collect()} == {0.0}
    report = churn.churn_fit_diagnostics(scored).first()
    assert report["train_auc"] is None and report["fold_auc_0"] is None and report["overfit"] is None


def test_predicted_against_actual_rate(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.5, 0), (0.4, 0), (0.1, 0)], "churn_prob double, churned int")
    assert tuple(churn.predicted_churn_rate(scored).first()) == (0.5, 0.25, 25.0)


def test_summary_of_the_window(spark):
    lines = spark.sql("SELECT timestamp_ntz'2024-06-30 12:00:00' AS invoice_ts UNION ALL SELECT timestamp_ntz'2024-01-01 00:00:00'")
    labelled = spark.createDataFrame([(1,), (0,), (0,), (0,)], "churned int")
    row = churn.churn_summary(lines, labelled, 30).first()
    assert str(row["cutoff"]) == "2024-05-31 12:00:00" and tuple(row)[2:] == (30, 4, 1, 0.25)
