"""Lifetime-value analyses over a folder of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import elapsed_days, pearson_r_agg
from ledgerlens.functions.ranking import running_totals
from ledgerlens.functions.stats import exact_quantiles
from ledgerlens.operators import clv as cv
from ledgerlens.operators.rfm import rfm
from ledgerlens.operators.sales import invoice_rollup
from ledgerlens.plans import inputs
from ledgerlens.plans.segments import _labelled, assigned_points
from ledgerlens.session import checkpointed, run_dir
from ledgerlens.sources.exports import export_clv as write_clv_csv

log = logging.getLogger(__name__)

MONTHS = 3
ANNUAL_RATE = 0.035

# DuckDB statement of the weekly CLV summary over ``clean``.
CLV_SUMMARY_SQL = """
WITH reg AS (SELECT * FROM clean WHERE customer_id IS NOT NULL),
wk AS (SELECT customer_id, CAST(floor((epoch_ms(CAST(invoice_ts AS DATE)) / 86400000 + 3) / 7) AS BIGINT) AS week,
              CAST(sum(revenue) AS DOUBLE) AS rev FROM reg GROUP BY ALL),
e AS (SELECT CAST(floor((epoch_ms(CAST(max(invoice_ts) AS DATE)) / 86400000 + 3) / 7) AS BIGINT) AS ew FROM reg),
per AS (SELECT customer_id, min(week) AS fw, max(week) AS lw, count(*) AS n, sum(rev) AS tot, arg_min(rev, week) AS frev
        FROM wk GROUP BY customer_id)
SELECT customer_id, n - 1 AS frequency, CAST(lw - fw AS DOUBLE) AS recency, CAST(ew - fw AS DOUBLE) AS age,
       CASE WHEN n > 1 THEN (tot - frev) / (n - 1) ELSE 0.0 END AS monetary_value
FROM per, e
"""


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.clv_summary(inputs.registered_once(spark, tables_dir))


def clv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly repeat purchases, recency, age and mean repeat-week spend
    per registered customer."""
    return summary(spark, tables_dir)


def _spend_population(s: DataFrame, cap_q: float | None = 0.99) -> DataFrame:
    rep = s.filter((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
    if cap_q is None:
        return rep.withColumn("m", F.col("monetary_value")).withColumn("_cap", F.lit(None).cast("double"))
    cap = exact_quantiles(rep, {"monetary_value": [cap_q]}).select(F.col("monetary_value__q0").alias("_cap"))
    return rep.crossJoin(F.broadcast(cap)).withColumn("m", F.least(F.col("monetary_value"), F.col("_cap")))


def spend_independence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of purchase frequency with capped mean spend among
    repeat buyers; the spend model assumes they are independent."""
    return spend_independence(summary(spark, tables_dir))


def spend_independence(s: DataFrame) -> DataFrame:
    agg = _spend_population(s).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.first("_cap").alias("cap"),
        pearson_r_agg(F.col("frequency").cast("double"), F.col("m")).alias("pearson_r"),
    )
    return agg.select("n", "cap", "pearson_r", (F.abs(F.col("pearson_r")) > 0.3).alias("dependent"))


def _purchase_fit(s: DataFrame) -> dict:
    return cv.fit_bgnbd(s)


def _spend_fit(s: DataFrame, cap_q: float | None = 0.99) -> dict:
    return cv.fit_gamma_gamma(_spend_population(s, cap_q))


def fit_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood BG/NBD parameters on repeat buyers."""
    f = _purchase_fit(checkpointed(summary(spark, tables_dir)))
    return spark.createDataFrame(
        [(f["n"], f["r"], f["alpha"], f["a"], f["b"], f["log_likelihood"], f["converged"])],
        "n bigint, r double, alpha double, a double, b double, log_likelihood double, converged boolean",
    )


def fit_spend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood Gamma-Gamma parameters on repeat buyers with
    positive spend, capped at its 99th percentile."""
    f = _spend_fit(checkpointed(summary(spark, tables_dir)))
    return spark.createDataFrame(
        [(f["n"], f["p"], f["q"], f["v"], f["log_likelihood"], f["converged"])],
        "n bigint, p double, q double, v double, log_likelihood double, converged boolean",
    )


def point_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.clv_draws(spark, tables_dir).filter(F.col("kind") == "point").select("r", "alpha", "a", "b", "p", "q", "v").limit(1)


def posterior_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.clv_draws(spark, tables_dir).filter(F.col("kind") == "posterior")


def table(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = checkpointed(summary(spark, tables_dir))
    return cv.clv_table(s, point_params(spark, tables_dir), MONTHS, ANNUAL_RATE)


def clv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered customer scored with the saved point parameters."""
    return table(spark, tables_dir)


def intervals(spark: SparkSession, tables_dir: str, s: DataFrame | None = None) -> DataFrame:
    s = s if s is not None else checkpointed(summary(spark, tables_dir))
    return cv.clv_intervals(s, posterior_draws(spark, tables_dir), MONTHS, ANNUAL_RATE)


def clv_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer 5th and 95th percentile of CLV over the saved draws."""
    return intervals(spark, tables_dir)


def kpis(clv: DataFrame, iv: DataFrame) -> DataFrame:
    """Customers, modelled customers, total and median CLV (modelled
    only), median P(alive), and sums and medians of the interval bounds
    (all customers). Medians are exact and average the two middle values."""
    j = checkpointed(clv.join(iv, "customer_id", "left"))
    sums = j.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("frequency") > 0).cast("bigint").alias("modelled_customers"),
        F.sum("clv").alias("total_clv"),
        F.sum("clv_p05").alias("total_p05"),
        F.sum("clv_p95").alias("total_p95"),
    )
    modelled = exact_quantiles(j.filter(F.col("frequency") > 0), {"clv": [0.5]}).select(F.col("clv__q0").alias("median_clv"))
    alive = exact_quantiles(j.filter(F.col("prob_alive").isNotNull()), {"prob_alive": [0.5]}).select(
        F.col("prob_alive__q0").alias("median_prob_alive")
    )
    bounds = exact_quantiles(j, {"clv_p05": [0.5], "clv_p95": [0.5]}).select(
        F.col("clv_p05__q0").alias("median_p05"), F.col("clv_p95__q0").alias("median_p95")
    )
    return sums.crossJoin(modelled).crossJoin(alive).crossJoin(bounds).select(
        "customers", "modelled_customers", "total_clv", "median_clv", "median_prob_alive",
        "total_p05", "total_p95", "median_p05", "median_p95",
    )


def clv_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = checkpointed(summary(spark, tables_dir))
    t = cv.clv_table(s, point_params(spark, tables_dir), MONTHS, ANNUAL_RATE)
    return kpis(t, intervals(spark, tables_dir, s))


def calibration_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration summary at 75% of the span and holdout purchase weeks."""
    return cv.calibration_holdout(inputs.registered_once(spark, tables_dir))


def _calibration_predictions(cal: DataFrame, params: DataFrame) -> DataFrame:
    rep = cal.filter(F.col("frequency_cal") > 0).crossJoin(F.broadcast(params))
    return rep.withColumn(
        "predicted",
        cv.expected_purchases(
            F.col("r"), F.col("alpha"), F.col("a"), F.col("b"),
            F.col("frequency_cal"), F.col("recency_cal"), F.col("age_cal"), F.col("holdout_weeks"),
        ),
    )


def calibration_bins(pred: DataFrame, cap: int = 7) -> DataFrame:
    return pred.groupBy(F.least(F.col("frequency_cal"), F.lit(cap)).cast("bigint").alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("test_frequency").cast("double")).alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    )


def purchase_calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual against mean predicted holdout purchases by calibration
    repeat purchases (capped at 7), with the saved point parameters."""
    cal = checkpointed(calibration_holdout(spark, tables_dir))
    return calibration_bins(_calibration_predictions(cal, point_params(spark, tables_dir)))


def _holdout_order_values(reg: DataFrame) -> DataFrame:
    bounds = reg.agg(F.min("invoice_ts").alias("_first"), F.max("invoice_ts").alias("_last"))
    cut = bounds.select(
        (F.col("_first") + F.make_dt_interval(F.floor(elapsed_days("_first", "_last") * F.lit(0.75)).cast("int"))).alias("_cal_end")
    )
    orders = invoice_rollup(reg).crossJoin(F.broadcast(cut)).filter(F.col("invoice_ts") > F.col("_cal_end"))
    return orders.groupBy("customer_id").agg(F.avg(F.col("order_revenue").cast("double")).alias("actual"))


def spend_pairs(reg: DataFrame, cal: DataFrame, params: DataFrame) -> DataFrame:
    eligible = cal.filter((F.col("frequency_cal") > 0) & (F.col("monetary_value_cal") > 0) & (F.col("test_frequency") > 0))
    pred = eligible.crossJoin(F.broadcast(params)).select(
        "customer_id",
        cv.expected_spend(F.col("p"), F.col("q"), F.col("v"), F.col("frequency_cal"), F.col("monetary_value_cal")).alias("predicted"),
    )
    return pred.join(_holdout_order_values(reg), "customer_id")


def spend_validation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against actual holdout order value, trimmed at the larger
    of the two 99th percentiles."""
    reg = inputs.registered_once(spark, tables_dir)
    cal = checkpointed(cv.calibration_holdout(reg))
    pairs = checkpointed(spend_pairs(reg, cal, point_params(spark, tables_dir)))
    lim = exact_quantiles(pairs, {"predicted": [0.99], "actual": [0.99]}).select(
        F.greatest(F.col("predicted__q0"), F.col("actual__q0")).alias("_limit")
    )
    within = (F.col("predicted") <= F.col("_limit")) & (F.col("actual") <= F.col("_limit"))
    j = pairs.crossJoin(F.broadcast(lim))
    left_out = j.filter(~within).count()
    log.info("%d customers are left out by the limit on order value", left_out)
    return j.filter(within).select("customer_id", "predicted", "actual")


def frequency_recency_surface(spark: SparkSession, tables_dir: str, fmax_cap: int = 40) -> DataFrame:
    """Expected purchases and P(alive) on a grid of repeat purchases and
    weeks since the last purchase, at the median customer age."""
    rep = summary(spark, tables_dir).filter(F.col("frequency") > 0)
    stats = rep.agg(
        F.percentile(F.col("age"), F.lit(0.5)).alias("T"),
        F.least(F.floor(F.percentile(F.col("frequency").cast("double"), F.lit(0.95))), F.lit(fmax_cap)).cast("int").alias("_fmax"),
    )
    grid = stats.select(
        "T",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("_fmax"), F.lit(1)))).alias("frequency"),
        "_fmax",
    ).filter(F.col("frequency") <= F.col("_fmax"))
    grid = grid.select("T", "frequency", F.explode(F.sequence(F.lit(0), F.floor("T").cast("int"))).alias("weeks_since"))
    g = grid.crossJoin(F.broadcast(point_params(spark, tables_dir)))
    rec = F.col("T") - F.col("weeks_since")
    P = [F.col("r"), F.col("alpha"), F.col("a"), F.col("b")]
    return g.select(
        F.col("frequency").cast("int").alias("frequency"),
        F.col("weeks_since").cast("int").alias("weeks_since"),
        F.col("T").alias("age"),
        rec.alias("recency"),
        cv.expected_purchases(*P, F.col("frequency"), rec, F.col("T"), F.lit(cv.WEEKS_PER_MONTH * MONTHS)).alias("expected_purchases"),
        cv.prob_alive(*P, F.col("frequency"), rec, F.col("T")).alias("prob_alive"),
    )


def histogram(clv: DataFrame, bins: int = 50) -> DataFrame:
    p99 = exact_quantiles(clv, {"clv": [0.99]}).select(F.col("clv__q0").alias("p99"))
    j = clv.crossJoin(F.broadcast(p99))
    width = F.col("p99") / F.lit(bins)
    b = F.when(F.col("clv") > F.col("p99"), F.lit(bins)).when(F.col("p99") <= 0, F.lit(0)).otherwise(
        F.least(F.floor(F.col("clv") / width), F.lit(bins - 1))
    ).cast("int")
    counts = j.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    grid = clv.sparkSession.range(bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(p99))
    out = grid.join(counts, "bin", "left")
    w = F.col("p99") / F.lit(bins)
    return out.select(
        "bin",
        F.when(F.col("bin") == bins, F.col("p99")).otherwise(F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(None).cast("double")).otherwise((F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("customers"),
    )


def clv_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(table(spark, tables_dir), 50)


def concentration(clv: DataFrame) -> DataFrame:
    """Lorenz curve of CLV (ascending, ties by customer) and the top-20%
    share by the legacy rule (100 − cumulative share at rank
    floor(0.8 n) + 1) and corrected (ranks above n − ceil(0.2 n))."""
    base = clv.select("customer_id", F.col("clv").cast("double").alias("clv"))
    ranked = running_totals(base, [F.col("clv").asc(), F.col("customer_id").asc()], ["clv"])
    tot = base.agg(F.count(F.lit(1)).alias("_n"), F.sum("clv").alias("_t"))
    j = ranked.crossJoin(F.broadcast(tot))
    j = j.withColumn("cum_clv_pct", F.when(F.col("_t") != 0, F.lit(100.0) * F.col("_cum_clv") / F.col("_t")))
    ref_rank = F.floor(F.col("_n") * 0.8) + 1
    top_cut = F.col("_n") - F.ceil(F.col("_n") * 0.2)
    shares = j.agg(
        F.max(F.when(F.col("_rank") == ref_rank, F.lit(100.0) - F.col("cum_clv_pct"))).alias("top20_share_ref"),
        F.sum(F.when(F.col("_rank") > top_cut, F.col("clv"))).alias("_top"),
        F.first("_t").alias("_t2"),
    )
    shares = shares.select("top20_share_ref", F.when(F.col("_t2") != 0, F.lit(100.0) * F.coalesce(F.col("_top"), F.lit(0.0)) / F.col("_t2")).alias("top20_share"))
    return j.crossJoin(F.broadcast(shares)).select(
        F.col("_rank").cast("bigint").alias("rank"),
        "customer_id",
        (F.lit(100.0) * F.col("_rank") / F.col("_n")).alias("cum_customer_pct"),
        "cum_clv_pct",
        "top20_share_ref",
        "top20_share",
    )


def clv_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration(table(spark, tables_dir))


def top_by_clv(clv: DataFrame, n: int = 25) -> DataFrame:
    top = clv.orderBy(F.col("clv").desc(), F.col("customer_id").asc()).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("clv").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "clv",
        "predicted_purchases",
        "prob_alive",
        "expected_aov",
        "frequency",
        F.greatest(F.col("age") - F.col("recency"), F.lit(0.0)).alias("weeks_since_last"),
        "monetary_value",
    )


def top_customers_by_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_by_clv(table(spark, tables_dir), 25)


def export_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CLV table written as CSV; returns the file read back."""
    return write_clv_csv(table(spark, tables_dir), run_dir(spark, "export_clv"))


def clv_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole lifetime-value job: weekly summary, fit both models on this
    data, score 3-month discounted CLV for every registered customer,
    report the spend-independence check and KPIs, and export CSV."""
    out = run_dir(spark, "clv_prediction_job")
    s = checkpointed(summary(spark, tables_dir))
    bg = _purchase_fit(s)
    gg = _spend_fit(s)
    params = cv.params_frame(spark, {**bg, **gg})
    params.write.mode("overwrite").parquet(f"{out}/parameters")
    scored = cv.clv_table(s, params, MONTHS, ANNUAL_RATE)
    scored.write.mode("overwrite").parquet(f"{out}/clv")
    result = spark.read.parquet(f"{out}/clv")
    spend_independence(s).write.mode("overwrite").parquet(f"{out}/spend_independence")
    zero = result.select("customer_id", F.lit(0.0).alias("clv_p05"), F.lit(0.0).alias("clv_p95"))
    kpis(result, zero).drop("total_p05", "total_p95", "median_p05", "median_p95").write.mode("overwrite").parquet(f"{out}/kpis")
    write_clv_csv(result, out)
    return result


def clv_holdout_validation_job(spark: SparkSession, tables_dir: str, min_rows: int = 20) -> DataFrame:
    """Refit both models on the first 75% of the span and compare their
    predictions with holdout purchases and order values."""
    out = run_dir(spark, "clv_holdout_validation_job")
    reg = inputs.registered_once(spark, tables_dir)
    cal = checkpointed(cv.calibration_holdout(reg))
    as_summary = cal.select(
        "customer_id",
        F.col("frequency_cal").alias("frequency"),
        F.col("recency_cal").alias("recency"),
        F.col("age_cal").alias("age"),
        F.col("monetary_value_cal").alias("monetary_value"),
    )
    rows = []
    rep = cal.filter(F.col("frequency_cal") > 0)
    n_rep = rep.count()
    if n_rep >= min_rows:
        bg = cv.fit_bgnbd(as_summary)
        params = cv.params_frame(spark, {**bg, "p": 1.0, "q": 2.0, "v": 1.0})
        pred = checkpointed(_calibration_predictions(cal, params))
        calibration_bins(pred).write.mode("overwrite").parquet(f"{out}/purchase_calibration_bins")
        m = pred.agg(
            F.avg(F.abs(F.col("predicted") - F.col("test_frequency"))).alias("mae"),
            F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("test_frequency"), 2))).alias("rmse"),
        ).first()
        rows.append(("purchase", n_rep, m["mae"], m["rmse"], None))
    else:
        rows.append(("purchase", n_rep, None, None, None))
    eligible = cal.filter((F.col("frequency_cal") > 0) & (F.col("monetary_value_cal") > 0) & (F.col("test_frequency") > 0))
    pop = eligible.select(F.col("frequency_cal").alias("frequency"), F.col("monetary_value_cal").alias("m"))
    n_sp = eligible.count()
    if n_sp >= min_rows:
        gg = cv.fit_gamma_gamma(pop)
        params = cv.params_frame(spark, {"r": 1.0, "alpha": 1.0, "a": 0.5, "b": 1.0, **gg})
        pairs = spend_pairs(reg, cal, params)
        m = pairs.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
            F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
            pearson_r_agg("predicted", "actual").alias("r"),
        ).first()
        rows.append(("spend", int(m["n"]), m["mae"], m["rmse"], m["r"]))
    else:
        rows.append(("spend", n_sp, None, None, None))
    res = spark.createDataFrame(rows, "model string, n bigint, mae double, rmse double, pearson_r double")
    res.write.mode("overwrite").parquet(f"{out}/validation")
    return spark.read.parquet(f"{out}/validation")


def clv_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted CLV summed and averaged per segment of the saved
    four-segment model."""
    lines = inputs.registered_once(spark, tables_dir)
    segs = _labelled(assigned_points(spark, tables_dir, checkpointed(rfm(lines)))).filter(F.col("model") == "kmeans4")
    scored = cv.clv_table(checkpointed(cv.clv_summary(lines)), point_params(spark, tables_dir), MONTHS, ANNUAL_RATE)
    j = scored.join(segs.select("customer_id", "segment"), "customer_id")
    return j.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("clv").alias("total_clv"),
        F.avg("clv").alias("mean_clv"),
        F.avg("prob_alive").alias("mean_prob_alive"),
    )
