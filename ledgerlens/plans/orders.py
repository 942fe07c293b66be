"""Choice of a seasonal ARIMA order for every weekly revenue series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import sarima
from ledgerlens.operators import series as sr
from ledgerlens.plans.forecast import HOLDOUT, HORIZON, KEYS, SEASON, trimmed
from ledgerlens.session import checkpointed, run_dir


def write_order_tables(
    series: DataFrame,
    out_dir: str,
    orders=sarima.ORDERS,
    holdout: int = HOLDOUT,
    horizon: int = HORIZON,
    level: float = 0.9,
    season: int = SEASON,
) -> dict[str, str]:
    """Fit ``orders`` (p, q, seasonal q) to all but the last ``holdout`` weeks
    of every series, choose one per series, refit it on all weeks and forecast.

    Writes ``orders`` (every fit), ``status`` (one row per series: 'ok', or why
    it has no forecast), ``forecasts`` (with intervals of the given ``level``)
    and ``residuals`` (one-step, per week); returns their paths.
    """
    spark = series.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("orders", "status", "refits", "forecasts", "residuals")}
    split = sr.holdout_split(series, KEYS[0], holdout)
    sarima.order_fits(split, KEYS, orders, season).write.parquet(paths["orders"])
    fits = spark.read.parquet(paths["orders"])
    # A series is 'ok' if any order could be fitted.
    status = fits.groupBy(*KEYS).agg(F.when(F.bool_or("chosen"), "ok").otherwise(F.min("status")).alias("status"))
    status.write.parquet(paths["status"])
    sarima.refits(series, fits.filter("chosen"), KEYS, season, horizon, level).write.parquet(paths["refits"])
    found = spark.read.parquet(paths["refits"])
    found.filter("step IS NOT NULL").drop("residual").write.parquet(paths["forecasts"])
    found.filter("step IS NULL").select(*KEYS, "period", "residual").write.parquet(paths["residuals"])
    return paths


def sarima_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's fit, backtest and AIC per country and overall; the
    forecasts of the chosen orders are written beside it."""
    series = checkpointed(trimmed(spark, tables_dir))
    paths = write_order_tables(series, run_dir(spark, "sarima_order_job"))
    return spark.read.parquet(paths["orders"]).filter("status = 'ok'").drop("status")
