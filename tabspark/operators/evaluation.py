"""Fold metrics, divergence checks and cross-validation summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.functions import is_finite

METRIC_DDL = "scaler string, split string, units string, mean_mse double, mean_mae double, " \
             "min_mse double, min_mae double, n_folds int"


def fold_error_metrics(pred: DataFrame) -> DataFrame:
    """MSE and MAE per (run, fold, split); NULL metrics where any prediction is not finite."""
    e = F.col("y_pred") - F.col("y_true")
    nonfinite = ~is_finite(F.col("y_pred")) & F.col("y_pred").isNotNull()
    g = pred.groupBy("run_id", "fold", "split").agg(
        F.max("model").alias("model"), F.max("scaler").alias("scaler"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("_mae"),
        F.count_if(nonfinite).alias("_bad"))
    ok = F.col("_bad") == 0
    return g.select("run_id", F.col("fold").cast("int"), "split", "model", "scaler", "n_rows",
                    F.when(ok, F.col("_mse")).alias("mse"), F.when(ok, F.col("_mae")).alias("mae"),
                    ok.alias("all_finite"))


def fold_accuracy(pred: DataFrame) -> DataFrame:
    """Share of rows with ``y_pred == y_true`` per perceptron run, fold and split."""
    return pred.filter(F.col("model") == "perceptron").groupBy("run_id", "fold", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_if(F.col("y_pred") == F.col("y_true")) / F.count(F.lit(1))).alias("accuracy"),
    ).select("run_id", F.col("fold").cast("int"), "split", "n_rows", "accuracy")


def diverged_folds(pred: DataFrame) -> DataFrame:
    """(run, fold) with at least one NaN or infinite prediction in either split."""
    nonfinite = F.col("y_pred").isNotNull() & ~is_finite(F.col("y_pred"))
    return pred.groupBy("run_id", "fold").agg(F.count_if(nonfinite).alias("n_nonfinite")).filter(
        F.col("n_nonfinite") > 0).select("run_id", F.col("fold").cast("int"), "n_nonfinite")


def cv_summary(pred: DataFrame) -> DataFrame:
    """Per (run, split): unweighted means and separate minima over kept folds."""
    metrics = fold_error_metrics(pred)
    bad = diverged_folds(pred).select("run_id", "fold", F.lit(True).alias("_diverged"))
    m = metrics.join(bad, ["run_id", "fold"], "left")
    kept = F.col("_diverged").isNull()
    return m.groupBy("run_id", "split").agg(
        F.max("model").alias("model"), F.max("scaler").alias("scaler"),
        F.avg(F.when(kept, F.col("mse"))).alias("mean_mse"), F.avg(F.when(kept, F.col("mae"))).alias("mean_mae"),
        F.min(F.when(kept, F.col("mse"))).alias("min_mse"), F.min(F.when(kept, F.col("mae"))).alias("min_mae"),
        F.count_if(kept).cast("int").alias("n_folds"))


def county_error_profile(pred: DataFrame, districts: DataFrame) -> DataFrame:
    """Test errors of regression models per run and county; a positive ``mean_error`` means overvaluation.

    ``districts`` has one row per block.  Folds that diverged are left out, and so are rows without a
    prediction or a finite true value.  Blocks that ``districts`` lacks form a group without a county.
    """
    rows = pred.where((F.col("split") == "test") & (F.col("model") != "perceptron") & F.col("y_pred").isNotNull() & is_finite("y_true"))
    e = F.col("y_pred") - F.col("y_true")
    return (rows.join(diverged_folds(pred), ["run_id", "fold"], "left_anti")
            .join(districts.select(S.KEY, S.COUNTY), S.KEY, "left")
            .groupBy("run_id", S.COUNTY).agg(
                F.max("model").alias("model"), F.max("scaler").alias("scaler"), F.count(F.lit(1)).alias("n_rows"),
                F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("mean_error")))


def model_comparison(pred: DataFrame) -> DataFrame:
    """Regression models and scalers by mean test error over runs, best first."""
    s = cv_summary(pred).filter((F.col("split") == "test") & (F.col("model") != "perceptron"))
    g = s.groupBy("model", "scaler").agg(F.count(F.lit(1)).alias("n_runs"),
                                         F.avg("mean_mse").alias("test_mse"), F.avg("mean_mae").alias("test_mae"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("test_mse").asc_nulls_last())
    return g.withColumn("rank", F.rank().over(w).cast("int"))


def summarise_folds(rows: list[dict], scaler: str, target_scale: float | None) -> list[tuple]:
    """Summary rows per split and units from per-fold metrics (driver-side, k rows).

    Original-unit errors follow from the target scale: MSE times its square,
    MAE times it.
    """
    out = []
    for split in ("train", "test"):
        fs = [r for r in rows if r["split"] == split and r["mse"] is not None]
        for units, f2, f1 in (("scaled", 1.0, 1.0),
                              ("original", (target_scale or 1.0) ** 2, target_scale or 1.0)):
            mses = [r["mse"] * f2 for r in fs]
            maes = [r["mae"] * f1 for r in fs]
            n = len(fs)
            out.append((scaler, split, units, sum(mses) / n if n else None, sum(maes) / n if n else None,
                        min(mses) if n else None, min(maes) if n else None, n))
    return out
