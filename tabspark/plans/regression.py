"""Least-squares jobs: datasets, fits and cross-validation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.functions import nan_to_null
from tabspark.operators.datasets import prepare_regression
from tabspark.operators.evaluation import METRIC_DDL, summarise_folds
from tabspark.operators.folds import quantile_bins, quantile_folds
from tabspark.operators.linear import cross_validate, fold_errors, r_factors, scaling_matrix, solve_from_r
from tabspark.operators.quantiles import group_quantiles
from tabspark.operators.scaling import ScalerFit, fit_scalers
from tabspark.plans.common import cleaned, current
from tabspark.session import new_run_dir


def prepare_regression_dataset(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``(scaler, block_id, features, label)`` for each of the three scalers.

    The scalers' parameters for the target go to ``target_scaler`` in the folder ``out``, so that
    predictions can be turned back into dollars.
    """
    out_dir = out or new_run_dir(spark, "prepare_regression_dataset")
    base = cleaned(spark, data_dir).select(S.KEY, *S.NUMERIC)
    prepared = prepare_regression(base)
    kept = [(k, float(fit.center(S.TARGET)), float(fit.scale(S.TARGET))) for k, (_, fit) in prepared.items()]
    spark.createDataFrame(kept, "scaler string, center double, scale double").write.mode("overwrite").parquet(f"{out_dir}/target_scaler")
    parts = [df.select(F.lit(k).alias("scaler"), S.KEY, "features", "label") for k, (df, _) in prepared.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of least squares on the whole regression input, per scaler."""
    base = cleaned(spark, data_dir).select(S.KEY, *S.NUMERIC).persist()
    fits = fit_scalers(base, S.SCALERS, S.NUMERIC)
    factor = r_factors(base, S.SORTED_FEATURES, S.TARGET)[()]
    rows = []
    for k in S.SCALERS:
        w, b = solve_from_r(factor @ scaling_matrix(fits[k], S.SORTED_FEATURES, S.TARGET))
        rows += [(k, name, float(v)) for name, v in zip(S.SORTED_FEATURES, w)] + [(k, "bias", b)]
    base.unpersist()
    return spark.createDataFrame(rows, "scaler string, term string, coefficient double")


def _folded(spark: SparkSession, data_dir: str, k: int, bins: int, seed: int) -> DataFrame:
    base = cleaned(spark, data_dir).select(S.KEY, *S.NUMERIC).persist()
    n = base.count()
    binned, _ = quantile_bins(base, S.TARGET, bins)
    folded = quantile_folds(binned, "bin", k, seed, n_rows=n).select(S.KEY, "bin", "fold", *S.NUMERIC).persist()
    folded.count()
    base.unpersist()
    return folded


def cv_least_squares(spark: SparkSession, data_dir: str, k: int = 10, bins: int = 10, seed: int = 0) -> DataFrame:
    """Ten-fold least squares on quantile folds under each scaler.

    Passes over the data: medians, bin edges, fold ranking, scaler statistics,
    one for every fold's R factor and one that scores all models.  None of them
    grows with ``k`` or the number of scalers.
    """
    folded = _folded(spark, data_dir, k, bins, seed)
    fits = fit_scalers(folded, S.SCALERS, S.NUMERIC)
    errors = cross_validate(folded, fits, S.SORTED_FEATURES, S.TARGET, k)
    rows = [row for kind in S.SCALERS for row in summarise_folds(errors[kind], kind, fits[kind].scale(S.TARGET))]
    folded.unpersist()
    return spark.createDataFrame(rows, METRIC_DDL)


def leakage_free_cv_least_squares(spark: SparkSession, data_dir: str, k: int = 10, bins: int = 10,
                                  seed: int = 0) -> DataFrame:
    """Ten-fold least squares whose medians and scalers see only training rows.

    Bins and folds come from the fully cleaned target.  Every row is repeated for each
    held-out fold, with that fold's own medians, so that each step is one pass for all folds.
    """
    folded = _folded(spark, data_dir, k, bins, seed).select(S.KEY, "fold")
    raw = current(spark, data_dir).select(S.KEY, *[nan_to_null(c).alias(c) for c in S.NUMERIC]).join(folded, S.KEY).persist()
    tries = raw.withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    training = F.col("fold") != F.col("held_out")
    medians = group_quantiles(tries.where(training), "held_out", S.NUMERIC, [0.5])
    fills = {c: F.array(*[F.lit(medians[i][c][0]).cast("double") for i in range(k)]) for c in S.NUMERIC}
    filled = tries.select("fold", "held_out", *[F.coalesce(F.col(c), fills[c][F.col("held_out")]).alias(c) for c in S.NUMERIC])
    moments = {row["held_out"]: row for row in filled.where(training).groupBy("held_out").agg(
        *[of(c).alias(f"{name}_{c}") for c in S.NUMERIC for name, of in (("mean", F.avg), ("deviation", F.stddev_pop))]).collect()}
    fits = [ScalerFit("standard", {c: (moments[i][f"mean_{c}"], moments[i][f"deviation_{c}"] or 1.0) for c in S.NUMERIC}) for i in range(k)]
    factors = r_factors(filled.where(training), S.SORTED_FEATURES, S.TARGET, ["held_out"])
    models = {}
    for i, fit in enumerate(fits):
        scaling = scaling_matrix(fit, S.SORTED_FEATURES, S.TARGET)
        w, b = solve_from_r(factors[(i,)] @ scaling)
        models[(i,)] = scaling @ np.array([*w, b, -1.0])
    split = (2 * F.col("held_out") + training.cast("int")).alias("split")
    errors = fold_errors(filled.select(*S.NUMERIC, split), S.SORTED_FEATURES, S.TARGET, models, "split")
    rows = []
    for i, fit in enumerate(fits):
        for name, part in (("test", 2 * i), ("train", 2 * i + 1)):
            n, sq, ab = errors[(i,)][part]
            rows.append({"split": name, "mse": sq / n, "mae": ab / n, "scale": fit.scale(S.TARGET)})
    raw.unpersist()
    out = []
    for split in ("train", "test"):
        fs = [r for r in rows if r["split"] == split]
        for units in ("scaled", "original"):
            f2 = [(r["scale"] ** 2 if units == "original" else 1.0) for r in fs]
            f1 = [(r["scale"] if units == "original" else 1.0) for r in fs]
            mses = [r["mse"] * a for r, a in zip(fs, f2)]
            maes = [r["mae"] * a for r, a in zip(fs, f1)]
            out.append((split, units, sum(mses) / len(mses), sum(maes) / len(maes), min(mses), min(maes), len(fs)))
    return spark.createDataFrame(out, "split string, units string, mean_mse double, mean_mae double, "
                                      "min_mse double, min_mae double, n_folds int")
