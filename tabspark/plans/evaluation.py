"""Reports over stored cross-validation predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.operators import evaluation as E
from tabspark.plans.common import current
from tabspark.plans.preparation import CURRENT_DISTRICTS_SQL
from tabspark.sources.tables import read_table


def _pred(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_predictions")


def fold_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fold_error_metrics(_pred(spark, data_dir))


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fold_accuracy(_pred(spark, data_dir))


def diverged_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.diverged_folds(_pred(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cv_summary(_pred(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_comparison(_pred(spark, data_dir))


def county_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the regression models go wrong: test errors and over- or undervaluation per run and county."""
    return E.county_error_profile(_pred(spark, data_dir), current(spark, data_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_FINITE = "isfinite(y_pred)"
FOLD_ERROR_METRICS_SQL = f"""
SELECT run_id, fold, split, max(model) AS model, max(scaler) AS scaler, count(*) AS n_rows,
  CASE WHEN bool_and({_FINITE}) THEN avg((y_pred - y_true) * (y_pred - y_true)) END AS mse,
  CASE WHEN bool_and({_FINITE}) THEN avg(abs(y_pred - y_true)) END AS mae,
  bool_and({_FINITE}) AS all_finite
FROM fold_predictions GROUP BY run_id, fold, split"""
FOLD_ACCURACY_SQL = """
SELECT run_id, fold, split, count(*) AS n_rows, avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy
FROM fold_predictions WHERE model = 'perceptron' GROUP BY run_id, fold, split"""
DIVERGED_FOLDS_SQL = f"""
SELECT run_id, fold, count(*) FILTER (WHERE NOT {_FINITE}) AS n_nonfinite
FROM fold_predictions GROUP BY run_id, fold HAVING count(*) FILTER (WHERE NOT {_FINITE}) > 0"""
CV_SUMMARY_SQL = f"""
WITH m AS ({FOLD_ERROR_METRICS_SQL}), d AS ({DIVERGED_FOLDS_SQL}),
k AS (SELECT m.*, d.run_id IS NULL AS kept FROM m LEFT JOIN d ON m.run_id = d.run_id AND m.fold = d.fold)
SELECT run_id, split, max(model) AS model, max(scaler) AS scaler,
  avg(mse) FILTER (WHERE kept) AS mean_mse, avg(mae) FILTER (WHERE kept) AS mean_mae,
  min(mse) FILTER (WHERE kept) AS min_mse, min(mae) FILTER (WHERE kept) AS min_mae,
  CAST(count(*) FILTER (WHERE kept) AS INTEGER) AS n_folds
FROM k GROUP BY run_id, split"""
MODEL_COMPARISON_SQL = f"""
WITH s AS ({CV_SUMMARY_SQL}),
g AS (SELECT model, scaler, count(*) AS n_runs, avg(mean_mse) AS test_mse, avg(mean_mae) AS test_mae
      FROM s WHERE split = 'test' AND model <> 'perceptron' GROUP BY model, scaler)
SELECT *, CAST(rank() OVER (ORDER BY test_mse ASC NULLS LAST) AS INTEGER) AS rank FROM g"""

COUNTY_ERROR_PROFILE_SQL = f"""
SELECT run_id, county_id, max(model) AS model, max(scaler) AS scaler, count(*) AS n_rows,
  avg((y_pred - y_true) * (y_pred - y_true)) AS mse, avg(abs(y_pred - y_true)) AS mae, avg(y_pred - y_true) AS mean_error
FROM fold_predictions p LEFT JOIN (SELECT block_id, county_id FROM ({CURRENT_DISTRICTS_SQL})) c USING (block_id)
WHERE split = 'test' AND model <> 'perceptron' AND y_pred IS NOT NULL AND isfinite(y_true)
  AND NOT EXISTS (SELECT 1 FROM ({DIVERGED_FOLDS_SQL}) d WHERE d.run_id = p.run_id AND d.fold = p.fold)
GROUP BY run_id, county_id"""
