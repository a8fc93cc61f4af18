"""Scoring cleaned districts with stored scaler fits and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark import schema as S
from tabspark.operators import scoring as M
from tabspark.operators.scaling import stored_fits
from tabspark.plans.preparation import cleaned_table
from tabspark.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str, kind: str):
    fits = stored_fits(read_table(spark, data_dir, "scaler_fits"))
    models = M.load_models(read_table(spark, data_dir, "fitted_models"), kind)
    return cleaned_table(spark, data_dir), models, fits


def linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    cl, models, fits = _inputs(spark, data_dir, "linear")
    return M.linear_scores(cl, models, fits).select("model_id", S.KEY, "score", "predicted_value")


def perceptron_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    cl, models, fits = _inputs(spark, data_dir, "perceptron")
    return M.perceptron_labels(cl, models, fits).select("model_id", S.KEY, "score", "prediction")


def mlp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    cl, models, fits = _inputs(spark, data_dir, "mlp")
    return M.mlp_scores(cl, models, fits).select("model_id", S.KEY, "prediction_scaled", "predicted_value")
