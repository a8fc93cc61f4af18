"""Model inputs built from cleaned districts: feature arrays, labels and scalings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.operators.cleaning import check_complete, indicator_columns, impute_median
from tabspark.operators.quantiles import exact_quantiles
from tabspark.operators.scaling import ScalerFit, check_scaler, fit_scalers

THRESHOLD = 250000.0


def feature_array(columns: Sequence[str], alias: str = "features"):
    return F.array(*[F.col(c).cast("double") for c in columns]).alias(alias)


def select_features(df: DataFrame, exclude: Sequence[str] = (), exclude_prefixes: Sequence[str] = (),
                    sort: bool = False) -> list[str]:
    """Feature columns left after excluding names and prefixes; non-numeric ones are rejected."""
    cols = [c for c in df.columns if c not in exclude and not any(c.startswith(p) for p in exclude_prefixes)]
    bad = [f.name for f in df.schema.fields if f.name in cols
           and f.dataType.typeName() not in ("double", "float", "integer", "long", "short", "boolean")]
    if bad:
        raise TypeError(f"non-numeric feature columns: {bad}")
    return sorted(cols) if sort else cols


def feature_vectors(cleaned: DataFrame) -> DataFrame:
    """Unscaled features in ascending name order beside the target."""
    return cleaned.select(S.KEY, feature_array(S.SORTED_FEATURES), F.col(S.TARGET).alias("label"))


def label_by_threshold(cleaned: DataFrame, threshold: float = THRESHOLD, column: str = S.TARGET) -> DataFrame:
    """+1 where the value in original units exceeds ``threshold``, else -1."""
    return cleaned.select(S.KEY, F.when(F.col(column) > F.lit(threshold), 1).otherwise(-1).cast("int").alias("label"))


def median_threshold(cleaned: DataFrame, column: str = S.TARGET) -> float:
    return exact_quantiles(cleaned, [column], [0.5])[column][0]


def label_by_median(cleaned: DataFrame, column: str = S.TARGET, threshold: float | None = None) -> DataFrame:
    """+1 where the value exceeds the column's exact median, else -1 (ties get -1)."""
    t = median_threshold(cleaned, column) if threshold is None else threshold
    return cleaned.select(S.KEY, F.when(F.col(column) > F.lit(t), 1).otherwise(-1).cast("int").alias("label"),
                          F.lit(t).cast("double").alias("threshold"))


def class_distribution(labelled: dict[str, DataFrame]) -> DataFrame:
    """Rows per label value under each named labeling, with the share of the total."""
    from pyspark.sql import Window

    parts = [df.select(F.lit(name).alias("labeling"), "label") for name, df in labelled.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("labeling", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("labeling"))
    return g.select("labeling", F.col("label").cast("int"), "n_rows", (F.col("n_rows") / total).alias("share"))


def scale_features(cleaned: DataFrame, kind: str) -> tuple[DataFrame, ScalerFit]:
    """Check completeness, then scale every numeric column, the target included.

    Indicators stay booleans and the keys pass through.
    """
    check_scaler(kind)
    check_complete(cleaned)
    fit = fit_scalers(cleaned, [kind], S.NUMERIC)[kind]
    return fit.transform(cleaned, S.NUMERIC), fit


def classification_features(scaled: DataFrame) -> list:
    """Scaled numerics in table order, then each indicator as 1.0 or 0.0."""
    return [F.col(c) for c in S.FEATURES] + [F.col(c).cast("double") for c in S.INDICATORS]


def prepare_classification(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """``(block_id, features, label)`` from a scaled table and its labels."""
    return scaled.join(labels.select(S.KEY, "label"), S.KEY).select(
        S.KEY, F.array(*classification_features(scaled)).alias("features"), F.col("label").cast("int"))


def prepare_regression(cleaned: DataFrame, kinds: Sequence[str] = tuple(S.SCALERS)
                       ) -> dict[str, tuple[DataFrame, ScalerFit]]:
    """Per scaler: sorted scaled features and the separately scaled target.

    Each column is fitted on its own values, so the target's parameters are
    those of a scaler fitted on the target alone; they are returned for
    inverting predictions.
    """
    fits = fit_scalers(cleaned, kinds, S.NUMERIC)
    out = {}
    for k in kinds:
        fit = fits[k]
        out[k] = (cleaned.select(S.KEY, F.array(*[fit.scaled(c) for c in S.SORTED_FEATURES]).alias("features"),
                                 fit.scaled(S.TARGET).alias("label")), fit)
    return out


KERNEL_COLUMNS = sorted(S.FEATURES + S.INDICATORS)


def prepare_kernel(current: DataFrame) -> tuple[DataFrame, ScalerFit]:
    """Imputed numerics and unrepaired indicators, all min-max scaled, in code-point name order.

    The target is min-max scaled on its own; its fit is returned for inverting.
    """
    encoded = current.select(S.KEY, *S.NUMERIC, *indicator_columns())
    filled = impute_median(encoded, S.NUMERIC)
    numeric = filled.select(S.KEY, *S.NUMERIC, *[F.col(c).cast("double").alias(c) for c in S.INDICATORS])
    fits = fit_scalers(numeric, ["min_max"], KERNEL_COLUMNS + [S.TARGET])["min_max"]
    return numeric.select(S.KEY, F.array(*[fits.scaled(c) for c in KERNEL_COLUMNS]).alias("features"),
                          fits.scaled(S.TARGET).alias("label")), fits
