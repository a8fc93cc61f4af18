"""Encoding, imputation, indicator repair and completeness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.functions import is_missing, nan_to_null
from tabspark.operators.quantiles import approx_quantiles, exact_quantiles


class IncompleteDataError(ValueError):
    """Raised when a table that must be complete still has missing values."""


def indicator_columns(category: str = S.CATEGORY):
    """The six fixed indicator expressions of a category column.

    A standard indicator is true exactly where the value equals its spelling
    (case and blanks matter); ``_other`` is true for any other non-NULL value;
    a NULL category gives six false values.  The column set never depends on
    the data, so no pass over the rows is needed to build it.
    """
    c = F.col(category)
    cols = [F.coalesce(c == F.lit(value), F.lit(False)).alias(f"{category}_{suffix}")
            for value, suffix in S.STANDARD_CATEGORIES]
    cols.append(F.coalesce(~c.isin(S.STANDARD_VALUES), F.lit(False)).alias(f"{category}_other"))
    return cols


def one_hot_encode(df: DataFrame, category: str = S.CATEGORY, keep: Sequence[str] | None = None) -> DataFrame:
    """Replace the category column with its six indicators, appended at the end."""
    keep = [c for c in df.columns if c != category] if keep is None else list(keep)
    return df.select(*keep, *indicator_columns(category))


def one_hot_values(df: DataFrame, column: str, values: Sequence[str], prefix: str | None = None) -> DataFrame:
    """General one-hot encoding over a given, sorted vocabulary (``<prefix>_<value>``).

    The vocabulary is a parameter (for example the output of a distinct-value
    count) so the projection is a single ``select``.
    """
    prefix = prefix or column
    keep = [F.col(c) for c in df.columns if c != column]
    ind = [F.coalesce(F.col(column) == F.lit(v), F.lit(False)).alias(f"{prefix}_{v}") for v in sorted(values)]
    return df.select(*keep, *ind)


def repair_indicators(df: DataFrame, indicators: Sequence[str] = tuple(S.INDICATORS),
                      default: str = S.DEFAULT_INDICATOR, flag: str | None = None) -> DataFrame:
    """Set ``default`` true on rows where no indicator is set.

    Rows with an indicator set keep their values.  If ``default`` is not one of
    the columns it is created (false except on repaired rows).  ``flag`` names an
    optional boolean column marking the changed rows.
    """
    indicators = [c for c in indicators if c in df.columns]
    none_set = ~F.greatest(*[F.col(c) for c in indicators]) if len(indicators) > 1 else (
        ~F.col(indicators[0]) if indicators else F.lit(True))
    out = []
    for c in df.columns:
        out.append((F.col(c) | none_set).alias(c) if c == default else F.col(c))
    if default not in df.columns:
        out.append(none_set.alias(default))
    if flag:
        out.append(none_set.alias(flag))
    return df.select(*out)


def impute_values(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Fill NULL and NaN of each column with its literal fill value."""
    return df.select(*[
        F.coalesce(nan_to_null(c), F.lit(fills[c]).cast("double")).alias(c) if c in fills else F.col(c)
        for c in df.columns])


def median_fills(df: DataFrame, columns: Sequence[str], exact: bool = True) -> dict[str, float | None]:
    """Median of each column's non-missing values (NaN counts as missing)."""
    clean = df.select(*[nan_to_null(c).alias(c) for c in columns])
    q = exact_quantiles(clean, columns, [0.5]) if exact else approx_quantiles(clean, columns, [0.5])
    return {c: q[c][0] for c in columns}


def impute_median(df: DataFrame, columns: Sequence[str] = tuple(S.NUMERIC), exact: bool = True) -> DataFrame:
    """Fill each column's gaps with its median; a column without values stays NULL."""
    return impute_values(df, median_fills(df, columns, exact=exact))


def missing_counts(df: DataFrame, category: str | None = S.CATEGORY) -> DataFrame:
    """``(column_name, n_missing)`` for every column: NULL or NaN values.

    The category's entry is the number of rows that get no indicator when
    encoded, which is what the repair step later fills.
    """
    aggs = []
    for f in df.schema.fields:
        miss = is_missing(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNull()
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "n_missing").select(
        "column_name", F.col("n_missing").cast("bigint"))


def any_missing(df: DataFrame) -> F.Column:
    parts = []
    for f in df.schema.fields:
        parts.append(is_missing(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNull())
    expr = F.lit(False)
    for p in parts:
        expr = expr | p
    return expr


def incomplete_rows(df: DataFrame, stage: str) -> DataFrame:
    """``(stage, n_rows, n_incomplete)``: rows with any NULL or NaN value."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_missing(df)).alias("n_incomplete")).select(
        F.lit(stage).alias("stage"), "n_rows", "n_incomplete")


def check_complete(df: DataFrame) -> DataFrame:
    """Raise :class:`IncompleteDataError` if any value is missing; return ``df``."""
    bad = df.filter(any_missing(df)).limit(1).count()
    if bad:
        raise IncompleteDataError("the table still has missing values after cleaning")
    return df


def clean_districts(current: DataFrame, exact: bool = True) -> tuple[DataFrame, DataFrame]:
    """Encode, impute numeric medians and repair indicators.

    Returns ``(cleaned, missing_report)``; the report is taken before filling.
    """
    report = missing_counts(current)
    encoded = one_hot_encode(current.select(S.KEY, S.COUNTY, *S.NUMERIC, S.CATEGORY))
    filled = impute_median(encoded, S.NUMERIC, exact=exact)
    cleaned = repair_indicators(filled)
    return cleaned.select(S.KEY, S.COUNTY, *S.NUMERIC, *S.INDICATORS), report
