"""Standard, min-max and robust scalers: one aggregate to fit, a projection to apply.

Every scaler maps ``x`` to ``(x - center) / scale``.  Fitting ignores missing
values and stores a zero scale as 1, so a constant column maps to 0 and ANSI
division never sees a zero divisor.  A fitted scaler holds two numbers per
column, so it is applied as literals inside one whole-stage-codegen projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.functions import nan_to_null
from tabspark.operators.quantiles import exact_quantiles


class UnknownScalerError(ValueError):
    """Raised for a scaler name other than standard, min_max or robust."""


def check_scaler(kind: str) -> str:
    if kind not in S.SCALERS:
        raise UnknownScalerError(f"unknown scaler {kind!r}; expected one of {S.SCALERS}")
    return kind


def _nonzero(scale):
    if scale is None:
        return None
    return 1.0 if scale == 0 else float(scale)


@dataclass(frozen=True)
class ScalerFit:
    """Fitted ``(center, scale)`` per column for one scaler kind."""

    kind: str
    params: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def center(self, column: str):
        return self.params[column][0]

    def scale(self, column: str):
        return self.params[column][1]

    def scaled(self, column: str, value: Column | None = None) -> Column:
        c, s = self.params[column]
        v = F.col(column) if value is None else value
        return (v - F.lit(c).cast("double")) / F.lit(s).cast("double")

    def restored(self, column: str, value: Column) -> Column:
        c, s = self.params[column]
        return value * F.lit(s).cast("double") + F.lit(c).cast("double")

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Scale the fitted columns in place; other columns pass through."""
        cols = set(self.params if columns is None else columns)
        return df.select(*[self.scaled(c, nan_to_null(c)).alias(c) if c in cols else F.col(c)
                           for c in df.columns])

    def inverse(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        cols = set(self.params if columns is None else columns)
        return df.select(*[self.restored(c, F.col(c)).alias(c) if c in cols else F.col(c)
                           for c in df.columns])

    def to_rows(self) -> list[tuple]:
        return [(self.kind, c, p[0], p[1]) for c, p in self.params.items()]


SCALER_FIT_DDL = "scaler string, column_name string, center double, scale double"


def fit_scalers(df: DataFrame, kinds: Sequence[str], columns: Sequence[str],
                quartiles: dict[str, list] | None = None) -> dict[str, ScalerFit]:
    """Fit several scaler kinds over the same columns; ``quartiles`` of them may be given if they are known."""
    for k in kinds:
        check_scaler(k)
    clean = df.select(*[nan_to_null(c).alias(c) for c in columns])
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    row = clean.agg(*aggs).first() if {"standard", "min_max"} & set(kinds) else None
    quart = {}
    if "robust" in kinds:
        quart = quartiles or exact_quantiles(clean, columns, [0.25, 0.5, 0.75])
    fits = {}
    for k in kinds:
        params = {}
        for c in columns:
            if k == "standard":
                params[c] = (row[f"{c}__mean"], _nonzero(row[f"{c}__std"]))
            elif k == "min_max":
                lo, hi = row[f"{c}__min"], row[f"{c}__max"]
                params[c] = (lo, _nonzero(None if lo is None else hi - lo))
            else:
                q1, med, q3 = quart[c]
                params[c] = (med, _nonzero(None if q1 is None else q3 - q1))
        fits[k] = ScalerFit(k, params)
    return fits


def fit_scaler(df: DataFrame, kind: str, columns: Sequence[str]) -> ScalerFit:
    return fit_scalers(df, [kind], columns)[kind]


def scaler_fit_frame(spark: SparkSession, fits: dict[str, ScalerFit]) -> DataFrame:
    """The fitted parameters as ``(scaler, column_name, center, scale)`` rows."""
    rows = [r for k in fits for r in fits[k].to_rows()]
    return spark.createDataFrame(rows, SCALER_FIT_DDL)


def stored_fits(scaler_fits: DataFrame, max_fits: int = 10_000) -> dict[int, dict[str, tuple[float, float]]]:
    """Read a stored-fits table into ``{fit_id: {column: (center, scale)}}``.

    The table holds a few numbers per fit; its size is checked before it is
    brought to the driver.  A stored scale of 0 counts as 1.
    """
    n = scaler_fits.count()
    if n > max_fits * 32:
        raise ValueError(f"scaler_fits has {n} rows; too many to apply as literals")
    out: dict[int, dict[str, tuple[float, float]]] = {}
    for r in scaler_fits.select("fit_id", "column_name", "center", "scale").distinct().collect():
        out.setdefault(r["fit_id"], {})[r["column_name"]] = (r["center"], _nonzero(r["scale"]))
    return out
