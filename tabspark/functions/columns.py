"""Null, NaN, hashing and arithmetic expressions built from Spark functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns of ``df`` (or the given ones)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    chosen = floating if columns is None else floating.intersection(columns)
    return df.select(*[nan_to_null(f.name).alias(f.name) if f.name in chosen else F.col(f.name)
                       for f in df.schema.fields])


def is_missing(c: str | Column) -> Column:
    """True where a value is NULL or NaN (NaN only applies to floating columns)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_finite(c: str | Column) -> Column:
    """True where a double is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def guarded_divide(num: Column, den: Column) -> Column:
    """``num / den`` with NULL where the divisor is zero or NULL (ANSI-safe)."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def seeded_key(seed: int, key: str | Column) -> Column:
    """Hex digest of ``'<seed>:<key>'``: a repeatable pseudo-random sort key.

    It depends only on the seed and the row key, never on partitioning or row
    order, so every engine that offers md5 reproduces the same order.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def dot(weights: Sequence[float], columns: Sequence[str | Column], bias: float = 0.0) -> Column:
    """``sum(w_i * x_i) + bias`` unrolled into one codegen-friendly expression."""
    expr = F.lit(float(bias))
    for w, c in zip(weights, columns, strict=True):
        expr = expr + F.lit(float(w)) * _col(c)
    return expr
