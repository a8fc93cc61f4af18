"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tabspark.functions.columns import (
    dot,
    guarded_divide,
    is_finite,
    is_missing,
    nan_to_null,
    nans_to_nulls,
    seeded_key,
)

__all__ = [
    "dot",
    "guarded_divide",
    "is_finite",
    "is_missing",
    "nan_to_null",
    "nans_to_nulls",
    "seeded_key",
]
