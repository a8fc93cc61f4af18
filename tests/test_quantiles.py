"""Exact quantiles against Spark's own percentile."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.operators.quantiles import exact_quantiles, group_quantiles, sortable

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


def columns(spark, rows):
    """Distinct values, ties, gaps, nothing at all, one value with few others, and values of every size and sign."""
    return spark.range(rows).select(
        F.rand(1).alias("distinct"), (F.col("id") % 3).alias("ties"), F.lit(None).cast("double").alias("none"),
        F.when(F.col("id") % 2 == 0, F.randn(2) * 1e9).alias("gaps"),
        F.when(F.col("id") % 9 == 0, F.exp(F.rand(3) * 50)).otherwise(-7.5).alias("mostly one"),
        (F.signum(F.randn(4)) * F.exp(F.randn(5) * 200)).alias("all sizes"), (1 + F.rand(6) * 1e-13).alias("close"),
        F.col("id").alias("id"))


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 30_001])
def test_equal_to_percentile(spark, rows):
    df = columns(spark, rows)
    got = exact_quantiles(df, df.columns, PROBS)
    want = df.agg(*[F.percentile(F.col(c), PROBS).alias(c) for c in df.columns]).first()
    assert got == {c: want[c] or [None] * len(PROBS) for c in df.columns}


def test_equal_to_percentile_in_groups(spark):
    group = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 == 0, F.col("id") % 5).when(F.col("id") % 2 == 0, 9)
    df = columns(spark, 8000).withColumn("group", group)
    names = [c for c in df.columns if c not in ("group", "id")]
    got = group_quantiles(df, "group", names, PROBS)
    want = df.groupBy("group").agg(*[F.percentile(F.col(c), PROBS).alias(c) for c in names]).collect()
    assert got == {row["group"]: {c: row[c] or [None] * len(PROBS) for c in names} for row in want}


def test_integers_sort_as_their_doubles():
    values = np.array([-np.inf, -1e300, -1.5, -1e-320, 0.0, 1e-320, 1.0, 1.0000000000000002, np.inf, np.nan])
    keys = sortable(values)
    assert (np.diff(keys) > 0).all() and sortable(np.array([-0.0])) == sortable(np.array([0.0]))
