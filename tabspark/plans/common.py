"""Shared first steps of the district jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.operators.cleaning import clean_districts
from tabspark.sources.districts import dedupe_districts
from tabspark.sources.tables import read_table


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts reduced to one current row per block."""
    return dedupe_districts(read_table(spark, data_dir, "districts"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current districts encoded, imputed and repaired."""
    return clean_districts(current(spark, data_dir))[0]
