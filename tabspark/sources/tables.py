"""Parquet and CSV access to the study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark import schema as S
from tabspark.functions import nans_to_nulls
from tabspark.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported district rows as stored, NaN read as NULL."""
    return nans_to_nulls(read_table(spark, data_dir, "districts"))


def read_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the eight numeric features, in table order; the scan reads nothing else."""
    return nans_to_nulls(read_table(spark, data_dir, "districts").select(*S.FEATURES))


CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV part files, no index column.

    Blanks inside text are kept and timestamps keep their microseconds, so the
    same rows read back with the declared schema.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read headered CSV files with a declared schema (never inferred)."""
    return spark.read.schema(ddl).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def read_district_csv(spark: SparkSession, path: str) -> DataFrame:
    """District exports from CSV: declared schema, empty fields and NaN become NULL."""
    return nans_to_nulls(read_csv(spark, path, S.DISTRICTS_DDL))
