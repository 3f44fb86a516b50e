"""Scans of the stored loan tables.

Each scan selects the declared columns by name, so a query that needs only a
few columns reads only those from Parquet (column pruning reaches the scan),
and filters written after the scan are pushed into it by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk import schema
from loanrisk.session import table_path


def _typed(df: DataFrame, struct) -> DataFrame:
    cols = []
    for field in struct.fields:
        actual = df.schema[field.name].dataType
        c = df[field.name]
        cols.append(c if actual == field.dataType else c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_origination(spark: SparkSession, path: str) -> DataFrame:
    """Origination records: 31 columns typed as the positional layout declares."""
    return _typed(spark.read.parquet(path), schema.ORIGINATION_SCHEMA)


def read_performance(spark: SparkSession, path: str) -> DataFrame:
    """Monthly performance records: 16 text fields and the delivery time."""
    return _typed(spark.read.parquet(path), schema.PERFORMANCE_SCHEMA)


def read_origination_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw origination text lines with their line id and source file."""
    return _typed(spark.read.parquet(path), schema.ORIGINATION_TEXT_SCHEMA)


def origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_origination(spark, table_path(tables_dir, "origination"))


def performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_performance(spark, table_path(tables_dir, "performance"))


def origination_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_origination_text(spark, table_path(tables_dir, "origination_text"))
