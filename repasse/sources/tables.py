"""Stored Parquet tables of the program."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repasse.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Known tables are read with their declared schema, so no file footer is
    opened to discover it; projections and filters applied later reach the
    Parquet scan, which then reads only the needed columns and row groups.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
