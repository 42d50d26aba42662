"""Replacing stored data by writing a new version beside the old one.

A small log says which version of each part of a table is current.  It gets
its line only after the version is written, so readers see the old data until
then, and still do after a stop.  Old versions are never deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from repasse.plans.tables import read_if_exists

LOG_SCHEMA = StructType(
    [
        StructField("parte", StringType()),
        StructField("versao", StringType()),
        StructField("gravada_em", TimestampType()),
    ]
)


def new_version() -> str:
    return uuid.uuid4().hex


def publish(spark: SparkSession, log_path: str, parts: str | list[str], version: str) -> None:
    """Make ``version`` the current one of one part, or of several at once."""
    parts = [parts] if isinstance(parts, str) else parts
    lines = spark.range(1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, parts))).alias("parte"),
        F.lit(version).alias("versao"),
        F.current_timestamp().alias("gravada_em"),
    )
    lines.write.mode("append").parquet(log_path)


def current_versions(spark: SparkSession, log_path: str) -> DataFrame | None:
    """``parte, atual``: the current version of each part; None if nothing was ever replaced."""
    log = read_if_exists(spark, log_path, LOG_SCHEMA)
    if log is None:
        return None
    return log.groupBy("parte").agg(F.max_by("versao", "gravada_em").alias("atual"))
