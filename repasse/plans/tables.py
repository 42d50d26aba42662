"""Reading and writing the Parquet tables that jobs keep."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` with ``schema``, or None when nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at a new ``path`` and return a DataFrame
    reading it back.

    Reports that reuse one cleaned table read this copy: each reads only the
    columns it needs, and a lost executor re-reads files instead of
    recomputing the cleaning from the raw input.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, *partition_by: str, mode: str = "append", dynamic: bool = False
) -> None:
    """Write ``df`` partitioned by ``partition_by`` with few, well-sized files.

    The ``REBALANCE`` hint shuffles rows by the partition columns, so each
    task writes few partition values instead of every task writing a file
    for every value; adaptive execution then splits a value holding many
    rows (a hot month or day) over several tasks and merges small ones,
    using the sizes measured in the shuffle.  ``dynamic`` overwrites only
    the partition values present in ``df``.
    """
    writer = df.hint("rebalance", *partition_by).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
