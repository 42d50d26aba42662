"""Intermediate tables in the shared folder, and bounded collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from repasse.storage import new_table_path

# Spark's setting to delete a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keys that hold more than one row in this many, so never more keys than this.
FREQUENT_KEYS = 10_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared storage folder and read it back.

    The copy cuts the lineage: later steps that use the table several times,
    or that lose an executor, read files instead of repeating the work.  Nothing
    needs the shuffle files of the write after that, so they are deleted.
    """
    return _written(df, name)[0]


def _written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = new_table_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path), path


class Scratch:
    """Stored tables that are deleted together, once nothing reads them any more.

    Use it in a ``with`` statement, and store what is built on its tables before
    that ends.
    """

    def __init__(self) -> None:
        self._made: list[tuple[SparkSession, str]] = []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """:func:`stored`, until the end of the ``with`` statement."""
        table, path = _written(df, name)
        self._made.append((df.sparkSession, path))
        return table

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for spark, folder in self._made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def collect_at_most(df: DataFrame, limit: int, what: str) -> list[Row]:
    """All rows of a table that must stay small; an error if it has more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {what}; raise the limit if the driver can hold them")
    return rows


def joined_evenly(rows: DataFrame, counted: DataFrame, on: list[str], count: str) -> DataFrame:
    """``rows`` with the row that ``counted`` has for their key; others go.

    ``count`` is how many rows have the key.  The most frequent keys, fewer than
    ``FREQUENT_KEYS``, are sent to the rows, which would otherwise gather in one task.
    """
    often = F.col(count) > rows.count() // FREQUENT_KEYS
    frequent = F.broadcast(counted.where(often))
    others = rows.join(F.broadcast(counted.where(often).select(*on)), on, "left_anti")
    return rows.join(frequent, on).unionByName(others.join(counted.where(~often), on))


def cogrouped(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Both tables grouped by ``keys``, also when they stem from one table.

    Spark tells columns apart by where they were made, so each is made anew.
    """
    anew = [df.select([F.col(c).alias(c) for c in df.columns]) for df in (left, right)]
    return anew[0].groupBy(*keys).cogroup(anew[1].groupBy(*keys))
