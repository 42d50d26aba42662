"""Stored benefit-status tables: the current status per social id and the
validity history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from repasse import operators as op
from repasse.plans.tables import persist_table, write_partitioned
from repasse.plans.versions import current_versions, new_version, publish
from repasse.storage import new_table_path

CURRENT_SCHEMA = StructType(
    [
        StructField("nis", LongType()),
        StructField("situacao", StringType()),
        StructField("motivo", StringType()),
        StructField("ocorrido_em", TimestampType()),
        StructField("evento_id", LongType()),
        StructField("recebido_em", TimestampType()),
    ]
)


# The current-status table is kept in this many parts by social id.  The number is
# fixed for the life of a table.
BUCKETS = 32
BUCKET = "balde"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("nis"), F.lit(BUCKETS)).cast("int")


def _read_buckets(spark: SparkSession, table_path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The current version of the given buckets, or of all; None if nothing is stored in them."""
    versions = current_versions(spark, f"{table_path}/log")
    if versions is None:
        return None
    paths = [
        f"{table_path}/{r.atual}/{BUCKET}={r.parte}"
        for r in versions.collect()
        if buckets is None or int(r.parte) in buckets
    ]
    return spark.read.schema(CURRENT_SCHEMA).parquet(*paths) if paths else None


def read_current_status(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current-status table, or None before the first merge."""
    return _read_buckets(spark, table_path)


def _buckets_of(rows: DataFrame) -> list[int]:
    return rows.agg(F.collect_set(BUCKET)).first()[0]


def _newer(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The incoming statuses that are newer than the stored ones of their social ids."""
    event = F.struct(*op.EVENT_ORDER)
    known = stored.select("nis", event.alias("gravado"))
    newer = F.col("gravado").isNull() | (event > F.col("gravado"))
    return incoming.join(known, "nis", "left").where(newer).drop("gravado")


def merge_status_events(events: DataFrame, table_path: str) -> DataFrame | None:
    """Upsert ``events`` into the current-status table at ``table_path``.

    Only the buckets that the events fall in are read, and only those in which a
    status changes are written, as a new version that readers follow once it is
    complete.  Merging the same events again writes nothing.  Returns the table
    as stored after the merge.
    """
    spark = events.sparkSession
    changes = op.latest_status(events).withColumn(BUCKET, _bucket())
    changes = persist_table(changes, new_table_path(spark, "status_merge"))
    stored = _read_buckets(spark, table_path, _buckets_of(changes))
    if stored is not None:
        changes = persist_table(_newer(changes, stored), new_table_path(spark, "status_merge"))
    changed = _buckets_of(changes)
    if changed:
        merged = changes
        stored = _read_buckets(spark, table_path, changed)
        if stored is not None:
            kept = stored.join(changes.select("nis"), "nis", "left_anti").withColumn(BUCKET, _bucket())
            merged = changes.unionByName(kept)
        version = new_version()
        write_partitioned(merged.select(*CURRENT_SCHEMA.names, BUCKET), f"{table_path}/{version}", BUCKET)
        publish(spark, f"{table_path}/log", [str(b) for b in changed], version)
    return read_current_status(spark, table_path)


def write_status_history(events: DataFrame, table_path: str) -> DataFrame:
    """Write the validity history (one interval per distinct event) and
    return it as stored."""
    history = op.status_history(events)
    history.write.parquet(table_path)
    return events.sparkSession.read.schema(history.schema).parquet(table_path)
