"""Loading export files into the cleaned payment table, and month backfills.

The cleaned table is Parquet partitioned by accounting month (``competencia``).
Lines whose ``data_competencia`` is no valid month share one partition, and the
column itself is kept as data, so odd period texts survive exactly.  Loads append only lines whose
(arquivo, linha) is not in the table yet, so a rerun after a stop, or on
files already loaded, adds nothing twice.  A backfill writes a new version of
one month, and readers follow a log of each month's current version.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from repasse import operators as op
from repasse.functions.amounts import AMOUNT_TYPE
from repasse.functions.periods import VALID_PERIOD, is_valid_period
from repasse.plans.tables import persist_table, read_if_exists, write_partitioned
from repasse.plans.versions import current_versions, new_version, publish
from repasse.schema import CLEAN_COLUMNS, EXPORT_FIELDS, LINE_KEY
from repasse.sources.export_lines import read_payments
from repasse.storage import new_table_path

PARTITION = "competencia"
VERSION = "versao"
# The version of months that were never rebuilt.
FIRST_VERSION = "0"
TABLE_COLUMNS = LINE_KEY + CLEAN_COLUMNS

CLEAN_TABLE_SCHEMA = StructType(
    [StructField("arquivo", StringType()), StructField("linha", LongType())]
    + [
        StructField(c, AMOUNT_TYPE if c == "valor_parcela" else StringType())
        for c in CLEAN_COLUMNS
    ]
    + [StructField(PARTITION, StringType()), StructField(VERSION, StringType())]
)

QUARANTINE_SCHEMA = StructType(
    [StructField("arquivo", StringType()), StructField("linha", LongType()), StructField("motivo", StringType())]
)


@dataclass
class LoadResult:
    loaded: DataFrame
    quarantined: DataFrame


def _log_path(table_path: str) -> str:
    return f"{table_path}_versoes"


def _with_current_version(rows: DataFrame, table_path: str) -> DataFrame:
    """Add ``atual``, the current version of each row's month."""
    versions = current_versions(rows.sparkSession, _log_path(table_path))
    if versions is None:
        return rows.withColumn("atual", F.lit(FIRST_VERSION))
    joined = rows.join(versions.withColumnRenamed("parte", PARTITION), PARTITION, "left")
    return joined.withColumn("atual", F.coalesce("atual", F.lit(FIRST_VERSION)))


def _current_lines(stored: DataFrame, table_path: str) -> DataFrame:
    return _with_current_version(stored, table_path).where(F.col(VERSION) == F.col("atual"))


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored cleaned table, each month in its current version."""
    stored = spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(path)
    return _current_lines(stored, path).select(*TABLE_COLUMNS)


def _new_lines(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    if existing is None:
        return candidates
    return candidates.join(existing.select(*LINE_KEY), LINE_KEY, "left_anti")


def month_partitions(values: list):
    """Filter on the partition column for the given months; null is that of lines without a valid one."""
    known = [v for v in values if v]
    cond = F.col(PARTITION).isin(known) if known else F.lit(False)
    if not all(values):
        cond = cond | F.col(PARTITION).isNull()
    return cond


def partition_month() -> Column:
    """The partition of a cleaned line: its accounting month if that is valid, else null."""
    return F.when(is_valid_period("data_competencia"), F.col("data_competencia")).alias(PARTITION)


def append_new_lines(clean: DataFrame, table_path: str) -> None:
    """Append the cleaned lines that the table lacks.

    A line keeps its accounting month, so only the months present in ``clean``
    (a short list) are read from the stored table.  The lines are written to the
    shared folder first, so they are parsed once.
    """
    spark = clean.sparkSession
    rows = clean.select(*TABLE_COLUMNS, partition_month())
    rows = persist_table(rows, new_table_path(spark, "load"))
    stored = read_if_exists(spark, table_path, CLEAN_TABLE_SCHEMA)
    new = rows
    if stored is not None:
        months = [r[0] for r in rows.select(PARTITION).distinct().collect()]
        new = _new_lines(rows, _current_lines(stored.where(month_partitions(months)), table_path))
    new = _with_current_version(new, table_path).withColumnRenamed("atual", VERSION)
    write_partitioned(new, table_path, PARTITION, VERSION)


def ingest_export_files(lines: DataFrame, table_path: str, quarantine_path: str) -> LoadResult:
    """Load raw export lines into the cleaned table.

    Files whose header does not normalize to the nine expected names are
    rejected and all their lines, header and blank ones too, quarantined as 'cabecalho_invalido'; lines
    of accepted files with a null among the nine fields are quarantined as
    'incompleto'; the rest are cleaned and appended, partitioned by month.
    """
    spark = lines.sparkSession
    # One row per file; adaptive execution broadcasts it once its measured
    # size is known to be small.
    verdicts = op.validate_export_headers(lines).select("arquivo", F.col("aceito"))
    parsed = read_payments(lines).join(verdicts.where("aceito"), "arquivo", "left_semi")
    complete = F.lit(True)
    for c in EXPORT_FIELDS:
        complete = complete & F.col(c).isNotNull()
    tagged = parsed.withColumn("motivo", F.when(~complete, F.lit("incompleto")))
    # Written once, so that lines are parsed once for the table and the quarantine.
    tagged = persist_table(tagged, new_table_path(spark, "parsed_lines"))

    append_new_lines(op.clean_payments(tagged.where(F.col("motivo").isNull())), table_path)

    rejected = lines.join(verdicts.where(~F.col("aceito")), "arquivo", "left_semi")
    bad = rejected.select(*LINE_KEY, F.lit("cabecalho_invalido").alias("motivo")).union(
        tagged.where(F.col("motivo").isNotNull()).select(*LINE_KEY, "motivo")
    )
    held = read_if_exists(spark, quarantine_path, QUARANTINE_SCHEMA)
    _new_lines(bad, held).write.mode("append").parquet(quarantine_path)

    return LoadResult(
        loaded=read_clean_table(spark, table_path),
        quarantined=spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path),
    )


def clean_month(payments: DataFrame, mes: str) -> DataFrame:
    """Distinct lines of one accounting month, cleaned, with the partition
    column.  The month filter is on the raw column, so it reaches the Parquet
    scan before cleaning and deduplication."""
    month = payments.where(F.col("mes_competencia") == F.lit(mes))
    return (
        op.dedup_lines(op.clean_payments(month))
        .select(*TABLE_COLUMNS, partition_month())
    )


def build_clean_table(payments: DataFrame, table_path: str) -> DataFrame:
    """Write the whole cleaned table (distinct lines, all months) at a new
    ``table_path``."""
    rows = op.dedup_lines(op.clean_payments(payments)).select(
        *TABLE_COLUMNS, partition_month(), F.lit(FIRST_VERSION).alias(VERSION)
    )
    write_partitioned(rows, table_path, PARTITION, VERSION, mode="errorifexists")
    return read_clean_table(payments.sparkSession, table_path)


def backfill_month(payments: DataFrame, table_path: str, mes: str) -> DataFrame:
    """Rebuild month ``mes`` of the stored table from all files; other
    months are untouched and running it twice gives the same table.  A month
    without rows in the files ends empty.  Returns the month as stored
    afterwards.  ``mes`` must be a valid month."""
    if not re.fullmatch(VALID_PERIOD.removesuffix(r"\z"), mes):
        raise ValueError(f"not a month: {mes}")
    spark = payments.sparkSession
    version = new_version()
    rows = clean_month(payments, mes).withColumn(VERSION, F.lit(version))
    write_partitioned(rows, table_path, PARTITION, VERSION)
    publish(spark, _log_path(table_path), mes, version)
    stored = spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(table_path).where(F.col(PARTITION) == F.lit(mes))
    return _current_lines(stored, table_path).select(*TABLE_COLUMNS)


# Expected-result SQL (DuckDB) for the month as stored after a backfill of 202406;
# see ``cleaning.with_clean``.
BACKFILL_MONTH_SQL = """SELECT DISTINCT * FROM clean_lines WHERE data_competencia = '202406'"""
