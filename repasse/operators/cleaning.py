"""Cleaning: renames, null removal, amount parsing and period split.

The cleaned payment table (:func:`clean_payments`) is what every report
reads.  Cleaning is one filter and one projection, so Catalyst fuses it with
the scan and pushes the ``IS NOT NULL`` terms into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.functions.amounts import decimal_comma_to_point, to_money
from repasse.functions.periods import period_month, period_year
from repasse.functions.text import normalize_column_name
from repasse.schema import CLEAN_COLUMNS, EXPORT_FIELDS, LINE_KEY, MODULAR_FIELDS, MODULAR_NAMES


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = MODULAR_NAMES) -> DataFrame:
    """Rename columns by exact name in one projection.

    Column order is kept, unmapped columns pass through and mapping entries
    for absent columns are ignored.  Names are matched exactly and a new name
    is never renamed again.
    """
    return df.select([F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def normalized_names(columns: Iterable[str]) -> list[str]:
    """Normalized column names; ``ValueError`` if one is empty or repeated."""
    names = [normalize_column_name(c) for c in columns]
    empty = [c for c, n in zip(columns, names) if not n]
    if empty:
        raise ValueError(f"column names normalize to an empty name: {empty}")
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"column names normalize to the same name: {repeated}")
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_column_name`; values untouched."""
    return df.toDF(*normalized_names(df.columns))


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with no null in ``columns`` (default: all columns).

    Written as ``IS NOT NULL`` terms rather than ``na.drop`` so that the
    filter reaches the Parquet scan.  Empty text is a value, not a null.
    """
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return df
    condition = F.col(f"`{cols[0]}`").isNotNull()
    for c in cols[1:]:
        condition = condition & F.col(f"`{c}`").isNotNull()
    return df.where(condition)


def clean_payments(payments: DataFrame, on_invalid: str = "null") -> DataFrame:
    """The cleaned payment table, modular scheme.

    Renames the split-table fields, drops rows with a null among the nine
    export fields, parses the amount into ``decimal(10,2)`` (null when
    invalid, the row stays) and adds ``ano_competencia`` and
    ``mes_competencia`` as characters 1-4 and 5-6 of ``data_competencia``.
    Other input columns such as ``arquivo`` and ``linha`` pass through
    in front.  Copies are kept: nothing is deduplicated.
    """
    renamed = rename_columns(payments, MODULAR_NAMES)
    complete = drop_incomplete(renamed, MODULAR_FIELDS)
    extra = [c for c in renamed.columns if c not in MODULAR_FIELDS]
    return complete.select(
        *extra,
        *[c for c in MODULAR_FIELDS if c != "valor_parcela"],
        to_money("valor_parcela", on_invalid).alias("valor_parcela"),
        period_year("data_competencia").alias("ano_competencia"),
        period_month("data_competencia").alias("mes_competencia"),
    ).select(*extra, *CLEAN_COLUMNS)


def clean_payments_flat(payments: DataFrame, on_invalid: str = "null") -> DataFrame:
    """The flat-scheme cleaning: the nine fields under their split-table names,
    incomplete rows dropped, amount parsed; no period split."""
    complete = drop_incomplete(payments, EXPORT_FIELDS)
    return complete.select(
        *[c for c in EXPORT_FIELDS if c != "valor_parcela"],
        to_money("valor_parcela", on_invalid).alias("valor_parcela"),
    )


def dealt_by_line(df: DataFrame) -> DataFrame:
    """Deal rows out by line over the session's number of shuffle partitions.

    The number is given, so small partitions aren't merged again: aggregations
    that follow hold one such partition in memory, not a whole file split.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *LINE_KEY)


def dedup_lines(df: DataFrame) -> DataFrame:
    """One row per (arquivo, linha): drops re-delivered copies of a line.

    Copies of a line are identical in every field, so removing duplicate
    rows keeps exactly one per line, while equal rows on different lines
    (separate instalments) all stay.  Copies are few, so rows are dealt out by
    line first instead of combining copies before the shuffle.
    """
    return dealt_by_line(df).distinct()


def with_amount_point(payments: DataFrame) -> DataFrame:
    """``arquivo, linha, valor_parcela, valor_ponto``: commas become points."""
    return payments.select(
        "arquivo", "linha", "valor_parcela", decimal_comma_to_point("valor_parcela").alias("valor_ponto")
    )


def with_money(payments: DataFrame) -> DataFrame:
    """``arquivo, linha, valor_parcela, valor``: the amount text parsed."""
    return payments.select("arquivo", "linha", "valor_parcela", to_money("valor_parcela").alias("valor"))


def with_period_year(payments: DataFrame) -> DataFrame:
    return payments.select(
        "arquivo", "linha", "mes_competencia", period_year("mes_competencia").alias("ano_competencia")
    )


def with_period_month(payments: DataFrame) -> DataFrame:
    return payments.select("arquivo", "linha", "mes_competencia", period_month("mes_competencia").alias("mes"))


# Expected-result SQL (DuckDB, over a view named ``payments``) stating what the
# cleaning steps return; tests compare the operators with it.

MONEY_SQL = r"""CASE WHEN regexp_matches(
    regexp_replace(replace({v}, ',', '.'), '^\s+|\s+$', '', 'g'),
    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
  THEN TRY_CAST(regexp_replace(replace({v}, ',', '.'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END"""

COMPLETE_SQL = """mes_competencia IS NOT NULL AND mes_referencia IS NOT NULL AND uf IS NOT NULL
  AND codigo_municipio_siafi IS NOT NULL AND nome_municipio IS NOT NULL
  AND cpf_favorecido IS NOT NULL AND nis_favorecido IS NOT NULL
  AND nome_favorecido IS NOT NULL AND valor_parcela IS NOT NULL"""

CLEAN_LINES_SQL = f"""SELECT arquivo, linha,
  mes_competencia AS data_competencia, mes_referencia AS data_referencia, uf,
  codigo_municipio_siafi AS codigo_municipio, nome_municipio, cpf_favorecido,
  nis_favorecido, nome_favorecido,
  {MONEY_SQL.format(v='valor_parcela')} AS valor_parcela,
  substr(mes_competencia, 1, 4) AS ano_competencia,
  substr(mes_competencia, 5, 2) AS mes_competencia
FROM payments
WHERE {COMPLETE_SQL}"""

CLEAN_COLUMNS_SQL = """data_competencia, data_referencia, uf, codigo_municipio, nome_municipio,
  cpf_favorecido, nis_favorecido, nome_favorecido, valor_parcela, ano_competencia, mes_competencia"""

CLEAN_PAYMENTS_SQL = f"""WITH clean_lines AS ({CLEAN_LINES_SQL})
SELECT {CLEAN_COLUMNS_SQL} FROM clean_lines"""


def exact_mean_sql(v: str) -> str:
    """SQL aggregate for the mean of a ``DECIMAL(10,2)`` column rounded half
    away from zero to six places, computed on integers (DuckDB's ``avg``
    goes through a double and can land one unit below)."""
    cents = f"CAST(sum({v}) * 100 AS HUGEINT)"
    n = f"count({v})"
    scaled = f"sign({cents}) * ((abs({cents}) * 20000 + {n}) // (2 * {n}))"
    return (
        f"CAST(CASE WHEN {n} > 0 THEN CAST({scaled} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END"
        " AS DECIMAL(14,6))"
    )


def with_clean(query: str) -> str:
    """Prefix ``query`` with CTEs ``clean_lines`` and ``clean`` (no line key);
    a query that opens with its own ``WITH`` has its CTEs appended."""
    head = (
        f"WITH clean_lines AS ({CLEAN_LINES_SQL}),\n"
        f"clean AS (SELECT {CLEAN_COLUMNS_SQL} FROM clean_lines)"
    )
    body = query.lstrip()
    if body[:5].upper() == "WITH ":
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"


CLEAN_PAYMENTS_FLAT_SQL = f"""SELECT mes_competencia, mes_referencia, uf, codigo_municipio_siafi,
  nome_municipio, cpf_favorecido, nis_favorecido, nome_favorecido,
  {MONEY_SQL.format(v='valor_parcela')} AS valor_parcela
FROM payments WHERE {COMPLETE_SQL}"""

RENAME_COLUMNS_SQL = """SELECT arquivo, linha, mes_competencia AS data_competencia,
  mes_referencia AS data_referencia, uf, codigo_municipio_siafi AS codigo_municipio,
  nome_municipio, cpf_favorecido, nis_favorecido, nome_favorecido, valor_parcela
FROM payments"""

DROP_INCOMPLETE_SQL = f"SELECT * FROM payments WHERE {COMPLETE_SQL}"

DECIMAL_COMMA_TO_POINT_SQL = """SELECT arquivo, linha, valor_parcela,
  replace(valor_parcela, ',', '.') AS valor_ponto FROM payments"""

TO_MONEY_SQL = f"""SELECT arquivo, linha, valor_parcela,
  {MONEY_SQL.format(v='valor_parcela')} AS valor FROM payments"""

PERIOD_YEAR_SQL = """SELECT arquivo, linha, mes_competencia,
  substr(mes_competencia, 1, 4) AS ano_competencia FROM payments"""

PERIOD_MONTH_SQL = """SELECT arquivo, linha, mes_competencia,
  substr(mes_competencia, 5, 2) AS mes FROM payments"""

DEDUP_REDELIVERED_ROWS_SQL = "SELECT DISTINCT * FROM payments"
