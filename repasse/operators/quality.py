"""Data-quality checks on the split payment table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.functions.amounts import to_money
from repasse.functions.periods import is_valid_period
from repasse.operators.cleaning import dealt_by_line
from repasse.schema import EXPORT_FIELDS, LINE_KEY, STATE_CODES

V = "valor_parcela"


def _exact_member(c, values: list[str]):
    return F.coalesce(F.col(c).isin(values), F.lit(False))


def _format_breaks() -> dict:
    """Per export field, a column deciding whether a non-empty value breaks
    the field's format."""
    v = F.col("valor")
    clean_text = ~v.startswith(" ") & ~v.endswith(" ") & ~v.contains("  ") & (v == F.upper(v))
    rules = {
        "mes_competencia": ~is_valid_period(v),
        "mes_referencia": ~is_valid_period(v),
        "uf": ~F.coalesce(v.isin(STATE_CODES), F.lit(False)),
        "codigo_municipio_siafi": ~v.rlike(r"^[0-9]{4}\z"),
        "nome_municipio": ~clean_text,
        "cpf_favorecido": ~v.rlike(r"^\*\*\*\.[0-9]{3}\.[0-9]{3}-\*\*\z"),
        "nis_favorecido": ~(v.rlike(r"^[0-9]{11}\z") & (v != F.lit("0" * 11))),
        "nome_favorecido": ~clean_text,
        "valor_parcela": to_money(v).isNull(),
    }
    return rules


def field_quality_profile(payments: DataFrame) -> DataFrame:
    """One row per export field: rows, nulls, blanks, format breaks and
    distinct non-null values.

    The nine fields are unpivoted into (field, value) pairs and folded to one
    row per distinct pair with map-side combining; format checks then run once
    per distinct value instead of once per row.  A name with lower-case
    letters, edge spaces or a doubled space breaks the name format.
    """
    pairs = payments.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in EXPORT_FIELDS])
        ).alias("p")
    ).select("p.coluna", "p.valor")
    distinct_values = pairs.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("valor").isNotNull() & (F.regexp_replace("valor", r"^\s+|\s+$", "") == "")
    rules = _format_breaks()
    invalid = None
    for field in EXPORT_FIELDS:
        test = F.col("coluna") == field
        invalid = F.when(test, rules[field]) if invalid is None else invalid.when(test, rules[field])
    classified = distinct_values.select(
        "coluna",
        "n",
        F.col("valor").isNull().alias("nulo"),
        blank.alias("vazio"),
        (F.col("valor").isNotNull() & ~blank & F.coalesce(invalid, F.lit(True))).alias("invalido"),
    )
    return classified.groupBy("coluna").agg(
        F.sum("n").alias("linhas"),
        F.sum(F.when(F.col("nulo"), F.col("n")).otherwise(0)).alias("nulos"),
        F.sum(F.when(F.col("vazio"), F.col("n")).otherwise(0)).alias("vazios"),
        F.sum(F.when(F.col("invalido"), F.col("n")).otherwise(0)).alias("invalidos"),
        F.count(F.when(~F.col("nulo"), F.lit(1))).alias("distintos"),
    )


QUARANTINE_RULES = [
    "campo_nulo",
    "valor_invalido",
    "periodo_invalido",
    "uf_invalida",
    "municipio_invalido",
]


def quarantine_reason():
    """The first failed validation rule of a split payment row, or null."""
    any_null = F.lit(False)
    for c in EXPORT_FIELDS:
        any_null = any_null | F.col(c).isNull()
    return (
        F.when(any_null, F.lit("campo_nulo"))
        .when(to_money(V).isNull(), F.lit("valor_invalido"))
        .when(
            ~is_valid_period("mes_competencia") | ~is_valid_period("mes_referencia"),
            F.lit("periodo_invalido"),
        )
        .when(~_exact_member("uf", STATE_CODES), F.lit("uf_invalida"))
        .when(~F.col("codigo_municipio_siafi").rlike(r"^[0-9]{4}\z"), F.lit("municipio_invalido"))
    )


def quarantine_bad_rows(payments: DataFrame) -> DataFrame:
    """``arquivo, linha, motivo`` for every distinct line failing a rule.

    Lines are checked before deduplication, so only failing lines reach the
    shuffle that drops their copies (copies are identical and fail alike).
    """
    return (
        payments.select("arquivo", "linha", quarantine_reason().alias("motivo"))
        .where(F.col("motivo").isNotNull())
        .dropDuplicates(["arquivo", "linha"])
    )


def late_file_rows(payments: DataFrame) -> DataFrame:
    """Lines whose accounting month differs from the month of their file.

    The file month is the six digits after ``pgto_`` in the file name.  One row
    per (file, accounting month) with the number of distinct lines.
    """
    file_month = F.regexp_extract("arquivo", r"pgto_([0-9]{6})", 1)
    late = payments.where(
        F.col("mes_competencia").isNotNull() & (F.col("mes_competencia") != file_month)
    )
    lines = late.select("arquivo", "mes_competencia", "linha").distinct()
    return lines.groupBy("arquivo", "mes_competencia").agg(F.count(F.lit(1)).alias("linhas"))


def duplicate_payment_suspects(clean_lines: DataFrame) -> DataFrame:
    """Social ids paid more than once for the same accounting and reference
    month, counting each line once.

    The first aggregation drops copies of a line, after rows are dealt out by
    line, so no task holds a whole file split and a busy id is spread; the second counts lines per group with map-side
    combining, so a placeholder id shared by many lines does not overload one
    task.
    """
    group = ["nis_favorecido", "data_competencia", "data_referencia"]
    lines = dealt_by_line(clean_lines).groupBy(*group, *LINE_KEY).agg(F.first(V).alias(V))
    return (
        lines.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("parcelas"), F.sum(V).alias("total"))
        .where(F.col("parcelas") >= 2)
    )


def nis_identity_conflicts(clean: DataFrame) -> DataFrame:
    """Social ids seen under two or more beneficiaries (CPF, name)."""
    pairs = clean.groupBy("nis_favorecido", "cpf_favorecido", "nome_favorecido").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        pairs.groupBy("nis_favorecido")
        .agg(F.count(F.lit(1)).alias("beneficiarios"), F.sum("n").alias("linhas"))
        .where(F.col("beneficiarios") >= 2)
    )


# Expected-result SQL (DuckDB) over ``payments``; see ``cleaning.with_clean``.

_VALID = "regexp_matches(coalesce({c}, ''), '^[0-9]{{4}}(0[1-9]|1[0-2])$')"
_STATES = ", ".join(f"'{s}'" for s in STATE_CODES)


def _money(v: str) -> str:
    from repasse.operators.cleaning import MONEY_SQL

    return MONEY_SQL.format(v=v)


def _profile_sql() -> str:
    name_ok = "(v NOT LIKE ' %' AND v NOT LIKE '% ' AND v NOT LIKE '%  %' AND v = upper(v))"
    invalid = {
        "mes_competencia": f"NOT {_VALID.format(c='v')}",
        "mes_referencia": f"NOT {_VALID.format(c='v')}",
        "uf": f"v NOT IN ({_STATES})",
        "codigo_municipio_siafi": "NOT regexp_matches(v, '^[0-9]{4}$')",
        "nome_municipio": f"NOT {name_ok}",
        "cpf_favorecido": "NOT regexp_matches(v, '^\\*\\*\\*\\.[0-9]{3}\\.[0-9]{3}-\\*\\*$')",
        "nis_favorecido": "NOT (regexp_matches(v, '^[0-9]{11}$') AND v <> '00000000000')",
        "nome_favorecido": f"NOT {name_ok}",
        "valor_parcela": f"({_money('v')}) IS NULL",
    }
    parts = []
    for col, bad in invalid.items():
        parts.append(
            f"""SELECT '{col}' AS coluna, count(*) AS linhas, count(*) - count(v) AS nulos,
  count(*) FILTER (WHERE v IS NOT NULL AND regexp_replace(v, '^\\s+|\\s+$', '', 'g') = '') AS vazios,
  count(*) FILTER (WHERE v IS NOT NULL AND regexp_replace(v, '^\\s+|\\s+$', '', 'g') <> '' AND {bad}) AS invalidos,
  count(DISTINCT v) AS distintos
FROM (SELECT {col} AS v FROM payments) t"""
        )
    return "\nUNION ALL\n".join(parts)


FIELD_QUALITY_PROFILE_SQL = _profile_sql()

QUARANTINE_BAD_ROWS_SQL = f"""SELECT DISTINCT arquivo, linha, CASE
  WHEN mes_competencia IS NULL OR mes_referencia IS NULL OR uf IS NULL OR codigo_municipio_siafi IS NULL
    OR nome_municipio IS NULL OR cpf_favorecido IS NULL OR nis_favorecido IS NULL
    OR nome_favorecido IS NULL OR valor_parcela IS NULL THEN 'campo_nulo'
  WHEN ({_money('valor_parcela')}) IS NULL THEN 'valor_invalido'
  WHEN NOT {_VALID.format(c='mes_competencia')} OR NOT {_VALID.format(c='mes_referencia')} THEN 'periodo_invalido'
  WHEN uf NOT IN ({_STATES}) THEN 'uf_invalida'
  WHEN NOT regexp_matches(codigo_municipio_siafi, '^[0-9]{{4}}$') THEN 'municipio_invalido'
  END AS motivo
FROM payments"""

QUARANTINE_SQL = f"SELECT * FROM ({QUARANTINE_BAD_ROWS_SQL}) q WHERE motivo IS NOT NULL"

LATE_FILE_ROWS_SQL = """SELECT arquivo, mes_competencia, count(DISTINCT linha) AS linhas
FROM payments
WHERE mes_competencia IS NOT NULL
  AND mes_competencia <> regexp_extract(arquivo, 'pgto_([0-9]{6})', 1)
GROUP BY arquivo, mes_competencia"""

DUPLICATE_PAYMENT_SUSPECTS_SQL = """SELECT nis_favorecido, data_competencia, data_referencia,
  count(*) AS parcelas, CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total
FROM (SELECT DISTINCT * FROM clean_lines) d
GROUP BY nis_favorecido, data_competencia, data_referencia HAVING count(*) >= 2"""

NIS_IDENTITY_CONFLICTS_SQL = """SELECT nis_favorecido,
  count(DISTINCT (cpf_favorecido, nome_favorecido)) AS beneficiarios, count(*) AS linhas
FROM clean GROUP BY nis_favorecido
HAVING count(DISTINCT (cpf_favorecido, nome_favorecido)) >= 2"""
