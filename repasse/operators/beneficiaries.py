"""Per-beneficiary rankings, histories and summaries.

A beneficiary is the pair (masked CPF, name), compared exactly: a masked CPF
is shared by many people and the social id is unreliable, so neither alone
identifies a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repasse.functions.amounts import SUM_TYPE
from repasse.functions.periods import is_valid_period, period_from_index, period_index
from repasse.operators.cleaning import exact_mean_sql
from repasse.schema import BENEFICIARY

V = "valor_parcela"
CPF, NOME = BENEFICIARY


def filter_beneficiary(clean: DataFrame, cpf: str, nome: str) -> DataFrame:
    """Rows whose CPF and name both equal the arguments, exactly.

    Bare equality on the columns lets Spark push both terms into the Parquet
    scan, which then skips row groups whose statistics exclude the person.
    """
    return clean.where((F.col(CPF) == F.lit(cpf)) & (F.col(NOME) == F.lit(nome)))


def beneficiary_ranking(clean: DataFrame) -> DataFrame:
    """Every beneficiary with its total and number of non-null amounts,
    largest total first (nulls last), ties by CPF then name."""
    return (
        clean.groupBy(CPF, NOME)
        .agg(F.sum(V).alias("valor_total_acumulado"), F.count(V).alias("quantidade_parcelas"))
        .orderBy(F.col("valor_total_acumulado").desc_nulls_last(), F.col(CPF), F.col(NOME))
    )


def top_beneficiaries(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`beneficiary_ranking` (a top-k, no full sort)."""
    return beneficiary_ranking(clean).limit(n)


def largest_beneficiary(clean: DataFrame) -> tuple[str, str]:
    """The (CPF, name) with the largest total, ties by CPF then name; used
    when a person-level report is run without naming anyone.  One row
    reaches the driver."""
    row = top_beneficiaries(clean, 1).first()
    return (row[CPF], row[NOME]) if row else ("", "")


def beneficiary_history(clean: DataFrame, cpf: str, nome: str) -> DataFrame:
    """One beneficiary's rows by year, month, reference month and amount."""
    return filter_beneficiary(clean, cpf, nome).orderBy(
        F.col("ano_competencia").asc_nulls_first(),
        F.col("mes_competencia").asc_nulls_first(),
        F.col("data_referencia").asc_nulls_first(),
        F.col(V).asc_nulls_first(),
    )


def beneficiary_summary(clean: DataFrame, cpf: str, nome: str) -> DataFrame:
    """One row: rows matched, their total and mean amount; (0, null, null)
    when nothing matches."""
    return filter_beneficiary(clean, cpf, nome).agg(
        F.count(F.lit(1)).alias("quantidade_parcelas"),
        F.sum(V).alias("total_recebido"),
        F.avg(V).alias("valor_medio_parcela"),
    )


def top_beneficiaries_by_state(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest beneficiaries within each state, numbered by
    ``posicao``.

    The filter on ``row_number`` lets Spark run a partial group limit before
    the shuffle, so each task sends at most ``n`` rows per state, however
    many beneficiaries a state has.
    """
    totals = clean.groupBy("uf", CPF, NOME).agg(
        F.sum(V).alias("total"), F.count(V).alias("parcelas")
    )
    order = Window.partitionBy("uf").orderBy(
        F.col("total").desc_nulls_last(), F.col(CPF), F.col(NOME)
    )
    return (
        totals.withColumn("posicao", F.row_number().over(order))
        .where(F.col("posicao") <= n)
        .select("uf", "posicao", CPF, NOME, "total", "parcelas")
    )


def _valid_months(clean: DataFrame) -> DataFrame:
    return clean.where(is_valid_period("data_competencia"))


def beneficiary_running_totals(clean: DataFrame) -> DataFrame:
    """Per beneficiary and valid month: that month's total and the running
    total up to it.

    Rows are first folded to one per beneficiary and month, so the window
    sees at most one row per calendar month for any beneficiary, however
    many payments it has.
    """
    monthly = _valid_months(clean).groupBy(CPF, NOME, "data_competencia").agg(
        F.sum(V).alias("total_mes")
    )
    running = (
        Window.partitionBy(CPF, NOME)
        .orderBy("data_competencia")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("acumulado", F.sum("total_mes").over(running).cast(SUM_TYPE))


def _paid_months(clean: DataFrame) -> DataFrame:
    """One row per beneficiary and valid month paid, with the month number
    (min/max over integers stay hash aggregations) and the rows that month."""
    return (
        _valid_months(clean)
        .groupBy(CPF, NOME, period_index("data_competencia").alias("idx"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def beneficiary_payment_gaps(clean: DataFrame) -> DataFrame:
    """Per beneficiary: first and last valid month paid, months paid, months
    without payment inside that span, and rows."""
    spans = _paid_months(clean).groupBy(CPF, NOME).agg(
        F.min("idx").alias("primeiro"),
        F.max("idx").alias("ultimo"),
        F.count(F.lit(1)).alias("meses_pagos"),
        F.sum("n").alias("parcelas"),
    )
    return spans.select(
        CPF,
        NOME,
        period_from_index(F.col("primeiro")).alias("primeiro_mes"),
        period_from_index(F.col("ultimo")).alias("ultimo_mes"),
        "meses_pagos",
        (F.col("ultimo") - F.col("primeiro") + 1 - F.col("meses_pagos")).cast("bigint").alias("meses_sem_pagamento"),
        "parcelas",
    )


def beneficiary_entries_exits(clean: DataFrame) -> DataFrame:
    """Per valid accounting month: beneficiaries paid (``ativos``), those
    whose first month it is (``entradas``) and those whose last month it is
    (``saidas``; 0 for the latest month, whose future is unseen).

    The first and last month are marked on the rows of a beneficiary's months, of
    which there are only as many as calendar months, so payments are read once.
    """
    person = Window.partitionBy(CPF, NOME)
    paid = _paid_months(clean).select(
        "idx",
        (F.col("idx") == F.min("idx").over(person)).alias("entra"),
        (F.col("idx") == F.max("idx").over(person)).alias("sai"),
    )
    months = paid.groupBy("idx").agg(
        F.count(F.lit(1)).alias("ativos"), F.count_if("entra").alias("entradas"), F.count_if("sai").alias("saidas")
    )
    # One row per calendar month: the un-keyed window runs over a few dozen rows.
    latest = F.max("idx").over(Window.partitionBy())
    return months.select(
        period_from_index(F.col("idx")).alias("data_competencia"),
        "ativos",
        "entradas",
        F.when(F.col("idx") == latest, F.lit(0)).otherwise(F.col("saidas")).cast("bigint").alias("saidas"),
    )


# Expected-result SQL (DuckDB) over the cleaned table; see ``cleaning.with_clean``.

MEAN = exact_mean_sql("valor_parcela")

BENEFICIARY_RANKING_SQL = """SELECT cpf_favorecido, nome_favorecido,
  CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS valor_total_acumulado,
  count(valor_parcela) AS quantidade_parcelas
FROM clean GROUP BY cpf_favorecido, nome_favorecido
ORDER BY valor_total_acumulado DESC NULLS LAST, cpf_favorecido, nome_favorecido"""

TOP_BENEFICIARIES_SQL = BENEFICIARY_RANKING_SQL + " LIMIT 10"

# The person looked up when no one is named: the largest total.
TOP_PERSON_SQL = """SELECT cpf_favorecido AS p_cpf, nome_favorecido AS p_nome FROM clean
GROUP BY cpf_favorecido, nome_favorecido
ORDER BY sum(valor_parcela) DESC NULLS LAST, cpf_favorecido, nome_favorecido LIMIT 1"""

FILTER_BENEFICIARY_SQL = f"""SELECT c.* FROM clean c JOIN ({TOP_PERSON_SQL}) p
  ON c.cpf_favorecido = p.p_cpf AND c.nome_favorecido = p.p_nome"""

BENEFICIARY_HISTORY_SQL = f"""{FILTER_BENEFICIARY_SQL}
ORDER BY ano_competencia NULLS FIRST, mes_competencia NULLS FIRST,
  data_referencia NULLS FIRST, valor_parcela NULLS FIRST"""

BENEFICIARY_SUMMARY_SQL = f"""SELECT count(*) AS quantidade_parcelas,
  CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total_recebido,
  {MEAN} AS valor_medio_parcela
FROM ({FILTER_BENEFICIARY_SQL}) f"""

TOP_BENEFICIARIES_BY_STATE_SQL = """SELECT uf, CAST(posicao AS INTEGER) AS posicao, cpf_favorecido,
  nome_favorecido, total, parcelas FROM (
  SELECT uf, cpf_favorecido, nome_favorecido,
    CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total, count(valor_parcela) AS parcelas,
    row_number() OVER (PARTITION BY uf ORDER BY sum(valor_parcela) DESC NULLS LAST,
      cpf_favorecido, nome_favorecido) AS posicao
  FROM clean GROUP BY uf, cpf_favorecido, nome_favorecido) t
WHERE posicao <= 10"""

VALID_PERIOD_SQL = "regexp_matches(coalesce({c}, ''), '^[0-9]{{4}}(0[1-9]|1[0-2])$')"

BENEFICIARY_RUNNING_TOTALS_SQL = f"""SELECT cpf_favorecido, nome_favorecido, data_competencia, total_mes,
  CAST(sum(total_mes) OVER (PARTITION BY cpf_favorecido, nome_favorecido ORDER BY data_competencia
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS acumulado
FROM (SELECT cpf_favorecido, nome_favorecido, data_competencia,
    CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total_mes
  FROM clean WHERE {VALID_PERIOD_SQL.format(c='data_competencia')}
  GROUP BY cpf_favorecido, nome_favorecido, data_competencia) m"""

BENEFICIARY_PAYMENT_GAPS_SQL = f"""SELECT cpf_favorecido, nome_favorecido,
  min(data_competencia) AS primeiro_mes, max(data_competencia) AS ultimo_mes,
  count(DISTINCT data_competencia) AS meses_pagos,
  CAST((CAST(substr(max(data_competencia), 1, 4) AS INTEGER) * 12 + CAST(substr(max(data_competencia), 5, 2) AS INTEGER))
   - (CAST(substr(min(data_competencia), 1, 4) AS INTEGER) * 12 + CAST(substr(min(data_competencia), 5, 2) AS INTEGER))
   + 1 - count(DISTINCT data_competencia) AS BIGINT) AS meses_sem_pagamento,
  count(*) AS parcelas
FROM clean WHERE {VALID_PERIOD_SQL.format(c='data_competencia')}
GROUP BY cpf_favorecido, nome_favorecido"""

BENEFICIARY_ENTRIES_EXITS_SQL = f"""WITH v AS (SELECT * FROM clean WHERE {VALID_PERIOD_SQL.format(c='data_competencia')}),
spans AS (SELECT cpf_favorecido, nome_favorecido, min(data_competencia) AS f, max(data_competencia) AS l
  FROM v GROUP BY cpf_favorecido, nome_favorecido),
months AS (SELECT data_competencia, count(DISTINCT (cpf_favorecido, nome_favorecido)) AS ativos
  FROM v GROUP BY data_competencia),
last_month AS (SELECT max(data_competencia) AS m FROM v)
SELECT m.data_competencia, m.ativos,
  (SELECT count(*) FROM spans s WHERE s.f = m.data_competencia) AS entradas,
  CASE WHEN m.data_competencia = (SELECT m FROM last_month) THEN 0
    ELSE (SELECT count(*) FROM spans s WHERE s.l = m.data_competencia) END AS saidas
FROM months m"""
