"""Monthly figures per state and accounting month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repasse.functions.amounts import SUM_TYPE, mean_amount
from repasse.functions.periods import is_valid_period, period_index
from repasse.operators.cleaning import exact_mean_sql

V = "valor_parcela"


def monthly_kpis_by_state(clean: DataFrame) -> DataFrame:
    """Per (accounting month, state), exact texts: rows, total, mean and
    distinct beneficiaries.

    Distinct beneficiaries come from a two-level aggregation (pairs, then
    groups) instead of ``countDistinct``, and the mean is rebuilt from the
    pair-level sums exactly as ``avg`` would compute it.
    """
    pairs = clean.groupBy("data_competencia", "uf", "cpf_favorecido", "nome_favorecido").agg(
        F.count(F.lit(1)).alias("n"), F.sum(V).alias("s"), F.count(V).alias("nv")
    )
    groups = pairs.groupBy("data_competencia", "uf").agg(
        F.sum("n").alias("parcelas"),
        F.sum("s").cast(SUM_TYPE).alias("total"),
        F.sum("nv").alias("validas"),
        F.count(F.lit(1)).alias("beneficiarios"),
    )
    return groups.select(
        "data_competencia",
        "uf",
        "parcelas",
        "total",
        mean_amount(F.col("total"), F.col("validas")).alias("media"),
        "beneficiarios",
    )


def month_over_month_by_state(clean: DataFrame) -> DataFrame:
    """Each state's total per valid month beside the total of the previous
    calendar month and the relative change.

    After aggregation there is one row per state and month, so the window
    over a state holds at most one row per calendar month.
    """
    monthly = (
        clean.where(is_valid_period("data_competencia"))
        .groupBy("uf", "data_competencia")
        .agg(F.sum(V).alias("total"))
        .withColumn("idx", period_index("data_competencia"))
    )
    by_month = Window.partitionBy("uf").orderBy("idx")
    prev_idx = F.lag("idx").over(by_month)
    prev_total = F.lag("total").over(by_month)
    with_prev = monthly.select(
        "uf",
        "data_competencia",
        "total",
        F.when(prev_idx == F.col("idx") - 1, prev_total).alias("total_anterior"),
    )
    change = F.when(
        F.col("total").isNotNull() & F.col("total_anterior").isNotNull() & (F.col("total_anterior") != 0),
        F.col("total").cast("double") / F.col("total_anterior").cast("double") - 1.0,
    )
    return with_prev.withColumn("variacao", change)


def pivot_months(first: str = "202301", last: str = "202412") -> list[str]:
    """``yyyyMM`` codes from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[4:])
    out = []
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def state_month_pivot(clean: DataFrame, months: list[str] | None = None) -> DataFrame:
    """One row per state, one column ``m<yyyyMM>`` per month with its total.

    One hash aggregation of conditional sums: every row of a state counts
    towards its group (so a state with only odd periods still appears) and
    the month columns are fixed, so no extra job discovers pivot values.
    """
    months = months or pivot_months()
    return clean.groupBy("uf").agg(
        *[F.sum(F.when(F.col("data_competencia") == m, F.col(V))).alias(f"m{m}") for m in months]
    )


def retroactive_payments_summary(clean: DataFrame) -> DataFrame:
    """Rows, total and beneficiaries by how many months the reference month
    lags the accounting month, for retroactive rows with valid periods."""
    lag = (period_index("data_competencia") - period_index("data_referencia")).cast("int")
    retro = clean.where(
        is_valid_period("data_competencia") & is_valid_period("data_referencia") & (lag > 0)
    ).withColumn("meses_atraso", lag)
    pairs = retro.groupBy("meses_atraso", "cpf_favorecido", "nome_favorecido").agg(
        F.count(F.lit(1)).alias("n"), F.sum(V).alias("s")
    )
    return pairs.groupBy("meses_atraso").agg(
        F.sum("n").alias("parcelas"),
        F.sum("s").cast(SUM_TYPE).alias("total"),
        F.count(F.lit(1)).alias("beneficiarios"),
    )


def reference_month_backlog(clean: DataFrame) -> DataFrame:
    """Per valid accounting month and valid reference month not after it:
    the lag in months, rows, amount and distinct beneficiaries.  It shows
    how much each month's payroll settles earlier months."""
    comp, ref = period_index("data_competencia"), period_index("data_referencia")
    rows = clean.where(
        is_valid_period("data_competencia") & is_valid_period("data_referencia") & (ref <= comp)
    )
    pairs = rows.groupBy(
        "data_competencia", "data_referencia", "cpf_favorecido", "nome_favorecido"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(V).alias("s"))
    return pairs.groupBy("data_competencia", "data_referencia").agg(
        F.sum("n").alias("parcelas"),
        F.sum("s").cast(SUM_TYPE).alias("total"),
        F.count(F.lit(1)).alias("beneficiarios"),
    ).withColumn(
        "meses_atraso", (period_index("data_competencia") - period_index("data_referencia")).cast("int")
    ).select("data_competencia", "data_referencia", "meses_atraso", "parcelas", "total", "beneficiarios")


# Expected-result SQL (DuckDB) over the cleaned table; see ``cleaning.with_clean``.

MEAN = exact_mean_sql("valor_parcela")

_VALID = "regexp_matches(coalesce({c}, ''), '^[0-9]{{4}}(0[1-9]|1[0-2])$')"
_IDX = "(CAST(substr({c}, 1, 4) AS INTEGER) * 12 + CAST(substr({c}, 5, 2) AS INTEGER) - 1)"

MONTHLY_KPIS_BY_STATE_SQL = f"""SELECT data_competencia, uf, count(*) AS parcelas,
  CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total,
  {MEAN} AS media,
  count(DISTINCT (cpf_favorecido, nome_favorecido)) AS beneficiarios
FROM clean GROUP BY data_competencia, uf"""

MONTH_OVER_MONTH_BY_STATE_SQL = f"""WITH m AS (
  SELECT uf, data_competencia, CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total,
    {_IDX.format(c='data_competencia')} AS idx
  FROM clean WHERE {_VALID.format(c='data_competencia')} GROUP BY uf, data_competencia)
SELECT a.uf, a.data_competencia, a.total, b.total AS total_anterior,
  CASE WHEN a.total IS NOT NULL AND b.total IS NOT NULL AND b.total <> 0
    THEN CAST(a.total AS DOUBLE) / CAST(b.total AS DOUBLE) - 1 END AS variacao
FROM m a LEFT JOIN m b ON a.uf = b.uf AND b.idx = a.idx - 1"""


def _pivot_sql() -> str:
    months = [f"{y}{m:02d}" for y in (2023, 2024) for m in range(1, 13)]
    cols = ",\n  ".join(
        f"CAST(sum(CASE WHEN data_competencia = '{m}' THEN valor_parcela END) AS DECIMAL(20,2)) AS m{m}"
        for m in months
    )
    return f"SELECT uf,\n  {cols}\nFROM clean GROUP BY uf"


STATE_MONTH_PIVOT_SQL = _pivot_sql()

RETROACTIVE_PAYMENTS_SUMMARY_SQL = f"""SELECT CAST(lag AS INTEGER) AS meses_atraso, count(*) AS parcelas,
  CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total,
  count(DISTINCT (cpf_favorecido, nome_favorecido)) AS beneficiarios
FROM (SELECT *, {_IDX.format(c='data_competencia')} - {_IDX.format(c='data_referencia')} AS lag
  FROM clean WHERE {_VALID.format(c='data_competencia')} AND {_VALID.format(c='data_referencia')}) t
WHERE lag > 0 GROUP BY lag"""

REFERENCE_MONTH_BACKLOG_SQL = f"""SELECT data_competencia, data_referencia,
  CAST({_IDX.format(c='data_competencia')} - {_IDX.format(c='data_referencia')} AS INTEGER) AS meses_atraso,
  count(*) AS parcelas, CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total,
  count(DISTINCT (cpf_favorecido, nome_favorecido)) AS beneficiarios
FROM clean
WHERE {_VALID.format(c='data_competencia')} AND {_VALID.format(c='data_referencia')}
  AND {_IDX.format(c='data_referencia')} <= {_IDX.format(c='data_competencia')}
GROUP BY data_competencia, data_referencia"""
