"""Overall figures and state totals over the cleaned payment table.

Aggregations without keys or with the state as key are partial + final hash
aggregates: each task folds its rows first, so only one row per state and
task crosses the shuffle, however skewed the states are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.operators.cleaning import exact_mean_sql

V = "valor_parcela"


def global_kpis(clean: DataFrame) -> DataFrame:
    """One row: ``total_pago`` and ``media_pagamento``, both to two places.

    The mean is ``avg`` (six places, half up) rounded again to two places;
    null amounts are ignored by both figures.
    """
    return clean.agg(
        F.round(F.sum(V), 2).alias("total_pago"),
        F.round(F.avg(V), 2).alias("media_pagamento"),
    )


def global_mean(clean: DataFrame) -> DataFrame:
    """One row: ``media_geral``, the mean instalment at six places."""
    return clean.agg(F.avg(V).alias("media_geral"))


def _state_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("uf").agg(F.sum(V).alias("total_pago"))


def totals_by_state(clean: DataFrame) -> DataFrame:
    """``uf, total_pago`` for every state value as stored, largest first
    (nulls last), ties by ``uf``."""
    return _state_totals(clean).orderBy(F.col("total_pago").desc_nulls_last(), F.col("uf").asc())


def top_states(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`totals_by_state`.

    The limit follows the sort directly, so Spark plans a top-k
    (``TakeOrderedAndProject``) instead of a full range-partitioned sort.
    """
    return totals_by_state(clean).limit(n)


def monthly_average(clean: DataFrame) -> DataFrame:
    """Mean instalment per (``ano_competencia``, ``mes_competencia``) text
    pair, odd periods included, oldest first."""
    return (
        clean.groupBy("ano_competencia", "mes_competencia")
        .agg(F.round(F.avg(V), 2).alias("media_pagamento"))
        .orderBy("ano_competencia", "mes_competencia")
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)


# Expected-result SQL (DuckDB) over the cleaned table; see ``cleaning.with_clean``.

MEAN = exact_mean_sql("valor_parcela")

GLOBAL_KPIS_SQL = f"""SELECT CAST(sum(valor_parcela) AS DECIMAL(21,2)) AS total_pago,
  CAST(round({MEAN}, 2) AS DECIMAL(11,2)) AS media_pagamento
FROM clean"""

GLOBAL_MEAN_SQL = f"SELECT {MEAN} AS media_geral FROM clean"

TOTALS_BY_STATE_SQL = """SELECT uf, CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total_pago
FROM clean GROUP BY uf ORDER BY total_pago DESC NULLS LAST, uf"""

TOP_STATES_SQL = TOTALS_BY_STATE_SQL + " LIMIT 10"

MONTHLY_AVERAGE_SQL = f"""SELECT ano_competencia, mes_competencia,
  CAST(round({MEAN}, 2) AS DECIMAL(11,2)) AS media_pagamento
FROM clean GROUP BY ano_competencia, mes_competencia ORDER BY ano_competencia, mes_competencia"""
