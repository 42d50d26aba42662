"""Beneficiaries followed from the month in which they were first paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repasse.functions.periods import is_valid_period, period_from_index, period_index
from repasse.schema import BENEFICIARY


def entry_cohort_retention(clean: DataFrame) -> DataFrame:
    """Of the beneficiaries first paid in each month, how many are paid again some months later.

    One row per entry month and number of months after it in which any of them
    was paid; ``retencao`` is their share of the cohort.  Who pauses counts again
    on return.  Lines without a valid accounting month take no part.

    Payments are read once and folded to one row per beneficiary and month, along
    which the entry month is carried.
    """
    months = clean.where(is_valid_period("data_competencia")).select(*BENEFICIARY, "data_competencia").distinct()
    months = months.withColumn("mes_idx", period_index("data_competencia"))
    entry = F.min("mes_idx").over(Window.partitionBy(*BENEFICIARY))
    cohorts = (
        months.withColumn("entrada", entry)
        .groupBy("entrada", (F.col("mes_idx") - F.col("entrada")).alias("meses_depois"))
        .agg(F.count(F.lit(1)).alias("beneficiarios"))
    )
    # All members of a cohort are paid in its entry month.
    members = F.max("beneficiarios").over(Window.partitionBy("entrada"))
    return cohorts.select(
        period_from_index(F.col("entrada")).alias("mes_entrada"),
        "meses_depois",
        "beneficiarios",
        (F.col("beneficiarios") / members).alias("retencao"),
    )


# Expected-result SQL (DuckDB) over the cleaned table; see ``cleaning.with_clean``.
ENTRY_COHORT_RETENTION_SQL = """WITH paid AS (SELECT DISTINCT cpf_favorecido, nome_favorecido,
    CAST(strptime(data_competencia, '%Y%m') AS DATE) AS mes
  FROM clean WHERE regexp_matches(data_competencia, '^[0-9]{4}(0[1-9]|1[0-2])$')),
entry AS (SELECT cpf_favorecido, nome_favorecido, min(mes) AS entrada FROM paid GROUP BY ALL),
size AS (SELECT entrada, count(*) AS n FROM entry GROUP BY entrada)
SELECT strftime(entrada, '%Y%m') AS mes_entrada, CAST(datediff('month', entrada, mes) AS INTEGER) AS meses_depois,
  count(*) AS beneficiarios, count(*) / any_value(n) AS retencao
FROM paid JOIN entry USING (cpf_favorecido, nome_favorecido) JOIN size USING (entrada)
GROUP BY 1, 2"""
