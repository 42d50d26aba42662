"""All signs of wrong payment, brought together per social id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.functions.amounts import SUM_TYPE, to_money
from repasse.functions.text import is_usable_nis
from repasse.operators.cleaning import dedup_lines
from repasse.operators.quality import duplicate_payment_suspects, nis_identity_conflicts
from repasse.operators.status import payments_while_blocked
from repasse.schema import EXPORT_FIELDS, LINE_KEY, MODULAR_NAMES
from repasse.storage import reliable_checkpoint

PERIODS = ["data_competencia", "data_referencia"]


def _lines_with_id(payments: DataFrame) -> DataFrame:
    """Distinct payment lines with a usable social id; ``completa`` if no field is null."""
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in EXPORT_FIELDS))
    kept = ["mes_competencia", "mes_referencia", "cpf_favorecido", "nome_favorecido", "nis_favorecido"]
    return dedup_lines(
        payments.where(is_usable_nis("nis_favorecido")).select(
            *LINE_KEY,
            *(F.col(c).alias(MODULAR_NAMES.get(c, c)) for c in kept),
            to_money("valor_parcela").alias("valor_parcela"),
            complete.alias("completa"),
        )
    )


def integrity_review_list(payments: DataFrame, history: DataFrame, findings: DataFrame) -> DataFrame:
    """Social ids with at least one sign of wrong payment, and the money involved.

    - ``bloqueadas``: lines paid while the benefit was blocked;
    - ``repetidas``: lines beyond the first for the same accounting and reference month;
    - ``pessoas``: beneficiaries that share the id, if there are several;
    - ``irregulares``: lines that an audit found irregular;
    - ``valor_em_exame``: the amounts of all lines with such a sign, each once.

    The payments are read once.  Each source marks single lines, the marks of a
    line are merged before its amount is added, and only then lines are summed up
    per id.
    """
    lines = reliable_checkpoint(_lines_with_id(payments))
    complete = lines.where("completa")
    nis = "nis_favorecido"

    repeated = reliable_checkpoint(duplicate_payment_suspects(complete))
    blocked = payments_while_blocked(complete, history).withColumn(nis, F.lpad(F.col("nis").cast("string"), 11, "0"))
    judged = findings.where("irregular = 1").select(*LINE_KEY).distinct()
    marks = {
        "bloqueada": blocked,
        "repetida": complete.join(repeated, [nis, *PERIODS], "left_semi"),
        "irregular": lines.join(judged, LINE_KEY, "left_semi"),
    }
    marked = [
        rows.select(*LINE_KEY, nis, "valor_parcela", *(F.lit(int(mark == own)).alias(mark) for mark in marks))
        for own, rows in marks.items()
    ]
    per_line = (
        reduce(DataFrame.unionByName, marked)
        .groupBy(*LINE_KEY, nis)
        .agg(F.max("valor_parcela").alias("valor"), *(F.max(mark).alias(mark) for mark in marks))
    )
    signs = [
        per_line.select(nis, F.col("bloqueada").alias("bloqueadas"), F.col("irregular").alias("irregulares"), "valor"),
        repeated.select(nis, (F.col("parcelas") - 1).alias("repetidas")),
        nis_identity_conflicts(complete).select(nis, F.col("beneficiarios").alias("pessoas")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), signs)
    counts = ["bloqueadas", "repetidas", "pessoas", "irregulares"]
    return together.groupBy(nis).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
        F.coalesce(F.sum("valor"), F.lit(0)).cast(SUM_TYPE).alias("valor_em_exame"),
    )


# Expected-result SQL (DuckDB) over ``payments``, ``benefit_status_events`` and
# ``audit_findings``; see ``cleaning.with_clean``.


def _review_sql() -> str:
    from repasse.operators.cleaning import MONEY_SQL
    from repasse.operators.quality import DUPLICATE_PAYMENT_SUSPECTS_SQL, NIS_IDENTITY_CONFLICTS_SQL
    from repasse.operators.status import PAYMENTS_WHILE_BLOCKED_SQL

    return f"""WITH lines AS (SELECT DISTINCT arquivo, linha, nis_favorecido, {MONEY_SQL.format(v="valor_parcela")} AS valor
  FROM payments WHERE regexp_matches(nis_favorecido, '^[0-9]{{11}}$') AND nis_favorecido <> '00000000000'),
blocked AS ({PAYMENTS_WHILE_BLOCKED_SQL}),
groups AS ({DUPLICATE_PAYMENT_SUSPECTS_SQL}),
shared AS ({NIS_IDENTITY_CONFLICTS_SQL}),
judged AS (SELECT DISTINCT arquivo, linha FROM audit_findings WHERE irregular = 1),
repeated AS (SELECT DISTINCT c.arquivo, c.linha FROM clean_lines c
  JOIN groups g USING (nis_favorecido, data_competencia, data_referencia)),
marked AS (SELECT l.*, b.linha IS NOT NULL AS bloqueada, r.linha IS NOT NULL AS repetida, j.linha IS NOT NULL AS irregular
  FROM lines l LEFT JOIN (SELECT arquivo, linha FROM blocked) b USING (arquivo, linha)
    LEFT JOIN repeated r USING (arquivo, linha) LEFT JOIN judged j USING (arquivo, linha)),
per_id AS (SELECT nis_favorecido, count(*) FILTER (WHERE bloqueada) AS bloqueadas,
    count(*) FILTER (WHERE irregular) AS irregulares,
    sum(valor) FILTER (WHERE bloqueada OR repetida OR irregular) AS valor
  FROM marked GROUP BY nis_favorecido),
extra AS (SELECT nis_favorecido, sum(parcelas - 1) AS repetidas FROM groups GROUP BY nis_favorecido)
SELECT nis_favorecido, bloqueadas, CAST(coalesce(repetidas, 0) AS BIGINT) AS repetidas,
  coalesce(beneficiarios, 0) AS pessoas, irregulares, CAST(coalesce(valor, 0) AS DECIMAL(20,2)) AS valor_em_exame
FROM per_id LEFT JOIN extra USING (nis_favorecido) LEFT JOIN shared USING (nis_favorecido)
WHERE bloqueadas + irregulares + coalesce(repetidas, 0) + coalesce(beneficiarios, 0) > 0"""


INTEGRITY_REVIEW_LIST_SQL = _review_sql()
