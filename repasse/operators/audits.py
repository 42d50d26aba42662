"""What audits of unusual lines say about all payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.functions.amounts import SUM_TYPE
from repasse.operators.cleaning import dedup_lines
from repasse.operators.quality import duplicate_payment_suspects, nis_identity_conflicts
from repasse.operators.repair import trimmed
from repasse.schema import LINE_KEY
from repasse.storage import reliable_checkpoint

GROUP = ["retroativa", "repetida", "nis_compartilhado"]


def irregular_amount_estimate(clean_lines: DataFrame, findings: DataFrame) -> DataFrame:
    """Money paid irregularly in each state, estimated from audits that favoured unusual lines.

    Lines are grouped by three facts that make a line unusual: it is retroactive,
    its social id is paid twice for the month, or several people share the id.
    Within a group, audited lines stand for all; the share found irregular is
    applied to each state's amount in it.  ``sem_auditoria`` is the amount in
    groups without any audited line.

    The lines are stored once; the facts and shares come from there.
    """
    nis, periods = "nis_favorecido", ["data_competencia", "data_referencia"]
    people = ["cpf_favorecido", "nome_favorecido"]
    lines = clean_lines.select(*LINE_KEY, "uf", nis, *periods, *people, "valor_parcela")
    lines = reliable_checkpoint(dedup_lines(lines))
    repeated = duplicate_payment_suspects(lines).select(nis, *periods, F.lit(True).alias("repetida"))
    shared = nis_identity_conflicts(lines).select(nis, F.lit(True).alias("nis_compartilhado"))
    judged = findings.groupBy(*LINE_KEY).agg(F.max(F.coalesce(F.col("irregular") == 1, F.lit(False))).alias("irregular"))
    described = (
        lines.where("valor_parcela is not null")
        .join(repeated, [nis, *periods], "left")
        .join(shared, nis, "left")
        .join(judged, LINE_KEY, "left")
        .withColumn("retroativa", F.col("data_referencia") != F.col("data_competencia"))
    )
    # Eight groups per state at most.
    amounts = described.groupBy(
        F.upper(trimmed("uf")).alias("uf"), *(F.coalesce(c, F.lit(False)).alias(c) for c in GROUP)
    ).agg(F.sum("valor_parcela").alias("valor"), F.count("irregular").alias("auditadas"), F.count_if("irregular").alias("irregulares"))
    amounts = reliable_checkpoint(amounts)
    rates = amounts.groupBy(*GROUP).agg((F.sum("irregulares") / F.nullif(F.sum("auditadas"), F.lit(0))).alias("taxa"))
    unknown = F.when(F.col("taxa").isNull(), F.col("valor"))
    return (
        amounts.join(rates, GROUP)
        .groupBy("uf")
        .agg(
            F.sum("valor").cast(SUM_TYPE).alias("total"),
            F.coalesce(F.sum(F.col("taxa") * F.col("valor").cast("double")), F.lit(0.0)).alias("irregular_estimado"),
            F.coalesce(F.sum(unknown), F.lit(0)).cast(SUM_TYPE).alias("sem_auditoria"),
        )
    )


# Expected-result SQL (DuckDB) over the cleaned table and ``audit_findings``; see
# ``cleaning.with_clean``.


def _estimate_sql() -> str:
    from repasse.operators.quality import DUPLICATE_PAYMENT_SUSPECTS_SQL, NIS_IDENTITY_CONFLICTS_SQL

    return f"""WITH suspects AS ({DUPLICATE_PAYMENT_SUSPECTS_SQL}), shared AS ({NIS_IDENTITY_CONFLICTS_SQL}),
judged AS (SELECT arquivo, linha, max(irregular = 1) AS irregular FROM audit_findings GROUP BY arquivo, linha),
l AS (SELECT upper(regexp_replace(uf, '^\\s+|\\s+$', '', 'g')) AS uf, valor_parcela AS valor, irregular,
    (data_referencia <> data_competencia, g.parcelas IS NOT NULL, s.linhas IS NOT NULL) AS grupo
  FROM (SELECT DISTINCT * FROM clean_lines WHERE valor_parcela IS NOT NULL) c
    LEFT JOIN suspects g USING (nis_favorecido, data_competencia, data_referencia)
    LEFT JOIN shared s USING (nis_favorecido) LEFT JOIN judged USING (arquivo, linha)),
rates AS (SELECT grupo, avg(CAST(irregular AS INTEGER)) AS taxa FROM l GROUP BY grupo)
SELECT uf, CAST(sum(valor) AS DECIMAL(20,2)) AS total,
  coalesce(sum(taxa * CAST(valor AS DOUBLE)), 0) AS irregular_estimado,
  CAST(coalesce(sum(valor) FILTER (WHERE taxa IS NULL), 0) AS DECIMAL(20,2)) AS sem_auditoria
FROM l JOIN rates USING (grupo) GROUP BY uf"""


IRREGULAR_AMOUNT_ESTIMATE_SQL = _estimate_sql()
