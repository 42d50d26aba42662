"""Municipality-level figures joined with the municipality reference list.

Payments are aggregated to one row per municipality code before any join,
and the reference list (one row per municipality, a fixed national list of
about 5,600 rows) is small enough for Spark to broadcast by its measured size, so
the join never shuffles payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repasse.functions.amounts import SUM_TYPE
from repasse.functions.periods import is_valid_period, period_from_index, period_index
from repasse.functions.text import canonical_name

V = "valor_parcela"
CODE = "codigo_municipio"


def _per_code(clean: DataFrame) -> DataFrame:
    """Rows, total and distinct beneficiaries per municipality code, as a
    two-level aggregation (beneficiary pairs first, then codes), each level
    combined map-side."""
    pairs = clean.groupBy(CODE, "cpf_favorecido", "nome_favorecido").agg(
        F.count(F.lit(1)).alias("n"), F.sum(V).alias("s")
    )
    return pairs.groupBy(CODE).agg(
        F.sum("n").alias("parcelas"),
        F.sum("s").cast(SUM_TYPE).alias("total"),
        F.count(F.lit(1)).alias("beneficiarios"),
    )


def totals_by_municipality(clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Rows, total and beneficiaries per municipality code as paid, with the
    official name and state of the code when the reference list has it."""
    ref = municipalities.select(
        F.col("codigo_siafi").alias(CODE),
        F.col("nome").alias("nome_oficial"),
        F.col("uf").alias("uf_oficial"),
    )
    return _per_code(clean).join(ref, CODE, "left").select(
        CODE, "parcelas", "total", "beneficiarios", "nome_oficial", "uf_oficial"
    )


def per_capita_by_municipality(clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Amount per inhabitant and beneficiaries per thousand inhabitants for
    every municipality with a population estimate, paid or not."""
    ref = municipalities.where(F.col("populacao").isNotNull()).select("codigo_siafi", "uf", "populacao")
    paid = _per_code(clean).withColumnRenamed(CODE, "codigo_siafi")
    joined = ref.join(paid, "codigo_siafi", "left")
    total = F.coalesce(F.col("total"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE)
    return joined.select(
        "codigo_siafi",
        "uf",
        "populacao",
        total.alias("total"),
        (total.cast("double") / F.col("populacao")).alias("valor_per_capita"),
        (F.lit(1000.0) * F.coalesce(F.col("beneficiarios"), F.lit(0)) / F.col("populacao")).alias(
            "beneficiarios_por_mil"
        ),
    )


def unknown_municipality_codes(clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Codes paid that match no reference code exactly, with rows and total."""
    per_code = clean.groupBy(CODE).agg(F.count(F.lit(1)).alias("linhas"), F.sum(V).alias("total"))
    ref = municipalities.select(F.col("codigo_siafi").alias(CODE))
    return per_code.join(ref, CODE, "left_anti")


def municipality_name_mismatch(clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Payment municipality names that differ from the official name of
    their code; ``equivalente`` tells whether trimming, upper-casing and
    removing accents makes them equal.

    Accent folding runs on the aggregated (code, name) pairs only.
    """
    names = clean.groupBy(CODE, "nome_municipio").agg(F.count(F.lit(1)).alias("linhas"))
    ref = municipalities.select(F.col("codigo_siafi").alias(CODE), F.col("nome").alias("nome_oficial"))
    differing = names.join(ref, CODE, "inner").where(F.col("nome_municipio") != F.col("nome_oficial"))

    return differing.select(
        CODE,
        "nome_municipio",
        "nome_oficial",
        "linhas",
        (canonical_name("nome_municipio") == canonical_name("nome_oficial")).alias("equivalente"),
    )


def beneficiary_municipality_moves(clean: DataFrame) -> DataFrame:
    """Beneficiaries paid in two or more municipality codes over valid
    accounting months: one row per beneficiary and code with the first and
    last month paid there, the rows, and how many codes the beneficiary has.

    Rows are folded to (beneficiary, code) first.  The codes of a beneficiary are
    then counted in a window, which holds no more rows than there are codes.
    """
    person = ["cpf_favorecido", "nome_favorecido"]
    idx = period_index("data_competencia")
    places = (
        clean.where(is_valid_period("data_competencia"))
        .groupBy(*person, CODE)
        .agg(F.min(idx).alias("primeiro"), F.max(idx).alias("ultimo"), F.count(F.lit(1)).alias("parcelas"))
    )
    places = places.withColumn("municipios", F.count(F.lit(1)).over(Window.partitionBy(*person)))
    return places.where(F.col("municipios") >= 2).select(
        *person,
        CODE,
        period_from_index(F.col("primeiro")).alias("primeiro_mes"),
        period_from_index(F.col("ultimo")).alias("ultimo_mes"),
        "parcelas",
        "municipios",
    )


def totals_rollup_state_municipality(clean: DataFrame) -> DataFrame:
    """Rows and totals per (state, municipality), per state and overall, in
    one aggregation (``ROLLUP``), labelled by ``nivel``."""
    rolled = clean.rollup("uf", CODE).agg(
        F.count(F.lit(1)).alias("parcelas"),
        F.sum(V).alias("total"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("municipio"))
        .when(F.col("gid") == 1, F.lit("uf"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("nivel"), "uf", CODE, "parcelas", "total")


# Expected-result SQL (DuckDB) over the cleaned table and ``municipalities``; see
# ``cleaning.with_clean``.

TOTALS_BY_MUNICIPALITY_SQL = """SELECT c.codigo_municipio, c.parcelas, c.total, c.beneficiarios,
  m.nome AS nome_oficial, m.uf AS uf_oficial
FROM (SELECT codigo_municipio, count(*) AS parcelas, CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total,
    count(DISTINCT (cpf_favorecido, nome_favorecido)) AS beneficiarios
  FROM clean GROUP BY codigo_municipio) c
LEFT JOIN municipalities m ON m.codigo_siafi = c.codigo_municipio"""

PER_CAPITA_BY_MUNICIPALITY_SQL = """SELECT m.codigo_siafi, m.uf, m.populacao,
  CAST(coalesce(c.total, 0) AS DECIMAL(20,2)) AS total,
  CAST(coalesce(c.total, 0) AS DOUBLE) / m.populacao AS valor_per_capita,
  1000.0 * coalesce(c.beneficiarios, 0) / m.populacao AS beneficiarios_por_mil
FROM municipalities m LEFT JOIN (
  SELECT codigo_municipio, sum(valor_parcela) AS total,
    count(DISTINCT (cpf_favorecido, nome_favorecido)) AS beneficiarios
  FROM clean GROUP BY codigo_municipio) c ON c.codigo_municipio = m.codigo_siafi
WHERE m.populacao IS NOT NULL"""

UNKNOWN_MUNICIPALITY_CODES_SQL = """SELECT codigo_municipio, count(*) AS linhas,
  CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total
FROM clean WHERE codigo_municipio NOT IN (SELECT codigo_siafi FROM municipalities)
GROUP BY codigo_municipio"""

MUNICIPALITY_NAME_MISMATCH_SQL = """SELECT c.codigo_municipio, c.nome_municipio, m.nome AS nome_oficial,
  count(*) AS linhas,
  strip_accents(upper(trim(c.nome_municipio))) = strip_accents(upper(trim(m.nome))) AS equivalente
FROM clean c JOIN municipalities m ON m.codigo_siafi = c.codigo_municipio
WHERE c.nome_municipio <> m.nome
GROUP BY c.codigo_municipio, c.nome_municipio, m.nome"""

BENEFICIARY_MUNICIPALITY_MOVES_SQL = """WITH v AS (
  SELECT * FROM clean
  WHERE regexp_matches(data_competencia, '^[0-9]{4}(0[1-9]|1[0-2])$')),
places AS (
  SELECT cpf_favorecido, nome_favorecido, codigo_municipio, min(data_competencia) AS primeiro_mes,
    max(data_competencia) AS ultimo_mes, count(*) AS parcelas
  FROM v GROUP BY cpf_favorecido, nome_favorecido, codigo_municipio),
movers AS (
  SELECT cpf_favorecido, nome_favorecido, count(*) AS municipios FROM places
  GROUP BY cpf_favorecido, nome_favorecido HAVING count(*) >= 2)
SELECT p.*, m.municipios FROM places p JOIN movers m USING (cpf_favorecido, nome_favorecido)"""

TOTALS_ROLLUP_STATE_MUNICIPALITY_SQL = """SELECT 'municipio' AS nivel, uf, codigo_municipio, count(*) AS parcelas,
  CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total FROM clean GROUP BY uf, codigo_municipio
UNION ALL
SELECT 'uf', uf, NULL, count(*), CAST(sum(valor_parcela) AS DECIMAL(20,2)) FROM clean GROUP BY uf
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(sum(valor_parcela) AS DECIMAL(20,2)) FROM clean"""
