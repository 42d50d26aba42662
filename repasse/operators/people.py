"""Recovering who a payment line belongs to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repasse.functions.text import is_usable_nis, strip_accents, strip_latin_accents
from repasse.operators.cleaning import dedup_lines
from repasse.operators.repair import trimmed
from repasse.plans.tables import persist_table
from repasse.schema import LINE_KEY
from repasse.storage import new_table_path

# What tells a person apart; names are compared by ``chave``.
IDENTITY = ["nis", "cpf", "chave"]


def with_name_key(lines: DataFrame) -> DataFrame:
    """Add ``chave``, the name with single spaces, upper-cased and without accents.

    Names in Latin letters, nearly all, don't leave the JVM; only the others
    need Python's Unicode tables.
    """
    name = F.upper(F.regexp_replace("nome", r"\s+", " "))
    beyond_latin = F.coalesce(F.upper("nome").rlike(r"[^\x00-\u024F]"), F.lit(False))
    latin = lines.where(~beyond_latin).withColumn("chave", strip_latin_accents(name))
    return latin.unionByName(lines.where(beyond_latin).withColumn("chave", strip_accents(name)))


def _with_recovered(lines: DataFrame, people: DataFrame, field: str) -> DataFrame:
    """Fill ``field`` where it alone is missing, if the people that agree in the others have one value."""
    others = [c for c in IDENTITY if c != field]
    known = (
        people.groupBy(*others)
        .agg(F.min(field).alias("menor"), F.max(field).alias("maior"))
        .where(F.col("menor") == F.col("maior"))
        .select(*others, F.col("menor").alias("recuperado"))
    )
    filled = lines.join(known, others, "left").withColumn(field, F.col("recuperado"))
    return filled.select(*lines.columns)


def repair_beneficiaries(payments: DataFrame) -> DataFrame:
    """One row per payment line with its social id, masked CPF and name, recovered where they are missing.

    A missing field takes the value of the person's other lines: those that have
    all three fields and agree in the other two.  If they disagree on it, or two
    fields are missing, it stays null.  A name is then spelled as on most lines of
    the same social id with an equal name (ties: the smallest text); without an id
    it keeps its spelling.  Outer white space is never returned.

    Only lines with exactly one field missing are looked up, so the many lines
    that share an empty field never meet in one join key.  They are looked up
    among the distinct people, who are far fewer than their lines.
    """
    spark = payments.sparkSession
    nis, cpf, name = (F.nullif(trimmed(c), F.lit("")) for c in ("nis_favorecido", "cpf_favorecido", "nome_favorecido"))
    lines = dedup_lines(payments.select(*LINE_KEY, "nis_favorecido", "cpf_favorecido", "nome_favorecido"))
    lines = lines.select(*LINE_KEY, nis.alias("nis"), cpf.alias("cpf"), name.alias("nome"))
    lines = with_name_key(lines.withColumn("nis", F.when(is_usable_nis("nis"), F.col("nis"))))
    lines = persist_table(lines, new_table_path(spark, "payment_people"))

    missing = {c: F.col(c).isNull() for c in IDENTITY}
    number_missing = reduce(lambda a, b: a + b, (m.cast("int") for m in missing.values()))
    people = lines.where(number_missing == 0).select(*IDENTITY).distinct()
    people = persist_table(people, new_table_path(spark, "people"))
    recovered = [_with_recovered(lines.where((number_missing == 1) & missing[c]), people, c) for c in IDENTITY]
    recovered = persist_table(reduce(DataFrame.unionByName, recovered), new_table_path(spark, "recovered_people"))
    repaired = lines.where(number_missing != 1).unionByName(recovered)

    most = F.min(F.struct(-F.col("n"), "nome"))["nome"]
    spellings = (
        repaired.where("nis is not null and nome is not null")
        .groupBy("nis", "chave", "nome")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("nis", "chave")
        .agg(most.alias("grafia"))
    )
    identified = repaired.where("nis is not null").join(spellings, ["nis", "chave"], "left")
    unidentified = repaired.where("nis is null").withColumn("grafia", F.col("nome"))
    return identified.unionByName(unidentified).select(
        *LINE_KEY,
        F.col("nis").alias("nis_favorecido"),
        F.col("cpf").alias("cpf_favorecido"),
        F.col("grafia").alias("nome_favorecido"),
    )


# Expected-result SQL (DuckDB) over ``payments``.


def _repair_beneficiaries_sql() -> str:
    trim = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')".format
    found = "(SELECT {f} FROM k{f} k WHERE {on})".format
    known = ",\n".join(
        f"k{f} AS (SELECT {a}, {b}, min({f}) AS {f} FROM c GROUP BY {a}, {b} HAVING min({f}) = max({f}))"
        for f, a, b in (("nis", "cpf", "chave"), ("cpf", "nis", "chave"), ("chave", "nis", "cpf"))
    )
    return f"""WITH t AS (SELECT DISTINCT arquivo, linha, {trim(c="nis_favorecido")} AS nis,
    {trim(c="cpf_favorecido")} AS cpf, {trim(c="nome_favorecido")} AS nome FROM payments),
p AS (SELECT arquivo, linha, cpf, nome, strip_accents(upper(regexp_replace(nome, '\\s+', ' ', 'g'))) AS chave,
    CASE WHEN regexp_matches(nis, '^[0-9]{{11}}$') AND nis <> '00000000000' THEN nis END AS nis FROM t),
c AS (SELECT * FROM p WHERE nis IS NOT NULL AND cpf IS NOT NULL AND chave IS NOT NULL),
{known},
r AS (SELECT arquivo, linha, nome,
    coalesce(nis, {found(f="nis", on="k.cpf = p.cpf AND k.chave = p.chave")}) AS nis,
    coalesce(cpf, {found(f="cpf", on="k.nis = p.nis AND k.chave = p.chave")}) AS cpf,
    coalesce(chave, {found(f="chave", on="k.nis = p.nis AND k.cpf = p.cpf")}) AS chave FROM p),
s AS (SELECT nis, chave, nome AS grafia FROM r WHERE nis IS NOT NULL AND nome IS NOT NULL GROUP BY nis, chave, nome
  QUALIFY row_number() OVER (PARTITION BY nis, chave ORDER BY count(*) DESC, nome) = 1)
SELECT arquivo, linha, nis AS nis_favorecido, cpf AS cpf_favorecido,
  CASE WHEN nis IS NULL THEN nome ELSE grafia END AS nome_favorecido
FROM r LEFT JOIN s USING (nis, chave)"""


REPAIR_BENEFICIARIES_SQL = _repair_beneficiaries_sql()
