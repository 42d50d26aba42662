"""Distributions of amounts and beneficiaries: histograms, quantiles,
concentration, sketches and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repasse.functions.amounts import AMOUNT_TYPE

V = "valor_parcela"


def amount_distribution_by_state(clean: DataFrame, width: int = 100) -> DataFrame:
    """Rows and total per state and band of ``width``: the band of an amount
    is the largest multiple of ``width`` not above it (-650 is in -700)."""
    band = (F.floor(F.col(V) / F.lit(width)) * F.lit(width)).cast("bigint")
    # Null amounts fall in a null band, dropped after aggregating: a filter
    # on the amount before it would be pushed under the cleaning projection
    # and parse every amount twice.
    return (
        clean.groupBy("uf", band.alias("faixa"))
        .agg(F.count(F.lit(1)).alias("parcelas"), F.sum(V).alias("total"))
        .where(F.col("faixa").isNotNull())
    )


def exact_median_amount_by_state(clean: DataFrame) -> DataFrame:
    """Non-null amounts and their lower median per state.

    ``percentile_disc`` keeps a count per distinct amount, combined map-side,
    so memory follows the number of distinct amounts of a state, not its
    rows.
    """
    return (
        clean.groupBy("uf")
        .agg(
            F.count(V).alias("parcelas_validas"),
            F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {V})").alias("mediana"),
        )
        .where(F.col("parcelas_validas") > 0)
        .withColumn("mediana", F.col("mediana").cast(AMOUNT_TYPE))
    )


def approx_amount_quantiles_by_state(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per state from a
    fixed-size quantile summary (rank error about ``1/accuracy``)."""
    q = F.percentile_approx(V, [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("uf")
        .agg(q.alias("q"), F.count(V).alias("n"))
        .where(F.col("n") > 0)
        .select(
            "uf",
            F.col("q")[0].cast(AMOUNT_TYPE).alias("p50"),
            F.col("q")[1].cast(AMOUNT_TYPE).alias("p90"),
            F.col("q")[2].cast(AMOUNT_TYPE).alias("p99"),
        )
    )


def approx_distinct_beneficiaries_by_state(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct beneficiaries per state from a HyperLogLog++ sketch
    (about 16 KB per state at ``rsd=0.01``)."""
    return clean.groupBy("uf").agg(
        F.approx_count_distinct(F.struct("cpf_favorecido", "nome_favorecido"), rsd).cast("double").alias("beneficiarios_estimados")
    )


def approx_top_beneficiaries(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` beneficiaries with the largest totals, with the total as a
    double.

    Totals are folded map-side per beneficiary and the top ``n`` is taken
    with a bounded heap per task (``TakeOrderedAndProject``), so no task holds
    more than ``n`` candidates while ranking; the totals are exact.
    """
    totals = clean.groupBy("cpf_favorecido", "nome_favorecido").agg(F.sum(V).alias("total"))
    return (
        totals.orderBy(F.col("total").desc_nulls_last(), "cpf_favorecido", "nome_favorecido")
        .limit(n)
        .select("cpf_favorecido", "nome_favorecido", F.col("total").cast("double").alias("valor_estimado"))
    )


def line_draw(seed: int) -> F.Column:
    """A uniform number in [0, 1) fixed by the line key and ``seed``.

    It depends on nothing but the line, so a sample is the same however the
    data is partitioned or retried, and copies of a line draw alike.
    """
    h = F.xxhash64(F.col("arquivo"), F.col("linha"), F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def audit_sample_by_state(clean_with_lines: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A Bernoulli sample of distinct payment lines: each line is drawn
    independently with probability ``fraction``, so every state gets about
    that share.  Copies are dropped after sampling, so only the sample is
    shuffled."""
    return (
        clean_with_lines.where(line_draw(seed) < F.lit(fraction))
        .select("arquivo", "linha", "uf")
        .dropDuplicates(["arquivo", "linha"])
    )


def payment_concentration_gini_by_state(clean: DataFrame) -> DataFrame:
    """Gini coefficient of beneficiary totals within each state.

    With totals sorted ascending, sum |x_i - x_j| over ordered pairs equals
    2 * sum_i (2i - n - 1) x_i.  Ranks come from a range-partitioned sort on
    (state, total): each range slice of a state is ranked locally, a small
    per-slice summary adds the counts of the earlier slices, so a state with
    a third of all beneficiaries is still spread over many tasks.
    """
    totals = (
        clean.groupBy("uf", "cpf_favorecido", "nome_favorecido")
        .agg(F.sum(V).alias("total"))
        .where(F.col("total").isNotNull())
        .select("uf", "total", F.col("total").cast("double").alias("x"))
    )
    sliced = totals.repartitionByRange("uf", "x").withColumn("fatia", F.spark_partition_id())
    local_rank = F.row_number().over(Window.partitionBy("fatia", "uf").orderBy("x"))
    slices = (
        sliced.withColumn("r", local_rank)
        .groupBy("fatia", "uf")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.sum("x").alias("soma"),
            F.sum("total").alias("exata"),
            F.sum(F.col("r") * F.col("x")).alias("ponderada"),
        )
    )
    earlier = Window.partitionBy("uf").orderBy("fatia").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = slices.withColumn("offset", F.coalesce(F.sum("cnt").over(earlier), F.lit(0)))
    per_state = with_offset.groupBy("uf").agg(
        F.sum("cnt").alias("n"),
        F.sum("soma").alias("s"),
        F.sum("exata").alias("exata"),
        F.sum(F.col("ponderada") + F.col("offset") * F.col("soma")).alias("t"),
    )
    g = (F.lit(2.0) * F.col("t") - (F.col("n") + 1) * F.col("s")) / (F.col("n") * F.col("s"))
    return per_state.select(
        "uf",
        F.col("n").cast("bigint").alias("beneficiarios"),
        F.when(F.col("exata") != 0, g).alias("gini"),
    )


# Expected-result SQL (DuckDB) over the cleaned table; see ``cleaning.with_clean``.

AMOUNT_DISTRIBUTION_BY_STATE_SQL = """SELECT uf, CAST(floor(valor_parcela / 100) * 100 AS BIGINT) AS faixa,
  count(*) AS parcelas, CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total
FROM clean WHERE valor_parcela IS NOT NULL GROUP BY uf, faixa"""

EXACT_MEDIAN_AMOUNT_BY_STATE_SQL = """SELECT uf, count(*) AS parcelas_validas,
  CAST(quantile_disc(valor_parcela, 0.5) AS DECIMAL(10,2)) AS mediana
FROM clean WHERE valor_parcela IS NOT NULL GROUP BY uf"""

APPROX_TOP_BENEFICIARIES_SQL = """SELECT cpf_favorecido, nome_favorecido,
  CAST(sum(valor_parcela) AS DOUBLE) AS valor_estimado
FROM clean GROUP BY cpf_favorecido, nome_favorecido
ORDER BY sum(valor_parcela) DESC NULLS LAST, cpf_favorecido, nome_favorecido LIMIT 10"""

PAYMENT_CONCENTRATION_GINI_BY_STATE_SQL = """WITH t AS (
  SELECT uf, CAST(sum(valor_parcela) AS DOUBLE) AS x FROM clean
  GROUP BY uf, cpf_favorecido, nome_favorecido HAVING sum(valor_parcela) IS NOT NULL),
r AS (SELECT uf, x, row_number() OVER (PARTITION BY uf ORDER BY x) AS i,
  count(*) OVER (PARTITION BY uf) AS n FROM t)
SELECT uf, count(*) AS beneficiarios,
  CASE WHEN sum(x) <> 0 THEN sum((2 * i - n - 1) * x) / (count(*) * sum(x)) END AS gini
FROM r GROUP BY uf"""
