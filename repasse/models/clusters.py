"""Clusters of municipalities by payment profile.

Each municipality of the reference list with payments gets a profile: the
mix of amounts (shares below 600, 600 to 699.99, 700 to 899.99, 900 and
above), the retroactive share, the mean amount, amount per inhabitant and
beneficiaries per thousand inhabitants.  Features are standardized and
grouped with k-means from Spark ML.  A municipality without a known population
has null per-capita figures and is grouped as if they were average.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.functions.periods import is_valid_period, period_index

PROFILE = [
    "parte_abaixo_600",
    "parte_600_700",
    "parte_700_900",
    "parte_acima_900",
    "parte_retroativa",
    "valor_medio",
    "valor_per_capita",
    "beneficiarios_por_mil",
]
PER_CAPITA = ["valor_per_capita", "beneficiarios_por_mil"]


def municipality_profiles(clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    v = F.col("valor_parcela")
    retro = (
        is_valid_period("data_competencia") & is_valid_period("data_referencia")
        & (period_index("data_referencia") < period_index("data_competencia"))
    )
    pairs = clean.where(v.isNotNull()).groupBy("codigo_municipio", "cpf_favorecido", "nome_favorecido").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).cast("double").alias("s"),
        F.count(F.when(v < 600, 1)).alias("a"),
        F.count(F.when((v >= 600) & (v < 700), 1)).alias("b"),
        F.count(F.when((v >= 700) & (v < 900), 1)).alias("c"),
        F.count(F.when(v >= 900, 1)).alias("d"),
        F.count(F.when(retro, 1)).alias("r"),
    )
    per_code = pairs.groupBy("codigo_municipio").agg(
        *[F.sum(x).alias(x) for x in ["n", "s", "a", "b", "c", "d", "r"]],
        F.count(F.lit(1)).alias("beneficiarios"),
    )
    ref = municipalities.select(
        F.col("codigo_siafi").alias("codigo_municipio"),
        "uf",
        F.when(F.col("populacao") > 0, F.col("populacao")).alias("populacao"),
    )
    joined = per_code.join(ref, "codigo_municipio", "inner")
    return joined.select(
        "codigo_municipio",
        "uf",
        (F.col("a") / F.col("n")).alias("parte_abaixo_600"),
        (F.col("b") / F.col("n")).alias("parte_600_700"),
        (F.col("c") / F.col("n")).alias("parte_700_900"),
        (F.col("d") / F.col("n")).alias("parte_acima_900"),
        (F.col("r") / F.col("n")).alias("parte_retroativa"),
        (F.col("s") / F.col("n")).alias("valor_medio"),
        (F.col("s") / F.col("populacao")).alias("valor_per_capita"),
        (F.lit(1000.0) * F.col("beneficiarios") / F.col("populacao")).alias("beneficiarios_por_mil"),
    )


def municipality_payment_clusters(clean: DataFrame, municipalities: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """``codigo_municipio, uf, cluster`` and the profile columns."""
    profiles = municipality_profiles(clean, municipalities)
    average = profiles.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in PER_CAPITA]).first()
    filled = profiles.withColumns({f"{c}_ou_media": F.coalesce(c, F.lit(average[c])) for c in PER_CAPITA})
    inputs = [f"{c}_ou_media" if c in PER_CAPITA else c for c in PROFILE]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="bruto"),
            StandardScaler(inputCol="bruto", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(filled)
    return model.transform(filled).select("codigo_municipio", "uf", "cluster", *PROFILE)
