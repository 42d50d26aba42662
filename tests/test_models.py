"""Models: held-out quality and coverage of every line."""

import os

from pyspark.sql import functions as F
from repasse import queries as q
from repasse.models.clusters import PROFILE, municipality_payment_clusters
from repasse.models.forecast import monthly_series, monthly_total_forecast
from repasse.schema import STATE_CODES


def test_forecast_beats_a_flat_mean_on_held_out_months(spark, data_root):
    clean = q.cleaned(spark, os.path.join(data_root, "sf0.1"))
    actual = monthly_series(clean).where(F.col("uf").isin(STATE_CODES))
    forecast = monthly_total_forecast(clean, 3, until="202409")
    joined = forecast.join(actual, ["uf", "data_competencia"])
    assert joined.count() == 3 * 27
    mape = joined.agg(F.avg(F.abs(F.col("total_previsto") / F.col("total") - 1))).first()[0]
    flat = (
        actual.where("data_competencia <= '202409'").groupBy("uf").agg(F.avg("total").alias("m"))
        .join(actual.where("data_competencia > '202409'"), "uf")
        .agg(F.avg(F.abs(F.col("m") / F.col("total") - 1))).first()[0]
    )
    assert mape < flat
    assert mape < 0.06


def test_clusters_assign_every_profiled_municipality(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    clean, munis = q.cleaned(spark, data_dir), q.municipalities(spark, data_dir)
    assert munis.where("populacao is null").count() > 0
    got = municipality_payment_clusters(clean, munis, k=4)
    paid_known = (
        clean.select("codigo_municipio").distinct()
        .join(munis.select(F.col("codigo_siafi").alias("codigo_municipio")), "codigo_municipio")
    )
    assert got.count() == paid_known.count()
    assert {r.cluster for r in got.select("cluster").distinct().collect()} <= set(range(4))
    assert set(PROFILE) <= set(got.columns)
