"""Forecast of monthly totals per state.

With a short monthly history a simple combination forecasts best: the
average of three forecasts per state, each an aggregation over that state's
series (one row per valid month): the last month's total, the mean of the
latest months, and a least-squares trend over a longer window
(``regr_slope``/``regr_intercept``) projected ahead.  Only the last month
number is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.functions.periods import is_valid_period, period_from_index, period_index


def monthly_series(clean: DataFrame) -> DataFrame:
    """One row per state and valid month with the month's total (double)."""
    return (
        clean.where(is_valid_period("data_competencia") & F.col("valor_parcela").isNotNull())
        .groupBy("uf", "data_competencia")
        .agg(F.sum("valor_parcela").cast("double").alias("total"))
        .withColumn("idx", period_index("data_competencia"))
    )


def monthly_total_forecast(
    clean: DataFrame,
    horizon: int = 3,
    until: str | None = None,
    trend_months: int = 12,
    level_months: int = 3,
) -> DataFrame:
    """``uf, data_competencia, total_previsto, meses_historico`` for the
    ``horizon`` months after the last month of history.  ``until`` (a
    ``yyyyMM`` code) ends the history there, to check forecasts against the
    months held out.  The trend is fitted to the last ``trend_months``, so that
    a year of season weighs evenly; the level is the mean of the last
    ``level_months``."""
    series = monthly_series(clean)
    if until is not None:
        series = series.where(F.col("data_competencia") <= F.lit(until))
    last = series.agg(F.max("idx")).first()[0]
    if last is None:
        return series.select(
            "uf",
            "data_competencia",
            F.col("total").alias("total_previsto"),
            F.lit(0).cast("bigint").alias("meses_historico"),
        ).where(F.lit(False))
    recent_trend = F.col("idx") > F.lit(last - trend_months)
    recent_level = F.col("idx") > F.lit(last - level_months)
    fit = series.groupBy("uf").agg(
        F.max_by("total", "idx").alias("ultimo"),
        F.max("idx").alias("ultimo_idx"),
        F.avg(F.when(recent_level, F.col("total"))).alias("nivel"),
        F.regr_slope(F.when(recent_trend, F.col("total")), F.when(recent_trend, F.col("idx"))).alias("slope"),
        F.regr_intercept(F.when(recent_trend, F.col("total")), F.when(recent_trend, F.col("idx"))).alias("intercept"),
        F.count(F.lit(1)).alias("meses_historico"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("idx"))
    level = F.coalesce(F.col("nivel"), F.col("ultimo"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("idx"), level)
    return ahead.select(
        "uf",
        period_from_index(F.col("idx")).alias("data_competencia"),
        ((F.col("ultimo") + level + trend) / 3.0).alias("total_previsto"),
        "meses_historico",
    )
