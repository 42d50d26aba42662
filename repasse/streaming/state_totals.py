"""Running totals per state while payment rows stream in.

The streaming aggregation keeps one state row per state value in the
checkpointed state store, so a restart resumes from the checkpoint without
losing or repeating rows.  After every micro-batch the complete result is written
as a new version, which readers follow once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repasse import operators as op
from repasse.plans.versions import current_versions, new_version, publish


# The one part that the log of versions names.
TOTALS = "totais"


def read_state_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The totals as of the last complete micro-batch."""
    return spark.read.parquet(f"{table_path}/{current_versions(spark, f'{table_path}/log').first().atual}")


def state_totals(payments_stream: DataFrame) -> DataFrame:
    clean = op.clean_payments(payments_stream)
    return clean.groupBy("uf").agg(
        F.sum("valor_parcela").alias("total_pago"), F.count(F.lit(1)).alias("parcelas")
    )


def start_state_totals(
    payments_stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    def write(batch: DataFrame, _batch_id: int) -> None:
        version = new_version()
        batch.write.parquet(f"{table_path}/{version}")
        publish(batch.sparkSession, f"{table_path}/log", TOTALS, version)

    writer = (
        state_totals(payments_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Expected-result SQL (DuckDB) for the final totals; see ``cleaning.with_clean``.
STREAM_STATE_TOTALS_SQL = """SELECT uf, CAST(sum(valor_parcela) AS DECIMAL(20,2)) AS total_pago,
  count(*) AS parcelas FROM clean GROUP BY uf"""
