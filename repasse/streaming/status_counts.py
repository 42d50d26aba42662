"""Daily counts of benefit status changes from the event stream.

Each micro-batch finds the events that no earlier batch brought, and appends
them, their counts per day and status, and the late ones among them, all under
the batch's own key.  The counts of a day are the sum over all batches.  A batch
therefore writes only what it changes, and one that is replayed after a restart
writes the same files again and adds nothing.

The stored events are the stream's memory of which ids were seen.  They are kept
by UTC month, so a batch reads only the months it touches.  The result does not
depend on arrival order or batch boundaries.  An event counts when it arrived at
most seven days (168 hours) after it took effect; an arrival before it also counts.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from repasse.functions.periods import utc_day
from repasse.operators.status import normalize_status
from repasse.plans.tables import persist_table, read_if_exists, write_partitioned
from repasse.schema import STATUS_EVENTS_SCHEMA
from repasse.storage import new_table_path

LATENESS_LIMIT = "INTERVAL 7 DAYS"

SEEN_SCHEMA = StructType(
    list(STATUS_EVENTS_SCHEMA.fields)
    + [
        StructField("no_prazo", BooleanType()),
        StructField("dia", DateType()),
        StructField("mes", StringType()),
        StructField("lote", StringType()),
    ]
)
COUNTS_SCHEMA = "dia date, situacao string, eventos bigint, lote string"


def on_time() -> Column:
    return F.col("recebido_em") <= F.col("ocorrido_em") + F.expr(LATENESS_LIMIT)


def _months_filter(months: list):
    known = [m for m in months if m is not None]
    cond = F.col("mes").isin(known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col("mes").isNull()
    return cond


def process_batch(batch: DataFrame, key: str, seen_path: str, counts_path: str, late_path: str) -> None:
    """Add one micro-batch to the stored events, counts and late events, under ``key``."""
    spark = batch.sparkSession
    events = (
        normalize_status(batch.select(*STATUS_EVENTS_SCHEMA.names))
        .distinct()
        .withColumn("no_prazo", on_time())
        .withColumn("dia", utc_day("ocorrido_em"))
        .withColumn("mes", F.date_format("dia", "yyyyMM"))
        .withColumn("lote", F.lit(key))
    )
    events = persist_table(events, new_table_path(spark, "status_batch"))
    months = [r[0] for r in events.select("mes").distinct().collect()]
    if not months:
        return
    seen = read_if_exists(spark, seen_path, SEEN_SCHEMA)
    if seen is not None:
        earlier = seen.where(_months_filter(months) & (F.col("lote") != key))
        events = events.join(earlier.select("evento_id", "mes"), ["evento_id", "mes"], "left_anti")
    _write_own(events, seen_path, "mes", "lote")

    own = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).where(_months_filter(months) & (F.col("lote") == key))
    counts = own.where("no_prazo").groupBy("dia", "situacao", "lote").agg(F.count(F.lit(1)).alias("eventos"))
    _write_own(counts.select("dia", "situacao", "eventos", "lote"), counts_path, "lote")
    _write_own(own.where("not no_prazo").drop("no_prazo"), late_path, "mes", "lote")


def _write_own(rows: DataFrame, path: str, *partition_by: str) -> None:
    # Replaces only partitions of the batch itself, which exist if it is a replay.
    write_partitioned(rows, path, *partition_by, mode="overwrite", dynamic=True)


def read_counts(spark, counts_path: str) -> DataFrame:
    """``dia, situacao, eventos``: the counts of all batches summed up."""
    changes = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
    return changes.groupBy("dia", "situacao").agg(F.sum("eventos").alias("eventos"))


def start_status_counts(
    events_stream: DataFrame,
    seen_path: str,
    counts_path: str,
    late_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting stream; with ``available_now`` it processes what
    is there and stops.

    The key of a batch tells the checkpoint it belongs to, so a stream that starts
    anew on the same tables doesn't take its first batches for replays.
    """
    stream_key = f"{zlib.crc32(checkpoint_path.encode()):08x}"
    writer = events_stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"{stream_key}_{batch_id}", seen_path, counts_path, late_path)
    ).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Expected-result SQL (DuckDB) for the final counts over ``benefit_status_events``.
STREAM_STATUS_DAILY_COUNTS_SQL = """SELECT CAST(timezone('UTC', ocorrido_em) AS DATE) AS dia,
  upper(regexp_replace(situacao, '^\\s+|\\s+$', '', 'g')) AS situacao, count(*) AS eventos
FROM (SELECT DISTINCT * FROM benefit_status_events) e
WHERE recebido_em <= ocorrido_em + INTERVAL 7 DAY
GROUP BY 1, 2"""
