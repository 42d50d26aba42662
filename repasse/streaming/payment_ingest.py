"""Streaming load of payment rows into the cleaned table.

Each micro-batch is cleaned, its copies of a line dropped, and then only
lines not yet stored are appended.  The check against the table reads just
the month partitions the batch touches, so it does not grow with the whole
table, and no per-line state is kept in the stream: a replayed batch after a
restart finds its lines already stored and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repasse import operators as op
from repasse.plans.ingest import append_new_lines


def upsert_batch(batch: DataFrame, table_path: str) -> None:
    """Append the batch's distinct clean lines that the table lacks."""
    append_new_lines(op.dedup_lines(op.clean_payments(batch)), table_path)


def start_payment_ingest(
    payments_stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what is there and stops."""
    writer = payments_stream.writeStream.foreachBatch(
        lambda batch, _batch_id: upsert_batch(batch, table_path)
    ).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Expected-result SQL (DuckDB) for the final table; see ``cleaning.with_clean``.
STREAM_PAYMENT_INGEST_SQL = "SELECT DISTINCT * FROM clean_lines"
