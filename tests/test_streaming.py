"""Streams give the batch result whatever the batching, across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from repasse import operators as op
from repasse import queries as q
from repasse.plans.ingest import read_clean_table
from repasse.schema import PAYMENTS_SCHEMA, STATUS_EVENTS_SCHEMA
from repasse.storage import new_table_path
from repasse.streaming.payment_ingest import start_payment_ingest
from repasse.streaming.sources import stream_parquet
from repasse.streaming.state_totals import read_state_totals, start_state_totals
from repasse.streaming.status_counts import (
    STREAM_STATUS_DAILY_COUNTS_SQL,
    process_batch,
    read_counts,
    start_status_counts,
)
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def split_table(src, parts):
    """Copy a table into ``parts`` files of consecutive rows, in a fresh folder."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def staged(paths, upto):
    folder = tempfile.mkdtemp(prefix="stream-stage-", dir="/tmp")
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


@pytest.fixture(scope="module")
def payments_parts(data_root):
    return split_table(os.path.join(data_root, "sf0.01", "payments.parquet"), 5)


def test_payment_ingest_any_batching_and_restart(spark, data_root, payments_parts):
    data_dir = os.path.join(data_root, "sf0.01")
    want = {tuple(r) for r in op.dedup_lines(q.clean_lines(spark, data_dir)).collect()}
    folder, paths = payments_parts
    table, ckpt = new_table_path(spark, "t_stream"), new_table_path(spark, "t_ckpt")
    stage = staged(paths, 2)
    start_payment_ingest(stream_parquet(spark, stage, PAYMENTS_SCHEMA, 1), table, ckpt).awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(stage, os.path.basename(p)))
    start_payment_ingest(stream_parquet(spark, stage, PAYMENTS_SCHEMA, 2), table, ckpt).awaitTermination()
    got = [tuple(r) for r in read_clean_table(spark, table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    one_batch = new_table_path(spark, "t_stream")
    start_payment_ingest(
        stream_parquet(spark, folder, PAYMENTS_SCHEMA), one_batch, new_table_path(spark, "t_ckpt")
    ).awaitTermination()
    assert {tuple(r) for r in read_clean_table(spark, one_batch).collect()} == want


def test_state_totals_survive_restart(spark, data_root, payments_parts):
    data_dir = os.path.join(data_root, "sf0.01")
    from pyspark.sql import functions as F

    want = {
        tuple(r)
        for r in q.cleaned(spark, data_dir)
        .groupBy("uf")
        .agg(F.sum("valor_parcela"), F.count(F.lit(1)))
        .collect()
    }
    _, paths = payments_parts
    table, ckpt = new_table_path(spark, "t_totals"), new_table_path(spark, "t_ckpt")
    stage = staged(paths, 3)
    start_state_totals(stream_parquet(spark, stage, PAYMENTS_SCHEMA, 1), table, ckpt).awaitTermination()
    for p in paths[3:]:
        os.link(p, os.path.join(stage, os.path.basename(p)))
    start_state_totals(stream_parquet(spark, stage, PAYMENTS_SCHEMA, 1), table, ckpt).awaitTermination()
    got = {tuple(r) for r in read_state_totals(spark, table).collect()}
    assert got == want


def test_status_counts_match_batch_and_keep_late_events(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    folder, paths = split_table(os.path.join(data_dir, "benefit_status_events.parquet"), 4)
    base = new_table_path(spark, "t_counts")
    paths_out = (f"{base}/events", f"{base}/counts", f"{base}/late", f"{base}/ckpt")
    stage = staged(paths, 2)
    start_status_counts(stream_parquet(spark, stage, STATUS_EVENTS_SCHEMA, 1), *paths_out).awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(stage, os.path.basename(p)))
    start_status_counts(stream_parquet(spark, stage, STATUS_EVENTS_SCHEMA, 1), *paths_out).awaitTermination()
    late = paths_out[2]
    got = rows_of_spark(read_counts(spark, paths_out[1]))
    want = rows_of_duck(duck(data_dir), STREAM_STATUS_DAILY_COUNTS_SQL)
    assert_same_rows(got, want)
    late_rows = spark.read.parquet(late)
    events = q.status_events(spark, data_dir)
    expected_late = (
        events.dropDuplicates(["evento_id"])
        .where("recebido_em > ocorrido_em + INTERVAL 7 DAYS")
        .count()
    )
    assert late_rows.count() == expected_late
    assert late_rows.select("evento_id").distinct().count() == expected_late


def stored_files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_a_batch_writes_only_its_own_changes(spark, data_root):
    events = q.status_events(spark, os.path.join(data_root, "odd"))
    base = new_table_path(spark, "t_own")
    seen, counts, late = out = [f"{base}/{name}" for name in ("events", "counts", "late")]
    first, second = events.where("evento_id % 2 = 0"), events.where("evento_id % 3 = 0")
    process_batch(first, "a_0", *out)
    before = {path: stored_files(path) for path in out}
    process_batch(second, "a_1", *out)
    assert all(before[path] <= stored_files(path) for path in out)
    assert all("lote=a_1" in file for path in out for file in stored_files(path) - before[path])
    once = sorted(map(tuple, read_counts(spark, counts).collect()))
    # A replay writes the same again; a third batch of events already seen adds no counts.
    process_batch(second, "a_1", *out)
    process_batch(first.union(second), "a_2", *out)
    assert sorted(map(tuple, read_counts(spark, counts).collect())) == once
    assert not any("lote=a_2" in file for path in out for file in stored_files(path))
    distinct = events.where("evento_id % 2 = 0 or evento_id % 3 = 0").select("evento_id").distinct().count()
    assert spark.read.parquet(seen).count() == distinct
