"""Status tables: merge laws and the validity history."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from repasse import queries as q
from repasse.plans.status_tables import BUCKETS, merge_status_events, read_current_status
from repasse.storage import new_table_path


def test_merge_ignores_batching_and_is_idempotent(spark, data_root):
    events = q.status_events(spark, os.path.join(data_root, "sf0.01"))
    one_go = new_table_path(spark, "test_status")
    merge_status_events(events, one_go)
    in_pieces = new_table_path(spark, "test_status")
    # Newest arrivals first, so late events must not replace newer ones.
    merge_status_events(events.where(F.col("recebido_em") >= F.lit("2024-06-01").cast("timestamp")), in_pieces)
    merge_status_events(events.where(F.col("recebido_em") < F.lit("2024-06-01").cast("timestamp")), in_pieces)
    again = merge_status_events(events, in_pieces)
    first = {tuple(r) for r in read_current_status(spark, one_go).collect()}
    assert {tuple(r) for r in again.collect()} == first


def test_a_merge_rewrites_only_buckets_that_change(spark, data_root):
    events = q.status_events(spark, os.path.join(data_root, "sf0.01")).withColumn("motivo", F.lit("x"))
    table = new_table_path(spark, "test_status")
    merge_status_events(events, table)
    rewritten = lambda: spark.read.parquet(f"{table}/log").count() - BUCKETS
    assert rewritten() == 0
    merge_status_events(events, table)
    assert rewritten() == 0
    # One id gets a newer status, another one an event older than its latest.
    newest = events.orderBy(F.desc("ocorrido_em"), "evento_id").limit(1)
    newer = newest.withColumns({"evento_id": F.lit(-1), "motivo": F.lit("y"), "ocorrido_em": F.lit("2030-01-01").cast("timestamp")})
    older = events.orderBy("nis").limit(1).withColumns({"evento_id": F.lit(-2), "ocorrido_em": F.lit("2000-01-01").cast("timestamp")})
    merged = merge_status_events(newer.select(events.columns).union(older.select(events.columns)), table)
    assert rewritten() == 1
    assert merged.count() == events.select("nis").distinct().count()
    assert [r.evento_id for r in merged.where("motivo = 'y'").collect()] == [-1]
    assert merged.where("evento_id = -2").count() == 0


def test_history_intervals_chain(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = q.benefit_status_history(spark, data_dir).collect()
    events = q.status_events(spark, data_dir)
    assert len(rows) == events.select("evento_id").distinct().count()
    by_nis = defaultdict(list)
    for r in rows:
        by_nis[r.nis].append(r)
    for items in by_nis.values():
        items.sort(key=lambda r: (r.valido_de, r.valido_ate is None, r.valido_ate))
        assert sum(1 for r in items if r.valido_ate is None) == 1
        for a, b in zip(items, items[1:]):
            assert a.valido_ate == b.valido_de
    assert all(r.situacao == r.situacao.strip().upper() for r in rows)
