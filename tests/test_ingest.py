"""Loads, quarantine and backfills keep each line once."""

import os
import re

import pytest
from pyspark.sql import functions as F

from repasse import operators as op
from repasse import queries as q
from repasse.plans import ingest
from repasse.storage import new_table_path


def test_ingest_reruns_load_each_line_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = q.export_lines(spark, data_dir)
    table, quarantine = new_table_path(spark, "t_ingest"), new_table_path(spark, "t_quarantine")
    files = sorted(r[0] for r in lines.select("arquivo").distinct().collect())
    # A first load stopped after half of the files, then full loads twice.
    ingest.ingest_export_files(lines.where(F.col("arquivo").isin(files[: len(files) // 2])), table, quarantine)
    ingest.ingest_export_files(lines, table, quarantine)
    result = ingest.ingest_export_files(lines, table, quarantine)
    loaded = result.loaded
    assert loaded.count() == loaded.select("arquivo", "linha").distinct().count()
    fresh = ingest.ingest_export_files(
        lines, new_table_path(spark, "t_ingest"), new_table_path(spark, "t_quarantine")
    )
    assert {tuple(r) for r in loaded.collect()} == {tuple(r) for r in fresh.loaded.collect()}

    verdicts = {r.arquivo: r.aceito for r in q.validate_export_headers(spark, data_dir).collect()}
    parsed = q.read_payments(spark, data_dir).collect()
    quarantined = {(r.arquivo, r.linha): r.motivo for r in result.quarantined.collect()}
    assert len(quarantined) == result.quarantined.count()
    stored = {(r.arquivo, r.linha) for r in loaded.select("arquivo", "linha").collect()}
    for r in parsed:
        key = (r.arquivo, r.linha)
        if not verdicts[r.arquivo]:
            assert quarantined[key] == "cabecalho_invalido"
        elif any(r[c] is None for c in r.__fields__[2:]):
            assert quarantined[key] == "incompleto"
        else:
            assert key in stored and key not in quarantined


def test_backfill_replaces_only_its_month(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = q.payments(spark, data_dir)
    table = new_table_path(spark, "t_backfill")
    before = ingest.build_clean_table(raw, table)
    others = {tuple(r) for r in before.where(F.col("data_competencia") != "202406").collect()}
    month = ingest.backfill_month(raw, table, "202406").collect()
    again = ingest.backfill_month(raw, table, "202406").collect()
    assert {tuple(r) for r in month} == {tuple(r) for r in again}
    assert len(month) == len({(r.arquivo, r.linha) for r in month})
    assert {r.data_competencia for r in month} == {"202406"}
    assert any(not r.arquivo.startswith("pgto_202406") for r in month)
    after = ingest.read_clean_table(spark, table)
    assert {tuple(r) for r in after.where(F.col("data_competencia") != "202406").collect()} == others


def test_backfill_empties_a_month_without_source_rows(spark, data_root):
    raw = q.payments(spark, os.path.join(data_root, "sf0.001"))
    table = new_table_path(spark, "t_backfill")
    before = ingest.build_clean_table(raw, table)
    others = before.where("data_competencia <> '202406'").count()
    assert before.count() > others
    gone = raw.where("mes_competencia <> '202406'")
    assert ingest.backfill_month(gone, table, "202406").count() == 0
    assert ingest.read_clean_table(spark, table).count() == others
    # Lines that arrive later join the month's current version.
    late = op.dedup_lines(op.clean_payments(raw.where("mes_competencia = '202406'")))
    ingest.append_new_lines(late, table)
    ingest.append_new_lines(late, table)
    assert ingest.read_clean_table(spark, table).count() == others + late.count()


def test_every_line_of_a_rejected_file_is_quarantined(spark):
    # Made-up lines: the header lacks most names, and one line is blank.
    lines = [("a.csv", 1, b"UF;VALOR"), ("a.csv", 2, b""), ("a.csv", 3, b"SP;600,00")]
    df = spark.createDataFrame(lines, "arquivo string, linha bigint, conteudo binary")
    paths = new_table_path(spark, "t_ingest"), new_table_path(spark, "t_quarantine")
    for _ in range(2):
        result = ingest.ingest_export_files(df, *paths)
        assert sorted(map(tuple, result.quarantined.collect())) == [
            ("a.csv", n, "cabecalho_invalido") for n in (1, 2, 3)
        ]
        assert result.loaded.count() == 0


def test_malformed_months_share_one_partition(spark, data_root):
    raw = q.payments(spark, os.path.join(data_root, "odd"))
    table = new_table_path(spark, "t_partitions")
    stored = ingest.build_clean_table(raw, table)
    odd = stored.where("not data_competencia rlike '^[0-9]{4}(0[1-9]|1[0-2])$'")
    assert odd.select("data_competencia").distinct().count() > 1
    folders = {r.competencia for r in spark.read.parquet(table).select("competencia").distinct().collect()}
    assert None in folders and all(re.fullmatch("[0-9]{6}", str(f)) for f in folders - {None})
    with pytest.raises(ValueError, match="not a month"):
        ingest.backfill_month(raw, table, "2023-05")
