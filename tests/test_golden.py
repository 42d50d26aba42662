"""End-to-end on a twelve-row export written here as Latin-1 CSV.

All rows are made up for this test: the masked CPFs, social ids and names
are invented.
"""

import os
import tempfile
from decimal import Decimal

import pytest

from repasse import operators as op
from repasse.schema import CLEAN_COLUMNS, EXPORT_HEADERS
from repasse.sources import read_export_csv, read_export_csv_inferred, read_payments

ROWS = [
    "202401;202401;SP;7001;SÃO EXEMPLO;***.000.003-**;10000000001;PESSOA 4;650,00",
    "202312;202312;SP;7001;SÃO EXEMPLO;***.000.003-**;10000000001;PESSOA 4;600,00",
    "202312;202311;SP;7001;SÃO EXEMPLO;***.000.003-**;10000000001;PESSOA 4;600,01",
    '202312;202312;BA;3001;"CONCEIÇÃO; NORTE";***.000.003-**;10000000002;PESSOA 3;700,50',
    '202401;202401;BA;3001;"CONCEIÇÃO; NORTE";***.000.004-**;10000000003;PESSOA 4;700,50',
    "202401;202401;AC;0101;RIO TESTE;***.000.005-**;10000000004;PESSOA 5;300,00",
    "202401;202401;AC;0101;RIO TESTE;***.000.005-**;10000000004;PESSOA 5;300,00",
    "202401;202401;RJ;6001;VILA TESTE;***.000.005-**;10000000005;PESSOA 5;600",
    '202401;202401;SP;7001;SÃO EXEMPLO;"";10000000006;PESSOA 6;900,00',
    "202401;202401;MG;4001;SERRA TESTE;***.000.007-**;;PESSOA 7;800,00",
    "202401;202401;MG;4001;SERRA TESTE;***.000.008-**;10000000008;PESSOA 8;",
    "202401;202401;MG",
]
TEXT = "\n".join([";".join(EXPORT_HEADERS)] + ROWS) + "\n"
PERSON = ("***.000.003-**", "PESSOA 4")


@pytest.fixture(scope="module")
def golden_csv():
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    path = os.path.join(folder, "pagamentos.csv")
    with open(path, "wb") as fh:
        fh.write(TEXT.encode("iso-8859-1"))
    return path


@pytest.fixture(scope="module")
def raw(spark, golden_csv):
    return read_export_csv(spark, golden_csv)


@pytest.fixture(scope="module")
def clean(raw):
    return op.clean_payments(raw)


def test_reads_twelve_rows_with_accents(raw):
    rows = raw.collect()
    assert len(rows) == 12
    assert rows[3]["nome_municipio"] == "CONCEIÇÃO; NORTE"
    assert rows[5]["codigo_municipio_siafi"] == "0101"
    assert rows[8]["cpf_favorecido"] is None
    assert rows[11]["uf"] == "MG" and rows[11]["valor_parcela"] is None


def test_inferred_read_turns_codes_into_numbers(spark, golden_csv):
    df = read_export_csv_inferred(spark, golden_csv)
    assert df.count() == 12
    types = dict(df.dtypes)
    assert types["CÓDIGO MUNICÍPIO SIAFI"] == "int"
    assert types["VALOR PARCELA"] == "string"


def test_raw_lines_parse_like_the_csv_reader(spark, raw):
    lines = [(i + 1, line.encode("iso-8859-1")) for i, line in enumerate(TEXT.splitlines())]
    df = spark.createDataFrame([("pagamentos.csv", n, b) for n, b in lines], "arquivo string, linha bigint, conteudo binary")
    parsed = read_payments(df).drop("arquivo", "linha").collect()
    assert [tuple(r) for r in parsed] == [tuple(r) for r in raw.collect()]


def test_cleaning_keeps_eight_rows(clean):
    assert clean.count() == 8
    assert clean.columns == CLEAN_COLUMNS


def test_global_figures(clean):
    kpis = op.global_kpis(clean).first()
    assert (kpis.total_pago, kpis.media_pagamento) == (Decimal("4451.01"), Decimal("556.38"))
    assert op.global_mean(clean).first()[0] == Decimal("556.376250")


def test_state_totals_and_top_states(clean):
    got = [tuple(r) for r in op.totals_by_state(clean).collect()]
    assert got == [
        ("SP", Decimal("1850.01")),
        ("BA", Decimal("1401.00")),
        ("AC", Decimal("600.00")),
        ("RJ", Decimal("600.00")),
    ]
    assert [r.uf for r in op.top_states(clean, 3).collect()] == ["SP", "BA", "AC"]


def test_beneficiary_ranking_and_top(clean):
    got = [tuple(r) for r in op.beneficiary_ranking(clean).collect()]
    assert got == [
        ("***.000.003-**", "PESSOA 4", Decimal("1850.01"), 3),
        ("***.000.005-**", "PESSOA 5", Decimal("1200.00"), 3),
        ("***.000.003-**", "PESSOA 3", Decimal("700.50"), 1),
        ("***.000.004-**", "PESSOA 4", Decimal("700.50"), 1),
    ]
    assert [tuple(r) for r in op.top_beneficiaries(clean, 3).collect()] == got[:3]


def test_history_and_summary(clean):
    history = op.beneficiary_history(clean, *PERSON).collect()
    assert [r.valor_parcela for r in history] == [Decimal("600.01"), Decimal("600.00"), Decimal("650.00")]
    summary = op.beneficiary_summary(clean, *PERSON).first()
    assert tuple(summary) == (3, Decimal("1850.01"), Decimal("616.670000"))
    nobody = op.beneficiary_summary(clean, "***.999.999-**", "NINGUEM").first()
    assert tuple(nobody) == (0, None, None)


def test_monthly_average(clean):
    got = [tuple(r) for r in op.monthly_average(clean).collect()]
    assert got == [("2023", "12", Decimal("633.50")), ("2024", "01", Decimal("510.10"))]


def test_flat_cleaning_matches_modular_values(raw, clean):
    flat = op.clean_payments_flat(raw)
    assert flat.columns[0] == "mes_competencia"
    assert sorted(tuple(r) for r in flat.collect()) == sorted(
        tuple(r) for r in clean.select(*CLEAN_COLUMNS[:9]).collect()
    )


def test_csv_columns_are_found_by_name(spark, raw):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    turned = os.path.join(folder, "turned.csv")
    rows = [r for r in raw.collect() if ";" not in (r.nome_municipio or "")]
    with open(turned, "wb") as fh:
        for fields in [EXPORT_HEADERS, *rows]:
            fh.write((";".join(f or "" for f in reversed(fields)) + "\n").encode("iso-8859-1"))
    assert [tuple(r) for r in read_export_csv(spark, turned).collect()] == [tuple(r) for r in rows]
    unknown = os.path.join(folder, "unknown.csv")
    with open(unknown, "wb") as fh:
        fh.write(b"UF;VALOR\nSP;600,00\n")
    with pytest.raises(ValueError, match="unexpected header"):
        read_export_csv(spark, unknown)
