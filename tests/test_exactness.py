"""Cases that earlier builds got wrong; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from repasse import operators as op
from repasse import queries
from repasse.functions.periods import is_valid_period
from repasse.plans.ingest import read_clean_table
from repasse.schema import PAYMENTS_SCHEMA
from repasse.sources.export_lines import read_payments
from repasse.storage import new_table_path
from repasse.streaming.payment_ingest import upsert_batch


def test_quoted_field_with_a_next_line_byte_loses_its_quotes(spark):
    line = '"202401";"202401";"SP";"7107";"SÃ\u0085O";"x";"y";"z";"1,00"'.encode("latin-1")
    rows = [("a.csv", 1, b"header"), ("a.csv", 2, line)]
    lines = spark.createDataFrame(rows, "arquivo string, linha long, conteudo binary")
    assert read_payments(lines).first()["nome_municipio"] == "SÃ\u0085O"


def test_period_with_a_line_break_is_invalid(spark):
    periods = spark.createDataFrame([("202406",), ("202406\n",)], "p string")
    assert [r[0] for r in periods.select(is_valid_period("p")).collect()] == [True, False]


def test_gini_is_null_when_totals_cancel_out(spark):
    rows = [("SP", str(k), "x", v) for k, v in enumerate(["0.10", "0.20", "-0.30"])]
    clean = spark.createDataFrame(rows, "uf string, cpf_favorecido string, nome_favorecido string, v string")
    clean = clean.select("*", F.col("v").cast("decimal(10,2)").alias("valor_parcela"))
    assert op.payment_concentration_gini_by_state(clean).first()["gini"] is None


def test_half_a_beneficiary_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        queries.beneficiary_history(spark, sf0001, cpf="***.000.000-**")


def test_line_with_an_empty_period_is_stored_once(spark):
    rows = [("a.csv", k, month, "202401", "SP", "7107", "X", "c", "n", "y", "1,00") for k, month in [(2, ""), (3, "202401")]]
    batch, table = spark.createDataFrame(rows, PAYMENTS_SCHEMA), new_table_path(spark, "t_stream")
    upsert_batch(batch, table)
    upsert_batch(batch, table)
    assert sorted(r.linha for r in read_clean_table(spark, table).collect()) == [2, 3]
