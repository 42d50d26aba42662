"""Column functions on small rows built here, odd values included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from repasse.functions import (
    decimal_comma_to_point,
    is_valid_period,
    period_index,
    period_month,
    period_start_utc,
    period_year,
    to_money,
    utc_day,
)
from repasse.operators.cleaning import normalized_names

AMOUNTS = [
    ("600,00", Decimal("600.00")),
    ("600", Decimal("600.00")),
    (",5", Decimal("0.50")),
    ("-10,00", Decimal("-10.00")),
    ("0,005", Decimal("0.01")),
    ("-0,005", Decimal("-0.01")),
    ("600,005", Decimal("600.01")),
    ("1.234", Decimal("1.23")),
    (" 800,00 ", Decimal("800.00")),
    ("\t700,00", Decimal("700.00")),
    ("+5", Decimal("5.00")),
    ("99999999,99", Decimal("99999999.99")),
    ("99999999,995", None),
    ("123456789,00", None),
    ("1.234,56", None),
    ("1.150,00", None),
    ("R$ 600,00", None),
    ("1e3", None),
    ("", None),
    ("   ", None),
    ("-", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_money_parses_plain_numbers_and_nulls_the_rest(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
        got = [r[0] for r in df.select(to_money("t")).collect()]
        assert got == [v for _, v in AMOUNTS]
        assert df.select(to_money("t")).schema[0].dataType.simpleString() == "decimal(10,2)"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_to_money_error_mode_stops_on_invalid_text(spark):
    ok = spark.createDataFrame([("600,00",), (None,)], "t string")
    assert [r[0] for r in ok.select(to_money("t", "error")).collect()] == [Decimal("600.00"), None]
    bad = spark.createDataFrame([("1.234,56",)], "t string")
    with pytest.raises(Exception):
        bad.select(to_money("t", "error")).collect()
    with pytest.raises(ValueError):
        to_money("t", "ignore")


def test_decimal_comma_to_point_changes_only_commas(spark):
    df = spark.createDataFrame([("1.150,00",), (" 800,00 ",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(decimal_comma_to_point("t")).collect()]
    assert got == ["1.150.00", " 800.00 ", "", None]


def test_periods_are_cut_without_validation(spark):
    rows = [("202305",), ("202313",), ("2023",), ("2023-05",), (" 202305",), ("05/2023",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    got = df.select(period_year("p"), period_month("p"), is_valid_period("p"), period_index("p")).collect()
    assert [tuple(r) for r in got] == [
        ("2023", "05", True, 2023 * 12 + 4),
        ("2023", "13", False, None),
        ("2023", "", False, None),
        ("2023", "-0", False, None),
        (" 202", "30", False, None),
        ("05/2", "02", False, None),
        (None, None, False, None),
    ]


def test_period_start_and_utc_day_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("202401",)], "p string").select(
            period_start_utc("p").alias("t")
        )
        micros = df.select(F.unix_micros("t")).first()[0]
        assert micros == 1704067200 * 1_000_000
        day = df.select(utc_day("t")).first()[0]
        assert str(day) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_normalized_names_reject_empty_and_repeated():
    with pytest.raises(ValueError):
        normalized_names(["%%%", "uf"])
    with pytest.raises(ValueError):
        normalized_names(["MÊS", "MES"])
    assert normalized_names(["UF", "NOME FAVORECIDO"]) == ["uf", "nome_favorecido"]


def test_rename_columns_by_exact_name_without_chains(spark):
    from repasse.operators.cleaning import rename_columns

    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, z int")
    out = rename_columns(df, {"a": "b", "b": "c", "missing": "x"})
    assert out.columns == ["b", "c", "z"]
    assert tuple(out.first()) == (1, 2, 3)


def test_drop_incomplete_keeps_empty_text(spark):
    from repasse.operators.cleaning import drop_incomplete

    df = spark.createDataFrame([("", "x"), (" ", "y"), (None, "z"), ("a", None)], "p string, q string")
    assert [tuple(r) for r in drop_incomplete(df).collect()] == [("", "x"), (" ", "y")]
