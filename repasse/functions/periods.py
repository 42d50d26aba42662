"""Accounting-period codes (``yyyyMM`` text) and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly six ASCII digits whose last two are a month from 01 to 12.
VALID_PERIOD = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(c: Column | str) -> Column:
    """Characters 1-4 of the code, unvalidated ('2023-05' gives '2023')."""
    return F.substring(_col(c).cast("string"), 1, 4)


def period_month(c: Column | str) -> Column:
    """Characters 5-6 of the code, keeping a leading zero ('2023' gives '')."""
    return F.substring(_col(c).cast("string"), 5, 2)


def is_valid_period(c: Column | str) -> Column:
    """True for a valid ``yyyyMM`` code, false otherwise (null included)."""
    return F.coalesce(_col(c).rlike(VALID_PERIOD), F.lit(False))


def period_index(c: Column | str) -> Column:
    """Months since year 0 for a valid code (202401 follows 202312); else null."""
    code = _col(c)
    return F.when(
        is_valid_period(code),
        F.substring(code, 1, 4).cast("int") * 12 + F.substring(code, 5, 2).cast("int") - 1,
    )


def period_from_index(idx: Column) -> Column:
    """Inverse of :func:`period_index`: the ``yyyyMM`` text of a month number."""
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def period_start_utc(c: Column | str) -> Column:
    """00:00 UTC on the first day of a valid period, as a timestamp; else null."""
    code = _col(c)
    return F.when(
        is_valid_period(code),
        F.make_timestamp(
            F.substring(code, 1, 4).cast("int"),
            F.substring(code, 5, 2).cast("int"),
            F.lit(1),
            F.lit(0),
            F.lit(0),
            F.lit(0),
            F.lit("UTC"),
        ),
    )


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
