"""Amount parsing: decimal-comma text into exact two-place decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(10, 2)
SUM_TYPE = DecimalType(20, 2)
MEAN_TYPE = DecimalType(14, 6)

# A plain signed decimal number once the comma became a point: digits with an
# optional fraction, or a bare fraction such as ".5".  No exponent, no
# thousands separator, no currency sign.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# ASCII white space ignored around an amount.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma_to_point(c: Column | str) -> Column:
    """Replace every ',' by '.', leaving everything else as it is."""
    return F.translate(_col(c), ",", ".")


def to_money(c: Column | str, on_invalid: str = "null") -> Column:
    """Parse decimal-comma text into ``decimal(10,2)``.

    Surrounding white space is ignored, the value is rounded half away from
    zero to two places, and text that is not a plain number or needs more than
    eight integer digits is invalid.  ``on_invalid='null'`` turns invalid text
    into null; ``'error'`` stops the job on the first invalid non-null value.
    Null text is null in both modes.
    """
    if on_invalid not in ("null", "error"):
        raise ValueError("on_invalid must be 'null' or 'error'")
    raw = _col(c)
    text = F.trim(decimal_comma_to_point(raw), F.lit(WHITESPACE))
    parsed = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(AMOUNT_TYPE))
    if on_invalid == "null":
        return parsed
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid amount: "), raw)).cast(AMOUNT_TYPE),
    ).otherwise(parsed)


def mean_amount(total: Column, count: Column) -> Column:
    """Mean of amounts from a decimal sum and a count, as ``avg`` computes it.

    ``avg`` over ``decimal(10,2)`` divides the exact sum by the count and
    rounds half up to six places; this does the same from pre-aggregated
    parts, so two-level aggregations give the same value as one ``avg``.
    """
    return F.when(count > 0, (total / count.cast(DecimalType(20, 0))).cast(MEAN_TYPE))
