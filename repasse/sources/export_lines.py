"""Raw export lines: bytes of semicolon CSV files, one row per line.

Lines are decoded as ISO-8859-1 and split into fields with Spark's own string
functions, so parsing runs inside whole-stage code generation on the
executors.  A line is split at each ';' that lies outside double quotes; a
quoted field loses its quotes ('""' inside stands for one quote) and may hold
';'.  Empty fields, quoted or not, are null; white space is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repasse.schema import EXPORT_FIELDS

# A ';' followed by an even number of '"' up to the end of the line lies
# outside quotes.
SEPARATOR_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def decode_lines(lines: DataFrame) -> DataFrame:
    """``arquivo, linha, texto``: each line as Latin-1 text without one
    trailing carriage return.  Bytes written as UTF-8 are decoded as Latin-1
    too, as a Latin-1 reader would."""
    text = F.decode(F.col("conteudo"), "ISO-8859-1")
    raw = F.col("texto_bruto")
    without_cr = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1))
    return (
        lines.select("arquivo", "linha", text.alias("texto_bruto"))
        .withColumn("texto", F.coalesce(without_cr, F.col("texto_bruto")))
        .drop("texto_bruto")
    )


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_fields(text: Column | str) -> Column:
    """Array of the line's fields, unquoted, empty ones null.

    Most lines hold no quote at all; they take a plain split on ';', and
    only lines with a quote pay for the quote-aware split and unquoting.
    """
    col = F.col(text) if isinstance(text, str) else text
    plain = F.transform(F.split(col, ";", -1), lambda x: F.nullif(x, F.lit("")))
    quoted = F.transform(F.split(col, SEPARATOR_OUTSIDE_QUOTES, -1), lambda x: _unquote(x))
    return F.when(col.contains('"'), quoted).otherwise(plain)


def read_payments(lines: DataFrame) -> DataFrame:
    """Parse export lines into ``arquivo, linha`` and the nine text fields.

    Line 1 of each file is its header and empty lines give no row.  Short
    lines get nulls for the missing fields; fields after the ninth are
    ignored.  Nothing is trimmed, retyped or deduplicated, and the schema is
    fixed, so no inference pass is needed.
    """
    decoded = decode_lines(lines).where((F.col("linha") > 1) & (F.col("texto") != ""))
    fields = decoded.select("arquivo", "linha", split_fields("texto").alias("campos"))
    # The nine fields come out of a generator (inline over a one-row array):
    # filters that callers put on them cannot be pushed below it, so the
    # split runs once per line instead of once per filtered field.
    row = F.struct(
        *[F.try_element_at(F.col("campos"), F.lit(i + 1)).alias(name) for i, name in enumerate(EXPORT_FIELDS)]
    )
    return fields.select("arquivo", "linha", F.inline(F.array(row)))


def header_fields(lines: DataFrame) -> DataFrame:
    """``arquivo, cabecalho, campos``: line 1 of each file, whole and split."""
    decoded = decode_lines(lines.where(F.col("linha") == 1))
    return decoded.select(
        "arquivo",
        F.col("texto").alias("cabecalho"),
        split_fields("texto").alias("campos"),
    )


# Type rules of the inference pass, tried from the narrowest: whole numbers
# that fit an int, then a bigint, then decimal numbers as double.
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_field_types(parsed: DataFrame, columns: list[str]) -> dict[str, str]:
    """Narrowest of int, bigint, double or string that holds every non-null
    value of each column, decided by one aggregation over all rows."""
    checks = []
    for c in columns:
        v = F.col(c)
        as_int = v.rlike(_INTEGER) & v.try_cast("int").isNotNull()
        as_long = v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()
        as_double = v.rlike(_DECIMAL) & v.try_cast("double").isNotNull()
        for kind, test in (("int", as_int), ("bigint", as_long), ("double", as_double)):
            checks.append(
                F.coalesce(F.min(F.when(v.isNotNull(), test)), F.lit(False)).alias(f"{c}__{kind}")
            )
    verdict = parsed.agg(*checks).first().asDict()
    types = {}
    for c in columns:
        types[c] = next(
            (k for k in ("int", "bigint", "double") if verdict[f"{c}__{k}"]), "string"
        )
    return types


def read_inferred(lines: DataFrame) -> DataFrame:
    """Parse export lines and type each field by what all its values hold.

    This is the behaviour of a CSV read with schema inference: one extra pass
    decides the types, then the fields are cast ('0139' becomes 139, '600,00'
    stays text).
    """
    parsed = read_payments(lines)
    types = infer_field_types(parsed, EXPORT_FIELDS)
    return parsed.select(
        "arquivo",
        "linha",
        *[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()],
    )
