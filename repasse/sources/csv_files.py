"""Export CSV files on storage: semicolon separated, Latin-1, one header line."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from repasse.functions.text import normalize_column_name
from repasse.schema import EXPORT_FIELDS

# Files whose first line is read at the same time.
OPEN_FILES = 32


def _first_lines(spark: SparkSession, path: str, encoding: str) -> dict[str, str]:
    """The first line of each file, through the file system that Spark reads ``path`` with."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(uri: str) -> tuple[str, str]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        try:
            return file.toString(), reader.readLine() or ""
        finally:
            reader.close()

    with ThreadPoolExecutor(OPEN_FILES) as pool:
        return dict(pool.map(first_line, spark.read.text(path).inputFiles()))


def _checked_order(file: str, header: str, sep: str) -> tuple[str, ...]:
    """The normalized column names of a file; an error unless each export field is there once."""
    names = tuple(normalize_column_name(name) for name in next(csv.reader([header], delimiter=sep), []))
    missing = [c for c in EXPORT_FIELDS if c not in names]
    repeated = [c for c in EXPORT_FIELDS if names.count(c) > 1]
    if missing or repeated:
        raise ValueError(f"unexpected header in {file}: missing {missing}, repeated {repeated}")
    return names


def read_export_files(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read export files as ``arquivo`` (the file's name) and nine text fields.

    Each file's columns are found by their header names, normalized, in any
    order.  A file that lacks one of the nine or has one twice raises an error
    before any data is read; other columns are ignored.  Files with the same
    header order are scanned together, each once.

    Amounts stay text: a decimal schema would read '600,00' as 60000.  Short lines
    get nulls, and an empty field is null.
    """
    files = defaultdict(list)
    for file, header in _first_lines(spark, path, encoding).items():
        files[_checked_order(file, header, sep)].append(file)
    options = {"header": True, "sep": sep, "encoding": encoding, "escape": '"', "enforceSchema": True}
    groups = []
    for names, same_order in files.items():
        columns = [name if name in EXPORT_FIELDS else f"coluna_{at}" for at, name in enumerate(names)]
        schema = StructType([StructField(c, StringType()) for c in columns])
        rows = spark.read.csv(same_order, schema=schema, **options)
        # Spark gives the name as part of a URI, in which '+' stands for itself.
        name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
        groups.append(rows.select(name.alias("arquivo"), *EXPORT_FIELDS))
    if not groups:
        raise ValueError(f"no files in {path}")
    return reduce(DataFrame.union, groups)


def read_export_csv(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1"
) -> DataFrame:
    """The nine text fields of :func:`read_export_files`, without the file's name."""
    return read_export_files(spark, path, sep, encoding).select(*EXPORT_FIELDS)


def read_export_csv_inferred(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read export files with header names and types inferred from all rows.

    This costs a full extra pass over the files and turns codes such as
    '0139' into the number 139; prefer :func:`read_export_csv`.
    """
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep, encoding=encoding)
