"""Export CSV files with columns in any order; all contents are made up for the tests."""

import gzip
import tempfile

import pytest

from repasse.schema import EXPORT_FIELDS, EXPORT_HEADERS
from repasse.sources import read_export_files

ROW = ["202301", "202301", " SP", "0139", "SÃO JOÃO", "***.1", "00000000001", 'ANA "A" ; B', "600,00"]


def write(folder, name, order, rows, headers=EXPORT_HEADERS):
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if set(v) & set(';"') else v
    lines = [";".join(quoted(fields[i]) for i in order) for fields in [headers, *rows]]
    opened = gzip.open if name.endswith(".gz") else open
    with opened(f"{folder}/{name}", "wb") as fh:
        fh.write(("\n".join(lines) + "\n").encode("iso-8859-1"))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_each_file_has_its_own_order(spark, folder):
    backwards = list(range(9))[::-1]
    write(folder, "a +b.csv", range(9), [ROW, ROW])
    write(folder, "b.csv", backwards, [ROW])
    write(folder, "c.csv", range(9), [ROW])
    write(folder, "d.csv.gz", backwards, [ROW])
    write(folder, "e.csv", [9, *backwards], [[*ROW, "more"]], [*EXPORT_HEADERS, "OUTRA"])
    write(folder, "f.csv", backwards, [])
    df = read_export_files(spark, folder)
    assert df.columns == ["arquivo", *EXPORT_FIELDS]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(f, *ROW) for f in ("a +b.csv", "a +b.csv", "b.csv", "c.csv", "d.csv.gz", "e.csv")]
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert scans == 3


@pytest.mark.parametrize("headers", [EXPORT_HEADERS[:8] + ["OUTRA"], EXPORT_HEADERS[:8] + ["Uf"], ["X"] + EXPORT_HEADERS[1:]])
def test_a_missing_or_repeated_column_stops_the_job(spark, folder, headers):
    write(folder, "a.csv", range(9), [ROW])
    write(folder, "b.csv", range(9), [ROW], headers)
    with pytest.raises(ValueError, match="b.csv: missing"):
        read_export_files(spark, folder)
