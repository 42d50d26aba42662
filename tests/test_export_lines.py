"""Raw export lines: the Spark parser and file checks against a plain Python
reading of the same bytes."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from repasse import queries as q

FOLDERS = ["sf0.01", "odd"]


def split_line(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f or None)
    return out


def decoded_lines(data_dir):
    table = pq.read_table(os.path.join(data_dir, "export_lines.parquet")).to_pylist()
    for row in table:
        text = row["conteudo"].decode("iso-8859-1")
        if text.endswith("\r"):
            text = text[:-1]
        yield row["arquivo"], row["linha"], text


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_payments_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = []
    for arquivo, linha, text in decoded_lines(data_dir):
        if linha == 1 or text == "":
            continue
        fields = (split_line(text) + [None] * 9)[:9]
        want.append((arquivo, linha, *fields))
    got = [tuple(r) for r in q.read_payments(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def python_headers(data_dir):
    return {a: t for a, n, t in decoded_lines(data_dir) if n == 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_reconciliation_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    accepted = {r.arquivo: r.aceito for r in q.validate_export_headers(spark, data_dir).collect()}
    c = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for a, n, text in decoded_lines(data_dir):
        s = c[a]
        s[0] += 1
        if n == 1:
            continue
        if text == "":
            s[1] += 1
            continue
        fields = split_line(text)
        s[2] += 1
        s[3] += len(fields) < 9
        s[4] += len(fields) > 9
        s[5] += all(f is not None for f in (fields + [None] * 9)[:9])
    want = {(a, *v, accepted[a]) for a, v in c.items()}
    got = {tuple(r) for r in q.export_file_reconciliation(spark, data_dir).collect()}
    assert got == want
    for r in got:
        assert r[1] == 1 + r[2] + r[3]
        assert r[6] <= r[3] - r[4]


def test_read_inferred_types_fields(spark, data_root):
    df = q.read_inferred(spark, os.path.join(data_root, "sf0.01"))
    types = dict(df.dtypes)
    assert types["valor_parcela"] == "string"
    assert types["uf"] == "string"
    assert df.count() == q.read_payments(spark, os.path.join(data_root, "sf0.01")).count()
