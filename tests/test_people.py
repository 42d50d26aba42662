"""Recovered beneficiaries, audit estimates and overlapping files against DuckDB and made-up lines."""

import os
from collections import Counter, defaultdict

import pytest

from repasse import operators as op
from repasse import queries as q
from repasse.operators.audits import IRREGULAR_AMOUNT_ESTIMATE_SQL
from repasse.operators.cleaning import with_clean
from repasse.operators.people import REPAIR_BENEFICIARIES_SQL
from repasse.schema import EXPORT_FIELDS
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
@pytest.mark.parametrize(
    "job,sql",
    [
        (q.repair_beneficiaries, REPAIR_BENEFICIARIES_SQL),
        (q.irregular_amount_estimate, with_clean(IRREGULAR_AMOUNT_ESTIMATE_SQL)),
    ],
    ids=["repair_beneficiaries", "irregular_amount_estimate"],
)
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = rows_of_spark(job(spark, data_dir))
    assert got
    assert_same_rows(got, rows_of_duck(duck(data_dir), sql))


def test_missing_fields_come_from_the_same_person(spark):
    # Made-up people; each line is id, masked CPF, name and what they become.
    ana, joao = "00000000001", "00000000002"
    lines = [
        ((ana, "c1", "ANA  SÁ"), (ana, "c1", "ANA SA")),
        ((ana, "c1", "ANA SA"), (ana, "c1", "ANA SA")),
        ((None, " c1", "ana sa "), (ana, "c1", "ANA SA")),
        (("00000000000", "c1", "ANA SA"), (ana, "c1", "ANA SA")),
        ((ana, "", "ANA SA"), (ana, "c1", "ANA SA")),
        ((ana, "c1", None), (ana, "c1", "ANA SA")),
        ((None, None, "ANA SA "), (None, None, "ANA SA")),
        ((joao, "c2", "JOÃO"), (joao, "c2", "JOÃO")),
        ((joao, "c3", "JOAO"), (joao, "c3", "JOAO")),
        ((joao, None, "JOÃO"), (joao, None, "JOÃO")),
    ]
    # JOÃO is on two lines of his id and JOAO on one, so all take the first spelling.
    lines[8] = (lines[8][0], (joao, "c3", "JOÃO"))
    rows = [("f", k, None, None, None, None, None, cpf, nis, name, None) for k, ((nis, cpf, name), _) in enumerate(lines)]
    raw = spark.createDataFrame(rows + rows[:3], q.PAYMENTS_SCHEMA)
    got = {r.linha: tuple(r)[2:] for r in op.repair_beneficiaries(raw).collect()}
    assert got == {k: want for k, (_, want) in enumerate(lines)}


def overlaps(rows):
    files = defaultdict(Counter)
    for file, _, *fields in set(rows):
        if any(fields):
            files[file][tuple(f or "" for f in fields)] += 1
    size = {f: sum(c.values()) for f, c in files.items()}
    for a in files:
        for b in files:
            common = sum((files[a] & files[b]).values())
            if a < b and common:
                yield a, b, size[a], size[b], common, common / min(size[a], size[b])


def check_overlaps(lines):
    rows = [tuple(r) for r in lines.select("arquivo", "linha", *EXPORT_FIELDS).collect()]
    got = sorted(map(tuple, op.overlapping_export_files(lines).collect()))
    assert got == sorted(overlaps(rows))
    return got


@FOLDERS
def test_files_of_stored_lines(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = check_overlaps(q.payments(spark, data_dir).unionByName(q.read_payments(spark, data_dir)))
    assert [tuple(r) for r in sorted(q.overlapping_export_files(spark, data_dir).collect())] == found


def test_a_lot_delivered_again_is_found(spark):
    # Made-up lots: b repeats a and has one line more, c shares one line twice, d only empty lines.
    line = lambda file, n, text: (file, n, text, *[None] * 8)
    rows = [line("a", n, t) for n, t in enumerate("xxyz")] + [line("b", n, t) for n, t in enumerate("zyxxw")]
    rows += [line("c", n, t) for n, t in enumerate("xxx")] + [line("d", n, t) for n, t in enumerate(["", None])] + rows[:2]
    got = check_overlaps(spark.createDataFrame(rows, q.PAYMENTS_SCHEMA))
    assert ("a", "b", 4, 5, 4, 1.0) in got and len(got) == 3
