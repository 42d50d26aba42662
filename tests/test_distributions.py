"""Approximate and sampled results checked against exact brute force."""

import math
import os
from collections import defaultdict

import pytest

from repasse import operators as op
from repasse import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean_rows(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, q.clean_lines(spark, data_dir).collect()


def test_approx_distinct_within_tolerance(spark, clean_rows):
    data_dir, rows = clean_rows
    exact = defaultdict(set)
    for r in rows:
        exact[r.uf].add((r.cpf_favorecido, r.nome_favorecido))
    got = {r.uf: r.beneficiarios_estimados for r in q.approx_distinct_beneficiaries_by_state(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for uf, people in exact.items():
        n = len(people)
        limit = 0.05 * n if n >= 1000 else 50
        assert abs(got[uf] - n) <= limit, (uf, n, got[uf])


def test_approx_quantiles_rank_error(spark, clean_rows):
    data_dir, rows = clean_rows
    values = defaultdict(list)
    for r in rows:
        if r.valor_parcela is not None:
            values[r.uf].append(r.valor_parcela)
    got = {r.uf: r for r in q.approx_amount_quantiles_by_state(spark, data_dir).collect()}
    assert set(got) == set(values)
    for uf, vs in values.items():
        n = len(vs)
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[uf][col]
            assert v in vs
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= qv * n + 0.01 * n
            assert at_or_below >= qv * n - 0.01 * n


def test_approx_top_beneficiaries_bounds(spark, clean_rows):
    data_dir, rows = clean_rows
    totals = defaultdict(lambda: None)
    for r in rows:
        if r.valor_parcela is not None:
            key = (r.cpf_favorecido, r.nome_favorecido)
            totals[key] = (totals[key] or 0) + r.valor_parcela
    ranked = sorted((float(v) for v in totals.values()), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    got = q.approx_top_beneficiaries(spark, data_dir).collect()
    assert len(got) == min(10, len(totals))
    keys = {(r.cpf_favorecido, r.nome_favorecido) for r in got}
    for r in got:
        exact = float(totals[(r.cpf_favorecido, r.nome_favorecido)])
        assert exact >= 0.99 * tenth
        assert math.isclose(r.valor_estimado, exact, rel_tol=0.01)
    for key, v in totals.items():
        if float(v) > 1.01 * tenth:
            assert key in keys


def test_audit_sample_is_a_fixed_bernoulli_draw(spark, clean_rows):
    data_dir, rows = clean_rows
    lines = {}
    for r in rows:
        lines[(r.arquivo, r.linha)] = r.uf
    per_uf = defaultdict(int)
    for uf in lines.values():
        per_uf[uf] += 1
    clean = q.clean_lines(spark, data_dir)
    sample = op.audit_sample_by_state(clean, 0.01, seed=5).collect()
    again = op.audit_sample_by_state(clean.repartition(7), 0.01, seed=5).collect()
    other = op.audit_sample_by_state(clean, 0.01, seed=6).collect()
    assert {tuple(r) for r in sample} == {tuple(r) for r in again}
    assert {tuple(r) for r in sample} != {tuple(r) for r in other}
    assert len({(r.arquivo, r.linha) for r in sample}) == len(sample)
    drawn = defaultdict(int)
    for r in sample:
        assert lines[(r.arquivo, r.linha)] == r.uf
        drawn[r.uf] += 1
    for uf, n in per_uf.items():
        assert abs(drawn[uf] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, (uf, n, drawn[uf])


def test_gini_matches_pairwise_definition(spark):
    # Made-up beneficiaries in two states, with ties and a zero-sum state.
    rows = [
        ("SP", "a", "A", 100.0), ("SP", "b", "B", 300.0), ("SP", "c", "C", 300.0),
        ("SP", "d", "D", 50.0), ("RJ", "e", "E", 10.0), ("RJ", "f", "F", -10.0),
        ("MG", "g", "G", None),
    ]
    df = spark.createDataFrame(rows, "uf string, cpf_favorecido string, nome_favorecido string, v double")
    clean = df.selectExpr("uf", "cpf_favorecido", "nome_favorecido", "cast(v as decimal(10,2)) as valor_parcela")
    got = {r.uf: (r.beneficiarios, r.gini) for r in op.payment_concentration_gini_by_state(clean.repartition(3)).collect()}
    xs = [100.0, 300.0, 300.0, 50.0]
    n, m = len(xs), sum(xs) / len(xs)
    want = sum(abs(a - b) for a in xs for b in xs) / (2 * n * n * m)
    assert got["SP"][0] == 4 and math.isclose(got["SP"][1], want)
    assert got["RJ"] == (2, None)
    assert "MG" not in got
