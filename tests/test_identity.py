"""Identity resolution against a union-find over the same rows."""

import os

import pytest

from repasse import operators as op
from repasse import queries as q


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def expected(rows):
    edges = set()
    for cpf, nome, nis in rows:
        if nis is not None and len(nis) == 11 and nis.isascii() and nis.isdigit() and nis != "0" * 11:
            edges.add((("p", cpf, nome), ("n", int(nis))))
    find = union_find(edges)
    comp_min, members = {}, {}
    for p, n in edges:
        root = find(p)
        comp_min[root] = min(comp_min.get(root, n[1]), n[1])
        members.setdefault(root, set()).add(p)
    out = set()
    for root, people in members.items():
        for p in people:
            out.add((p[1], p[2], comp_min[root], len(people)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = [
        (r.cpf_favorecido, r.nome_favorecido, r.nis_favorecido)
        for r in q.cleaned(spark, data_dir).select("cpf_favorecido", "nome_favorecido", "nis_favorecido").collect()
    ]
    got = {tuple(r) for r in q.beneficiary_identity_resolution(spark, data_dir).collect()}
    assert got == expected(rows)


def test_long_chain_resolves_to_one_identity(spark):
    # A made-up chain: person i shares id i with person i-1 and id i+1 with
    # person i+1, so labels must travel the whole chain.
    rows = []
    for i in range(40):
        nis_a = f"{10000000000 + i:011d}"
        nis_b = f"{10000000000 + i + 1:011d}"
        rows.append(("***.000.000-**", f"PESSOA {i}", nis_a))
        rows.append(("***.000.000-**", f"PESSOA {i}", nis_b))
    df = spark.createDataFrame(rows, "cpf_favorecido string, nome_favorecido string, nis_favorecido string")
    got = op.beneficiary_identity_resolution(df).collect()
    assert len(got) == 40
    assert {r.componente for r in got} == {10000000000}
    assert {r.tamanho for r in got} == {40}
