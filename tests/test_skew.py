"""A key holding a third of all rows: results stay whole and exact."""

from collections import defaultdict
from decimal import Decimal

import pytest

from repasse import operators as op
from repasse.schema import PAYMENTS_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up payments: one placeholder social id and one municipality hold a
    # third of the rows; one line is delivered twice.
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        nis = "00000000000" if hot else f"{12000000000 + i // 4:011d}"
        code = "7107" if hot else f"{1000 + i % 50:04d}"
        month = f"2024{1 + i % 12:02d}"
        rows.append(
            (f"pgto_{month}_lote000.csv", i + 2, month, month, "SP", code, "CIDADE",
             f"***.{i % 7:03d}.000-**", nis, f"PESSOA {i % 97}", f"{600 + i % 5},00")
        )
    rows.append(rows[0])
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA).repartition(6)


def test_duplicate_suspects_with_a_hot_placeholder_id(skewed):
    clean_lines = op.clean_payments(skewed)
    got = {(r.nis_favorecido, r.data_competencia): (r.parcelas, r.total)
           for r in op.duplicate_payment_suspects(clean_lines).collect()}
    lines = {}
    for r in skewed.collect():
        lines[(r.arquivo, r.linha)] = r
    groups = defaultdict(list)
    for r in lines.values():
        groups[(r.nis_favorecido, r.mes_competencia)].append(Decimal(r.valor_parcela.replace(",", ".")))
    want = {k: (len(v), sum(v)) for k, v in groups.items() if len(v) >= 2}
    assert got == want


def test_identity_conflicts_and_municipality_totals_with_hot_keys(skewed):
    clean = op.clean_payments(skewed)
    conflicts = {r.nis_favorecido: (r.beneficiarios, r.linhas) for r in op.nis_identity_conflicts(clean).collect()}
    rows = skewed.collect()
    hot = [r for r in rows if r.nis_favorecido == "00000000000"]
    assert conflicts["00000000000"] == (len({(r.cpf_favorecido, r.nome_favorecido) for r in hot}), len(hot))
    per_code = {r.codigo_municipio: r.parcelas for r in op.totals_rollup_state_municipality(clean).collect()
                if r.nivel == "municipio"}
    assert per_code["7107"] == sum(1 for r in rows if r.codigo_municipio_siafi == "7107")
    ranking = op.top_beneficiaries_by_state(clean, 10).collect()
    assert [r.posicao for r in ranking] == list(range(1, 11))
