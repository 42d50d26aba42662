"""Output column types of the main jobs."""

import os

import pytest

from repasse import queries as q

EXPECTED = {
    "global_kpis": [("total_pago", "decimal(21,2)"), ("media_pagamento", "decimal(11,2)")],
    "global_mean": [("media_geral", "decimal(14,6)")],
    "totals_by_state": [("uf", "string"), ("total_pago", "decimal(20,2)")],
    "beneficiary_ranking": [
        ("cpf_favorecido", "string"), ("nome_favorecido", "string"),
        ("valor_total_acumulado", "decimal(20,2)"), ("quantidade_parcelas", "bigint"),
    ],
    "beneficiary_summary": [
        ("quantidade_parcelas", "bigint"), ("total_recebido", "decimal(20,2)"),
        ("valor_medio_parcela", "decimal(14,6)"),
    ],
    "monthly_average": [("ano_competencia", "string"), ("mes_competencia", "string"), ("media_pagamento", "decimal(11,2)")],
    "monthly_kpis_by_state": [
        ("data_competencia", "string"), ("uf", "string"), ("parcelas", "bigint"),
        ("total", "decimal(20,2)"), ("media", "decimal(14,6)"), ("beneficiarios", "bigint"),
    ],
    "exact_median_amount_by_state": [("uf", "string"), ("parcelas_validas", "bigint"), ("mediana", "decimal(10,2)")],
    "approx_amount_quantiles_by_state": [
        ("uf", "string"), ("p50", "decimal(10,2)"), ("p90", "decimal(10,2)"), ("p99", "decimal(10,2)"),
    ],
    "top_beneficiaries_by_state": [
        ("uf", "string"), ("posicao", "int"), ("cpf_favorecido", "string"), ("nome_favorecido", "string"),
        ("total", "decimal(20,2)"), ("parcelas", "bigint"),
    ],
    "retroactive_payments_summary": [
        ("meses_atraso", "int"), ("parcelas", "bigint"), ("total", "decimal(20,2)"), ("beneficiarios", "bigint"),
    ],
    "normalize_headers": [
        ("arquivo", "string"), ("posicao", "int"), ("cabecalho", "string"),
        ("nome_normalizado", "string"), ("valido", "boolean"),
    ],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_types(spark, data_root, name):
    df = getattr(q, name)(spark, os.path.join(data_root, "sf0.001"))
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    norm = {"integer": "int", "long": "bigint"}
    assert [(n, norm.get(t, t)) for n, t in got] == EXPECTED[name]
