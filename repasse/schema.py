"""Column names, mappings and fixed values of the payment exports."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine fields of an export line, in file order, under the names the split
# payment table uses (the header names normalized).
EXPORT_FIELDS = [
    "mes_competencia",
    "mes_referencia",
    "uf",
    "codigo_municipio_siafi",
    "nome_municipio",
    "cpf_favorecido",
    "nis_favorecido",
    "nome_favorecido",
    "valor_parcela",
]

# Header line of an export file as published (Latin-1 text).
EXPORT_HEADERS = [
    "MÊS COMPETÊNCIA",
    "MÊS REFERÊNCIA",
    "UF",
    "CÓDIGO MUNICÍPIO SIAFI",
    "NOME MUNICÍPIO",
    "CPF FAVORECIDO",
    "NIS FAVORECIDO",
    "NOME FAVORECIDO",
    "VALOR PARCELA",
]

LINE_KEY = ["arquivo", "linha"]

# Renames from the split-table names to the modular scheme of the cleaned table.
MODULAR_NAMES = {
    "mes_competencia": "data_competencia",
    "mes_referencia": "data_referencia",
    "codigo_municipio_siafi": "codigo_municipio",
}

MODULAR_FIELDS = [MODULAR_NAMES.get(c, c) for c in EXPORT_FIELDS]

# Columns of the cleaned payment table.
CLEAN_COLUMNS = MODULAR_FIELDS + ["ano_competencia", "mes_competencia"]

BENEFICIARY = ["cpf_favorecido", "nome_favorecido"]

# The 27 state codes.
STATE_CODES = [
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
]

# Benefit statuses under which a payment should not be made.
BLOCKING_STATUSES = ["BLOQUEADO", "SUSPENSO", "CANCELADO"]

PAYMENTS_SCHEMA = StructType(
    [StructField("arquivo", StringType()), StructField("linha", LongType())]
    + [StructField(c, StringType()) for c in EXPORT_FIELDS]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("arquivo", StringType()),
        StructField("linha", LongType()),
        StructField("conteudo", BinaryType()),
    ]
)

MUNICIPALITIES_SCHEMA = StructType(
    [
        StructField("codigo_siafi", StringType()),
        StructField("codigo_ibge", LongType()),
        StructField("nome", StringType()),
        StructField("uf", StringType()),
        StructField("populacao", LongType()),
    ]
)

STATUS_EVENTS_SCHEMA = StructType(
    [
        StructField("evento_id", LongType()),
        StructField("nis", LongType()),
        StructField("situacao", StringType()),
        StructField("motivo", StringType()),
        StructField("origem", StringType()),
        StructField("ocorrido_em", TimestampType()),
        StructField("recebido_em", TimestampType()),
    ]
)

AUDIT_FINDINGS_SCHEMA = StructType(
    [
        StructField("achado_id", LongType()),
        StructField("arquivo", StringType()),
        StructField("linha", LongType()),
        StructField("irregular", IntegerType()),
        StructField("auditado_em", TimestampType()),
        StructField("auditor", StringType()),
    ]
)

# Schemas of the stored tables, so reads skip schema discovery.
TABLE_SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "municipalities": MUNICIPALITIES_SCHEMA,
    "benefit_status_events": STATUS_EVENTS_SCHEMA,
    "audit_findings": AUDIT_FINDINGS_SCHEMA,
}
