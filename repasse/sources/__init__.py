"""Readers: stored tables, raw export lines and export CSV files."""

from repasse.sources.csv_files import read_export_csv, read_export_csv_inferred, read_export_files
from repasse.sources.export_lines import (
    decode_lines,
    header_fields,
    infer_field_types,
    read_inferred,
    read_payments,
    split_fields,
)
from repasse.sources.tables import read_table

__all__ = [
    "decode_lines",
    "header_fields",
    "infer_field_types",
    "read_export_csv",
    "read_export_csv_inferred",
    "read_export_files",
    "read_inferred",
    "read_payments",
    "read_table",
    "split_fields",
]
