"""The three report jobs: modular, standalone KPI and exploratory.

Each cleans the payments once, keeps the cleaned rows as a Parquet table
under the storage root and computes every report from that table, so the raw
input is read once per job instead of once per report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from repasse import operators as op
from repasse.plans.tables import persist_table
from repasse.schema import CLEAN_COLUMNS
from repasse.storage import new_table_path


@dataclass
class Report:
    """A job's main result and its side reports, all lazy DataFrames."""

    main: DataFrame
    side: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, path: str) -> None:
        """Write every side report as ``<path>/<name>`` (Parquet).

        The reports are independent small jobs over the same persisted
        table; they are submitted from separate threads so Spark runs them
        concurrently instead of leaving executors idle between them.
        """
        if not self.side:
            return
        with ThreadPoolExecutor(max_workers=len(self.side)) as pool:
            futures = [
                pool.submit(df.write.parquet, f"{path}/{name}")
                for name, df in self.side.items()
            ]
            for f in futures:
                f.result()


def modular_payment_report(payments: DataFrame, cpf: str | None = None, nome: str | None = None) -> Report:
    """Clean the export, then overall figures, the top ten beneficiaries and
    the history and summary of one person (by default the beneficiary with
    the largest total).  The main result is the cleaned table itself (copies
    and null amounts kept)."""
    if (cpf is None) != (nome is None):
        raise ValueError("a beneficiary is known by cpf and nome together; give both or neither")
    spark = payments.sparkSession
    clean = persist_table(op.clean_payments(payments).select(*CLEAN_COLUMNS), new_table_path(spark, "clean"))
    if cpf is None:
        cpf, nome = op.largest_beneficiary(clean)
    return Report(
        main=clean,
        side={
            "global_kpis": op.global_kpis(clean),
            "top_beneficiaries": op.top_beneficiaries(clean, 10),
            "beneficiary_history": op.beneficiary_history(clean, cpf, nome),
            "beneficiary_summary": op.beneficiary_summary(clean, cpf, nome),
        },
    )


def state_kpi_report(payments: DataFrame) -> Report:
    """Normalize column names (stopping on empty or repeated names), clean in
    the flat scheme, then the ten states that received most as the main
    result, with overall figures, all state totals, the top thirty
    beneficiaries, the mean and a preview as side reports."""
    spark = payments.sparkSession
    normalized = op.normalize_headers(payments)
    clean = persist_table(op.clean_payments_flat(normalized), new_table_path(spark, "clean_flat"))
    return Report(
        main=op.top_states(clean, 10),
        side={
            "global_kpis": op.global_kpis(clean),
            "totals_by_state": op.totals_by_state(clean),
            "top_beneficiaries": op.top_beneficiaries(clean, 30),
            "global_mean": op.global_mean(clean),
            "preview": op.preview(clean, 5),
        },
    )


def exploratory_kpi_report(payments: DataFrame) -> Report:
    """Flat cleaning without name normalization; all state totals as the main
    result, with overall figures, the top thirty beneficiaries, the mean and
    the top ten states as side reports."""
    spark = payments.sparkSession
    clean = persist_table(op.clean_payments_flat(payments), new_table_path(spark, "clean_flat"))
    return Report(
        main=op.totals_by_state(clean),
        side={
            "global_kpis": op.global_kpis(clean),
            "top_beneficiaries": op.top_beneficiaries(clean, 30),
            "global_mean": op.global_mean(clean),
            "top_states": op.top_states(clean, 10),
        },
    )
