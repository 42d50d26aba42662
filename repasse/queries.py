"""Jobs over the program's stored tables.

Each job takes a session and the folder holding the tables
(``payments``, ``export_lines``, ``municipalities``,
``benefit_status_events``, ``audit_findings``, one Parquet file each) and
returns the result DataFrame.  Jobs that keep tables (loads, status tables,
models, streams) write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repasse import operators as op
from repasse.models import  clusters, forecast
from repasse.operators.cleaning import with_amount_point, with_money, with_period_month, with_period_year
from repasse.plans import ingest, reports, status_tables
from repasse.schema import CLEAN_COLUMNS, PAYMENTS_SCHEMA, STATUS_EVENTS_SCHEMA
from repasse.sources import export_lines as lines_src
from repasse.sources.tables import read_table
from repasse.storage import new_table_path
from repasse.streaming.payment_ingest import start_payment_ingest
from repasse.streaming.sources import stream_parquet
from repasse.streaming.state_totals import read_state_totals, start_state_totals
from repasse.streaming.status_counts import read_counts, start_status_counts


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split payment table as stored."""
    return read_table(spark, data_dir, "payments")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments with ``arquivo`` and ``linha`` kept in front."""
    return op.clean_payments(payments(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned payment table without the line key."""
    return clean_lines(spark, data_dir).select(*CLEAN_COLUMNS)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipalities")


def status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benefit_status_events")


def default_beneficiary(clean: DataFrame) -> tuple[str, str]:
    """The beneficiary with the largest total (ties by CPF, name), used when
    a person-level job is run without naming one."""
    return op.largest_beneficiary(clean)


# Sources and cleaning steps ----------------------------------------------


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed into arquivo, linha and the nine text fields (header and blank lines give no row)."""
    return lines_src.read_payments(export_lines(spark, data_dir))


def read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed with each field typed by what all its values hold (int, bigint, double or text)."""
    return lines_src.read_inferred(export_lines(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments table with the three renames of the modular scheme; values and order unchanged."""
    return op.rename_columns(payments(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export file and header field: position, text, normalized name and whether the name is usable."""
    return op.normalize_export_headers(export_lines(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments rows without a null in any column (empty text counts as a value)."""
    return op.drop_incomplete(payments(spark, data_dir))


def decimal_comma_to_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payments row's amount text beside the same text with commas turned into points."""
    return with_amount_point(payments(spark, data_dir))


def to_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payments row's amount text beside its parsed decimal(10,2) value (null when invalid)."""
    return with_money(payments(spark, data_dir))


def period_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payments row's accounting month beside its first four characters."""
    return with_period_year(payments(spark, data_dir))


def period_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payments row's accounting month beside its characters five and six."""
    return with_period_month(payments(spark, data_dir))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned payment table (eleven columns, copies and invalid amounts kept)."""
    return cleaned(spark, data_dir)


def clean_payments_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat-scheme cleaning: the nine fields under their own names, amounts parsed."""
    return op.clean_payments_flat(payments(spark, data_dir))


def dedup_redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments table with one row per (arquivo, linha)."""
    return op.dedup_lines(payments(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the cleaned table."""
    return op.preview(cleaned(spark, data_dir), 5)


# Overall, state and beneficiary reports ------------------------------------


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall amount paid and mean instalment, to two places."""
    return op.global_kpis(cleaned(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean instalment at six places."""
    return op.global_mean(cleaned(spark, data_dir))


def totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount paid per state value, largest first."""
    return op.totals_by_state(cleaned(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states that received the most money."""
    return op.top_states(cleaned(spark, data_dir), 10)


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean instalment per accounting year and month, oldest first."""
    return op.monthly_average(cleaned(spark, data_dir))


def beneficiary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beneficiary's total and counted instalments, largest total first."""
    return op.beneficiary_ranking(cleaned(spark, data_dir))


def top_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten beneficiaries with the largest totals."""
    return op.top_beneficiaries(cleaned(spark, data_dir), 10)


def chosen_beneficiary(clean: DataFrame, cpf: str | None, nome: str | None) -> tuple[str, str]:
    """The person asked for, or the one with the largest total when none is."""
    if (cpf is None) != (nome is None):
        raise ValueError("a beneficiary is known by cpf and nome together; give both or neither")
    return default_beneficiary(clean) if cpf is None else (cpf, nome)


def filter_beneficiary(
    spark: SparkSession, data_dir: str, cpf: str | None = None, nome: str | None = None
) -> DataFrame:
    """The cleaned rows of one beneficiary (by default the one with the largest total)."""
    clean = cleaned(spark, data_dir)
    person = chosen_beneficiary(clean, cpf, nome)
    return op.filter_beneficiary(clean, *person)


def beneficiary_history(
    spark: SparkSession, data_dir: str, cpf: str | None = None, nome: str | None = None
) -> DataFrame:
    """One beneficiary's instalments in time order (by default the one with the largest total)."""
    clean = cleaned(spark, data_dir)
    person = chosen_beneficiary(clean, cpf, nome)
    return op.beneficiary_history(clean, *person)


def beneficiary_summary(
    spark: SparkSession, data_dir: str, cpf: str | None = None, nome: str | None = None
) -> DataFrame:
    """Instalments, total and mean of one beneficiary (by default the one with the largest total)."""
    clean = cleaned(spark, data_dir)
    person = chosen_beneficiary(clean, cpf, nome)
    return op.beneficiary_summary(clean, *person)


def top_beneficiaries_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest beneficiaries within each state, numbered."""
    return op.top_beneficiaries_by_state(cleaned(spark, data_dir), 10)


def beneficiary_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each beneficiary's amount per valid month and running total."""
    return op.beneficiary_running_totals(cleaned(spark, data_dir))


def beneficiary_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each beneficiary's span of months paid and months without payment inside it."""
    return op.beneficiary_payment_gaps(cleaned(spark, data_dir))


def beneficiary_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid month: beneficiaries paid, entering and leaving the payroll."""
    return op.beneficiary_entries_exits(cleaned(spark, data_dir))


def beneficiary_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiaries linked through shared usable social ids, grouped into identities."""
    return op.beneficiary_identity_resolution(cleaned(spark, data_dir))


# Monthly and distribution reports -------------------------------------------


def monthly_kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments, total, mean and distinct beneficiaries per accounting month and state."""
    return op.monthly_kpis_by_state(cleaned(spark, data_dir))


def month_over_month_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's monthly total beside the previous calendar month's and the change."""
    return op.month_over_month_by_state(cleaned(spark, data_dir))


def state_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state, one column per month of 2023 and 2024 with its total."""
    return op.state_month_pivot(cleaned(spark, data_dir))


def retroactive_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, amount and beneficiaries by months of lag between reference and accounting month."""
    return op.retroactive_payments_summary(cleaned(spark, data_dir))


def reference_month_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accounting month, rows, amount and beneficiaries by the reference
    month they settle."""
    return op.reference_month_backlog(cleaned(spark, data_dir))


def amount_distribution_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of amounts per state in bands of 100."""
    return op.amount_distribution_by_state(cleaned(spark, data_dir))


def exact_median_amount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null amounts and their lower median per state."""
    return op.exact_median_amount_by_state(cleaned(spark, data_dir))


def approx_amount_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per state."""
    return op.approx_amount_quantiles_by_state(cleaned(spark, data_dir))


def approx_distinct_beneficiaries_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct beneficiaries per state from a HyperLogLog sketch."""
    return op.approx_distinct_beneficiaries_by_state(cleaned(spark, data_dir))


def approx_top_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten beneficiaries with the largest totals, totals as doubles."""
    return op.approx_top_beneficiaries(cleaned(spark, data_dir), 10)


def payment_concentration_gini_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of beneficiary totals within each state."""
    return op.payment_concentration_gini_by_state(cleaned(spark, data_dir))


def audit_sample_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed 1% Bernoulli sample of distinct clean payment lines, with their state."""
    return op.audit_sample_by_state(clean_lines(spark, data_dir), 0.01)


def entry_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the beneficiaries first paid in each month, how many are paid again months later."""
    return op.entry_cohort_retention(cleaned(spark, data_dir))


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reversal with the instalment it cancels, if any."""
    return op.match_reversals(clean_lines(spark, data_dir))


# Municipalities ---------------------------------------------------------------


def totals_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, amount and beneficiaries per municipality code with the official name and state."""
    return op.totals_by_municipality(cleaned(spark, data_dir), municipalities(spark, data_dir))


def per_capita_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount per inhabitant and beneficiaries per thousand for municipalities with a population."""
    return op.per_capita_by_municipality(cleaned(spark, data_dir), municipalities(spark, data_dir))


def unknown_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid municipality codes missing from the reference list, with rows and amount."""
    return op.unknown_municipality_codes(cleaned(spark, data_dir), municipalities(spark, data_dir))


def municipality_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment municipality names differing from the official name, and whether only accents, case or spaces differ."""
    return op.municipality_name_mismatch(cleaned(spark, data_dir), municipalities(spark, data_dir))


def beneficiary_municipality_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiaries paid in two or more municipality codes, one row per code
    with the first and last month paid there."""
    return op.beneficiary_municipality_moves(cleaned(spark, data_dir))


def totals_rollup_state_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per municipality, per state and overall, labelled by level."""
    return op.totals_rollup_state_municipality(cleaned(spark, data_dir))


# Data quality ---------------------------------------------------------------------


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export field: rows, nulls, blanks, format breaks and distinct values."""
    return op.field_quality_profile(payments(spark, data_dir))


def late_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines published in a file of another month than their accounting month."""
    return op.late_file_rows(payments(spark, data_dir))


def duplicate_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social ids paid more than once for the same accounting and reference month."""
    return op.duplicate_payment_suspects(clean_lines(spark, data_dir))


def nis_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social ids seen under two or more beneficiaries."""
    return op.nis_identity_conflicts(cleaned(spark, data_dir))


def irregular_amount_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money paid irregularly in each state, estimated from the audits."""
    return op.irregular_amount_estimate(clean_lines(spark, data_dir), read_table(spark, data_dir, "audit_findings"))


def repair_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment line's social id, masked CPF and name, recovered from the person's other lines."""
    return op.repair_beneficiaries(payments(spark, data_dir))


def overlapping_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of export files that share lines, and how much of the smaller one."""
    return op.overlapping_export_files(payments(spark, data_dir).unionByName(read_payments(spark, data_dir)))


def validate_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: its header line and whether it names the nine expected fields."""
    return op.validate_export_headers(export_lines(spark, data_dir))


def export_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, blank, data, short, long and complete lines, and the header verdict."""
    return op.export_file_reconciliation(export_lines(spark, data_dir))


# Benefit status -------------------------------------------------------------------


def benefit_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validity interval per distinct status event, written as a history
    table and returned as stored."""
    return status_tables.write_status_history(
        status_events(spark, data_dir), new_table_path(spark, "status_history")
    )


def month_end_status_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses at each month's end as known then and as known now."""
    return op.month_end_status_restated(status_events(spark, data_dir))


def status_duration_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long benefits stay blocked, suspended or cancelled, per state."""
    return op.status_duration_by_state(status_events(spark, data_dir), clean_lines(spark, data_dir))


def unpaid_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months never paid to a social id whose benefit was active."""
    return op.unpaid_active_months(payments(spark, data_dir), status_events(spark, data_dir))


# Jobs that keep tables -----------------------------------------------------


def _report(spark: SparkSession, job) -> DataFrame:

    report = job()
    report.write(new_table_path(spark, "reports"))
    return report.main


def modular_payment_report(
    spark: SparkSession, data_dir: str, cpf: str | None = None, nome: str | None = None
) -> DataFrame:
    """The modular job: returns the cleaned table and writes overall figures,
    the top ten beneficiaries and the history and summary of the
    beneficiary with the largest total."""
    raw = payments(spark, data_dir)
    return _report(spark, lambda: reports.modular_payment_report(raw, cpf, nome))


def state_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI job: names normalized, flat cleaning; returns the top ten states and writes its side reports."""
    return _report(spark, lambda: reports.state_kpi_report(payments(spark, data_dir)))


def exploratory_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory job: flat cleaning; returns all state totals and writes its side reports."""
    return _report(spark, lambda: reports.exploratory_kpi_report(payments(spark, data_dir)))


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export lines into a fresh cleaned table partitioned by month (rejects and incomplete lines quarantined) and returns it."""
    table = new_table_path(spark, "clean_payments")
    quarantine = new_table_path(spark, "quarantine")
    return ingest.ingest_export_files(export_lines(spark, data_dir), table, quarantine).loaded


def backfill_month(spark: SparkSession, data_dir: str, mes: str = "202406") -> DataFrame:
    """Builds a cleaned table, rebuilds month ``mes`` from all files and
    returns that month as stored."""
    table = new_table_path(spark, "clean_payments")
    raw = payments(spark, data_dir)
    ingest.build_clean_table(raw, table)
    return ingest.backfill_month(raw, table, mes)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment lines failing validation, with the first failed rule, written as a quarantine table."""
    path = new_table_path(spark, "quarantine")
    op.quarantine_bad_rows(payments(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def benefit_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events in two overlapping batches (arrivals before 2024,
    then all events) into a fresh current-status table."""
    path = new_table_path(spark, "status_current")
    events = status_events(spark, data_dir)
    status_tables.merge_status_events(events.where(F.col("recebido_em") < F.lit("2024-01-01").cast("timestamp")), path)
    table = status_tables.merge_status_events(events, path)
    return table.select("nis", "situacao", "motivo", "ocorrido_em", "evento_id")


# Streams ---------------------------------------------------------------------


def _table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the payments table into a fresh cleaned table (one row per
    line) and returns it."""
    table = new_table_path(spark, "stream_clean_payments")
    stream = stream_parquet(spark, _table_file(data_dir, "payments"), PAYMENTS_SCHEMA)
    start_payment_ingest(stream, table, new_table_path(spark, "stream_checkpoints")).awaitTermination()
    return ingest.read_clean_table(spark, table)


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the payments table through running state totals and returns
    the final totals."""
    table = new_table_path(spark, "stream_state_totals")
    stream = stream_parquet(spark, _table_file(data_dir, "payments"), PAYMENTS_SCHEMA)
    start_state_totals(stream, table, new_table_path(spark, "stream_checkpoints")).awaitTermination()
    return read_state_totals(spark, table)


def stream_status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the status events through daily counts per status (late
    events to a side table) and returns the final counts."""
    base = new_table_path(spark, "stream_status_counts")
    stream = stream_parquet(spark, _table_file(data_dir, "benefit_status_events"), STATUS_EVENTS_SCHEMA)
    start_status_counts(
        stream, f"{base}/events", f"{base}/counts", f"{base}/late", f"{base}/checkpoint"
    ).awaitTermination()
    return read_counts(spark, f"{base}/counts")


# Models ------------------------------------------------------------------------


def monthly_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast totals per state for the three months after the last month paid."""
    return forecast.monthly_total_forecast(cleaned(spark, data_dir), horizon=3)


def municipality_payment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities grouped by payment profile with k-means."""
    return clusters.municipality_payment_clusters(cleaned(spark, data_dir), municipalities(spark, data_dir))
