"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame."""

from repasse.operators.audits import irregular_amount_estimate
from repasse.operators.beneficiaries import (
    beneficiary_entries_exits,
    beneficiary_history,
    beneficiary_payment_gaps,
    beneficiary_ranking,
    beneficiary_running_totals,
    beneficiary_summary,
    filter_beneficiary,
    largest_beneficiary,
    top_beneficiaries,
    top_beneficiaries_by_state,
)
from repasse.operators.cleaning import (
    clean_payments,
    clean_payments_flat,
    dedup_lines,
    drop_incomplete,
    normalize_headers,
    rename_columns,
)
from repasse.operators.cohorts import entry_cohort_retention
from repasse.operators.distribution import (
    amount_distribution_by_state,
    approx_amount_quantiles_by_state,
    approx_distinct_beneficiaries_by_state,
    approx_top_beneficiaries,
    audit_sample_by_state,
    exact_median_amount_by_state,
    payment_concentration_gini_by_state,
)
from repasse.operators.exports import (
    export_file_reconciliation,
    normalize_export_headers,
    overlapping_export_files,
    validate_export_headers,
)
from repasse.operators.geography import (
    beneficiary_municipality_moves,
    municipality_name_mismatch,
    per_capita_by_municipality,
    totals_by_municipality,
    totals_rollup_state_municipality,
    unknown_municipality_codes,
)
from repasse.operators.identity import beneficiary_identity_resolution
from repasse.operators.integrity import integrity_review_list
from repasse.operators.people import repair_beneficiaries
from repasse.operators.quality import (
    duplicate_payment_suspects,
    field_quality_profile,
    late_file_rows,
    nis_identity_conflicts,
    quarantine_bad_rows,
)
from repasse.operators.reports import (
    global_kpis,
    global_mean,
    monthly_average,
    preview,
    top_states,
    totals_by_state,
)
from repasse.operators.reversals import match_reversals
from repasse.operators.status_periods import (
    month_end_status_restated,
    status_duration_by_state,
    unpaid_active_months,
)
from repasse.operators.timeseries import (
    month_over_month_by_state,
    monthly_kpis_by_state,
    reference_month_backlog,
    retroactive_payments_summary,
    state_month_pivot,
)

__all__ = [name for name in dir() if not name.startswith("_")]
