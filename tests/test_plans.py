"""Physical plans: pushdown, top-k, no Python in the hot path, bounded
per-group work, and laws between reports."""

import contextlib
import io
import os
from decimal import Decimal

import pytest

from repasse import operators as op
from repasse import queries as q


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_cleaning_pushes_null_filters_into_the_scan(spark, data_dir):
    plan = plan_of(q.clean_payments(spark, data_dir))
    assert "PushedFilters: [IsNotNull(mes_competencia)" in plan
    assert "Python" not in plan


def test_person_filter_reaches_the_scan(spark, data_dir):
    # A made-up masked CPF and name; only the plan is inspected.
    df = op.filter_beneficiary(q.cleaned(spark, data_dir), "***.000.000-**", "X")
    plan = plan_of(df)
    assert "EqualTo(cpf_favorecido,***.000.000-**)" in plan
    assert "EqualTo(nome_favorecido,X)" in plan
    assert "PushedFilters" in plan


def test_top_k_reports_avoid_a_full_sort(spark, data_dir):
    for df in (q.top_states(spark, data_dir), q.top_beneficiaries(spark, data_dir)):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_per_state_top_limits_rows_before_the_shuffle(spark, data_dir):
    plan = plan_of(q.top_beneficiaries_by_state(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def table_reads(df):
    """How often the executed plan scans a stored table."""
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


@pytest.mark.parametrize(
    "job,reads",
    [
        (q.beneficiary_entries_exits, 1),
        (q.beneficiary_municipality_moves, 1),
        (q.export_file_reconciliation, 1),
        (q.entry_cohort_retention, 1),
    ],
)
def test_tables_are_read_once(spark, data_dir, job, reads):
    assert table_reads(job(spark, data_dir)) == reads


def test_totals_add_up(spark, data_dir):
    clean = q.cleaned(spark, data_dir)
    total = op.global_kpis(clean).first().total_pago
    assert sum(r.total_pago or Decimal(0) for r in op.totals_by_state(clean).collect()) == total
    assert sum(r.total or Decimal(0) for r in op.monthly_kpis_by_state(clean).collect()) == total
    rollup = op.totals_rollup_state_municipality(clean).collect()
    for level in ("municipio", "uf", "total"):
        assert sum(r.total or Decimal(0) for r in rollup if r.nivel == level) == total
    states = [tuple(r) for r in op.totals_by_state(clean).collect()]
    assert [tuple(r) for r in op.top_states(clean, 10).collect()] == states[:10]
    ranking = [tuple(r) for r in op.beneficiary_ranking(clean).collect()]
    assert [tuple(r) for r in op.top_beneficiaries(clean, 30).collect()] == ranking[:30]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    clean = q.cleaned(spark, data_dir)
    for fn in (op.beneficiary_ranking, op.totals_by_state, op.exact_median_amount_by_state,
               op.payment_concentration_gini_by_state, op.beneficiary_entries_exits):
        a = sorted(map(tuple, fn(clean).collect()), key=str)
        b = sorted(map(tuple, fn(clean.repartition(13)).collect()), key=str)
        if fn is op.payment_concentration_gini_by_state:
            assert [x[:2] for x in a] == [x[:2] for x in b]
            assert all(abs(x[2] - y[2]) < 1e-9 for x, y in zip(a, b) if x[2] is not None)
        else:
            assert a == b, fn.__name__


def test_report_jobs_return_their_main_results(spark, data_dir):
    assert [tuple(r) for r in q.state_kpi_report(spark, data_dir).collect()] == [
        tuple(r) for r in q.top_states(spark, data_dir).collect()
    ]
    assert [tuple(r) for r in q.exploratory_kpi_report(spark, data_dir).collect()] == [
        tuple(r) for r in q.totals_by_state(spark, data_dir).collect()
    ]
    assert q.modular_payment_report(spark, data_dir).count() == q.clean_payments(spark, data_dir).count()


def test_side_reports_equal_the_jobs_they_are_named_for(spark, data_dir):
    from repasse.plans import reports
    from repasse.storage import new_table_path

    raw, clean = q.payments(spark, data_dir), q.cleaned(spark, data_dir)
    person = op.largest_beneficiary(clean)
    jobs = {
        "global_kpis": op.global_kpis(clean),
        "global_mean": op.global_mean(clean),
        "totals_by_state": op.totals_by_state(clean),
        "top_states": op.top_states(clean, 10),
        "beneficiary_history": op.beneficiary_history(clean, *person),
        "beneficiary_summary": op.beneficiary_summary(clean, *person),
    }
    wanted = {name: sorted(map(tuple, df.collect()), key=str) for name, df in jobs.items()}
    for job, top in ((reports.modular_payment_report, 10), (reports.state_kpi_report, 30), (reports.exploratory_kpi_report, 30)):
        report, path = job(raw), new_table_path(spark, "t_reports")
        report.write(path)
        assert len(report.side) >= 4
        for name in report.side:
            stored = sorted(map(tuple, spark.read.parquet(f"{path}/{name}").collect()), key=str)
            if name == "top_beneficiaries":
                assert stored == sorted(map(tuple, op.top_beneficiaries(clean, top).collect()), key=str)
            elif name == "preview":
                assert len(stored) == 5 and set(stored) <= set(map(tuple, op.clean_payments_flat(raw).collect()))
            else:
                assert stored == wanted[name], (job.__name__, name)


def test_preview_shows_rows_of_the_cleaned_table(spark, data_dir):
    rows = [tuple(r) for r in q.preview(spark, data_dir).collect()]
    assert len(rows) == 5 and set(rows) <= set(map(tuple, q.cleaned(spark, data_dir).collect()))


def test_state_report_stops_on_bad_column_names(spark):
    from repasse.plans.reports import state_kpi_report

    df = spark.createDataFrame([("1", "2")], "`MÊS` string, `MES` string")
    with pytest.raises(ValueError):
        state_kpi_report(df)


def test_export_lines_are_split_once_even_under_filters(spark, data_dir):
    from pyspark.sql import functions as F

    from repasse.sources.export_lines import read_payments

    parsed = read_payments(q.export_lines(spark, data_dir))
    filtered = op.clean_payments(parsed.where(F.col("uf").isNotNull()))
    for df in (parsed, filtered):
        # One quote-aware split and one plain split, in the two branches of
        # the same CASE.
        assert plan_of(df).count("split(") <= 4
