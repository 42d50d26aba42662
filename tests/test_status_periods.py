"""Durations, restated months, unpaid months and cohorts against DuckDB, and their slices."""

import datetime as dt
import os

import pytest

from repasse import operators as op
from repasse import queries as q
from repasse.operators import cohorts
from repasse.operators import status_periods as sp
from repasse.operators.cleaning import with_clean
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (q.month_end_status_restated, sp.MONTH_END_STATUS_RESTATED_SQL),
    (q.status_duration_by_state, with_clean(sp.STATUS_DURATION_BY_STATE_SQL)),
    (q.unpaid_active_months, sp.UNPAID_ACTIVE_MONTHS_SQL),
    (q.entry_cohort_retention, with_clean(cohorts.ENTRY_COHORT_RETENTION_SQL)),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = rows_of_spark(job(spark, data_dir))
    assert got
    assert_same_rows(got, rows_of_duck(duck(data_dir), sql))


def made_up_events(spark, rows):
    """Status events of made-up social ids: id, nis, status, day it took effect, day it arrived."""
    day = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    full = [(e, nis, status, None, None, day(a), day(b)) for e, nis, status, a, b in rows]
    return spark.createDataFrame(full, q.STATUS_EVENTS_SCHEMA)


def test_months_without_events_are_restated(spark):
    events = made_up_events(
        spark,
        [
            (1, 7, "ATIVO", "2023-01-05", "2023-01-05"),
            (2, 7, "bloqueado ", "2023-02-10", "2023-05-20"),
            (3, 8, "ATIVO", "2023-06-01", "2023-08-01"),
            (3, 8, "ATIVO", "2023-06-01", "2023-08-01"),
        ],
    )
    got = {(r.mes, r.situacao_conhecida, r.situacao_atual): r.beneficiarios for r in op.month_end_status_restated(events).collect()}
    assert got == {
        ("202301", "ATIVO", "ATIVO"): 1,
        ("202302", "ATIVO", "BLOQUEADO"): 1,
        ("202303", "ATIVO", "BLOQUEADO"): 1,
        ("202304", "ATIVO", "BLOQUEADO"): 1,
        ("202305", "BLOQUEADO", "BLOQUEADO"): 1,
        ("202306", "BLOQUEADO", "BLOQUEADO"): 1,
        ("202306", None, "ATIVO"): 1,
    }


def test_episodes_of_a_busy_id_merge_across_slices(spark):
    # One made-up id has nearly all events: each status three times in a row, an hour apart.
    statuses = ["BLOQUEADO", "ATIVO", "SUSPENSO"]
    start = dt.datetime(2023, 1, 1)
    rows = [(k, 5, statuses[k // 3 % 3], str(start + dt.timedelta(hours=k)), str(start)) for k in range(3000)]
    rows += [(9000, 6, "CANCELADO", "2023-03-01", "2023-03-01")]
    lines = spark.createDataFrame([], "uf string, nis_favorecido string, arquivo string, linha bigint")
    got = {r.situacao: tuple(r)[2:] for r in op.status_duration_by_state(made_up_events(spark, rows), lines).collect()}
    assert got.keys() == {"BLOQUEADO", "SUSPENSO", "CANCELADO"}
    assert got["CANCELADO"] == (0, 1, None, None)
    # 1000 episodes; the last one, 999 = 3 * 333, is of the first status and open.
    assert got["BLOQUEADO"][:2] == (333, 1) and got["SUSPENSO"][:2] == (333, 0)
    assert got["BLOQUEADO"][2:] == pytest.approx((0.125, 0.125))


def test_lower_median_of_an_even_number_of_episodes(spark):
    rows = []
    for k, days in enumerate([1, 4, 2, 30]):
        rows += [(2 * k, k, "SUSPENSO", "2023-01-01", "2023-01-01")]
        rows += [(2 * k + 1, k, "ATIVO", str(dt.date(2023, 1, 1) + dt.timedelta(days=days)), "2023-01-01")]
    lines = spark.createDataFrame([], "uf string, nis_favorecido string, arquivo string, linha bigint")
    row = op.status_duration_by_state(made_up_events(spark, rows), lines).first()
    assert (row.uf, row.encerrados, row.abertos, row.media_dias, row.mediana_dias) == (None, 4, 0, 9.25, 2.0)
