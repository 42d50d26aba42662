"""Copies of a line are dropped without holding a whole file split in memory."""

import pytest

from repasse import operators as op
from repasse.schema import PAYMENTS_SCHEMA


@pytest.mark.parametrize(
    "job",
    [op.dedup_lines, lambda raw: op.dedup_lines(op.clean_payments(raw)), lambda raw: op.duplicate_payment_suspects(op.clean_payments(raw))],
    ids=["raw lines", "clean lines", "duplicate payments"],
)
def test_lines_are_dealt_out_before_copies_are_combined(spark, job):
    executed = job(spark.createDataFrame([("f", 1, *["x"] * 9)], PAYMENTS_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = executed.rsplit("Exchange hashpartitioning(arquivo", 1)
    assert len(before_shuffle) == 2 and "Aggregate" not in before_shuffle[1]
