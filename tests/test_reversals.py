"""Reversals against a stack of open instalments per beneficiary and amount."""

import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from repasse import operators as op
from repasse import queries as q


def matched_with_a_stack(rows):
    """(file, line) of each reversal with that of the instalment it cancels; ``rows`` are clean lines."""
    valid = {r for r in rows if re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", r[2]) and r[5] is not None}
    open_lines, found = defaultdict(list), {}
    for file, line, _, cpf, name, amount in sorted(valid, key=lambda r: (r[2], r[0], r[1])):
        stack = open_lines[cpf, name, abs(amount)]
        if amount < 0:
            found[file, line] = (amount, *(stack.pop() if stack else (None, None)))
        elif amount > 0:
            stack.append((file, line))
    return found


FIELDS = ["arquivo", "linha", "data_competencia", "cpf_favorecido", "nome_favorecido", "valor_parcela"]


def check(clean_lines):
    rows = [tuple(r) for r in clean_lines.select(*FIELDS).collect()]
    got = op.match_reversals(clean_lines).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == matched_with_a_stack(rows)
    assert len(got) == len({tuple(r)[:2] for r in got})
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_stored_payments(spark, data_root, folder):
    assert check(q.clean_lines(spark, os.path.join(data_root, folder)))


@pytest.mark.parametrize("people", [1, 2, 40])
def test_busy_beneficiaries_span_slices(spark, people):
    # Made-up payments: with one beneficiary, every slice holds only their lines.
    rng = random.Random(people)
    rows = []
    for k in range(4000):
        amount = rng.choice(["10.00", "-10.00", "-10.00", "7.50", "7.50", "-7.50", "0.00", None])
        month = rng.choice(["202301", "202302", "202303", "2023-1"])
        who = rng.randrange(people)
        rows.append((f"f{rng.randrange(5)}", k, month, f"c{who % 7}", f"n{who}", amount and Decimal(amount)))
    rows += rows[:50]
    types = "arquivo string, linha bigint, data_competencia string, cpf_favorecido string, nome_favorecido string, valor_parcela decimal(10,2)"
    got = check(spark.createDataFrame(rows, types).repartition(5))
    assert {r.arquivo_original is None for r in got} == {True, False}


def test_no_reversals_no_rows(spark, data_root):
    clean = q.clean_lines(spark, os.path.join(data_root, "sf0.01")).where("valor_parcela > 0")
    assert op.match_reversals(clean).count() == 0
