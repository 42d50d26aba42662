"""Reversals and the instalments they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repasse.functions.periods import is_valid_period
from repasse.operators.slices import SLICE, in_slices, last_rows, same_key
from repasse.schema import BENEFICIARY, LINE_KEY

# Amounts of one beneficiary that can cancel each other, and the order of their lines.
ACCOUNT = [*BENEFICIARY, "valor_absoluto"]
ORDER = ["data_competencia", *LINE_KEY]


def _with_depth(sliced: DataFrame) -> DataFrame:
    """Add ``nivel``: how many instalments were open when the line came, itself included.

    A reversal and the instalment it cancels have the same depth; a reversal that
    finds none open has depth 0.  As with brackets, the depth is the running
    balance of instalments less reversals above its lowest point so far.  Both are
    counted within slices and carried over from earlier ones.
    """
    step = F.when(F.col("estorno"), -1).otherwise(1)
    within = Window.partitionBy(SLICE, *ACCOUNT).orderBy(*ORDER)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    counted = sliced.withColumn("saldo", F.sum(step).over(within)).withColumn("menor_antes", F.min("saldo").over(before))

    totals = last_rows(counted.withColumn("menor", F.least("menor_antes", "saldo")), ACCOUNT, ORDER, "saldo", "menor")
    account = Window.partitionBy(*ACCOUNT).orderBy(SLICE)
    totals = totals.withColumn("acumulado", F.sum("saldo").over(account)).withColumn(
        "fundo", F.min(F.col("acumulado") - F.col("saldo") + F.col("menor")).over(account)
    )
    by_slice = Window.orderBy(SLICE)
    carried = totals.select(
        SLICE, *(F.lag(c).over(by_slice).alias(f"antes_{c}") for c in [*ACCOUNT, "acumulado", "fundo"])
    )
    # As many rows as there are slices.
    joined = counted.join(F.broadcast(carried), SLICE)
    continues = same_key(ACCOUNT, "antes_")
    balance = F.when(continues, F.coalesce("antes_acumulado", F.lit(0))).otherwise(0)
    lowest = F.least(F.lit(0), F.when(continues, F.col("antes_fundo")), balance + F.col("menor_antes"))
    highest = F.greatest(F.col("saldo"), F.col("saldo") - step)
    return joined.select(*sliced.columns, (balance + highest - lowest).alias("nivel"))


def match_reversals(clean_lines: DataFrame) -> DataFrame:
    """Each reversal (negative amount) with the instalment it cancels.

    A beneficiary's lines are taken in the order of accounting month, file and
    line.  A reversal cancels the latest earlier line with the opposite amount
    that no earlier reversal cancelled; ``arquivo_original`` and
    ``linha_original`` are null if there is none.  Lines without an amount or a
    valid accounting month take no part, and copies of a line count once.

    Only amounts that someone had reversed are sorted.  At equal depth, an
    instalment and its reversal follow each other, so each reversal looks at one
    line before it.
    """
    lines = clean_lines.where(is_valid_period("data_competencia") & (F.col("valor_parcela") != 0)).select(
        *BENEFICIARY,
        F.abs("valor_parcela").alias("valor_absoluto"),
        *ORDER,
        (F.col("valor_parcela") < 0).alias("estorno"),
    )
    reversed_amounts = lines.where("estorno").select(*ACCOUNT).distinct()
    involved = lines.join(reversed_amounts, ACCOUNT, "left_semi").distinct()
    sliced = in_slices(involved, ACCOUNT, ORDER)
    lines = _with_depth(sliced)

    at_depth = Window.partitionBy(SLICE, *ACCOUNT, "nivel").orderBy(*ORDER)
    lines = lines.withColumn("original", F.lag(F.struct(*LINE_KEY)).over(at_depth)).withColumn(
        "em_aberto", F.lead("linha").over(at_depth).isNull()
    )
    reversal, unmatched = F.col("estorno"), F.col("original").isNull()
    settled = lines.where(reversal & ((F.col("nivel") == 0) | ~unmatched))
    settled = settled.withColumn("original", F.when(F.col("nivel") > 0, F.col("original")))

    # What a slice leaves open concerns later slices only if its last account goes on there.
    last = last_rows(sliced, ACCOUNT, ORDER).select(SLICE, *(F.col(c).alias(f"ultimo_{c}") for c in ACCOUNT))
    open_lines = lines.join(F.broadcast(last), SLICE).where(
        (F.col("nivel") > 0)
        & F.when(reversal, unmatched).otherwise(F.col("em_aberto") & same_key(ACCOUNT, "ultimo_"))
    )
    # Two lines of each depth and slice at most.
    across = Window.partitionBy(*ACCOUNT, "nivel").orderBy(*ORDER)
    carried = open_lines.withColumn("original", F.lag(F.struct(*LINE_KEY)).over(across)).where(reversal)

    columns = [
        *LINE_KEY,
        (-F.col("valor_absoluto")).cast("decimal(10,2)").alias("valor_parcela"),
        F.col("original.arquivo").alias("arquivo_original"),
        F.col("original.linha").alias("linha_original"),
    ]
    return settled.select(*columns).unionByName(carried.select(*columns))
