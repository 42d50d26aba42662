"""Looking at neighbouring rows of a sorted table without gathering a group in one task.

A window over a group puts all its rows in one task, however many there are.
Here the table is sorted in slices of about equal size, so a large group spans
several of them.  Within a slice a window does the work.  Between slices only the
last row of each matters, a table with as many rows as there are slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repasse.storage import reliable_checkpoint

SLICE = "fatia"


def in_slices(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``df`` sorted into slices by ``key`` and ``order``; ``fatia`` numbers the slices.

    Slice borders are sampled anew each time, so the rows are stored once and
    everything built on them sees the same slices.
    """
    return reliable_checkpoint(df.repartitionByRange(*key, *order).withColumn(SLICE, F.spark_partition_id()))


def last_rows(sliced: DataFrame, key: list[str], order: list[str], *columns: str) -> DataFrame:
    """The last row of every slice: ``fatia``, the key and ``columns``; as many rows as slices."""
    last = F.max(F.struct(*dict.fromkeys([*key, *order, *columns]))).alias("ultima")
    return sliced.groupBy(SLICE).agg(last).select(SLICE, *(F.col(f"ultima.{c}") for c in dict.fromkeys([*key, *columns])))


def same_key(key: list[str], prefix: str) -> Column:
    """Whether the row's key equals the one in the columns with ``prefix``; nulls are equal."""
    condition = F.lit(True)
    for c in key:
        condition = condition & F.col(c).eqNullSafe(F.col(prefix + c))
    return condition


def with_previous(sliced: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Add ``anterior``, a struct of ``columns`` of the row before in the same key; null for the first.

    ``sliced`` comes from :func:`in_slices` with the same key and order, and may
    have lost rows since.
    """
    within = Window.partitionBy(SLICE, *key).orderBy(*order)
    local = sliced.withColumn("anterior_local", F.lag(F.struct(*columns)).over(within))
    # The row before a slice is the last one of the nearest slice that has any.
    by_slice = Window.orderBy(SLICE)
    before = last_rows(sliced, key, order, *columns).select(
        SLICE,
        *(F.lag(c).over(by_slice).alias(f"antes_{c}") for c in key),
        F.lag(F.struct(*columns)).over(by_slice).alias("antes_linha"),
    )
    carried = F.when(same_key(key, "antes_"), F.col("antes_linha"))
    return local.join(F.broadcast(before), SLICE).select(
        *sliced.columns, F.coalesce("anterior_local", carried).alias("anterior")
    )


def lower_median(df: DataFrame, group: list[str], value: str, weight: str) -> DataFrame:
    """The lower median of ``value`` in each group: ``group`` and ``value``.

    ``df`` has one row for each group and value, which occurs ``weight`` times.
    """
    sliced = in_slices(df, group, [value])
    by_group = Window.partitionBy(*group)
    earlier = by_group.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each slice and group in it.
    counts = (
        sliced.groupBy(SLICE, *group)
        .agg(F.sum(weight).alias("na_fatia"))
        .select(
            F.col(SLICE).alias(f"de_{SLICE}"),
            *(F.col(c).alias(f"de_{c}") for c in group),
            F.coalesce(F.sum("na_fatia").over(earlier), F.lit(0)).alias("antes"),
            F.ceil(F.sum("na_fatia").over(by_group) / 2).alias("meio"),
        )
    )
    up_to = F.sum(weight).over(Window.partitionBy(SLICE, *group).orderBy(value))
    ranked = sliced.withColumn("ate", up_to).join(counts, same_key([SLICE, *group], "de_"))
    last = F.col("antes") + F.col("ate")
    return ranked.where((last - F.col(weight) < F.col("meio")) & (F.col("meio") <= last)).select(*group, value)
