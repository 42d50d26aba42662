"""A Merkle tree over the rows of a dataset, with a proof for every row.

The leaves of each group (such as a language) stand in order.  Two neighbouring
nodes are hashed into their parent, and a last node without a neighbour alone,
until one node is left.  The roots of the groups are the leaves of one more tree.
Whoever knows its root can check any single row with the few digests beside its
path.

Digests are SHA-256 as lower-case hex.  Leaves are dealt into aligned blocks of
256.  A block keeps each level of its part of the tree as one string of digests,
so that parents are hashes of fixed-width substrings and siblings are substrings
too.  The top digests of the blocks are the leaves of the next round, so the
number of rounds grows with the logarithm of the table and no task holds more
than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repasse.llm.stored import stored

# Levels of the tree in one block of 2 ** LEVELS leaves.
LEVELS = 8
BLOCK = 1 << LEVELS
DIGEST = 64


def record_digest(*fields: Column) -> Column:
    """The digest of a row: each field as '-' if null, else its length in bytes, ':' and its text."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _shifted(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits)


def _height(size: Column) -> Column:
    """Levels above ``size`` leaves until one node is left."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _same(left: list[str], right: list[str]) -> Column:
    """Rows whose columns are equal, nulls too."""
    condition = F.lit(True)
    for a, b in zip(left, right):
        condition = condition & F.col(a).eqNullSafe(F.col(b))
    return condition


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, nulls first) of each row in its group, and the group's ``size``.

    Rows are sorted in slices over all tasks, and the sizes of a group's earlier
    slices are added, so a group of any size is numbered in parallel.
    """
    sliced = rows.repartitionByRange(*group, *order).withColumn("slice", F.spark_partition_id())
    sliced = stored(sliced, "sorted_slices")
    counted = sliced.groupBy("slice", *group).agg(F.count("*").alias("in_slice"))
    same_group = Window.partitionBy(*group)
    earlier = same_group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.select(
        F.col("slice").alias("of_slice"),
        *(F.col(c).alias(f"of_{c}") for c in group),
        F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_slice").over(same_group).alias("size"),
    )
    within = F.row_number().over(Window.partitionBy("slice", *group).orderBy(*order))
    placed = sliced.withColumn("within", within)
    key = ["slice", *group]
    joined = placed.join(counted, _same(key, [f"of_{c}" for c in key]))
    return joined.select(*rows.columns, (F.col("before") + F.col("within") - 1).alias("place"), "size")


def _parents(level: Column) -> Column:
    """The next level of a block: digests of each pair of neighbours."""
    last = F.ceil(F.length(level) / (2 * DIGEST)).cast("int") - 1
    pairs = F.transform(
        F.sequence(F.lit(0), last),
        lambda at: F.sha2(F.substring(level, at * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256),
    )
    return F.array_join(pairs, "").cast("binary")


def with_proofs(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Add ``root``, the top digest of each group's tree, and ``siblings``, the digests beside the path to it.

    ``nodes`` has ``digest``, ``place`` and ``size`` as :func:`numbered` gives
    them.  Siblings are joined in one string, from the leaf up.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    members = F.array_sort(F.collect_list(F.struct("place", *(c for c in nodes.columns if c not in ("place", *group)))))
    blocks = nodes.groupBy(*group, F.floor(F.col("place") / BLOCK).alias("block")).agg(
        members.alias("members"), F.max("size").alias("leaves")
    )
    # Strings of digests are kept as bytes, whose substrings are found at once.
    leaves = F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")
    steps = F.array_repeat(F.lit(0), F.least(_height(F.col("leaves")), F.lit(LEVELS)))
    levels = F.aggregate(
        steps, F.array(leaves), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1))))
    )
    blocks = stored(blocks.withColumn("levels", levels), "tree_blocks")

    below_top = F.slice("levels", 1, F.size("levels") - 1)
    within = F.col("place") % BLOCK
    beside = F.transform(
        below_top,
        lambda level, height: F.substring(
            level, (_shifted(within, height).bitwiseXOR(F.lit(1)) * DIGEST + 1).cast("int"), F.lit(DIGEST)
        ).cast("string"),
    )
    top = F.element_at("levels", -1).cast("string")
    proven = blocks.select(*group, "block", "levels", F.inline("members")).select(
        *nodes.columns, "block", F.array_join(beside, "").alias("siblings"), top.alias("root")
    )
    if largest <= BLOCK:
        return proven.drop("block")
    size = F.ceil(F.col("leaves") / BLOCK).alias("size")
    above = with_proofs(blocks.select(*group, F.col("block").alias("place"), size, top.alias("digest")), group)
    above = above.select(
        *(F.col(c).alias(f"of_{c}") for c in group),
        F.col("place").alias("of_block"),
        F.col("siblings").alias("siblings_above"),
        F.col("root").alias("root_above"),
    )
    key = [*group, "block"]
    return proven.join(above, _same(key, [f"of_{c}" for c in key])).select(
        *nodes.columns,
        F.concat("siblings", "siblings_above").alias("siblings"),
        F.col("root_above").alias("root"),
    )


def dataset_manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """The place of every row in a tree over all groups, and the proof for it.

    ``rows`` has ``digest``, the digest of each row.  Groups and rows are ordered
    with null first, texts by their bytes, and rows equal in ``order`` by digest.
    Repeated rows are leaves of their own.  All columns stay; names the result
    needs are replaced: ``place``, ``size``, ``siblings`` and ``subroot`` in the
    group's tree, ``group_place``, ``group_size``, ``group_siblings`` and ``root``
    in the tree of groups.
    """
    added = ["place", "size", "siblings", "subroot", "group_place", "group_size", "group_siblings", "root"]
    kept = [c for c in rows.columns if c not in added]
    # The caller's columns travel as one, so that none meets a name used here.
    rows = rows.select(
        F.col(group).alias("group_key"), F.col(order).alias("order_key"), "digest", F.struct(*kept).alias("row")
    )
    leaves = with_proofs(numbered(rows, ["group_key"], ["order_key", "digest"]), ["group_key"])
    leaves = stored(leaves.withColumnRenamed("root", "subroot"), "proven_rows")
    groups = leaves.where("place = 0").select(F.col("group_key").alias("of_group"), F.col("subroot").alias("digest"))
    top = with_proofs(numbered(groups, [], ["of_group"]), []).select(
        "of_group",
        F.col("place").alias("group_place"),
        F.col("size").alias("group_size"),
        F.col("siblings").alias("group_siblings"),
        "root",
    )
    return leaves.join(top, F.col("group_key").eqNullSafe(F.col("of_group"))).select("row.*", *added)


def _folded(digest: Column, place: str, size: str, siblings: str) -> Column:
    def parent(state: Column, height: Column) -> Column:
        own = _shifted(F.col(place), height)
        has_sibling = own.bitwiseXOR(F.lit(1)) <= _shifted(F.col(size) - 1, height)
        sibling = F.substring(siblings, state["used"] * DIGEST + 1, F.lit(DIGEST))
        both = F.when(own % 2 == 0, F.concat(state["digest"], sibling)).otherwise(F.concat(sibling, state["digest"]))
        return F.struct(
            F.sha2(F.when(has_sibling, both).otherwise(state["digest"]), 256).alias("digest"),
            (state["used"] + has_sibling.cast("int")).alias("used"),
        )

    start = F.struct(digest.alias("digest"), F.lit(0).alias("used"))
    heights = F.transform(F.array_repeat(F.lit(0), _height(F.col(size))), lambda _, height: height)
    return F.aggregate(heights, start, parent, lambda state: state["digest"])


def root_from(digest: str) -> Column:
    """The root that the digest of a received row leads to, by the proof in its row of the manifest.

    It equals ``root`` if and only if the row is the one the manifest was made from.
    """
    subroot = _folded(F.col(digest), "place", "size", "siblings")
    return _folded(subroot, "group_place", "group_size", "group_siblings")
