"""Identity resolution: beneficiaries linked through shared social ids.

Beneficiaries (CPF, name) and usable social ids form a bipartite graph; an
identity is a connected component.  Components are found by min-label
propagation: every social id starts with its own value as label, every
beneficiary takes the smallest label of its ids, every id the smallest label
of its beneficiaries and then the label of its label (pointer jumping, so a
long chain closes in a number of rounds that grows with the logarithm of its
length), until nothing changes.  Each round is two map-side
combined aggregations and two joins over the distinct edges; lineage is cut
by a reliable checkpoint every round, so long chains stay cheap to plan
and a lost executor never forces a recomputation from the payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repasse.functions.text import is_usable_nis
from repasse.storage import reliable_checkpoint

PERSON = ["cpf_favorecido", "nome_favorecido"]


def beneficiary_identity_resolution(clean: DataFrame) -> DataFrame:
    """``cpf_favorecido, nome_favorecido, componente, tamanho`` for every
    beneficiary seen with a usable social id; ``componente`` is the smallest
    id of its identity and ``tamanho`` the number of beneficiaries in it.

    Rounds run until no label changes, however long that takes: there is
    no cap on rounds or on the size of a component.
    """
    links = reliable_checkpoint(
        clean.where(is_usable_nis("nis_favorecido"))
        .select(*PERSON, F.col("nis_favorecido").cast("bigint").alias("nis"))
        .distinct()
    )
    labels = reliable_checkpoint(links.select("nis").distinct().withColumn("label", F.col("nis")))
    while True:
        person = links.join(labels, "nis").groupBy(*PERSON).agg(F.min("label").alias("label"))
        spread = links.join(person, PERSON).groupBy("nis").agg(F.min("label").alias("label"))
        # Pointer jumping: an id also takes the label of its label, which is
        # an id of the same identity, so long chains close in few rounds.
        hop = spread.select(F.col("nis").alias("via"), F.col("label").alias("via_label"))
        updated = reliable_checkpoint(
            spread.join(hop, spread["label"] == hop["via"], "left").select(
                "nis", F.least("label", F.coalesce("via_label", "label")).alias("label")
            )
        )
        changed = (
            updated.alias("n")
            .join(labels.alias("o"), "nis")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    resolved = links.join(labels, "nis").groupBy(*PERSON).agg(F.min("label").alias("componente"))
    sizes = resolved.groupBy("componente").agg(F.count(F.lit(1)).alias("tamanho"))
    return resolved.join(sizes, "componente").select(*PERSON, "componente", "tamanho")
