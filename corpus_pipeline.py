"""A training corpus from raw documents, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables, and returns a DataFrame.  All but the last
return the columns of ``documents``; the last returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repasse.llm import bin_slack_packing, jaccard_join, mixing, suffix_dedup
from repasse.llm import language_id as lid
from repasse.llm.stored import stored
from repasse.llm.tokens import vocabulary_path

# A text is no prose of any language when its closeness to the nearest one is below this
# share of what is usual for texts of that language and length.
LEAST_SHARE = 1 / 3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those near to no language; ``lang`` becomes the one found.

    Without any labelled text no language can be told, and all texts with letters stay.
    Where a language has no labelled text of similar length, its least usual closeness counts.
    """
    profiles = stored(lid.language_profiles(docs), "language_profiles")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = lid.identify_language(docs, profiles).where(F.col("lang_pred") != lid.UNDETERMINED)
    usual = lid.usual_scores(docs, profiles).withColumnRenamed("lang", "lang_pred")
    of_its_length = F.try_element_at("by_size", lid.size_class("text"))
    near = F.col("score") >= LEAST_SHARE * F.coalesce(of_its_length, "least", F.lit(0.0))
    kept = found.join(F.broadcast(usual), "lang_pred", "left").where(near)
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that shares 80 % of its 5-grams."""
    return jaccard_join.without_near_duplicates(docs, jaccard_join.Similarity(words=5, percent=80))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occurred earlier; drop texts with nothing left.

    Cuts never split a character.
    """
    repeats = suffix_dedup.Repeats(length=200, keep_first=True, whole_characters=True)
    left = suffix_dedup.remove_repeats(docs, repeats)
    text = F.col("kept").cast("string")
    return (
        left.where(F.length("kept") > 0)
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(docs.columns)
    )


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source in proportion to its weight, repeating documents twice at most."""
    return mixing.mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 1024 tokens."""
    return bin_slack_packing.pack_documents(docs, vocabulary_path(), capacity=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
