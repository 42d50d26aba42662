"""Every corpus operator as a job over the stored tables.

Each function takes the session and the folder that holds ``documents``,
``embeddings`` and ``pages`` as Parquet, and runs over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repasse.llm import (
    ball_tree_search,
    best_fit_packing,
    bin_slack_packing,
    decontamination,
    jaccard_join,
    mixing,
    permutation_index,
    pitman_yor,
    suffix_dedup,
    warc,
)
from repasse.llm import language_id as lid
from repasse.llm.tokens import vocabulary_path
from repasse.llm.vectors import is_usable


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A fixed fold of each document, from its id; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    ``held_out`` marks the third that nothing was learned from.
    """
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold(3) == 1)
    profiles = lid.language_profiles(docs.where("not held_out"))
    found = lid.identify_language(docs.select("doc_id", "held_out", "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 with the least slack."""
    docs = table(spark, data_dir, "documents")
    return bin_slack_packing.pack_documents(docs, vocabulary_path(), capacity=1024)


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed id matrices of 2048 columns, ready for training."""
    docs = table(spark, data_dir, "documents")
    return best_fit_packing.packed_matrices(docs, vocabulary_path(), capacity=2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes that holds its source to a target weight."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "shards")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as the WARC archives hold it, equal payloads stored once."""
    return warc.archived_pages(spark, table(spark, data_dir, "pages"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    vectors = _vectors(spark, data_dir)
    return permutation_index.nearest_by_inner_product(vectors, vectors.where("vec_id % 20 = 0"))


def top_quantized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, with components in 64ths."""
    vectors = _vectors(spark, data_dir).where(is_usable("vector"))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    vectors = vectors.withColumn("vector", whole)
    return ball_tree_search.largest_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, directly or in steps."""
    docs = table(spark, data_dir, "documents")
    return jaccard_join.near_duplicates(docs, jaccard_join.Similarity(words=3, percent=90))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any 200-byte string that occurs twice."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    repeats = suffix_dedup.Repeats(length=200, keep_first=False)
    return suffix_dedup.remove_repeats(docs, repeats).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable a language model finds every document, learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = pitman_yor.score(docs.withColumn("learned", fold(7) != 2))
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), *scored.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is found in benchmark items, ten words at a time, and in which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, data_dir, "benchmark"), words=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
