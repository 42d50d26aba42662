"""Finding and removing benchmark passages in training documents.

Every run of ``words`` neighbouring words of a benchmark item is a window.  The
windows are hashed and sent to all executors, which look up every position of
every document in one scan, compare the words of each hit, and so find the
passages that a model must not be trained on.  All of it runs on Spark's own
functions.

A word is a stretch of ASCII letters, digits and characters beyond ASCII; only
A-Z are lower-cased.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repasse.llm.stored import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
IN_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Windows sent to the executors at once.  A larger benchmark goes out in several
# parts, each with its own scan of the documents.
MOST_BYTES_SENT = 256 << 20
# Rows equal in these are one document.
DOCUMENT = ["doc_id", "text_hash"]


def normalised_words(text: str) -> Column:
    """The lower-cased words of a text; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS + "+"), "")


def _followed_by(hashes: str, others: str, distance: int) -> Column:
    """Each hash combined with the one in ``others`` that many places later."""
    later = F.slice(others, distance + 1, F.greatest(F.size(others), F.lit(1)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def with_window_hashes(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``hashes_<length>``, a hash of that many ``words`` from each position on.

    Hashes of 1, 2, 4 and 8 words are made from each other, other lengths from
    those.  The last positions of a text, with fewer words left, get hashes that
    stand for no window.
    """
    rows = rows.withColumn("hashes_1", F.transform("words", lambda w: F.xxhash64(w)))
    power = 1
    while 2 * power <= max(lengths, default=1):
        doubled = _followed_by(f"hashes_{power}", f"hashes_{power}", power)
        rows = rows.withColumn(f"hashes_{2 * power}", doubled)
        power *= 2
    for length in lengths:
        parts = [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]
        covered = parts[0]
        for part in parts[1:]:
            before = f"hashes_{covered}"
            rows = rows.withColumn(f"hashes_{covered + part}", _followed_by(before, f"hashes_{part}", covered))
            covered += part
    return rows


def benchmark_windows(benchmark: DataFrame, words: int = 10) -> DataFrame:
    """``window`` (its words joined by spaces), ``length``, ``hash`` and ``items`` that hold it.

    ``benchmark`` has ``item_id`` and ``text``.  An item of fewer words is one
    window; one without words has none.  Items without an id have windows that
    list no item.
    """
    items = benchmark.select("item_id", normalised_words("text").alias("words")).where(F.size("words") > 0)
    items = stored(items.withColumn("length", F.least(F.size("words"), F.lit(words))), "benchmark_items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    found = []
    for length in lengths:
        own = with_window_hashes(items.where(F.col("length") == length), [length])
        whole = F.slice(f"hashes_{length}", 1, F.size("words") - length + 1)
        at = own.select("item_id", "length", "words", F.posexplode(whole).alias("at", "hash"))
        window = F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ")
        found.append(at.select("item_id", "length", "hash", window.alias("window")))
    if not found:
        none = F.lit(None)
        found = [items.select("item_id", "length", none.cast("long").alias("hash"), none.cast("string").alias("window"))]
    return reduce(DataFrame.union, found).groupBy("window", "length", "hash").agg(F.collect_set("item_id").alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every place in ``docs`` where one of ``windows`` begins, and one row more for each document."""
    hashed = with_window_hashes(docs, lengths)
    # Each length has one hash for every word, so the place in all of them tells word and length.
    hashes = F.concat(*(F.col(f"hashes_{length}") for length in lengths))
    places = hashed.select(*DOCUMENT, "words", F.posexplode_outer(hashes).alias("place", "hash"))
    at = (F.col("place") % F.size("words")).cast("int")
    same_words = F.array_join(F.slice("words", at + 1, F.col("length")), " ") == F.col("window")
    looked_up = places.join(
        F.broadcast(windows.withColumnRenamed("hash", "known")), (F.col("hash") == F.col("known")) & same_words, "left"
    )
    first = F.coalesce(F.col("place") == 0, F.lit(True))
    return looked_up.where(F.col("window").isNotNull() | first).select(
        *DOCUMENT,
        F.size("words").alias("n_words"),
        F.when(F.col("window").isNotNull(), F.struct(at.alias("start"), (at + F.col("length")).alias("end"))).alias("hit"),
        "items",
    )


def _merged(hits: Column) -> Column:
    """Overlapping and touching spans joined into one, in order."""

    def add(spans: Column, hit: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        grown = F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))
        return F.when(last["end"] >= hit["start"], grown).otherwise(F.concat(spans, F.array(hit)))

    return F.aggregate(F.sort_array(hits), F.slice(hits, 1, 0), add)


def find_contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of ``words`` words that a benchmark item holds too.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (start and end, in
    words, of each stretch found) and ``items`` (ids of the items met, in no
    order).  Rows of ``docs`` equal in id and text are one document; an id may be
    null, and a null text has no words.  Other columns of both tables are ignored.
    """
    windows = stored(benchmark_windows(benchmark, words), "benchmark_windows")
    size = F.octet_length("window") + 8 * F.size("items") + 64
    sent = windows.agg(F.sum(size).alias("bytes"), F.collect_set("length").alias("lengths")).first()
    parts = -(-(sent.bytes or 1) // MOST_BYTES_SENT)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words("text").alias("words"))
    part_of = F.pmod("hash", F.lit(parts))
    hits = [_hits(docs, windows.where(part_of == k), sorted(sent.lengths) or [words]) for k in range(parts)]
    found = reduce(DataFrame.union, hits).groupBy(*DOCUMENT).agg(
        F.max("n_words").alias("n_words"),
        F.collect_set("hit").alias("hits"),
        F.collect_set("items").alias("items"),
    )
    return found.select(
        *DOCUMENT, "n_words", _merged(F.col("hits")).alias("spans"), F.array_distinct(F.flatten("items")).alias("items")
    )


def _with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` as structs in ``doc``, with the ``spans`` found in them, null if there are none."""
    hit = found.where(F.size("spans") > 0).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "spans"
    )
    same = F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("doc.text") == F.col("found_hash"))
    return docs.select(F.struct(*docs.columns).alias("doc")).join(hit, same, "left")


def without_contaminated_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents in which :func:`find_contamination` found nothing, unchanged."""
    return _with_spans(docs, found).where("spans is null").select("doc.*")


def without_contaminated_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All documents, less the words found and what stands before each of them.

    Other columns, and texts in which nothing was found, stay as they are.
    """
    text = F.col("doc.text")
    words = F.regexp_extract_all(text, F.lit(f"{BETWEEN_WORDS}*{IN_WORDS}+"), F.lit(0))
    clean = F.filter(
        words, lambda _, at: ~F.exists("spans", lambda span: (span["start"] <= at) & (at < span["end"]))
    )
    cut = F.concat(F.array_join(clean, ""), F.regexp_extract(text, rf"{BETWEEN_WORDS}*\z", 0))
    kept = F.when(F.col("spans").isNull(), text).otherwise(cut)
    return _with_spans(docs, found).select(
        *(kept.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns)
    )
