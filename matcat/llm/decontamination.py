"""Finds benchmark items inside documents, whole or slightly changed.

Texts are read as lower-cased runs of letters and digits.  A document window
as long as an item, in words, is a leak of it if their five-word shingles,
counted with repeats, have a Jaccard similarity of ``THRESHOLD`` or more.

Such a window shares a shingle with the item, so windows are laid only where
a document has some item's shingle, aligned on it.  Each gets a SimHash of its
words.  Fingerprints are cut into one block more than the ``MAX_BITS`` they
may differ in, so any within that radius share a block with the item's; those
pairs are then verified on their shingles.

Defined results: null texts have no words; items under five words are too
short to tell from chance and are never reported; an item listed twice is
reported under each id; rows without a document id are reported under null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matcat.session import work_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Two windows that similar differ in about 10 of 64 bits at most; this leaves three deviations.
MAX_BITS = 19
#: Item shingles up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def _with(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def word_hashes(text: Column | str) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(words: Column) -> Column:
    """One hash for every five consecutive words, by pairs of pairs and the fifth."""

    def joined(a: Column, b: Column, by: int) -> Column:
        n = F.greatest(F.size(b) - by, F.lit(0))
        return F.zip_with(F.slice(a, 1, n), F.slice(b, 1 + by, n), lambda x, y: F.xxhash64(x, y))

    return _with(words, lambda w: _with(joined(w, w, 1), lambda two: _with(joined(two, two, 2), lambda four: joined(four, w, 4))))


def simhash(words: Column) -> Column:
    """64-bit SimHash of word hashes: each bit's majority."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda out, i: F.when(
            F.aggregate(words, F.lit(0), lambda n, h: n + F.call_function("shiftrightunsigned", h, i).bitwiseAND(1).cast("int")) * 2 > F.size(words),
            out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)),
        ).otherwise(out),
    )


def blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint, each with its number."""
    edges = [64 * i // (MAX_BITS + 1) for i in range(MAX_BITS + 2)]
    return F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ])


def leaks(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): the best window for each leaked item of each document."""
    spark = docs.sparkSession
    folder = work_path(spark, "leaks")
    items.select(F.col(item_key).alias("item_id"), word_hashes(item_text).alias("item_words")).where(F.size("item_words") >= SHINGLE_WORDS).select(
        "*", F.size("item_words").alias("n_words"), simhash(F.col("item_words")).alias("item_print")
    ).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    shingles = items.select("n_words", F.posexplode(shingle_hashes(F.col("item_words"))).alias("offset", "shingle")).distinct()
    if shingles.count() <= BROADCAST_SHINGLES:
        shingles = F.broadcast(shingles)

    own = docs.select(F.col(key).alias("doc_id"), F.explode(F.array(word_hashes(text))).alias("words"))
    found = own.select("doc_id", "words", F.posexplode(shingle_hashes(F.col("words"))).alias("at", "shingle")).join(shingles, "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.size("words") - F.col("n_words")))
    window = found.select("doc_id", "n_words", start.alias("start_word"), F.slice("words", start + 1, F.col("n_words")).alias("window"))
    prints = window.distinct().withColumn("print", simhash(F.col("window")))
    filed = items.select("*", F.inline(blocks("item_print")))
    near = prints.select("*", F.inline(blocks("print"))).join(filed, ["n_words", "block", "bits"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= MAX_BITS
    ).drop("block", "bits").distinct()

    def counted(words: str) -> Column:
        """Each shingle with its running number among equal ones, so that sets respect repeats."""
        return _with(F.array_sort(shingle_hashes(F.col(words))), lambda s: F.transform(s, lambda x, i: F.struct(x.alias("s"), (i - F.array_position(s, x)).alias("i"))))

    sides = near.select("doc_id", "item_id", "start_word", "n_words", counted("window").alias("x"), counted("item_words").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    scored = sides.select("doc_id", "item_id", "start_word", "n_words", (shared / (F.size("x") + F.size("y") - shared)).alias("similarity"))
    best = F.max_by(F.struct("start_word", "n_words", "similarity"), F.struct("similarity", -F.col("start_word"))).alias("best")
    return scored.where(F.col("similarity") >= THRESHOLD).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
