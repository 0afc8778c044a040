"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is 1 if more than half of the XXH64 hashes
of the text's word shingles have it.  Two documents are linked if at most
``max_bits`` bits differ.  Fingerprints are cut into segments so few that one
segment of any linked pair differs in at most one bit: each fingerprint is
filed under its segments, asks for the segments in the Hamming ball of
radius one around its own, and every match is verified on all 64 bits.

All of this runs over distinct fingerprints, so equal documents cost one row.
Both sides of every join grow with the documents, so none is broadcast: that
would gather it in the driver.

Defined results: a null, empty or blank text has fingerprint zero and is
linked like any other; rows with a null id are fingerprinted but can't name a
component; of repeated ids each row gets its own fingerprint's component.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matcat.llm.components import smallest_reachable
from matcat.session import ship_with_tasks, work_path

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, as an unsigned number."""
    text = text or ""
    words = _WORDS.findall(text.lower() if text.isascii() else text.translate(_UPPER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [" ".join(words)]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, n)
    for part in np.array_split(hashes, n // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (long) of a text column."""

    @F.arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in column], np.uint64).view(np.int64))

    return run(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment; one of them differs in at most one bit within ``max_bits``."""
    parts = max(1, (max_bits + 2) // 2)
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): pairs of distinct fingerprints (only column ``f``) at most ``max_bits`` bits apart, each once."""
    pieces = [(i, low, width, F.shiftrightunsigned("f", low).bitwiseAND((1 << width) - 1 if width < 64 else -1)) for i, (low, width) in enumerate(segments(max_bits))]
    table = reduce(DataFrame.union, [prints.select(F.lit(i).alias("part"), part.alias("key"), F.col("f").alias("b")) for i, _, _, part in pieces])
    flips = [
        prints.select(F.lit(i).alias("part"), F.explode(F.array(part, *[part.bitwiseXOR(F.lit(1 << j).cast("long")) for j in range(width)])).alias("key"), F.col("f").alias("a"))
        for i, _, width, part in pieces
    ]
    asked = reduce(DataFrame.union, flips)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return asked.join(table.hint("merge"), ["part", "key"]).where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint as 16 hex digits, component_id): one row per document."""
    spark = docs.sparkSession
    folder = work_path(spark, "simhash")
    docs.select(F.col(key).alias("id"), fingerprint(text, shingle_words).alias("f")).write.parquet(f"{folder}/prints")
    own = spark.read.parquet(f"{folder}/prints")
    groups = own.groupBy("f").agg(F.min("id").alias("first"))
    parts = smallest_reachable(linked_fingerprints(groups.select("f"), max_bits))
    joined = groups.join(parts.withColumnRenamed("node", "f").hint("merge"), "f", "left").select("f", "first", F.coalesce("component", "f").alias("part"))
    smallest = joined.groupBy("part").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest.hint("merge"), "part").select("f", "component_id")
    return own.join(named.hint("merge"), "f").select(F.col("id").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


ship_with_tasks(__name__)
