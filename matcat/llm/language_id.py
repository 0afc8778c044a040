"""Language identification by rank-order profiles of letter n-grams.

A text's one- to three-letter n-grams (lower case, a blank at word edges) are
ranked by frequency.  Each language has such a ranking too, from labelled
texts.  A text gets the language whose ranking is least out of place: the
sum, over the text's n-grams, of how far apart both ranks are, with the
profile length for an n-gram that the language's profile lacks.

Defined results: a null text or one without a letter is ``und`` with score
0; so is every text when nothing labelled was learned.  Equally frequent
n-grams share a rank; of equally distant languages the first by name wins.
Every row gives one row; existing columns of the output's names are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matcat.llm.counting import Counter64, count_sorted
from matcat.llm.text_arrays import Block, blocks, mix
from matcat.session import ship_with_tasks

UNKNOWN = "und"
PROFILE_LENGTH = 400
#: N-grams are told apart by so many bits of a hash.
GRAM_BITS = np.uint64(40)
GRAM_MASK = np.uint64((1 << 40) - 1)


def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def grams(block: Block, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hash of every one- to three-letter n-gram of a block."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=before[1:])
    edges = np.minimum(before[block.offsets], len(points))
    text = np.insert(letters[points], edges, 0).astype(np.uint64)
    doc = np.repeat(np.arange(-1, len(edges)), np.diff(np.r_[0, edges + np.arange(len(edges)), len(text)]))
    keep = text != 0
    keep[1:] |= text[:-1] != 0
    text, doc = text[keep], doc[keep]
    docs, codes = [], []
    shift = np.uint64(21)
    for n in (1, 2, 3):
        if len(text) < n:
            break
        code = text[: len(text) - n + 1].copy()
        for j in range(1, n):
            code = (code << shift) | text[j : len(text) - n + 1 + j]
        middle = text[n // 2 : len(text) - n + 1 + n // 2] if n != 2 else code
        ok = middle != 0
        at = doc[n // 2 : len(text) - n + 1 + n // 2] if n == 3 else np.maximum(doc[: len(text) - n + 1], 0)
        if n == 2:  # the blank before a word belongs to the word's document
            at = np.where(text[:-1] != 0, doc[:-1], doc[1:])
        docs.append(at[ok])
        codes.append(mix(code[ok] * np.uint64(4) + np.uint64(n)) & GRAM_MASK)
    if not docs:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(docs), np.concatenate(codes)


class LanguageProfiles:
    """Rankings learned from labelled texts, shipped to the executors (some KB per language)."""

    def __init__(self, spark: SparkSession, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        known = np.array(sorted({g for p in profiles.values() for g in p}), np.uint64)
        ranks = np.full((len(self.languages), len(known)), PROFILE_LENGTH, np.int64)
        for i, language in enumerate(self.languages):
            own = np.array(profiles[language], np.uint64)
            ranks[i, np.searchsorted(known, own)] = np.arange(len(own))
        self.shared = spark.sparkContext.broadcast((known, ranks, letter_table()))

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageProfiles:
        """Learn from all rows whose language is not null."""
        spark = docs.sparkSession
        letters = spark.sparkContext.broadcast(letter_table())

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names: list[str] = []
            counter = Counter64()
            for batch in batches:
                labels = batch.column(1).to_pylist()
                names += sorted(set(labels) - set(names))
                number = {x: i for i, x in enumerate(names)}
                of = np.array([number[x] for x in labels], np.uint64)
                for block in blocks(batch.column(0)):
                    doc, gram = grams(block, letters.value)
                    counter.add((of[block.first : block.last][doc] << GRAM_BITS) | gram)
                if found := counter.drain():
                    yield rows(names, *found)
            if found := counter.drain(True):
                yield rows(names, *found)

        def rows(names: list[str], keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            language_of = pa.array(names, pa.string()).take(pa.array((keys >> GRAM_BITS).astype(np.int64)))
            return pa.RecordBatch.from_arrays(
                [language_of, pa.array((keys & GRAM_MASK).astype(np.int64)), pa.array(counts.astype(np.int64))],
                ["language", "gram", "n"],
            )

        counted = (
            docs.select(F.col(text).alias("t"), F.col(language).cast("string").alias("l")).where("l is not null")
            .mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
        )
        order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
        top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_LENGTH)
        profiles: dict[str, list[int]] = {}
        for row in top.orderBy("language", "rank").collect():  # at most PROFILE_LENGTH rows per language
            profiles.setdefault(row["language"], []).append(row["gram"])
        return cls(spark, profiles)

    def predict(self, docs: DataFrame, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
        """``docs`` with the language of each text and how close its profile is, from 0 to 1."""
        shared, languages = self.shared, np.array([*self.languages, UNKNOWN], object)

        @F.arrow_udf("struct<language string, score double>")
        def identify(column: pa.Array) -> pa.Array:
            known, ranks, letters = shared.value
            best, near = np.full(len(column), len(languages) - 1), np.zeros(len(column))
            for block in blocks(column) if len(languages) > 1 else ():
                doc, gram = grams(block, letters)
                if len(doc):
                    at, which, closeness = nearest(doc, gram, known, ranks)
                    best[block.first + at], near[block.first + at] = which, closeness
            return pa.StructArray.from_arrays([pa.array(languages[best], pa.string()), pa.array(near)], ["language", "score"])

        found = docs.withColumn("_found", identify(F.col(text)))
        return found.withColumns({language: F.col("_found.language"), score: F.col("_found.score")}).drop("_found")


def nearest(doc: np.ndarray, gram: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents that have n-grams, with the least out-of-place language and its closeness."""
    keys, counts = count_sorted((doc.astype(np.uint64) << GRAM_BITS) | gram)
    doc = (keys >> GRAM_BITS).astype(np.int64)
    order = np.lexsort((-counts, doc))
    doc, counts, gram = doc[order], counts[order], (keys & GRAM_MASK)[order]
    index = np.arange(len(doc))
    new_doc = np.r_[True, doc[1:] != doc[:-1]]
    first = np.maximum.accumulate(np.where(new_doc, index, 0))
    tie = np.maximum.accumulate(np.where(new_doc | np.r_[True, counts[1:] != counts[:-1]], index, 0))
    kept = index - first < PROFILE_LENGTH
    doc, gram, rank = doc[kept], gram[kept], (tie - first)[kept]
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
    hit = known[at] == gram
    apart = np.stack([
        np.add.reduceat(np.where(hit & (r[at] < PROFILE_LENGTH), np.abs(r[at] - rank), PROFILE_LENGTH), starts) for r in ranks
    ])
    most = PROFILE_LENGTH * np.diff(np.r_[starts, len(doc)])
    return doc[starts], apart.argmin(0), 1 - apart.min(0) / most


ship_with_tasks(__name__)
