"""Phrases whose words occur together more often than their parts suggest.

Every word of a piece of text (the stretch between two punctuation marks)
opens one window: itself and the words after it, up to the longest phrase,
padded with nulls where the piece ends.  Only these longest windows are
counted.  A window's count is also the count of each of its beginnings, so
ROLLUP over the window's columns gives how often every shorter phrase, every
word and any word at all occurs.

Phrases too rare to matter lose their last word before ROLLUP: they still
count for their beginnings, but no longer cost a row each.

Defined results: null and empty texts have no words; texts without a language
are counted as ``und``; repeated rows count each time; an empty table gives an
empty result.  Only the columns named as text and language are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matcat.llm.text_arrays import blocks, lower_ascii
from matcat.llm.word_arrays import cut_words
from matcat.session import ship_with_tasks, work_path

LONGEST = 3
MIN_COUNT = 10
#: A phrase goes if a longer candidate around it occurs in at least this percentage of its places.
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
# The best rows of a language are found in this many parts before one task ranks them.
PARTS = 64
BLOCK_BYTES = 8 << 20


def _count_block(data: np.ndarray, offsets: np.ndarray, langs: pa.Array, longest: int) -> list[pa.Array]:
    """Distinct padded windows of whole documents: all words but the last with the language, the last, the count."""
    ends_piece = np.isin(data, np.frombuffer(BREAKS, np.uint8))
    words = cut_words(lower_ascii(data), offsets, ~(ends_piece | np.isin(data, np.frombuffer(SPACES, np.uint8))))
    n, size = len(words.codes), len(words.distinct) + 1
    piece = np.cumsum(ends_piece, dtype=np.int64)[words.starts] + words.docs
    langs = langs.dictionary_encode()
    own = langs.indices.to_numpy()[words.docs]
    key, parts = own.astype(np.int64), []
    for ahead in range(longest):
        code = np.zeros(n, np.int64)  # 0: the piece has ended
        code[: n - ahead] = np.where(piece[ahead:] == piece[: n - ahead], words.codes[ahead:] + 1, 0)
        parts.append(code)
        if n and int(key.max()) * size >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + code
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    first = order[starts]
    distinct = pa.concat_arrays([pa.array([""], pa.string()), words.distinct])
    columns = [distinct.take(pa.array(code[first])) for code in parts]
    head = pc.binary_join_element_wise(*columns[:-1], langs.dictionary.take(pa.array(own[first])), "\t")
    return [head, columns[-1], pa.array(np.diff(np.append(starts, n)))]


def longest_windows(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST) -> DataFrame:
    """(head, last, n): padded windows of ``longest`` words, added up within blocks of documents.

    ``head`` holds all words but the last, and the language, between tabs; padding is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), BLOCK_BYTES):
                langs = batch.column(1).slice(block.first, block.last - block.first)
                if len(block.data):
                    yield pa.RecordBatch.from_arrays(_count_block(block.data, block.offsets, langs, longest), ["head", "last", "n"])

    columns = docs.select(F.col(text).cast("string"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)))
    return columns.mapInArrow(run, "head string, last string, n long")


def phrase_counts(windows: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, words, n): every phrase of the windows that occurs ``min_count`` times, and n of no words for the language.

    Windows are shuffled once, by all their words but the last, so that the
    longest phrases and those a word shorter are both summed in place.
    """
    top = windows.repartition("head").groupBy("head", "last").agg(F.sum("n").alias("n"))
    top = top.withColumn("of_head", F.sum("n").over(Window.partitionBy("head")))
    names = [f"w{i + 1}" for i in range(longest)]
    parts = F.split("head", "\t", longest)
    word = lambda i: F.nullif(F.get("parts", F.lit(i)), F.lit(""))
    # Words that make a phrase too rare to matter go; the window still counts for what comes before them.
    often = F.col("of_head") >= min_count
    columns = top.withColumn("parts", parts).select(
        F.get("parts", F.lit(longest - 1)).alias("lang"), *[word(i).alias(names[i]) for i in range(longest - 2)],
        F.when(often, word(longest - 2)).alias(names[-2]), F.when(F.col("n") >= min_count, F.nullif("last", F.lit(""))).alias(names[-1]), "n",
    )
    merged = columns.groupBy("lang", *names).agg(F.sum("n").alias("n"))
    sums = merged.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # Each column summed over sets one more of the lowest bits; nulls in the others are padding.
    size = len(names) - F.bit_count("level").cast("int")
    words = F.filter(F.array(*names), lambda w: w.isNotNull())
    return sums.where((size >= 0) & (F.size(words) == size) & ((F.col("n") >= min_count) | (size == 0))).select("lang", words.alias("words"), "n")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT, top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two
    parts do, ``n`` the words of the language.  The score is a million times
    a*a / (l*r), rounded down, at the cut of the phrase that gives the least.
    """
    spark = docs.sparkSession
    path = work_path(spark, "phrases")
    phrase_counts(longest_windows(docs, text, lang, longest), min_count, longest).write.parquet(path)
    counts = spark.read.parquet(path)
    joined = lambda words: F.array_join(words, " ")
    known = counts.where(F.size("words") > 0).select("lang", joined("words").alias("part"), "n")
    candidates = counts.where(F.size("words") > 1).select("lang", "words", joined("words").alias("phrase"), F.col("n").alias("a"))

    cut = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", joined(F.expr("slice(words, 1, k)")).alias("first"), joined(F.expr("slice(words, k + 1, size(words))")).alias("rest"))
    cut = cut.join(known.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(known.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    wide = lambda c: f"cast({c} as decimal(15, 0))"
    score = F.expr(f"(1000000BD * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every shorter phrase inside a candidate, with how often the candidate occurs.
    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    inner = candidates.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("around"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    parts = free.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


ship_with_tasks(__name__)
