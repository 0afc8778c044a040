"""Groups spelling variants: words one letter apart, each led to its most frequent neighbour.

A word is described by how many letters it has of each letter group.  One
inserted letter raises one of these counts by one; a replaced letter raises
one and lowers one, or changes none.  The words lie in a trie with one level
per letter group, and every word searches it depth first for words that are
longer by one letter or as long, with a budget of one surplus and one deficit
letter.  Words in the leaves it reaches are verified letter by letter.

The upper levels of the trie are the Spark partitioning: words are sent to the
branches their budget allows, as deep as it takes to keep branches small.
All words that are searched for in one branch walk down it together.

Defined results: null texts have no words; repeated rows count each time; an
empty table gives an empty result.  Only the text column is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matcat.llm.text_arrays import blocks, lower_ascii
from matcat.llm.word_arrays import cut_words
from matcat.session import ship_with_tasks, work_path

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
MORE_FREQUENT = 2
GROUPS = 12
#: Branches hold fewer words than this, or differ in no letter count.
BRANCH_WORDS = 20_000
# Below this many pairs of a branch and its visitors, all levels are compared at once.
FEW_PAIRS = 4096
PAIRS_AT_ONCE = 1 << 20
BLOCK_BYTES = 8 << 20


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case, added up by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), BLOCK_BYTES):
                data = lower_ascii(block.data)
                lead = data == 0xC3  # the first of the two bytes of U+00C0 to U+00FF
                letter = lead | ((data >= 97) & (data <= 122))
                letter[1:] |= lead[:-1]
                words = cut_words(data, block.offsets, letter)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                yield pa.RecordBatch.from_arrays([words.distinct, pa.array(counts)], ["word", "n"])

    return docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: pa.Array) -> np.ndarray:
    """One row per word and one byte per letter (all are below U+0100), padded with zeros."""
    packed = np.array([w.encode("latin-1") for w in words.to_pylist()], "S")
    return packed.view(np.uint8).reshape(len(words), -1)


def group_counts(chars: np.ndarray) -> np.ndarray:
    """How many letters of each group each word has."""
    counts = np.zeros((len(chars), GROUPS), np.int32)
    for place in range(chars.shape[1]):
        used = np.flatnonzero(chars[:, place])
        counts[used, chars[used, place] % GROUPS] += 1
    return counts


def letter_parity(chars: np.ndarray) -> np.ndarray:
    """64 bits per word, each letter turning one over: words one letter apart differ in two at most."""
    bits = np.where(chars > 0, np.left_shift(np.uint64(1), chars.astype(np.uint64) % np.uint64(64)), np.uint64(0))
    return np.bitwise_xor.reduce(bits, axis=1)


def budget_steps(levels: int) -> np.ndarray:
    """Changes to the first ``levels`` counts that a search may meet: none, one surplus, one surplus and a later deficit.

    A deficit never comes first, so of two words only one finds the other.
    """
    steps = [np.zeros(levels, np.int32)]
    for i in range(levels):
        for j in [None, *range(i + 1, levels)]:
            step = np.zeros(levels, np.int32)
            step[i] = 1
            if j is not None:
                step[j] = -1
            steps.append(step)
    return np.array(steps)


def branch_keys(counts: np.ndarray) -> np.ndarray:
    """A number for the trie branch with these leading counts; equal numbers of different branches only cost time."""
    weights = np.random.default_rng(7).integers(1, 1 << 62, GROUPS, np.int64)
    return (counts.astype(np.int64) * weights[: counts.shape[1]]).sum(1)


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` are the same row of ``a`` with one letter replaced, or one inserted."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    size, longer = (a > 0).sum(1), (b > 0).sum(1) - (a > 0).sum(1)
    same = a == b
    start = np.argmin(same, axis=1)  # the first letter that differs
    shifted = (a[:, :-1] == b[:, 1:]) | (np.arange(width - 1) < start[:, None])
    inserted = shifted.all(1) if len(a) else np.zeros(0, bool)
    return np.where(longer == 1, inserted, (longer == 0) & ((~same).sum(1) == 1)) & (size > 0)


def search_branch(own: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of words ``asking`` (letters) and of the words of a trie branch they find, each pair once."""
    own_counts, counts = group_counts(own), group_counts(asking)
    own_bits, bits = letter_parity(own), letter_parity(asking)
    own_names, names = (np.ascontiguousarray(x).view(f"S{x.shape[1]}")[:, 0] for x in (own, asking))
    order = np.lexsort(own_counts.T[::-1])
    own_counts = own_counts[order]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    leaves: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0

    def verify() -> None:
        nonlocal held
        if leaves:
            q, at = np.concatenate([x for x, _ in leaves]), np.concatenate([x for _, x in leaves])
            w = order[at]
            likely = np.flatnonzero(np.bitwise_count(bits[q] ^ own_bits[w]) <= 2)
            for part in np.array_split(likely, len(likely) // PAIRS_AT_ONCE + 1):
                good = part[one_letter_apart(asking[q[part]], own[w[part]])]
                # Words with equal counts find each other; only the first in order reports it.
                twice = (counts[q[good]] == own_counts[at[good]]).all(1)
                good = good[~twice | (names[q[good]] < own_names[w[good]])]
                found.append((q[good], w[good]))
        leaves.clear()
        held = 0

    stack = [(0, len(own), 0, np.arange(len(asking)), np.zeros(len(asking), bool), np.zeros(len(asking), bool))]
    while stack:
        low, high, level, who, surplus, deficit = stack.pop()
        if level == GROUPS or (high - low) * len(who) <= FEW_PAIRS:
            rest = own_counts[None, low:high, level:] - counts[who, None, level:]
            more, less = np.maximum(rest, 0).sum(2), np.maximum(-rest, 0).sum(2)
            first_up = np.take_along_axis(rest, (rest != 0).argmax(2)[..., None], 2)[..., 0] >= 0 if level < GROUPS else True
            fits = (more + surplus[:, None] <= 1) & (less + deficit[:, None] <= 1) & (first_up | surplus[:, None]) & (less + deficit[:, None] <= more + surplus[:, None])
            q, w = np.nonzero(fits)
            leaves.append((who[q], w + low))
            held += len(q)
            if held > PAIRS_AT_ONCE:
                verify()
            continue
        column = own_counts[low:high, level]
        edges = np.flatnonzero(np.diff(column, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            step = column[a] - counts[who, level]
            go = (step == 0) | ((step == 1) & ~surplus) | ((step == -1) & surplus & ~deficit)
            if go.any():
                stack.append((low + a, low + b, level + 1, who[go], surplus[go] | (step[go] == 1), deficit[go] | (step[go] == -1)))
    verify()
    q, w = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
    return q, w


def branch_depth(words: DataFrame) -> int:
    """The fewest trie levels that cut ``words`` into branches below ``BRANCH_WORDS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = group_counts(letters(batch.column(0)))
            for depth in range(1, GROUPS + 1):
                keys, sizes = np.unique(branch_keys(counts[:, :depth]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), depth)), pa.array(keys), pa.array(sizes)], ["depth", "key", "n"])

    sizes = words.select("word").mapInArrow(run, "depth long, key long, n long").groupBy("depth", "key").agg(F.sum("n").alias("n"))
    largest = sizes.groupBy("depth").agg(F.max("n").alias("n")).where(F.col("n") < BRANCH_WORDS)
    return largest.agg(F.min("depth")).first()[0] or GROUPS


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of distinct ``words`` (columns word, n) that are one letter apart."""
    depth = branch_depth(words)
    steps = budget_steps(depth)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = group_counts(letters(batch.column(0)))[:, :depth]
            for k, step in enumerate([steps[0] * 0, *steps]):  # first the words as part of their own branch
                keys = pa.array(branch_keys(counts + step))
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.full(len(keys), k > 0)), *batch.columns], ["branch", "asks", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own, asking = table.filter(pc.invert(table["asks"])), table.filter(table["asks"])
        if not own.num_rows or not asking.num_rows:
            return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
        q, w = search_branch(letters(own["word"]), letters(asking["word"]))
        a, b = asking.take(pa.array(q)), own.take(pa.array(w))
        both = lambda x, y: pa.chunked_array([*x.chunks, *y.chunks], x.type)
        return pa.table({"word": both(a["word"], b["word"]), "near": both(b["word"], a["word"]), "near_n": both(b["n"], a["n"])})

    sent = words.select("word", "n").mapInArrow(send, "branch long, asks boolean, word string, n long")
    return sent.groupBy("branch").applyInArrow(search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links word -> form lead in the end; each round doubles the steps taken.

    Forms are more frequent than their variants, so no links lead in a circle.
    """
    spark = forms.sparkSession
    folder = work_path(spark, "roots")
    roots, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        roots.write.parquet(f"{folder}/{turn}")
        roots = spark.read.parquet(f"{folder}/{turn}")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots, turn = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), turn + 1


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one letter apart, if it is
    ``MORE_FREQUENT`` times as frequent; ``root`` is the last of the forms that
    follow from there, or the word itself.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "spelling")
    word_counts(docs, text).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = (-F.col("best.less") >= MORE_FREQUENT * F.col("n"))
    words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.less")).alias("form_n")
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_with_tasks(__name__)
