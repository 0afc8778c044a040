"""Scores texts with a byte model learned by context-tree weighting.

A text is read as its lower-cased (A-Z) words with one blank between them and
an end mark.  Each byte is eight binary decisions.  Every decision has
Krichevsky-Trofimov estimates in the contexts of the last 0 to ``DEPTH``
bytes; context-tree weighting mixes them all, giving each depth the weight
that the training texts support.  The sum of log10 probabilities is the
text's score; ``bits_per_byte`` is its code length per byte.

The job also gathers the words of the training texts and returns a baseline:
the smoothed word-frequency probability of the same tokens.

The tree keeps every context of the training texts and is never in one place.
All contexts that end in the same ``ROOT`` bytes form a branch, and branches
are spread over the tasks; only the top of the tree, whose size has a bound
whatever the corpus, goes through the driver.  A text needs the chances of its
codes (a byte and the ``DEPTH`` bytes before it): those of many texts are
looked up together, once each, and sent back to the texts.  Likewise only
words that make up at least one in ``FREQUENT_WORDS`` tokens travel to every
task, and the others are joined.

Defined results: a null or empty text is just the end mark; without training
rows every bit costs one bit; every row gives one row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.llm.counting import Counter64, merge_counts
from matcat.llm.text_arrays import Block, Spans, blocks, is_space, lower_ascii, mix, symbol_values, word_spans
from matcat.session import ship_with_tasks, stored, work_path

DEPTH = 5
#: Bytes of context that all nodes of a branch share.
ROOT = 2
BRANCHES = 512
FREQUENT_WORDS = 1 << 19
#: Never part of UTF-8 text: stands before the first byte and after the last.
END = 0xFF
END_WORD = 0


def codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For each byte to predict: the byte and the ``DEPTH`` before it, newest first, as one number.

    Also the first position of each document (every document has its end mark).
    """
    data, offsets = lower_ascii(block.data), block.offsets
    inside = ~is_space(data)
    starts, _, before = word_spans(data, offsets)
    later = np.ones(len(starts), bool)
    later[before[:-1][before[:-1] < before[1:]]] = False
    keep = inside.copy()
    keep[starts[later] - 1] = True  # the last blank before a word
    length = np.diff(np.r_[0, np.cumsum(keep)][offsets])
    first = np.r_[0, np.cumsum(length + DEPTH + 1)]
    stream = np.full(first[-1], END, np.uint8)
    doc = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(doc)) + (doc + 1) * DEPTH + doc
    stream[at] = np.where(inside, data, 32)[keep]
    scored = np.ones(len(stream), bool)
    scored[(first[:-1, None] + np.arange(DEPTH)).ravel()] = False
    at = np.flatnonzero(scored)
    code = np.zeros(len(at), np.uint64)
    for j in range(DEPTH + 1):
        code = (code << np.uint64(8)) | stream[at - j]
    return code, np.r_[0, np.cumsum(length + 1)][:-1]


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash per lower-cased word (never ``END_WORD``), and the words before each document."""
    data = lower_ascii(block.data)
    starts, ends, before = word_spans(data, block.offsets)
    return Spans(symbol_values()[data]).hashes(starts, ends) | np.uint64(1), before


# ------------------------------------------------------------------ the tree

def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0 (Stirling's series after eight steps)."""
    shift = sum(np.log(x + i) for i in range(8))
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - shift


def kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a bit sequence under the Krichevsky-Trofimov estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - log(np.pi)


class Level(NamedTuple):
    """The nodes of one depth, by ascending key: the bits of a byte read so far, then the bytes before it."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    mixed: np.ndarray
    weight: np.ndarray
    parent: np.ndarray | None

    def chance(self) -> np.ndarray:
        """The estimator's probability of a 1."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def deepest(code: np.ndarray, n: np.ndarray) -> tuple[Level, np.ndarray]:
    """Nodes of depth ``DEPTH`` for counted codes, and each code's node for each of its eight bits."""
    top = np.uint64(8 * DEPTH)
    byte, context = code >> top, code & np.uint64((1 << (8 * DEPTH)) - 1)
    keys, zeros, ones, at, size = [], [], [], [], 0
    for bit in range(8):  # longer prefixes are larger numbers, so all keys come out in order
        prefix = (np.uint64(1) << np.uint64(bit)) | (byte >> np.uint64(8 - bit))
        nodes, node = np.unique((prefix << top) | context, return_inverse=True)
        one = np.bincount(node, np.where(bit_of(byte, bit), n, 0), len(nodes))
        keys.append(nodes)
        zeros.append(np.bincount(node, n, len(nodes)) - one)
        ones.append(one)
        at.append(node + size)
        size += len(nodes)
    zeros, ones = np.concatenate(zeros), np.concatenate(ones)
    return Level(np.concatenate(keys), zeros, ones, kt(zeros, ones), np.ones(size), None), np.array(at)


def bit_of(byte: np.ndarray, bit: int) -> np.ndarray:
    return ((byte >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)


def climb(level: Level, steps: int) -> list[Level]:
    """``level`` and the ``steps`` depths above it, shallowest first, weighted from below."""
    levels = [level]
    for _ in range(steps):
        below = levels[0]
        up = below.keys >> np.uint64(8)
        new = np.r_[True, up[1:] != up[:-1]][: len(up)]
        first = np.flatnonzero(new)
        zeros, ones, deeper = (np.add.reduceat(c, first) if len(first) else c for c in (below.zeros, below.ones, below.mixed))
        own = kt(zeros, ones)
        mixed = np.logaddexp(own, deeper) + log(0.5)
        levels[0] = below._replace(parent=np.cumsum(new) - 1)
        levels.insert(0, Level(up[first], zeros, ones, mixed, np.exp(own + log(0.5) - mixed), None))
    return levels


def descend(levels: list[Level], seen: np.ndarray, left: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Mixed probability of a 1 at each node of each level, for texts whose known context ends there.

    ``seen`` is what shallower depths add to it and ``left`` the weight they
    leave, for each node of the first level; both are returned for the last.
    """
    ones = []
    for level in levels:
        if ones:
            seen, left = below_seen[level.parent], below_left[level.parent]
        chance = level.chance()
        ones.append(seen + left * chance)
        below_seen, below_left = seen + left * level.weight * chance, left * (1 - level.weight)
    return ones, seen, left


class Trunk(NamedTuple):
    """The depths above ``ROOT``, as ``log10_chance`` takes them, and what they pass on to each node at ``ROOT``."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    keys: np.ndarray
    seen: np.ndarray
    left: np.ndarray


def trunk(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, mixed: np.ndarray) -> Trunk:
    """The top of the tree from all its nodes at depth ``ROOT``, in ascending order."""
    levels = climb(Level(keys, zeros, ones, mixed, np.ones(len(keys)), None), ROOT)
    start = len(levels[0].keys)
    chances, seen, left = descend(levels, np.zeros(start), np.ones(start))
    return Trunk([(level.keys, one) for level, one in zip(levels[:ROOT], chances)], keys, seen, left)


class Branch:
    """The tree below depth ``ROOT`` for all contexts of some newest bytes."""

    def __init__(self, code: np.ndarray, n: np.ndarray, top: Trunk):
        """``code``: the distinct codes with these newest bytes, ascending, and how often each occurs."""
        level, at = deepest(code, n)
        levels = climb(level, DEPTH - ROOT)
        root = np.searchsorted(top.keys, levels[0].keys)
        chances, _, _ = descend(levels, top.seen[root], top.left[root])
        self.levels = top.levels + [(level.keys, one) for level, one in zip(levels, chances)]
        byte, self.code, self.chance = code >> np.uint64(8 * DEPTH), code, np.zeros(len(code))
        for bit in range(8):
            one = chances[-1][at[bit]]
            self.chance += np.log10(np.where(bit_of(byte, bit), one, 1 - one))

    def log10_chance(self, asked: np.ndarray) -> np.ndarray:
        out, new = np.zeros(len(asked)), np.ones(len(asked), bool)
        if len(self.code):
            at = np.minimum(np.searchsorted(self.code, asked), len(self.code) - 1)
            new = self.code[at] != asked
            out = self.chance[at]
        out[new] = log10_chance(self.levels, asked[new])
        return out


def log10_chance(levels: list[tuple[np.ndarray, np.ndarray]], code: np.ndarray) -> np.ndarray:
    """Log10 probability of each code's byte after the bytes before it."""
    out = np.zeros(len(code))
    top = np.uint64(8 * DEPTH)
    byte, context = code >> top, code & np.uint64((1 << (8 * DEPTH)) - 1)
    for bit in range(8):
        prefix = (np.uint64(1) << np.uint64(bit)) | (byte >> np.uint64(8 - bit))
        one, open_ = np.full(len(code), 0.5), np.arange(len(code))
        for d, (keys, chance) in enumerate(levels):
            if not len(keys) or not len(open_):
                break
            shift = np.uint64(8 * d)
            key = (prefix[open_] << shift) | (context[open_] >> np.uint64(8 * (DEPTH - d)))
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[at] == key
            open_, at = open_[hit], at[hit]
            one[open_] = chance[at]
        out += np.log10(np.where(bit_of(byte, bit), one, 1 - one))
    return out


class Lookup:
    """Values of sorted 64-bit keys by open addressing; misses are returned apart."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(10, int(len(keys)).bit_length() + 2)
        self.keys, self.values = np.r_[keys, np.uint64(0)], np.r_[values, np.zeros(1, values.dtype)]
        self.table = np.full(1 << self.bits, len(keys), np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        self.steps = 0
        while len(left):
            free = self.table[slot] == len(keys)
            self.table[slot[free]] = left[free]
            lost = self.table[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)
            self.steps += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of every key, and the positions of keys that are not there."""
        slot = self._slot(keys)
        at = self.table[slot]
        out = self.values[at]
        open_ = np.flatnonzero(self.keys[at] != keys)
        slot = slot[open_]
        for _ in range(self.steps - 1):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            at = self.table[slot]
            hit = self.keys[at] == keys[open_]
            out[open_[hit]] = self.values[at[hit]]
            open_, slot = open_[~hit], slot[~hit]
        return out, open_


# ----------------------------------------------------------------- the job

def by_branch(code: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Codes and their values as bytes, apart for each branch: by a hash of the newest ``ROOT`` bytes."""
    newest = (code >> np.uint64(8 * (DEPTH - ROOT))) & np.uint64((1 << (8 * ROOT)) - 1)
    branch = (mix(newest + np.uint64(1)) % np.uint64(BRANCHES)).astype(np.int64)
    order = np.argsort(branch, kind="stable")
    edges = np.flatnonzero(np.diff(branch[order], prepend=-1, append=-1))
    for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = order[i:j]
        yield int(branch[part[0]]), [v[part].tobytes() for v in (code, *values)]


def count_training(texts: DataFrame) -> DataFrame:
    """How often codes and words occur in the only column of ``texts``, counted apart in each task.

    Rows with a ``branch`` hold many ascending codes and their counts as
    bytes; the others hold one word and its count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = Counter64(), Counter64()
        for batch in batches:
            for block in blocks(batch.column(0)):
                grams.add(codes(block)[0])
                ends = np.full(block.last - block.first, END_WORD, np.uint64)
                words.add(np.r_[word_hashes(block)[0], ends])
            yield from rows(grams.drain(), words.drain())
        yield from rows(grams.drain(True), words.drain(True))

    def rows(grams: tuple | None, words: tuple | None) -> Iterator[pa.RecordBatch]:
        for branch, packed in by_branch(*grams) if grams else ():
            yield pa.RecordBatch.from_pylist([{"branch": branch, "codes": packed[0], "counts": packed[1]}], schema)
        if words:
            none = [pa.nulls(len(words[0]), f.type) for f in list(schema)[:3]]
            yield pa.RecordBatch.from_arrays([*none, pa.array(words[0].view(np.int64)), pa.array(words[1].astype(np.int64))], schema=schema)

    schema = pa.schema([("branch", pa.int32()), ("codes", pa.binary()), ("counts", pa.binary()), ("word", pa.int64()), ("n", pa.int64())])
    return texts.mapInArrow(run, "branch int, codes binary, counts binary, word long, n long")


def wanted_codes(texts: DataFrame) -> DataFrame:
    """(branch, part, codes): the distinct codes of the texts of each part; ``texts``: part, text, sorted by part in a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, now = Counter64(), None
        for batch in batches:
            parts = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
            for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if now not in (None, int(parts[i])):
                    yield from rows(now, counter.drain(True))
                now = int(parts[i])
                for block in blocks(batch.column(1).slice(i, j - i)):
                    counter.add(codes(block)[0])
                    yield from rows(now, counter.drain())
        yield from rows(now, counter.drain(True))

    def rows(part: int | None, found: tuple | None) -> Iterator[pa.RecordBatch]:
        for branch, packed in by_branch(found[0]) if found else ():
            yield pa.RecordBatch.from_pylist([{"branch": branch, "part": part, "codes": packed[0]}], schema)

    schema = pa.schema([("branch", pa.int32()), ("part", pa.int32()), ("codes", pa.binary())])
    return texts.mapInArrow(run, "branch int, part int, codes binary")


def merged(packed: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending codes and summed counts of one branch."""
    if not packed:
        return np.zeros(0, np.uint64), np.zeros(0)
    code, n = merge_counts([(np.frombuffer(c, np.uint64), np.frombuffer(k, np.int64)) for c, k in packed])
    return code, n.astype(np.float64)


def learn_trunk(grams: DataFrame) -> Trunk:
    """The top of the tree; a node of it is at most 8 bits after ``ROOT`` bytes, however large the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((b, c, n) for batch in batches for b, c, n in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(rows, lambda row: row[0]):
            root = climb(deepest(*merged([row[1:] for row in group]))[0], DEPTH - ROOT)[0]
            yield pa.RecordBatch.from_arrays([pa.array(root.keys.view(np.int64)), *map(pa.array, root[1:4])], ["key", "zeros", "ones", "mixed"])

    sorted_grams = grams.select("branch", "codes", "counts").repartition("branch").sortWithinPartitions("branch")
    found = sorted_grams.mapInArrow(run, "key long, zeros double, ones double, mixed double").toPandas().sort_values("key")
    return trunk(found["key"].to_numpy(np.int64).view(np.uint64), *(found[c].to_numpy(np.float64) for c in ("zeros", "ones", "mixed")))


def code_chances(grams: DataFrame, wanted: DataFrame, top: Trunk) -> DataFrame:
    """(part, codes, chances): log10 probabilities of the ``wanted`` codes under the tree of the counted ``grams``."""
    shared = grams.sparkSession.sparkContext.broadcast(top)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(rows, lambda row: row[0]):
            packed, branch = [], None
            for _, part, code, counts in group:  # the counted codes come first
                if part < 0:
                    packed.append((code, counts))
                    continue
                if branch is None:
                    branch, packed = Branch(*merged(packed), shared.value), []
                chance = branch.log10_chance(np.frombuffer(code, np.uint64)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([code]), pa.array([chance.tobytes()])], ["part", "codes", "chances"])

    both = grams.select("branch", F.lit(-1).alias("part"), "codes", "counts").unionByName(wanted, allowMissingColumns=True)
    return both.repartition("branch").sortWithinPartitions("branch", "part").mapInArrow(run, "part int, codes binary, chances binary")


def _delete(spark: SparkSession, folder: str) -> None:
    """Free the disk of a table that this job wrote and has read for the last time."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with scores under a model of the only column of ``training``.

    Adds n_tokens, n_known, train_tokens (long), base_score, score and
    bits_per_byte (double).
    """
    spark = docs.sparkSession
    folder = work_path(spark, "context-tree")
    counted = stored(count_training(training), f"{folder}/counted")
    grams = counted.where(F.col("branch").isNotNull())
    words = stored(counted.where(F.col("branch").isNull()).groupBy("word").agg(F.sum("n").alias("c")), f"{folder}/words")
    tokens, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    is_frequent = F.col("c") * FREQUENT_WORDS >= F.lit(tokens)
    frequent = words.where(is_frequent).toPandas()  # at most FREQUENT_WORDS rows
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(np.int64).view(np.uint64), np.log10(frequent["c"].to_numpy(np.float64) + 0.5)))

    others = [f for f in docs.schema.fields if f.name != text]
    other = F.struct(*[F.col(f"`{f.name}`") for f in others]) if others else F.struct(F.lit(0).alias("none"))
    # Texts of one part are scored together, with the chances of just their codes.
    texts = docs.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("t"), other.alias("o"))
    texts = stored(texts, f"{folder}/texts")
    wanted = stored(wanted_codes(texts.select("part", "t")), f"{folder}/wanted")
    chances = stored(code_chances(grams, wanted, learn_trunk(grams)), f"{folder}/chances")
    for read in ("counted", "wanted"):
        _delete(spark, f"{folder}/{read}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, packed, chance_of, now = Lookup(*shared.value), [], None, None
        for batch in batches:
            parts, is_text = batch.column(0).to_numpy(), batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(parts * 2 + is_text, prepend=-1, append=-1))
            for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if parts[i] != now:
                    packed, chance_of, now = [], None, parts[i]
                if not is_text[i]:
                    packed += zip(batch.column(3).slice(i, j - i).to_pylist(), batch.column(4).slice(i, j - i).to_pylist())
                    continue
                if chance_of is None:
                    chance_of = Lookup(*(np.concatenate([np.frombuffer(p[k], t) for p in packed]) for k, t in enumerate((np.uint64, np.float32))))
                    packed = []
                for block in blocks(batch.column(2).slice(i, j - i)):
                    yield scored_block(block, batch.column(1).slice(i + block.first, block.last - block.first), chance_of, known)

    def scored_block(block: Block, row: pa.Array, chance_of: Lookup, known: Lookup) -> pa.RecordBatch:
        n = block.last - block.first
        code, first = codes(block)
        word, before = word_hashes(block)
        log_count, rare = known.find(word)
        log_count[rare] = 0
        doc = np.repeat(np.arange(n), np.diff(before))
        of_rare = np.bincount(doc[rare], minlength=n)
        return pa.RecordBatch.from_arrays([
            row, pa.array(np.diff(np.r_[first, len(code)])), pa.array(np.diff(before) + 1),
            pa.array(np.diff(before) - of_rare), pa.array(np.bincount(doc, log_count, n)),
            pa.array(np.add.reduceat(chance_of.find(code)[0].astype(np.float64), first)),
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(of_rare)].astype(np.int32)), pa.array(word[rare].view(np.int64))),
        ], ["row", "n_bytes", "n_tokens", "n_frequent", "base", "score", "rare"])

    both = texts.select("part", "row", "t").unionByName(chances, allowMissingColumns=True)
    together = both.repartition("part").sortWithinPartitions("part", F.col("row").asc_nulls_first())
    schema = "row long, n_bytes long, n_tokens long, n_frequent long, base double, score double, rare array<long>"
    scored = stored(together.mapInArrow(run, schema), f"{folder}/scored")
    _delete(spark, f"{folder}/chances")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("word", "row").agg(F.count("*").alias("times"))
    joined = rare.join(words.where(~is_frequent), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_base"),
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    end = words.where(F.col("word") == END_WORD).first()
    ends = end["c"] if end else 0
    size = log10(tokens + 0.5 * (distinct + 1))
    new = {
        "n_tokens": F.col("n_tokens"), "n_known": F.col("n_frequent") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0)),
        "train_tokens": F.lit(tokens).cast("long"),
        "base_score": F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + F.lit(log10(ends + 0.5)) - F.col("n_tokens") * size,
        "score": F.col("score"), "bits_per_byte": -F.col("score") / (F.col("n_bytes") * log10(2)),
    }
    kept = [F.col(f"o.`{f.name}`") for f in others if f.name not in new]
    return texts.select("row", "o").join(scored.drop("rare"), "row").join(joined, "row", "left").select(*kept, *[c.alias(name) for name, c in new.items()])


ship_with_tasks(__name__)
