"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut by the tokenizer's split pattern.  First tier: a minimal
perfect hash over the vocabulary tells whether a whole piece is one token.
Second tier, for the rest: the piece's bytes form a linked list, and a heap
hands out the adjacent pair of lowest rank until no pair is a token.
Workers remember recent words, so both tiers run once per distinct word.

Defined results: a null or empty text has no tokens and decodes to no bytes;
every row gives one row, repeated rows included; an existing column of the
output's name is replaced.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matcat.session import ship_with_tasks

#: The public split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode White_Space; a text may be cut before such a run without changing its pieces.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words, and merged pieces, that a worker remembers before it starts anew (about 60 MB each).
REMEMBERED_WORDS = 300_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, rank), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Minimal perfect hash: n keys on n slots, one displacement per small bucket of keys."""

    def __init__(self, shift: list[int], slots: list[int]):
        self.shift, self.slots, self.m, self.n = shift, slots, len(shift), len(slots)

    @classmethod
    def build(cls, keys: list[bytes], per_bucket: int = 3) -> PerfectHash:
        self = cls([0] * max(1, len(keys) // per_bucket), [-1] * len(keys))
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(self.m)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.m].append((h, i))
        order = sorted(range(self.m), key=lambda b: -len(buckets[b]))
        free = None
        for b in order:
            if len(buckets[b]) == 1:
                if free is None:
                    free = iter([s for s, i in enumerate(self.slots) if i < 0])
                slot = next(free)
                self.shift[b] = -slot - 1
                self.slots[slot] = buckets[b][0][1]
            elif buckets[b]:
                d = 0
                while True:
                    taken = {self._slot(h, d) for h, _ in buckets[b]}
                    if len(taken) == len(buckets[b]) and all(self.slots[s] < 0 for s in taken):
                        break
                    d += 1
                self.shift[b] = d
                for h, i in buckets[b]:
                    self.slots[self._slot(h, d)] = i
        return self

    def _slot(self, h: int, d: int) -> int:
        return (((h ^ (d * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 20) % self.n

    def candidate(self, key: bytes) -> int:
        """The only key index that can equal ``key``; the caller compares the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.m]
        return self.slots[self._slot(h, d) if d >= 0 else -d - 1]


class Encoder(dict):
    """Maps a word with the white space before it to its token ids, as int32 bytes."""

    def __init__(self, tokens: list[bytes], table: PerfectHash, pattern: str):
        super().__init__()
        self.tokens, self.table = tokens, table
        self.merged: dict[bytes, list[int]] = {}
        self.pieces = regex.compile(pattern).findall
        self.words = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
        rank = {t: i for i, t in enumerate(tokens)}
        self.single = [rank[bytes([b])] for b in range(256)]
        # joined[a][b]: the token that tokens a and b make together.
        none: dict[int, int] = {}
        self.joined = [none] * len(tokens)
        for t, r in rank.items():
            for i in range(1, len(t)):
                if (a := rank.get(t[:i])) is not None and (b := rank.get(t[i:])) is not None:
                    if self.joined[a] is none:
                        self.joined[a] = {}
                    self.joined[a][b] = r

    def ids(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self.merged) > REMEMBERED_WORDS:
            self.merged.clear()
        return b"".join(map(self.__getitem__, self.words(text)))

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            raw = piece.encode()
            i = self.table.candidate(raw)
            if self.tokens[i] == raw:
                ids.append(i)
            else:
                if raw not in self.merged:
                    self.merged[raw] = self.merge(raw)
                ids.extend(self.merged[raw])
        self[word] = out = array("i", ids).tobytes()
        return out

    def merge(self, raw: bytes) -> list[int]:
        """Join adjacent parts, lowest rank and then leftmost first, over a linked list of bytes."""
        n, joined = len(raw), self.joined
        part = [self.single[b] for b in raw]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # due[i]: what part i and the one after it make; heap entries that say otherwise are outdated.
        due = [joined[a].get(b, -1) for a, b in zip(part, part[1:])]
        due.append(-1)
        heap = [(r << 32) | i for i, r in enumerate(due) if r >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            r, i = top >> 32, top & 0xFFFFFFFF
            if due[i] != r:
                continue
            j = after[i]
            part[i], part[j], due[j] = r, -1, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                due[i] = new = joined[r].get(part[k], -1)
                if new >= 0:
                    heappush(heap, (new << 32) | i)
            else:
                due[i] = -1
            h = before[i]
            if h >= 0:
                due[h] = new = joined[part[h]].get(r, -1)
                if new >= 0:
                    heappush(heap, (new << 32) | h)
        return [p for p in part if p >= 0]


class Tokenizer:
    """A vocabulary shipped to the executors once; encodes and decodes text columns."""

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        tokens = read_ranks(ranks_path)
        self.pattern = pattern
        table = PerfectHash.build(tokens)
        # The last part stays empty here; each worker keeps its encoder there from task to task.
        self.shared = spark.sparkContext.broadcast((tokens, table.shift, table.slots, {}))

    def encode(self, docs: DataFrame, text: str = "text", ids: str = "token_ids") -> DataFrame:
        """``docs`` with the token ids of ``text`` as an array."""
        shared, pattern = self.shared, self.pattern

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens, shift, slots, kept = shared.value
            if pattern not in kept:
                kept[pattern] = Encoder(tokens, PerfectHash(shift, slots), pattern)
            encoder = kept[pattern]
            for batch in batches:
                for part in _slices(batch):
                    found = [encoder.ids(t) if t else b"" for t in part.column(text).to_pylist()]
                    offsets = np.zeros(len(found) + 1, np.int32)
                    np.cumsum([len(x) // 4 for x in found], out=offsets[1:])
                    values = pa.array(np.frombuffer(b"".join(found), np.int32))
                    yield _with_column(part, ids, pa.ListArray.from_arrays(pa.array(offsets), values))

        return docs.mapInArrow(run, _schema_with(docs, ids, T.ArrayType(T.IntegerType())))

    def decode(self, ids: str = "token_ids"):
        """A column with the bytes that the ids of column ``ids`` stand for."""
        shared = self.shared

        @F.arrow_udf(T.BinaryType())
        def decoded(column: pa.Array) -> pa.Array:
            tokens, _, _, kept = shared.value
            if "tokens" not in kept:
                kept["tokens"] = pa.array(tokens, pa.binary())
            # All tokens in a row are all texts in a row; only the borders between texts are wanted.
            found = kept["tokens"].take(column.flatten())
            _, borders, data = found.buffers()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(), dtype=np.int64)
            borders = np.frombuffer(borders, np.int32)[np.concatenate([[0], ends])] if len(found) else np.zeros(len(column) + 1, np.int32)
            return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(borders), data or pa.py_buffer(b"")])

        return decoded(F.col(ids))


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Small parts of a batch, so that only their texts are held as Python objects."""
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names, columns = list(batch.schema.names), list(batch.columns)
    if name in names:
        columns[names.index(name)] = values
    else:
        names, columns = [*names, name], [*columns, values]
    return pa.RecordBatch.from_arrays(columns, names)


def _schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The columns of ``df``, with ``name`` replaced in place or added at the end."""
    new = T.StructField(name, kind)
    fields = [new if f.name == name else f for f in df.schema.fields]
    return T.StructType(fields if name in df.columns else [*fields, new])


ship_with_tasks(__name__)
