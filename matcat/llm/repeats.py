"""Finds text spans of a fixed length that occur more than once, over any number of documents.

A window is ``window`` consecutive symbols (bytes or words).  Every window is
filed under its anchor: of its runs of ``gram`` symbols, the one with the
smallest hash.  Neighbouring windows mostly share their anchor, so a document
becomes a path of segments, each all windows of one anchor occurrence, and
equal windows always meet under equal anchors.

* Anchors that occur once hold no repeat and are left out first.
* Segments with equal content are one node; every copy of it repeats whole.
* Only where an anchor has different segments (the ends of a repeated
  passage) are their texts fetched and compared window by window.

A document is known by ``doc``, a 64-bit hash of its id and text, and has a
``place`` among the others: its id; rows without one come first.  Rows with
equal id and text are searched as one document; as all but one of them are
later copies, :func:`cut` takes every window out of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matcat.llm.text_arrays import Block, Spans, blocks, mix, symbol_values, word_spans
from matcat.session import ship_with_tasks, work_path

PLACE = np.uint64((1 << 24) - 1)
#: A segment's start times this, plus its number of windows, is one number.
START = 4096


class Measure(NamedTuple):
    """What a window is: its symbols, its length in them, and the length of an anchor."""

    words: bool
    window: int
    gram: int


def symbols(block: Block, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol values, first and last byte of each symbol, and the symbols before each document."""
    if not words:
        at = np.arange(len(block.data))
        return symbol_values()[block.data], at, at + 1, block.offsets
    starts, ends, before = word_spans(block.data, block.offsets)
    return Spans(symbol_values()[block.data]).hashes(starts, ends), starts, ends, before


def segments(values: np.ndarray, before: np.ndarray, m: Measure) -> tuple[np.ndarray, ...]:
    """Document, start in it, number of windows, anchor and content hash of each segment of a block."""
    spans = Spans(values)
    grams = spans.all_of_length(m.gram)
    width = m.window - m.gram + 1
    if len(grams) < width:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    best = (grams & ~PLACE) | (np.arange(len(grams)).astype(np.uint64) & PLACE)
    size = 1
    while size * 2 <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if width > size:
        best = np.minimum(best[: size - width], best[width - size :])
    doc = np.repeat(np.arange(len(before) - 1), np.diff(before))[: len(best)]
    inside = np.arange(len(best)) + m.window <= before[doc + 1]
    place = best & PLACE
    new = np.r_[True, (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])] & inside
    first = np.flatnonzero(new)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    count = np.add.reduceat(inside.astype(np.int64), first)
    anchor = grams[first + ((place[first] - first.astype(np.uint64)) & PLACE).astype(np.int64)]
    return doc[first], first - before[doc[first]], count, anchor, spans.hashes(first, first + count - 1 + m.window)


def document_key(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.coalesce(text, F.lit("")))


def _longs(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns]


def _all_segments(docs: DataFrame, m: Measure) -> DataFrame:
    """(anchor, content, place, doc, at) for ``docs`` (place, doc, text); ``at`` is start and number of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, names = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in blocks(batch.column(2)):
                values, _, _, before = symbols(block, m.words)
                doc, start, count, anchor, content = segments(values, before, m)
                doc += block.first
                yield pa.RecordBatch.from_arrays(_longs(anchor, content, places[doc], names[doc], start * START + count), ["anchor", "content", "place", "doc", "at"])

    return docs.mapInArrow(run, "anchor long, content long, place long, doc long, at long")


def _pieces(docs: DataFrame, m: Measure) -> DataFrame:
    """The text of each wanted segment; ``docs``: place, doc, text, wanted (array of anchor, at, copies)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, names, wanted = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            offsets, fields = wanted.offsets.to_numpy(), [f.to_numpy() for f in wanted.values.flatten()]
            for block in blocks(batch.column(2)):
                _, opens, closes, before = symbols(block, m.words)
                part = slice(offsets[block.first], offsets[block.last])
                anchor, at, copies = (f[part] for f in fields)
                doc = np.repeat(np.arange(block.last - block.first), np.diff(offsets[block.first : block.last + 1]))
                first = before[doc] + at // START
                a, b = opens[first], closes[first + at % START + m.window - 2]
                data = block.data.tobytes()
                text = pa.array([data[i:j] for i, j in zip(a.tolist(), b.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*_longs(anchor, places[block.first + doc], names[block.first + doc], at, copies), text], ["anchor", "place", "doc", "at", "copies", "piece"])

    return docs.mapInArrow(run, "anchor long, place long, doc long, at long, copies long, piece binary")


def _compare(pieces: DataFrame, m: Measure, keep_first: bool) -> DataFrame:
    """(doc, start, stop): repeated stretches among pieces that are sorted by anchor."""

    def repeated(table: pa.Table) -> pa.RecordBatch:
        place, doc, at, copies = (table[c].to_numpy() for c in ("place", "doc", "at", "copies"))
        text = table["piece"].combine_chunks()
        text = text if isinstance(text, pa.Array) else text.chunk(0)
        offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        block = Block(0, len(text), np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])
        values, _, _, before = symbols(block, m.words)
        hashes = Spans(values).all_of_length(m.window)
        count = at % START
        piece = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        own, start = hashes[before[piece] + step], (at // START)[piece] + step
        order = np.lexsort((start, doc[piece], place[piece], own))
        same = own[order][1:] == own[order][:-1]
        hit = np.zeros(len(own), bool)
        hit[order[1:][same]] = True
        if not keep_first:
            hit[order[:-1][same]] = True
            hit |= copies[piece] > 1
        opens = hit & ~np.r_[False, hit[:-1] & (piece[1:] == piece[:-1])]
        closes = hit & ~np.r_[hit[1:] & (piece[1:] == piece[:-1]), False]
        return pa.RecordBatch.from_arrays(_longs(doc[piece[opens]], start[opens], start[closes] + m.window), ["doc", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch.column(0).to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if last or held and held[-1].column(0)[-1].as_py() != anchor[0]:
                yield repeated(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield repeated(pa.Table.from_batches(held))

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc long, start long, stop long")


def repeated_stretches(docs: DataFrame, m: Measure, keep_first: bool) -> DataFrame:
    """(doc, gone): for each of ``docs`` (place, doc, text) the stretches [start, stop) of symbols in repeated windows.

    With ``keep_first`` the earliest occurrence of a window (by place,
    doc and start) does not count as repeated.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "repeats")
    every = _all_segments(docs, m)
    shared = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    every.join(shared, "anchor").write.parquet(f"{folder}/segments")
    found = spark.read.parquet(f"{folder}/segments")

    place = F.struct("place", "doc", "at")
    found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first")).write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    whole = found.join(contents.where("copies > 1"), ["anchor", "content"])
    whole = whole.where(place != F.col("first")) if keep_first else whole
    start = F.floor(F.col("at") / START)
    whole = whole.select("doc", start.alias("start"), (start + F.col("at") % START + (m.window - 1)).alias("stop"))

    forks = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    wanted = contents.join(forks, "anchor").groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("anchor", "first.at", "copies")).alias("wanted"))
    once = docs.join(wanted, "doc").dropDuplicates(["doc"])  # a row that comes again is no later copy of its own pieces
    pieces = _pieces(once.select("place", "doc", "text", "wanted"), m)
    stretches = whole.unionByName(_compare(pieces, m, keep_first))
    return stretches.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("gone"))


def cut(docs: DataFrame, gone: DataFrame, m: Measure, key: str) -> DataFrame:
    """(key, kept, n_symbols, n_removed, n_spans) for each row of ``docs`` (key, doc, text) without its stretches.

    Of rows with equal ``doc`` all but one lose every window.
    ``kept`` is binary: the bytes left, or the words left joined by one blank.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = batch.column(2)
            offsets = gone.offsets.to_numpy()
            starts, stops = (f.to_numpy() for f in gone.values.flatten())
            copy = batch.column(3).to_numpy() > 1
            for block in blocks(batch.column(1)):
                _, opens, closes, before = symbols(block, m.words)
                n = block.last - block.first
                part = slice(offsets[block.first], offsets[block.last])
                base = before[np.repeat(np.arange(n), np.diff(offsets[block.first : block.last + 1]))]
                depth = np.zeros(before[-1] + 1, np.int64)
                np.add.at(depth, base + starts[part], 1)
                np.add.at(depth, base + stops[part], -1)
                size = np.diff(before)
                doc = np.repeat(np.arange(n), size)
                out = (np.cumsum(depth)[:-1] > 0) | (copy[block.first : block.last] & (size >= m.window))[doc]
                new = out & ~np.r_[False, out[:-1] & (doc[1:] == doc[:-1])] if len(out) else out
                kept = []
                data = block.data.tobytes()
                left = np.r_[0, np.cumsum(~out)][before]
                if m.words:
                    spans = list(zip(opens[~out].tolist(), closes[~out].tolist()))
                    kept = [b" ".join([data[i:j] for i, j in spans[a:b]]) for a, b in zip(left[:-1], left[1:])]
                else:
                    data = block.data[~out].tobytes()
                    kept = [data[a:b] for a, b in zip(left[:-1], left[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(kept, pa.binary()), *_longs(size, size - np.diff(left), np.bincount(doc[new], minlength=n))],
                    [key, "kept", "n_symbols", "n_removed", "n_spans"],
                )

    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    copy = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    joined = docs.withColumn("copy", copy).join(gone, "doc", "left").select(key, "text", F.coalesce("gone", none).alias("gone"), "copy")
    return joined.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, kept binary, n_symbols long, n_removed long, n_spans long")


def remove_repeats(docs: DataFrame, m: Measure, keep_first: bool, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without the symbols in repeated windows, see :func:`cut`."""
    own = docs.select(F.col(key), document_key(key, text).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))) if keep_first else F.lit(0).cast("long")
    return cut(own, repeated_stretches(own.select(place.alias("place"), "doc", "text"), m, keep_first), m, key)


ship_with_tasks(__name__)
