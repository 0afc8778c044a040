"""Exact removal of long repeated passages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matcat.llm.repeats import Measure, remove_repeats

#: 20 words, anchored on 6 of them.
PASSAGE = Measure(words=True, window=20, gram=6)
#: 200 bytes, anchored on 64 of them.
STRING = Measure(words=False, window=200, gram=64)


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove each word in a 20-word sequence that also starts earlier in the corpus.

    Neighbouring windows that share their anchor form a segment, and equal
    segments are matched whole; where one anchor has different segments, the
    source texts are compared at their coordinates.  Words are separated by
    white space; a null text has none.  Columns: key, kept (binary: words
    joined by one blank), n_symbols (words), n_removed, n_spans.
    """
    return remove_repeats(docs, PASSAGE, True, text, key)


def remove_repeated_strings(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove each byte in a 200-byte string that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes (null: empty); all occurrences go, also overlapping
    ones within a document.  Columns: key, kept (binary), n_symbols (bytes),
    n_removed, n_spans (maximal removed runs).
    """
    return remove_repeats(docs, STRING, False, text, key)
