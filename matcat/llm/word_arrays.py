"""Words of Arrow text columns as Arrow arrays, cut out with array operations instead of per-word Python."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matcat.session import ship_with_tasks


class Words(NamedTuple):
    """Distinct words of a block, and for each occurrence its word, its first byte and its document."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    docs: np.ndarray


def cut_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of the bytes marked by ``inside`` within each document of a flat byte array."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    kept = np.cumsum(inside, dtype=np.int32)
    bounds = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside])).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), starts, np.searchsorted(offsets, starts, "right") - 1)


ship_with_tasks(__name__)
