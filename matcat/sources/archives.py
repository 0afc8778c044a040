"""Landed ``.tar.gz`` archives -> member rows, unsafe-name rows and one status row each.

The archive step runs in ``mapInArrow`` with the standard library
``tarfile``.  Every archive is streamed twice: the first pass checks that
the whole content is a valid gzip-compressed tar and collects member names
(no member data is kept); only a valid archive with no unsafe name is
streamed again, emitting its regular files in bounded batches.  So a
truncated or unsafe archive never leaves partial members behind, and memory
holds at most one member plus one output batch.  Where only sizes, digests and
statuses are needed, the second pass is left out.  Members too large for one
table cell have a row without content; ``file_pieces`` gives them in parts.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import tarfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pandas as pd
import pyarrow as pa

from matcat.session import ship_with_tasks

ARCHIVE_ROWS_SCHEMA = (
    "archive string, kind string, pos int, member string, is_file boolean, size bigint, "
    "content binary, status string, reason string, error string, md5 string"
)
MAX_NAME = 255
# Spark cells end at 2 GB.
CELL_BYTES = (1 << 31) - (1 << 20)
PIECE_BYTES = 16 << 20
# An output batch holds about this many bytes, or one row.
BATCH_BYTES = 8 << 20
# What a row takes besides its content.
ROW_BYTES = 1 << 10
ARROW_TYPES = {"string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64()}


def unsafe_reason(name: str) -> str | None:
    """Why a member name could escape the target folder, or None."""
    if name.startswith("/"):
        return "absolute"
    if ".." in name:
        return "parent"
    if len(name) > MAX_NAME:
        return "too_long"
    return None


def _scan(content: bytes) -> list[tuple[tarfile.TarInfo, str | None]]:
    """All members of a gzip tar, files with their MD5 digest; raises if it is not one.

    Reads to the end of the gzip stream, whose last bytes hold its checksum and length.
    """
    members = []
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as raw, tarfile.open(fileobj=raw, mode="r|") as tar:
        for info in tar:
            digest = None
            if info.isfile():
                f, md5 = tar.extractfile(info), hashlib.md5()
                while piece := f.read(1 << 20):
                    md5.update(piece)
                digest = md5.hexdigest()
            members.append((info, digest))
        while raw.read(1 << 20):
            pass
    return members


def _row(archive, kind, pos=None, member=None, is_file=None, size=None, content=None, status=None, reason=None, error=None, md5=None):
    return (archive, kind, pos, member, is_file, size, content, status, reason, error, md5)


def row_batches(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows with the given columns (``name type, ...``) as Arrow batches of bounded size."""
    fields = [c.split() for c in columns.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields])
    heavy = [at for at, (_, kind) in enumerate(fields) if kind == "binary"]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    out, held = [], 0
    for row in rows:
        size = ROW_BYTES + sum(len(row[at] or b"") for at in heavy)
        if out and held + size > BATCH_BYTES:
            yield batch(out)
            out, held = [], 0
        out.append(row)
        held += size
    if out:
        yield batch(out)


def archive_rows(archive: str, content: bytes | None, with_content: bool = True) -> Iterator[tuple]:
    """Rows of one archive: unsafe names, members (if it is usable) and its status."""
    try:
        members = _scan(content or b"")
    except Exception as exc:
        yield _row(archive, "status", status="corrupt_archive", error=f"{type(exc).__name__}: {exc}")
        return
    unsafe = [(m.name, unsafe_reason(m.name)) for m, _ in members if unsafe_reason(m.name)]
    for name, reason in unsafe:
        yield _row(archive, "unsafe", member=name, reason=reason)
    if unsafe:
        yield _row(archive, "status", status="unsafe_member", error=f"unsafe member {unsafe[0][0]}")
        return
    if not any(m.isfile() for m, _ in members):
        yield _row(archive, "status", status="no_files", error="archive holds no regular file")
        return
    facts = [dict(pos=pos, member=m.name, is_file=True, size=m.size, md5=md5) for pos, (m, md5) in enumerate(members) if md5]
    if with_content:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r|gz") as tar:
            of_file = iter(facts)
            for info in tar:
                if info.isfile():
                    data = tar.extractfile(info).read() if info.size <= CELL_BYTES else None
                    yield _row(archive, "member", content=data, **next(of_file))
    else:
        yield from (_row(archive, "member", **f) for f in facts)
    yield _row(archive, "status", status="ok")


def archive_batches(with_content: bool = True):
    """mapInArrow body factory: (path, content) -> archive rows; archives leave their batch one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            landed = zip(batch["path"], batch["content"])
            rows = (row for path, content in landed for row in archive_rows(path.as_py(), content.as_py(), with_content))
            yield from row_batches(rows, ARCHIVE_ROWS_SCHEMA)

    return run


def pieces(f: BinaryIO, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[bytes, bool]]:
    """The rest of a file in parts, each with whether it is the last; an empty rest is one empty part."""
    piece = f.read(piece_bytes)
    while ahead := f.read(piece_bytes):
        yield piece, False
        piece = ahead
    yield piece, True


@contextmanager
def open_member(content: bytes, pos: int) -> Iterator[BinaryIO]:
    """The regular file at position ``pos`` of a usable archive."""
    with tarfile.open(fileobj=io.BytesIO(content), mode="r|gz") as tar:
        yield next(tar.extractfile(info) for at, info in enumerate(tar) if at == pos)


def file_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: archives with ``targets`` (structs of pos and path) -> pieces of the files to write."""
    for pdf in batches:
        for content, targets in zip(pdf["content"], pdf["targets"]):
            paths = {t["pos"]: t["path"] for t in targets}
            with tarfile.open(fileobj=io.BytesIO(content), mode="r|gz") as tar:
                for pos, info in enumerate(tar):
                    if pos in paths:
                        for piece, last in pieces(tar.extractfile(info)):
                            yield pd.DataFrame({"path": [paths[pos]], "content": [piece], "last": [last]})


ship_with_tasks(__name__)
