"""Archive unpacking, unsafe names and main-file choice on archives built in the test."""

import datetime as dt
import gzip
import io
import tarfile

import pyarrow as pa
import pytest

from matcat.operators import landing as ld
from matcat.sources import archives


def _tar(entries, compress=True):
    """A .tar.gz from (name, bytes or None for a folder) pairs, in order."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w", format=tarfile.PAX_FORMAT) as tar:
        for name, data in entries:
            info = tarfile.TarInfo(name)
            if data is None:
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    raw = buf.getvalue()
    return gzip.compress(raw) if compress else raw


# Made-up archives: each one exercises one rule.
GOOD = _tar([("m/", None), ("m/m.mtx", b"%%MatrixMarket matrix coordinate real general\n1 1 1\n1 1 2\n"),
             ("m/m_b.mtx", b"%%MatrixMarket matrix coordinate real general\n1 1 1\n1 1 2.5\n"), ("m/README.txt", b"x" * 500)])
RB = _tar([("r/r.rb", b"b" * 300), ("r/r.rua", b"a" * 10), ("r/notes", b"n" * 900)])
TIE = _tar([("t/a.mtx", b"1234"), ("t/b.mtx", b"5678")])
UNSAFE = _tar([("u/ok.mtx", b"1"), ("../evil", b"2"), ("/abs/path", b"3"), ("u/a..b", b"4"), ("u/" + "n" * 300, b"5")])
EMPTY = _tar([("d/", None)])
ARCHIVES = {
    "/landing/mm/G1/m.tar.gz": GOOD,
    "/landing/rb/G2/r.tar.gz": RB,
    "/landing/mm/G3/t.tar.gz": TIE,
    "/landing/mm/G4/u.tar.gz": UNSAFE,
    "/landing/mm/G5/d.tar.gz": EMPTY,
    "/landing/mm/G6/cut.tar.gz": GOOD[: len(GOOD) // 2],
    "/landing/mm/G7/html.tar.gz": b"<html><body>not found</body></html>",
    "/landing/mm/G8/plain.tar.gz": _tar([("p/p.mtx", b"1")], compress=False),
    "/landing/mat/G1/m.mat": b"MATLAB 5.0",
}


@pytest.fixture(scope="module")
def rows(spark):
    t = dt.datetime(2026, 1, 1)
    landed = spark.createDataFrame(
        [(p, len(c), t, c) for p, c in ARCHIVES.items()], "path string, length bigint, modificationTime timestamp_ntz, content binary"
    )
    return ld.archive_rows(landed).cache()


def test_statuses(rows):
    got = {r["archive"]: r["status"] for r in ld.archive_status(rows).collect()}
    assert got == {
        "/landing/mm/G1/m.tar.gz": "ok", "/landing/rb/G2/r.tar.gz": "ok", "/landing/mm/G3/t.tar.gz": "ok",
        "/landing/mm/G4/u.tar.gz": "unsafe_member", "/landing/mm/G5/d.tar.gz": "no_files",
        "/landing/mm/G6/cut.tar.gz": "corrupt_archive", "/landing/mm/G7/html.tar.gz": "corrupt_archive",
        "/landing/mm/G8/plain.tar.gz": "corrupt_archive",
    }


def test_members_of_good_archives_only(rows):
    got = sorted((r["archive"], r["format"], r["group"], r["name"], r["pos"], r["member"], r["size"], bytes(r["content"]))
                 for r in ld.archive_members(rows).collect())
    want = []
    for path, data in ARCHIVES.items():
        if path not in ("/landing/mm/G1/m.tar.gz", "/landing/rb/G2/r.tar.gz", "/landing/mm/G3/t.tar.gz"):
            continue
        fmt, group, file_name = path.split("/")[2:]
        with tarfile.open(fileobj=io.BytesIO(data), mode="r:gz") as tar:
            for pos, info in enumerate(tar.getmembers()):
                if info.isreg():
                    want.append((path, fmt, group, file_name[: -len(".tar.gz")], pos, info.name, info.size,
                                 tar.extractfile(info).read()))
    assert got == sorted(want)


def test_unsafe_names(rows):
    got = sorted((r["member"], r["reason"]) for r in ld.archive_unsafe(rows).collect())
    assert got == sorted([("../evil", "parent"), ("/abs/path", "absolute"), ("u/a..b", "parent"), ("u/" + "n" * 300, "too_long")])


def test_main_file(rows):
    got = {r["archive"]: (r["main_member"], r["main_size"], r["class"], r["files"])
           for r in ld.archive_main_file(ld.archive_members(rows)).collect()}
    assert got == {
        "/landing/mm/G1/m.tar.gz": ("m/m_b.mtx", 60, 1, 3),
        "/landing/rb/G2/r.tar.gz": ("r/r.rua", 10, 2, 3),
        "/landing/mm/G3/t.tar.gz": ("t/a.mtx", 4, 1, 2),
    }


def test_members_leave_the_unpack_step_in_small_batches():
    content = _tar([(f"b/{n}.txt", bytes(3 << 20)) for n in range(8)])
    landed = pa.RecordBatch.from_pydict({"path": ["/landing/mm/G/b.tar.gz"], "content": [content]})
    out = list(archives.archive_batches()(iter([landed])))
    assert sum(b.num_rows for b in out) == 9
    assert max(b.nbytes for b in out) <= archives.BATCH_BYTES
