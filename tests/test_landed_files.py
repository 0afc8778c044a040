"""Landed archives as files, matrix rows and index statistics, with results worked out by hand.

All archives, matrices and requests are made up for these tests.
"""

import gzip
import hashlib
import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from matcat.operators import catalog as cat
from matcat.operators import landing as ld
from matcat.operators import pages as pg
from matcat.operators import searches as srch
from matcat.plans import bulk, landing, matrices
from matcat.sources import archives

TOP = "/landing/mm/Kaa/"


def packed(*members):
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return gzip.compress(raw.getvalue(), mtime=0)


def mtx(header, *entries):
    return "\n".join([f"%%MatrixMarket matrix coordinate {header}", "% made up", *entries]).encode()


def zone(spark, files):
    return spark.createDataFrame([(p, len(d), bytearray(d)) for p, d in files.items()], "path string, length long, content binary").withColumn(
        "modificationTime", F.lit("2026-01-01").cast("timestamp")
    )


@pytest.fixture(scope="module")
def files():
    good = packed(("one/one.mtx", b"old"), ("one/one.mtx", b"new" * 9), ("one/empty.txt", b""))
    return {
        TOP + "one.tar.gz": good,
        TOP + "one.tar.gz.md5": hashlib.md5(good).hexdigest().upper().encode(),
        TOP + "two.tar.gz": packed(("two/two.mtx", b"x")),
        TOP + "two.tar.gz.md5": b"0" * 32,
        TOP + "cut.tar.gz": good[:-9],
        TOP + "bad.tar.gz": packed(("../bad.mtx", b"x")),
        "/landing/mat/Kaa/one.mat": b"abc",
        "/landing/mat/Kaa/one.mat.part": b"a",
    }


@pytest.mark.parametrize("keep", [False, True])
def test_landed_tree_holds_members_in_place_of_usable_archives(spark, tmp_path, files, keep):
    tables = landing.write_landed_tree(zone(spark, files), str(tmp_path), keep)
    want = {p: (d, None) for p, d in files.items() if keep or p != TOP + "one.tar.gz"}
    want |= {TOP + "one/one.mtx": (b"new" * 9, TOP + "one.tar.gz"), TOP + "one/empty.txt": (b"", TOP + "one.tar.gz")}
    got = {r["path"]: r for r in spark.read.parquet(tables["list"]).collect()}
    assert {p: (r["size"], r["md5"], r["archive"]) for p, r in got.items()} == {p: (len(d), hashlib.md5(d).hexdigest(), a) for p, (d, a) in want.items()}
    on_disk = {os.path.join(d, f)[len(tables["files"]) :]: open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(tables["files"]) for f in names}
    assert on_disk == {p: d for p, (d, _) in want.items()}


def test_only_requested_sound_and_small_archives_are_unpacked(spark, files):
    landed = zone(spark, files)
    checks = ld.checked_files(landed)
    manifest = spark.createDataFrame([("Kaa", n, "mm", f"{TOP}{n}.tar.gz") for n in ("one", "two", "cut")], "group string, name string, format string, output_path string")

    def unpacked(**options):
        rows = ld.archive_rows(ld.archives_to_unpack(manifest, landed, checks, **options), with_content=False)
        return {r["archive"] for r in rows.where("kind = 'status'").collect()}

    assert unpacked() == {TOP + "one.tar.gz", TOP + "cut.tar.gz"}
    assert unpacked(max_bytes=len(files[TOP + "one.tar.gz"]) - 1) == {TOP + "cut.tar.gz"}
    assert unpacked(extract=False) == set()


def test_a_member_too_large_for_a_cell_keeps_its_size_and_digest(files, monkeypatch):
    monkeypatch.setattr(archives, "CELL_BYTES", 10)
    rows = [r for r in archives.archive_rows("a", files[TOP + "one.tar.gz"]) if r[1] == "member"]
    assert [(r[3], r[5], r[6], r[10]) for r in rows][1] == ("one/one.mtx", 27, None, hashlib.md5(b"new" * 9).hexdigest())
    assert [r[6] for r in rows] == [b"old", None, b""]


def test_each_search_downloads_up_to_its_own_limit(spark):
    pairs = [(s, 1, m, g, n) for s in (1, 2, 3) for m, g, n in [(1, "G", "a"), (2, "G", "b"), (3, "G", "a"), (4, "", "c"), (5, "H", "a")]]
    pairs = spark.createDataFrame(pairs, "search_id long, snapshot_id long, matrix_id long, group string, name string")
    limits = spark.createDataFrame([(1, None), (2, 2), (3, 0), (4, 5)], "search_id long, limit int")
    got = {(r["search_id"], r["group"], r["name"]) for r in bulk.first_files(pairs, limits).collect()}
    assert got == {(1, "G", "a"), (1, "G", "b"), (1, "H", "a"), (2, "G", "a"), (2, "G", "b")}


def test_empty_range_texts_leave_options_unset(spark):
    options = [*srch.INT_RANGE_OPTIONS, *srch.FLOAT_RANGE_OPTIONS]
    others = ["spd", "square", "rectangle", "cholesky", "field", "group", "name", "kind", "structure"]
    schema = "search_id long, limit int, " + ", ".join(f"{o} string" for o in options + others)
    rows = [(i, 5, *["" if o == empty else None for o in options + others]) for i, empty in enumerate(options)]
    rows.append((99, 5, " ", *[None] * (len(options) + len(others) - 1)))
    got = {r["search_id"]: r["error"] for r in srch.compile_searches(spark.createDataFrame(rows, schema)).collect()}
    assert got.pop(99) == "invalid range" and set(got.values()) == {None}


def test_a_fraction_in_the_page_cache_is_no_whole_number(spark):
    rows = [("G/a", '{"structural_rank": 5.0, "num_dmperm_blocks": 5}', "2026-01-01")]
    cache = spark.createDataFrame(rows, "cache_key string, fields string, at string").select("cache_key", "fields", F.col("at").cast("timestamp").alias("cached_at"))
    assert tuple(pg.usable_cache(cache).select("structural_rank", "num_dmperm_blocks").first()) == (None, 5)


MATRICES = {
    "sym": mtx("real symmetric", "3 3 4", "1 1 2.5", "2 1 -1", "3 3 4", "2 2 1"),
    "rep": mtx("real general", "2 3 5", "1 3 1.5", "1 3 -1.5", "2 1 2", "2 1 2", "1 1 0"),
    "cpx": mtx("complex hermitian", "2 2 2", "1 1 1 0", "2 1 3 4"),
    "pat": mtx("pattern general", "2 2 2", "1 1", "1 2"),
    "skw": mtx("integer skew-symmetric", "2 2 1", "2 1 7"),
    "wrong": mtx("real general", "2 2 2", "1 1 1", "9 9 1"),
    "none": mtx("real general", "4 4 0"),
    "array": b"%%MatrixMarket matrix array real general\n1 1\n5\n",
}


@pytest.fixture(scope="module")
def matrix_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("matrices")
    both = {f"{TOP}{n}.tar.gz": packed((f"{n}/{n}.mtx", data)) for n, data in MATRICES.items()}
    other = {TOP + "sym.tar.gz": packed(("sym/sym.mtx", mtx("real general", "1 1 1", "1 1 9")))}
    zone(spark, both | other).write.parquet(f"{folder}/landed_files.parquet")
    zone(spark, {TOP + "sym.tar.gz": both[TOP + "sym.tar.gz"]}).write.parquet(f"{folder}/large_files.parquet")
    return str(folder)


@pytest.mark.parametrize("split_bytes", [None, 7])
def test_matrix_rows_do_not_depend_on_how_files_are_split(spark, matrix_tables, split_bytes):
    tables = matrices.run_matrix_load(spark, matrix_tables, split_bytes)
    got = {(r["archive"][len(TOP) : -7], r["i"]): (r["js"], r["re"], r["im"]) for r in spark.read.parquet(tables["matrix_rows"]).collect()}
    assert got == {
        ("sym", 1): ([1, 2], [2.5, -1.0], None), ("sym", 2): ([1, 2], [-1.0, 1.0], None), ("sym", 3): ([3], [4.0], None),
        ("rep", 2): ([1], [4.0], None), ("pat", 1): ([1, 2], [1.0, 1.0], None),
        ("cpx", 1): ([1, 2], [1.0, 3.0], [0.0, -4.0]), ("cpx", 2): ([1], [3.0], [4.0]),
        ("skw", 1): ([2], [-7.0], None), ("skw", 2): ([1], [7.0], None),
    }
    errors = {r["archive"][len(TOP) : -7]: r["error"] for r in spark.read.parquet(tables["errors"]).collect()}
    assert errors == {"wrong": "bad_entry", "array": "bad_header"}


def test_clean_index_keeps_one_sound_row_per_matrix(spark):
    line = "G,{},{},{},4,1,{},1,1,1,1,graph\n"
    rows = [
        (1, "a", 1, "9\n2026\n" + line.format("one", 3, 3, 0) + line.format("two", 3, 3, 0)),
        (2, "b", 2, "9\n2026\n" + line.format("one", 5, 5, 0) + line.format("one", 5, 5, 0) + line.format("two", 3, 3, 7) + line.format("bad", 1, 1, 0)),
    ]
    files = spark.createDataFrame(rows, "snapshot_id long, source string, at long, content string").select("snapshot_id", "source", F.timestamp_seconds("at").alias("fetched_at"), "content")
    judged = cat.judged_catalog(files)
    assert {(r["name"], r["reason"]) for r in judged.where("reason is not null").collect()} == {("two", "bad_flags"), ("bad", "bad_shape")}
    got = {tuple(r) for r in cat.clean_index(judged.where("reason is null")).select("name", "snapshot_id", "matrix_id", "copies", "conflict", "rows").collect()}
    assert got == {("one", 2, 1, 3, True, 5), ("two", 1, 2, 1, False, 3)}
