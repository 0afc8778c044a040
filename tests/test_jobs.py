"""Named jobs over one small folder of tables, with results worked out by hand.

All rows are made up for these tests.
"""

import datetime as dt
import gzip
import hashlib
import io
import tarfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matcat.operators import dataset as ds
from matcat.operators.filters import FilterSpec
from matcat.plans import catalog, dataset, landing, lookup, manifest, pages, search

START = dt.datetime(2026, 1, 1)
HOUR = dt.timedelta(hours=1)
URL = "https://matrices.example.org"

OLD = "2\n2025\nKaa,one,100,100,400,1,0,1,1,1,1,structural problem\nOld,gone,5,5,5,1,0,0,0,1,1,graph\n"
CURRENT = """7
2026
Kaa,one,200,200,400,1,0,1,1,1,1,structural problem
Kaa,two,300,100,500,1,0,0,0,0.5,0.25,least squares,510
Kaa,broken,x
Vantara,one,20000,20000,90000,0,1,0,-1,1,0.99,graph
Zed,three,0,5,0,0,0,0,0,0,0,empty
Kaa,two,300,100,500,1,0,0,0,0.5,0.25,least squares,510
kajul,four,150,150,150,1,0,0,1,1,1,structural problem
"""
UNUSABLE = "9\n2026\nnot a matrix\n"

PAGE = """<table class="table"><tr><th>Structural Rank</th><td>1,234</td></tr>
<tr><th>Num Explicit Zeros</th><td>1</td></tr><tr><th>Condition Number</th><td>1234.5</td></tr></table>"""
MTX = b"%%MatrixMarket matrix coordinate real symmetric\n200 200 3\n1 1 2.0\n2 1 3.0\n3 3 0.0\n"

SEARCH_OPTIONS = [
    "spd", "square", "rectangle", "size", "rows", "cols", "nnz", "field", "group", "name", "kind", "structure",
    "cond", "norm", "rank", "null_dim", "scc", "dmperm_blocks", "structural_rank", "cholesky",
]


def _archive():
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w") as tar:
        info = tarfile.TarInfo("one/one.mtx")
        info.size = len(MTX)
        tar.addfile(info, io.BytesIO(MTX))
    return gzip.compress(raw.getvalue(), mtime=0)


def _search(search_id, limit, **options):
    return {"search_id": search_id, "limit": limit, **{o: options.get(o) for o in SEARCH_OPTIONS}}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")

    def write(name, types, rows):
        schema = pa.schema(types)
        rows = [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")

    time, text, long = pa.timestamp("us"), pa.string(), pa.int64()
    write("catalog_files", [("snapshot_id", long), ("source", text), ("fetched_at", time), ("content", text)], [
        (1, "main", START, OLD), (2, "main", START + HOUR, CURRENT), (3, "main", START + 2 * HOUR, UNUSABLE), (4, "main", START + 3 * HOUR, None),
    ])
    write("detail_pages", [("page_id", long), ("group", text), ("name", text), ("html", text), ("fetched_at", time)], [
        (1, "Kaa", "one", PAGE, START), (2, "Kaa", "one", "<p>error</p>", START + HOUR), (3, "Kaa", "two", None, START),
    ])
    write("page_cache", [("cache_key", text), ("fields", text), ("cached_at", time)], [
        ("Kaa/one", '{"structural_rank": 7}', START - HOUR), ("Zed/three", '{"structural_rank": 3}', START), ("kajul/four", "[1]", START),
    ])
    write("search_requests", [("search_id", long), *[(o, text) for o in SEARCH_OPTIONS], ("limit", pa.int32())], [
        _search(1, 10, spd="yes"), _search(2, 10, cond=":2000"), _search(3, 10, rows="many"),
        _search(4, 2, structure="symmetric"), _search(5, 0, group="kaa"),
    ])
    write("matrix_requests", [("request_id", long), ("identifier", text), ("group", text), ("format", text), ("requested_at", time)], [
        (1, "one", None, "mm", START), (2, "Kaa/two", None, "mat", START), (3, "nope", None, "mm", START),
        (4, "", None, "mm", START), (5, "three", "Zed", "xyz", START), (6, "two", "", None, START),
    ])
    packed = _archive()
    files = [
        ("/landing/mm/Kaa/one.tar.gz", packed), ("/landing/mm/Kaa/one.tar.gz.md5", hashlib.md5(packed).hexdigest().encode()),
        ("/landing/mat/Kaa/one.mat", b"abc"), ("/landing/mat/Kaa/one.mat.md5", b"0" * 32),
    ]
    write("landed_files", [("path", text), ("length", long), ("modificationTime", time), ("content", pa.binary())],
          [(path, len(data), START, data) for path, data in files])
    return str(folder)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_current_catalog_and_groups(spark, tables):
    got = rows_of(catalog.catalog_current(spark, tables), "snapshot_id", "matrix_id", "field", "structure", "spd")
    assert got == [
        (2, 1, "real", "symmetric", True), (2, 2, "real", "unsymmetric", False), (2, 4, "binary", "symmetric", False),
        (2, 5, "complex", "unsymmetric", False), (2, 6, "real", "unsymmetric", False), (2, 7, "real", "symmetric", True),
    ]
    assert rows_of(catalog.groups(spark, tables)) == [("Kaa", 1), ("Vantara", 2), ("Zed", 3), ("kajul", 4)]
    assert rows_of(catalog.group_count(spark, tables)) == [(4, 6, 4)]


def test_snapshot_jobs(spark, tables):
    fresh = catalog.snapshot_latest(spark, tables, as_of=START + 2 * HOUR - dt.timedelta(minutes=1))
    assert rows_of(fresh, "source", "snapshot_id", "needs_fetch") == [("main", 2, False)]
    stale = catalog.snapshot_latest(spark, tables, as_of=START + 2 * HOUR)
    assert rows_of(stale, "source", "snapshot_id", "needs_fetch") == [("main", None, True)]
    assert rows_of(catalog.snapshot_changes(spark, tables), "old_snapshot_id", "new_snapshot_id", "group", "name", "change") == [
        (1, 2, "Kaa", "one", "changed"), (1, 2, "Kaa", "two", "added"), (1, 2, "Old", "gone", "removed"),
        (1, 2, "Vantara", "one", "added"), (1, 2, "Zed", "three", "added"), (1, 2, "kajul", "four", "added"),
    ]
    assert rows_of(catalog.duplicate_matrices(spark, tables)) == [(2, "Kaa", "two", 2, 2, 6, True)]
    assert rows_of(catalog.catalog_validation(spark, tables)) == [
        (1, 2, 0, 0, 0, 0, True, True), (2, 6, 1, 0, 0, 0, False, False), (3, 0, 1, 0, 0, 0, False, False),
    ]


def test_lists(spark, tables):
    assert rows_of(search.list_matrices(spark, tables)) == [
        (2, 1, "Kaa/one", "200×200", "400", "real", 2), (2, 7, "kajul/four", "150×150", "150", "real", 2),
    ]
    assert rows_of(search.list_matrices(spark, tables, FilterSpec(group="zed"))) == [(2, 5, "Zed/three", "", "", "complex", 1)]
    assert rows_of(search.list_verbose(spark, tables, FilterSpec(square=True), limit=2)) == [
        (2, 1, "Kaa", "one", "200", "200", "400", "real", "✓", 3), (2, 4, "Vantara", "one", "20000", "20000", "90000", "binary", "", 3),
    ]
    assert rows_of(search.list_with_page_filter(spark, tables)) == [(2, 1, "Kaa/one", "200×200", "400", "real", "1.23e+03", 1)]


@pytest.mark.parametrize("spec, ids", [
    (FilterSpec(posdef=True), [1, 4, 7]), (FilterSpec(cols=(100, 150)), [2, 6, 7]), (FilterSpec(nnz=(None, 150)), [5, 7]),
    (FilterSpec(field="BIN"), [4]), (FilterSpec(name="o"), [1, 2, 4, 6, 7]), (FilterSpec(kind="squares"), [2, 6]),
    (FilterSpec(structure="unsym"), [2, 5, 6]), (FilterSpec(structural_rank=(1000, None)), [1]), (FilterSpec(norm=(None, None)), []),
    (FilterSpec(cond=(None, 1000.0)), []), (FilterSpec(cholesky=False), []),
])
def test_each_filter_option(spark, tables, spec, ids):
    assert [r["matrix_id"] for r in search.matching(spark, tables, spec).orderBy("matrix_id").collect()] == ids


def test_search_match(spark, tables):
    got = rows_of(search.search_match(spark, tables), "search_id", "matrix_id", "total")
    assert got == [(1, 1, 2), (1, 7, 2), (2, 1, 1), (4, 1, 6), (4, 2, 6)]


def test_lookup_and_download(spark, tables):
    assert rows_of(lookup.lookup_first(spark, tables)) == [
        ("nope", False, None, None, None), ("one", True, "Kaa", 2, 1), ("two", True, "Kaa", 2, 2),
    ]
    assert rows_of(lookup.lookup_status(spark, tables)) == [
        ("nope", "not_found", []), ("one", "ambiguous", ["Kaa", "Vantara"]), ("two", "found", ["Kaa"]),
    ]
    assert rows_of(lookup.download_resolve(spark, tables)) == [
        (1, "Kaa", "one", "mm", "ok", f"{URL}/MM/Kaa/one.tar.gz", "/landing/mm/Kaa/one.tar.gz"),
        (2, "Kaa", "two", "mat", "ok", f"{URL}/mat/Kaa/two.mat", "/landing/mat/Kaa/two.mat"),
        (3, None, "nope", "mm", "not_found", None, None), (4, None, "", "mm", "empty", None, None),
        (5, "Zed", "three", "xyz", "bad_format", None, None), (6, "Kaa", "two", None, "bad_format", None, None),
    ]


def test_info(spark, tables):
    sheet = {}
    for r in lookup.info_sheet(spark, tables).orderBy("request_id", "ord").collect():
        sheet.setdefault(r["request_id"], []).append((r["label"], r["value"]))
    assert sorted(sheet) == [1, 2, 5, 6]
    assert sheet[5] == [
        ("Matrix ID", "5"), ("Group", "Zed"), ("Name", "three"), ("Dimensions", "0×5"), ("Nonzeros (NNZ)", "0"),
        ("Pattern Entries", "0"), ("Symmetric", "✗"), ("Positive Definite", "✗"), ("SPD (Symmetric Positive Definite)", "✗"),
        ("Pattern Symmetry", "0%"), ("Numerical Symmetry", "0%"), ("Field Type", "complex"), ("Real", "✗"), ("Binary", "✗"),
        ("Complex", "✓"), ("2D/3D Discretization", "✗"), ("Problem Type", "empty"),
    ]
    assert sheet[1][17:] == [
        ("─── Structural ───", ""), ("Structural Rank", "1,234"), ("Num Explicit Zeros", "1"),
        ("─── SVD Statistics ───", ""), ("Condition Number", "1.234500e+03"),
    ]
    urls = [r for r in rows_of(lookup.info_urls(spark, tables)) if r[0] == 1]
    assert urls == [(1, 1, "MAT", f"{URL}/mat/Kaa/one.mat"), (1, 2, "MM", f"{URL}/MM/Kaa/one.tar.gz"), (1, 3, "RB", f"{URL}/RB/Kaa/one.tar.gz")]


def test_manifests(spark, tables):
    assert rows_of(manifest.manifest_for(spark, tables, "rb", max_files=2)) == [
        (2, i, "Kaa", n, "rb", f"{URL}/RB/Kaa/{n}.tar.gz", f"{URL}/RB/Kaa/{n}.tar.gz.md5", f"/landing/rb/Kaa/{n}.tar.gz")
        for i, n in ((1, "one"), (2, "two"))
    ]
    every = rows_of(manifest.all_formats_manifest(spark, tables), "matrix_id", "format")
    assert every == sorted((i, f) for i in (1, 2, 4, 5, 7) for f in ("mat", "mm", "rb"))
    assert rows_of(manifest.manifest_for(spark, tables, "mm", FilterSpec(cond=(None, 0.0)))) == []
    assert rows_of(manifest.output_layout_collisions(spark, tables)) == [("/landing/mat/one.mat", 2, ["Kaa", "Vantara"])]
    urls = rows_of(manifest.file_urls(spark, tables))
    assert len(urls) == 15 and ("Zed", "three", "mat", "three.mat", f"{URL}/mat/Zed/three.mat", f"{URL}/mat/Zed/three.mat.md5") in urls


def test_pages_and_cache(spark, tables):
    enriched = pages.enrich_catalog(spark, tables)
    assert rows_of(enriched, "matrix_id", "has_page", "structural_rank", "condition_number") == [
        (1, True, 1234, 1234.5), (2, False, None, None), (4, False, None, None),
        (5, False, None, None), (6, False, None, None), (7, False, None, None),
    ]
    assert rows_of(pages.pages_to_fetch(spark, tables)) == [("Kaa", "two"), ("Vantara", "one"), ("kajul", "four")]
    assert rows_of(pages.page_cache_merge(spark, tables), "cache_key", "source", "fields") == [
        ("Kaa/one", "page", {"structural_rank": "1234", "num_explicit_zeros": "1", "condition_number": "1234.5"}),
        ("Zed/three", "cache", {"structural_rank": "3"}),
    ]


def test_datasets(spark, tables):
    top = dataset.dataset_top20(spark, tables, ["Ka", "KAJ"])
    assert rows_of(top, "wanted_pos", "matrix_id") == [(0, 1), (0, 2), (0, 6), (0, 7), (1, 7)]
    assert rows_of(ds.pivot_sizes(top)) == [("Kaa", 3, 0, 0), ("kajul", 2, 0, 0)]
    sized = {r[0]: r[1:] for r in rows_of(dataset.dataset_density(spark, tables), "matrix_id", "density", "aspect_ratio", "size_category")}
    assert sized[2] == (500 / 30000, 3.0, "Small") and sized[4] == (0.000225, 1.0, "Large") and sized[5] == (None, 0.0, None)
