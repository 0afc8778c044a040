"""Catalog parsing against a plain-Python parse of the same files."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from matcat.operators import catalog as cat


def _files(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id bigint, source string, fetched_at timestamp_ntz, content string")


def _norm(row):
    return tuple((k, "nan" if isinstance(v, float) and math.isnan(v) else v) for k, v in sorted(row.items()))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rows_rejects_and_headers_match_plain_python(spark, data_root, folder):
    path = f"{data_root}/{folder}/catalog_files.parquet"
    files = pq.read_table(path).to_pylist()
    exp_rows, exp_rej, exp_head = [], [], []
    for f in files:
        rows, rej, head = brute.parse_catalog_text(f["snapshot_id"], f["content"])
        exp_rows += rows
        exp_rej += rej
        if head:
            exp_head.append(head)
    df = spark.read.parquet(path)
    got_rows = [r.asDict() for r in cat.catalog_rows(df).collect()]
    assert sorted(map(_norm, got_rows), key=repr) == sorted(map(_norm, exp_rows), key=repr)
    got_rej = [tuple(r) for r in cat.catalog_rejects(df).collect()]
    assert sorted(got_rej, key=repr) == sorted(exp_rej, key=repr)
    got_head = {r.snapshot_id: r for r in cat.catalog_header(df).collect()}
    assert set(got_head) == {h["snapshot_id"] for h in exp_head}
    for h in exp_head:
        g = got_head[h["snapshot_id"]]
        assert (g.declared_count, g.revision, g.parsed_count, g.count_matches) == (
            h["declared_count"], h["revision"], h["parsed_count"], h["count_matches"])


def test_odd_lines(spark):
    # made-up catalog text exercising number spellings and broken lines
    content = "\r\n 3\n2024-01-01\n" + "\n".join([
        "G,a,10,10,1_000,1,0,0,-1,0.5,0.995,kind one",
        "G,b,١٢,12,5,1,0,0,1,1.0,nan,k,7",
        "G,c,5d,5,5,1,0,0,1,1.0,1.0,k",
        "G,d,5,5,5,1,0,0,1,1.0,1.0,k,",
        "   ",
        "G,e,5,5",
        "G,f, 7 ,7,7,0,1,0,0,inf,1.0,comma, inside",
        "G,g,4,4,4,1,0,0,1,1.0,1.0,kind\r",
        "G,h,4,4,4,1,0,0,1,1.0,1.0,last\r",
    ]) + "\n\n"
    df = _files(spark, [(1, "s", None, content), (2, "s", None, None), (3, "s", None, "  \n ")])
    rows = {r.name: r for r in cat.catalog_rows(df).collect()}
    assert set(rows) == {"a", "b", "g", "h"}
    assert rows["a"].nnz == 1000 and rows["a"].posdef and rows["a"].posdef_raw == -1
    assert rows["a"].spd and rows["a"].matrix_id == 1
    assert rows["b"].rows == 12 and rows["b"].pattern_entries == 7 and not rows["b"].symmetric
    # a CR stays on an inner line; the whole-text strip removes it from the last
    assert rows["g"].kind == "kind\r" and rows["g"].matrix_id == 8 and rows["h"].kind == "last"
    rej = {r.matrix_id: r.reason for r in cat.catalog_rejects(df).collect()}
    assert rej == {3: "bad_number", 4: "bad_number", 6: "too_few_parts", 7: "bad_number"}
    head = cat.catalog_header(df).collect()
    assert len(head) == 1 and head[0].declared_count == 3 and head[0].parsed_count == 4 and not head[0].count_matches


def test_current_catalog_picks_newest_usable_snapshot(spark):
    import datetime as dt

    good = "1\nd\nG,a,1,1,1,1,0,0,1,1.0,1.0,k"
    bad = "1\nd\nG,a,x,1,1,1,0,0,1,1.0,1.0,k"
    t = dt.datetime(2025, 1, 1)
    df = _files(spark, [
        (1, "s1", t, good), (2, "s1", t + dt.timedelta(days=1), bad),
        (3, "s2", t, good), (4, "s2", t, good),
    ])
    cur = cat.current_catalog(df).select("source", "snapshot_id").distinct().collect()
    assert sorted(map(tuple, cur)) == [("s1", 1), ("s2", 4)]


def test_snapshot_changes(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    old = "2\nd\nG,a,1,1,1,1,0,0,1,1.0,nan,k\nG,b,2,2,2,1,0,0,1,1.0,1.0,k"
    new = "2\nd\nG,a,1,1,1,1,0,0,1,1.0,nan,k\nG,c,3,3,3,1,0,0,1,1.0,1.0,k\nG,c,9,9,9,1,0,0,1,1.0,1.0,k"
    df = _files(spark, [(1, "s", t, old), (2, "s", t + dt.timedelta(days=1), new), (3, "s", t + dt.timedelta(days=2), new)])
    got = sorted((r.old_snapshot_id, r.new_snapshot_id, r.name, r.change) for r in cat.snapshot_changes(df).collect())
    assert got == [(1, 2, "b", "removed"), (1, 2, "c", "added")]
    dup = cat.duplicate_matrices(cat.catalog_rows(df)).where(F.col("snapshot_id") == 2).collect()
    assert [(r.name, r.copies, r.first_id, r.last_id, r.identical) for r in dup] == [("c", 2, 2, 3, False)]
