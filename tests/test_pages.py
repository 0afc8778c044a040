"""Detail-page extraction and typing against a plain-Python parser, on pages built here."""

import datetime as dt
import math

import brute
import pyarrow as pa
import pytest

from matcat.operators import pages as pg
from matcat.sources import html_pages


def _table(rows, cls="table table-striped"):
    body = "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in rows)
    return f'<table class="{cls}">{body}</table>'


# Made-up pages: each one exercises one parsing or typing rule.
PAGES = [
    (1, "G", "a", _table([("Structural Rank", "1,234"), ("Pattern Symmetry", "61%"), ("Numeric Symmetry", " 61 % "),
                          ("Matrix Norm", "1,234.5"), ("Condition Number", "NaN"), ("Minimum Singular Value", "Inf"),
                          ("Cholesky Candidate", "Yes"), ("Positive Definite", "maybe"), ("Rank", "-"),
                          ("Full Numerical Rank?", "TRUE"), ("Author", "  A. <b>Person</b> \n"), ("Unknown", "1")])),
    (2, "G", "a", _table([("Structural Rank", "5"), ("Structural Rank", ""), ("Type", "real"), ("Type", "integer")])),
    (3, "G", "b", _table([("Structural Rank", "7")], cls="tablex") + _table([("Date", "2008")], cls="table")),
    (4, "G", "c", "<p>error</p>"),
    (5, "G", "d", ""),
    (6, "G", "e", None),
    (7, "G", "f", '<table class="table"><tr><td>9</td><th>Rank</th></tr><tr><td>no header</td></tr>'
                  '<tr><th> Num Explicit Zeros </th><td>\t12\xa0</td></tr></table>'),
    (8, "G", "g", _table([("Pattern Symmetry", "0.5 %"), ("Numeric Symmetry", "abc"), ("Date", "&amp; 2001")])),
]


@pytest.fixture(scope="module")
def pages(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(pid, g, n, h, t + dt.timedelta(minutes=pid)) for pid, g, n, h in PAGES]
    return spark.createDataFrame(rows, "page_id bigint, group string, name string, html string, fetched_at timestamp_ntz")


def test_pairs_equal_python_parser(pages):
    got = sorted((r["page_id"], r["label"], r["value"]) for r in pg.page_pairs(pages).collect())
    want = sorted((pid, k, v) for pid, _, _, h in PAGES for k, v in (brute.page_pairs(h) or {}).items())
    assert got == want


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b)
    return a == b


def test_typed_statistics_latest_useful_fetch(pages):
    got = {(r["group"], r["name"]): r.asDict() for r in pg.page_ingest(pages).collect()}
    best = {}
    for pid, g, n, h in PAGES:
        pairs = brute.page_pairs(h) or {}
        vals = {col: brute.page_value(pairs[lab], kind) for lab, col, kind in brute.PAGE_FIELDS if lab in pairs}
        useful = any(v is not None for v in vals.values())
        if (g, n) not in best or (useful, pid) > (best[(g, n)][0], best[(g, n)][1]):
            best[(g, n)] = (useful, pid, vals)
    assert set(got) == set(best)
    for key, (useful, pid, vals) in best.items():
        row = got[key]
        assert row["page_id"] == pid and row["page_status"] == ("ok" if useful else "no_data"), key
        for _, col, _ in brute.PAGE_FIELDS:
            want = vals.get(col) if useful else None
            assert _same(row[col], want), (key, col, row[col], want)


def test_pages_leave_the_html_step_a_few_at_a_time():
    html = "<table class='table'><tr><th>Author</th><td>A</td></tr></table>"
    pages = pa.RecordBatch.from_pydict({"page_id": range(1000), "html": [html] * 1000})
    out = list(html_pages.pairs_batches(iter([pages])))
    assert max(b.num_rows for b in out) <= html_pages.PAGES_AT_ONCE
    assert [r for b in out for r in b.to_pylist()] == [{"page_id": n, "labels": ["Author"], "values": ["A"]} for n in range(1000)]
