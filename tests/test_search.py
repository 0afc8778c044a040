"""Range texts, search compilation and the filter compiler."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from matcat.operators import searches as srch
from matcat.operators.filters import FLOAT_RANGES, TEXT_OPTIONS, FilterSpec
from matcat.plans.search import match_all_searches

# made-up option texts, including broken spellings
RANGE_TEXTS = ["1:5", " 2 : 9 ", ":7", "3:", "4", "", " ", ":", "1:2:3", "abc", "nan", "inf", "1e400:",
               "2.7:19.2", "-5:", "0x10", "٣:9", "1_0:2_0", "9:1", "1e3:1e4", "-2.5"]


def test_range_text_matches_python_rules(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(RANGE_TEXTS)], "search_id bigint, rows string")
    for integer in (True, False):
        got = {r.search_id: (r.lo, r.hi, r.error) for r in srch.range_rows(df, ("rows",), integer).collect()}
        for i, t in enumerate(RANGE_TEXTS):
            assert got[i] == brute.parse_range_text(t, integer), t


def test_compile_flags_size_and_errors(spark):
    cols = ["spd", "square", "rectangle", "size", "rows", "cols", "nnz", "field", "group", "name", "kind",
            "structure", "cond", "norm", "rank", "null_dim", "scc", "dmperm_blocks", "structural_rank", "cholesky"]
    schema = "search_id bigint, " + ", ".join(f"`{c}` string" for c in cols) + ", `limit` int"

    def row(sid, limit=None, **kw):
        return (sid, *[kw.get(c) for c in cols], limit)

    df = spark.createDataFrame([
        row(1, spd=" Yes ", size="10:20", rows="5:", group=""),
        row(2, square="true", rectangle="1"),
        row(3, cond="nan"),
        row(4, limit=-1),
        row(5, cholesky="No", kind=" x "),
        row(6),
    ], schema)
    got = {r.search_id: r for r in srch.compile_searches(df).collect()}
    assert got[1].spd and got[1].rows_lo == 5 and got[1].rows_hi is None and got[1].cols_lo == 10
    assert got[1].cols_hi == 20 and got[1].group is None and got[1].limit == 20
    assert got[2].error == "square and rectangle" and got[2].square is None
    assert got[3].error == "invalid range"
    assert got[4].error == "negative limit"
    assert got[5].cholesky is False and got[5].kind == " x "
    assert got[6].error is None and got[6].spd is None
    needs = {r.search_id: r.needs_pages for r in srch.needs_pages(srch.compile_searches(df)).collect()}
    assert needs == {1: False, 5: True, 6: False}
    rec = {r.search_id: r.options for r in srch.search_record(srch.compile_searches(df)).collect()}
    assert rec[1] == {"spd": "true", "rows": "5:", "cols": "10:20"} and rec[6] == {}


rows_st = st.lists(
    st.fixed_dictionaries({
        "rows": st.one_of(st.none(), st.integers(-5, 50)),
        "cols": st.one_of(st.none(), st.integers(-5, 50)),
        "cond": st.one_of(st.none(), st.floats(allow_infinity=False), st.just(math.nan)),
        "group": st.one_of(st.none(), st.sampled_from(["Ka", "KAjul", "vant", "Other"])),
        "spd": st.one_of(st.none(), st.booleans()),
    }),
    min_size=1, max_size=30,
)
range_st = st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.integers(-5, 50)), st.one_of(st.none(), st.integers(-5, 50))))


def _python_match(r, spec):
    if spec.spd is not None and bool(r["spd"]) != spec.spd:
        return False
    if spec.square is not None and (r["rows"] is None or r["cols"] is None or (r["rows"] == r["cols"]) != spec.square):
        return False
    if spec.rows is not None and not brute.in_range(r["rows"], spec.rows):
        return False
    if spec.cond is not None and not brute.in_range(r["cond"], spec.cond, nan_passes=True):
        return False
    if spec.group and spec.group.lower() not in (r["group"] or "").lower():
        return False
    return True


@settings(max_examples=15, deadline=None)
@given(rows=rows_st, rng=range_st, cond=range_st, square=st.one_of(st.none(), st.booleans()),
       spd=st.one_of(st.none(), st.booleans()), group=st.one_of(st.none(), st.sampled_from(["ka", "JUL", "x"])))
def test_filter_column_equals_python_oracle(spark, rows, rng, cond, square, spd, group):
    spec = FilterSpec(rows=rng, cond=cond, square=square, spd=spd, group=group)
    data = [(i, r["rows"], r["cols"], r["cond"], r["group"], r["spd"]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, rows bigint, cols bigint, condition_number double, group string, spd boolean")
    got = sorted(r.id for r in df.where(spec.to_column()).select("id").collect())
    assert got == [i for i, r in enumerate(rows) if _python_match(r, spec)]


def _searches(spark, rows):
    """Compiled searches; options that are not given stay unset."""
    names = {"search_id": "bigint", "limit": "int", "error": "string", "spd": "boolean", "square": "boolean", "cholesky": "boolean"}
    schema = ", ".join(
        f"`{c}` {names.get(c) or ('string' if c in TEXT_OPTIONS else 'double' if c[:4] in ('cond', 'norm') else 'bigint')}"
        for c in srch.COMPILED_COLUMNS
    )
    return spark.createDataFrame([tuple(r.get(c) for c in srch.COMPILED_COLUMNS) for r in rows], schema)


def _catalog(spark):
    """Two snapshots of 2500 rows over several blocks, one row listed twice, every seventh group without text."""
    ids = spark.range(1, 2501).crossJoin(spark.range(1, 3).toDF("snapshot_id")).withColumnRenamed("id", "matrix_id")
    ids = ids.unionByName(ids.where("matrix_id = 5 and snapshot_id = 1"))
    made = {c: F.lit(None).cast("double" if c in FLOAT_RANGES.values() else "bigint") for c in srch.ROW_COLUMNS if c not in ids.columns}
    made |= {c: F.lit(None).cast("string") for c in ("field", "kind", "structure")}
    return ids.withColumns(made | {
        "spd": F.when(F.col("matrix_id") % 3 > 0, F.col("matrix_id") % 3 == 1), "cholesky_candidate": F.lit(None).cast("boolean"),
        "rows": F.col("matrix_id"), "group": F.when(F.col("matrix_id") % 7 > 0, F.lit("ÄB")), "name": F.concat(F.lit("M"), "matrix_id"),
        "condition_number": F.when(F.col("matrix_id") == 2400, float("nan")),
    })


def test_first_matches_and_totals_over_blocks(spark):
    searches = [
        dict(search_id=1, limit=3), dict(search_id=2, limit=0), dict(search_id=3, limit=20, error="invalid range"),
        dict(search_id=4, limit=2, spd=False), dict(search_id=5, limit=9, name="m2400"), dict(search_id=6, limit=1200, group="äb"),
        dict(search_id=7, limit=5, rows_lo=999, rows_hi=1001), dict(search_id=8, limit=5, rows_lo=9, rows_hi=1),
        dict(search_id=9, limit=5, cond_lo=1.0), dict(search_id=10, limit=6, rows_lo=5, rows_hi=5), dict(search_id=11, limit=20_000, rows_lo=2499),
    ]
    catalog = sorted((s, m) for s in (1, 2) for m in [*range(1, 2501), *([5] if s == 1 else [])])
    passes = {
        1: lambda m: True, 4: lambda m: m % 3 != 1, 5: lambda m: m == 2400, 6: lambda m: m % 7 > 0,
        7: lambda m: 999 <= m <= 1001, 9: lambda m: m == 2400, 10: lambda m: m == 5, 11: lambda m: m >= 2499,
    }
    for some in (searches, searches[:-1]):  # with and without a limit too large for a group limit
        want = []
        for s in some:
            hits = [(a, m) for a, m in catalog if s["search_id"] in passes and passes[s["search_id"]](m)]
            want += [(s["search_id"], a, m, len(hits)) for a, m in hits[:s["limit"]]]
        got = match_all_searches(_searches(spark, some), _catalog(spark))
        assert sorted((r.search_id, r.snapshot_id, r.matrix_id, r.total) for r in got.collect()) == sorted(want)


def test_only_the_first_blocks_are_matched_row_by_row(spark):
    compiled, rows = _searches(spark, [dict(search_id=k, limit=3) for k in range(4)]), _catalog(spark)
    counts = srch.block_counts(srch.match_searches(compiled, rows))
    pairs = srch.match_in_blocks(compiled, srch.first_blocks(counts), rows)
    assert counts.agg(F.sum("n")).first()[0] == 4 * 5001
    assert 4 * 3 <= pairs.count() <= 4 * (srch.IDS_PER_BLOCK + 1)
