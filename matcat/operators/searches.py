"""Search requests as a table: option texts -> compiled filters -> matches.

A search request is one row of option texts (search_id, spd, square,
rectangle, size, rows, cols, nnz, cond, norm, rank, null_dim, scc,
dmperm_blocks, structural_rank, field, group, name, kind, structure,
cholesky, limit).  Compiling and matching all requests is one Spark job, so
a day's request log is answered in one pass over the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matcat.functions.pynum import BLANK_PATTERN, py_float, py_float_ok, py_strip
from matcat.functions.text import py_repr_double
from matcat.operators.filters import FLOAT_RANGES, INT_RANGES, PAGE_RANGES, TEXT_OPTIONS, folded, predicate
from matcat.operators.ranking import first_rows

INT_RANGE_OPTIONS = ("size", "rows", "cols", "nnz", "rank", "null_dim", "scc", "dmperm_blocks", "structural_rank")
FLOAT_RANGE_OPTIONS = ("cond", "norm")
INVALID_RANGE = "invalid range"
DEFAULT_LIMIT = 20
# Searches broadcast to the catalog scan at once; more are matched in batches.
MAX_SEARCHES_PER_PASS = 50_000
# Pairs of search and row that one task tests: the rows are few and small, the pairs are not.
PAIRS_PER_TASK = 5_000_000
# Matches are counted by blocks of so many catalog ids; only blocks that hold a search's first rows are read again for it.
IDS_PER_BLOCK = 1000
# What a search can test of an enriched catalog row, and what names the row.
ROW_COLUMNS = ["snapshot_id", "matrix_id", "spd", "cholesky_candidate", *INT_RANGES.values(), *FLOAT_RANGES.values(), *TEXT_OPTIONS]


def parse_ranges(texts: DataFrame, integer: bool) -> DataFrame:
    """Bounds of range texts ``a:b``, ``a:``, ``:b`` or ``a``: adds lo, hi, error.

    The text is split at its first colon; an end is absent only when it is
    empty.  Ends must be finite numbers by Python float() rules; integer
    ranges truncate toward zero.  Empty text, ``:``, a second colon, nan,
    inf or a bad end give the error 'invalid range' and null bounds.  Each
    step is its own small projection, so the plan stays small however the
    steps nest.
    """
    keep = [c for c in texts.columns if c != "text"]
    t = F.col("text")
    split = texts.select(
        *keep, "text",
        (F.instr(t, ":") > 0).alias("has_colon"),
        F.substring_index(t, ":", 1).alias("left"),
        F.when(F.instr(t, ":") > 0, t.substr(F.instr(t, ":") + 1, F.length(t))).alias("right"),
    )
    parsed = split.select(
        *keep, "text", "has_colon", "left", "right",
        py_float_ok("left").alias("left_ok"), py_float("left").alias("left_v"),
        py_float_ok("right").alias("right_ok"), py_float("right").alias("right_v"),
    )

    def finite(v: str) -> Column:
        return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))

    def number(v: str) -> Column:
        if not integer:
            return F.col(v)
        # Ends beyond the bigint range bound it as its own ends do.
        return F.when(F.col(v) >= 2.0**63, F.lit(2**63 - 1)).when(F.col(v) < -(2.0**63), F.lit(-(2**63))).otherwise(F.col(v).try_cast("bigint"))

    valued = parsed.select(
        *keep, "text", "has_colon",
        (F.col("left") != "").alias("left_present"),
        F.coalesce(F.col("right") != "", F.lit(False)).alias("right_present"),
        F.when(F.col("left_ok") & finite("left_v"), number("left_v")).alias("left_n"),
        F.when(F.col("right_ok") & finite("right_v"), number("right_v")).alias("right_n"),
    )
    bad = (
        F.col("text").rlike(BLANK_PATTERN)
        | (F.col("has_colon") & ~F.col("left_present") & ~F.col("right_present"))
        | (F.col("left_present") & F.col("left_n").isNull())
        | (F.col("right_present") & F.col("right_n").isNull())
    )
    flagged = valued.select("*", bad.alias("bad"))
    ok = ~F.col("bad")
    return flagged.select(
        *keep,
        F.when(ok & F.col("left_present"), F.col("left_n")).alias("lo"),
        F.when(ok & F.col("has_colon") & F.col("right_present"), F.col("right_n"))
        .when(ok & ~F.col("has_colon"), F.col("left_n"))
        .alias("hi"),
        F.when(F.col("bad"), F.lit(INVALID_RANGE)).alias("error"),
    )


def range_rows(searches: DataFrame, options: tuple[str, ...], integer: bool) -> DataFrame:
    """One row per (search, option) whose text is not null, with bounds or error."""
    stacked = searches.select(
        "search_id",
        F.explode(
            F.array(*[F.struct(F.lit(o).alias("option"), F.col(o).alias("text")) for o in options])
        ).alias("o"),
    ).select("search_id", "o.option", "o.text")
    return parse_ranges(stacked.where(F.col("text").isNotNull()), integer)


def _flag(text: Column) -> Column:
    """true when the trimmed lower-case text is true, yes or 1; else null."""
    return F.when(F.lower(py_strip(text)).isin("true", "yes", "1"), F.lit(True))


def _tristate(text: Column) -> Column:
    t = F.lower(py_strip(text))
    return F.when(t.isin("true", "yes", "1"), F.lit(True)).when(t.isin("false", "no", "0"), F.lit(False))


COMPILED_COLUMNS = [
    "search_id", "spd", "square", "rows_lo", "rows_hi", "cols_lo", "cols_hi", "nnz_lo", "nnz_hi",
    "field", "group", "name", "kind", "structure", "cond_lo", "cond_hi", "norm_lo", "norm_hi",
    "rank_lo", "rank_hi", "null_dim_lo", "null_dim_hi", "scc_lo", "scc_hi",
    "dmperm_blocks_lo", "dmperm_blocks_hi", "structural_rank_lo", "structural_rank_hi",
    "cholesky", "limit", "error",
]


def compile_searches(searches: DataFrame) -> DataFrame:
    """One normalized filter per search_id, or an error with null options.

    An empty range text leaves its option unset, as a null does.
    """
    given = searches.withColumns({o: F.nullif(F.col(o), F.lit("")) for o in INT_RANGE_OPTIONS + FLOAT_RANGE_OPTIONS})
    int_rows = range_rows(given, INT_RANGE_OPTIONS, integer=True)
    float_rows = range_rows(given, FLOAT_RANGE_OPTIONS, integer=False)

    def folded(rows: DataFrame, options: tuple[str, ...]) -> list[Column]:
        out = []
        for o in options:
            pick = F.col("option") == o
            r = F.struct(F.col("lo"), F.col("hi"), F.col("error"))
            out.append(F.max(F.when(pick, r)).alias(f"_{o}"))
        return out

    bounds = int_rows.groupBy("search_id").agg(*folded(int_rows, INT_RANGE_OPTIONS)).join(
        float_rows.groupBy("search_id").agg(*folded(float_rows, FLOAT_RANGE_OPTIONS)), "search_id", "full"
    )
    df = searches.join(bounds, "search_id", "left")
    square_set = F.coalesce(_flag(F.col("square")), F.lit(False))
    rect_set = F.coalesce(_flag(F.col("rectangle")), F.lit(False))
    error = F.when(square_set & rect_set, F.lit("square and rectangle"))
    for o in INT_RANGE_OPTIONS + FLOAT_RANGE_OPTIONS:
        error = error.when(F.col(f"_{o}.error").isNotNull(), F.col(f"_{o}.error"))
    error = error.when(F.col("limit") < 0, F.lit("negative limit"))

    def rng(o: str, end: str) -> Column:
        if o in ("rows", "cols"):
            # size sets rows and cols; an explicit rows or cols replaces it
            return F.when(F.col(f"_{o}").isNotNull(), F.col(f"_{o}.{end}")).otherwise(F.col(f"_size.{end}"))
        return F.col(f"_{o}.{end}")

    def text(o: str) -> Column:
        return F.when(F.col(o) != "", F.col(o))

    options = {
        "spd": _flag(F.col("spd")),
        "square": F.when(square_set, F.lit(True)).when(rect_set, F.lit(False)),
    }
    for o in ("rows", "cols", "nnz"):
        options[f"{o}_lo"], options[f"{o}_hi"] = rng(o, "lo"), rng(o, "hi")
    for o in TEXT_OPTIONS:
        options[o] = text(o)
    for o in ("cond", "norm", "rank", "null_dim", "scc", "dmperm_blocks", "structural_rank"):
        options[f"{o}_lo"], options[f"{o}_hi"] = rng(o, "lo"), rng(o, "hi")
    options["cholesky"] = _tristate(F.col("cholesky"))
    options["limit"] = F.coalesce(F.col("limit"), F.lit(DEFAULT_LIMIT)).cast("int")
    df = df.withColumn("error", error)
    return df.select(
        "search_id",
        *[F.when(F.col("error").isNull(), v).alias(k) for k, v in options.items()],
        "error",
    ).select(*COMPILED_COLUMNS)


def needs_pages_column() -> Column:
    """True when a page statistic range or the cholesky flag is set."""
    out = F.col("cholesky").isNotNull()
    for o in PAGE_RANGES:
        out = out | F.col(f"{o}_lo").isNotNull() | F.col(f"{o}_hi").isNotNull()
    return out


def needs_pages(compiled: DataFrame) -> DataFrame:
    return compiled.where(F.col("error").isNull()).select("search_id", needs_pages_column().alias("needs_pages"))


def search_record(compiled: DataFrame) -> DataFrame:
    """map<option, text> of the options each valid search sets."""
    ok = compiled.where(F.col("error").isNull())

    def bool_text(c: str) -> Column:
        return F.when(F.col(c), "true").when(~F.col(c), "false")

    def range_text(o: str, as_text) -> Column:
        lo, hi = F.col(f"{o}_lo"), F.col(f"{o}_hi")
        return F.when(
            lo.isNotNull() | hi.isNotNull(),
            F.concat(F.coalesce(as_text(lo), F.lit("")), F.lit(":"), F.coalesce(as_text(hi), F.lit(""))),
        )

    def int_text(c: Column) -> Column:
        return c.cast("string")

    entries = [("spd", bool_text("spd")), ("square", bool_text("square"))]
    for o in ("rows", "cols", "nnz"):
        entries.append((o, range_text(o, int_text)))
    for o in TEXT_OPTIONS:
        entries.append((o, F.col(o)))
    for o in ("cond", "norm"):
        entries.append((o, range_text(o, py_repr_double)))
    for o in ("rank", "null_dim", "scc", "dmperm_blocks", "structural_rank"):
        entries.append((o, range_text(o, int_text)))
    entries.append(("cholesky", bool_text("cholesky")))
    as_map = F.map_from_arrays(
        F.array(*[F.lit(k) for k, _ in entries]), F.array(*[v for _, v in entries])
    )
    return ok.select("search_id", F.map_filter(as_map, lambda k, v: v.isNotNull()).alias("options"))


def search_condition() -> Column:
    """Join condition of a compiled search ``s`` with an (enriched) catalog row ``c``, both from ``with_folded_texts``."""
    present = set(COMPILED_COLUMNS)
    texts = {o: f"folded_{o}" for o in TEXT_OPTIONS}
    return predicate(
        lambda c: F.col(f"c.{texts.get(c, c)}"),
        lambda o: F.col(f"s.{texts.get(o, o)}") if o in present else None,
        table_form=True,
        contains=F.contains,
    )


def with_folded_texts(df: DataFrame, fold) -> DataFrame:
    """Adds the lower-case text columns, so that each is made once and not for every pair of search and row."""
    return df.withColumns({f"folded_{o}": fold(F.col(o)) for o in TEXT_OPTIONS})


def match_searches(compiled: DataFrame, rows: DataFrame, batches: int = 1) -> DataFrame:
    """Every (search, row) pair whose row passes the search, with its limit.

    The compiled searches are few and their count is checked by the caller:
    each pass broadcasts at most MAX_SEARCHES_PER_PASS of them to the
    catalog scan, so the catalog is never shuffled for the theta join.
    """
    valid = with_folded_texts(compiled.where(F.col("error").isNull()), F.lower)
    cat = with_folded_texts(rows, folded).alias("c")
    parts = []
    for b in range(batches):
        s = valid if batches == 1 else valid.where(F.pmod(F.xxhash64("search_id"), F.lit(batches)) == b)
        parts.append(cat.join(F.broadcast(s.alias("s")), search_condition(), "inner"))
    matched = parts[0]
    for p in parts[1:]:
        matched = matched.unionByName(p)
    return matched.select(
        F.col("s.search_id").alias("search_id"),
        F.col("s.limit").alias("limit"),
        *[F.col(f"c.{c}").alias(c) for c in rows.columns],
    )


def block() -> Column:
    """The block of a catalog row; within a snapshot, blocks follow the order of ids."""
    return F.floor(F.col("matrix_id") / IDS_PER_BLOCK)


def block_counts(matched: DataFrame) -> DataFrame:
    """Matches per search, snapshot and block: partial counts, so the pairs themselves are never stored or moved."""
    return matched.groupBy("search_id", "limit", "snapshot_id", block().alias("block")).agg(F.count("*").alias("n"))


def first_blocks(counts: DataFrame) -> DataFrame:
    """The blocks that hold each search's first ``limit`` matches, with the total of the search."""
    search = Window.partitionBy("search_id")
    earlier = search.orderBy("snapshot_id", "block").rowsBetween(Window.unboundedPreceding, -1)
    out = counts.select(
        "search_id", "limit", "snapshot_id", "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(search).alias("total"),
    )
    return out.where(F.col("before") < F.col("limit")).drop("limit", "before")


def match_in_blocks(compiled: DataFrame, blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """The matches of each search in its ``blocks`` only, with its limit and total."""
    s = with_folded_texts(compiled, F.lower).join(blocks, "search_id").alias("s")
    c = with_folded_texts(rows, folded).withColumn("block", block()).alias("c")
    here = (F.col("c.snapshot_id") == F.col("s.snapshot_id")) & (F.col("c.block") == F.col("s.block"))
    return c.join(s, here & search_condition()).select("s.search_id", "s.limit", "s.total", *[F.col(f"c.{x}") for x in rows.columns])


def first_per_search(matched: DataFrame, max_limit: int) -> DataFrame:
    """Keep each search's first ``limit`` rows.

    ``max_limit`` (the largest limit of any search) picks the plan: a
    window with a group limit that trims each search before the shuffle,
    or, for large limits, numbering that never gathers one search in one
    task (``ranking.first_rows``).
    """
    return first_rows(matched, "search_id", ["snapshot_id", "matrix_id"], F.col("limit"), max_limit)
