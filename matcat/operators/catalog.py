"""Catalog text -> typed matrix rows, rejects, header facts and snapshot choice.

A catalog file is headerless text: line 1 is the declared matrix count,
line 2 the revision date, then one matrix per line as 12 or 13
comma-separated parts with no quoting.  Each fetched file is one row of
``catalog_files`` (snapshot_id, source, fetched_at, content).

Lines are numbered with ``posexplode`` inside their own file, so ordinals are
exact and the work is parallel over files; a blank or bad line still uses up
its ``matrix_id``, which is the collection's public id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matcat.functions.times import age_micros
from matcat.functions.pynum import (
    FLOAT_BODY,
    INT_BODY,
    is_blank,
    normalised_float,
    normalised_int,
    number_text,
    py_int,
    py_strip,
)
from matcat.operators.ranking import positions

CATALOG_COLUMNS = [
    "snapshot_id", "matrix_id", "group", "name", "rows", "cols", "nnz", "real", "binary",
    "complex", "is_nd", "posdef", "posdef_raw", "pattern_symmetry", "numerical_symmetry",
    "kind", "pattern_entries", "symmetric", "spd", "field", "structure",
]

# A data line has at least 12 comma-separated parts: group, name, rows, cols,
# nnz, isReal, isBinary, isND, posdef, pattern and numerical symmetry, kind;
# an optional 13th is the pattern entry count.
_MIN_PARTS = 12
# One anchored pattern checks every numeric part of a line; a 13th part, when
# present, must be an integer too.  Parts past the 13th are ignored, as in the
# plain comma split the catalog was written for.
_VALID_LINE = (
    rf"(?s)\A[^,]*,[^,]*(?:,{INT_BODY}){{7}}(?:,{FLOAT_BODY}){{2}},[^,]*"
    rf"(?:,{INT_BODY}(?:,.*)?)?\z"
)


def _lines_array(content: Column) -> Column:
    return F.split(py_strip(content), "\n", -1)


def catalog_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-blank data line of every file, parsed, with a validity flag.

    Output: snapshot_id, matrix_id, line, valid, reason and the typed
    catalog columns (null where a part does not parse), plus the file
    columns named in ``keep``.
    """
    exploded = files.select(
        "snapshot_id",
        *keep,
        F.posexplode(_lines_array(F.col("content"))).alias("pos", "line"),
    ).where(F.col("pos") >= 2)
    lines = exploded.select(
        "snapshot_id",
        *keep,
        (F.col("pos") - 1).cast("bigint").alias("matrix_id"),
        "line",
    ).where(~is_blank("line"))
    parts = F.split("line", ",", -1)
    enough = F.size(parts) >= _MIN_PARTS
    numbers = F.split(number_text("line"), ",", -1)

    def part(i: int) -> Column:
        return F.get(parts, i)

    def num(i: int) -> Column:
        return F.get(F.col("_num"), i)

    staged = lines.select(
        "snapshot_id",
        *keep,
        "matrix_id",
        "line",
        parts.alias("_parts"),
        F.when(enough & F.col("line").rlike(_VALID_LINE), numbers).alias("_num"),
        enough.alias("_enough"),
    )
    real = num(5).rlike("[1-9]")
    binary = num(6).rlike("[1-9]")
    posdef = num(8).rlike("[1-9]")
    nsym = normalised_float(num(10))
    rows, cols = normalised_int(num(2)), normalised_int(num(3))
    symmetric = F.coalesce(~F.isnan(nsym) & (nsym >= 0.99), F.lit(False))

    def raw(i: int) -> Column:
        return F.get(F.col("_parts"), i)

    return staged.select(
        "snapshot_id",
        *keep,
        "matrix_id",
        "line",
        F.col("_num").isNotNull().alias("valid"),
        F.when(~F.col("_enough"), "too_few_parts").when(F.col("_num").isNull(), "bad_number").alias(
            "reason"
        ),
        raw(0).alias("group"),
        raw(1).alias("name"),
        rows.alias("rows"),
        cols.alias("cols"),
        normalised_int(num(4)).alias("nnz"),
        real.alias("real"),
        binary.alias("binary"),
        (~real).alias("complex"),
        num(7).rlike("[1-9]").alias("is_nd"),
        posdef.alias("posdef"),
        normalised_int(num(8)).try_cast("int").alias("posdef_raw"),
        normalised_float(num(9)).alias("pattern_symmetry"),
        nsym.alias("numerical_symmetry"),
        raw(11).alias("kind"),
        F.when(F.size("_num") > _MIN_PARTS, normalised_int(num(12)))
        .otherwise(normalised_int(num(4)))
        .alias("pattern_entries"),
        symmetric.alias("symmetric"),
        (symmetric & posdef & real & (rows == cols)).alias("spd"),
        F.when(real, "real").when(binary, "binary").otherwise("complex").alias("field"),
        F.when(symmetric, "symmetric").otherwise("unsymmetric").alias("structure"),
        # raw flag values kept for data-quality checks
        normalised_int(num(5)).alias("_real_raw"),
        normalised_int(num(6)).alias("_binary_raw"),
        normalised_int(num(7)).alias("_nd_raw"),
    )


def catalog_rows(files: DataFrame) -> DataFrame:
    """Valid catalog rows with the typed columns of the catalog schema."""
    return catalog_lines(files).where("valid").select(*CATALOG_COLUMNS)


def catalog_rejects(files: DataFrame) -> DataFrame:
    """Non-blank data lines that fail parsing, with position and reason."""
    return catalog_lines(files).where(~F.col("valid")).select(
        "snapshot_id", "matrix_id", "line", "reason"
    )


def valid_counts(lines: DataFrame) -> DataFrame:
    """snapshot_id -> number of valid rows (only snapshots with lines appear)."""
    return lines.groupBy("snapshot_id").agg(
        F.count(F.when(F.col("valid"), 1)).alias("parsed_count"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_count"),
    )


def catalog_header(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Declared count and revision per non-empty file, against the parsed count."""
    lines = catalog_lines(files) if lines is None else lines
    arr = _lines_array(F.col("content"))
    heads = files.where(F.length(py_strip("content")) > 0).select(
        "snapshot_id",
        "source",
        "fetched_at",
        py_int(F.get(arr, 0)).alias("declared_count"),
        F.nullif(py_strip(F.get(arr, 1)), F.lit("")).alias("revision"),
    )
    counts = valid_counts(lines).select("snapshot_id", "parsed_count")
    out = heads.join(counts, "snapshot_id", "left").withColumn(
        "parsed_count", F.coalesce("parsed_count", F.lit(0)).cast("bigint")
    )
    return out.select(
        "snapshot_id",
        "source",
        "fetched_at",
        "declared_count",
        "revision",
        "parsed_count",
        F.coalesce(F.col("declared_count") == F.col("parsed_count"), F.lit(False)).alias(
            "count_matches"
        ),
    )


def usable_snapshots(files: DataFrame) -> DataFrame:
    """(snapshot_id, source, fetched_at) of files with at least one valid row.

    The test stops at a file's first valid line; no other line is parsed.
    """
    lines = _lines_array(F.col("content"))
    data = F.slice(lines, 3, F.greatest(F.size(lines), F.lit(0)))
    usable = F.exists(data, lambda line: line.rlike(_VALID_LINE))
    return files.where(usable).select("snapshot_id", "source", "fetched_at")


def newest_per_source(snapshots: DataFrame) -> DataFrame:
    """Per source the snapshot with the greatest fetched_at, then snapshot_id."""
    best = F.max(F.struct("fetched_at", "snapshot_id")).alias("best")
    return snapshots.groupBy("source").agg(best).select(
        "source",
        F.col("best.snapshot_id").alias("snapshot_id"),
        F.col("best.fetched_at").alias("fetched_at"),
    )


def current_catalog(files: DataFrame) -> DataFrame:
    """The current catalog: per source the newest snapshot with a valid row.

    The chosen snapshot ids are one row per source; they filter the file
    table before its text is parsed, so only current files become rows.
    """
    chosen = newest_per_source(usable_snapshots(files)).select("snapshot_id")
    current_files = files.join(chosen, "snapshot_id", "left_semi")
    return (
        catalog_lines(current_files, keep=("source",))
        .where("valid")
        .select("source", *CATALOG_COLUMNS)
    )


def judged_catalog(files: DataFrame) -> DataFrame:
    """Rows of the current catalog with fetched_at and ``reason``: their first fault, or null."""
    chosen = newest_per_source(usable_snapshots(files)).select("snapshot_id", "fetched_at")
    lines = catalog_lines(files.drop("fetched_at").join(chosen, "snapshot_id"), keep=("fetched_at",)).where("valid")
    reason = F.coalesce(*[F.when(bad, F.lit(name)) for name, bad in faults().items()])
    return lines.select("fetched_at", *CATALOG_COLUMNS, reason.alias("reason"))


def clean_index(rows: DataFrame) -> DataFrame:
    """One row per (group, name) of sound catalog rows, from the newest snapshot that lists it.

    ``copies`` counts the rows of the pair, ``conflict`` tells whether any of
    them states other values than the kept one: the least and the greatest row
    differ then.  All of it is one aggregate that is combined before the shuffle.
    """
    stated = F.struct(*_CHANGE_COLUMNS)
    kept = F.max_by(F.struct(*[c for c in CATALOG_COLUMNS if c not in ("group", "name")]), F.struct("fetched_at", "snapshot_id", -F.col("matrix_id")))
    return rows.groupBy("group", "name").agg(
        kept.alias("k"), F.count("*").alias("copies"), (~F.min(stated).eqNullSafe(F.max(stated))).alias("conflict")
    ).select("group", "name", "k.snapshot_id", "k.matrix_id", "copies", "conflict", "k.rows", "k.cols", "k.nnz", "k.kind", "k.spd")


def snapshot_latest(
    files: DataFrame, as_of: Column, ttl_seconds: int = 3600, force_refresh: bool = False
) -> DataFrame:
    """Per source: the fresh usable snapshot to reuse, or a fetch is needed."""
    usable = usable_snapshots(files)
    age = age_micros("fetched_at", as_of)
    fresh = usable.where((age >= 0) & (age < F.lit(ttl_seconds * 1_000_000)))
    chosen = newest_per_source(fresh)
    if force_refresh:
        chosen = chosen.where(F.lit(False))
    sources = files.select("source").distinct()
    out = sources.join(chosen, "source", "left")
    return out.select(
        "source",
        "snapshot_id",
        "fetched_at",
        F.col("snapshot_id").isNull().alias("needs_fetch"),
    )


def duplicate_matrices(rows: DataFrame) -> DataFrame:
    """(group, name) listed twice or more in one snapshot, with identity test."""
    compared = [c for c in CATALOG_COLUMNS if c not in ("snapshot_id", "matrix_id", "group", "name")]
    # Rows agree on every column when the distinct count of their value
    # tuple is one; NaN-safe because struct equality compares NaN = NaN.
    return (
        rows.groupBy("snapshot_id", "group", "name")
        .agg(
            F.count("*").alias("copies"),
            F.min("matrix_id").alias("first_id"),
            F.max("matrix_id").alias("last_id"),
            F.min(F.struct(*compared)).alias("lo"),
            F.max(F.struct(*compared)).alias("hi"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "snapshot_id", "group", "name", "copies", "first_id", "last_id",
            F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
        )
    )


def faults() -> dict[str, Column]:
    """What can be wrong with a parsed catalog line: flags, symmetry and shape out of their ranges."""

    def flag_ok(c: str) -> Column:
        return F.col(c).isin(0, 1)

    bad_flag = ~(
        flag_ok("_real_raw") & flag_ok("_binary_raw") & flag_ok("_nd_raw")
        & F.col("posdef_raw").isin(-1, 0, 1)
    )
    bad_flag = F.coalesce(bad_flag, F.lit(True))

    def sym_bad(c: str) -> Column:
        return F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 1)

    nnz_max = F.col("rows").cast("decimal(38,0)") * F.col("cols").cast("decimal(38,0)")
    bad_shape = (
        (F.col("rows") < 0) | (F.col("cols") < 0) | (F.col("nnz") < 0)
        | (F.col("nnz").cast("decimal(38,0)") > nnz_max)
    )
    return {
        "bad_flags": bad_flag,
        "bad_symmetry": sym_bad("pattern_symmetry") | sym_bad("numerical_symmetry"),
        "bad_shape": F.coalesce(bad_shape, F.lit(True)),
    }


def catalog_validation(files: DataFrame) -> DataFrame:
    """Data-quality counts per non-empty snapshot."""
    lines = catalog_lines(files)
    per_snapshot = lines.groupBy("snapshot_id").agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_rows"),
        *[F.count(F.when(F.col("valid") & bad, 1)).alias(name) for name, bad in faults().items()],
    )
    header = catalog_header(files, lines).select("snapshot_id", "count_matches")
    zero = F.lit(0).cast("bigint")
    out = header.join(per_snapshot, "snapshot_id", "left").select(
        "snapshot_id",
        *[F.coalesce(c, zero).alias(c) for c in ("valid_rows", "rejected_rows", "bad_flags", "bad_symmetry", "bad_shape")],
        "count_matches",
    )
    return out.withColumn(
        "ok",
        (F.col("bad_flags") == 0) & (F.col("bad_symmetry") == 0) & (F.col("bad_shape") == 0)
        & F.col("count_matches"),
    )


_CHANGE_COLUMNS = [
    "rows", "cols", "nnz", "posdef_raw", "pattern_symmetry", "numerical_symmetry", "kind",
    "pattern_entries",
]


def snapshot_changes(files: DataFrame) -> DataFrame:
    """Matrices added, removed or changed between consecutive usable snapshots.

    Consecutive pairs come from ``lag`` over the (small) snapshot list of a
    source; the row comparison is a full outer join on (pair, group, name),
    so no source's rows ever meet in one task.
    """
    usable = usable_snapshots(files)
    w = Window.partitionBy("source").orderBy("fetched_at", "snapshot_id")
    pairs = usable.select(
        "source",
        F.lag("snapshot_id").over(w).alias("old_snapshot_id"),
        F.col("snapshot_id").alias("new_snapshot_id"),
    ).where(F.col("old_snapshot_id").isNotNull())

    first = (
        catalog_rows(files)
        .groupBy("snapshot_id", "group", "name")
        .agg(F.min(F.struct("matrix_id", *_CHANGE_COLUMNS)).alias("r"))
        .select("snapshot_id", "group", "name", F.col("r.*"))
        .drop("matrix_id")
    )
    old = pairs.join(first.withColumnRenamed("snapshot_id", "old_snapshot_id"), "old_snapshot_id")
    new = pairs.join(first.withColumnRenamed("snapshot_id", "new_snapshot_id"), "new_snapshot_id")
    o = old.select("source", "old_snapshot_id", "new_snapshot_id", "group", "name",
                   F.struct(*_CHANGE_COLUMNS).alias("o"))
    n = new.select("source", "old_snapshot_id", "new_snapshot_id", "group", "name",
                   F.struct(*_CHANGE_COLUMNS).alias("n"))
    joined = o.join(n, ["source", "old_snapshot_id", "new_snapshot_id", "group", "name"], "full")
    change = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(~F.col("o").eqNullSafe(F.col("n")), "changed")
    )
    return joined.select(
        "source", "old_snapshot_id", "new_snapshot_id", "group", "name", change.alias("change")
    ).where(F.col("change").isNotNull())


def groups_ranked(current: DataFrame) -> DataFrame:
    """Distinct groups with their rank in code-point order."""
    distinct = current.select("group").distinct()
    # UTF-8 byte order equals code-point order.  One ranking over all groups
    # is numbered by range partitions and offsets, never in a single task.
    keyed = distinct.select(F.lit(0).alias("_all"), "group", F.col("group").cast("binary").alias("_order"))
    ranked = positions(keyed, "_all", ["_order"], name="rank")
    return ranked.select("group", F.col("rank").cast("bigint").alias("rank"))


def group_count(current: DataFrame) -> DataFrame:
    return current.agg(
        F.countDistinct("group").alias("groups"),
        F.count("*").alias("matrices"),
        F.countDistinct("name").alias("distinct_names"),
    )
