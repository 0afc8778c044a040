"""Listing and info-sheet rows: the text the list and info commands show.

Filtering, counting and the limit run first; text formatting applies to
the kept rows only.  Number texts that must match Python's output exactly
(``%.2e``, ``%.6e``) go through the small Arrow-batched helpers of
``functions.text``; everything else is native.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matcat.functions.text import c_e_format

TIMES = "×"  # multiplication sign between rows and cols
CHECK, CROSS = "✓", "✗"
RULE = "───"


def first_with_total(matches: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` rows by (snapshot_id, matrix_id) and the match count.

    The count is a global partial aggregate and the limit a
    TakeOrderedAndProject, so neither gathers the matches in one task.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    total = matches.agg(F.count("*").alias("total")).withColumn("_one", F.lit(1))
    top = matches.orderBy("snapshot_id", "matrix_id").limit(limit).withColumn("_one", F.lit(1))
    # the aggregate side is exactly one row, so broadcasting it is safe
    return top.join(F.broadcast(total), "_one").drop("_one")


def _plain(c: Column) -> Column:
    return c.cast("string")


def list_columns(df: DataFrame) -> list[Column]:
    shape = F.when(
        (F.col("rows") == 0) | (F.col("cols") == 0), F.lit("")
    ).otherwise(F.concat(_plain(F.col("rows")), F.lit(TIMES), _plain(F.col("cols"))))
    return [
        "snapshot_id", "matrix_id",
        F.concat(F.col("group"), F.lit("/"), F.col("name")).alias("display"),
        shape.alias("shape"),
        F.when(F.col("nnz") == 0, F.lit("")).otherwise(_plain(F.col("nnz"))).alias("nnz_text"),
        "field",
    ]


def list_rows(top: DataFrame) -> DataFrame:
    return top.select(*list_columns(top), "total")


def list_verbose_rows(top: DataFrame) -> DataFrame:
    return top.select(
        "snapshot_id", "matrix_id", "group", "name",
        _plain(F.col("rows")).alias("rows_text"),
        _plain(F.col("cols")).alias("cols_text"),
        _plain(F.col("nnz")).alias("nnz_text"),
        "field",
        F.when(F.col("spd"), F.lit(CHECK)).otherwise(F.lit("")).alias("spd_mark"),
        "total",
    )


def list_page_rows(top: DataFrame) -> DataFrame:
    cond = F.coalesce(c_e_format(F.col("condition_number"), 2), F.lit(""))
    return top.select(*list_columns(top), cond.alias("condition"), "total")


def _bool(c: Column) -> Column:
    return F.when(c, F.lit(CHECK)).when(~c, F.lit(CROSS))


def _int(c: Column) -> Column:
    return F.format_number(c, 0)


def _percent(c: Column) -> Column:
    scaled = c * F.lit(100.0)
    return (
        F.when(F.isnan(c), F.lit("nan%"))
        .when(scaled == float("inf"), F.lit("inf%"))
        .when(scaled == float("-inf"), F.lit("-inf%"))
        .when(F.abs(scaled) >= 1e37, F.concat(F.format_string("%.0f", scaled), F.lit("%")))
        .otherwise(F.concat(F.bround(scaled, 0).try_cast("decimal(38,0)").cast("string"), F.lit("%")))
    )


def _double(c: Column) -> Column:
    return c_e_format(c, 6)


# (label, column, kind) in display order
_CATALOG_LINES = [
    ("Matrix ID", "matrix_id", "int"),
    ("Group", "group", "text"),
    ("Name", "name", "text"),
    ("Dimensions", None, "dims"),
    ("Nonzeros (NNZ)", "nnz", "int"),
    ("Pattern Entries", "pattern_entries", "int"),
    ("Symmetric", "symmetric", "bool"),
    ("Positive Definite", "posdef", "bool"),
    ("SPD (Symmetric Positive Definite)", "spd", "bool"),
    ("Pattern Symmetry", "pattern_symmetry", "percent"),
    ("Numerical Symmetry", "numerical_symmetry", "percent"),
    ("Field Type", "field", "text"),
    ("Real", "real", "bool"),
    ("Binary", "binary", "bool"),
    ("Complex", "complex", "bool"),
    ("2D/3D Discretization", "is_nd", "bool"),
    ("Problem Type", "kind", "text"),
]
_SECTIONS = [
    ("Additional", [("Date", "date", "text"), ("Author", "author", "text"), ("Editor", "editor", "text")]),
    (
        "Structural",
        [
            ("Structural Rank", "structural_rank", "int"),
            ("Structural Rank Full", "structural_rank_full", "bool"),
            ("Num Dmperm Blocks", "num_dmperm_blocks", "int"),
            ("Strongly Connected Components", "num_strong_components", "int"),
            ("Num Explicit Zeros", "num_explicit_zeros", "int"),
            ("Cholesky Candidate", "cholesky_candidate", "bool"),
        ],
    ),
    (
        "SVD Statistics",
        [
            ("Matrix Norm", "matrix_norm", "double"),
            ("Min Singular Value", "min_singular_value", "double"),
            ("Condition Number", "condition_number", "double"),
            ("Numerical Rank", "numerical_rank", "int"),
            ("sprank(A)-rank(A)", "rank_deficiency", "int"),
            ("Null Space Dimension", "null_space_dim", "int"),
            ("Full Numerical Rank", "full_numerical_rank", "bool"),
        ],
    ),
]


def _value(column: str | None, kind: str) -> Column:
    if kind == "dims":
        return F.concat(_plain(F.col("rows")), F.lit(TIMES), _plain(F.col("cols")))
    c = F.col(column)
    return {"int": _int, "bool": _bool, "percent": _percent, "double": _double}.get(kind, lambda x: x)(c)


def info_sheet(matrices: DataFrame) -> DataFrame:
    """Long-form property sheet per request_id, nulls dropped, ``ord`` from 1.

    ``matrices``: one row per request with the catalog row and its page
    statistics.  Section headers appear only when a value in them is set.
    """
    entries = [F.struct(F.lit(label).alias("label"), _value(col, kind).alias("value")) for label, col, kind in _CATALOG_LINES]
    for title, lines in _SECTIONS:
        present = F.lit(False)
        for _, col, _ in lines:
            present = present | F.col(col).isNotNull()
        entries.append(F.struct(F.lit(f"{RULE} {title} {RULE}").alias("label"), F.when(present, F.lit("")).alias("value")))
        entries.extend(F.struct(F.lit(label).alias("label"), _value(col, kind).alias("value")) for label, col, kind in lines)
    kept = F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
    out = matrices.select("request_id", F.posexplode(kept).alias("pos", "e"))
    return out.select(
        "request_id", (F.col("pos") + 1).cast("int").alias("ord"), F.col("e.label").alias("label"), F.col("e.value").alias("value")
    )

