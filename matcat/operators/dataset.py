"""Analysis-set recipes: per-group samples, derived ratios, pivots and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.operators.ranking import first_rows

SIZE_CLASSES = ("Small", "Medium", "Large")

#: Quotes doubled inside quotes, and blanks at the ends of texts kept.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def density_columns(df: DataFrame) -> DataFrame:
    """density = nnz/(rows*cols), aspect_ratio = rows/cols (double, null on /0); size class by rows."""
    area = F.col("rows").cast("double") * F.col("cols").cast("double")
    rows = F.col("rows")
    size = (
        F.when(rows <= 0, None)
        .when(rows <= 1000, "Small")
        .when(rows <= 10000, "Medium")
        .when(rows > 10000, "Large")
    )
    return df.select(
        "*",
        F.when(area != 0, F.col("nnz").cast("double") / area).alias("density"),
        F.when(F.col("cols") != 0, rows.cast("double") / F.col("cols").cast("double")).alias("aspect_ratio"),
        size.alias("size_category"),
    )


def top_per_group(
    spark: SparkSession,
    current: DataFrame,
    wanted: list[str],
    per_group: int = 20,
    rows_range: tuple[int, int] = (100, 10_000),
) -> DataFrame:
    """For each wanted group text (by list position), its first ``per_group`` matches.

    Matching is a case-folded substring test, so the wanted list (a small
    driver-side parameter list) is joined with a theta condition; each
    position keeps its first rows by (snapshot_id, matrix_id) with a
    literal group limit, which Spark applies before the shuffle.
    """
    lo, hi = rows_range
    texts = spark.createDataFrame(
        [(i, t) for i, t in enumerate(wanted)], "wanted_pos int, wanted string"
    )
    rows = current.where(F.col("rows").between(lo, hi)).select(
        "snapshot_id", "matrix_id", "group", "name", "rows", "cols", "nnz"
    )
    hits = rows.join(
        F.broadcast(texts), F.contains(F.lower(F.col("group")), F.lower(F.col("wanted"))), "inner"
    )
    ranked = first_rows(hits, "wanted_pos", ["snapshot_id", "matrix_id"], F.lit(per_group), per_group)
    return ranked.select("wanted_pos", "wanted", "snapshot_id", "matrix_id", "group", "name", "rows", "cols", "nnz")


def pivot_sizes(top: DataFrame) -> DataFrame:
    """Per group: counts of Small, Medium and Large rows, zero-filled."""
    sized = density_columns(top).where(F.col("size_category").isNotNull())
    groups = top.select("group").distinct()
    counts = sized.groupBy("group").pivot("size_category", list(SIZE_CLASSES)).count()
    out = groups.join(counts, "group", "left")
    return out.select(
        "group", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c.lower()) for c in SIZE_CLASSES]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line per file, overwriting earlier output; null is empty, empty text is ``""``."""
    df.write.mode("overwrite").options(**CSV_TEXT).option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What :func:`write_csv` wrote, with blanks, line breaks, empty texts and nulls as they were."""
    # No text equals this null value, so only fields without quotes are null.
    return spark.read.schema(schema).options(**CSV_TEXT).option("header", True).option("multiLine", True).option("nullValue", "\0").csv(path)
