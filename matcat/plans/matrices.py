"""Loads landed Matrix Market files of any size as sparse matrix rows.

The main file of every archive is extracted to a plain text file first.  Spark's
text reader then cuts large files into ranges that end at line breaks, so
many tasks read one file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.operators import landing as ld
from matcat.operators.entries import ordered_sum, parsed_lines, with_mirrored
from matcat.plans.landing import landed_files
from matcat.session import work_path
from matcat.sources.file_tree import SCHEMA, write_tree
from matcat.sources.mtx import entry_files
from matcat.sources.tables import LARGE_FILES, read_table

KEY = ["file", "field", "symmetry", "rows", "cols"]
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed and large files as one zone; of a path in both, the large file counts."""
    large = read_table(spark, tables_dir, LARGE_FILES, "path", "content")
    landed = landed_files(spark, tables_dir).select("path", "content")
    return landed.join(large.select("path"), "path", "left_anti").union(large)


def extract_main_files(zone: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Write the entry text of every main ``.mtx`` file under ``tables["text"]``; returns (file, archive, pos)."""
    spark = zone.sparkSession
    ld.archive_rows(zone, with_content=False).write.parquet(tables["rows"])
    members = ld.archive_members(spark.read.parquet(tables["rows"]))
    main = ld.archive_main_file(members).where(F.col("class") == 1).select("archive", F.col("main_member").alias("member"), F.col("main_size").alias("size"))
    places = members.join(main, ["archive", "member", "size"]).groupBy("archive").agg(F.min("pos").alias("pos"))
    places.select(F.md5("archive").alias("file"), "archive", "pos").write.parquet(tables["files"])
    files = spark.read.parquet(tables["files"])
    archives = zone.withColumnRenamed("path", "archive").join(files, "archive").select("file", "content", "pos")
    write_tree(archives.mapInPandas(entry_files, SCHEMA), tables["text"])
    return files


def run_matrix_load(spark: SparkSession, tables_dir: str, split_bytes: int | None = None) -> dict[str, str]:
    """Write the matrix rows, and the files left out with an error.

    ``split_bytes`` is how much of a file one task reads (default: the session's setting); rows don't depend on it.
    """
    out = work_path(spark, "matrices")
    tables = {name: os.path.join(out, name) for name in ("rows", "files", "text", "entries", "errors", "matrix_rows")}
    files = extract_main_files(landing_zone(spark, tables_dir), tables)
    before = spark.conf.get(SPLIT_SETTING)
    try:
        if split_bytes:
            spark.conf.set(SPLIT_SETTING, str(split_bytes))
        schema = "value string, field string, symmetry string, rows bigint, cols bigint, file string"
        lines = spark.read.schema(schema).option("lineSep", "\n").text(tables["text"]).withColumnRenamed("value", "line")
        parsed_lines(lines, KEY).write.parquet(tables["entries"])
    finally:
        spark.conf.set(SPLIT_SETTING, before)
    entries = spark.read.parquet(tables["entries"])

    bad = entries.where(~F.col("ok")).select("file").distinct().withColumn("error", F.lit("bad_entry"))
    written = spark.read.format("binaryFile").load(tables["text"]).select("file").distinct()  # only lists the files
    unread = files.join(written, "file", "left_anti").select("file", F.lit("bad_header").alias("error"))
    files.join(bad.union(unread), "file").select("archive", "error").write.parquet(tables["errors"])

    good = with_mirrored(entries.join(bad, "file", "left_anti"), KEY)
    matrix_rows(good).join(files.select("file", "archive"), "file").select("archive", "i", "js", "re", "im").write.parquet(tables["matrix_rows"])
    return tables


def matrix_rows(entries: DataFrame) -> DataFrame:
    """(file, i, js, re, im): each matrix row with its nonzero values by ascending column; values at one position are summed.

    Entries are shuffled once, to where their matrix row is put together.
    """
    real = F.when(F.col("field") == "pattern", 1.0).otherwise(F.col("re"))
    dealt = entries.select("file", "i", "j", real.alias("re"), "im").repartition("file", "i")
    # Only complex files have imaginary parts.
    summed = dealt.groupBy("file", "i", "j").agg(ordered_sum("re").alias("re"), F.when(F.count("im") > 0, ordered_sum("im")).alias("im"))
    nonzero = summed.where((F.col("re") != 0) | (F.coalesce("im", F.lit(0.0)) != 0))
    rows = nonzero.groupBy("file", "i").agg(F.array_sort(F.collect_list(F.struct("j", "re", "im"))).alias("v"))
    return rows.select("file", "i", F.col("v.j").alias("js"), F.col("v.re").alias("re"), F.when(F.get("v.im", 0).isNotNull(), F.col("v.im")).alias("im"))


def matrix_load(spark: SparkSession, tables_dir: str, split_bytes: int | None = None) -> DataFrame:
    """One row per archive and matrix row that holds a nonzero value."""
    return spark.read.parquet(run_matrix_load(spark, tables_dir, split_bytes)["matrix_rows"])
