"""The bulk download of every search request: matches, planned files and their final status."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.operators import landing as ld
from matcat.operators import manifest as mf
from matcat.operators.ranking import first_rows
from matcat.plans.landing import landed_files, write_statuses
from matcat.plans.lookup import BASE_URL, LANDING_DIR
from matcat.plans.pages import enriched_catalog
from matcat.plans.search import compiled_searches, matched_pairs, search_requests
from matcat.session import work_path


def first_files(pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """The files each search downloads: its distinct (group, name), in catalog order, up to its own limit (null: all).

    ``pairs`` are all matches (search_id, snapshot_id, matrix_id, group, name), ``limits`` is (search_id, limit).
    """
    named = pairs.where((F.col("group") != "") & (F.col("name") != ""))
    files = named.groupBy("search_id", "group", "name").agg(F.min(F.struct("snapshot_id", "matrix_id")).alias("k"))
    files = files.join(limits, "search_id").select("search_id", "limit", "group", "name", "k.snapshot_id", "k.matrix_id")
    largest = limits.agg(F.max("limit")).first()[0] or 0
    some = first_rows(files.where("limit is not null"), "search_id", ["snapshot_id", "matrix_id"], F.col("limit"), largest)
    return files.where("limit is null").unionByName(some).drop("limit")


def run_bulk_download(
    spark: SparkSession, tables_dir: str, fmt: str = "mat", extract: bool = True, max_bytes: int | None = None
) -> dict[str, str]:
    """Write the planned files of every search, the manifest, the statuses, the result and the successes per search.

    A file that several searches want is planned, checked and unpacked once.
    """
    mf.check_format(fmt)
    out = work_path(spark, "bulk")
    tables = {name: os.path.join(out, name) for name in ("wanted", "manifest", "checks", "rows", "status", "result", "successes")}
    limits = search_requests(spark, tables_dir).select("search_id", "limit")
    pairs = matched_pairs(compiled_searches(spark, tables_dir), enriched_catalog(spark, tables_dir))
    first_files(pairs, limits).write.parquet(tables["wanted"])
    wanted = spark.read.parquet(tables["wanted"])
    mf.bulk_manifest(wanted, fmt, BASE_URL, LANDING_DIR).write.parquet(tables["manifest"])
    write_statuses(spark.read.parquet(tables["manifest"]), landed_files(spark, tables_dir), tables, extract, max_bytes)

    folder = F.regexp_replace("output_path", "[^/]*$", "")
    final = F.when(F.col("status").isin("verified", "existing"), F.col("output_path")).when(F.col("status") == "landed", F.concat(folder, "main_member"))
    files = spark.read.parquet(tables["status"]).select("group", "name", "output_path", "status", final.alias("final_path"))
    wanted.join(files, ["group", "name"]).select("search_id", *files.columns).write.parquet(tables["result"])
    result = spark.read.parquet(tables["result"])
    success = F.count(F.when(F.col("status").isin(*ld.SUCCESS), 1))
    result.groupBy("search_id").agg(F.count("*").alias("files"), success.alias("successes")).write.parquet(tables["successes"])
    return tables


def bulk_download(
    spark: SparkSession, tables_dir: str, fmt: str = "mat", extract: bool = True, max_bytes: int | None = None
) -> DataFrame:
    """One row per search and file: where it is planned, what became of it, and where the user finds it."""
    return spark.read.parquet(run_bulk_download(spark, tables_dir, fmt, extract, max_bytes)["result"])
