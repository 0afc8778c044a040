"""The clean index: one sound record per matrix, with page details; bad catalog rows are set apart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matcat.operators.catalog import clean_index, judged_catalog
from matcat.plans.catalog import catalog_files
from matcat.plans.pages import page_stats
from matcat.session import work_path


def run_clean_index(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Write the clean index with its page details, and the bad rows with a reason."""
    out = work_path(spark, "clean_index")
    tables = {name: os.path.join(out, name) for name in ("rows", "bad", "index")}
    judged_catalog(catalog_files(spark, tables_dir)).write.parquet(tables["rows"])
    rows = spark.read.parquet(tables["rows"])
    rows.where("reason is not null").write.parquet(tables["bad"])
    index = clean_index(rows.where("reason is null"))
    details = page_stats(spark, tables_dir, index).select("group", "name", "date", "author", "editor", "condition_number")
    index.join(details, ["group", "name"], "left").write.parquet(tables["index"])
    return tables


def clean_matrix_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sound record per matrix across all sources, with details of its page."""
    return spark.read.parquet(run_clean_index(spark, tables_dir)["index"])
