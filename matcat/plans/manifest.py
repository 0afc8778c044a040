"""Download planning jobs: file URLs, bulk manifests and layout collisions."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from matcat.operators import manifest as mf
from matcat.operators.filters import FilterSpec
from matcat.plans.catalog import current_catalog
from matcat.plans.lookup import BASE_URL, LANDING_DIR
from matcat.plans.search import matching
from matcat.session import work_path

# The registered manifest plans every current matrix.
ALL = FilterSpec()


def manifest_for(
    spark: SparkSession,
    tables_dir: str,
    fmt: str,
    spec: FilterSpec = ALL,
    base_url: str = BASE_URL,
    out_dir: str = LANDING_DIR,
    flat: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    mf.check_format(fmt)
    matches = matching(spark, tables_dir, spec)
    return mf.bulk_manifest(matches, fmt, base_url, out_dir, flat, max_files)


def all_formats_manifest(spark: SparkSession, tables_dir: str, spec: FilterSpec = ALL) -> DataFrame:
    """The manifest of every format, as used by the landing jobs."""
    matches = matching(spark, tables_dir, spec)
    return reduce(DataFrame.unionByName, [mf.bulk_manifest(matches, f, BASE_URL, LANDING_DIR) for f in mf.FORMATS])


def bulk_manifest(spark: SparkSession, tables_dir: str, fmt: str = "mm") -> DataFrame:
    """Plan every current matrix in one format and write the manifest table."""
    path = os.path.join(work_path(spark, "manifest"), fmt)
    manifest_for(spark, tables_dir, fmt).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def file_urls(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL) -> DataFrame:
    return mf.file_urls(current_catalog(spark, tables_dir), base_url)


def output_layout_collisions(spark: SparkSession, tables_dir: str, fmt: str = "mat") -> DataFrame:
    return mf.output_layout_collisions(manifest_for(spark, tables_dir, fmt, flat=True))
