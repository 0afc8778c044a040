"""Access to the input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_FILES = "catalog_files"
DETAIL_PAGES = "detail_pages"
PAGE_CACHE = "page_cache"
SEARCH_REQUESTS = "search_requests"
MATRIX_REQUESTS = "matrix_requests"
LANDED_FILES = "landed_files"
LARGE_FILES = "large_files"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read one input table; naming columns keeps the Parquet scan pruned."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
