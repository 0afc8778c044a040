"""Analysis-set jobs over the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.operators import dataset as ds
from matcat.plans.catalog import current_catalog
from matcat.session import work_path

# Group texts of the registered analysis set; repeats and substrings on purpose.
WANTED_GROUPS = ["Ka", "Kajulpre", "Vantara", "Ka"]
EXPORT_COLUMNS = ["wanted", "group", "name", "rows", "cols", "nnz", "density", "aspect_ratio", "size_category"]


def dataset_top20(spark: SparkSession, tables_dir: str, wanted: list[str] | None = None) -> DataFrame:
    return ds.top_per_group(spark, current_catalog(spark, tables_dir), wanted or WANTED_GROUPS)


def dataset_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.density_columns(current_catalog(spark, tables_dir)).select(
        "snapshot_id", "matrix_id", "group", "density", "aspect_ratio", "size_category"
    )


def dataset_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.pivot_sizes(dataset_top20(spark, tables_dir))


def analysis_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = dataset_top20(spark, tables_dir)
    dens = dataset_density(spark, tables_dir).drop("group")
    return top.join(dens, ["snapshot_id", "matrix_id"]).select(*EXPORT_COLUMNS)


def dataset_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the analysis set as CSV with a header and return what was written."""
    path = out_dir or work_path(spark, "dataset_csv")
    ds.write_csv(analysis_set(spark, tables_dir), path)
    schema = "wanted string, group string, name string, rows bigint, cols bigint, nnz bigint, density double, aspect_ratio double, size_category string"
    return ds.read_csv(spark, path, schema)
