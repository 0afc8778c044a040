"""Catalog jobs over a folder of input tables.

Each job takes (spark, tables_dir): ``tables_dir`` holds one Parquet dataset
per input table.  Jobs that have side outputs write them under the
session's checkpoint folder and return the main table read back, so the
returned DataFrame has no lineage into the raw text.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.functions.times import as_of_literal, with_instants

from matcat.operators import catalog as cat
from matcat.session import work_path
from matcat.sources.tables import CATALOG_FILES, read_table


def catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_FILES, "snapshot_id", "source", "fetched_at", "content")


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog: per source the newest snapshot that has a valid row.

    It is parsed once and written, so a job that uses it several times reads
    typed columns instead of parsing text again.
    """
    path = work_path(spark, "current_catalog")
    cat.current_catalog(catalog_files(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def write_catalog(files: DataFrame, out_dir: str) -> dict[str, str]:
    """Ingest catalog files into three tables under ``out_dir``.

    ``catalog`` is partitioned by snapshot_id so that readers of one
    snapshot (the current catalog) prune to its folder; ``rejects`` and
    ``header`` are small side tables.  Null or empty files add no rows.
    """
    lines = cat.catalog_lines(files)
    paths = {k: os.path.join(out_dir, k) for k in ("catalog", "rejects", "header")}
    lines.where("valid").select(*cat.CATALOG_COLUMNS).write.mode("overwrite").partitionBy(
        "snapshot_id"
    ).parquet(paths["catalog"])
    lines.where(~F.col("valid")).select("snapshot_id", "matrix_id", "line", "reason").write.mode(
        "overwrite"
    ).parquet(paths["rejects"])
    cat.catalog_header(files, lines).write.mode("overwrite").parquet(paths["header"])
    return paths


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every catalog file; write catalog, rejects and header tables."""
    paths = write_catalog(catalog_files(spark, tables_dir), work_path(spark, "catalog_ingest"))
    saved = spark.read.parquet(paths["catalog"])
    return saved.withColumn("snapshot_id", F.col("snapshot_id").cast("bigint")).select(*cat.CATALOG_COLUMNS)


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_rejects(catalog_files(spark, tables_dir))


def catalog_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_instants(cat.catalog_header(catalog_files(spark, tables_dir)), "fetched_at")


def catalog_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_catalog(spark, tables_dir).select(
        "source", "snapshot_id", "matrix_id", "group", "name", "rows", "cols", "nnz",
        "field", "structure", "spd", "kind",
    )


def latest_fetch_time(spark: SparkSession, tables_dir: str) -> _dt.datetime:
    """The newest fetched_at of the catalog table: a data-derived 'now'."""
    return catalog_files(spark, tables_dir).agg(F.max("fetched_at")).first()[0]


def snapshot_latest(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime | None = None,
    ttl_seconds: int = 3600,
    force_refresh: bool = False,
) -> DataFrame:
    """Per source, the stored snapshot fresh enough to reuse, or needs_fetch.

    Without ``as_of`` the check runs half an hour after the newest fetch.
    """
    files = catalog_files(spark, tables_dir)
    if as_of is None:
        as_of = latest_fetch_time(spark, tables_dir) + _dt.timedelta(minutes=30)
    return with_instants(cat.snapshot_latest(files, as_of_literal(as_of), ttl_seconds, force_refresh), "fetched_at")


def duplicate_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_matrices(cat.catalog_rows(catalog_files(spark, tables_dir)))


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_validation(catalog_files(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.snapshot_changes(catalog_files(spark, tables_dir))


def groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.groups_ranked(current_catalog(spark, tables_dir))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.group_count(current_catalog(spark, tables_dir))
