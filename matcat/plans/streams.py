"""Streaming jobs run to completion over the input tables.

Each job streams the files of the one table it reads, with
``trigger(availableNow=True)``, into tables under a new work folder whose
``_checkpoint`` lets a second start resume without reprocessing.  On a
cluster the same ``start_*`` functions take any streaming source of the
same schema, e.g. ``readStream.format('binaryFile')`` on a landing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.functions.times import with_instants
from matcat.operators import catalog as cat
from matcat.plans.manifest import all_formats_manifest
from matcat.session import work_path
from matcat.sources.tables import CATALOG_FILES, DETAIL_PAGES, LANDED_FILES, read_table, table_path
from matcat.streaming import ingest

#: A batch takes new files up to about this size, one at least.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The rows of one input table as they arrive, whether it is a single file or a folder of files."""
    schema = read_table(spark, tables_dir, name, *columns).schema
    # As a pattern the path may name a file too; a plain path has to be a folder.
    path = table_path(tables_dir, f"[{name[0]}]{name[1:]}")
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path).select(*columns)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def catalog_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream catalog files into catalog, rejects and header tables (twice: the restart adds nothing)."""
    out = out_dir or work_path(spark, "catalog_stream")
    files = table_stream(spark, tables_dir, CATALOG_FILES, "snapshot_id", "source", "fetched_at", "content")
    for _ in range(2):
        _run(ingest.start_catalog_ingest(files, out, os.path.join(out, "_checkpoint")))
    return spark.read.parquet(os.path.join(out, "catalog")).select(
        "snapshot_id", "matrix_id", "group", "name", "rows", "cols", "nnz", "spd", "field"
    )


def page_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream detail pages into the per-matrix statistics table (twice: the restart adds nothing)."""
    out = out_dir or work_path(spark, "page_stream")
    pages = table_stream(spark, tables_dir, DETAIL_PAGES, "page_id", "group", "name", "html", "fetched_at")
    for _ in range(2):
        _run(ingest.start_page_ingest(pages, out, os.path.join(out, "_checkpoint")))
    stats = ingest.page_stats_table(spark, out).select(
        "group", "name", "page_id", "fetched_at", "page_status", "structural_rank", "condition_number",
        "cholesky_candidate",
    )
    return with_instants(stats, "fetched_at")


def landing_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, extract: bool = True, max_bytes: int | None = None
) -> DataFrame:
    """Stream landed files into per-file facts; statuses of every planned request."""
    out = out_dir or work_path(spark, "landing_stream")
    landed = table_stream(spark, tables_dir, LANDED_FILES, "path", "length", "modificationTime", "content")
    for _ in range(2):
        _run(ingest.start_landing(landed, out, os.path.join(out, "_checkpoint")))
    status = ingest.landing_status_table(spark, all_formats_manifest(spark, tables_dir), out, extract, max_bytes)
    path = os.path.join(out, "status")
    status.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
