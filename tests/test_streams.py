"""Streaming ingest, run twice (the restart adds nothing), against the batch jobs."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matcat.plans import catalog, landing, pages, streams


def _bag(df, cols):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["odd"])
def test_catalog_stream_equals_batch(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    cols = ["snapshot_id", "matrix_id", "group", "name", "rows", "cols", "nnz", "spd", "field"]
    assert _bag(streams.catalog_stream_ingest(spark, tables), cols) == _bag(catalog.catalog_ingest(spark, tables), cols)


def test_page_stream_equals_batch(spark, odd):
    cols = ["group", "name", "page_id", "page_status", "structural_rank", "condition_number", "cholesky_candidate"]
    streamed = streams.page_stream_ingest(spark, odd)
    assert _bag(streamed, cols) == _bag(pages.page_ingest(spark, odd), cols)
    assert streamed.groupBy("group", "name").count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("options", [{}, {"max_bytes": 5000, "extract": False}])
def test_landing_stream_equals_batch(spark, odd, options):
    cols = ["group", "name", "format", "status", "main_member"]
    batch = spark.read.parquet(landing.run_landing(spark, odd, **options)["status"])
    assert _bag(streams.landing_stream(spark, odd, **options), cols) == _bag(batch, cols)
    assert not options or batch.where("status = 'too_large'").count() > 0


@pytest.fixture(scope="module")
def in_folders(spark, odd, tmp_path_factory):
    """Tables that are folders of several files, as Spark writes them."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("catalog_files", "detail_pages", "landed_files"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_catalog_stream_reads_a_folder_of_files(spark, odd, in_folders):
    cols = ["snapshot_id", "matrix_id", "group", "name", "rows", "cols", "nnz", "spd", "field"]
    assert _bag(streams.catalog_stream_ingest(spark, in_folders), cols) == _bag(catalog.catalog_ingest(spark, odd), cols)


def test_page_stream_reads_a_folder_of_files(spark, odd, in_folders):
    cols = ["group", "name", "page_id", "page_status", "structural_rank", "condition_number", "cholesky_candidate"]
    assert _bag(streams.page_stream_ingest(spark, in_folders), cols) == _bag(pages.page_ingest(spark, odd), cols)


def test_landed_files_stream_from_a_folder_of_files(spark, odd, in_folders):
    files = streams.table_stream(spark, in_folders, "landed_files", "path")
    seen = []
    files.writeStream.foreachBatch(lambda batch, _: seen.extend(r[0] for r in batch.collect())).trigger(availableNow=True).start().awaitTermination()
    assert Counter(seen) == Counter(r[0] for r in spark.read.parquet(f"{odd}/landed_files.parquet").select("path").collect())
