"""Incremental ingest of catalog files, detail pages and landed files.

Each job is a Structured Streaming query with a checkpoint, so a restart
resumes where it stopped, and a ``foreachBatch`` sink whose writes are
idempotent per batch id (every batch writes its own ``batch=<id>`` folder
in overwrite mode), so a batch replayed after a failure replaces its own
output instead of adding to it.

* catalog files: per-file parsing is stateless; rows, rejects and header
  rows are appended.  A snapshot already stored is skipped, so each
  snapshot id is parsed once.
* detail pages: the best fetch per (group, name) is a streaming
  ``max(struct(has_field, fetched_at, page_id, ...))`` aggregation in update
  mode; its state lives in the checkpoint, so a late older fetch never
  replaces a newer one.  Updated keys are appended to a log whose newest
  row per key is the statistics table.
* landed files: per-file facts (digest, archive status, main member) and
  side-file digests are appended as files arrive; statuses are derived from
  the facts so far, so a request moves from missing to its file's status
  when the file (or its side file) arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matcat.operators import catalog as cat
from matcat.operators import landing as ld
from matcat.operators import pages as pg


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch={batch_id}")


def _read_log(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    path = os.path.join(root, table)
    return spark.read.parquet(path) if _exists(spark, path) else None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# --- catalog files -----------------------------------------------------------------


def start_catalog_ingest(files: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append parsed rows, rejects and header rows of arriving catalog files."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = _read_log(spark, out_dir, "header")
        fresh = batch
        if stored is not None:
            # A replayed batch must not see what its first attempt wrote.
            earlier = stored.where(F.col("batch") < batch_id).select("snapshot_id")
            fresh = batch.join(earlier, "snapshot_id", "left_anti")
        lines = cat.catalog_lines(fresh)
        lines.where("valid").select(*cat.CATALOG_COLUMNS).write.mode("overwrite").parquet(
            _batch_dir(out_dir, "catalog", batch_id)
        )
        lines.where(~F.col("valid")).select("snapshot_id", "matrix_id", "line", "reason").write.mode(
            "overwrite"
        ).parquet(_batch_dir(out_dir, "rejects", batch_id))
        cat.catalog_header(fresh, lines).write.mode("overwrite").parquet(_batch_dir(out_dir, "header", batch_id))

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# --- detail pages ------------------------------------------------------------------

_BEST = ["has_field", "fetched_at", "page_id", *pg.STAT_COLUMNS]


def start_page_ingest(pages: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the best fetch per (group, name) in streaming state; log updated keys."""
    best = pg.typed_fetches(pages).groupBy("group", "name").agg(F.max(F.struct(*_BEST)).alias("b"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out_dir, "updates", batch_id))

    writer = (
        best.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def page_stats_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics table: the newest logged best row per key."""
    log = spark.read.parquet(os.path.join(out_dir, "updates"))
    best = log.groupBy("group", "name").agg(F.max("b").alias("b"))
    ok = F.col("b.has_field")
    return best.select(
        "group", "name", F.col("b.page_id").alias("page_id"), F.col("b.fetched_at").alias("fetched_at"),
        F.when(ok, "ok").otherwise("no_data").alias("page_status"),
        *[F.when(ok, F.col(f"b.{c}")).alias(c) for c in pg.STAT_COLUMNS],
    )


# --- landed files ------------------------------------------------------------------


def start_landing(landed: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Record per-file facts of arriving landing-zone files; partial files are skipped."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(~F.col("path").endswith(".part"))
        facts = files.where(ld.is_data_file()).select(
            "path", "length", F.lower(F.md5("content")).alias("actual")
        )
        facts.write.mode("overwrite").parquet(_batch_dir(out_dir, "facts", batch_id))
        ld.checksum_read(files).write.mode("overwrite").parquet(_batch_dir(out_dir, "expected", batch_id))
        # Unpack once: rows without member bytes serve statuses and the main-file choice.
        rows_dir = _batch_dir(out_dir, "archive_rows", batch_id)
        ld.archive_rows(files, with_content=False).write.mode("overwrite").parquet(rows_dir)
        rows = batch.sparkSession.read.parquet(rows_dir)
        ld.archive_main_file(ld.archive_members(rows)).write.mode("overwrite").parquet(
            _batch_dir(out_dir, "main", batch_id)
        )

    writer = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def landing_status_table(
    spark: SparkSession, manifest: DataFrame, out_dir: str, extract: bool = True, max_bytes: int | None = None
) -> DataFrame:
    """Statuses of every manifest request from the facts recorded so far."""

    def log(table: str, schema: str) -> DataFrame:
        found = _read_log(spark, out_dir, table)
        return found.drop("batch") if found is not None else spark.createDataFrame([], schema)

    facts = log("facts", "path string, length bigint, actual string")
    expected = log("expected", "target string, expected string")
    status = log("archive_rows", "archive string, kind string, status string, error string").where(
        F.col("kind") == "status"
    )
    main = log("main", "archive string, main_member string")
    verify = facts.join(expected.withColumnRenamed("target", "path"), "path", "left").select(
        F.col("path").alias("output_path"), "length",
        F.when(F.col("expected").isNull(), "no_checksum")
        .when(F.lower("expected") == F.col("actual"), "verified")
        .otherwise("checksum_mismatch").alias("result"),
    )
    arch = status.select(F.col("archive").alias("output_path"), F.col("status").alias("archive_status"), "error")
    mains = main.select(F.col("archive").alias("output_path"), "main_member")
    out = manifest.join(verify, "output_path", "left").join(arch, "output_path", "left").join(mains, "output_path", "left")
    plain = (F.col("format") == "mat") | F.lit(not extract)
    too_large = F.lit(False) if max_bytes is None else F.col("length") > max_bytes
    final = (
        F.when(F.col("length").isNull(), "missing")
        .when(too_large, "too_large")
        .when(F.col("result") == "checksum_mismatch", "checksum_mismatch")
        .when(plain, F.when(F.col("result") == "verified", "verified").otherwise("existing"))
        .when(F.col("archive_status") == "ok", "landed")
        .otherwise(F.coalesce(F.col("archive_status"), F.lit("corrupt_archive")))
    )
    return out.select(
        "group", "name", "format", final.alias("status"),
        F.when(final == "landed", F.col("main_member")).alias("main_member"),
    )
