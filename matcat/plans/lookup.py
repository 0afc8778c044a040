"""Request resolution, lookups, download planning and the info sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.operators import lookup as lk
from matcat.operators import manifest as mf
from matcat.operators import report
from matcat.operators.pages import enrich
from matcat.plans.catalog import current_catalog
from matcat.plans.pages import page_stats
from matcat.sources.tables import MATRIX_REQUESTS, read_table

# Where planned files are published and landed in the registered jobs.
BASE_URL = "https://matrices.example.org"
LANDING_DIR = "/landing"


def matrix_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MATRIX_REQUESTS, "request_id", "identifier", "group", "format", "requested_at")


def resolve_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.resolve_identifier(matrix_requests(spark, tables_dir))


def lookup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    wanted = lk.wanted_names(resolve_identifier(spark, tables_dir))
    return lk.lookup_first(wanted, current_catalog(spark, tables_dir))


def lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    wanted = lk.wanted_names(resolve_identifier(spark, tables_dir))
    return lk.lookup_status(wanted, current_catalog(spark, tables_dir))


def resolve_requests(requests: DataFrame, current: DataFrame, base_url: str, out_dir: str) -> DataFrame:
    """Each request -> planned file, or empty / not_found / bad_format."""
    resolved = lk.resolve_identifier(requests).join(requests.select("request_id", "format"), "request_id")
    first = lk.lookup_first(lk.wanted_names(resolved), current).select("name", F.col("group").alias("_g"))
    by_name = resolved.join(first, "name", "left")
    keyed = by_name.withColumn("group", F.when(F.col("by_name"), F.col("_g")).otherwise(F.col("group"))).drop("_g")
    known = current.select("group", "name").distinct().withColumn("_known", F.lit(True))
    joined = keyed.join(known, ["group", "name"], "left")
    fmt = F.col("format")
    status = (
        F.when(F.col("status") == "empty", "empty")
        .when(F.col("_known").isNull(), "not_found")
        .when(~F.coalesce(fmt.isin(*mf.FORMATS), F.lit(False)), "bad_format")
        .otherwise("ok")
    )
    ok = status == "ok"
    return joined.select(
        "request_id", "group", "name", "format", status.alias("status"),
        F.when(ok, mf.file_url(base_url, F.col("group"), F.col("name"), fmt)).alias("url"),
        F.when(ok, mf.output_path(out_dir, F.col("group"), F.col("name"), fmt, flat=False)).alias("output_path"),
    )


def download_resolve(
    spark: SparkSession, tables_dir: str, base_url: str = BASE_URL, out_dir: str = LANDING_DIR
) -> DataFrame:
    return resolve_requests(matrix_requests(spark, tables_dir), current_catalog(spark, tables_dir), base_url, out_dir)


def info_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ok or bad_format request: its first current row with page statistics."""
    current = current_catalog(spark, tables_dir)
    resolved = resolve_requests(matrix_requests(spark, tables_dir), current, BASE_URL, LANDING_DIR)
    wanted = resolved.where(F.col("status").isin("ok", "bad_format")).select("request_id", "group", "name")
    first = lk.first_rows(current, wanted)
    with_pages = enrich(first, page_stats(spark, tables_dir, wanted))
    return wanted.join(with_pages, ["group", "name"], "inner")


def info_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.info_sheet(info_matrices(spark, tables_dir))


def info_urls(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL) -> DataFrame:
    current = current_catalog(spark, tables_dir)
    resolved = resolve_requests(matrix_requests(spark, tables_dir), current, base_url, LANDING_DIR)
    wanted = resolved.where(F.col("status").isin("ok", "bad_format")).select("request_id", "group", "name")
    fmts = F.array(*[F.lit(f) for f in mf.FORMATS])
    rows = wanted.select("request_id", "group", "name", F.posexplode(fmts).alias("pos", "fmt"))
    return rows.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("ord"),
        F.upper("fmt").alias("format"),
        mf.file_url(base_url, F.col("group"), F.col("name"), F.col("fmt")).alias("url"),
    )


# Reference SQL (DuckDB, input tables as views) for identifier resolution.
RESOLVE_IDENTIFIER_SQL = r"""
select request_id,
       case when "group" is not null and "group" <> '' then "group"
            when strpos(identifier, '/') > 0 then split_part(identifier, '/', 1) end as "group",
       case when ("group" is not null and "group" <> '') or strpos(identifier, '/') = 0 then identifier
            else substr(identifier, strpos(identifier, '/') + 1) end as name,
       not ("group" is not null and "group" <> '') and strpos(identifier, '/') = 0 as by_name,
       case when identifier = '' then 'empty' else 'ok' end as status
from matrix_requests
"""
