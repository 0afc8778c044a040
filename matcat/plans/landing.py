"""Landing jobs over a landing-zone listing table with file bytes."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.functions.times import as_of_literal
from matcat.operators import landing as ld
from matcat.plans.manifest import all_formats_manifest
from matcat.session import work_path
from matcat.sources.file_tree import write_tree
from matcat.sources.tables import LANDED_FILES, read_table


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES, "path", "length", "modificationTime", "content")


def landing_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing without bytes: what a binaryFile scan gives when content is pruned."""
    return read_table(spark, tables_dir, LANDED_FILES, "path", "length", "modificationTime")


def checksum_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.checksum_read(landed_files(spark, tables_dir))


def checksum_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.checksum_verify(landed_files(spark, tables_dir))


def skip_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.skip_existing(all_formats_manifest(spark, tables_dir), landed_files(spark, tables_dir))


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.archive_rows(landed_files(spark, tables_dir))


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every landed archive; write members and one status row per archive."""
    rows = archive_rows(spark, tables_dir)
    out = work_path(spark, "archives")
    rows.write.mode("overwrite").parquet(os.path.join(out, "rows"))
    saved = spark.read.parquet(os.path.join(out, "rows"))
    ld.archive_members(saved).write.mode("overwrite").parquet(os.path.join(out, "members"))
    ld.archive_status(saved).write.mode("overwrite").parquet(os.path.join(out, "status"))
    return spark.read.parquet(os.path.join(out, "members"))


def archive_unsafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.archive_unsafe(archive_rows(spark, tables_dir))


def archive_main_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.archive_main_file(ld.archive_members(archive_rows(spark, tables_dir)))


def run_landing(
    spark: SparkSession, tables_dir: str, extract: bool = True, max_bytes: int | None = None, keep_archives: bool = False
) -> dict[str, str]:
    """The landing job: status table plus members of landed archives.

    Only archives that the manifest asks for, within ``max_bytes`` and with no
    failing digest, are unpacked: once for their statuses, then, if they
    landed, for their members.  Landed archives are replaced by their members;
    with ``keep_archives`` they are stored too, as (path, content).
    """
    out = work_path(spark, "landing")
    tables = {name: os.path.join(out, name) for name in ("checks", "rows", "status", "members")}
    landed = landed_files(spark, tables_dir)
    manifest = all_formats_manifest(spark, tables_dir)
    write_statuses(manifest, landed, tables, extract, max_bytes)
    landed_ok = spark.read.parquet(tables["status"]).where(F.col("status") == "landed").select(F.col("output_path").alias("path")).distinct()
    kept = landed.select("path", "content").join(landed_ok, "path", "left_semi")
    ld.archive_members(ld.archive_rows(kept)).write.parquet(tables["members"])
    if keep_archives:
        tables["archives"] = os.path.join(out, "archives")
        kept.write.parquet(tables["archives"])
    return tables


def write_statuses(
    manifest: DataFrame, landed: DataFrame, tables: dict[str, str], extract: bool = True, max_bytes: int | None = None
) -> None:
    """Write the checks of landed files, the rows of unpacked archives and the status of every manifest row."""
    spark = landed.sparkSession
    ld.checked_files(landed).write.parquet(tables["checks"])
    checks = spark.read.parquet(tables["checks"])
    ld.archive_rows(ld.archives_to_unpack(manifest, landed, checks, extract, max_bytes), with_content=False).write.parquet(tables["rows"])
    status = ld.landing_status(manifest, landed, spark.read.parquet(tables["rows"]), extract, max_bytes, checks)
    status.write.parquet(tables["status"])


def landing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(run_landing(spark, tables_dir)["status"])


def landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.landing_summary(landing_status(spark, tables_dir))


def landed_tree(spark: SparkSession, tables_dir: str, keep_archives: bool = False) -> DataFrame:
    """Write the folder a user finds after landing, and list its files: path, size, md5, archive.

    Usable archives are replaced by their members (or joined by them, with
    ``keep_archives``); everything else stays as it landed.  The files lie
    under the folder ``files`` next to the written list.
    """
    tables = write_landed_tree(landed_files(spark, tables_dir), work_path(spark, "tree"), keep_archives)
    return spark.read.parquet(tables["list"]).drop("pos")


def write_landed_tree(landed: DataFrame, out: str, keep_archives: bool = False) -> dict[str, str]:
    spark = landed.sparkSession
    tables = {name: os.path.join(out, name) for name in ("rows", "list", "files")}
    sound = ld.checksum_verify(landed).where(F.col("result") != "checksum_mismatch").select("path")
    ld.archive_rows(landed.join(sound, "path", "left_semi"), with_content=False).write.parquet(tables["rows"])
    ld.tree_files(landed, spark.read.parquet(tables["rows"]), keep_archives).write.parquet(tables["list"])
    write_tree(ld.tree_pieces(landed, spark.read.parquet(tables["list"])), tables["files"])
    return tables


def latest_modification(spark: SparkSession, tables_dir: str) -> _dt.datetime:
    return landing_listing(spark, tables_dir).agg(F.max("modificationTime")).first()[0]


def stale_partials(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None, max_age_seconds: int = 3600
) -> DataFrame:
    """Partial files older than the limit, as of the newest listed file by default."""
    as_of = as_of or latest_modification(spark, tables_dir)
    return ld.stale_partials(landing_listing(spark, tables_dir), as_of_literal(as_of), max_age_seconds)


# Reference SQL (DuckDB, input tables as views) for the checksum and partial-file jobs.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CHECKSUM_READ_SQL = rf"""
with side as (
  select substr(path, 1, length(path) - 4) as target,
         regexp_replace(regexp_replace(decode(content), '^{_WS}+', ''), '{_WS}+$', '') as t
  from landed_files where path like '%.md5'
)
select target, nullif(regexp_extract(t, '^[^\t\n\x0B\f\r\x1C-\x1F \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]*'), '') as expected
from side
"""

CHECKSUM_VERIFY_SQL = rf"""
with expected as ({CHECKSUM_READ_SQL}),
data as (
  select path, lower(md5(content)) as actual from landed_files
  where path like '%.mat' or path like '%.tar.gz'
)
select d.path, d.actual, e.expected,
       case when e.expected is null then 'no_checksum'
            when lower(e.expected) = d.actual then 'verified'
            else 'checksum_mismatch' end as result
from data d left join expected e on e.target = d.path
"""

STALE_PARTIALS_SQL = r"""
with now as (select max(modificationTime) as as_of from landed_files),
parts as (
  select path, substr(path, 1, length(path) - 5) as target,
         cast(floor(date_diff('microsecond', modificationTime, now.as_of) / 1e6) as bigint) as age_seconds
  from landed_files, now where path like '%.part'
)
select p.path, p.target, p.age_seconds, exists (select 1 from landed_files l where l.path = p.target) as target_present
from parts p where p.age_seconds > 3600
"""
