"""Landing-zone jobs: checksums, skip-existing, archive unpacking and final status.

The landing zone is a listing of files with their bytes (path, length,
modificationTime, content), as ``spark.read.format('binaryFile')`` gives.
Files land by any outside means; these jobs decide, per planned file,
whether it is there, whether its MD5 digest matches the ``.md5`` side file,
and, for archives, whether it unpacks safely and which member is the main
matrix.  One bad file only ever changes its own status row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matcat.functions.pynum import PY_WS
from matcat.functions.times import age_micros
from matcat.sources.archives import ARCHIVE_ROWS_SCHEMA, archive_batches, file_pieces
from matcat.sources.file_tree import SCHEMA

DATA_SUFFIXES = (".mat", ".tar.gz")
SUCCESS = ("existing", "verified", "landed")


def _ends(c: str, suffix: str) -> Column:
    return F.col(c).endswith(suffix)


def is_data_file(c: str = "path") -> Column:
    return _ends(c, ".mat") | _ends(c, ".tar.gz")


def checksum_read(landed: DataFrame) -> DataFrame:
    """(target, expected): first white-space token of each ``.md5`` file."""
    side = landed.where(_ends("path", ".md5")).select("path", "content")
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), rf"\A{PY_WS}+|{PY_WS}+\z", "")
    first = F.element_at(F.split(text, f"{PY_WS}+"), 1)
    return side.select(
        F.expr("substring(path, 1, length(path) - 4)").alias("target"),
        F.nullif(first, F.lit("")).alias("expected"),
    )


def checksum_verify(landed: DataFrame) -> DataFrame:
    """Each landed data file against its expected digest, hex compared without case."""
    data = landed.where(is_data_file()).select("path", F.lower(F.md5("content")).alias("actual"))
    expected = checksum_read(landed).withColumnRenamed("target", "path")
    out = data.join(expected, "path", "left")
    result = (
        F.when(F.col("expected").isNull(), "no_checksum")
        .when(F.lower("expected") == F.col("actual"), "verified")
        .otherwise("checksum_mismatch")
    )
    return out.select("path", "actual", "expected", result.alias("result"))


def skip_existing(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Manifest rows still to land: missing, or present with a failing checksum."""
    verify = checksum_verify(landed).select(F.col("path").alias("output_path"), "result")
    out = manifest.join(verify, "output_path", "left")
    reason = F.when(F.col("result").isNull(), "missing").when(F.col("result") == "checksum_mismatch", "checksum_mismatch")
    return out.select("group", "name", "format", "output_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def archive_rows(landed: DataFrame, with_content: bool = True) -> DataFrame:
    """Member, unsafe-name and status rows of every landed ``.tar.gz``."""
    archives = landed.where(_ends("path", ".tar.gz")).select("path", "content")
    return archives.mapInArrow(archive_batches(with_content), ARCHIVE_ROWS_SCHEMA)


def checked_files(landed: DataFrame) -> DataFrame:
    """(output_path, length, result) of every landed data file; digests are taken where the bytes are."""
    listing = landed.where(is_data_file()).select("path", "length")
    return listing.join(checksum_verify(landed).select("path", "result"), "path").withColumnRenamed("path", "output_path")


def archives_to_unpack(
    manifest: DataFrame, landed: DataFrame, checks: DataFrame, extract: bool = True, max_bytes: int | None = None
) -> DataFrame:
    """Landed archives that the manifest asks for, within ``max_bytes`` and with no failing digest.

    Only their bytes reach the unpack step.  ``checks`` is ``checked_files(landed)``.
    """
    small = F.lit(True) if max_bytes is None else F.col("length") <= max_bytes
    fit = checks.where(small & (F.col("result") != "checksum_mismatch"))
    wanted = manifest.where((F.col("format") != "mat") & F.lit(extract)).select("output_path").distinct()
    return landed.join(fit.join(wanted, "output_path").select(F.col("output_path").alias("path")), "path", "left_semi")


def path_parts(c: str = "archive") -> list[Column]:
    """format, group, name of a path /landing/format/group/name.tar.gz."""
    parts = F.split(F.col(c), "/")
    n = F.size(parts)
    file_name = F.element_at(parts, -1)
    return [
        F.element_at(parts, n - 2).alias("format"),
        F.element_at(parts, n - 1).alias("group"),
        F.regexp_replace(file_name, r"\.tar\.gz$", "").alias("name"),
    ]


def archive_members(rows: DataFrame) -> DataFrame:
    members = rows.where(F.col("kind") == "member")
    return members.select("archive", *path_parts(), "pos", "member", "size", "content")


def archive_unsafe(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("kind") == "unsafe").select("archive", "member", "reason")


def archive_status(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("kind") == "status").select("archive", "status", "error")


def member_class(member: Column) -> Column:
    """Main-file priority by the last path component: .mtx, .rua, .rb, other."""
    last = F.element_at(F.split(member, "/"), -1)
    return (
        F.when(last.endswith(".mtx"), 1).when(last.endswith(".rua"), 2).when(last.endswith(".rb"), 3).otherwise(4)
    )


def archive_main_file(members: DataFrame) -> DataFrame:
    """Per archive: smallest class, then largest size, then first position."""
    ranked = members.select(
        "archive", "member", "size", "pos", member_class(F.col("member")).alias("class")
    )
    best = ranked.groupBy("archive").agg(
        F.min(F.struct("class", (-F.col("size")).alias("neg_size"), "pos", "member", "size")).alias("b"),
        F.count("*").alias("files"),
    )
    return best.select(
        "archive",
        F.col("b.member").alias("main_member"),
        F.col("b.size").alias("main_size"),
        F.col("b.class").cast("int").alias("class"),
        "files",
    )


def landing_status(
    manifest: DataFrame,
    landed: DataFrame,
    rows: DataFrame,
    extract: bool = True,
    max_bytes: int | None = None,
    checks: DataFrame | None = None,
) -> DataFrame:
    """One final status per manifest row; the first rule that applies wins.

    missing -> too_large -> checksum_mismatch -> (mat or no extract:
    verified / existing) -> corrupt_archive / unsafe_member / no_files ->
    landed.  ``rows`` are the ``archive_rows`` of all landed archives or of
    ``archives_to_unpack``; ``checks`` is ``checked_files(landed)`` if at hand.
    """
    status = archive_status(rows).select(F.col("archive").alias("output_path"), F.col("status").alias("archive_status"), "error")
    main = archive_main_file(archive_members(rows)).select(F.col("archive").alias("output_path"), "main_member")
    out = (
        manifest.join(checked_files(landed) if checks is None else checks, "output_path", "left")
        .join(status, "output_path", "left")
        .join(main, "output_path", "left")
    )
    too_large = F.lit(False) if max_bytes is None else (F.col("length") > F.lit(max_bytes))
    plain = (F.col("format") == "mat") | F.lit(not extract)
    checked = F.when(F.col("result") == "verified", "verified").otherwise("existing")
    final = (
        F.when(F.col("length").isNull(), "missing")
        .when(too_large, "too_large")
        .when(F.col("result") == "checksum_mismatch", "checksum_mismatch")
        .when(plain, checked)
        .when(F.col("archive_status") == "ok", "landed")
        .otherwise(F.coalesce(F.col("archive_status"), F.lit("corrupt_archive")))
    )
    error = (
        F.when(final == "missing", "no landed file at output path")
        .when(final == "too_large", F.concat(F.lit("length "), F.col("length").cast("string"), F.lit(" over limit")))
        .when(final == "checksum_mismatch", "md5 digest differs from side file")
        .when(final.isin("corrupt_archive", "unsafe_member", "no_files"), F.col("error"))
    )
    return out.select(
        "group", "name", "format", "output_path", final.alias("status"),
        F.when(final == "landed", F.col("main_member")).alias("main_member"),
        error.alias("error"),
    )


def tree_files(landed: DataFrame, rows: DataFrame, keep_archives: bool = False) -> DataFrame:
    """Files after unpacking: path, size, md5, the archive each comes from (null: landed as it is) and its pos there.

    ``rows`` are the ``archive_rows`` of the archives that may be unpacked.  Where
    several files lead to one path, the landed one stays, or that of the first
    archive; of a name stored twice in one archive, the later member.
    """
    unpacked = archive_status(rows).where(F.col("status") == "ok").select(F.col("archive").alias("path"))
    stay = landed.select("path", F.length("content").cast("bigint").alias("size"), F.md5("content").alias("md5"))
    if not keep_archives:
        stay = stay.join(unpacked, "path", "left_anti")
    members = rows.where(F.col("kind") == "member").select(
        F.concat(F.regexp_replace("archive", "[^/]*$", ""), "member").alias("path"), "size", "md5", "archive", "pos"
    )
    every = stay.unionByName(members, allowMissingColumns=True)
    first = F.min(F.struct(F.coalesce("archive", F.lit("")).alias("of"), (-F.coalesce("pos", F.lit(0))).alias("later"), "size", "md5", "archive", "pos"))
    return every.groupBy("path").agg(first.alias("f")).select("path", "f.size", "f.md5", "f.archive", "f.pos")


def tree_pieces(landed: DataFrame, files: DataFrame) -> DataFrame:
    """(path, content, last) of every file in ``files``; bytes go from their table to the sink without a shuffle of their own."""
    plain = landed.join(files.where("archive is null").select("path"), "path", "left_semi").select("path", "content", F.lit(True).alias("last"))
    targets = files.where("archive is not null").groupBy("archive").agg(F.collect_list(F.struct("pos", "path")).alias("targets"))
    archives = landed.select(F.col("path").alias("archive"), "content").join(targets, "archive").select("content", "targets")
    return plain.union(archives.mapInPandas(file_pieces, SCHEMA))


def landing_summary(status: DataFrame) -> DataFrame:
    return status.groupBy("status").agg(F.count("*").alias("files")).withColumn(
        "success", F.col("status").isin(*SUCCESS)
    )


def stale_partials(landed: DataFrame, as_of: Column, max_age_seconds: int = 3600) -> DataFrame:
    """``.part`` files older than ``max_age_seconds`` (whole seconds, strictly)."""
    parts = landed.where(_ends("path", ".part")).select("path", "modificationTime")
    age = F.floor(age_micros("modificationTime", as_of) / F.lit(1_000_000)).cast("bigint")
    targets = landed.select(F.col("path").alias("target")).withColumn("target_present", F.lit(True))
    out = parts.select(
        "path", F.expr("substring(path, 1, length(path) - 5)").alias("target"), age.alias("age_seconds")
    ).where(F.col("age_seconds") > max_age_seconds)
    return out.join(targets, "target", "left").select(
        "path", "target", "age_seconds", F.coalesce("target_present", F.lit(False)).alias("target_present")
    )
