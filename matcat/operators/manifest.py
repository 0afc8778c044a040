"""File names, download URLs and output paths of matrix files.

A matrix is published in three formats: ``mat`` (a ``.mat`` file) and
``mm`` / ``rb`` (``.tar.gz`` archives of Matrix Market or Rutherford-Boeing
text).  Each format has its own URL folder.  The format is part of every
key, so the two archive formats never stand in for each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORMATS = ("mat", "mm", "rb")
# format -> (file extension, URL folder)
FORMAT_LAYOUT = {"mat": (".mat", "mat"), "mm": (".tar.gz", "MM"), "rb": (".tar.gz", "RB")}


def check_format(fmt: str) -> str:
    """Reject an unknown format before any plan is built."""
    if fmt not in FORMAT_LAYOUT:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def extension(fmt: Column) -> Column:
    out = F.when(fmt == "mat", ".mat")
    for f, (ext, _) in FORMAT_LAYOUT.items():
        if f != "mat":
            out = out.when(fmt == f, ext)
    return out


def url_folder(fmt: Column) -> Column:
    out = F.when(fmt == "mat", "mat")
    for f, (_, folder) in FORMAT_LAYOUT.items():
        if f != "mat":
            out = out.when(fmt == f, folder)
    return out


def file_url(base_url: str, group: Column, name: Column, fmt: Column) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/"), url_folder(fmt), F.lit("/"), group, F.lit("/"), name, extension(fmt))


def output_path(out_dir: str, group: Column, name: Column, fmt: Column, flat: bool) -> Column:
    root = F.lit(out_dir.rstrip("/") + "/")
    if flat:
        return F.concat(root, fmt, F.lit("/"), name, extension(fmt))
    return F.concat(root, fmt, F.lit("/"), group, F.lit("/"), name, extension(fmt))


def file_urls(current: DataFrame, base_url: str) -> DataFrame:
    """Every distinct current (group, name) in all three formats."""
    keys = current.select("group", "name").distinct()
    fmt = F.col("format")
    with_fmt = keys.select("group", "name", F.explode(F.array(*[F.lit(f) for f in FORMATS])).alias("format"))
    url = file_url(base_url, F.col("group"), F.col("name"), fmt)
    return with_fmt.select(
        "group", "name", "format",
        F.concat("name", extension(fmt)).alias("file_name"),
        url.alias("url"),
        F.concat(url, F.lit(".md5")).alias("checksum_url"),
    )


def bulk_manifest(
    matches: DataFrame, fmt: str, base_url: str, out_dir: str, flat: bool = False, max_files: int | None = None
) -> DataFrame:
    """Planned files of the matching rows in one format.

    Rows with an empty group or name are skipped; each exact (group, name)
    is planned once, from its first row by (snapshot_id, matrix_id); then
    the first ``max_files`` by that order are kept.
    """
    check_format(fmt)
    if max_files is not None and max_files < 0:
        raise ValueError("max_files must not be negative")
    named = matches.where(
        F.col("group").isNotNull() & (F.col("group") != "") & F.col("name").isNotNull() & (F.col("name") != "")
    )
    first = named.groupBy("group", "name").agg(F.min(F.struct("snapshot_id", "matrix_id")).alias("k"))
    planned = first.select("group", "name", "k.snapshot_id", "k.matrix_id")
    if max_files is not None:
        planned = planned.orderBy("snapshot_id", "matrix_id").limit(max_files)
    f = F.lit(fmt)
    url = file_url(base_url, F.col("group"), F.col("name"), f)
    return planned.select(
        "snapshot_id", "matrix_id", "group", "name", f.alias("format"),
        url.alias("url"), F.concat(url, F.lit(".md5")).alias("checksum_url"),
        output_path(out_dir, F.col("group"), F.col("name"), f, flat).alias("output_path"),
    )


def output_layout_collisions(manifest: DataFrame) -> DataFrame:
    """Output paths that two or more planned files share."""
    return (
        manifest.groupBy("output_path")
        .agg(F.count("*").alias("files"), F.array_sort(F.collect_set("group")).alias("groups"))
        .where(F.col("files") >= 2)
    )
