"""Identifier resolution and name lookups against the current catalog.

Requests name a matrix as ``group/name``, as a bare name, or with an
explicit group.  Bare names are looked up by exact name; names repeat
across groups, so the first catalog row wins and the ambiguity is reported
separately.  All lookups are joins of the (small) set of wanted keys with
the catalog plus per-key partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("mat", "mm", "rb")


def resolve_identifier(requests: DataFrame) -> DataFrame:
    """(request_id, group, name, by_name, status) of each request."""
    ident = F.col("identifier")
    explicit = F.col("group").isNotNull() & (F.col("group") != "")
    slash = F.instr(ident, "/") > 0
    group = (
        F.when(explicit, F.col("group"))
        .when(slash, F.substring_index(ident, "/", 1))
    )
    name = F.when(explicit | ~slash, ident).otherwise(ident.substr(F.instr(ident, "/") + 1, F.length(ident)))
    return requests.select(
        "request_id",
        group.alias("group"),
        name.alias("name"),
        (~explicit & ~slash).alias("by_name"),
        F.when(ident == "", "empty").otherwise("ok").alias("status"),
    )


def wanted_names(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("by_name") & (F.col("name") != "")).select("name").distinct()


def lookup_first(wanted: DataFrame, current: DataFrame) -> DataFrame:
    """Per wanted name the first current row with exactly that name."""
    hits = (
        current.join(wanted, "name", "left_semi")
        .groupBy("name")
        .agg(F.min(F.struct("snapshot_id", "matrix_id", "group")).alias("f"))
    )
    out = wanted.join(hits, "name", "left")
    return out.select(
        "name",
        F.col("f").isNotNull().alias("found"),
        F.col("f.group").alias("group"),
        F.col("f.snapshot_id").alias("snapshot_id"),
        F.col("f.matrix_id").alias("matrix_id"),
    )


def lookup_status(wanted: DataFrame, current: DataFrame) -> DataFrame:
    """Per wanted name: not_found, found (one group) or ambiguous, with candidates."""
    groups = (
        current.join(wanted, "name", "left_semi")
        .select("name", "group")
        .distinct()
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("group")).alias("candidates"))
    )
    out = wanted.join(groups, "name", "left").withColumn(
        "candidates", F.coalesce("candidates", F.array().cast("array<string>"))
    )
    n = F.size("candidates")
    return out.select(
        "name",
        F.when(n == 0, "not_found").when(n == 1, "found").otherwise("ambiguous").alias("status"),
        "candidates",
    )


def first_rows(current: DataFrame, keys: DataFrame) -> DataFrame:
    """For each wanted exact (group, name), its first current-catalog row."""
    wanted = keys.select("group", "name").distinct()
    cols = [c for c in current.columns if c not in ("group", "name", "snapshot_id", "matrix_id")]
    firsts = (
        current.join(wanted, ["group", "name"], "left_semi")
        .groupBy("group", "name")
        .agg(F.min(F.struct("snapshot_id", "matrix_id", *cols)).alias("r"))
    )
    return firsts.select("group", "name", "r.*")
