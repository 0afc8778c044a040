"""First rows per key, for keys and limits of any size.

A window partitioned by the key puts all of one key's rows in one task.
With a small literal limit Spark trims every key to that many rows per
partition before the shuffle (a group limit), so the window sees little.
A large limit defeats the trim, so above ``WINDOW_LIMIT_MAX`` positions
are numbered without gathering a key: rows are range-partitioned on
(key, order), which may spread one key over many partitions; each
partition counts its rows per key, a running sum of those counts over
partition numbers (a table of at most partitions x keys rows) gives each
partition's offset, and a row's position is its offset plus its number
inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matcat.session import work_path

WINDOW_LIMIT_MAX = 10_000


def positions(df: DataFrame, key: str, order: list[str], name: str = "_rn") -> DataFrame:
    """``df`` with the 1-based position of each row within its key by ``order``.

    ``order`` must be unique within a key.  The range-partitioned rows are
    written once to the work folder, so partition numbers stay fixed for
    both the counts and the numbering.
    """
    spark = df.sparkSession
    path = work_path(spark, "positions")
    df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    parted = spark.read.parquet(path)
    counts = parted.groupBy("_part", key).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_part", key).orderBy(*order)
    numbered = parted.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(offsets, ["_part", key])
        .withColumn(name, F.col("_off") + F.col("_local"))
        .drop("_part", "_local", "_off")
    )


def first_rows(df: DataFrame, key: str, order: list[str], limit: Column, max_limit: int) -> DataFrame:
    """Rows whose position within their key by ``order`` is at most ``limit``.

    ``max_limit`` is the largest value ``limit`` takes (checked by the
    caller); it picks the window with a group limit or the distributed
    numbering.
    """
    if max_limit <= WINDOW_LIMIT_MAX:
        w = Window.partitionBy(key).orderBy(*order)
        ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(max(max_limit, 0)))
    else:
        ranked = positions(df, key, order)
    return ranked.where(F.col("_rn") <= limit).drop("_rn")
