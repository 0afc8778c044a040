"""The next row's key in key order, for tables that no single task could sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_keys(df: DataFrame, key: str, following: str = "following") -> DataFrame:
    """(key, following): each distinct non-null key with the next smaller one; the smallest gets the largest.

    Keys are dealt out by range; neighbours inside a range come from a window
    per range, those across ranges from one row per range.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct().repartitionByRange(F.desc(key)).withColumn("_range", F.spark_partition_id())
    inside = keys.withColumn(following, F.lead(key).over(Window.partitionBy("_range").orderBy(F.desc(key))))
    ranges = inside.groupBy("_range").agg(F.max(key).alias("_top"), F.min(key).alias(key))
    every = Window.orderBy(F.desc("_top"))  # one row per range
    across = ranges.select(key, F.coalesce(F.lead("_top").over(every), F.first("_top").over(every)).alias("_across"))
    return inside.join(across, key, "left").select(key, F.coalesce(following, "_across").alias(following))
