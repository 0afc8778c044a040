"""Connected components of undirected links, by rounds of joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matcat.session import work_path


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that the links (columns a, b) lead to from each node.

    Alternates two steps until nothing changes: every node's larger
    neighbours are linked to its smallest one, then its smaller neighbours
    are.  Both keep components and bring each one closer to a star around its
    smallest node.  Each round is a written table, so a lost executor costs
    one round at most; no side of a join is broadcast, since the driver could
    not hold it for very many links.  Rows with a null and loops add nothing; nodes without
    a link to another node are not in the result.
    """
    spark = links.sparkSession
    folder = work_path(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "round-0")
    before, turn = state(edges), 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = saved(large.where("a <> b"), f"round-{turn}-large")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least.hint("merge"), "a")
        edges = saved(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).distinct(),
            f"round-{turn}-small",
        )
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
