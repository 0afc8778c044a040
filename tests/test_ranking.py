"""First rows per key: the distributed numbering against a plain window."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from matcat.operators import ranking


def _rows(spark):
    rng = np.random.default_rng(2)
    # one hot key holds most rows; ids unique within a key
    keys = np.where(rng.random(3000) < 0.7, 1, rng.integers(2, 40, 3000))
    rows = [(int(k), int(i // 7), int(i), int(rng.integers(0, 5))) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "key bigint, a bigint, b bigint, limit int")


def test_positions_equal_row_number(spark):
    df = _rows(spark)
    want = df.withColumn("_rn", F.row_number().over(Window.partitionBy("key").orderBy("a", "b")))
    got = ranking.positions(df.repartition(6), "key", ["a", "b"])
    cols = ["key", "a", "b", "_rn"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_first_rows_same_on_both_paths(spark, monkeypatch):
    df = _rows(spark).withColumn("limit", F.col("limit") * 100)
    small = ranking.first_rows(df, "key", ["a", "b"], F.col("limit"), 400)
    monkeypatch.setattr(ranking, "WINDOW_LIMIT_MAX", 0)
    large = ranking.first_rows(df, "key", ["a", "b"], F.col("limit"), 400)
    assert sorted(small.collect()) == sorted(large.collect())
    assert small.count() > 0
