"""Session-level settings the jobs rely on: the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's own switch: delete a statement's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, so
    that a lost executor never loses work the rest of the plan depends on.
    On a cluster the setting must be given.  A local session without it
    (tests, a laptop) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matcat-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back.

    What the write shuffled is deleted as soon as it ends, so a job of several
    steps needs disk for its largest step, not for all of them together.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the running job wrote under its own ``work_path`` and has read for the last time."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Modules holding Arrow-batched worker code call this, so tasks never
    need the package installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
