"""Shared-folder helpers: where jobs put views, stage tables and checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` (a
shared file system on a cluster), never under a machine-local temporary
folder. The setting is read from the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raise when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/threatscope/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shared_table(df: DataFrame, name: str, rows_per_file: int = 0) -> Iterator[DataFrame]:
    """``df`` computed once and kept as Parquet in the checkpoint folder while several jobs read it.

    Its rows survive lost executors and take no room on their disks. The
    folder is new for each use and goes when the block ends, so nothing lazy
    may leave the block. ``rows_per_file`` bounds the files, and so what a task
    reads of rows that take far less room in files than in memory; 0 sets no bound.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
