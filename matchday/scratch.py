"""Intermediate tables in the folder that all executors share.

A job that reads a derived table more than once, or that needs its rows to
stay as they were first computed, writes it here and reads it back. That cuts
the lineage too: after the loss of an executor Spark rereads the files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder for one run's intermediate files.

    It lies in ``spark.checkpoint.dir``. A session on one machine may leave
    that unset and then gets a temporary folder; on a cluster such a folder
    would be invisible to the other machines, so the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.gettempdir()
    return f"{base.rstrip('/')}/matchday-{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and return it read back."""
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written and read back, as by :func:`written`, and removed at the end of the block."""
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
