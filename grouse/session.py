"""Session helpers: reading input tables and finding the shared work folder.

Jobs that write side tables (quarantine, iteration histories, saved fit state)
write them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by all executors, so written tables survive the loss of an
executor and can cut long lineages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a clear error when unset."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all "
            "executors before running jobs that save state or side tables"
        )
    return path


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/grouse/{job}-{uuid.uuid4().hex[:12]}"
