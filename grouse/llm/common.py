"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouse.session import work_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    The written table cuts the lineage, so a lost executor costs one stage, not the
    whole job, and a join on it shuffles both sides afresh, which lets adaptive
    execution split a skewed key.
    """
    spark = df.sparkSession
    path = work_path(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(id_col: Column, modulus: int) -> Column:
    """``crc32`` of the id as text, modulo ``modulus``; null for a null id."""
    return F.crc32(id_col.cast("string").cast("binary")) % modulus
