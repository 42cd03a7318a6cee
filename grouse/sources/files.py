"""Raw text files as line tables ``(line_id, file_name, line_no, line)``.

Line numbers need file order, which Spark does not promise across
partitions. Each file split is numbered on its own (rows of one split are
read in order, so ``monotonically_increasing_id`` follows it); a small table
with one row per split then gives each split its offset within its file, and
each file its offset in the whole input. No window spans more than one split
of data, so a huge file never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``; ``line_no`` counts from 1 in each file.

    ``line_id`` numbers lines over all files in (file name, line number)
    order. A trailing carriage return is kept in ``line`` for the parsers.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_order"),
    )
    within = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("_order"))
    numbered = raw.withColumn("_within", within)
    splits = numbered.groupBy("file_name", "block").agg(F.count("*").alias("_lines"))
    in_file = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "block",
        F.coalesce(F.sum("_lines").over(in_file), F.lit(0)).alias("_file_offset"),
        F.coalesce(F.sum("_lines").over(overall), F.lit(0)).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), ["file_name", "block"]).select(
        (F.col("_offset") + F.col("_within") - 1).cast("bigint").alias("line_id"),
        "file_name",
        (F.col("_file_offset") + F.col("_within")).cast("bigint").alias("line_no"),
        "line",
    )


def read_response_lines(spark: SparkSession, path: str) -> DataFrame:
    """A response text file as ``(line_no, line)``."""
    return read_text_lines(spark, path).select("line_no", "line")
