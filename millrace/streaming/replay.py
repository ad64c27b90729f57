"""Replay historical data as a stream of micro-batches to backfill or test a streaming job.

Every row is delivered exactly once and unchanged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import stream_table
from millrace.sources.text import stream_lines
from millrace.storage.scratch import scratch_path

BATCHES = 3
LINES_PER_FILE = 1_000_000


def replay_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    batches: int = BATCHES,
) -> DataFrame:
    """Stream an unpartitioned Parquet table, first copying it into more files if it has fewer than ``batches``."""
    df = spark.read.parquet(path).select(*columns)
    if len(df.inputFiles()) < batches:
        path = scratch_path(spark, "replay")
        df.write.save(
            path, "parquet", maxRecordsPerFile=math.ceil(df.count() / batches)
        )
    return stream_table(spark, path, df.schema, _files_per_batch(spark, path, batches))


def replay_lines(
    archive_df: DataFrame, batches: int = BATCHES, max_lines: int = LINES_PER_FILE
) -> DataFrame:
    """Rebuild the text files of a line archive, including headers and blank lines, and stream them.

    To limit each task's output, files longer than ``max_lines`` are split into parts that each repeat line 1.
    """
    spark = archive_df.sparkSession
    part_key = ["file_path", "part"]
    folder = scratch_path(spark, "replay")
    lines_df = archive_df.withColumn(
        "part", F.floor((F.col("line_no") - 1) / max_lines)
    )
    headers_df = archive_df.where("line_no = 1").select("file_path", "line_text")
    part_headers_df = (
        lines_df.select(part_key)
        .distinct()
        .join(headers_df, "file_path", "left")
        .fillna("", "line_text")
    )
    output_df = (
        lines_df.where("line_no > 1")
        .select(*part_key, "line_text", "line_no")
        .union(part_headers_df.withColumn("line_no", F.lit(1)))
        .withColumn("file", F.md5(F.concat_ws("/", *part_key)))
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
    )
    output_df.select("file", "line_text").write.partitionBy("file").text(folder)
    return stream_lines(spark, folder, _files_per_batch(spark, folder, batches))


def _files_per_batch(spark: SparkSession, folder: str, batches: int) -> int:
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return math.ceil(len(files_df.inputFiles()) / batches)
