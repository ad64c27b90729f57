"""Readers for named tables, each stored as ``NAME.parquet`` (a file or a folder of part files)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.text import TextFiles


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_line_table(spark: SparkSession, data_dir: str, table_name: str) -> TextFiles:
    """Read the text files archived in a table of ``file_path``, ``line_no`` and ``line_text``."""
    return TextFiles.from_lines(read_table(spark, data_dir, table_name))


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of every Parquet file that lands under ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder), recursiveFileLookup=True)
