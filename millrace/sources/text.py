"""Read text files as DataFrames of lines, from a landing folder or a line archive table."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.storage.folder import Folder

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class TextFiles:
    """A set of text files. The DataFrames are lazy, so only those that a reader uses are computed.

    Attributes:
        paths: ``file_path`` of every file, relative to the folder.
        scan: ``file_path`` and ``line_text`` of every line; ``at_start`` flags candidate header lines.
        find_headers: clears ``at_start`` on all but the first line of each file.
    """

    paths: DataFrame
    scan: DataFrame
    find_headers: Callable[[DataFrame], DataFrame] = lambda scan: scan

    @classmethod
    def from_lines(cls, archive: DataFrame, header: bool = True) -> "TextFiles":
        """Read files stored as rows of ``file_path``, ``line_no`` (1-based) and ``line_text``."""
        at_start = (F.lit(header) & (F.col("line_no") == 1)).alias("at_start")
        return cls(
            archive.select("file_path").distinct(),
            archive.select("file_path", "line_text", at_start),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, header: bool = True
    ) -> "TextFiles":
        """Read all files under ``folder``, or one file. The header is the first physical line, even if blank."""
        file_path = relative_path(Folder(spark, folder))
        listing = spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True)
        scan = _scan(
            spark.read.text(str(folder), recursiveFileLookup=True), file_path, header
        )
        paths = listing.select(file_path.alias("file_path"))
        return cls(paths, scan, _mark_first_lines) if header else cls(paths, scan)

    @property
    def headers(self) -> DataFrame:
        """``file_path`` and ``header`` of each file that has a header."""
        first_lines = self.find_headers(self.scan.where("at_start")).where("at_start")
        return first_lines.select("file_path", F.col("line_text").alias("header"))

    @property
    def all_lines(self) -> DataFrame:
        """``file_path`` and ``line_text`` of all non-header lines; ``blank`` flags whitespace-only lines."""
        return _select_non_first_lines(self.find_headers(self.scan))

    @property
    def lines(self) -> DataFrame:
        """The non-blank data lines from :attr:`all_lines`."""
        return self.all_lines.where("NOT blank").drop("blank")

    def where(self, condition: Column) -> "TextFiles":
        """Filter the files by a condition on ``file_path``. Pruned files are never opened."""
        return replace(
            self, paths=self.paths.where(condition), scan=self.scan.where(condition)
        )

    def new_batches(
        self,
        processed_paths: DataFrame,
        max_files: int | None = None,
        batch_size: int = FILES_PER_BATCH,
    ) -> Iterator["TextFiles"]:
        """Yield the files not in ``processed_paths``, in path order and in batches of up to ``batch_size``.

        ``max_files`` caps the total for this run; the remaining files are left for the next run.
        """
        pending_paths = self.paths.join(processed_paths, "file_path", "left_anti")
        file_count = 0
        while (
            limit := (
                batch_size
                if max_files is None
                else min(batch_size, max_files - file_count)
            )
        ) > 0:
            paths = [
                row.file_path for row in pending_paths.orderBy("file_path").take(limit)
            ]
            if paths:
                yield self.where(F.col("file_path").isin(paths))
            if len(paths) < limit:
                return
            file_count += limit
            pending_paths = pending_paths.where(F.col("file_path") > paths[-1])


Source = TextFiles | str
"""A job's input: a folder path or an existing :class:`TextFiles`."""


def open_files(spark: SparkSession, source: Source, header: bool = True) -> TextFiles:
    if isinstance(source, TextFiles):
        return source
    return TextFiles.from_folder(spark, source, header)


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    header: bool = True,
) -> DataFrame:
    """Stream the data lines of every file that lands under ``folder``, as ``line_text``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    scan = _scan(
        reader.text(str(folder), recursiveFileLookup=True),
        F.col("_metadata.file_path"),
        header,
    )
    return (
        _select_non_first_lines(_mark_first_lines(scan) if header else scan)
        .where("NOT blank")
        .select("line_text")
    )


def relative_path(folder: Folder) -> Column:
    """Return each row's URL-decoded file path relative to ``folder``, or the file name in a single-file scan."""
    uri = F.col("_metadata.file_path")
    prefix = f"{folder}/"
    root = folder.absolute_path
    encoded = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return (
        F.when(
            uri.startswith(prefix) & ~uri.contains("%"),
            F.substr(uri, F.lit(len(prefix) + 1)),
        )
        .when(decoded == root, root.rpartition("/")[2])
        .otherwise(F.substr(decoded, F.lit(len(root.rstrip("/")) + 2)))
    )


def _scan(text: DataFrame, file_path: Column, header: bool) -> DataFrame:
    in_first_split = F.lit(header) & (F.col("_metadata.file_block_start") == 0)
    return text.select(file_path, "value", in_first_split).toDF(
        "file_path", "line_text", "at_start"
    )


def _mark_first_lines(scan: DataFrame) -> DataFrame:
    """Flag each file's first line by detecting where a task enters the first split of a new file.

    Column expressions cannot access the previous row, and Spark's CSV reader treats the first non-blank
    line as the header. Comparing adjacent paths in Arrow avoids both problems and keeps files splittable.
    """

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = ""
        for batch in filter(len, batches):
            paths = pc.if_else(batch["at_start"], batch["file_path"], "")
            prev_paths = pa.concat_arrays(
                [pa.array([last_path], paths.type), paths[:-1]]
            )
            last_path = paths[-1].as_py()
            yield batch.set_column(
                2,
                "at_start",
                pc.and_(batch["at_start"], pc.not_equal(paths, prev_paths)),
            )

    return scan.mapInArrow(
        mark_batches, "file_path string, line_text string, at_start boolean"
    )


def _select_non_first_lines(marked_lines: DataFrame) -> DataFrame:
    # The first-byte comparison short-circuits for nearly every line, which avoids decoding it for the regex.
    has_content = (F.col("line_text") >= "!") | F.col("line_text").rlike(r"\S")
    return marked_lines.where("NOT at_start").select(
        "file_path", "line_text", (~has_content).alias("blank")
    )
