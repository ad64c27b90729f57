"""Monthly trip files such as ``2016/tripdata_2016-01.csv``."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators.cleaning import fill_numeric_nulls
from millrace.operators.profile import RowCounter
from millrace.sources.delimited import (
    parse_header_layouts,
    plain_name,
    read_by_layout,
    read_by_position,
)
from millrace.sources.text import TextFiles
from millrace.storage.commits import publish_table, resolve_published_path
from millrace.storage.scratch import report_path

log = logging.getLogger(__name__)

SEPARATOR = ","

Months = Iterable[tuple[int, int]]
"""``(year, month)`` pairs."""


@dataclass(frozen=True)
class ConformedTrips:
    """Conformed trip rows, the accepted files, and the rejected files with their missing and duplicate columns."""

    rows: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    def report_rejected(self, output_path: str | None = None) -> str:
        """Publish ``rejected`` as Parquet, log a warning if it is not empty, and return the output folder."""
        spark = self.rejected.sparkSession
        file_counter = RowCounter()
        output_path = output_path or report_path(spark, "rejected-trip-files")
        publish_table(file_counter.watch(self.rejected), output_path)
        folder = resolve_published_path(spark, output_path)
        if file_counter.count:
            log.warning(
                "rejected %d trip files; all are listed in %s",
                file_counter.count,
                folder,
            )
        return folder


def filter_files_by_month(files: TextFiles, months: Months | None) -> TextFiles:
    """Filter files by the month in their name, without reading the rest. ``None`` selects all files."""
    if months is None:
        return files
    month_filter = F.lit(False)
    for year, month in months:
        if not 1 <= month <= 12:
            raise ValueError(f"there is no month {month}")
        month_filter |= F.col("file_path").endswith(
            f"tripdata_{year:04d}-{month:02d}.csv"
        )
    return files.where(month_filter)


def read_trips(files: TextFiles, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the 19 trip columns, or a subset, by position, ignoring header names."""
    return parse_trips(files.lines, columns)


def parse_trips(lines_df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse a batch or streaming DataFrame of ``line_text`` the same way as :func:`read_trips`."""
    return read_by_position(lines_df, schemas.TRIP, SEPARATOR, columns)


def read_conformed_trips(
    files: TextFiles,
    required_schema: schemas.Schema = schemas.CONFORMED_TRIP,
    aliases: Mapping[str, str] = schemas.TRIP_ALIASES,
    keep: Sequence[str] = (),
) -> ConformedTrips:
    """Read files that differ in column names, order and count into a common schema.

    Header names are trimmed, lowercased and mapped through ``aliases``. A file is rejected unless its header
    contains each required column exactly once; if it has no line 1, all are reported missing. Numbers that
    fail to parse become -1.
    """

    def normalize_column_name(name: Column) -> Column:
        normalized = canonical = plain_name(name)
        for alias, target in aliases.items():
            canonical = F.when(normalized == alias, target).otherwise(canonical)
        return canonical

    layouts = parse_header_layouts(
        files, required_schema, SEPARATOR, normalize_column_name
    )
    has_valid_header = F.size("missing") + F.size("repeated") == 0
    valid_layouts = layouts.where(has_valid_header)
    validation_df = files.paths.join(layouts.rows, "file_path", "left").select(
        "file_path",
        F.coalesce("missing", F.lit(list(required_schema))).alias("missing"),
        F.coalesce("repeated", F.array()).alias("repeated"),
    )
    trips_df = read_by_layout(
        files.lines, valid_layouts, required_schema, SEPARATOR, keep=keep
    )
    return ConformedTrips(
        fill_numeric_nulls(trips_df),
        valid_layouts.rows.select("file_path"),
        validation_df.where(~has_valid_header),
    )
