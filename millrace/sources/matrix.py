"""Reader for a wide numeric matrix stored as CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import FLOATING_TYPES
from millrace.functions.parsing import parse_sql
from millrace.sources.delimited import pushdown_barrier, split_fields
from millrace.sources.text import TextFiles


def read_matrix(
    files: TextFiles, width: int | None = None, data_type: str = "double"
) -> DataFrame:
    """Parse each line into a ``features`` array of length ``width`` and a ``missing_values`` count.

    An element is null if its field is missing or not a finite number. ``width`` defaults to the
    header field count, which must then be the same for all files.
    """
    if data_type not in FLOATING_TYPES:
        raise ValueError(f"entries are one of {FLOATING_TYPES}, not {data_type}")
    if width is None:
        width = header_width(files)
    if width < 1:
        raise ValueError("a matrix has at least one column")
    padded_sql = (
        f"concat(split(line_text, ',', {width + 1}), array_repeat('', {width}))"
    )
    features_sql = f"transform(slice({padded_sql}, 1, {width}), field -> {parse_sql('field', data_type)})"
    vectors = files.lines.select(
        pushdown_barrier(F.expr(features_sql)).alias("features")
    )
    return vectors.withColumn(
        "missing_values", width - F.size(F.array_compact("features"))
    )


def header_width(files: TextFiles) -> int:
    """Return the header field count, which must be the same for all files."""
    field_count = F.size(split_fields("header", ","))
    min_width, max_width = files.headers.agg(
        F.min(field_count), F.max(field_count)
    ).first()
    if min_width is None and not files.lines.isEmpty():
        raise ValueError("no file has a header to count the columns from")
    if min_width != max_width:
        raise ValueError(
            f"the headers have between {min_width} and {max_width} fields; give the width"
        )
    return max_width or 1
