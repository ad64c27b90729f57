"""Parse unquoted delimited lines into typed columns. Malformed fields become null; the row is kept."""

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column, quoted
from millrace.functions.parsing import ALL_DATE_FORMATS, parse_sql
from millrace.operators.joins import MeasuredTable, lookup_join
from millrace.schemas import Schema
from millrace.sources.text import TextFiles
from millrace.storage.commits import resolve_published_path, publishing

MAX_COLUMNS = 10_000

Normalizer = Callable[[Column], Column]


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line on the literal ``separator``, keeping trailing empty fields."""
    pattern = "".join(char if char.isalnum() else "\\" + char for char in separator)
    return F.split(column(line), pattern, -1)


def plain_name(name: Column) -> Column:
    """Trim and lowercase a header field."""
    return F.lower(F.trim(name))


def pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown.

    Without it, a filter on six parsed columns would split each line a dozen times.
    """
    return F.explode(F.array(value))


def read_by_position(
    lines: DataFrame,
    schema: Schema,
    separator: str,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each ``line_text`` into a typed row by schema position, for batch or streaming input.

    Missing fields are null and extra fields are ignored. ``columns`` selects a subset of the
    schema, and ``keep`` lists the columns of ``lines`` to pass through.
    """
    positions = {name: position for position, name in enumerate(schema)}
    columns = list(schema if columns is None else columns)
    if unknown_columns := [name for name in columns if name not in schema]:
        raise ValueError(f"the layout has no columns {unknown_columns}")
    parse_exprs = [
        f"{parse_sql(f'get(_fields, {positions[name]})', schema[name])} AS {quoted(name)}"
        for name in columns
    ]
    return _with_fields(lines, separator).selectExpr(*keep, *parse_exprs)


def parse_header_layouts(
    files: TextFiles,
    column_names: Iterable[str],
    separator: str,
    normalize: Normalizer | None = None,
) -> MeasuredTable:
    """Locate the requested columns in each file's header.

    Returns ``file_path``; ``positions``, the 0-based first position of each name or -1; and the
    names that are absent from the header (``missing``) or duplicated in it (``repeated``).
    """
    actual = F.col("found")
    expected = F.lit(list(column_names)).cast("array<string>")
    positions = F.transform(
        expected, lambda name: F.array_position(actual, name).cast("int") - 1
    )
    duplicates = F.filter(
        expected, lambda name: F.size(F.array_remove(actual, name)) < F.size(actual) - 1
    )
    return MeasuredTable.of(
        files.headers.withColumn("found", _header_names(separator, normalize)).select(
            "file_path",
            positions.alias("positions"),
            F.array_except(expected, actual).alias("missing"),
            duplicates.alias("repeated"),
        )
    )


def read_by_layout(
    lines: DataFrame,
    layouts: MeasuredTable,
    schema: Schema,
    separator: str,
    date_formats: Sequence[str] = ALL_DATE_FORMATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the lines of the files in ``layouts`` into typed rows, using each file's column order.

    Any number of different layouts are read in one scan. If there are too many files to
    broadcast their layouts, the join is salted for files with many lines.
    """
    parse_exprs = [
        f"{parse_sql(f'get(_fields, positions[{index}])', data_type, date_formats)}"
        f" AS {quoted(name)}"
        for index, (name, data_type) in enumerate(schema.items())
    ]
    return _with_fields(
        lookup_join(lines, layouts, ["file_path"], "inner"), separator
    ).selectExpr(*keep, *parse_exprs)


def collect_column_names(
    files: TextFiles, separator: str, normalize: Normalizer | None = None
) -> list[str]:
    """Return the distinct non-empty column names across all headers, ordered by earliest position."""
    name_rows = (
        files.headers.select(
            F.posexplode(_header_names(separator, normalize)).alias("at", "name")
        )
        .where(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("at").alias("at"))
        .orderBy("at", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(f"the headers use more than {MAX_COLUMNS} different names")
    return [row.name for row in name_rows]


def infer_schema_from_names(
    column_names: Iterable[str],
    doubles: Collection[str] = (),
    strings: Collection[str] = (),
) -> Schema:
    """Infer types from column names: date if the name contains ``date``, else as listed, else bigint."""
    declared_types = dict.fromkeys(strings, "string") | dict.fromkeys(doubles, "double")
    return {
        name: "date" if "date" in name else declared_types.get(name, "bigint")
        for name in column_names
    }


def write_csv(df: DataFrame, folder: str) -> None:
    """Publish ``df`` to ``folder`` as CSV part files, each with a header."""
    with publishing(df.sparkSession, folder) as output_path:
        df.write.csv(
            output_path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write_csv`, failing if a part file's header does not match ``schema``."""
    schema_ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
    return spark.read.csv(
        resolve_published_path(spark, folder),
        schema_ddl,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_uniform_csv(
    spark: SparkSession, folder: str, data_type: str = "float"
) -> DataFrame:
    """Read a CSV export, taking the columns from its header and parsing them all as ``data_type``."""
    raw_df = spark.read.csv(
        resolve_published_path(spark, folder), header=True, enforceSchema=False
    )
    return raw_df.selectExpr(
        *(
            f"{parse_sql(name, data_type)} AS {name}"
            for name in map(quoted, raw_df.columns)
        )
    )


def _with_fields(lines: DataFrame, separator: str) -> DataFrame:
    return lines.withColumn(
        "_fields", pushdown_barrier(split_fields("line_text", separator))
    )


def _header_names(separator: str, normalize: Normalizer | None) -> Column:
    names = split_fields("header", separator)
    return F.transform(names, lambda name: normalize(name)) if normalize else names
