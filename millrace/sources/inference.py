"""Schema inference from a full scan of each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import DECIMAL_PATTERN, matches_sql, parse_sql
from millrace.operators.joins import MeasuredTable, lookup_join
from millrace.sources.delimited import (
    MAX_COLUMNS,
    pushdown_barrier,
    parse_header_layouts,
    plain_name,
    read_by_layout,
    split_fields,
)
from millrace.sources.text import TextFiles

# Bit flags for the types a value can be parsed as; a column's mask is the bitwise AND over its values.
_BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4

# The common Spark type for each set of types inferred for a column.
_TYPE_PROMOTIONS = {
    frozenset({"bigint"}): "bigint",
    frozenset({"double"}): "double",
    frozenset({"bigint", "double"}): "double",
    frozenset({"timestamp"}): "timestamp_ntz",
}


def infer_schemas(files: TextFiles, separator: str = ",") -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all its values.

    The types are ``bigint``, ``double``, ``timestamp`` and ``string``. Repeated headers and lines
    with the wrong field count are skipped. Types are inferred per file, which exposes schema drift.
    """
    value_type_mask = F.expr(
        "CASE WHEN trim(value) = '' THEN NULL"
        f" WHEN {parse_sql('value', 'bigint')} IS NOT NULL THEN {_BIGINT | _DOUBLE}"
        f" WHEN {matches_sql('value', f'(?:{DECIMAL_PATTERN}|NaN)')} THEN {_DOUBLE}"
        f" WHEN {parse_sql('value', 'timestamp_ntz')} IS NOT NULL THEN {_TIMESTAMP}"
        " ELSE 0 END"
    )
    headers = _measure_headers(files, separator)
    type_counts = (
        _parse_data_lines(files.lines, headers, separator)
        .select("file_path", F.posexplode("fields").alias("position", "value"))
        .withColumn("types", value_type_mask)
        .groupBy("file_path", "position", "types")
        .count()
    )
    header_fields = headers.rows.select(
        "file_path",
        F.posexplode(split_fields("header", separator)).alias("position", "name"),
    )
    has_value = F.col("types").isNotNull()
    column_stats = (
        type_counts.unionByName(header_fields, allowMissingColumns=True)
        .groupBy("file_path", "position")
        .agg(
            F.max("name").alias("name"),
            F.bit_and("types").alias("types"),
            F.sum(F.when(~has_value, F.col("count"))).alias("empty"),
            F.sum(F.when(has_value, F.col("count"))).alias("filled"),
        )
    )
    column_type_mask = F.col("types")
    return column_stats.select(
        "file_path",
        (F.col("position") + 1).alias("field_no"),
        F.col("name").alias("column_name"),
        F.when(column_type_mask.bitwiseAND(_BIGINT) != 0, "bigint")
        .when(column_type_mask == _DOUBLE, "double")
        .when(column_type_mask == _TIMESTAMP, "timestamp")
        .otherwise("string")
        .alias("inferred_type"),
        F.coalesce("empty", F.lit(0)).alias("empty_values"),
        F.coalesce("filled", F.lit(0)).alias("filled_values"),
    )


def read_inferred(
    files: TextFiles, file_path: str | None = None, separator: str = ","
) -> DataFrame:
    """Read one file, or all files, with inferred types and trimmed, lowercase column names.

    When a column's type differs between files, integers widen to doubles and other conflicts to strings.
    """
    if file_path is not None:
        files = files.where(F.col("file_path") == file_path)
    columns = (
        infer_schemas(files, separator)
        .groupBy(plain_name(F.col("column_name")).alias("name"))
        .agg(
            F.min("field_no").alias("position"),
            F.collect_set(
                F.when(F.col("filled_values") > 0, F.col("inferred_type"))
            ).alias("types"),
        )
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"the headers use more than {MAX_COLUMNS} different names")
    schema = {
        row.name: _TYPE_PROMOTIONS.get(frozenset(row.types), "string")
        for row in columns
    }
    lines = _parse_data_lines(
        files.lines, _measure_headers(files, separator), separator
    )
    layouts = parse_header_layouts(files, schema, separator, plain_name)
    return read_by_layout(lines, layouts, schema, separator)


def _measure_headers(files: TextFiles, separator: str) -> MeasuredTable:
    return MeasuredTable.of(
        files.headers.withColumn("width", F.size(split_fields("header", separator)))
    )


def _parse_data_lines(
    lines: DataFrame, headers: MeasuredTable, separator: str
) -> DataFrame:
    return (
        lookup_join(lines, headers, ["file_path"], "inner")
        .where(F.col("line_text") != F.col("header"))
        .withColumn("fields", pushdown_barrier(split_fields("line_text", separator)))
        .where(F.size("fields") == F.col("width"))
    )
