"""Strict parsing of text fields into typed values. Malformed values become null.

Spark's built-in casts are too lenient for input files (they accept ``1d``, ``0x1p3``, ``NaN`` and a bare
year as a date) and throw internally for each invalid value, which is slow on mostly empty columns.
Each cast is therefore guarded by a regex. The expressions are built as SQL strings, because a wide
schema would otherwise take thousands of calls into the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.functions.numbers import FLOATING_TYPES, INTEGER_TYPES

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_SHORT_DECIMAL_PATTERN = "-?[0-9]{1,30}(?:[.][0-9]*)?"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maps each date format to its regex and the SQL template that rewrites a match as yyyy-MM-dd.
_DATE_FORMATS = {
    "MM/dd/yyyy": (
        "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN,
        "concat(substr({0}, 7, 4), '-', substr({0}, 1, 2), '-', substr({0}, 4, 2))",
    ),
    "MM/yyyy": (
        "[0-9]{2}/" + _YEAR_PATTERN,
        "concat(substr({0}, 4, 4), '-', substr({0}, 1, 2), '-01')",
    ),
    "yyyy-MM-dd": (_ISO_DATE_PATTERN, "{0}"),
}
ALL_DATE_FORMATS = tuple(_DATE_FORMATS)
ISO_DATE_FORMAT = ("yyyy-MM-dd",)


def parse(
    name: str, data_type: str, date_formats: Sequence[str] = ALL_DATE_FORMATS
) -> Column:
    """Parse the string column ``name`` as ``data_type``, following the rules of :func:`parse_sql`."""
    return F.expr(parse_sql(quoted(name), data_type, date_formats))


def parse_sql(
    expr: str, data_type: str, date_formats: Sequence[str] = ALL_DATE_FORMATS
) -> str:
    """Build SQL that parses the SQL expression ``expr`` as ``data_type``.

    Integers are optionally signed digits that fit the type. Floats and doubles are finite decimal
    numbers, with or without an exponent. Dates and timestamps must be valid calendar values; timestamps
    use ``yyyy-MM-dd HH:mm:ss``. Surrounding spaces are ignored for these types. Strings are unchanged,
    except that the empty string becomes null.
    """
    if data_type == "string":
        return f"CASE WHEN {expr} <> '' THEN {expr} END"
    cast_sql = f"try_cast({expr} AS {data_type})"
    if data_type in INTEGER_TYPES:
        return f"CASE WHEN {matches_sql(expr, INTEGER_PATTERN)} THEN {cast_sql} END"
    if data_type in FLOATING_TYPES:
        # A short number without an exponent cannot overflow. The lambda in the rare branch also makes
        # Spark's codegen split the projection into small methods; as a single method, a wide schema
        # is too large for the JIT compiler and runs at half the speed.
        finite_cast_sql = (
            f"get(filter(array({cast_sql}), number -> abs(number) < double('inf')), 0)"
        )
        return (
            f"CASE WHEN {expr} = '' THEN NULL WHEN {matches_sql(expr, _SHORT_DECIMAL_PATTERN)} THEN {cast_sql}"
            f" WHEN {matches_sql(expr, DECIMAL_PATTERN)} THEN {finite_cast_sql} END"
        )
    if data_type == "timestamp_ntz":
        return f"CASE WHEN {matches_sql(expr, _TIMESTAMP_PATTERN)} THEN {cast_sql} END"
    if data_type == "date":
        return _parse_date_sql(expr, date_formats)
    raise ValueError(f"cannot read text as {data_type}")


def matches_sql(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks ``expr`` fully matches ``pattern``, ignoring surrounding spaces."""
    return rf"({expr} RLIKE r'^ *{pattern} *\z')"


def _parse_date_sql(expr: str, date_formats: Sequence[str]) -> str:
    if unknown_formats := [name for name in date_formats if name not in _DATE_FORMATS]:
        raise ValueError(
            f"unknown date formats {unknown_formats}; choose from {ALL_DATE_FORMATS}"
        )
    branches = " ".join(
        f"WHEN {matches_sql(expr, pattern)} THEN {iso_template.format(f'trim({expr})')}"
        for pattern, iso_template in map(_DATE_FORMATS.get, date_formats)
    )
    return f"try_cast(CASE WHEN {expr} = '' THEN NULL {branches} END AS date)"
