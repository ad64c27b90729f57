"""DuckDB reference queries used by the tests to validate the file scans."""

from collections.abc import Callable

from millrace import schemas
from millrace.sources.network import (
    FLOW_COLUMNS,
    FLOW_DOUBLE_COLUMNS,
    FLOW_STRING_COLUMNS,
)

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATA_LINE = r"line_no > 1 AND regexp_matches(line_text, '\S')"


def _parse_timestamp_sql(text: str, fmt: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless it round-trips through ``fmt``."""
    parsed = f"try_strptime(trim({text}), '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = trim({text}) AND year({parsed}) > 0 THEN {parsed} END"


def _safe_cast_sql(
    text: str, kind: str, date_formats=("%m/%d/%Y", "%m/%Y", "%Y-%m-%d")
) -> str:
    if kind == "string":
        return f"nullif({text}, '')"
    if kind == "timestamp_ntz":
        return _parse_timestamp_sql(text, "%Y-%m-%d %H:%M:%S")
    if kind == "date":
        return f"coalesce({', '.join(_parse_timestamp_sql(text, fmt) for fmt in date_formats)})::DATE"
    value = f"TRY_CAST(trim({text}) AS {kind})"
    pattern = _DECIMAL if kind in ("float", "double") else r"[+-]?\d+"
    is_valid = f"regexp_full_match(trim({text}), '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def _select_list_sql(
    schema: schemas.Schema, value: Callable[[int, str, str], str]
) -> str:
    indexed_fields = enumerate(schema.items(), start=1)
    return ", ".join(
        f"{value(index, name, kind)} AS {name}"
        for index, (name, kind) in indexed_fields
    )


def _read_by_position_sql(
    table: str, schema: schemas.Schema, delimiter: str, paths: str = "%"
) -> str:
    return f"""
    SELECT file_path, {_select_list_sql(schema, lambda index, _, kind: _safe_cast_sql(f"f[{index}]", kind))}
    FROM (SELECT file_path, string_split(line_text, '{delimiter}') AS f FROM {table}
          WHERE {_DATA_LINE} AND file_path LIKE '{paths}')"""


def _conformed_trips_sql(schema: schemas.Schema) -> str:
    def field_sql(_: int, name: str, kind: str) -> str:
        cast_expr = _safe_cast_sql(f"f[list_position(names, '{name}')]", kind)
        return cast_expr if kind == "timestamp_ntz" else f"coalesce({cast_expr}, -1)"

    alias_cases = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, new in schemas.TRIP_ALIASES.items()
    )
    has_valid_header = " AND ".join(
        f"len([n FOR n IN names IF n = '{name}']) = 1" for name in schema
    )
    return f"""
    SELECT file_path, {_select_list_sql(schema, field_sql)}
    FROM (SELECT file_path, string_split(line_text, ',') AS f FROM trip_file_lines WHERE {_DATA_LINE})
    JOIN (SELECT file_path, [CASE lower(trim(n)) {alias_cases} ELSE lower(trim(n)) END
                             FOR n IN string_split(line_text, ',')] AS names
          FROM trip_file_lines WHERE line_no = 1) USING (file_path)
    WHERE {has_valid_header}"""


def _matrix_sql(kind: str) -> str:
    return f"""
    SELECT features, (128 - list_count(features))::INT AS missing_values
    FROM (SELECT [{_safe_cast_sql("x", kind)} FOR x IN list_resize(string_split(line_text, ','), 128)]
          AS features FROM matrix_file_lines WHERE {_DATA_LINE})"""


def _flow_field_sql(_: int, name: str, kind: str) -> str:
    return _safe_cast_sql(f"f[list_position(names, '{name}')]", kind, ["%Y-%m-%d"])


_PERFORMANCE = _read_by_position_sql(
    "loan_file_lines", schemas.LOAN_PERFORMANCE, "|", "%/perf/%"
)
_ACQUISITION = _read_by_position_sql(
    "loan_file_lines", schemas.LOAN_ACQUISITION, "|", "%/acq/%"
)
_TRIPS = _read_by_position_sql("trip_file_lines", schemas.TRIP, ",")
_FLOW_TYPES = (
    dict.fromkeys(FLOW_COLUMNS, "bigint")
    | dict.fromkeys(FLOW_STRING_COLUMNS, "string")
    | dict.fromkeys(FLOW_DOUBLE_COLUMNS, "double")
    | {"log_date": "date"}
)

LOAN_PERFORMANCE_SCAN = f"SELECT * EXCLUDE (file_path) FROM ({_PERFORMANCE})"

LOAN_ACQUISITION_SCAN = f"SELECT * EXCLUDE (file_path) FROM ({_ACQUISITION})"

PERIOD_SCAN = f"""
SELECT file_path, 2000 AS file_year, 1 AS file_quarter, loan_id, monthly_reporting_period,
       current_actual_upb, current_loan_delinquency_status
FROM ({_PERFORMANCE}) WHERE ends_with(file_path, '/perf/Performance_2000Q1.txt')"""

CSV_TYPED_SCAN = _read_by_position_sql("loan_file_lines", {"loan_id": "bigint"}, "|")

PERIOD_SPELLINGS = f"""
SELECT written, count(*) AS line_count, {_safe_cast_sql("written", "date")} AS period
FROM (SELECT nullif(string_split(line_text, '|')[2], '') AS written FROM loan_file_lines
      WHERE {_DATA_LINE} AND file_path LIKE '%/perf/%')
GROUP BY written"""

TRIP_TYPED_SCAN = f"SELECT * EXCLUDE (file_path) FROM ({_TRIPS})"

CSV_PROJECTED_SCAN = f"""
SELECT {", ".join(schemas.CONFORMED_TRIP)}, extra, tip_amount, total_amount FROM ({_TRIPS})"""

CONFORMED_TRIPS_WITH_FILE = _conformed_trips_sql(schemas.CONFORMED_TRIP)

TRIP_CONFORMED_SCAN = f"SELECT * EXCLUDE (file_path) FROM ({CONFORMED_TRIPS_WITH_FILE})"

CSV_MULTI_FILE_SCAN = _conformed_trips_sql(
    {
        "pickup_datetime": "timestamp_ntz",
        "fare_amount": "double",
        "total_amount": "double",
    }
)

FLOW_LOG_SCAN = f"""
SELECT {_select_list_sql(_FLOW_TYPES, _flow_field_sql)}
FROM (SELECT file_path, string_split(line_text, chr(9)) AS f FROM flow_file_lines
      WHERE {_DATA_LINE} AND NOT starts_with(line_text, '#'))
JOIN (SELECT file_path, string_split(replace(line_text, '.', '_'), chr(9)) AS names
      FROM flow_file_lines WHERE line_no = 1) USING (file_path)"""

MATRIX_SCAN = _matrix_sql("double")

CSV_MATRIX_SCAN = _matrix_sql("float")

CSV_SCHEMA_INFERENCE = f"""
WITH headers AS (
    SELECT file_path, line_text AS header, string_split(line_text, ',') AS names
    FROM trip_file_lines WHERE line_no = 1),
fields AS (
    SELECT file_path, generate_subscripts(names, 1) AS field_no, unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT file_path, generate_subscripts(f, 1) AS field_no, trim(unnest(f)) AS v
    FROM (SELECT *, string_split(line_text, ',') AS f FROM trip_file_lines WHERE {_DATA_LINE})
    JOIN headers USING (file_path) WHERE line_text <> header AND len(f) = len(names)),
counts AS (
    SELECT file_path, field_no, column_name,
           count(*) FILTER (v = '') AS empty_values, count(*) FILTER (v <> '') AS filled_values,
           count({_safe_cast_sql("v", "bigint")}) AS integers,
           count(*) FILTER (regexp_full_match(v, '{_DECIMAL}|NaN')) AS numbers,
           count({_safe_cast_sql("v", "timestamp_ntz")}) AS times
    FROM fields LEFT JOIN cells USING (file_path, field_no) GROUP BY ALL)
SELECT file_path, field_no::INT AS field_no, column_name,
       CASE filled_values WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
            WHEN times THEN 'timestamp' ELSE 'string' END AS inferred_type,
       empty_values, filled_values
FROM counts"""

MALFORMED_LINE_QUARANTINE = r"""
WITH counted AS (
    SELECT *, len(string_split(line_text, sep))::INT AS field_count
    FROM (SELECT 'loan' AS dataset, '|' AS sep, * FROM loan_file_lines
          UNION ALL SELECT 'trip', ',', * FROM trip_file_lines
          UNION ALL SELECT 'flow', chr(9), * FROM flow_file_lines
          UNION ALL SELECT 'matrix', ',', * FROM matrix_file_lines)),
compared AS (
    SELECT l.*, h.line_text AS header,
           CASE WHEN dataset <> 'loan' THEN [h.field_count]
                WHEN file_path LIKE '%/perf/%' THEN [31] ELSE [25, 26] END AS allowed
    FROM counted l LEFT JOIN (FROM counted WHERE line_no = 1) h USING (dataset, file_path)
    WHERE l.line_no > 1)
SELECT dataset, file_path, line_text,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN NOT regexp_matches(line_text, '\S') THEN 'blank'
            WHEN line_text = header THEN 'repeated_header'
            WHEN field_count < list_min(allowed) THEN 'too_few_fields'
            WHEN field_count > list_max(allowed) THEN 'too_many_fields' END AS reason,
       field_count
FROM compared WHERE reason IS NOT NULL"""
