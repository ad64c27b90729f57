"""DuckDB reference queries that the tests compare the loan results against.

Look-ahead values use joins and aggregations here, to verify the window-based implementation independently.
"""

from millrace import schemas
from millrace.plans.files.sql import LOAN_ACQUISITION_SCAN, LOAN_PERFORMANCE_SCAN

_PLACED = "loan_id IS NOT NULL AND monthly_reporting_period IS NOT NULL"
_LANDED = f"({LOAN_PERFORMANCE_SCAN})"


def _columns_of_type(schema: schemas.Schema, *dtypes: str) -> list[str]:
    return [name for name, dtype in schema.items() if dtype in dtypes]


def fill_numeric_nulls_sql(schema: schemas.Schema) -> str:
    """Build a SELECT list of the schema's columns that fills missing numeric values with -1."""
    templates = {
        "double": "coalesce(if(isnan({0}), NULL, {0}), -1) AS {0}",
        "bigint": "coalesce({0}, -1) AS {0}",
        "int": "coalesce({0}, -1) AS {0}",
    }
    return ", ".join(
        templates.get(dtype, "{0}").format(name) for name, dtype in schema.items()
    )


def _reports_sql(source: str) -> str:
    return f"""
    SELECT *, date_trunc('month', monthly_reporting_period)::DATE AS report_month,
           current_loan_delinquency_status AS status,
           coalesce(if(isnan(current_actual_upb), NULL, current_actual_upb), 999999999) AS balance
    FROM {source} WHERE {_PLACED}"""


def _lookahead_sql(reports: str) -> str:
    return f"""
    SELECT loan_id, (report_month - to_months(back::INT))::DATE AS report_month,
           (coalesce(max(status), 0) > 3)::INT + (min(balance) = 0)::INT AS delinquency_12,
           min(balance) AS upb_12
    FROM (SELECT *, unnest(range(12)) AS back FROM ({reports})) GROUP BY 1, 2"""


def _training_table_sql(
    performance: str, acquisition: str, key_cols: list[str], seller: bool
) -> str:
    schema = {**schemas.LOAN_PERFORMANCE, **schemas.LOAN_ACQUISITION}
    feature_cols = [
        n
        for n, dtype in schema.items()
        if dtype != "date" and n not in ("loan_id", "seller_name")
    ]
    encoding_template = "CASE WHEN {0} IS NOT NULL THEN dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1 END"
    value_exprs = {
        name: (
            encoding_template
            if schema[name] == "string"
            else "if(isnan({0}), NULL, {0})"
        ).format(name)
        for name in feature_cols + ["seller_name"] * seller
    }
    feature_exprs = [
        f"coalesce({expr}, -1)::FLOAT AS {name}" for name, expr in value_exprs.items()
    ]
    return f"""
    WITH r AS MATERIALIZED ({_reports_sql(performance)})
    SELECT {", ".join(key_cols + feature_exprs)}, (delinquency_12 > 0)::INT AS delinquency_12
    FROM r JOIN ({_lookahead_sql("FROM r")}) USING (loan_id, report_month)
    LEFT JOIN ({acquisition}) USING (loan_id)"""


def _dictionary_sql(*tables: tuple[str, schemas.Schema]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {name} AS category_value,
                   (row_number() OVER (ORDER BY {name}) - 1)::INT AS code, count(*) AS row_count
            FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"""
        for table, schema in tables
        for name in _columns_of_type(schema, "string")
    )


def _category_code_sql(name: str) -> str:
    categories_sql = (
        f"(SELECT list_sort(list_distinct(list({name}))) FROM loan_acquisition)"
    )
    return f"coalesce(list_position({categories_sql}, landed.{name}) - 1, -1)::INT AS {name}"


REPORTS = _reports_sql("loan_performance")

CANONICAL_ACQUISITIONS = """
SELECT a.* REPLACE (new_name AS seller_name)
FROM loan_acquisition a LEFT JOIN seller_names n ON a.seller_name = n.seller_name"""

DELINQUENCY_SUMMARY = f"""
SELECT loan_id,
       (coalesce(max(status), 0) >= 1)::TINYINT AS ever_30,
       (coalesce(max(status), 0) >= 3)::TINYINT AS ever_90,
       (coalesce(max(status), 0) >= 6)::TINYINT AS ever_180,
       coalesce(min(monthly_reporting_period) FILTER (status >= 1), '1970-01-01') AS delinquency_30,
       coalesce(min(monthly_reporting_period) FILTER (status >= 3), '1970-01-01') AS delinquency_90,
       coalesce(min(monthly_reporting_period) FILTER (status >= 6), '1970-01-01') AS delinquency_180
FROM ({REPORTS}) GROUP BY loan_id"""

EVER_DELINQUENT = (
    f"SELECT loan_id, ever_30, ever_90, ever_180 FROM ({DELINQUENCY_SUMMARY})"
)

FIRST_DELINQUENCY = f"""
SELECT loan_id, delinquency_30, delinquency_90, delinquency_180
FROM ({DELINQUENCY_SUMMARY}) WHERE ever_30 = 1"""

LOAN_MONTH_PANEL = f"""
SELECT loan_id, monthly_reporting_period AS "timestamp",
       year(report_month)::INT AS timestamp_year, month(report_month)::INT AS timestamp_month,
       coalesce(status, -1) AS delinquency_12, balance AS upb_12, s.* EXCLUDE (loan_id)
FROM ({REPORTS}) JOIN ({DELINQUENCY_SUMMARY}) s USING (loan_id)"""

HORIZON_BUCKETS = f"""
SELECT loan_id, year(report_month)::SMALLINT AS timestamp_year,
       month(report_month)::TINYINT AS timestamp_month, delinquency_12, upb_12
FROM ({_lookahead_sql(REPORTS)})"""

FORWARD_WINDOW_LABEL = f"""
SELECT loan_id, monthly_reporting_period, delinquency_12, upb_12
FROM ({REPORTS}) JOIN ({_lookahead_sql(REPORTS)}) USING (loan_id, report_month)"""

MULTI_HORIZON_LABELS = f"""
SELECT loan_id, report_month,
       (count(*) FILTER (hit AND ahead < 3) > 0)::INT AS label_3,
       (count(*) FILTER (hit AND ahead < 6) > 0)::INT AS label_6,
       (count(*) FILTER (hit AND ahead < 12) > 0)::INT AS label_12,
       (count(*) FILTER (hit AND ahead < 24) > 0)::INT AS label_24,
       max(ahead)::INT AS months_to_last
FROM (SELECT a.loan_id, a.report_month, b.status > 3 OR b.balance = 0 AS hit,
             date_diff('month', a.report_month, b.report_month) AS ahead
      FROM ({REPORTS}) a JOIN ({REPORTS}) b
      ON a.loan_id = b.loan_id AND a.report_month <= b.report_month)
GROUP BY loan_id, report_month"""

PERFORMANCE_WITH_LABELS = f"""
SELECT {fill_numeric_nulls_sql(schemas.LOAN_PERFORMANCE)}, monthly_reporting_period AS "timestamp",
       s.* EXCLUDE (loan_id), delinquency_12, upb_12
FROM ({REPORTS}) JOIN ({_lookahead_sql(REPORTS)}) USING (loan_id, report_month)
JOIN ({DELINQUENCY_SUMMARY}) s USING (loan_id)"""

PERFORMANCE_WITH_ACQUISITION = f"""
SELECT * FROM ({PERFORMANCE_WITH_LABELS})
LEFT JOIN (SELECT {fill_numeric_nulls_sql(schemas.LOAN_ACQUISITION)} FROM ({CANONICAL_ACQUISITIONS}))
USING (loan_id)"""

MODEL_READY_TABLE = _training_table_sql(
    "loan_performance",
    CANONICAL_ACQUISITIONS,
    ["loan_id", "monthly_reporting_period"],
    seller=True,
)

LOAN_ETL = _training_table_sql(_LANDED, LOAN_ACQUISITION_SCAN, [], seller=False)

SELLER_LOOKUP_REPLACE = """
SELECT loan_id, a.seller_name AS raw_seller_name, new_name AS seller_name,
       n.seller_name IS NOT NULL AS "matched"
FROM loan_acquisition a LEFT JOIN seller_names n ON a.seller_name = n.seller_name"""

CATEGORY_CODES = _dictionary_sql(
    ("loan_performance", schemas.LOAN_PERFORMANCE),
    ("loan_acquisition", schemas.LOAN_ACQUISITION),
)

CATEGORY_CODES_APPLY = f"""
SELECT loan_id, {", ".join(map(_category_code_sql, _columns_of_type(schemas.LOAN_ACQUISITION, "string")))}
FROM ({LOAN_ACQUISITION_SCAN}) landed WHERE loan_id IS NOT NULL"""

LOAN_PANEL_AUDIT = f"""
WITH months AS (
    SELECT loan_id, report_month, count(*) AS n, count(DISTINCT status) AS statuses
    FROM ({REPORTS}) GROUP BY ALL),
loans AS (
    SELECT loan_id FROM loan_performance WHERE loan_id IS NOT NULL
    UNION SELECT loan_id FROM loan_acquisition)
SELECT l.loan_id, l.loan_id IN (SELECT loan_id FROM loan_acquisition) AS has_acquisition,
       coalesce(sum(n), 0)::BIGINT AS reports,
       (SELECT count(*) FROM loan_performance p
        WHERE p.loan_id = l.loan_id AND monthly_reporting_period IS NULL) AS undated_rows,
       min(report_month) AS first_month, max(report_month) AS last_month,
       coalesce(date_diff('month', first_month, last_month) + 1 - count(n), 0) AS missing_months,
       count(*) FILTER (n > 1) AS repeated_months,
       count(*) FILTER (statuses > 1) AS conflicting_months
FROM loans l LEFT JOIN months m ON l.loan_id = m.loan_id GROUP BY l.loan_id"""

DELINQUENCY_BY_SELLER_VINTAGE = f"""
SELECT seller_name AS seller, date_trunc('quarter', orig_date)::DATE AS vintage, count(*) AS loans,
       count(*) FILTER (ever_30 = 1) AS loans_30, count(*) FILTER (ever_90 = 1) AS loans_90,
       count(*) FILTER (ever_180 = 1) AS loans_180, loans_90 / loans AS rate_90
FROM ({CANONICAL_ACQUISITIONS}) LEFT JOIN ({EVER_DELINQUENT}) USING (loan_id) GROUP BY 1, 2"""

LABEL_RATE_BY_MONTH = f"""
SELECT report_month, count(*) AS loans,
       count(*) FILTER (delinquency_12 > (upb_12 = 0)::INT) AS late_loans,
       count(*) FILTER (zero) AS zero_balance_loans,
       count(*) FILTER (zero OR delinquency_12 > 0) AS positive_loans,
       positive_loans / loans AS positive_rate
FROM (SELECT *, EXISTS (
          FROM ({REPORTS}) z WHERE z.loan_id = o.loan_id AND z.balance = 0
          AND date_diff('month', o.report_month, z.report_month) BETWEEN 0 AND 11) AS zero
      FROM ({_lookahead_sql(REPORTS)}) o SEMI JOIN ({REPORTS}) USING (loan_id, report_month))
GROUP BY report_month"""

DELINQUENCY_ROLL_RATES = f"""
WITH months AS (
    SELECT loan_id, report_month,
           CASE WHEN max(status) >= 6 THEN 180 WHEN max(status) >= 3 THEN 90
                WHEN max(status) >= 1 THEN 30 ELSE 0 END AS lateness
    FROM ({REPORTS}) WHERE status IS NOT NULL GROUP BY 1, 2)
SELECT a.lateness AS from_level, b.lateness AS to_level, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.lateness) AS share
FROM months a JOIN months b
ON a.loan_id = b.loan_id AND b.report_month = a.report_month + INTERVAL 1 MONTH
GROUP BY 1, 2"""

_CURRENT_REPORTS = f"""
WITH landed AS MATERIALIZED ({_reports_sql(_LANDED)})
SELECT *, 'landed' AS origin FROM landed
UNION ALL SELECT *, 'stored' FROM ({REPORTS}) ANTI JOIN landed USING (loan_id, report_month)"""

_WITHOUT_NAN = (
    f"if(isnan({n}), NULL, {n}) AS {n}"
    for n in _columns_of_type(schemas.LOAN_PERFORMANCE, "double")
)

LOAN_REPORTS_UPSERT = f"""
SELECT * EXCLUDE (report_month, status, balance) REPLACE ({", ".join(_WITHOUT_NAN)})
FROM ({_CURRENT_REPORTS})"""

LOAN_LABEL_REFRESH = f"""
WITH merged AS MATERIALIZED ({_CURRENT_REPORTS}),
earlier AS (FROM ({_lookahead_sql(REPORTS)}) SEMI JOIN ({REPORTS}) USING (loan_id, report_month)),
later AS (FROM ({_lookahead_sql("FROM merged")}) SEMI JOIN merged USING (loan_id, report_month))
SELECT later.*,
       CASE WHEN earlier.upb_12 IS NULL THEN 'new'
            WHEN earlier.upb_12 = later.upb_12 AND earlier.delinquency_12 = later.delinquency_12
            THEN 'same' ELSE 'changed' END AS change_kind
FROM later LEFT JOIN earlier USING (loan_id, report_month)"""
