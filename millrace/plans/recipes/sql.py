"""DuckDB SQL equivalents of the single-step recipes, used as reference queries in tests."""

from millrace import schemas
from millrace.plans.files.sql import PERIOD_SPELLINGS
from millrace.plans.loans import sql as loans
from millrace.plans.network.sql import STORED_AND_LANDED_FLOWS
from millrace.plans.trips import sql as trips


def _narrowed(name: str, kind: str) -> str:
    if kind == "timestamp_ntz":
        return name
    return f"coalesce(if(isnan({name}), NULL, {name}), -1)::{kind} AS {name}"


def _missing_count_sql(name: str, kind: str) -> str:
    value = f"if(isnan({name}), NULL, {name})" if kind == "double" else name
    return f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({value}) AS missing_rows
    FROM loan_performance"""


_NARROW_TRIP = ", ".join(
    _narrowed(*column) for column in schemas.CONFORMED_TRIP.items()
)

SELECT_COLUMNS = """
SELECT loan_id, monthly_reporting_period, current_loan_delinquency_status, current_actual_upb
FROM loan_performance"""

DROP_COLUMNS = """
SELECT dropoff_latitude, dropoff_longitude, extra, mta_tax, passenger_count, payment_type,
       pickup_latitude, pickup_longitude, rate_code, store_and_fwd_flag, surcharge, tip_amount,
       tolls_amount, total_amount, trip_distance, trip_id, vendor_id
FROM trips"""

RENAME_COLUMNS = """
SELECT mac AS orig_l2_addr, device AS orig_device, connection AS orig_connection,
       category AS orig_category, category_id AS orig_category_id
FROM device_labels"""

DERIVE_COLUMNS = """
SELECT loan_id, orig_upb, orig_upb * 1e2 / nullif(if(isnan(orig_ltv), NULL, orig_ltv), 0) AS property_value,
       if(isnan(orig_interest_rate), NULL, orig_interest_rate) / 1200 AS monthly_rate
FROM loan_acquisition"""

CAST_COLUMNS = """
SELECT trip_id, TRY_CAST(passenger_count AS TINYINT) AS passenger_count,
       TRY_CAST(trunc(trip_distance) AS SMALLINT) AS whole_miles,
       if(isnan(fare_amount), NULL, fare_amount)::FLOAT AS fare_amount,
       (store_and_fwd_flag = 'Y')::TINYINT AS sent_late
FROM trips"""

FILTER_EXPRESSION = f"""{SELECT_COLUMNS}
WHERE current_loan_delinquency_status >= 3 AND if(isnan(current_actual_upb), NULL, current_actual_upb) > 0"""

FILTER_MASK = f"""
SELECT trip_id, {", ".join(schemas.CONFORMED_TRIP)} FROM trips WHERE ({trips.IS_VALID}) IS NOT TRUE"""

FILL_CONSTANTS = """
SELECT loan_id, monthly_reporting_period,
       coalesce(current_loan_delinquency_status, -1) AS current_loan_delinquency_status,
       coalesce(if(isnan(current_actual_upb), NULL, current_actual_upb), 999999999) AS current_actual_upb,
       coalesce(servicer, 'none') AS servicer,
       coalesce(foreclosed_after, '1970-01-01') AS foreclosed_after
FROM loan_performance"""

FILL_BY_TYPE = f"SELECT {loans.fill_numeric_nulls_sql(schemas.LOAN_ACQUISITION)} FROM loan_acquisition"

CONFORM_SCHEMA = f"SELECT {_NARROW_TRIP} FROM trips"

LEFT_JOIN = f"""
SELECT loan_id, borrower_credit_score, ever_30, ever_90, ever_180
FROM loan_acquisition LEFT JOIN ({loans.EVER_DELINQUENT}) USING (loan_id)"""

LEFT_JOIN_COMPOSITE = f"""
SELECT * FROM (
    SELECT loan_id, year(orig_date)::INT AS timestamp_year, month(orig_date)::INT AS timestamp_month
    FROM loan_acquisition)
LEFT JOIN ({loans.HORIZON_BUCKETS}) USING (loan_id, timestamp_year, timestamp_month)"""

LOOKUP_REPLACE = loans.CANONICAL_ACQUISITIONS

NATURAL_LEFT_JOIN = """
SELECT uid, id_resp_p, resp_l2_addr, device AS resp_device, connection AS resp_connection,
       category AS resp_category, category_id AS resp_category_id
FROM flows LEFT JOIN device_labels ON mac = resp_l2_addr"""

UNION_ALL = STORED_AND_LANDED_FLOWS

GROUP_MAX = f"SELECT loan_id, max(status) AS worst_status FROM ({loans.REPORTS}) GROUP BY loan_id"

GROUP_MIN_FILTERED = f"""
SELECT loan_id, min(monthly_reporting_period) AS first_zero
FROM ({loans.REPORTS}) WHERE balance = 0 GROUP BY loan_id"""

GROUP_MULTI_AGG = f"""
SELECT loan_id, report_month, max(status) AS worst_status,
       min(current_actual_upb) FILTER (NOT isnan(current_actual_upb)) AS lowest_balance, count(*) AS reports
FROM ({loans.REPORTS}) GROUP BY ALL"""

ROW_COUNTS = f"""
SELECT (SELECT count(*) FROM trips) AS raw_rows, count(*) AS valid_rows,
       count(*) FILTER (day(pickup_datetime) < 25) AS train_rows,
       count(*) FILTER (day(pickup_datetime) >= 25) AS test_rows
FROM ({trips.FILTER_OUTLIERS})"""

DISTINCT_COUNT = (
    "SELECT count(DISTINCT category_id) AS num_categories FROM device_labels"
)

NULL_PROFILE = " UNION ALL ".join(
    _missing_count_sql(*item) for item in schemas.LOAN_PERFORMANCE.items()
)

GLOBAL_MEAN = f"""
SELECT count(*) AS trip_count, avg(fare_amount) AS mean_fare FROM ({trips.FILTER_OUTLIERS})"""

CONDITIONAL_COUNT = """
SELECT proto, count(*) FILTER (resp_pkts = 0) AS unanswered,
       count(duration) FILTER (resp_pkts = 0) AS unanswered_with_duration
FROM flows GROUP BY proto"""

SORT_BY_KEY = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, avg(fare_amount) AS mean_fare
FROM ({trips.DATED_TRIPS}) GROUP BY 1 ORDER BY 1"""

DATE_PARTS = f"SELECT trip_id, {trips.CALENDAR_FIELDS} FROM trips"

TRIP_DURATION = f"SELECT trip_id, {trips.MILLISECONDS} AS diff FROM trips"

DAY_OF_WEEK = f"SELECT trip_id, {trips.WEEKDAY}::FLOAT AS day_of_week FROM trips"

IS_WEEKEND = (
    "SELECT trip_id, (isodow(pickup_datetime) > 5)::INT AS is_weekend FROM trips"
)

HAVERSINE_KM = f"SELECT trip_id, ({trips.KILOMETERS})::FLOAT AS h_distance FROM trips"

GRID_SNAP = f"SELECT trip_id, {trips.SNAPPED_COORDINATES} FROM trips"

PARSE_DATES = PERIOD_SPELLINGS

MONTH_INDEX = """
SELECT loan_id, (date_diff('month', DATE '2000-01-01', monthly_reporting_period) + 24001)::INT
           AS month_no,
       date_trunc('month', monthly_reporting_period)::DATE AS report_month,
       date_diff('month', monthly_reporting_period, maturity_date)::INT AS months_to_maturity
FROM loan_performance"""

THRESHOLD_FLAGS = """
SELECT loan_id, monthly_reporting_period, (status >= 1)::TINYINT AS behind_30,
       (status >= 3)::TINYINT AS behind_90, (status >= 6)::TINYINT AS behind_180
FROM (SELECT *, coalesce(current_loan_delinquency_status, 0) AS status FROM loan_performance)"""

ARITHMETIC = """
SELECT loan_id, floor(orig_loan_term / 12)::BIGINT AS term_years,
       orig_loan_term - 12 * term_years AS term_months,
       orig_upb * rate / nullif(1 - pow(1 + rate, -orig_loan_term), 0) AS monthly_payment
FROM (SELECT *, if(isnan(orig_interest_rate), NULL, orig_interest_rate) / 1200 AS rate
      FROM loan_acquisition)"""

TIME_BIN = """
SELECT uid, TRY_CAST(floor(ts / 3600) AS BIGINT) AS hour_time_bin,
       TRY_CAST(floor(ts / 86400) AS BIGINT) AS day_time_bin
FROM flows"""

APPLY_ELEMENTWISE = (
    "SELECT uid, ts, TRY_CAST(floor(ts / 3600) AS BIGINT) AS hour_time_bin FROM flows"
)

APPLY_ROWS = f"""
SELECT trip_id, ({trips.KILOMETERS})::FLOAT AS h_distance, {trips.WEEKDAY}::FLOAT AS day_of_week
FROM trips"""

MAP_BATCHES = (
    f"SELECT * FROM (SELECT trip_id, {_NARROW_TRIP} FROM trips) WHERE {trips.IS_VALID}"
)
