"""Reference batch SQL for DuckDB that defines the expected output of each streaming query."""

from millrace.plans.loans.sql import DELINQUENCY_SUMMARY, REPORTS
from millrace.plans.network.sql import DEVICE_HOURLY_TRAFFIC, DROP_UNLABELLED
from millrace.plans.trips.sql import DATED_TRIPS, TRIP_ETL

TRIP_ETL_STREAM = TRIP_ETL

ENDPOINT_ROWS_STREAM = DROP_UNLABELLED

DEVICE_HOURLY_STREAM = DEVICE_HOURLY_TRAFFIC

HOURLY_FARE_STREAM = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trip_count,
       avg(fare_amount) AS mean_fare
FROM ({DATED_TRIPS}) GROUP BY 1"""

DELINQUENCY_SUMMARY_STREAM = f"""
SELECT * FROM ({DELINQUENCY_SUMMARY})
JOIN (SELECT loan_id, max(monthly_reporting_period) AS last_period FROM ({REPORTS}) GROUP BY 1)
USING (loan_id)"""
