"""Streaming jobs. No watermarks are set, so late data is always included.

Each job returns the started query. Restarting with the same output path resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.calendar import truncate_to_hour
from millrace.ml.metrics import squared_error
from millrace.ml.saved import load_model
from millrace.plans.loans.delinquency import (
    LOAN_ID_COL,
    PERIOD_COL,
    first_delinquency_aggs,
    filter_valid_reports,
    summary_columns,
)
from millrace.plans.network.endpoints import build_categorized_endpoints
from millrace.plans.network.traffic import (
    device_hour_merge_exprs,
    device_hour_table,
    device_hours,
)
from millrace.plans.trips.features import (
    CORE_COLUMNS,
    FARE_COL,
    PICKUP,
    export_features,
    build_fare_examples,
    filter_valid_trips,
)
from millrace.plans.trips.reports import fare_aggs
from millrace.sources.trips import parse_trips
from millrace.storage.table import StoredTable
from millrace.streaming.sinks import (
    append_to_folder,
    append_to_table,
    merge_into_table,
    upsert_into_table,
)

# State is small: a year has under 9,000 hours, and each task shuffles one partial aggregate per hour.
_HOURLY_STATE_PARTITIONS = 4


def featurize_trips(
    lines_df: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of trip lines, e.g. from ``stream_lines``, and append their export features."""
    return append_to_folder(
        export_features(parse_trips(lines_df, CORE_COLUMNS)), output_path, interval
    )


def score_trips(
    trips_df: DataFrame, model_path: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a saved model's ``prediction`` and ``squared_error`` for each valid trip with a pickup time."""
    scored_df = load_model(trips_df.sparkSession, model_path).predict(
        build_fare_examples(trips_df)
    )
    errors_df = scored_df.select(
        "trip_id",
        FARE_COL,
        "prediction",
        squared_error(FARE_COL).alias("squared_error"),
    )
    return append_to_folder(errors_df, output_path, interval)


def track_hourly_fares(
    trips_df: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the count and mean fare of valid trips per pickup hour."""
    valid_df = filter_valid_trips(trips_df).where(F.col(PICKUP).isNotNull())
    hourly_df = valid_df.groupBy(truncate_to_hour(PICKUP).alias("hour_start")).agg(
        *fare_aggs()
    )
    table = hourly_fare_table(trips_df.sparkSession, output_path)
    return upsert_into_table(hourly_df, table, _HOURLY_STATE_PARTITIONS, interval)


def hourly_fare_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table maintained by :func:`track_hourly_fares`."""
    return StoredTable(spark, path, key=["hour_start"])


def append_labelled_endpoints(
    flows_df: DataFrame,
    labels_df: DataFrame,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the flow endpoints that belong to categorized devices to a ``StoredTable``.

    If the device lookup table is too large to broadcast, hot device keys in each micro-batch are salted.
    """
    table = StoredTable(flows_df.sparkSession, output_path)
    return append_to_table(
        flows_df,
        lambda batch_df: build_categorized_endpoints(batch_df, labels_df),
        table,
        interval,
    )


def track_device_hours(
    flows_df: DataFrame,
    labels_df: DataFrame,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly traffic totals for each labelled device in a ``device_hour_table``."""
    table = device_hour_table(flows_df.sparkSession, output_path)
    return merge_into_table(
        flows_df,
        lambda batch_df: device_hours(batch_df, labels_df),
        device_hour_merge_exprs(),
        table,
        interval,
    )


def track_delinquency(
    performance_df: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the date each loan first reached each delinquency level, and its latest reporting period."""
    agg_exprs = first_delinquency_aggs() | {"last_period": F.max(PERIOD_COL)}
    merge_exprs = {name: F.min(name) for name in first_delinquency_aggs()} | {
        "last_period": F.max("last_period")
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
        return filter_valid_reports(batch_df).groupBy(LOAN_ID_COL).agg(*aliased_exprs)

    table = StoredTable(
        performance_df.sparkSession, output_path, key=[LOAN_ID_COL], sort_by=LOAN_ID_COL
    )
    return merge_into_table(
        performance_df, aggregate_batch, merge_exprs, table, interval
    )


def read_delinquency(spark: SparkSession, path: str) -> DataFrame:
    """Read the loan summaries maintained by :func:`track_delinquency`."""
    stored_df = StoredTable(spark, path, key=[LOAN_ID_COL]).read()
    return stored_df.select(LOAN_ID_COL, *summary_columns(), "last_period")
