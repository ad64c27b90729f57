"""ETL job that converts monthly trip files into a CSV feature export."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.profile import RowCounter
from millrace.plans.trips.features import CORE_COLUMNS, EXPORT_SCHEMA, export_features
from millrace.sources.delimited import read_csv, write_csv
from millrace.sources.text import Source, open_files
from millrace.sources.trips import Months, filter_files_by_month, read_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TripExport:
    rows: DataFrame
    rows_read: int
    rows_kept: int


def run_trip_etl(
    spark: SparkSession, data: Source, output: str, months: Months | None = None
) -> TripExport:
    """Clean the trips, add calendar and grid features and publish them as CSV with a header.

    Runs as a single stage without a shuffle. Row counts are collected during the write.
    """
    trips = read_trips(
        filter_files_by_month(open_files(spark, data), months), CORE_COLUMNS
    )
    input_counter = RowCounter()
    output_counter = RowCounter()
    write_csv(output_counter.watch(export_features(input_counter.watch(trips))), output)
    log.info("kept %d of %d trips", output_counter.count, input_counter.count)
    return TripExport(
        read_csv(spark, output, EXPORT_SCHEMA),
        input_counter.count,
        output_counter.count,
    )
