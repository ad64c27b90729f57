"""Test that jobs can be rerun after failing just before or just after committing written data."""

from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from millrace import schemas
from millrace.ml.boosting import BoostedRegression
from millrace.ml.saved import load_model
from millrace.plans.loans.upkeep import LabelTable, MergeCounts, ReportTable
from millrace.plans.network.traffic import ingest_flow_logs, device_hour_table
from millrace.plans.trips.archive import TripArchive
from millrace.plans.trips.fares import train_fare_model
from millrace.plans.trips.features import build_fare_examples
from millrace.sources.tables import read_table, stream_table
from millrace.sources.text import stream_lines
from millrace.storage.commits import CommitLog
from millrace.storage.table import StoredTable
from millrace.streaming import jobs
from millrace.streaming.replay import replay_table
from tests.odd_rows import make_flow, format_line, report, make_trip
from tests.support import assert_same_rows, write_files

TRIP_HEADER = ",".join(schemas.TRIP)
TRIP_LINE = format_line(make_trip(0), schemas.TRIP, ",")


@contextmanager
def stopped(after_commit=False):
    original_commit = CommitLog.commit

    def failing_commit(*args, **kwargs):
        if after_commit:
            original_commit(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with patch.object(CommitLog, "commit", failing_commit):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@pytest.fixture
def rows_of(spark, data_dir):
    def make_df(table_name, *rows):
        return spark.createDataFrame(
            list(rows), read_table(spark, data_dir, table_name).schema
        ).coalesce(1)

    return make_df


@pytest.fixture
def land(spark, rows_of, tmp_path):
    """Provide a function that appends rows to the input directory and returns a stream over it."""

    def append_and_stream(table_name, *rows):
        batch_df = rows_of(table_name, *rows)
        batch_df.write.mode("append").parquet(str(tmp_path / "in"))
        return stream_table(spark, tmp_path / "in", batch_df.schema)

    return append_and_stream


@pytest.fixture
def labels(rows_of):
    return rows_of("device_labels", {"mac": "m1", "category_id": 3})


def test_trip_archive_loads_each_file_once(spark, tmp_path):
    input_files = {
        "a.csv": [TRIP_HEADER, TRIP_LINE, TRIP_LINE],
        "b.csv": [TRIP_HEADER, "x"],
        "c.csv": ["x"],
    }
    input_dir = write_files(tmp_path / "in", input_files)
    archive = TripArchive(spark, tmp_path / "out")
    archive.load(input_dir, max_files=1)
    with stopped():
        archive.load(input_dir)
    assert archive.read().count() == 2
    archive.load(input_dir)
    archive.load(input_dir)
    counts_df = archive.contents().select("file_path", "pickup_month", "trip_count")
    assert_same_rows(counts_df, [("a.csv", "2016-01", 2), ("b.csv", "unknown", 1)])
    assert_same_rows(
        archive.files(),
        [("a.csv", "loaded"), ("b.csv", "loaded"), ("c.csv", "rejected")],
    )
    assert all("/pickup_month=" in path for path in archive.read().inputFiles())


def test_flow_log_ingestion_is_idempotent(spark, tmp_path, labels):
    log_lines = ["ts\torig_l2_addr\torig_pkts", "5\tm1\t2"]
    input_dir = write_files(tmp_path / "in", {"1.log": log_lines, "2.log": log_lines})
    table = device_hour_table(spark, tmp_path / "out")
    with stopped(after_commit=True):
        ingest_flow_logs(table, input_dir, labels, max_files=1)
    with stopped():
        ingest_flow_logs(table, input_dir, labels)
    ingest_flow_logs(table, input_dir, labels)
    assert_same_rows(table.read(), [("m1", 0, 3, 0, 4, 0)])


def test_report_merge_is_idempotent(spark, tmp_path, rows_of):
    january, february, march = (date(2000, month, 1) for month in (1, 2, 3))
    table = ReportTable(spark, tmp_path)
    table.create(
        rows_of(
            "loan_performance",
            *(report(1, period, 0, 9.0) for period in (january, february)),
        )
    )
    restated_date = date(2000, 2, 20)
    updates_df = rows_of(
        "loan_performance",
        report(1, restated_date, None, 8.0),
        report(1, march, 1, 7.0),
    )
    with stopped():
        table.merge(updates_df)
    assert table.merge(updates_df) == MergeCounts(replaced_months=1, added_months=1)
    assert table.merge(updates_df) == MergeCounts(replaced_months=2, added_months=0)
    merged_df = table.read().select(
        "monthly_reporting_period", "current_loan_delinquency_status", "origin"
    )
    assert_same_rows(
        merged_df,
        [(january, 0, "stored"), (restated_date, None, "landed"), (march, 1, "landed")],
    )


def test_label_refresh_writes_only_updated_loans(spark, tmp_path, rows_of):
    january = date(2000, 1, 1)
    december = date(2000, 12, 1)
    table = LabelTable(spark, tmp_path)
    table.create(
        rows_of(
            "loan_performance", report(1, january, 0, 9.0), report(2, january, 0, 9.0)
        )
    )
    updates_df = rows_of("loan_performance", report(1, december, 4, 9.0))
    with stopped():
        table.refresh(updates_df)
    with stopped(after_commit=True):
        table.refresh(updates_df)
    table.refresh(updates_df)
    expected = [
        (1, january, 1, 9.0, "changed"),
        (1, december, 1, 9.0, "new"),
        (2, january, 0, 9.0, "same"),
    ]
    assert_same_rows(table.read(), expected)
    latest_dir = CommitLog(spark, tmp_path).latest().folders[-1]
    assert spark.read.parquet(f"{tmp_path}/{latest_dir}").count() == 2


def test_trip_stream_processes_only_new_files_after_restart(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for file_count, file_path in enumerate(["2016/a.csv", "late/2016/b.csv"], start=1):
        input_dir = write_files(
            tmp_path / "in", {file_path: [TRIP_LINE, TRIP_LINE, TRIP_HEADER, TRIP_LINE]}
        )
        jobs.featurize_trips(
            stream_lines(spark, input_dir), output_dir
        ).awaitTermination()
        assert spark.read.parquet(output_dir).count() == 2 * file_count


def test_endpoint_stream_resumes_without_duplicates(spark, tmp_path, land, labels):
    output_dir = str(tmp_path / "out")
    for uid, after_commit in (("a", False), ("b", True)):
        flows_df = land("flows", make_flow(uid, None, "m1", "m2"))
        with stopped(after_commit):
            jobs.append_labelled_endpoints(
                flows_df, labels, output_dir
            ).awaitTermination()
        jobs.append_labelled_endpoints(flows_df, labels, output_dir).awaitTermination()
    endpoints_df = StoredTable(spark, output_dir).read()
    assert_same_rows(
        endpoints_df.select("uid", "device"), [("a", "none"), ("b", "none")]
    )


def test_restarted_scoring_stream_matches_batch_predictions(
    spark, data_dir, tmp_path, land
):
    trips_df = read_table(spark, data_dir, "trips")
    model_dir = tmp_path / "model"
    output_dir = str(tmp_path / "out")
    train_fare_model(trips_df, model_dir, learner=BoostedRegression(rounds=2))
    input_rows = trips_df.take(200)
    for batch in (input_rows[:120], input_rows[120:]):
        jobs.score_trips(
            land("trips", *batch), model_dir, output_dir
        ).awaitTermination()
    expected_df = load_model(spark, model_dir).predict(
        build_fare_examples(spark.read.parquet(str(tmp_path / "in")))
    )
    columns = "trip_id", "fare_amount", "prediction"
    assert_same_rows(
        spark.read.parquet(output_dir).select(*columns), expected_df.select(*columns)
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_replayed_flow_batch_is_applied_exactly_once(
    spark, tmp_path, land, labels, after_commit
):
    output_dir = tmp_path / "out"
    jobs.track_device_hours(
        land("flows", make_flow("a", 5.0, "m1", None)), labels, output_dir
    ).awaitTermination()
    flows_df = land("flows", make_flow("b", 6.0, None, "m1"))
    with stopped(after_commit):
        jobs.track_device_hours(flows_df, labels, output_dir).awaitTermination()
    jobs.track_device_hours(flows_df, labels, output_dir).awaitTermination()
    assert_same_rows(
        device_hour_table(spark, output_dir).read(), [("m1", 0, 3, 0, 3, 250)]
    )


def test_late_trip_updates_hourly_aggregate_after_restart(spark, tmp_path, land):
    output_dir = tmp_path / "out"
    june = datetime(2016, 6, 1)
    trips_df = land("trips", make_trip(1), make_trip(2, pickup_datetime=june))
    jobs.track_hourly_fares(trips_df, output_dir).awaitTermination()
    trips_df = land("trips", make_trip(3, fare_amount=20.0))
    with stopped(after_commit=True):
        jobs.track_hourly_fares(trips_df, output_dir).awaitTermination()
    jobs.track_hourly_fares(trips_df, output_dir).awaitTermination()
    expected = [(datetime(2016, 1, 5, 10), 2, 15.0), (june, 1, 10.0)]
    assert_same_rows(jobs.hourly_fare_table(spark, output_dir).read(), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_report_backdates_first_delinquency_date(spark, tmp_path, land):
    output_dir = tmp_path / "out"
    earlier_date = date(2000, 1, 1)
    later_date = date(2001, 1, 1)
    for row in (report(1, later_date, 3, 1.0), report(1, earlier_date, 1, 1.0)):
        jobs.track_delinquency(
            land("loan_performance", row), output_dir
        ).awaitTermination()
    expected = [(1, 1, 1, 0, earlier_date, later_date, date(1970, 1, 1), later_date)]
    assert_same_rows(jobs.read_delinquency(spark, output_dir), expected)


def test_table_replay_uses_multiple_micro_batches(spark, data_dir, tmp_path):
    query = jobs.track_hourly_fares(
        replay_table(spark, f"{data_dir}/trips.parquet"), tmp_path
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
