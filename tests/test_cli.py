"""End-to-end CLI tests, from input directories to published output. All input is synthetic."""

import json
from datetime import date, datetime

import pytest

from millrace import schemas
from millrace.cli import main
from millrace.plans.loans.training import read_training_table
from tests.odd_rows import format_line, report, make_trip
from tests.support import assert_same_rows, write_files


@pytest.fixture
def run(spark, capsys):
    def run_job(*args):
        main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.fixture
def loan_folder(tmp_path):
    history = [
        report(1, date(2000, 1, 1), 0, 100.0),
        report(1, date(2000, 2, 1), 1, 99.0),
        report(1, date(2000, 12, 1), 3, 90.0),
        report(1, date(2001, 1, 1), 4, 89.0),
        report(2, date(2000, 1, 1), None, None),
        report(2, date(2000, 6, 1), 0, 0.0),
    ]
    input_files = {
        "perf/Performance_2000Q1.txt": [
            "h",
            *(format_line(r, schemas.LOAN_PERFORMANCE, "|") for r in history),
        ],
        "perf/Performance_2000Q2.txt": ["h", "3|04/2000"],
        "acq/Acquisition_2000Q1.txt": ["h", "1|R|ACME, N.A.", "9|B|OTHER"],
        "names.txt": ["seller_name|new", "ACME, N.A.|Acme"],
    }
    return write_files(tmp_path / "loans", input_files)


@pytest.fixture
def trip_folder(tmp_path):
    def make_csv_lines(month):
        trips = (
            make_trip(
                0,
                pickup_datetime=datetime(2016, month, day, 9),
                trip_distance=n,
                fare_amount=3 * n,
            )
            for day in range(1, 29)
            for n in range(6)
        )
        return [
            ",".join(schemas.TRIP),
            *(format_line(trip, schemas.TRIP, ",") for trip in trips),
        ]

    return write_files(
        tmp_path / "trips",
        {f"2016/tripdata_2016-0{n}.csv": make_csv_lines(n) for n in (1, 2)},
    )


def test_loan_etl_overwrites_output(spark, run, loan_folder, tmp_path):
    output_dir = tmp_path / "out"
    full_load = run("loan-etl", loan_folder, output_dir)
    assert (full_load["rows"], len(full_load["features"])) == (7, 45)
    seller_args = "--keep-seller", "--seller-names", f"{loan_folder}/names.txt"
    run(
        "loan-etl",
        loan_folder,
        output_dir,
        "--year",
        2000,
        "--quarter",
        1,
        *seller_args,
    )
    table = read_training_table(spark, output_dir)
    expected = [
        (100, 0, 0),
        (99, 0, 1),
        (90, 0, 1),
        (89, 0, 1),
        (-1, -1, 1),
        (0, -1, 1),
    ]
    assert_same_rows(
        table.rows.select("current_actual_upb", "seller_name", "delinquency_12"),
        expected,
    )
    assert_same_rows(
        table.dictionary.entries,
        [("orig_channel", "R", 0, 1), ("seller_name", "Acme", 0, 1)],
    )


def test_initial_load_creates_loan_tables(run, loan_folder, tmp_path):
    assert run("loan-merge", loan_folder, tmp_path / "r") == {
        "replaced_months": 0,
        "added_months": 7,
    }
    assert run("loan-labels", loan_folder, tmp_path / "l") == {"new": 7}


def test_trip_etl_with_random_forest_training_and_scoring(run, trip_folder, tmp_path):
    export_dir = tmp_path / "export"
    model_dir = tmp_path / "model"
    assert run("trip-etl", trip_folder, export_dir)["rows_kept"] == 280
    counts = run("trip-etl", trip_folder, export_dir, "--months", "2016-02")
    assert (counts["rows_read"], counts["rows_kept"]) == (168, 140)
    assert run("folders", export_dir)["current"] == [counts["folder"]]
    metrics = run("fare-forest", export_dir, "--model", model_dir)
    assert (metrics["train_rows"], metrics["test_rows"]) == (105, 35)
    assert metrics["r2"] > 0.95
    assert run("fare-score", trip_folder, model_dir, tmp_path / "scores")["rows"] == 280


def test_boosted_fare_model_without_monetary_features(run, trip_folder):
    result = run("fare-boosted", trip_folder, "--no-money-features", "--legacy-weekday")
    assert result["hourly_fares"] == [{"hour": 9, "trip_count": 280, "mean_fare": 9.0}]
    assert result["r2"] > 0.95


def test_trip_ingestion_jobs(spark, run, trip_folder, tmp_path):
    assert run("trip-archive", trip_folder, tmp_path / "a", "--max-files", 1) == {
        "loaded": 1
    }
    assert (
        spark.read.parquet(
            run("trip-stream", trip_folder, tmp_path / "s")["folder"]
        ).count()
        == 280
    )
    counts = run("quarantine", "trip", trip_folder, tmp_path / "q")["counts"]
    assert [file["accepted_lines"] for file in counts] == [168, 168]


def test_matrix_clustering(spark, run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"m.csv": ["x,y", "0,0", "0,1", "0,1", "9,9", "NaN,1"]}
    )
    result = run("matrix-clustering", input_dir, tmp_path / "out", "--radius", 1)
    assert (result["points"], result["lines_left_out"]) == (4, 1)
    assert_same_rows(
        spark.read.parquet(result["folder"]).select("cluster_size"), [(3,)] * 3 + [(0,)]
    )


def test_device_jobs(run, tmp_path):
    flows = (
        f"{hour * 3600}\tm{size}\t{size}\t{size * 90}"
        for hour in range(40)
        for size in (1, 50)
    )
    input_files = {
        "logs/conn.log": ["ts\torig_l2_addr\torig_pkts\torig_ip_bytes", *flows],
        "devices.csv": [
            "device,mac,connection,category,category_id",
            "a,m1,,plug,2",
            "b,m50,,cam,8",
        ],
    }
    write_files(tmp_path, input_files)
    input_paths = tmp_path / "logs", tmp_path / "devices.csv"
    result = run("device-classification", *input_paths)
    assert (result["categories"], result["train_rows"] + result["test_rows"]) == (2, 80)
    assert (
        result["error_rate"],
        len(result["learning_curve"]),
        len(result["null_profile"]),
    ) == (0, 40, 13)
    assert run("device-hours", *input_paths, tmp_path / "hours") == {"files_applied": 1}


def test_queries_have_descriptions_and_run_by_name(run, data_dir, tmp_path):
    assert all(run("queries").values())
    assert run("query", "mean_fare_by_hour", data_dir, tmp_path)["rows"] == 24
