"""Test source readers against real directories of synthetic files, including malformed lines."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from millrace.sources import inference, network, trips
from millrace.sources.delimited import read_csv, read_uniform_csv, write_csv
from millrace.sources.matrix import read_matrix
from millrace.sources.text import TextFiles, stream_lines
from millrace.streaming.replay import replay_lines
from millrace.streaming.sinks import append_to_folder
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_same_rows, settings, make_text_files, write_files

EDGE_CASE_FILES = {
    "a b/100%+é.csv": [
        "h1,h2",
        "1,2",
        "",
        '"open,quote',
        "h1,h2",
        "#hash",
        " \t",
        " x \\",
        "a\0b",
    ],
    "only-header.csv": ["h"],
    "blank-first.csv": ["", "1|A", "2|B", "\x01"],
    "spaces-first.csv": [" ", "", "3|C"],
    "deep/er/long.csv": ["first", *(f"line {i}" for i in range(2000))],
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("header", [True, False])
def test_folder_read_matches_line_archive_when_files_span_partitions(
    spark, tmp_path, line_end, header
):
    expected = make_text_files(spark, EDGE_CASE_FILES, header)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        files = TextFiles.from_folder(
            spark, write_files(tmp_path / "in put", EDGE_CASE_FILES, line_end), header
        )
        for attr in ("paths", "headers", "lines", "all_lines"):
            assert_same_rows(getattr(files, attr), getattr(expected, attr))


def test_folder_stream_and_archive_reads_match_on_edge_cases(spark, tmp_path):
    input_files = dict(EDGE_CASE_FILES)
    for table_name in (
        "loan_file_lines",
        "trip_file_lines",
        "flow_file_lines",
        "matrix_file_lines",
    ):
        for row in EDGE_CASE_ROWS[table_name]:
            input_files.setdefault(
                row["file_path"], [""] * (row["line_no"] - 1)
            ).append(row["line_text"])
    input_dir = write_files(tmp_path / "in", input_files)
    expected_df = make_text_files(spark, input_files).lines
    rows = [
        (path, line_no, text)
        for path, lines in input_files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    archive_df = spark.createDataFrame(rows, ["file_path", "line_no", "line_text"])
    streams = {
        "direct": stream_lines(spark, input_dir, files_per_batch=7),
        "replayed": replay_lines(
            archive_df.where("line_no > 1 OR line_text != ''"), max_lines=500
        ),
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(TextFiles.from_folder(spark, input_dir).lines, expected_df)
        for name, lines in streams.items():
            append_to_folder(lines, tmp_path / name).awaitTermination()
            assert_same_rows(
                spark.read.parquet(str(tmp_path / name)),
                expected_df.select("line_text"),
            )


def test_rejection_report_lists_all_rejected_files(spark, tmp_path, caplog):
    invalid_files = {f"{i}.csv": ["fare", "9"] for i in range(30)}
    files = make_text_files(
        spark,
        invalid_files | {"headless.csv": [None, "1,2"], "good.csv": ["fare,riders"]},
    )
    result = trips.read_conformed_trips(files, {"riders": "int", "fare": "float"})
    expected = [
        *((path, ["riders"], []) for path in invalid_files),
        ("headless.csv", ["riders", "fare"], []),
    ]
    report_dir = result.report_rejected(str(tmp_path))
    assert_same_rows(spark.read.parquet(report_dir), expected)
    assert f"rejected 31 trip files; all are listed in {report_dir}" in caplog.text


def test_conforms_trips_by_file_header_and_reports_invalid_files(spark, tmp_path):
    input_files = {
        "a.csv": [" Fare ,riders,other", "1.5,2,x", "n/a"],
        "b.csv": ["PEOPLE,fare", "3,4.5"],
        "lacking.csv": ["fare", "9"],
        "twice.csv": ["fare,riders,people", "9,9,9"],
    }
    files = TextFiles.from_folder(spark, write_files(tmp_path, input_files))
    result = trips.read_conformed_trips(
        files, {"riders": "int", "fare": "float"}, {"people": "riders"}
    )
    assert_same_rows(result.rows, [(2, 1.5), (-1, -1.0), (3, 4.5)])
    assert_same_rows(
        result.rejected,
        [("lacking.csv", ["riders"], []), ("twice.csv", [], ["riders"])],
    )


def test_infers_flow_log_schema_across_different_headers(spark, tmp_path):
    input_files = {
        "1/conn.log": ["ts\tid.orig_h\tid.orig_p", "1.5\t-\t-", "#close"],
        "2/conn.log": ["ts\tid.orig_h\tid.orig_p\tupdated", "2\t::1\t80\t2018-05-01"],
    }
    files = TextFiles.from_folder(spark, write_files(tmp_path, input_files))
    flows_df = network.read_flow_logs(
        files, None, doubles=["ts"], strings=["id.orig_h"]
    )
    assert [dtype for _, dtype in flows_df.dtypes] == [
        "double",
        "string",
        "bigint",
        "date",
    ]
    assert_same_rows(
        flows_df, [(1.5, "-", None, None), (2.0, "::1", 80, date(2018, 5, 1))]
    )


def test_matrix_width_inference_requires_consistent_headers(spark):
    matrix_df = read_matrix(
        make_text_files(spark, {"a": ["x,y", "1,NaN,3", "2"]}), data_type="float"
    )
    assert matrix_df.dtypes[0] == ("features", "array<float>")
    assert_same_rows(matrix_df, [([1.0, None], 1), ([2.0, None], 1)])
    with pytest.raises(ValueError, match="give the width"):
        read_matrix(make_text_files(spark, {"a": ["x,y"], "b": ["x"]}))


def test_reads_files_with_inferred_schema(spark):
    timestamp = "2016-03-13 02:30:00"
    files = make_text_files(
        spark,
        {"a": ["N, t,s", f"1,{timestamp},1", "N, t,s", "cut"], "b": ["s,n", "x,0.5"]},
    )
    single_file_df = inference.read_inferred(files, "a")
    all_files_df = inference.read_inferred(files)
    assert single_file_df.dtypes == [
        ("n", "bigint"),
        ("t", "timestamp_ntz"),
        ("s", "bigint"),
    ]
    assert_same_rows(single_file_df, [(1, datetime.fromisoformat(timestamp), 1)])
    assert all_files_df.dtypes == [
        ("n", "double"),
        ("s", "string"),
        ("t", "timestamp_ntz"),
    ]
    assert_same_rows(
        all_files_df, [(1.0, "1", datetime.fromisoformat(timestamp)), (0.5, "x", None)]
    )


def test_csv_round_trip_preserves_nulls_precision_and_text(spark, tmp_path):
    schema = {"n": "int", "x": "double", "s": "string"}
    rows = [(1, 0.1 + 0.2, ' a,"b" '), (None, 1e-320, None), (None, None, None)]
    write_csv(spark.createDataFrame(rows, "n int, x double, s string"), tmp_path)
    assert set(read_csv(spark, tmp_path, schema).collect()) == set(rows)
    floats_df = read_uniform_csv(spark, tmp_path)
    assert floats_df.dtypes == [(name, "float") for name in schema]
    assert floats_df.agg(F.count("*"), F.sum("n")).first() == (3, 1.0)
