"""Edge-case rows for every table. All values, including the corrupt lines, are synthetic."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace import schemas

EDGE_CASE_FIELDS = [
    "",
    " ",
    "-",
    "+7",
    " 12 ",
    "\t12",
    "12\t",
    "007",
    "1.",
    ".5",
    "-.5e+1",
    "1e999",
    "1e39",
    "1d",
    "0x1p3",
    "1_0",
    "1 2",
    "NaN",
    "Infinity",
    "٣",
    "2147483648",
    "9223372036854775808",
    '"1"',
    "02/30/2001",
    "02/29/2000",
    " 13/2000",
    "01/2001 ",
    "1/2/2001",
    "2001-1-02",
    "2001",
    "0000-01-01",
    "2016-03-13 02:30:00",
    "2016-03-13T02:30:00",
    "2016-03-13 24:00:00",
    "2016-02-30 01:00:00",
    "2016-01-01 10:00",
    "2016-01-01 10:00:00.5",
    "2016-01-01 23:59:60",
    "2018-05-01",
]


def make_trip(trip_id: int, **overrides) -> dict:
    return {
        "trip_id": trip_id,
        "pickup_datetime": datetime(2016, 1, 5, 10, 0),
        "dropoff_datetime": datetime(2016, 1, 5, 10, 10),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "pickup_longitude": -73.987,
        "pickup_latitude": 40.73,
        "rate_code": 1,
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.758,
        "fare_amount": 10.0,
    } | overrides


def report(
    loan_id: int | None, period: date | None, status: int | None, balance, **overrides
) -> dict:
    return {
        "loan_id": loan_id,
        "monthly_reporting_period": period,
        "current_loan_delinquency_status": status,
        "current_actual_upb": balance,
    } | overrides


def make_flow(
    uid: str, ts: float | None, orig_mac: str | None, resp_mac: str | None, **overrides
) -> dict:
    counters = {
        "orig_pkts": 2,
        "orig_ip_bytes": 200,
        "resp_pkts": 1,
        "resp_ip_bytes": 50,
    }
    return (
        {"uid": uid, "ts": ts, "orig_l2_addr": orig_mac, "resp_l2_addr": resp_mac}
        | counters
        | overrides
    )


def format_line(values: dict, schema: schemas.Schema, separator: str) -> str:
    return separator.join(
        "" if values.get(name) is None else str(values[name]) for name in schema
    )


def _make_file_rows(path: str, lines: list[str | None]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def _make_edge_case_lines(separator: str, num_fields: int) -> list[str]:
    return [separator.join([field] * num_fields) for field in EDGE_CASE_FIELDS] + [
        "",
        " \t ",
        "#",
        separator,
    ]


def _make_vector_row(row_id: int, first_value: float | None, length: int = 128) -> dict:
    return {"row_id": row_id, "features": [first_value] + [-5000.0] * (length - 1)}


_TRIP_HEADER = ",".join(schemas.TRIP)
_TRIP_LINE = format_line(make_trip(0), schemas.TRIP, ",")
_REPORT_LINE = format_line(
    report(1, date(2000, 3, 9), 5, 10.0), schemas.LOAN_PERFORMANCE, "|"
)

EDGE_CASE_ROWS = {
    "loan_performance": [
        report(None, date(2000, 1, 1), 9, 0.0),
        report(4, None, 9, 0.0),
        report(1, date(2000, 1, 31), 3, nan, servicer=""),
        report(1, date(2000, 1, 1), None, None, servicer="\U0001f3e6"),
        report(1, date(2000, 3, 15), 0, -5.0, servicer="�"),
        report(1, date(2000, 4, 1), 4, 0.0, servicer=" a"),
        report(1, date(2000, 4, 1), 1, 0.0),
        report(2, date(1969, 12, 1), -2, inf),
        report(2, date(1970, 1, 1), 6, -0.0),
        report(3, date(2000, 1, 1), None, None),
    ],
    "loan_acquisition": [
        {
            "loan_id": 1,
            "seller_name": "",
            "orig_ltv": 0.0,
            "orig_upb": 5,
            "orig_loan_term": -13,
        },
        {
            "loan_id": 5,
            "orig_interest_rate": 0.0,
            "orig_upb": 2**40,
            "orig_loan_term": 360,
        },
    ],
    "seller_names": [{"seller_name": "", "new_name": None}],
    "trips": [
        {"trip_id": -1},
        make_trip(-2, pickup_datetime=datetime(2016, 3, 13, 2, 30), trip_distance=nan),
        make_trip(-3, pickup_datetime=datetime(2016, 1, 5, 10, 10, 0, 1500)),
        make_trip(-4, pickup_datetime=None, rate_code=None),
        make_trip(-5, pickup_datetime=datetime(1899, 2, 27), dropoff_datetime=None),
        make_trip(-6, pickup_datetime=datetime(2100, 3, 1)),
        make_trip(-7, pickup_datetime=datetime(2000, 2, 29), fare_amount=nan),
        make_trip(-8, pickup_latitude=inf),
        make_trip(-9, dropoff_longitude=nan, fare_amount=500.0),
        make_trip(-10, dropoff_longitude=-73.987, dropoff_latitude=40.73),
        make_trip(-11, fare_amount=499.999999999),
    ],
    "flows": [
        make_flow("odd-1", inf, "m1", "m1"),
        make_flow("odd-2", nan, "m1", None),
        make_flow("odd-3", -1.0, "m1", "m1", duration=inf),
        make_flow("odd-4", 3599.9, "M1", "m1 ", duration=nan),
        make_flow("odd-5", 3600.0, "m1", "m2", orig_pkts=None, orig_bytes=2**40),
    ],
    "device_labels": [
        {"mac": "m1", "category_id": -999},
        {"mac": "m2", "device": "no category"},
        {"mac": "m3", "category_id": 77},
    ],
    "loan_matrix": [
        _make_vector_row(10**6, 0.0),
        _make_vector_row(10**6 + 1, -0.0),
        _make_vector_row(10**6 + 2, 3.0),
        _make_vector_row(10**6 + 3, 6.000001),
        _make_vector_row(10**6 + 4, nan),
        _make_vector_row(10**6 + 5, inf),
        _make_vector_row(10**6 + 6, None),
        _make_vector_row(10**6 + 7, 0.0, length=129),
        _make_vector_row(10**6 + 8, 1e150),
        {"row_id": 10**6 + 9},
    ],
    "embeddings": [{"vec_id": 10**6}, {"vec_id": 10**6 + 1, "embedding": [0.0] * 63}],
    "packet_captures": [{"capture_id": -1, "file_path": "empty.pcap", "content": b""}],
    "loan_file_lines": [
        *_make_file_rows(
            "odd/perf/Performance_2000Q1.txt",
            ["header", *_make_edge_case_lines("|", 31), _REPORT_LINE],
        ),
        *_make_file_rows("odd/perf/performance_2000Q1.txt", [None, _REPORT_LINE, ""]),
        *_make_file_rows(
            "odd/acq/Acquisition_2000Q1.txt",
            ["", "1|A", "1|B", *_make_edge_case_lines("|", 26)],
        ),
        *_make_file_rows("odd/other/notes.txt", ["header", "1|2000-01-01"]),
    ],
    "trip_file_lines": [
        *_make_file_rows(
            "odd/fields.csv", [_TRIP_HEADER, *_make_edge_case_lines(",", 19)]
        ),
        *_make_file_rows("odd/headless.csv", [None, _TRIP_LINE]),
        *_make_file_rows(
            "odd/twice.csv", [_TRIP_HEADER + ", RateCodeID", _TRIP_LINE + ",NaN"]
        ),
        *_make_file_rows("odd/only-header.csv", [_TRIP_HEADER]),
    ],
    "flow_file_lines": [
        *_make_file_rows(
            "odd/conn.log",
            ["ts\tuid\tlog_date\tid.orig_p\tts\tVLAN", *_make_edge_case_lines("\t", 6)],
        ),
        *_make_file_rows("odd/headless.log", [None, "1\tuid"]),
    ],
    "matrix_file_lines": _make_file_rows(
        "odd/matrix.csv", [None, ",".join(EDGE_CASE_FIELDS), ",".join("1" * 130)]
    ),
}


def copy_with_edge_case_rows(data_dir: str, target_dir: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")
    return str(target_dir)
