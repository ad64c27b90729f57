from datetime import date, datetime
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from millrace.functions import calendar, geo, numbers
from millrace.functions.parsing import parse
from tests.support import settings


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_correct_and_legacy_day_of_week(spark):
    dates = [
        date(2016, 1, 2),
        date(2016, 1, 4),
        date(2016, 2, 4),
        date(2016, 3, 1),
        None,
    ]
    assert evaluate(spark, calendar.day_of_week("d"), "d date", dates) == [
        0,
        2,
        5,
        3,
        None,
    ]
    assert evaluate(spark, calendar.legacy_day_of_week("d"), "d date", dates) == [
        6,
        1,
        0,
        3,
        None,
    ]


def test_ntz_timestamps_ignore_dst_gap(spark):
    rows = [(datetime(2016, 3, 13, 1, 50), datetime(2016, 3, 13, 2, 30))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, calendar.elapsed("a", "b"), schema, rows) == [2_400_000]
    assert evaluate(spark, calendar.truncate_to_hour("b"), schema, rows) == [
        datetime(2016, 3, 13, 2)
    ]


def test_month_index_round_trip(spark):
    dates = [date(1999, 12, 31), date(2000, 1, 15), None]
    round_trip = calendar.date_from_month_index(calendar.month_index("d"))
    assert evaluate(spark, round_trip, "d date", dates) == [
        date(1999, 12, 1),
        date(2000, 1, 1),
        None,
    ]


def test_time_bin_rounds_down_and_returns_null_when_out_of_range(spark):
    seconds = [3599.9, 3600.0, -1.0, 1e300, inf, nan, None]
    assert (
        evaluate(spark, numbers.time_bin("s"), "s double", seconds)
        == [0, 1, -1] + [None] * 4
    )


def test_floor_division_is_exact_beyond_double_precision(spark):
    values = [2**63 - 1, -(2**63), -7, -1, 0]
    expected = [value // 7 for value in values]
    assert evaluate(spark, numbers.floor_divide("n", 7), "n bigint", values) == expected


def test_haversine_matches_known_distances(spark):
    destinations = [
        (0.0, 0.0),
        (0.0, 1.0),
        (0.0, 180.0),
        (None, 1.0),
        (nan, 1.0),
        (0.0, inf),
    ]
    distance = geo.haversine_km("z", "z", "y", "x")
    actual = evaluate(
        spark,
        distance,
        "z double, y double, x double",
        [(0.0, *point) for point in destinations],
    )
    assert actual[:3] == pytest.approx([0, 111.195, 20015.087], abs=1e-3)
    assert actual[3:] == [None] * 3


@hypothesis_settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.floats(-1000, 1000)] * 4), min_size=20, max_size=50))
def test_haversine_is_symmetric_and_at_most_half_earth_circumference(spark, rows):
    schema = "a double, b double, c double, d double"
    distances = evaluate(spark, geo.haversine_km("a", "b", "c", "d"), schema, rows)
    assert distances == evaluate(
        spark, geo.haversine_km("c", "d", "a", "b"), schema, rows
    )
    assert all(0 <= distance <= 20015.087 for distance in distances)


def test_snap_to_grid_truncates_or_floors(spark):
    degrees = [-73.987, 40.758, 40.73, nan]
    assert evaluate(spark, geo.snap_to_grid("x"), "x double", degrees) == [
        -73.98,
        40.75,
        40.72,
        None,
    ]
    floored = geo.snap_to_grid("x", floor=True)
    assert evaluate(spark, floored, "x double", degrees) == [-73.99, 40.75, 40.72, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        ("int", {" +7 ": 7, "-007": -7}, ["", "X", "1.0", "1e3", "2147483648", "\t1"]),
        (
            "double",
            {"1.": 1.0, " -.5e1": -5.0},
            ["", "NaN", "inf", "1e999", "1d", "0x1p3", "."],
        ),
        ("float", {"0.5": 0.5}, ["1e39"]),
        (
            "date",
            {"02/29/2000": date(2000, 2, 29), "03/2001": date(2001, 3, 1)},
            ["02/29/2001"],
        ),
        (
            "timestamp_ntz",
            {"2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30)},
            ["2016-03-13"],
        ),
        ("string", {" a ": " a ", "-": "-"}, [""]),
    ],
)
def test_strict_parsing(spark, ansi, data_type, readable, unreadable):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark, parse("a.b", data_type), "`a.b` string", [*readable, *unreadable]
        )
    assert actual == [*readable.values()] + [None] * len(unreadable)
