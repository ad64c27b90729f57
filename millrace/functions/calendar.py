"""Calendar arithmetic on dates and timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column


def date_parts(time: ColumnOrName) -> dict[str, Column]:
    """Extract the wall-clock ``hour``, ``year``, ``month`` and ``day`` as a mapping for ``withColumns``."""
    time = column(time)
    return {
        "hour": F.hour(time),
        "year": F.year(time),
        "month": F.month(time),
        "day": F.day(time),
    }


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a wall-clock timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in
    the daylight saving time gap.
    """
    time = column(time)
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: str = "millisecond"
) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in ``unit``, truncated toward zero to a bigint."""
    return F.call_function(
        "div", column(end) - column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def month_index(date: ColumnOrName) -> Column:
    """Return ``12 * year + month``, so consecutive calendar months have consecutive indices."""
    date = column(date)
    return F.year(date) * 12 + F.month(date)


def year_from_month_index(index: ColumnOrName) -> Column:
    """Return the year of a :func:`month_index`."""
    return F.floor((column(index) - 1) / 12).cast("int")


def month_from_month_index(index: ColumnOrName) -> Column:
    """Return the month (1 to 12) of a :func:`month_index`."""
    return F.pmod(column(index) - 1, F.lit(12)) + 1


def date_from_month_index(index: ColumnOrName) -> Column:
    """Return the first day of the month for a :func:`month_index`."""
    return F.make_date(
        year_from_month_index(index), month_from_month_index(index), F.lit(1)
    )


def quarter_start(date: ColumnOrName) -> Column:
    """Return the first day of the date's calendar quarter."""
    return F.trunc(column(date), "quarter")


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 for Saturday to 6 for Friday."""
    return F.dayofweek(column(time)) % 7


def legacy_day_of_week(time: ColumnOrName) -> Column:
    """Return the weekday as computed in legacy feature tables, for scoring with models trained on them.

    This reproduces two bugs: the result is one day early in January and two days late in February, and
    every fourth year is treated as a leap year, so it drifts by a day at 1900, 2100 and so on.
    """
    time = column(time)
    month = F.month(time)
    month_error = F.when(month == 1, -1).when(month == 2, 2).otherwise(0)
    centuries = F.floor((F.year(time) - (month < 3).cast("int") - 2000) / 100)
    extra_leap_days = centuries - F.floor(centuries / 4)
    return F.pmod(day_of_week(time) + month_error + extra_leap_days, F.lit(7)).cast(
        "int"
    )


def is_weekend(weekday: ColumnOrName) -> Column:
    """Return 1 for weekdays 0 and 1 (Saturday and Sunday), null for null input, and 0 otherwise."""
    return (column(weekday) < 2).cast("int")
