"""Missing-value handling, flags and bins for numeric columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")
NUMERIC_TYPES = INTEGER_TYPES + FLOATING_TYPES

MISSING_VALUE = -1
"""Sentinel for missing numbers and unknown categories in model input."""


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than every number."""
    value = column(value)
    return F.when(~F.isnan(value), value)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(column(value)) <= sys.float_info.max


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def indicator(condition: Column, data_type: str = "int") -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast(data_type)


def time_bin(seconds: ColumnOrName, width: int = 3600) -> Column:
    """Return ``floor(seconds / width)``, or null if the result is non-finite or overflows a bigint."""
    quotient = column(seconds) / width
    return F.when((quotient >= -(2.0**63)) & (quotient < 2.0**63), F.floor(quotient))


def floor_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor without casting to double."""
    value, divisor = column(value), F.lit(divisor)
    return F.call_function("div", value, divisor) - indicator(value % divisor < 0)
