"""Turning groups of columns into rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column


def explode_roles(
    rows: DataFrame, roles: Mapping[str, Mapping[str, str]], role_column: str
) -> DataFrame:
    """One row per row and role, from a single scan of a table or a stream.

    ``roles`` says for each role which input column fills each common column. Input columns that no
    role uses are repeated in all rows. Each common column is chosen on its own, not unpacked from a
    struct, so the scan skips those that a query does not use.
    """
    role = column(role_column)
    common = {
        name: F.coalesce(
            *(F.when(role == key, column(roles[key][name])) for key in roles)
        )
        for name in next(iter(roles.values()))
    }
    used = {source for sources in roles.values() for source in sources.values()} - set(
        common
    )
    return (
        rows.withColumn(role_column, F.explode(F.lit(list(roles))))
        .withColumns(common)
        .drop(*used)
    )
