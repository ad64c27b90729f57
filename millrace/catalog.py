"""Registry of named queries that run on a directory of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.clusters import queries as clusters
from millrace.plans.files import queries as files
from millrace.plans.loans import queries as loans
from millrace.plans.network import queries as network
from millrace.plans.recipes import aggregates, scalars, shaping, user_functions
from millrace.plans.trips import queries as trips
from millrace.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    modules = (
        files,
        loans,
        trips,
        network,
        clusters,
        streams,
        shaping,
        aggregates,
        scalars,
        user_functions,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
