"""Compare every query that has reference SQL against DuckDB, including on edge-case rows."""

import inspect

import pytest

from millrace.plans.clusters import queries as clusters
from millrace.plans.clusters import sql as clusters_sql
from millrace.plans.files import queries as files
from millrace.plans.files import sql as files_sql
from millrace.plans.loans import queries as loans
from millrace.plans.loans import sql as loans_sql
from millrace.plans.network import queries as network
from millrace.plans.network import sql as network_sql
from millrace.plans.recipes import aggregates, scalars, shaping, user_functions
from millrace.plans.recipes import sql as recipes_sql
from millrace.plans.trips import queries as trips
from millrace.plans.trips import sql as trips_sql
from millrace.streaming import queries as streams
from millrace.streaming import sql as streams_sql
from tests.support import assert_matches_sql

MODULES = [
    (files, files_sql),
    (loans, loans_sql),
    (trips, trips_sql),
    (network, network_sql),
    (clusters, clusters_sql),
    (streams, streams_sql),
    *(
        (module, recipes_sql)
        for module in (shaping, aggregates, scalars, user_functions)
    ),
]

CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
