"""Test that results are unchanged when shuffle output is lost mid-job, simulating executor loss."""

import threading
from contextlib import contextmanager

import pytest

from millrace.operators import joins
from millrace.operators.split import split_exact
from millrace.plans.clusters import queries as clusters
from millrace.plans.clusters import sql as clusters_sql
from millrace.plans.loans import queries as loans
from millrace.plans.loans import sql as loans_sql
from millrace.plans.network import queries as network
from millrace.plans.network import sql as network_sql
from tests.support import assert_matches_sql, assert_same_rows, settings


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map outputs once per shuffle, as soon as some of its tasks have finished."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    stop_event = threading.Event()
    lost_shuffle_ids = []

    def drop_map_outputs():
        next_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
        while not stop_event.wait(0.005):
            if started_ids := [
                n
                for n in range(next_shuffle_id, next_shuffle_id + 8)
                if tracker.getNumAvailableOutputs(n)
            ]:
                tracker.removeOutputsOnExecutor(spark_env.executorId())
                lost_shuffle_ids.extend(started_ids)
                next_shuffle_id = max(started_ids) + 1

    thread = threading.Thread(target=drop_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert lost_shuffle_ids


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loans.model_ready_table, loans_sql.MODEL_READY_TABLE),
        (network.label_endpoints, network_sql.LABEL_ENDPOINTS),
        (network.device_hourly_upsert, network_sql.DEVICE_HOURLY_UPSERT),
        (clusters.dbscan_border_points, clusters_sql.DBSCAN_BORDER_POINTS),
    ],
    ids=["training_table", "salted_joins", "upsert", "clusters"],
)
def test_queries_recover_from_shuffle_output_loss(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), losing_shuffle_output(spark):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_split_without_row_ids_is_deterministic_after_shuffle_output_loss(spark):
    df = spark.range(5000).selectExpr("id % 700 AS value")
    expected_df = split_exact(df).rows
    with losing_shuffle_output(spark):
        assert_same_rows(split_exact(df).rows, expected_df)
