"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.ml.boosting import BoostedRegression
from millrace.ml.density.dbscan import Dbscan
from millrace.ml.density.points import PointSet
from millrace.operators import joins
from millrace.plans.files import queries as files
from millrace.plans.loans import labels, training
from millrace.plans.loans import queries as loans
from millrace.plans.loans.delinquency import filter_valid_reports
from millrace.plans.network import endpoints
from millrace.plans.network import queries as network
from millrace.plans.trips import fares
from millrace.plans.trips import queries as trips
from millrace.plans.trips.features import export_features
from millrace.sources.tables import read_line_table, read_table
from millrace.storage.scratch import materialize
from millrace.storage.table import StoredTable
from millrace.streaming import jobs
from millrace.streaming.replay import replay_table
from tests.support import assert_same_rows, executed_plan, settings


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Override thresholds so the test tables behave as if they were too large to broadcast."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def assert_evenly_spread(result, expected_count):
    partition_ids = (
        result.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == expected_count
    assert partition_ids.value_counts(normalize=True).max() < 0.16


def with_hot_key(df, *key_columns):
    """Replicate each row five times and skew the result by giving a third of the rows the same key."""
    is_hot = F.monotonically_increasing_id() % 3 == 0
    hot_row = df.dropna(subset=key_columns).first()
    skewed_keys = {
        name: F.when(is_hot, hot_row[name]).otherwise(F.col(name))
        for name in key_columns
    }
    replicated = df.withColumn("copy", F.explode(F.lit([0] * 5))).drop("copy")
    return materialize(replicated.withColumns(skewed_keys).repartition(16))


@pytest.fixture(scope="module")
def hot_reports(spark, data_dir):
    reports = filter_valid_reports(read_table(spark, data_dir, "loan_performance"))
    return with_hot_key(reports, "loan_id", "monthly_reporting_period")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (trips.trip_features_full, 0),
        (files.trip_conformed_scan, 0),
        (files.flow_log_scan, 0),
        (loans.model_ready_table, 0),
        (network.explode_roles, 0),
        (loans.delinquency_summary, 1),
        (network.device_hourly_traffic, 1),
        (loans.forward_window_label, 1),
        (loans.horizon_buckets, 2),
    ],
)
def test_shuffle_counts_and_no_python_udfs(spark, data_dir, query, shuffles):
    plan = executed_plan(query(spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        fare_plan = executed_plan(trips.mean_fare_by_hour(spark, data_dir))
        traffic_plan = executed_plan(network.device_hourly_traffic(spark, data_dir))
    assert "LessThan(fare_amount,500.0)" in fare_plan
    assert "trip_distance" not in fare_plan
    assert traffic_plan.count("flows.parquet") == 1
    assert "id_orig_h" not in traffic_plan


def test_filter_on_parsed_columns_splits_each_line_once(spark, data_dir):
    assert (
        executed_plan(export_features(files.trip_typed_scan(spark, data_dir))).count(
            "split("
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [labels.narrow_panel, labels.label_reports, labels.with_labels]
)
def test_hot_loan_key_is_balanced_across_partitions(hot_reports, large_tables, job):
    assert_evenly_spread(job(hot_reports), hot_reports.count())


def test_labelling_methods_agree_on_skewed_loans(hot_reports, large_tables):
    labelled = labels.label_reports(hot_reports)
    assert_same_rows(labelled, labels.with_labels(hot_reports).select(labelled.columns))


def test_salting_does_not_change_training_table(
    spark, data_dir, hot_reports, large_tables
):
    acquisition = read_table(spark, data_dir, "loan_acquisition")
    salted = training.build_training_table(hot_reports, acquisition).rows
    assert_evenly_spread(salted, hot_reports.count())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100m"}):
        unsalted = training.build_training_table(hot_reports, acquisition).rows
        assert unsalted.exceptAll(salted).isEmpty()


def test_hot_device_key_is_balanced_across_partitions(spark, data_dir, large_tables):
    flows = with_hot_key(
        read_table(spark, data_dir, "flows"), "orig_l2_addr", "resp_l2_addr"
    )
    devices = read_table(spark, data_dir, "device_labels")
    assert_evenly_spread(endpoints.label_flow_endpoints(flows, devices), flows.count())
    assert_evenly_spread(endpoints.build_endpoints(flows, devices), 2 * flows.count())


def test_stream_salts_hot_device_keys_per_micro_batch(
    spark, data_dir, large_tables, tmp_path
):
    flows = with_hot_key(
        read_table(spark, data_dir, "flows"), "orig_l2_addr", "resp_l2_addr"
    )
    flows.write.parquet(input_dir := str(tmp_path / "in"))
    devices = read_table(spark, data_dir, "device_labels").drop("mac").dropna().limit(1)
    devices = materialize(
        endpoints.explode_endpoints(flows).select("mac").distinct().join(devices)
    )
    jobs.append_labelled_endpoints(
        replay_table(spark, input_dir, batches=1), devices, tmp_path
    ).awaitTermination()
    output_df = StoredTable(spark, tmp_path).read()
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "data").rglob("part-*.parquet")
    ]
    assert max(row_counts) < 0.08 * sum(row_counts)
    assert_same_rows(output_df, endpoints.build_categorized_endpoints(flows, devices))


def test_read_avoids_shuffle_for_few_changed_keys_regardless_of_file_size(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path, key=["key"])
    table.replace(
        spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    table.write(
        spark.range(20_000).selectExpr("id % 10 AS key", "md5(string(id)) AS value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert not re.search(r"\bExchange |SortMergeJoin", executed_plan(table.read()))


def test_batch_lookup_with_late_key_skips_unrelated_data(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["device", "hour"], sort_by="hour")
    batch = spark.createDataFrame(
        [(1, 3), (1, 498), (2, 499)], "device bigint, hour bigint"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        table.replace(
            spark.range(50_000).selectExpr("id div 500 AS device", "id % 500 AS hour")
        )
        matched_df = table.rows_of(batch)
        assert sorted(matched_df.collect()) == batch.collect()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.15 * 50_000


def test_training_rows_are_shuffled_and_written_at_most_twice(
    spark, data_dir, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_plan(method):
        return lambda df: plans.append(
            df._jdf.queryExecution().executedPlan().toString()
        ) or method(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(write)))
    raw_lines = read_line_table(spark, data_dir, "trip_file_lines")
    fares.run_fare_boosted(spark, raw_lines, learner=BoostedRegression(rounds=1))
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]


def test_duplicate_vectors_are_balanced_across_partitions(spark, large_tables):
    df = spark.range(0, 3000, 1, 16).selectExpr(
        "id", "array(IF(id % 3 = 0, 0D, id * 9D)) AS v"
    )
    assert_evenly_spread(Dbscan().cluster(PointSet.of(df, "id", "v", 1)), 3000)


def test_stored_table_read_balances_hot_key_across_partitions(
    spark, hot_reports, large_tables, tmp_path
):
    table = StoredTable(spark, tmp_path, key=["loan_id"])
    table.replace(hot_reports)
    table.write(hot_reports.limit(1).withColumn("loan_id", F.lit(0).cast("bigint")))
    assert_evenly_spread(table.read(), hot_reports.count() + 1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, large_tables, how):
    df = spark.range(4000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END k"
    )
    lookup_df = spark.range(100).selectExpr("int(id % 50) AS k", "id AS value")
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how)
    )
