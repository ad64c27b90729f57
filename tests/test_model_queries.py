"""Tests for queries without an exact expected result: deterministic columns match SQL, models beat a baseline."""

import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.ml.boosting import BoostedRegression
from millrace.ml.softmax import SoftmaxBoosting, SoftmaxModel
from millrace.plans.files import queries as files
from millrace.plans.files import sql as files_sql
from millrace.plans.loans import queries as loans
from millrace.plans.loans import sql as loans_sql
from millrace.plans.loans.training import build_training_table, upsert_acquisitions
from millrace.plans.network import classifier
from millrace.plans.network import queries as network
from millrace.plans.network import sql as network_sql
from millrace.plans.network.traffic import device_hours, estimate_distinct_peers
from millrace.plans.trips import fares
from millrace.plans.trips import queries as trips
from millrace.plans.trips import sql as trips_sql
from millrace.plans.trips.features import FARE_FEATURES
from millrace.sources.tables import read_line_table, read_table
from millrace.storage.scratch import materialize
from millrace.streaming import queries as streams
from tests.odd_rows import report
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def assert_columns_match(result, columns, sql, data_dir):
    assert_matches_sql(
        result.select(columns), f"SELECT {', '.join(columns)} FROM ({sql})", data_dir
    )


def rmse(pdf):
    return math.sqrt(((pdf.prediction - pdf.fare_amount) ** 2).mean(skipna=False))


@pytest.mark.parametrize("query", [trips.fare_forest, trips.fare_boosted])
def test_fare_models_exceed_min_r2_on_random_split(spark, odd_dir, query):
    scored = query(spark, odd_dir).toPandas()
    test = scored[scored.split == "test"]
    assert len(scored) == len(run_sql(trips_sql.TRIP_ETL, odd_dir)[1])
    assert len(scored) - len(test) == len(scored) * 3 // 4
    assert np.isfinite(scored.prediction).all()
    r2 = 1 - rmse(test) ** 2 / test.fare_amount.astype(float).var(ddof=0)
    assert scored.r2.unique() == pytest.approx([r2])
    assert r2 > 0.8


def test_holdout_model_is_evaluated_on_month_end_trips(spark, odd_dir):
    raw_lines = read_line_table(spark, odd_dir, "trip_file_lines")
    result = fares.run_fare_holdout(
        spark, raw_lines, learner=BoostedRegression(rounds=4)
    )
    scored = result.scored.toPandas()
    test = scored[scored.pickup_datetime.dt.day >= 25]
    valid_sql = f"FROM ({files_sql.TRIP_CONFORMED_SCAN}) WHERE {trips_sql.IS_VALID}"
    assert result.rows_read == len(run_sql(files_sql.TRIP_CONFORMED_SCAN, odd_dir)[1])
    assert result.rows_kept == len(run_sql(valid_sql, odd_dir)[1])
    assert (result.train_rows, result.test_rows) == (len(scored) - len(test), len(test))
    assert result.rmse == pytest.approx(rmse(test))
    assert result.rmse < 0.5 * test.fare_amount.std()
    assert len(result.model.features) == 19


def test_fare_rmse_decreases_with_more_trees(spark, odd_dir):
    curve = {
        (row.round_no, row.split): row
        for row in trips.fare_learning_curve(spark, odd_dir).collect()
    }
    baseline = {
        row.split: row for row in trips.fare_baseline_metrics(spark, odd_dir).collect()
    }
    assert len(curve) == 20
    assert all(
        row.row_count == baseline[row.split].trip_count for row in curve.values()
    )
    assert curve[10, "train"].rmse < curve[1, "train"].rmse
    assert curve[10, "test"].rmse < 0.5 * baseline["test"].rmse


def test_first_boosting_round_only_partially_reduces_rmse(spark, odd_dir):
    label_std = (
        trips.assemble_features(spark, odd_dir)
        .where("split = 'train'")
        .toPandas()
        .label.std(ddof=0)
    )
    curve = fares.learning_curve(
        read_table(spark, odd_dir, "trips"), BoostedRegression(rounds=1)
    )
    assert 0.7 * label_std < curve.where("split = 'train'").first().rmse < label_std


def test_exported_trees_score_trips_without_the_library(spark, odd_dir, tmp_path):
    learner = BoostedRegression(rounds=4, min_loss_reduction=1)
    export = fares.export_trees(read_table(spark, odd_dir, "trips"), tmp_path, learner)
    examples = trips.assemble_features(spark, odd_dir).toPandas()
    trees = export.trees.collect()
    train, test = (examples[examples.split == split] for split in ("train", "test"))

    def predict_tree(tree, features):
        idx = 0
        while tree.feature_name[idx]:
            is_above = (
                features[FARE_FEATURES.index(tree.feature_name[idx])]
                > tree.threshold[idx]
            )
            idx = tree.node_id.index(2 * tree.node_id[idx] + is_above)
        return tree.leaf_value[idx]

    for tree in trees:
        assert (tree.train_rows, tree.base_fare) == (
            len(train),
            pytest.approx(train.label.mean()),
        )
        assert tree.sample_rows[0] == pytest.approx(0.6 * len(train), rel=0.08)
        assert tree.node_id == sorted(tree.node_id) and tree.node_id[-1] < 2**9
        assert all(gain is None or gain >= 1 for gain in tree.loss_reduction)
    assert len({tree.sample_rows[0] for tree in trees}) > 1
    predicted = [
        trees[0].base_fare + sum(predict_tree(tree, row) for tree in trees)
        for row in test.features
    ]
    assert export.rmse == pytest.approx(
        math.sqrt(((test.label - predicted) ** 2).mean())
    )


def test_forest_grows_to_depth_16(spark, data_dir):
    levels = (
        trips.fare_forest_by_depth(spark, data_dir)
        .toPandas()
        .set_index("depth")
        .sort_index()
    )
    total = len(run_sql(trips_sql.FILTER_OUTLIERS, data_dir)[1])
    assert list(levels.index) == list(range(17))
    assert set(zip(levels.train_rows, levels.test_rows)) == {
        (total * 3 // 4, total - total * 3 // 4)
    }
    assert [40, *(2 * (levels.nodes - levels.leaves))] == [*levels.nodes, 0]
    assert levels.nodes[16] > 0 and levels.train_r2[16] > levels.train_r2[8]
    assert levels.test_r2[16] > 0.6 and abs(levels.train_r2[0]) < 0.01


@pytest.mark.parametrize(
    ("query", "width"),
    [
        (trips.fare_forest, 15),
        (trips.fare_boosted, 8),
        (trips.fare_boosted_holdout, 7),
        (trips.fare_batch_predict, 5),
        (trips.fare_learning_curve, 4),
        (trips.fare_tree_export, 10),
        (trips.fare_forest_by_depth, 7),
        (streams.fare_scoring_stream, 4),
        (loans.loan_default_model, 5),
        (network.device_model_selection, 8),
        (network.device_roc_curves, 10),
    ],
)
def test_empty_tables_return_empty_result(spark, odd_dir, tmp_path, query, width):
    for table_path in Path(odd_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tmp_path / table_path.name
        )
    result = query(spark, str(tmp_path))
    assert (len(result.columns), result.count()) == (width, 0)


def test_saved_fare_models_score_files_and_streams(spark, odd_dir):
    batch_df = trips.fare_batch_predict(spark, odd_dir)
    valid_sql = f"FROM ({files_sql.TRIP_CONFORMED_SCAN}) WHERE {trips_sql.IS_VALID}"
    assert_columns_match(
        batch_df,
        batch_df.columns[:-1],
        f"{valid_sql} AND pickup_datetime IS NOT NULL",
        odd_dir,
    )
    stream_df = streams.fare_scoring_stream(spark, odd_dir)
    holdout_sql = f"{trips_sql.FILTER_OUTLIERS} AND day(pickup_datetime) >= 25"
    assert_columns_match(stream_df, ["trip_id", "fare_amount"], holdout_sql, odd_dir)
    for scored in (batch_df.toPandas(), stream_df.toPandas()):
        assert rmse(scored) < 0.5 * scored.fare_amount.std()


def test_quantile_edges_are_observed_values_within_rank_tolerance(spark, odd_dir):
    features = trips.trip_features_full(spark, odd_dir).toPandas()
    edges = trips.feature_quantile_bins(spark, odd_dir).collect()
    assert len(edges) == 11 * 15
    for name, edge_no, edge, count in edges:
        values = features[name].dropna()
        assert count == len(values)
        assert (values == edge).any()
        assert (
            (values < edge).mean() - 0.002
            <= edge_no / 16
            <= (values <= edge).mean() + 0.002
        )


@pytest.mark.parametrize(
    ("tables", "least_auc"), [("odd_dir", 0.55), ("large_dir", 0.65)]
)
def test_loan_default_model_exceeds_min_auc_on_holdout(
    spark, request, tables, least_auc
):
    input_dir = request.getfixturevalue(tables)
    result = loans.loan_default_model(spark, input_dir)
    assert_columns_match(
        result, result.columns[:3], loans_sql.MODEL_READY_TABLE, input_dir
    )
    scored = result.toPandas()
    assert scored.groupby("loan_id").split.nunique().max() == 1
    assert scored.probability.between(0, 1).all()
    test = scored[scored.split == "test"]
    mean_ranks = test.probability.rank(pct=True).groupby(test.delinquency_12).mean()
    assert 0.5 + mean_ranks[1] - mean_ranks[0] > least_auc


def test_devices_are_classified_from_flow_logs(spark, odd_dir):
    result = network.device_classification(spark, odd_dir)
    hourly_df = device_hours(
        files.flow_log_scan(spark, odd_dir), read_table(spark, odd_dir, "device_labels")
    )
    assert_same_rows(result.select(hourly_df.columns), hourly_df)
    test = result.where("split = 'test'").toPandas()
    error_rate = (test.prediction != test.category_id).mean()
    assert test.error_rate.unique() == pytest.approx([error_rate])
    assert error_rate < (1 - test.category_id.value_counts(normalize=True).max()) / 2


def test_device_learning_curve_ends_below_half_majority_class_error(spark, odd_dir):
    split_rows = network.split_bernoulli(spark, odd_dir).collect()
    majority_class = Counter(
        row.category_id for row in split_rows if row.split == "train"
    ).most_common(1)[0][0]
    curve = network.device_learning_curve(spark, odd_dir).collect()
    assert {row.device_hours for row in curve} == {len(split_rows)}
    assert len(curve) == 40
    for split, count, baseline_error in network.majority_error_rate(
        spark, odd_dir
    ).collect():
        misclassified = [
            row.category_id != majority_class
            for row in split_rows
            if row.split == split
        ]
        assert (count, baseline_error) == (
            len(misclassified),
            pytest.approx(np.mean(misclassified)),
        )
        last_round = max(row for row in curve if row.split == split)
        assert (last_round.round_no, last_round.row_count) == (20, count)
        assert last_round.error_rate < baseline_error / 2


def test_errors_by_bin_width_cover_every_device_bin(spark, odd_dir):
    result = network.device_error_by_bin_width(spark, odd_dir)
    expected_sql = (
        f"FROM ({network_sql.TRAFFIC_BY_BIN_WIDTH}) WHERE bin_seconds >= 3600"
    )
    assert_columns_match(result, result.columns[:3], expected_sql, odd_dir)
    totals = result.toPandas().groupby("bin_seconds").sum()
    assert (totals.errors < 0.38 * totals.test_rows).all()


def test_every_unlabelled_mac_gets_known_category(spark, odd_dir):
    result = network.unlabelled_device_predict(spark, odd_dir)
    expected_sql = f"""
        SELECT mac, count(DISTINCT floor(ts / 3600)) AS device_hours,
               sum(coalesce(pkts, 0)) AS pkts, sum(coalesce(ip_bytes, 0)) AS ip_bytes
        FROM ({network_sql.EXPLODE_ROLES})
        WHERE category_id IS NULL AND mac <> '-' AND isfinite(ts) GROUP BY mac"""
    assert_columns_match(result, result.columns[:4], expected_sql, odd_dir)
    category_ids = {
        row.category_id for row in read_table(spark, odd_dir, "device_labels").collect()
    } - {None}
    for row in result.collect():
        assert row.predicted_category_id in category_ids
        assert row.device_hours / len(category_ids) <= row.votes <= row.device_hours


def test_predictions_for_uppercase_macs_mostly_match_labels(spark, large_dir):
    labels = read_table(spark, large_dir, "device_labels").where("mac != lower(mac)")
    true_labels = labels.selectExpr("lower(mac) AS mac", "category_id").dropna()
    predictions = (
        network.unlabelled_device_predict(spark, large_dir)
        .join(true_labels, "mac")
        .toPandas()
    )
    assert len(predictions) >= 10
    assert (predictions.predicted_category_id == predictions.category_id).mean() > 0.5


def test_cross_validation_groups_folds_by_device_and_saves_best_model(
    spark, odd_dir, tmp_path
):
    flows, labels = (
        read_table(spark, odd_dir, name) for name in ("flows", "device_labels")
    )
    cv_results = classifier.select_model(
        flows, labels, tmp_path, depths=(4, 1)
    ).toPandas()
    hourly_df = device_hours(flows, labels)
    devices = [
        mac
        for _, mac in sorted(
            hourly_df.select("category_id", "mac").distinct().collect()
        )
    ]
    is_test = hourly_df.mac.isin(devices[1::3])
    model = SoftmaxBoosting(20, 4, 0.3).fit(
        hourly_df.where(~is_test), "category_id", classifier.FEATURES
    )
    test = model.predict(hourly_df.where(is_test)).toPandas()
    second_fold = cv_results.set_index(
        ["max_depth", "learning_rate_percent", "fold"]
    ).loc[4, 30, 2]
    assert (
        second_fold.test_rows == len(test) == hourly_df.count() - second_fold.train_rows
    )
    assert second_fold.errors == (test.prediction != test.category_id).sum()
    best = cv_results[cv_results.is_best]
    assert (len(cv_results), len(best)) == (12, 3)
    assert (
        set(best.cv_error)
        == {best.errors.sum() / best.test_rows.sum()}
        == {cv_results.cv_error.min()}
    )
    assert (
        cv_results.cv_error.min()
        < (1 - test.category_id.value_counts(normalize=True).max()) / 2
    )
    assert (
        len(SoftmaxModel.load(spark, tmp_path).rounds[0].levels)
        == best.max_depth.iloc[0]
        == 4
    )
    assert classifier.select_model(
        flows, labels.where(labels.mac.isin(devices[:2])), tmp_path
    ).isEmpty()


def test_every_device_hour_has_a_point_on_each_roc_curve(spark, odd_dir):
    points = network.device_roc_curves(spark, odd_dir).toPandas()
    per_hour = points.groupby(["mac", "hour_time_bin"])
    assert len(per_hour) == len(run_sql(network_sql.DEVICE_HOURLY_TRAFFIC, odd_dir)[1])
    assert (
        np.allclose(per_hour.probability.sum(), 1)
        and (per_hour.is_positive.sum() == 1).all()
    )
    # Category 77 is synthetic and has too few device-hours to train on.
    assert points[(points.split == "test") & (points.class_id != 77)].auc.mean() > 0.9


def test_peer_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    flows = spark.range(60_000).selectExpr(
        "IF(id < 50, 'quiet', 'busy') AS orig_l2_addr",
        "IF(id = 0, '', string(id)) AS id_resp_h",
        "IF(id % 2 = 0, '-', 'gateway') AS resp_l2_addr",
        "IF(id % 3 = 0, '-', NULL) AS id_orig_h",
    )
    counts = {
        row.mac: row.approx_peers for row in estimate_distinct_peers(flows).collect()
    }
    assert counts == {
        "quiet": 50,
        "gateway": 0,
        "busy": pytest.approx(59_950, rel=0.05),
    }
    for variant_df in (flows.coalesce(1), flows.union(flows).repartition(3)):
        assert {
            row.mac: row.approx_peers
            for row in estimate_distinct_peers(variant_df).collect()
        } == counts


def test_rule_schema_scan_materializes_when_column_names_differ_in_case(spark, odd_dir):
    known_df = files.flow_log_scan(spark, odd_dir)
    full_df = files.csv_rule_schema_scan(spark, odd_dir)
    assert set(full_df.columns) - set(known_df.columns) == {"VLAN_2"}
    assert_same_rows(materialize(full_df).select(known_df.columns), known_df)


def test_inferred_schema_scan_preserves_all_values(spark, data_dir):
    lines = read_table(spark, data_dir, "trip_file_lines").collect()
    headers = {
        line.file_path: line.line_text.split(",") for line in lines if line.line_no == 1
    }
    scanned = files.csv_inferred_scan(spark, data_dir)
    parsers = {"bigint": int, "double": float, "timestamp_ntz": datetime.fromisoformat}

    def parse_field(field, dtype):
        if dtype == "string":
            return field or None
        return None if field.strip() in ("", "NaN") else parsers[dtype](field.strip())

    expected = []
    for line in lines:
        header, fields = headers[line.file_path], line.line_text.split(",")
        if fields != header and len(fields) == len(header):
            record = {
                name.strip().lower(): field for name, field in zip(header, fields)
            }
            expected.append(
                [
                    parse_field(record.get(name, ""), dtype)
                    for name, dtype in scanned.dtypes
                ]
            )
    assert_same_rows(scanned, expected)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (trips.random_forest_regression, trips_sql.FILTER_OUTLIERS),
        (trips.boosted_regression, trips_sql.DATED_TRIPS),
    ],
    ids=["forest", "boosted"],
)
def test_fare_models_beat_baseline_on_stored_trips(spark, odd_dir, query, rows):
    result = query(spark, odd_dir)
    assert_columns_match(result, ["trip_id", "fare_amount"], rows, odd_dir)
    # Exclude synthetic trips (negative IDs), whose fares are unpredictable.
    test = result.where("split = 'test' AND trip_id > 0").toPandas()
    assert rmse(test) < 0.5 * test.fare_amount.std()


def test_acquisition_upsert_updates_restated_loans_and_deduplicates(spark, data_dir):
    def create_df(table_name, rows):
        return spark.createDataFrame(
            rows, read_table(spark, data_dir, table_name).schema
        )

    existing = create_df(
        "loan_acquisition",
        [{"loan_id": i, "orig_upb": 100, "dti": 1.0} for i in (1, 2)],
    )
    updates = create_df(
        "loan_acquisition",
        [{"loan_id": 2, "orig_upb": 7}] * 2 + [{"loan_id": 2}, {"dti": 1.0}],
    )
    reports = create_df(
        "loan_performance", [report(i, date(2000, 1, 1), 0, 5.0) for i in (1, 2, 3)]
    )
    training_df = build_training_table(
        reports, upsert_acquisitions(existing, updates)
    ).rows
    assert_same_rows(
        training_df.select("loan_id", "orig_upb"), [(1, 100), (2, 7), (3, -1)]
    )


def test_exact_split_is_unbiased_across_trip_id_ranges(spark, odd_dir):
    splits = trips.split_exact(spark, odd_dir).toPandas()
    is_train = splits.split == "train"
    assert set(splits.train_rows) == {is_train.sum()} == {len(splits) * 3 // 4}
    groups = is_train.groupby(splits.trip_id // 500)
    assert (
        (groups.sum() - 0.75 * groups.size()).abs() <= 2.5 * np.sqrt(groups.size()) + 1
    ).all()


def test_every_stored_device_hour_gets_a_prediction(spark, odd_dir):
    result = network.softmax_boosting(spark, odd_dir)
    assert_matches_sql(
        result.drop("split", "prediction"), network_sql.DEVICE_HOURLY_TRAFFIC, odd_dir
    )
    scored = result.toPandas()
    assert scored.groupby(["pkts", "ip_bytes"]).prediction.nunique().max() == 1
    test = scored[scored.split == "test"]
    assert (test.prediction != test.category_id).mean() < 0.25
