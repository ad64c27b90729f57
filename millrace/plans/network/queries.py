"""Network jobs and reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.ml import metrics
from millrace.operators.split import get_training_rows
from millrace.plans.network import captures, classifier, endpoints, traffic
from millrace.plans.network.endpoints import CATEGORY_COL
from millrace.plans.network.traffic import DEVICE_HOUR_KEY
from millrace.sources.pcap import read_frames
from millrace.sources.tables import read_line_table, read_table
from millrace.storage.scratch import materialize, scratch_path


def label_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flow with the device labels of both endpoints."""
    return endpoints.label_flow_endpoints(*_read_flows_and_labels(spark, data_dir))


def explode_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each flow into an originator row and a responder row."""
    return endpoints.build_endpoints(*_read_flows_and_labels(spark, data_dir))


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop endpoint rows without a category and fill missing names."""
    return endpoints.build_categorized_endpoints(
        *_read_flows_and_labels(spark, data_dir)
    )


def endpoint_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per endpoint column at each cleaning stage."""
    return endpoints.profile_endpoints(*_read_flows_and_labels(spark, data_dir))


def device_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes and packets per labelled device and hour."""
    return traffic.device_hours(*_read_flows_and_labels(spark, data_dir))


def traffic_by_bin_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic per category at bin widths from one minute to one day."""
    return traffic.compare_bin_widths(*_read_flows_and_labels(spark, data_dir))


def category_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device counts and traffic totals per category."""
    return traffic.profile_categories(*_read_flows_and_labels(spark, data_dir))


def device_distinct_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct peer hosts per MAC address."""
    return traffic.estimate_distinct_peers(read_table(spark, data_dir, "flows"))


def device_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored device-hours after a run limited to half the late logs and a run over all."""
    flows, labels = _read_flows_and_labels(spark, data_dir)
    logs = read_line_table(spark, data_dir, "flow_file_lines")
    table = traffic.device_hour_table(spark, scratch_path(spark, "device-hours"))
    table.replace(traffic.device_hours(flows, labels))
    traffic.ingest_flow_logs(table, logs, labels, max_files=logs.paths.count() // 2)
    traffic.ingest_flow_logs(table, logs, labels)
    return table.read()


def split_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign device-hours to a 70/30 train/test split that is stable as the data grows."""
    examples = classifier.build_device_examples(
        *_read_flows_and_labels(spark, data_dir)
    )
    return examples.select(*DEVICE_HOUR_KEY, CATEGORY_COL, "split")


def majority_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline error rate per split by always predicting the training set's majority class."""
    examples = materialize(
        split_bernoulli(spark, data_dir).select(CATEGORY_COL, "split")
    )
    majority_class = (
        get_training_rows(examples)
        .agg(F.mode(CATEGORY_COL, deterministic=True))
        .scalar()
    )
    return (
        examples.withColumn("prediction", majority_class)
        .groupBy("split")
        .agg(
            F.count("*").alias("row_count"),
            metrics.error_rate(CATEGORY_COL).alias("error_rate"),
        )
    )


def softmax_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored flows and predict the category of every device-hour."""
    model, examples = classifier.fit_classifier(
        *_read_flows_and_labels(spark, data_dir)
    )
    return model.predict(examples)


def device_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw logs and return each device-hour's predicted category with the test error rate."""
    logs = read_line_table(spark, data_dir, "flow_file_lines")
    result = classifier.run_device_classification(
        spark, logs, _read_labels(spark, data_dir)
    )
    return result.scored.withColumn(
        "error_rate", F.lit(result.error_rate).cast("double")
    )


def device_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's training and test error after every boosting round."""
    curve = classifier.compute_error_curve(
        *classifier.fit_classifier(*_read_flows_and_labels(spark, data_dir))
    )
    total_rows = (
        F.sum("row_count").over(Window.partitionBy("round_no")).alias("device_hours")
    )
    return curve.select(
        "round_no", "split", total_rows, "row_count", "errors", "error_rate"
    )


def device_error_by_bin_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error per category with traffic aggregated into 1-, 6- and 24-hour bins."""
    return classifier.compute_errors_by_bin_width(
        *_read_flows_and_labels(spark, data_dir)
    )


def device_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors on held-out devices for each depth and learning rate; refit and save the best model."""
    return classifier.select_model(
        *_read_flows_and_labels(spark, data_dir), scratch_path(spark, "device-model")
    )


def device_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's exact ROC curve, precision and AUC per category and split."""
    return classifier.compute_roc_curves(*_read_flows_and_labels(spark, data_dir))


def unlabelled_device_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each uncategorized MAC address."""
    return classifier.suggest_categories(*_read_flows_and_labels(spark, data_dir))


def pcap_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the captures to a packet table and return the decoded headers."""
    files = read_table(spark, data_dir, "packet_captures")
    return captures.export_packets(
        spark, files, scratch_path(spark, "packets")
    ).packets.drop("payload")


def capture_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly device traffic directly from the packet captures."""
    return captures.aggregate_hourly_sender_traffic(
        _read_capture_frames(spark, data_dir), _read_labels(spark, data_dir)
    )


def capture_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each capture's packets into bidirectional TCP and UDP conversations."""
    return captures.aggregate_conversations(_read_capture_frames(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_labels")


def _read_flows_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flows"), _read_labels(spark, data_dir)


def _read_capture_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frames(read_table(spark, data_dir, "packet_captures"))
