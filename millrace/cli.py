"""Run a job on a directory of input files. Progress is logged, and the job's report is printed as JSON."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import all_queries
from millrace.ml.forest import RandomForest
from millrace.plans.clusters.matrix import run_matrix_clustering
from millrace.plans.loans.training import run_loan_etl
from millrace.plans.loans.upkeep import LabelTable, ReportTable
from millrace.plans.network.captures import export_packets
from millrace.plans.network.classifier import run_device_classification
from millrace.plans.network.traffic import ingest_flow_logs, device_hour_table
from millrace.plans.trips import fares
from millrace.plans.trips.archive import TripArchive
from millrace.plans.trips.export import run_trip_etl
from millrace.session import build_session
from millrace.sources.loans import read_performance
from millrace.sources.network import load_device_labels
from millrace.sources.text import TextFiles, stream_lines
from millrace.sources.validation import SEPARATORS, quarantine_lines
from millrace.storage.commits import CommitLog, publish_table, resolve_published_path
from millrace.streaming.jobs import featurize_trips

MAX_REPORT_ROWS = 1000


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


_ARGUMENTS = {
    "data": {"help": "folder of input files"},
    "output": {"help": "folder at which the result is published"},
    "table": {"help": "folder of the stored table"},
    "labels": {
        "help": "the device list: a CSV file, or a table if the path ends in .parquet"
    },
    "model": {"help": "folder of a saved model"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "a name that 'queries' lists",
    },
    "tables": {"help": "folder of NAME.parquet tables"},
    "dataset": {"choices": list(SEPARATORS), "help": "the layout of the files"},
    "--output": {"help": "folder at which to publish the scored rows"},
    "--model": {"help": "folder at which to save the model"},
    "--rejected": {"help": "folder at which to publish the list of rejected files"},
    "--depth": {
        "type": int,
        "default": RandomForest.depth,
        "help": "levels of each tree",
    },
    "--months": {
        "type": _month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "files to read",
    },
    "--year": {"type": int, "help": "read only the files of this year"},
    "--quarter": {
        "type": int,
        "help": "read only the files of this quarter of the year",
    },
    "--seller-names": {
        "help": "the seller lookup: a pipe-separated file or a .parquet table"
    },
    "--keep-seller": {
        "action": "store_true",
        "help": "keep the canonical seller as a feature",
    },
    "--no-header": {
        "dest": "header",
        "action": "store_false",
        "help": "line 1 is data",
    },
    "--columns": {
        "type": int,
        "help": "matrix width (default: counted from the headers)",
    },
    "--radius": {
        "type": float,
        "default": 3.0,
        "help": "largest distance between neighbors",
    },
    "--min-samples": {
        "type": int,
        "default": 2,
        "help": "neighbors of a core point, with itself",
    },
    "--max-files": {"type": int, "help": "stop after this many new files"},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--legacy-weekday": {
        "action": "store_true",
        "help": "use the weekday of older features",
    },
    "--no-money-features": {
        "dest": "money_features",
        "action": "store_false",
        "help": "leave out extra, tip and total, which reveal the fare",
    },
}

_COMMANDS: list[tuple[Callable[..., dict], Sequence[str]]] = []


def _register_command(*arguments: str) -> Callable:
    def register(job: Callable[..., dict]) -> Callable[..., dict]:
        _COMMANDS.append((job, arguments))
        return job

    return register


@_register_command(
    "data",
    "output",
    "--year",
    "--quarter",
    "--seller-names",
    "--keep-seller",
    "--no-header",
)
def loan_etl(
    spark: SparkSession, output: str, seller_names: str | None, **options
) -> dict:
    """Build a numeric training table with a twelve-month label from quarterly loan files."""
    table = run_loan_etl(
        spark,
        output=output,
        seller_names=_resolve_lookup(spark, seller_names),
        **options,
    )
    return {
        "rows": table.rows.count(),
        "features": table.features,
        "folder": resolve_published_path(spark, output),
    }


@_register_command("data", "table", "--year", "--quarter")
def loan_merge(spark: SparkSession, data: str, table: str, **period) -> dict:
    """Upsert incoming loan reports into the report table, replacing restated months."""
    incoming_df = read_performance(TextFiles.from_folder(spark, data), **period)
    return asdict(ReportTable(spark, table).merge(incoming_df))


@_register_command("data", "table", "--year", "--quarter")
def loan_labels(spark: SparkSession, data: str, table: str, **period) -> dict:
    """Refresh the stored labels for loans with incoming reports."""
    labels = LabelTable(spark, table)
    labels.refresh(read_performance(TextFiles.from_folder(spark, data), **period))
    return dict(labels.read().groupBy("change_kind").count().collect())


@_register_command("data", "output", "--columns", "--radius", "--min-samples")
def matrix_clustering(spark: SparkSession, output: str, **options) -> dict:
    """Run density-based clustering on a comma-separated numeric matrix."""
    result = run_matrix_clustering(spark, output=output, **options)
    return _build_report(result, "points", "lines_left_out") | {
        "folder": resolve_published_path(spark, output)
    }


@_register_command("data", "output", "--months")
def trip_etl(spark: SparkSession, output: str, **options) -> dict:
    """Clean monthly trip files and export their features as CSV."""
    result = run_trip_etl(spark, output=output, **options)
    return _build_report(result, "rows_read", "rows_kept") | {
        "folder": resolve_published_path(spark, output)
    }


@_register_command("data", "output", "--interval")
def trip_stream(
    spark: SparkSession, data: str, output: str, interval: str | None
) -> dict:
    """Stream incoming trip files and append their features to a Parquet directory."""
    featurize_trips(stream_lines(spark, data), output, interval).awaitTermination()
    return {"folder": output}


@_register_command("data", "table", "--max-files")
def trip_archive(
    spark: SparkSession, data: str, table: str, max_files: int | None
) -> dict:
    """Load new trip files into a table partitioned by pickup month."""
    archive = TripArchive(spark, table)
    archive.load(data, max_files)
    return dict(archive.files().groupBy("status").count().collect())


@_register_command("data", "--depth", "--output", "--model")
def fare_forest(
    spark: SparkSession, data: str, depth: int, output: str | None, model: str | None
) -> dict:
    """Train and evaluate a random forest on the output of trip-etl."""
    return _build_fare_report(
        spark,
        fares.run_fare_forest(spark, data, RandomForest(depth=depth)),
        output,
        model,
    )


@_register_command(
    "data", "--months", "--no-money-features", "--legacy-weekday", "--output", "--model"
)
def fare_boosted(
    spark: SparkSession, output: str | None, model: str | None, **options
) -> dict:
    """Report hourly mean fares, and train and evaluate boosted trees on a random split."""
    return _build_fare_report(
        spark, fares.run_fare_boosted(spark, **options), output, model
    )


@_register_command(
    "data", "--months", "--legacy-weekday", "--output", "--model", "--rejected"
)
def fare_holdout(
    spark: SparkSession, output: str | None, model: str | None, **options
) -> dict:
    """Train boosted trees on the early days of each month and evaluate on the held-out later days."""
    return _build_fare_report(
        spark, fares.run_fare_holdout(spark, **options), output, model
    )


@_register_command("data", "model", "output", "--months")
def fare_score(spark: SparkSession, data: str, model: str, output: str, months) -> dict:
    """Score trip files with a saved fare model."""
    scored_df = fares.score_trip_files(spark, data, model, output, months)
    return {"rows": scored_df.count(), "folder": resolve_published_path(spark, output)}


@_register_command("data", "labels", "--output", "--model")
def device_classification(
    spark: SparkSession, data: str, labels: str, output: str | None, model: str | None
) -> dict:
    """Train a device category classifier on connection logs and report the test error."""
    result = run_device_classification(spark, data, _resolve_lookup(spark, labels))
    _save_outputs(spark, result, output, model)
    summary_fields = "categories", "train_rows", "test_rows"
    return _build_report(
        result, *summary_fields, "error_rate", "null_profile", "learning_curve"
    )


@_register_command("data", "labels", "table", "--max-files")
def device_hours(
    spark: SparkSession, data: str, labels: str, table: str, max_files
) -> dict:
    """Ingest new connection logs into the hourly device traffic table."""
    traffic_table = device_hour_table(spark, table)
    ingest_flow_logs(
        traffic_table,
        data,
        load_device_labels(spark, _resolve_lookup(spark, labels)),
        max_files,
    )
    return {"files_applied": traffic_table.ledger().count()}


@_register_command("data", "output")
def packets(spark: SparkSession, data: str, output: str) -> dict:
    """Decode packet captures into a table of frames with their payloads."""
    result = export_packets(spark, data, output)
    summary = {
        "frames": result.packets.count(),
        "folder": resolve_published_path(spark, output),
    }
    return summary | _build_report(result, "problems")


@_register_command("dataset", "data", "output")
def quarantine(spark: SparkSession, dataset: str, data: str, output: str) -> dict:
    """Quarantine lines that do not match their schema, and count them per file."""
    result = quarantine_lines({dataset: TextFiles.from_folder(spark, data)}, output)
    return _build_report(result, "counts") | {
        "folder": resolve_published_path(spark, output)
    }


@_register_command()
def queries(spark: SparkSession) -> dict:
    """List the queries that can be run on a directory of Parquet tables."""
    return {name: function.__doc__ for name, function in all_queries().items()}


@_register_command("name", "tables", "output")
def query(spark: SparkSession, name: str, tables: str, output: str) -> dict:
    """Run a named query and publish its result as Parquet."""
    result_df = publish_table(all_queries()[name](spark, tables), output)
    return {
        "rows": result_df.count(),
        "columns": result_df.columns,
        "folder": resolve_published_path(spark, output),
    }


@_register_command("output")
def folders(spark: SparkSession, output: str) -> dict:
    """List the current and unreferenced directories of an output or table."""
    commit_log = CommitLog(spark, output)
    current_paths = [
        f"{commit_log.root}/{folder}" for folder in commit_log.latest().folders
    ]
    return {"current": current_paths, "unused": commit_log.unused_folders()}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, arguments in _COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    print(
        json.dumps(
            job(build_session(f"millrace {job.__name__}"), **options), default=str
        )
    )


def _resolve_lookup(spark: SparkSession, path: str | None) -> DataFrame | str | None:
    return (
        spark.read.parquet(path)
        if path and path.rstrip("/").endswith(".parquet")
        else path
    )


def _save_outputs(
    spark: SparkSession, result, output: str | None, model: str | None
) -> None:
    if output:
        publish_table(result.scored, output)
    if model:
        result.model.save(spark, model)


def _build_fare_report(
    spark: SparkSession, result, output: str | None, model: str | None
) -> dict:
    _save_outputs(spark, result, output, model)
    optional_fields = (
        "rows_read",
        "rows_kept",
        "hourly_fares",
        "rejected_files",
        "rejected_folder",
    )
    populated_fields = (
        name for name in optional_fields if getattr(result, name) is not None
    )
    return _build_report(
        result, "train_rows", "test_rows", "rmse", "r2", *populated_fields
    )


def _build_report(result, *field_names: str) -> dict:
    """Return the named fields of a job's result. Large DataFrames, which are also published, are truncated."""
    report = {}
    for name in field_names:
        report[name] = value = getattr(result, name)
        if isinstance(value, DataFrame):
            rows = value.take(MAX_REPORT_ROWS + 1)
            report[name] = [row.asDict() for row in rows[:MAX_REPORT_ROWS]]
            if len(rows) > MAX_REPORT_ROWS:
                report[f"{name}_cut_at"] = MAX_REPORT_ROWS
    return report
