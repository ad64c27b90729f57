"""Readers for tab-separated connection logs and the CSV list of known devices."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import disambiguate_names
from millrace.functions.parsing import ISO_DATE_FORMAT
from millrace.sources.delimited import (
    collect_column_names,
    parse_header_layouts,
    read_by_layout,
    infer_schema_from_names,
)
from millrace.sources.text import TextFiles
from millrace.storage.scratch import materialize

# The columns of a connection log, and which of them are doubles and strings.
FLOW_COLUMNS = (
    "ts",
    "uid",
    "id_orig_h",
    "id_orig_p",
    "id_resp_h",
    "id_resp_p",
    "proto",
    "service",
    "duration",
    "orig_bytes",
    "resp_bytes",
    "conn_state",
    "local_orig",
    "local_resp",
    "missed_bytes",
    "history",
    "orig_pkts",
    "orig_ip_bytes",
    "resp_pkts",
    "resp_ip_bytes",
    "tunnel_parents",
    "orig_l2_addr",
    "resp_l2_addr",
    "vlan",
    "log_date",
)
FLOW_DOUBLE_COLUMNS = ("ts", "duration")
FLOW_STRING_COLUMNS = (
    "uid",
    "id_orig_h",
    "id_resp_h",
    "proto",
    "service",
    "conn_state",
    "local_orig",
    "local_resp",
    "history",
    "tunnel_parents",
    "orig_l2_addr",
    "resp_l2_addr",
)

# The columns of the device list; all but the last are strings.
DEVICE_COLUMNS = ("mac", "device", "connection", "category", "category_id")


def read_by_header_rule(
    files: TextFiles,
    separator: str,
    doubles: Collection[str] = (),
    strings: Collection[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read each file using its own header, with column types from :func:`infer_schema_from_names`.

    Dots in names become underscores. If ``columns`` is omitted, the union of all columns is returned, and
    names that differ only in case are numbered. Columns missing from a file are null, and lines that start
    with ``#`` are skipped as comments.
    """
    schema = infer_schema_from_names(
        (
            collect_column_names(files, separator, _dots_to_underscores)
            if columns is None
            else columns
        ),
        [name.replace(".", "_") for name in doubles],
        [name.replace(".", "_") for name in strings],
    )
    layouts = parse_header_layouts(files, schema, separator, _dots_to_underscores)
    lines = files.lines.where(~F.col("line_text").startswith("#"))
    output_schema = dict(zip(disambiguate_names(schema), schema.values()))
    return read_by_layout(lines, layouts, output_schema, separator, ISO_DATE_FORMAT)


def read_flow_logs(
    files: TextFiles,
    columns: Sequence[str] | None = FLOW_COLUMNS,
    doubles: Collection[str] = FLOW_DOUBLE_COLUMNS,
    strings: Collection[str] = FLOW_STRING_COLUMNS,
) -> DataFrame:
    """Read one row per connection. The unset marker ``-`` is null in numeric columns and kept in strings."""
    return read_by_header_rule(files, "\t", doubles, strings, columns)


def read_device_labels(files: TextFiles) -> DataFrame:
    """Read the known devices, deduplicated by MAC address.

    The row with the highest category ID is kept for each address, so that accidental
    duplicates in the file cannot fan out traffic rows in a join.
    """
    devices = read_by_header_rule(
        files, ",", strings=DEVICE_COLUMNS[:-1], columns=DEVICE_COLUMNS
    )
    label_struct = F.struct("category_id", "device", "connection", "category")
    return (
        devices.where(F.col("mac").isNotNull())
        .groupBy("mac")
        .agg(F.max(label_struct).alias("entry"))
        .select("mac", "entry.*")
        .select(*DEVICE_COLUMNS)
    )


def load_device_labels(spark: SparkSession, labels: DataFrame | str) -> DataFrame:
    """Load and materialize the device list from a CSV path. A DataFrame is returned unchanged."""
    if isinstance(labels, DataFrame):
        return labels
    return materialize(read_device_labels(TextFiles.from_folder(spark, labels)))


def _dots_to_underscores(name: Column) -> Column:
    return F.translate(name, ".", "_")
