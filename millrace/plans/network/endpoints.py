"""Extract the originator and responder endpoints of network flows and join them to device labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.cleaning import fill_constants
from millrace.operators.joins import lookup_join, natural_left_join, estimate_key_counts
from millrace.operators.profile import aggregate_each, build_missing_predicates
from millrace.operators.reshape import explode_roles

CATEGORY_COL = "category_id"
COUNTERS = ("bytes", "pkts", "ip_bytes")
SIDES = ("orig", "resp")

# Maps each per-side endpoint column to its name template in the flow schema.
_SIDE_COLUMN_TEMPLATES = {"ip": "id_{}_h", "port": "id_{}_p", "mac": "{}_l2_addr"} | {
    name: "{}_" + name for name in COUNTERS
}

# Flow columns required for hourly aggregation and for endpoint rows, respectively.
TRAFFIC_INPUTS = (
    "ts",
    *(f"{side}_{name}" for side in SIDES for name in ("l2_addr", *COUNTERS)),
)
ENDPOINT_INPUTS = (
    "uid",
    "ts",
    "proto",
    "service",
    "duration",
    *(
        template.format(side)
        for side in SIDES
        for template in _SIDE_COLUMN_TEMPLATES.values()
    ),
)

# The columns of an endpoint row, after uid and side.
ENDPOINT_COLUMNS = (
    "ts",
    "ip",
    "port",
    "proto",
    "service",
    "duration",
    "bytes",
    "pkts",
    "ip_bytes",
    "device",
    "mac",
    "category",
    "category_id",
)

# Fill values for missing labels.
LABEL_DEFAULTS = {"device": "none", "category": "none", "category_id": -999}

# Placeholder for an unset field in connection logs.
UNSET_MARKER = "-"


def labels_for_side(labels: DataFrame, side: str) -> DataFrame:
    """Rename the device label columns to match a flow's ``orig`` or ``resp`` side."""
    rename_map = {name: f"{side}_{name}" for name in labels.columns} | {
        "mac": f"{side}_l2_addr"
    }
    return labels.withColumnsRenamed(rename_map)


def label_flow_endpoints(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Enrich each flow with the ``orig_`` and ``resp_`` device, connection, category and category ID."""
    labelled_flows = flows
    for side in SIDES:
        key_counts = estimate_key_counts(flows, [f"{side}_l2_addr"])
        labelled_flows = natural_left_join(
            labelled_flows, labels_for_side(labels, side), key_counts
        )
    return labelled_flows


def explode_endpoints(flows: DataFrame) -> DataFrame:
    """Explode each flow into one row per ``side`` with ``mac``, counters and, if present, ``ip`` and ``port``."""
    available_columns = [
        name
        for name, template in _SIDE_COLUMN_TEMPLATES.items()
        if template.format("orig") in flows.columns
    ]
    roles = {
        side: {
            name: _SIDE_COLUMN_TEMPLATES[name].format(side)
            for name in available_columns
        }
        for side in SIDES
    }
    return explode_roles(flows, roles, "side")


def build_endpoints(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return both endpoints of each flow with their labels. Exploding first requires one join instead of two."""
    return lookup_join(explode_endpoints(flows), labels, ["mac"]).select(
        "uid", "side", *ENDPOINT_COLUMNS
    )


def build_categorized_endpoints(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the endpoints whose device has a category, filling missing names with ``none``."""
    categorized_endpoints = build_endpoints(flows, labels).where(
        F.col(CATEGORY_COL).isNotNull()
    )
    return fill_constants(categorized_endpoints, LABEL_DEFAULTS)


def profile_endpoints(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Count missing values per endpoint column: before filling, after filling, and in the filled labelled rows."""
    endpoints = build_endpoints(flows, labels).select(*ENDPOINT_COLUMNS)
    missing_predicates = build_missing_predicates(endpoints)
    missing_flags = F.struct(
        *(is_missing.alias(name) for name, is_missing in missing_predicates.items())
    )
    filled_endpoints = fill_constants(
        endpoints.withColumn("was_missing", missing_flags), LABEL_DEFAULTS
    )
    is_labelled = ~F.col(f"was_missing.{CATEGORY_COL}")
    total_rows = F.count("*")
    labelled_rows = F.count_if(is_labelled)
    aggregations = {
        name: {
            "total_rows": total_rows,
            "nulls_before": F.count_if(f"was_missing.{name}"),
            "nulls_after": F.count_if(is_missing),
            "labelled_rows": labelled_rows,
            "nulls_labelled": F.count_if(is_missing & is_labelled),
        }
        for name, is_missing in missing_predicates.items()
    }
    return aggregate_each(filled_endpoints, "column_name", aggregations)
