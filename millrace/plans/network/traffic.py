"""Aggregate traffic by device and time bin.

Flows are pre-aggregated by MAC address before the join with device labels. This keeps high-traffic
devices from skewing the join and does not require the label table to be small.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import finite_or_null, floor_divide, time_bin
from millrace.operators.reshape import explode_roles
from millrace.plans.network.endpoints import (
    CATEGORY_COL,
    COUNTERS,
    UNSET_MARKER,
    explode_endpoints,
)
from millrace.sources.network import read_flow_logs
from millrace.sources.text import Source, open_files
from millrace.storage.table import StoredTable

HOUR_COL = "hour_time_bin"
DEVICE_HOUR_KEY = ("mac", HOUR_COL)


def get_categorized_devices(labels: DataFrame) -> DataFrame:
    """Return ``mac`` and ``category_id`` for the devices that have a category."""
    return labels.where(F.col(CATEGORY_COL).isNotNull()).select("mac", CATEGORY_COL)


def counter_sums(columns: Sequence[str] = COUNTERS) -> dict[str, Column]:
    """Build a sum expression for each counter column, defaulting to 0 if all values are null."""
    return {name: F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns}


def aggregate_hourly_traffic(flows: DataFrame) -> DataFrame:
    """Sum the counters of both endpoints by MAC address and hour. Each flow is assigned to its start hour."""
    binned_flows = flows.withColumn(HOUR_COL, time_bin("ts")).where(
        F.col(HOUR_COL).isNotNull()
    )
    return (
        explode_endpoints(binned_flows)
        .groupBy(*DEVICE_HOUR_KEY)
        .agg(*counter_sums().values())
    )


def with_category(hourly_traffic: DataFrame, labels: DataFrame) -> DataFrame:
    """Join categories to the output of :func:`aggregate_hourly_traffic`, dropping uncategorized devices."""
    return hourly_traffic.join(get_categorized_devices(labels), "mac").select(
        *DEVICE_HOUR_KEY, CATEGORY_COL, *COUNTERS
    )


def device_hours(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum bytes and packets per labelled device and hour."""
    return with_category(aggregate_hourly_traffic(flows), labels)


def explode_bin_widths(
    df: DataFrame, bin_column: str, base_width: int, widths: Sequence[int]
) -> DataFrame:
    """Explode each row over ``widths``, adding ``bin_seconds`` and rescaling the bin index to that width."""
    if any(width < 1 or width % base_width for width in widths):
        raise ValueError(
            f"bin widths must be positive multiples of {base_width} seconds"
        )
    scale_factor = (F.col("bin_seconds") / base_width).cast("bigint")
    exploded = df.withColumn("bin_seconds", F.explode(F.lit(list(widths))))
    return exploded.withColumn(bin_column, floor_divide(bin_column, scale_factor))


def compare_bin_widths(
    flows: DataFrame,
    labels: DataFrame,
    widths: Sequence[int] = (60, 900, 3600, 21600, 86400),
) -> DataFrame:
    """Compute connections, volume and duration per device and bin, then average by width and category.

    Flows are scanned once and aggregated at the finest granularity. The result is repartitioned by device
    and time span (the LCM of the widths), so all wider bins roll up without another shuffle.
    """
    base_width = math.gcd(*widths)
    duration = finite_or_null("duration")
    binned_flows = flows.withColumn("bin", time_bin("ts", base_width)).where(
        F.col("bin").isNotNull()
    )
    base_bins = (
        explode_endpoints(binned_flows)
        .groupBy("mac", "bin")
        .agg(
            F.count("*").alias("connections"),
            *counter_sums(("pkts", "ip_bytes")).values(),
            F.sum(duration).alias("seconds"),
            F.count(duration).alias("timed"),
        )
        .join(get_categorized_devices(labels), "mac")
    )
    span_index = floor_divide("bin", math.lcm(*widths) // base_width)
    return (
        explode_bin_widths(
            base_bins.withColumn("span", span_index).repartition("mac", "span"),
            "bin",
            base_width,
            widths,
        )
        .groupBy("mac", "span", CATEGORY_COL, "bin_seconds", "bin")
        .agg(
            *counter_sums(
                ("connections", "pkts", "ip_bytes", "seconds", "timed")
            ).values()
        )
        .groupBy("bin_seconds", CATEGORY_COL)
        .agg(
            F.count("*").alias("device_bins"),
            F.avg("connections").alias("mean_connections"),
            F.max("connections").alias("max_connections"),
            F.avg("pkts").alias("mean_pkts"),
            F.avg("ip_bytes").alias("mean_ip_bytes"),
            F.avg(F.try_divide("seconds", "timed")).alias("mean_duration"),
        )
    )


def profile_categories(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return device counts and traffic totals per category in ``labels``, including those with no traffic."""
    devices = get_categorized_devices(labels)
    device_totals = (
        explode_endpoints(flows)
        .groupBy("mac")
        .agg(
            F.count("*").alias("endpoints"),
            *counter_sums(("pkts", "ip_bytes")).values(),
        )
    )
    num_categories = devices.agg(F.count_distinct(CATEGORY_COL)).scalar()
    return (
        devices.join(device_totals, "mac", "left")
        .groupBy(CATEGORY_COL)
        .agg(
            F.count("*").alias("listed_devices"),
            F.count("endpoints").alias("active_devices"),
            *counter_sums(("endpoints", "pkts", "ip_bytes")).values(),
        )
        .withColumn("num_categories", num_categories)
    )


def estimate_distinct_peers(flows: DataFrame, log_sketch_size: int = 12) -> DataFrame:
    """Estimate the number of distinct peer hosts per MAC address.

    By default, a theta sketch keeps the 4,096 smallest hashes per address. The count is exact up to
    that many peers; above that, its standard error is 1.6 percent, regardless of row order.
    """
    roles = {
        "orig": {"mac": "orig_l2_addr", "peer": "id_resp_h"},
        "resp": {"mac": "resp_l2_addr", "peer": "id_orig_h"},
    }
    peer_hash = F.when(F.col("peer") != UNSET_MARKER, F.xxhash64("peer"))
    approx_peers = F.theta_sketch_estimate(
        F.theta_sketch_agg(peer_hash, log_sketch_size)
    )
    return (
        explode_roles(flows, roles, "side")
        .where(F.col("mac") != UNSET_MARKER)
        .groupBy("mac")
        .agg(F.count("*").alias("endpoints"), approx_peers.alias("approx_peers"))
    )


def device_hour_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores the output of :func:`device_hours`."""
    return StoredTable(spark, path, key=DEVICE_HOUR_KEY, sort_by=HOUR_COL)


def device_hour_merge_exprs() -> dict[str, Column]:
    """Return the expressions that merge partial aggregates for the same device-hour."""
    return {CATEGORY_COL: F.max(CATEGORY_COL), **counter_sums()}


def ingest_flow_logs(
    table: StoredTable, logs: Source, labels: DataFrame, max_files: int | None = None
) -> None:
    """Merge unprocessed log files, up to ``max_files`` if set, into the aggregates in ``table``.

    The aggregates and their source file names are committed atomically, so no file is counted twice.
    """
    files = open_files(labels.sparkSession, logs)
    for batch in files.new_batches(table.ledger(), max_files):
        ledger_entries = batch.paths.withColumn("status", F.lit("applied"))
        table.fold(
            device_hours(read_flow_logs(batch), labels),
            device_hour_merge_exprs(),
            ledger_entries,
        )
