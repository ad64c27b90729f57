"""Packet tables, hourly traffic and conversations from raw captures."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_divide
from millrace.plans.network.endpoints import CATEGORY_COL
from millrace.plans.network.traffic import HOUR_COL, get_categorized_devices
from millrace.sources.pcap import decode_captures, read_capture_folder
from millrace.storage.commits import publishing

_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class PacketExport:
    """The exported frames with their payloads, and the files that could not be fully decoded."""

    packets: DataFrame
    problems: DataFrame


def export_packets(
    spark: SparkSession, captures: DataFrame | str, output_path: str
) -> PacketExport:
    """Decode a DataFrame or directory of capture files once, and publish frames and errors atomically.

    They are written to the ``kind=packets`` and ``kind=problems`` partitions.
    """
    if not isinstance(captures, DataFrame):
        captures = read_capture_folder(spark, captures)
    kind = F.when(F.isnull("problem"), "packets").otherwise("problems")
    decoded = decode_captures(captures, payload=True).withColumn("kind", kind)
    with publishing(spark, output_path) as publish_dir:
        decoded.write.parquet(publish_dir, partitionBy="kind")
    published = spark.read.schema(decoded.schema).parquet(publish_dir)
    return PacketExport(
        published.where("kind = 'packets'").drop("file_path", "problem", "kind"),
        published.where("kind = 'problems'").select(
            "capture_id", "file_path", "problem"
        ),
    )


def aggregate_hourly_sender_traffic(frames: DataFrame, labels: DataFrame) -> DataFrame:
    """Count IP packets and sum their declared bytes per labelled sender and hour."""
    hour = floor_divide("ts_micros", _MICROS_PER_HOUR)
    return (
        frames.groupBy(F.col("src_mac").alias("mac"), hour.alias(HOUR_COL))
        .agg(F.count("ip_bytes").alias("pkts"), F.sum("ip_bytes").alias("ip_bytes"))
        .where(F.col("pkts") > 0)
        .join(get_categorized_devices(labels), "mac")
        .select("mac", HOUR_COL, CATEGORY_COL, "pkts", "ip_bytes")
    )


def aggregate_conversations(frames: DataFrame) -> DataFrame:
    """Aggregate frames by capture, protocol and TCP or UDP endpoint pair; ``orig`` sent the first frame.

    Counters are computed per direction of the sorted endpoint pair, then mapped to ``orig`` and ``resp``.
    This needs a single aggregation and no window, so long conversations are partially aggregated map-side.
    """
    src_endpoint, dst_endpoint = (
        F.struct(
            F.col(f"{prefix}_ip").alias("ip"), F.col(f"{prefix}_port").alias("port")
        )
        for prefix in ("src", "dst")
    )
    endpoint_cols = "src_ip", "src_port", "src_mac", "dst_ip", "dst_port", "dst_mac"
    is_low_to_high = F.col("upward")
    aggregated = (
        frames.where(F.col("src_port").isNotNull())
        .withColumn("upward", src_endpoint <= dst_endpoint)
        .groupBy(
            "capture_id",
            "ip_proto",
            F.least(src_endpoint, dst_endpoint),
            F.greatest(src_endpoint, dst_endpoint),
        )
        .agg(
            F.min(F.struct("ts_micros", "frame_no", "upward", *endpoint_cols)).alias(
                "first"
            ),
            F.max("ts_micros").alias("last_micros"),
            F.count("*").alias("pkts"),
            F.sum("ip_bytes").alias("ip_bytes"),
            F.count_if(is_low_to_high).alias("upward_pkts"),
            F.sum(F.when(is_low_to_high, F.col("ip_bytes")).otherwise(0)).alias(
                "upward_ip_bytes"
            ),
        )
    )

    def get_sent_total(counter: str, is_originator: bool) -> Column:
        low_to_high_total = F.col(f"upward_{counter}")
        return F.when(
            F.col("first.upward") == is_originator, low_to_high_total
        ).otherwise(F.col(counter) - low_to_high_total)

    return aggregated.select(
        "capture_id",
        F.col("first.frame_no").alias("first_frame_no"),
        "first.ts_micros",
        (F.col("last_micros") - F.col("first.ts_micros")).alias("duration_micros"),
        "ip_proto",
        *(
            F.col(f"first.{prefix}_{field}").alias(f"{role}_{field}")
            for prefix, role in (("src", "orig"), ("dst", "resp"))
            for field in ("ip", "port", "mac")
        ),
        *(
            get_sent_total(counter, role == "orig").alias(f"{role}_{counter}")
            for role in ("orig", "resp")
            for counter in ("pkts", "ip_bytes")
        ),
    )
