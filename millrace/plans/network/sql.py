"""DuckDB reference queries that the tests use to verify the network results."""

from millrace.plans.files.sql import FLOW_LOG_SCAN
from millrace.plans.network.endpoints import ENDPOINT_COLUMNS


def _endpoints_sql(flows: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT uid, '{side}' AS side, ts, id_{side}_h AS ip, id_{side}_p AS port, proto, service,
               duration, {side}_bytes AS bytes, {side}_pkts AS pkts, {side}_ip_bytes AS ip_bytes,
               device, {side}_l2_addr AS mac, category, category_id
        FROM {flows} LEFT JOIN device_labels d ON d.mac = {side}_l2_addr"""
        for side in ("orig", "resp")
    )


def _device_hours_sql(flows: str) -> str:
    return f"""
    SELECT mac, floor(ts / 3600)::BIGINT AS hour_time_bin, category_id,
           sum(coalesce(bytes, 0))::BIGINT AS bytes, sum(coalesce(pkts, 0))::BIGINT AS pkts,
           sum(coalesce(ip_bytes, 0))::BIGINT AS ip_bytes
    FROM ({_endpoints_sql(flows)}) WHERE category_id IS NOT NULL AND isfinite(ts) GROUP BY ALL"""


def _null_counts_sql(name: str) -> str:
    is_missing = (
        f"coalesce(isnan({name}), true)"
        if name in ("ts", "duration")
        else f"{name} IS NULL"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
           (SELECT count(*) FROM ends WHERE {is_missing}) AS nulls_before,
           count(*) FILTER ({is_missing}) AS nulls_after, count(*) FILTER (labelled) AS labelled_rows,
           count(*) FILTER (labelled AND {is_missing}) AS nulls_labelled
    FROM filled"""


_FILLS = """coalesce(device, 'none') AS device, coalesce(category, 'none') AS category,
    coalesce(category_id, -999) AS category_id"""

LABEL_ENDPOINTS = """
SELECT f.*, o.device AS orig_device, o.connection AS orig_connection, o.category AS orig_category,
       o.category_id AS orig_category_id, r.device AS resp_device, r.connection AS resp_connection,
       r.category AS resp_category, r.category_id AS resp_category_id
FROM flows f LEFT JOIN device_labels o ON o.mac = orig_l2_addr
LEFT JOIN device_labels r ON r.mac = resp_l2_addr"""

EXPLODE_ROLES = _endpoints_sql("flows")

DROP_UNLABELLED = f"""
SELECT * REPLACE ({_FILLS}) FROM (FROM ({EXPLODE_ROLES}) WHERE category_id IS NOT NULL)"""

ENDPOINT_NULL_PROFILE = f"""
WITH ends AS MATERIALIZED ({EXPLODE_ROLES}),
filled AS (SELECT * REPLACE ({_FILLS}), ends.category_id IS NOT NULL AS labelled FROM ends)
{" UNION ALL ".join(map(_null_counts_sql, ENDPOINT_COLUMNS))}"""

DEVICE_HOURLY_TRAFFIC = _device_hours_sql("flows")

STORED_AND_LANDED_FLOWS = f"""
SELECT * FROM flows UNION ALL SELECT * EXCLUDE (vlan, log_date) FROM ({FLOW_LOG_SCAN})"""

DEVICE_HOURLY_UPSERT = _device_hours_sql(f"({STORED_AND_LANDED_FLOWS})")

TRAFFIC_BY_BIN_WIDTH = f"""
SELECT bin_seconds, category_id, count(*) AS device_bins, avg(n) AS mean_connections,
       max(n) AS max_connections, avg(pkts) AS mean_pkts, avg(ip_bytes) AS mean_ip_bytes,
       avg(duration) AS mean_duration
FROM (SELECT bin_seconds, category_id, count(*) AS n, sum(coalesce(pkts, 0)) AS pkts,
             sum(coalesce(ip_bytes, 0)) AS ip_bytes,
             avg(duration) FILTER (isfinite(duration)) AS duration
      FROM (SELECT *, unnest([60, 900, 3600, 21600, 86400]) AS bin_seconds FROM ({EXPLODE_ROLES}))
      WHERE category_id IS NOT NULL AND isfinite(ts)
      GROUP BY bin_seconds, category_id, mac, floor(ts / bin_seconds))
GROUP BY bin_seconds, category_id"""

CATEGORY_TRAFFIC_PROFILE = f"""
SELECT d.category_id, count(DISTINCT d.mac) AS listed_devices,
       count(DISTINCT e.mac) AS active_devices, count(e.mac) AS endpoints,
       sum(coalesce(pkts, 0))::BIGINT AS pkts, sum(coalesce(ip_bytes, 0))::BIGINT AS ip_bytes,
       count(*) OVER () AS num_categories
FROM device_labels d LEFT JOIN ({EXPLODE_ROLES}) e ON d.mac = e.mac
WHERE d.category_id IS NOT NULL GROUP BY d.category_id"""
