"""DuckDB reference SQL for the output of the streaming jobs after they have processed the entire feed."""

from farpoint.plans.shared_sql import (
    NUMERICS_ARE_VALID,
    WITH_SCORES,
    unpivot_numeric_sql,
)

ALERTS = f"{WITH_SCORES} SELECT conn_id, seen_at, service, cluster, sq_dist FROM scored_feed WHERE is_flagged"

HOURLY_ALERT_RATES = f"""{WITH_SCORES}
SELECT date_trunc('hour', coalesce(seen_at, arrived_at)) AS hour_start, count(*) AS n_connections,
       count(*) FILTER (is_flagged) AS n_flagged, avg(is_flagged::INT) AS flagged_share, max(sq_dist) AS max_sq_dist
FROM scored_feed
GROUP BY hour_start"""

TOP_ANOMALIES = f"""{WITH_SCORES}
SELECT conn_id, cluster, sq_dist, rank() OVER (ORDER BY sq_dist DESC)::INT AS place
FROM scored_feed
QUALIFY place <= 100"""

POOLED_STATISTICS = f"""
WITH pooled AS (SELECT * FROM conn_history UNION ALL BY NAME (SELECT DISTINCT * FROM conn_feed))
SELECT feature, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS std_dev
FROM {unpivot_numeric_sql(f"pooled WHERE {NUMERICS_ARE_VALID}")}
GROUP BY feature"""
