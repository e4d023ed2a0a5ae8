"""DuckDB reference SQL for the queries that score new connections and compare them with the history."""

from farpoint.plans.shared_sql import (
    IS_VALID,
    WITH_ENCODED,
    WITH_SCORES,
    format_columns,
    nearest,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)
from farpoint.sources.connections import CATEGORICAL_COLUMNS

FEED_SCORES = f"""{WITH_SCORES}
SELECT conn_id, cluster, sq_dist, is_flagged,
       {format_columns("{0} NOT IN (SELECT {0} FROM kept)", CATEGORICAL_COLUMNS, " OR ")} AS has_unseen
FROM scored_feed"""

HISTORY_AND_FEED_COSTS = f"""{WITH_ENCODED},
old AS (SELECT k, count(*) AS n, avg(sq_dist) AS cost FROM ({nearest("history", "record_id", "c.k > 0")}) GROUP BY k),
new AS (SELECT k, count(*) AS n, avg(sq_dist) AS cost FROM ({nearest("feed", "conn_id", "c.k > 0")}) GROUP BY k)
SELECT k, coalesce(old.n, 0) AS history_rows, coalesce(new.n, 0) AS feed_rows,
       old.cost AS history_mean_cost, new.cost AS feed_mean_cost
FROM (SELECT DISTINCT k FROM center_sets) LEFT JOIN old USING (k) LEFT JOIN new USING (k)"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(DISTINCT conn_id) AS n_connections,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM {unpivot_categorical_sql("conn_feed", "conn_id, arrived_at,")}
ANTI JOIN {unpivot_categorical_sql(f"conn_history WHERE {IS_VALID}")} USING (feature, category)
WHERE category IS NOT NULL
GROUP BY feature, category"""

FEATURE_DRIFT = f"""
WITH old AS (
    SELECT feature, avg(x) AS history_mean, stddev_samp(x) AS history_std_dev, min(x) AS low, max(x) AS high
    FROM {unpivot_numeric_sql(f"conn_history WHERE {IS_VALID}")}
    GROUP BY feature)
SELECT feature, history_mean, history_std_dev, avg(x) AS feed_mean,
       (avg(x) - history_mean) / nullif(history_std_dev, 0) AS mean_shift,
       count(*) FILTER (x < low OR x > high) AS n_outside
FROM old LEFT JOIN {unpivot_numeric_sql(f"(SELECT DISTINCT * FROM conn_feed WHERE {IS_VALID})")} USING (feature)
GROUP BY feature, history_mean, history_std_dev"""

SCORES_WITH_VERDICTS = f"""{WITH_SCORES},
latest AS (
    SELECT * FROM conn_verdicts
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY decided_at DESC, verdict_id DESC) = 1)
SELECT conn_id, cluster, sq_dist, is_flagged, verdict_id, label
FROM scored_feed LEFT JOIN latest USING (conn_id)"""

ALERTS_BY_VERDICT = f"""
SELECT label, count(*) AS n_connections, count(*) FILTER (is_flagged) AS n_flagged,
       avg(is_flagged::INT) AS flagged_share
FROM ({SCORES_WITH_VERDICTS})
GROUP BY label"""

DAILY_CLUSTER_SHARES = f"""{WITH_SCORES},
old AS (SELECT cluster, count(*) / sum(count(*)) OVER () AS share FROM assigned GROUP BY cluster)
SELECT arrived_at::DATE AS arrival_date, cluster, count(*) AS n_connections, avg(sq_dist) AS mean_sq_dist,
       count(*) / sum(count(*)) OVER (PARTITION BY arrived_at::DATE) AS day_share,
       coalesce(any_value(old.share), 0) AS history_share
FROM scored_feed LEFT JOIN old USING (cluster)
GROUP BY arrived_at::DATE, cluster"""

INCIDENTS = f"""{WITH_SCORES},
marked AS (
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY service ORDER BY arrived_at) AS pause
    FROM scored_feed WHERE is_flagged),
numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 30 MINUTE) OVER (PARTITION BY service ORDER BY arrived_at) AS incident
    FROM marked)
SELECT service, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS n_alerts,
       max(sq_dist) AS max_sq_dist
FROM numbered
GROUP BY service, incident"""

MAJORITY_LABELS = f"""{WITH_SCORES},
majorities AS (
    SELECT cluster, label, count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share
    FROM scored_history
    WHERE label IS NOT NULL
    GROUP BY cluster, label
    QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, label) = 1)
SELECT conn_id, cluster, label, share FROM scored_feed LEFT JOIN majorities USING (cluster)"""
