"""DuckDB SQL for the queries that detect and evaluate anomalies using the supplied centers."""

from farpoint.plans.shared_sql import CONTRIBUTIONS, WITH_SCORES, format_columns

THRESHOLD_SUMMARY = f"""{WITH_SCORES}
SELECT count(*) AS n_rows, (SELECT threshold FROM cutoff) AS threshold, max(sq_dist) AS max_sq_dist,
       count(*) FILTER (is_flagged) AS n_flagged
FROM scored_history"""

FLAGGED_RECORDS = (
    f"{WITH_SCORES} SELECT * EXCLUDE (is_flagged) FROM scored_history WHERE is_flagged"
)

FLAGS_BY_LABEL = f"""{WITH_SCORES}
SELECT label, count(*) AS n_rows, count(*) FILTER (is_flagged) AS n_flagged, avg(is_flagged::INT) AS flagged_share,
       avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist
FROM scored_history
GROUP BY label"""

THRESHOLD_TRADEOFF = f"""{WITH_SCORES},
ranked AS (SELECT sq_dist, label, rank() OVER (ORDER BY sq_dist DESC) AS place FROM scored_history)
SELECT top_n, min(sq_dist) AS threshold, count(place) AS n_flagged,
       count(*) FILTER (label = 'benign.') AS n_benign, count(*) FILTER (label <> 'benign.') AS n_attack,
       n_attack / nullif(n_attack + n_benign, 0) AS attack_precision,
       n_attack / nullif(any_value(all_attacks), 0) AS attack_recall
FROM (SELECT unnest([10, 100, 1000, 10000, 100000]) AS top_n,
             (SELECT count(*) FROM kept WHERE label <> 'benign.') AS all_attacks)
LEFT JOIN ranked ON place <= top_n
GROUP BY top_n"""

FEATURE_CONTRIBUTIONS = f"""{WITH_SCORES}
SELECT record_id, feature, cluster, contribution, contribution / sq_dist AS share
FROM (SELECT s.record_id, s.cluster, s.sq_dist, unnest([{format_columns("'{0}'", CONTRIBUTIONS)}]) AS feature,
             unnest([{", ".join(CONTRIBUTIONS.values())}]) AS contribution
      FROM scored_history AS s
      JOIN history AS r USING (record_id)
      JOIN centers AS c ON c.k = 180 AND c.cluster = s.cluster
      WHERE is_flagged AND sq_dist > 0)
WHERE share > 0.01"""

FARTHEST_PER_CLUSTER = f"""{WITH_SCORES}
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY sq_dist DESC, record_id)::INT AS place,
       record_id, sq_dist, label
FROM scored_history
QUALIFY place <= 20"""
