"""DuckDB SQL for the queries that summarize historical records using the supplied centers."""

from farpoint.plans.shared_sql import (
    NUMERICS_ARE_VALID,
    WITH_ENCODED,
    WITH_SCORES,
    format_columns,
    nearest,
)
from farpoint.sources.connections import CATEGORICAL_COLUMNS

NEAREST_CENTERS = f"{WITH_SCORES} SELECT record_id, cluster, sq_dist FROM assigned"

_RAW_DISTANCE = format_columns(
    '(r."{0}" - c."{0}") * (r."{0}" - c."{0}")', joiner=" + "
)

RAW_CLUSTER_SIZES = f"""
WITH assigned AS (
    SELECT record_id, min(struct_pack(sq_dist := {_RAW_DISTANCE}, cluster := c.cluster)).cluster AS cluster
    FROM (SELECT * FROM conn_history WHERE {NUMERICS_ARE_VALID}) AS r JOIN center_sets AS c ON c.k = 100
    GROUP BY record_id)
SELECT cluster::INT AS cluster, count(record_id) AS n_rows,
       count(record_id) / greatest(sum(count(record_id)) OVER (), 1) AS share
FROM range(100) AS every_cluster(cluster) LEFT JOIN assigned USING (cluster)
GROUP BY cluster"""

_MODE_TEMPLATE = """(
    SELECT {0} FROM scored_history AS member WHERE member.cluster = s.cluster
    GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1) AS {0}"""

CLUSTER_PROFILES = f"""{WITH_SCORES}
SELECT cluster, count(*) AS n_rows, {format_columns(_MODE_TEMPLATE, CATEGORICAL_COLUMNS)}, {format_columns('avg("{0}") AS "{0}"')}
FROM scored_history AS s
GROUP BY cluster"""

RANKED_LABEL_COUNTS = f"""{WITH_SCORES}
SELECT cluster, label, count(*) AS n_rows,
       row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, label NULLS LAST)::INT AS place
FROM scored_history
GROUP BY cluster, label"""

CLUSTER_ENTROPY = f"""{WITH_SCORES}
SELECT cluster, sum(n)::BIGINT AS n_rows, count(*)::INT AS n_labels, sum(-p * ln(p)) AS entropy,
       sum(n) * sum(-p * ln(p)) AS weighted_entropy
FROM (SELECT cluster, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS p
      FROM scored_history GROUP BY cluster, label)
GROUP BY cluster"""

CENTER_SET_SCORES = f"""{WITH_ENCODED}
SELECT k, sum(n)::BIGINT AS n_rows, count(DISTINCT cluster)::INT AS n_used, sum(cost) AS total_cost,
       sum(cost) / sum(n) AS mean_cost, sum(-n * ln(p)) / sum(n) AS mean_entropy
FROM (SELECT k, cluster, count(*) AS n, sum(sq_dist) AS cost,
             count(*) / sum(count(*)) OVER (PARTITION BY k, cluster) AS p
      FROM ({nearest("history", "record_id", "c.k > 0")}) JOIN kept USING (record_id)
      GROUP BY k, cluster, label)
GROUP BY k"""
