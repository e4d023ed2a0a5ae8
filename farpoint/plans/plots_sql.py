"""DuckDB reference SQL for the queries that project records with the supplied random matrix."""

from farpoint.plans.shared_sql import (
    IN_ONE_PERCENT_SAMPLE,
    NUMERICS_ARE_VALID,
    WITH_SCORES,
    format_columns,
    unpivot_numeric_sql,
)

RANDOM_COORDINATES = f"""
SELECT record_id, {format_columns("sum(numbers.x * w{0} / sqrt(wx * wx + wy * wy + wz * wz)) AS {0}", "xyz")}
FROM {unpivot_numeric_sql(f"conn_history WHERE {NUMERICS_ARE_VALID}", "record_id,")} AS numbers
JOIN projection_weights USING (feature)
GROUP BY record_id"""

ANOMALY_PLOT = f"""{WITH_SCORES}
SELECT record_id, cluster, is_flagged, x, y, z
FROM scored_history JOIN ({RANDOM_COORDINATES}) USING (record_id)
WHERE is_flagged OR {IN_ONE_PERCENT_SAMPLE}"""
