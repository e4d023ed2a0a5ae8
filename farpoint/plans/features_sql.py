"""DuckDB reference SQL for the queries that profile, sample and encode the connection history."""

from farpoint.plans.shared_sql import (
    CATEGORIES_ARE_VALID,
    IN_ONE_PERCENT_SAMPLE,
    NUMERICS_ARE_VALID,
    WITH_SLOTS,
    format_columns,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)
from farpoint.sources.connections import CATEGORICAL_COLUMNS, FIELD_TYPES, LABEL

_FEATURES = [name for name in FIELD_TYPES if name != LABEL]
_NAME_IF_INVALID = ", ".join(
    (
        f"if({name} IS NULL, '{name}', NULL)"
        if name in CATEGORICAL_COLUMNS
        else f"if(isfinite(\"{name}\"), NULL, '{name}')"
    )
    for name in _FEATURES
)

INVALID_RECORDS = f"""
SELECT record_id, {format_columns('("{0}" IS NULL)::INT', _FEATURES, " + ")} AS n_null,
       {format_columns('coalesce(NOT isfinite("{0}"), false)::INT', joiner=" + ")} AS n_non_finite,
       concat_ws(',', {_NAME_IF_INVALID}) AS bad_features
FROM conn_history
WHERE bad_features <> ''"""

FEATURE_PROFILE = f"""
SELECT feature, count(valid) AS n_valid, count(*) - count(x) AS n_null, count(x) - count(valid) AS n_non_finite,
       min(valid) AS min_value, max(valid) AS max_value, avg(valid) AS mean_value, stddev_samp(valid) AS std_dev,
       coalesce(min(valid) = max(valid), false) AS is_constant
FROM (SELECT *, if(isfinite(x), x, NULL) AS valid FROM {unpivot_numeric_sql("conn_history")})
GROUP BY feature"""

LABEL_DISTRIBUTION = """
SELECT *, sum(-share * ln(share)) OVER () AS total_entropy
FROM (SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM conn_history GROUP BY label)"""

KEYED_SAMPLE = f"SELECT * FROM conn_history WHERE {IN_ONE_PERCENT_SAMPLE}"

NUMERIC_VECTORS = f"""
SELECT record_id, [{format_columns('"{0}"::DOUBLE')}] AS features, label FROM conn_history WHERE {NUMERICS_ARE_VALID}"""

SCALED_NUMBERS = f"""
SELECT record_id, {format_columns('if(min("{0}") OVER () = max("{0}") OVER (), 0, "{0}" / stddev_samp("{0}") OVER ()) AS "{0}"')}
FROM conn_history
WHERE {NUMERICS_ARE_VALID}"""

CATEGORY_INDEXES = f"""
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
       count(*) AS n_rows
FROM {unpivot_categorical_sql("conn_history")}
WHERE category IS NOT NULL
GROUP BY feature, category"""

_INDEX_AND_VECTOR = (
    "{0}_index, [(slot = {0}_index)::DOUBLE FOR slot IN range({0}_width)] AS {0}_vec"
)

ONE_HOT_VECTORS = f"""
WITH counted AS (
    SELECT *, {format_columns("count(*) OVER (PARTITION BY {0}) AS {0}_rows", CATEGORICAL_COLUMNS)}
    FROM conn_history WHERE {CATEGORIES_ARE_VALID}),
numbered AS (
    SELECT record_id,
           {format_columns("(dense_rank() OVER (ORDER BY {0}_rows DESC, {0}) - 1)::INT AS {0}_index", CATEGORICAL_COLUMNS)}
    FROM counted)
SELECT record_id, {format_columns(_INDEX_AND_VECTOR, CATEGORICAL_COLUMNS)}
FROM (SELECT *, {format_columns("max({0}_index) OVER () AS {0}_width", CATEGORICAL_COLUMNS)} FROM numbered)"""

NONZERO_ENTRIES = f"""{WITH_SLOTS}
SELECT record_id, slot, x / std_dev AS scaled_value
FROM {unpivot_numeric_sql("kept", "record_id,")} JOIN slots USING (feature)
WHERE x <> 0 AND std_dev <> 0
UNION ALL
SELECT record_id, slot, 1 / std_dev
FROM {unpivot_categorical_sql("kept", "record_id,")} JOIN slots USING (feature, category)"""

FEATURE_SLOTS = f"{WITH_SLOTS} SELECT * FROM slots"
