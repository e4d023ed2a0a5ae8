"""Shared SQL fragments for the brute-force DuckDB reference queries. Spark never runs this SQL."""

from collections.abc import Iterable

from farpoint.sources.connections import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def format_columns(
    template: str, columns: Iterable[str] = NUMERIC_COLUMNS, joiner: str = ", "
) -> str:
    """Substitute each column name for `{0}` in `template` and join the results with `joiner`."""
    return joiner.join(template.format(name) for name in columns)


NUMERICS_ARE_VALID = format_columns('isfinite("{0}"::DOUBLE)', joiner=" AND ")
CATEGORIES_ARE_VALID = format_columns("{0} IS NOT NULL", CATEGORICAL_COLUMNS, " AND ")
IS_VALID = f"{NUMERICS_ARE_VALID} AND {CATEGORIES_ARE_VALID}"
IN_ONE_PERCENT_SAMPLE = (
    "('0x' || substr(md5('42:' || record_id), 1, 8))::BIGINT < 0.01 * 4294967296"
)


def unpivot_numeric_sql(table: str, id_columns_sql: str = "") -> str:
    """Build a subquery that unpivots numeric features into rows of ID columns, `position`, `feature` and `x`."""
    return f"""(
    SELECT {id_columns_sql} unnest(range({len(NUMERIC_COLUMNS)})) AS position, unnest([{format_columns("'{0}'")}]) AS feature,
           unnest([{format_columns('"{0}"::DOUBLE')}]) AS x
    FROM {table})"""


def unpivot_categorical_sql(table: str, id_columns_sql: str = "") -> str:
    """Build a subquery that unpivots categorical features into rows of ID columns, `position`, `feature` and `category`."""
    return f"""(
    SELECT {id_columns_sql} unnest(range({len(CATEGORICAL_COLUMNS)})) AS position,
           unnest([{format_columns("'{0}'", CATEGORICAL_COLUMNS)}]) AS feature,
           unnest([{format_columns("{0}", CATEGORICAL_COLUMNS)}]) AS category
    FROM {table})"""


def _encode_table_sql(table: str) -> str:
    """Build a query that adds `s_<feature>` columns holding each feature's scaled numeric or one-hot value."""
    numeric_exprs = format_columns(
        "coalesce(\"{0}\" / (SELECT nullif(std_dev, 0) FROM slots WHERE feature = '{0}'), 0) AS s_{0}"
    )
    categorical_exprs = format_columns(
        "coalesce((SELECT 1 / std_dev FROM slots WHERE feature = '{0}' AND category = t.{0}), 0) AS s_{0}",
        CATEGORICAL_COLUMNS,
    )
    return f"SELECT t.*, {numeric_exprs}, {categorical_exprs} FROM {table} AS t"


# Each feature's contribution to the squared distance between an encoded row `r` and an encoded center `c`.
CONTRIBUTIONS = {
    **{
        name: f"(r.s_{name} - c.s_{name}) * (r.s_{name} - c.s_{name})"
        for name in NUMERIC_COLUMNS
    },
    **{
        name: f"if(r.{name} = c.{name}, 0, r.s_{name} * r.s_{name} + c.s_{name} * c.s_{name})"
        for name in CATEGORICAL_COLUMNS
    },
}


def nearest(table: str, key: str, center_filter: str = "c.k = 180") -> str:
    """Build a query for each encoded row's nearest center (`k`, `cluster`, `sq_dist`) per selected center set."""
    return f"""
    SELECT {key}, k, best.cluster AS cluster, best.sq_dist AS sq_dist
    FROM (SELECT r.{key}, c.k,
                 min(struct_pack(sq_dist := {" + ".join(CONTRIBUTIONS.values())}, cluster := c.cluster)) AS best
          FROM {table} AS r JOIN centers AS c ON {center_filter}
          GROUP BY ALL)"""


# Defines the CTEs `kept` (valid historical records) and `slots` (feature vector slots and their statistics).
WITH_SLOTS = f"""
WITH kept AS MATERIALIZED (SELECT * FROM conn_history WHERE {IS_VALID}),
indicators AS (
    SELECT position, feature, category, count(*)::DOUBLE AS n, (SELECT count(*) FROM kept) AS total
    FROM {unpivot_categorical_sql("kept")}
    GROUP BY position, feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n, category DESC) > 1),
slots AS MATERIALIZED (
    SELECT position::INT AS slot, feature, NULL::VARCHAR AS category, avg(x) AS mean_value,
           if(min(x) = max(x), 0, stddev_samp(x)) AS std_dev
    FROM {unpivot_numeric_sql("kept")}
    GROUP BY position, feature
    UNION ALL
    SELECT ({len(NUMERIC_COLUMNS) - 1} + row_number() OVER (ORDER BY position, n DESC, category))::INT,
           feature, category, n / total, sqrt(n * (total - n) / (total * (total - 1)))
    FROM indicators)"""

# Adds CTEs for the encoded tables `history`, `feed` and `centers`.
WITH_ENCODED = f"""{WITH_SLOTS},
history AS MATERIALIZED ({_encode_table_sql("kept")}),
feed AS ({_encode_table_sql(f"(SELECT DISTINCT * FROM conn_feed WHERE {IS_VALID})")}),
centers AS MATERIALIZED ({_encode_table_sql("center_sets")})"""

# Adds the CTEs `cutoff` (the anomaly threshold), `scored_history` and `scored_feed`, using the 180 supplied centers.
WITH_SCORES = f"""{WITH_ENCODED},
assigned AS MATERIALIZED ({nearest("history", "record_id")}),
cutoff AS (SELECT min(sq_dist) AS threshold FROM (SELECT sq_dist FROM assigned ORDER BY sq_dist DESC LIMIT 100)),
scored_history AS (
    SELECT kept.*, cluster, sq_dist, sq_dist >= (SELECT threshold FROM cutoff) AS is_flagged
    FROM kept JOIN assigned USING (record_id)),
scored_feed AS (
    SELECT feed.*, cluster, sq_dist, coalesce(sq_dist >= (SELECT threshold FROM cutoff), false) AS is_flagged
    FROM feed JOIN ({nearest("feed", "conn_id")}) USING (conn_id))"""
