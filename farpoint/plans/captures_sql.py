"""DuckDB SQL for the queries on raw capture lines."""

from farpoint.plans.shared_sql import format_columns
from farpoint.sources.connections import FIELD_TYPES

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _fits(field: str, data_type: str) -> str:
    pattern = _DECIMAL if data_type == "double" else _INTEGER
    return f"(regexp_full_match({field}, '{pattern}') AND coalesce(isfinite(try_cast({field} AS {data_type})), false))"


_FIRST_BAD_COLUMN = " ".join(
    f"WHEN fields[{position}] <> '' AND NOT {_fits(f'fields[{position}]', data_type)} THEN '{name}'"
    for position, (name, data_type) in enumerate(FIELD_TYPES.items(), 1)
    if data_type != "string"
)

_TYPED_FIELDS = ", ".join(
    f"try_cast(nullif(fields[{position}], '') AS {data_type}) AS \"{name}\""
    for position, (name, data_type) in enumerate(FIELD_TYPES.items(), 1)
)

_WITH_VALIDATION = f"""
WITH cut AS (
    SELECT line_id, file_name, if(ends_with(line, chr(13)), line[:-2], line) AS content,
           string_split(content, ',') AS fields
    FROM conn_lines),
checked AS (
    SELECT *, if(len(fields) = 42, CASE {_FIRST_BAD_COLUMN} END, NULL) AS bad_column,
           CASE WHEN content IS NULL OR replace(content, ' ', '') = '' THEN 'blank'
                WHEN len(fields) <> 42 THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
    FROM cut)"""

TYPED_LINES = f"{_WITH_VALIDATION} SELECT line_id, file_name, {_TYPED_FIELDS} FROM checked WHERE reason IS NULL"

TYPED_RECORDS = f"SELECT * EXCLUDE (line_id, file_name) FROM ({TYPED_LINES})"

REJECTED_LINES = f"""{_WITH_VALIDATION}
SELECT line_id, file_name, reason, if(reason = 'blank', 0, len(fields))::INT AS n_fields, bad_column
FROM checked WHERE reason IS NOT NULL"""

MOST_FREQUENT_LABELS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, label NULLS LAST)::INT AS place, label, count(*) AS n_rows
FROM ({TYPED_LINES})
GROUP BY label
QUALIFY place <= 25"""

FIELD_TYPE_COUNTS = f"""{_WITH_VALIDATION},
classified AS (
    SELECT field_no,
           CASE WHEN field = '' THEN 'empty'
                WHEN {_fits("field", "int")} THEN 'int'
                WHEN {_fits("field", "bigint")} THEN 'bigint'
                WHEN regexp_full_match(field, '{_DECIMAL}') OR field IN ('NaN', 'Inf', '-Inf') THEN 'double'
                ELSE 'text' END AS class
    FROM (SELECT unnest(range(1, 43)) AS field_no, unnest(fields) AS field FROM cut WHERE len(fields) = 42)),
counted AS (
    SELECT field_no, {format_columns("count(*) FILTER (class = '{0}') AS n_{0}", ("empty", "int", "bigint", "double", "text"))}
    FROM range(1, 43) AS every_field(field_no) LEFT JOIN classified USING (field_no)
    GROUP BY field_no)
SELECT field_no::INT AS field_no, [{format_columns("'{0}'", FIELD_TYPES)}][field_no] AS column_name,
       CASE WHEN n_text > 0 OR n_int + n_bigint + n_double = 0 THEN 'string'
            WHEN n_double > 0 THEN 'double' WHEN n_bigint > 0 THEN 'bigint' ELSE 'int' END AS inferred_type,
       n_empty, n_int, n_bigint, n_double, n_text
FROM counted"""
