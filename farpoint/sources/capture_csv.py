"""Read, validate and parse headerless CSV capture files.

A line is valid if, after stripping one trailing carriage return, it splits on commas into as many
fields as the schema has, and every numeric field is empty or fits its type. Fields are not trimmed,
and an empty field is null. Spark's CSV reader alone would accept `NaN`, padded numbers and short
lines, and would silently drop blank lines, so lines are read as text and validated first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.functions.columns import finite_sql, literal_array, quoted
from farpoint.sources.connections import FIELD_TYPES
from farpoint.sources.local import add_placeholder_rows
from farpoint.sources.tables import create_file_stream_reader, repartition_if_needed

# Accepted number formats: ASCII digits, an optional sign and, for decimals, an optional point and exponent.
_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf")

# Fast path: fields matching these patterns always fit their type, so most lines skip full validation.
_PLAIN_FIELD = {
    "int": r"(?:-?+[0-9]{1,9}+)?+",
    "bigint": r"(?:-?+[0-9]{1,18}+)?+",
    "double": r"(?:[0-9]{1,18}+\.?+[0-9]{0,18}+)?+",
    "string": r"[^,]*+",
}

# Characters that `from_csv` treats as the quote and line separator when both are disabled.
_PARSER_RESERVED_CHARS = ("\u0000", "\uffff")

# A double-quoted field, in which quotes are escaped by doubling.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

# Value classes for type inference, narrowest first.
_VALUE_CLASSES = ("empty", "int", "bigint", "double", "text")

VALIDATION_COLUMNS = ("reason", "n_fields", "bad_column")


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a CSV line, each of type `int`, `bigint`, `double` or `string`.

    With `non_finite`, a double may also be NaN, Inf, -Inf or overflow the type. With `quotes`,
    a double-quoted field may contain commas and doubled quotes, but no line breaks.
    """

    types: Mapping[str, str]
    non_finite: bool = False
    quotes: bool = False

    def __post_init__(self):
        if unsupported := sorted(set(self.types.values()) - set(_PLAIN_FIELD)):
            raise ValueError(
                f"the types {unsupported} are none of {list(_PLAIN_FIELD)}"
            )

    @property
    def schema(self) -> StructType:
        """The Spark schema of a parsed line."""
        return StructType.fromDDL(
            ", ".join(f"{quoted(name)} {dtype}" for name, dtype in self.types.items())
        )


CONNECTION_CSV_SCHEMA = Layout(FIELD_TYPES)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into `file_name` and `line` columns, one row per line."""
    return repartition_if_needed(
        _select_file_and_line(spark.read.text(path, lineSep="\n"))
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but as a stream that picks up new files as they arrive."""
    return _select_file_and_line(
        create_file_stream_reader(spark).text(path, lineSep="\n")
    )


def _select_file_and_line(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def _strip_trailing_cr() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _split_fields(content: Column, quotes: bool) -> Column:
    """Split a line into string fields, unquoting them if `quotes` is set."""
    simple_split = F.split(content, ",")
    if not quotes:
        return simple_split

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(content, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(content.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        simple_split
    )


def _is_decimal(field: Column, non_finite: bool) -> Column:
    if non_finite:
        return field.rlike(_DECIMAL) | field.isin(*_NON_FINITE_LITERALS)
    return field.rlike(_DECIMAL) & (F.abs(field.try_cast("double")) < float("inf"))


def _validate_line(csv_schema: Layout) -> Column:
    """Return null for a valid line, otherwise `struct(reason, n_fields, bad_column)`."""

    def matches_type(field: Column, dtype: Column) -> Column:
        return (
            F.when((field == "") | (dtype == "string"), True)
            .when(dtype == "double", _is_decimal(field, csv_schema.non_finite))
            .when(
                dtype == "bigint",
                field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull(),
            )
            .otherwise(field.rlike(_INTEGER) & field.try_cast("int").isNotNull())
        )

    def build_error(reason: str, n_fields: Column, bad_column: Column) -> Column:
        values = F.lit(reason), n_fields, bad_column.cast("string")
        return F.struct(
            *(value.alias(name) for value, name in zip(values, VALIDATION_COLUMNS))
        )

    types = csv_schema.types
    content = _strip_trailing_cr()
    fields = _split_fields(content, csv_schema.quotes)
    first_invalid_pos = F.array_position(
        F.zip_with(fields, literal_array(types.values(), "string"), matches_type), False
    )
    bad_column = F.get(
        literal_array(types, "string"), first_invalid_pos.cast("int") - 1
    )
    field_patterns = _PLAIN_FIELD | (
        {"string": f'(?:{_QUOTED_FIELD}|[^,"]*+)'} if csv_schema.quotes else {}
    )
    fast_path_pattern = (
        r"\A" + ",".join(field_patterns[dtype] for dtype in types.values()) + r"\z"
    )
    return (
        F.when(content.rlike(fast_path_pattern), None)
        .when(
            content.isNull() | (F.ltrim(content) == ""),
            build_error("blank", F.lit(0), F.lit(None)),
        )
        .when(
            F.size(fields) != len(types),
            build_error("field_count", F.size(fields), F.lit(None)),
        )
        .when(
            first_invalid_pos > 0,
            build_error("bad_number", F.lit(len(types)), bad_column),
        )
    )


def _parse_fields(
    lines_df: DataFrame, content: Column, csv_schema: Layout
) -> tuple[DataFrame, list[str]]:
    """Return `lines_df` with helper columns, and a SQL expression over them for each typed field of `content`.

    `content` must be null or a valid line. With quoting disabled, numbers come from Spark's CSV parser
    and strings are extracted directly from the line. This preserves every character and lets
    string-only queries skip numeric parsing.
    """
    fields = [
        (position, quoted(name), dtype)
        for position, (name, dtype) in enumerate(csv_schema.types.items())
    ]
    if csv_schema.quotes:
        field_exprs = [
            f"{dtype}(nullif(_fields[{position}], '')) AS {name}"
            for position, name, dtype in fields
        ]
        return (
            lines_df.withColumn("_fields", _split_fields(content, quotes=True)),
            field_exprs,
        )

    sanitized = F.col("_content")
    for char in _PARSER_RESERVED_CHARS:
        sanitized = F.replace(sanitized, F.lit(char), F.lit("?"))
    parsed = F.from_csv(
        sanitized,
        ", ".join(f"{name} {dtype}" for _, name, dtype in fields),
        {"quote": ""},
    )
    field_exprs = [
        (
            f"nullif(substring_index(substring_index(_content, ',', {position + 1}), ',', -1), '') AS {name}"
            if dtype == "string"
            else f"_parsed.{name} AS {name}"
        )
        for position, name, dtype in fields
    ]
    return (
        lines_df.withColumn("_content", content).withColumn("_parsed", parsed),
        field_exprs,
    )


def _get_passthrough_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [
        quoted(name)
        for name in df.columns
        if name.lower() not in map(str.lower, excluded)
    ]


def parse_valid_lines(
    lines_df: DataFrame, csv_schema: Layout = CONNECTION_CSV_SCHEMA
) -> DataFrame:
    """Parse valid lines, replacing `line` with its typed fields and passing through non-conflicting columns."""
    parsed_df, field_exprs = _parse_fields(
        lines_df.filter(_validate_line(csv_schema).isNull()),
        _strip_trailing_cr(),
        csv_schema,
    )
    return parsed_df.selectExpr(
        *_get_passthrough_columns(lines_df, ["line", *csv_schema.types]), *field_exprs
    )


def rejected_lines(
    lines_df: DataFrame, csv_schema: Layout = CONNECTION_CSV_SCHEMA
) -> DataFrame:
    """Return invalid lines with `reason` (blank, field_count or bad_number), `n_fields` and `bad_column`."""
    validated_df = lines_df.withColumn("_verdict", _validate_line(csv_schema))
    return validated_df.filter("_verdict IS NOT NULL").select(
        *lines_df.columns, "_verdict.*"
    )


def classify_lines(
    lines_df: DataFrame, csv_schema: Layout = CONNECTION_CSV_SCHEMA
) -> DataFrame:
    """Tag every line with a `status`, so that valid and invalid lines can be written in a single pass.

    A `rejected` row has its raw `line` and validation columns. Other rows have their typed values in the `record`
    struct, which avoids name conflicts. They are `incomplete` if any value is null or non-finite, otherwise `complete`.
    """
    validated_df = lines_df.withColumn("_verdict", _validate_line(csv_schema))
    is_valid_sql = "_verdict IS NULL"
    parsed_df, field_exprs = _parse_fields(
        validated_df, F.when(F.expr(is_valid_sql), _strip_trailing_cr()), csv_schema
    )
    records_df = parsed_df.selectExpr(
        *_get_passthrough_columns(lines_df, ["line"]),
        f"if({is_valid_sql}, NULL, line) AS line",
        *(f"_verdict.{name}" for name in VALIDATION_COLUMNS),
        f"struct({', '.join(field_exprs)}) AS record",
    )
    is_complete_sql = " AND ".join(
        (
            finite_sql(f"record.{quoted(name)}")
            if dtype == "double"
            else f"record.{quoted(name)} IS NOT NULL"
        )
        for name, dtype in csv_schema.types.items()
    )
    status_sql = f"CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN {is_complete_sql} THEN 'complete' ELSE 'incomplete' END"
    return records_df.selectExpr("*", f"{status_sql} AS status")


def select_loaded_records(classified_df: DataFrame) -> DataFrame:
    """Select the parsed records from the output of `classify_lines`."""
    excluded = [
        "status",
        "line",
        "record",
        *VALIDATION_COLUMNS,
        *classified_df.schema["record"].dataType.names,
    ]
    return classified_df.filter("status != 'rejected'").selectExpr(
        *_get_passthrough_columns(classified_df, excluded), "record.*"
    )


def select_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Select the quarantined lines from the output of `classify_lines`."""
    return classified_df.filter("status = 'rejected'").drop("status", "record")


def infer_types(
    lines_df: DataFrame, names: Sequence[str] = tuple(FIELD_TYPES), quotes: bool = False
) -> DataFrame:
    """Infer the narrowest type that fits all values of each field, and count the values in each class.

    Lines with the wrong field count are ignored. Values are pre-aggregated in each task, so the
    regexes run once per distinct value instead of once per field of every line.
    """
    value = F.col("value")
    value_class = (
        F.when(value == "", "empty")
        .when(value.rlike(_INTEGER) & value.try_cast("int").isNotNull(), "int")
        .when(value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull(), "bigint")
        .when(_is_decimal(value, non_finite=True), "double")
        .otherwise("text")
    )
    value_counts_df = (
        lines_df.select(_split_fields(_strip_trailing_cr(), quotes).alias("fields"))
        .select(
            F.posexplode(F.when(F.size("fields") == len(names), F.col("fields"))).alias(
                "position", "value"
            )
        )
        .groupBy("position", "value")
        .agg(F.count("*").alias("n_values"))
        .select("position", value_class.alias("class"), "n_values")
    )
    class_counts = {
        f"n_{name}": F.when(F.col("class") == name, F.col("n_values")).otherwise(0)
        for name in _VALUE_CLASSES
    }
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(F.col("n_double") > 0, "double")
        .when(F.col("n_bigint") > 0, "bigint")
        .when(F.col("n_int") > 0, "int")
        .otherwise("string")
    )
    return (
        add_placeholder_rows(value_counts_df, "position", len(names))
        .groupBy("position")
        .agg(*(F.sum(count).alias(name) for name, count in class_counts.items()))
        .select(
            (F.col("position") + 1).alias("field_no"),
            F.get(literal_array(names, "string"), "position").alias("column_name"),
            inferred_type.alias("inferred_type"),
            *class_counts,
        )
    )


def infer_csv_schema(
    lines_df: DataFrame, names: Sequence[str] = tuple(FIELD_TYPES), quotes: bool = False
) -> Layout:
    """Infer a schema that accepts every line with the expected field count, for files without declared types."""
    if not names or len(set(map(str.lower, names))) < len(names):
        raise ValueError(f"the fields need different names, not {list(names)}")
    inferred_types = dict(
        infer_types(lines_df, names, quotes)
        .select("column_name", "inferred_type")
        .collect()
    )
    return Layout(
        {name: inferred_types[name] for name in names}, non_finite=True, quotes=quotes
    )
