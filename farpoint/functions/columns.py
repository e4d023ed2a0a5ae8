"""Built-in column expressions shared by the operators.

Expressions over dozens of columns are built as SQL strings, because the Column API makes several
JVM calls per expression node.
"""

import json
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_LINEAR_SEARCH_VALUES = 128


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, without treating dots as struct field access."""
    return F.col(quoted(name))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to the lowercase `candidate` until it matches no column in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of `struct` to `df` as top-level columns. The struct is evaluated once."""
    tmp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(tmp_col, struct)
        .withColumns({name: F.col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def double_sql(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def finite_sql(expression: str) -> str:
    """Build a SQL predicate that is false for NaN and both infinities. Spark sorts NaN above infinity."""
    return f"abs({expression}) < double('inf')"


def double_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in names)})"
    ).cast("array<double>")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, sent to the JVM in one call and constant-folded before execution."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_position(text: Column, values: Sequence[str]) -> Column:
    """Return the 1-based position of `text` in `values`, or 0 if it is not found.

    Spark scans array and map literals linearly, so long lists are split into hash buckets by CRC32.
    """
    if len(values) <= _MAX_LINEAR_SEARCH_VALUES:
        return F.array_position(literal_array(values, "string"), text)
    n_buckets = len(values) // 8
    bucket_values = [[] for _ in range(n_buckets)]
    bucket_positions = [[0] for _ in range(n_buckets)]
    for position, value in enumerate(values, 1):
        bucket = zlib.crc32(value.encode()) % n_buckets
        bucket_values[bucket].append(value)
        bucket_positions[bucket].append(position)
    bucket_col = (F.crc32(text.cast("binary")) % n_buckets).cast("int")
    position_in_bucket = F.array_position(
        F.get(literal_array(bucket_values, "array<string>"), bucket_col), text
    )
    return F.get(
        F.get(literal_array(bucket_positions, "array<bigint>"), bucket_col),
        position_in_bucket.cast("int"),
    )


def weighted_sum(names: Sequence[str], weights: Iterable[float]) -> Column:
    """Return the dot product of the named columns with constant weights."""
    terms = (
        f"double({quoted(name)}) * {double_sql(weight)}"
        for name, weight in zip(names, weights, strict=True)
    )
    return F.expr(" + ".join(terms))


def one_hot_array(position: Column, width: int, on_value: Column) -> Column:
    """Build a one-hot array of length `width` with `on_value` at the 1-based `position`; all zeros if out of range."""
    zeros = F.array_repeat(F.lit(0.0), width)
    if width == 0:
        return zeros
    one_hot = F.array_insert(
        F.array_repeat(F.lit(0.0), width - 1), position.cast("int"), on_value
    )
    return F.when(position.between(1, width), one_hot).otherwise(zeros)


def in_hash_sample(key_col: str, fraction: float, seed: int) -> Column:
    """Build a predicate that deterministically samples about `fraction` of keys by the MD5 of `<seed>:<key>`."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column(key_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32


def uniform(*keys: Column) -> Column:
    """Hash `keys` to a deterministic pseudorandom number in [0, 1), so task retries get the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def rows_digest(*cols: Column) -> Column:
    """Aggregate `cols` and the row count into a hex checksum that is independent of row order."""
    hash_sum = F.sum(F.xxhash64(*cols).cast("decimal(38, 0)"))
    return F.lower(F.hex(F.xxhash64(F.count("*"), hash_sum)))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
