"""Join strategies for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import unique_column_name

MAX_BROADCAST_ROWS = 500_000
_N_SALT_BUCKETS = 1024


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in `rows`, salting it with a hash of `spread_by`.

    Each row of `table` is replicated only for the salts that occur with its key, so rare keys add no overhead.
    `rows` is read twice and should be a scan or a checkpoint.
    """
    salt_col = unique_column_name(rows, f"{key}_salt")
    salted_df = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), F.lit(_N_SALT_BUCKETS))
    )
    replicated_df = salted_df.select(key, salt_col).distinct().join(table, key)
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def sized_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join with a narrow table, using a broadcast join if it has few enough rows and a salted join otherwise.

    `max_rows` is a known upper bound on its row count. If omitted, `table` is counted first and should be checkpointed.
    """
    if (table.count() if max_rows is None else max_rows) <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how)
