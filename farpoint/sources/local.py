"""Build DataFrames from small driver-side results, such as cluster centers or one score per k."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def local_table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema `ddl`.

    Going through Arrow yields a local relation: its size is known to the optimizer, and reading it
    starts no Python task.
    """
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    table = pa.table(
        dict(zip(schema.names, map(list, columns), strict=True)),
        schema=to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def add_placeholder_rows(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Append an otherwise null row for each `key` from 0 to `n_keys` - 1, so that grouping yields every key."""
    placeholders_df = df.sparkSession.range(0, n_keys, 1, 1).select(
        F.col("id").cast("int").alias(key)
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)
