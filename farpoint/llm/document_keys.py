"""Build document keys and filter documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column, unique_column_name
from farpoint.operators import joins


def document_key(doc_id: str, text: str) -> Column:
    """Return a composite key, a struct of `doc_id` and `text_hash`, that works even for null or duplicate ids."""
    return F.struct(
        column(doc_id).cast("bigint").alias("doc_id"),
        F.xxhash64(column(text)).alias("text_hash"),
    )


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a `semi` or `anti` join against `keys`, a checkpointed single-column DataFrame.

    Small key sets are broadcast to avoid shuffling `df`.
    """
    key_col = unique_column_name(df, "listed")
    n_keys = keys.count()
    if n_keys == 0:
        return df.filter(F.lit(how == "anti"))
    lookup = keys.toDF(key_col)
    return df.join(
        F.broadcast(lookup) if n_keys <= joins.MAX_BROADCAST_ROWS else lookup,
        key == F.col(key_col),
        how,
    )
