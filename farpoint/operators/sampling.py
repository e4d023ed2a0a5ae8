"""Sampling without replacement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import in_hash_sample, uniform

DEFAULT_SEED = 42
_COPIES_PER_RUN = 100_000


def random_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability `fraction`. Deterministic for the same seed and input files."""
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def hash_sample_by_key(
    df: DataFrame, key_col: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows by key hash, so the selection is stable across reordering, repartitioning and appends."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    return df.filter(in_hash_sample(key_col, fraction, seed))


def hash_sample_without_key(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows like `hash_sample_by_key` when there is no key column. Requires a shuffle.

    Duplicate rows are counted and numbered so that each copy is sampled independently. Heavily duplicated
    rows are split into chunks and spread across tasks to avoid skew.
    """
    counts_df = df.select(F.struct("*").alias("record")).groupBy("record").count()
    chunks_df = counts_df.selectExpr(
        "*",
        "xxhash64(string(record)) AS hash",
        f"explode(sequence(1, count, {_COPIES_PER_RUN}L)) AS first",
    )
    balanced_df = chunks_df.filter("first = 1").union(
        chunks_df.filter("first > 1").repartition("hash", "first")
    )
    copies_df = balanced_df.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPIES_PER_RUN - 1}, count))) AS copy",
    )
    return copies_df.filter(
        uniform(F.lit(seed), F.col("hash"), F.col("copy")) < fraction
    ).select("record.*")
