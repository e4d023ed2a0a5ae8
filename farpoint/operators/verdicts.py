"""Analyst verdicts on connections. If a connection has multiple verdicts, the latest takes precedence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_scores_and_verdicts(
    scored_df: DataFrame, verdicts_df: DataFrame, keys: Sequence[str] = ("conn_id",)
) -> DataFrame:
    """Return one row per key found in either input, with nullable `score` and `verdict` structs."""
    score_structs_df = scored_df.select(
        *keys, F.struct("cluster", "sq_dist", "is_flagged").alias("score")
    )
    verdict_structs_df = verdicts_df.select(
        *keys, F.struct("decided_at", "verdict_id", "label").alias("verdict")
    )
    return merge_by_connection(
        score_structs_df.unionByName(verdict_structs_df, allowMissingColumns=True), keys
    )


def merge_by_connection(df: DataFrame, keys: Sequence[str] = ("conn_id",)) -> DataFrame:
    """Merge rows containing a `score`, a `verdict` or both into one row per key.

    Redelivered records have identical scores, and verdicts sort by timestamp and then id, so `max`
    works for both and makes the merge idempotent and order-independent. Unlike a join, partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    return df.groupBy(*keys).agg(
        F.max("score").alias("score"), F.max("verdict").alias("verdict")
    )


def get_scored_connections(merged_df: DataFrame) -> DataFrame:
    """Flatten the merged rows that have a score, dropping verdicts with no matching connection."""
    return merged_df.filter("score IS NOT NULL").select(
        "conn_id", "score.*", "verdict.verdict_id", "verdict.label"
    )


def with_latest_verdict(scored_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Deduplicate scored connections and add the `verdict_id` and `label` of each one's latest verdict, if any."""
    return get_scored_connections(merge_scores_and_verdicts(scored_df, verdicts_df))


def summarize_alerts_by_verdict(
    scored_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Return `n_connections`, `n_flagged` and `flagged_share` grouped by latest verdict label, including null."""
    return (
        with_latest_verdict(scored_df, verdicts_df)
        .groupBy("label")
        .agg(
            F.count("*").alias("n_connections"),
            F.count_if("is_flagged").alias("n_flagged"),
        )
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_connections"))
    )
