"""Cluster summaries for a single model: sizes, label distributions and feature profiles.

Rows are aggregated per cluster first, so a skewed cluster that holds most of the table costs
no more than a small one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column, quoted
from farpoint.operators.model import ClusterModel
from farpoint.operators.profiling import stack_categories
from farpoint.operators.ranking import add_group_row_numbers
from farpoint.operators.sampling import DEFAULT_SEED, random_sample
from farpoint.sources.local import local_table
from farpoint.sources.storage import checkpoint_dataframe


def label_counts(assigned_df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return `n_rows` for each observed (`cluster`, `label`) pair. Null counts as its own label."""
    return assigned_df.groupBy("cluster", column(label_col).alias("label")).agg(
        F.count("*").alias("n_rows")
    )


def rank_label_counts(assigned_df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return `label_counts` with each label's rank (`place`) within its cluster, most frequent first."""
    return add_group_row_numbers(
        label_counts(assigned_df, label_col),
        "cluster",
        [F.desc("n_rows"), F.asc_nulls_last("label")],
    )


def build_label_report(
    df: DataFrame, model: ClusterModel, label_col: str = "label"
) -> DataFrame:
    """Return label counts per cluster, along with the cluster's `center`."""
    return model.with_center(label_counts(model.assign(df), label_col))


def compute_cluster_entropy(
    counts_df: DataFrame, keys: Sequence[str] = ("cluster",), totals: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_labels`, `entropy` (in nats) and `weighted_entropy` per cluster from `label_counts` output.

    `keys` are the columns that identify a cluster, and `totals` lists additional columns to sum.
    """
    n_rows = F.col("n_rows")
    clusters_df = counts_df.groupBy(*keys).agg(
        F.sum(n_rows).alias("n_rows"),
        F.count("*").cast("int").alias("n_labels"),
        (F.log(F.sum(n_rows)) - F.sum(n_rows * F.log(n_rows)) / F.sum(n_rows)).alias(
            "entropy"
        ),
        *(F.sum(name).alias(name) for name in totals),
    )
    # Clamp to the valid range to absorb floating-point error. A single label must give exactly 0.
    entropy = F.greatest(F.lit(0.0), F.least("entropy", F.log("n_labels")))
    return clusters_df.withColumns(
        {"entropy": entropy, "weighted_entropy": n_rows * entropy}
    )


def get_majority_labels(assigned_df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return each cluster's most frequent non-null `label` and its `share` of the cluster's labelled records.

    Clusters with no labelled records are omitted.
    """
    top_label = F.min(F.struct((-F.col("n_rows")).alias("rarity"), "label"))
    counts_df = label_counts(assigned_df, label_col).filter(F.col("label").isNotNull())
    return counts_df.groupBy("cluster").agg(
        top_label["label"].alias("label"),
        (F.max("n_rows") / F.sum("n_rows")).alias("share"),
    )


def with_majority_label(
    assigned_df: DataFrame, labelled_df: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Add to each row its cluster's most frequent `label` in `labelled_df` and that label's `share`."""
    # Safe to broadcast: at most one row per cluster.
    majority_df = F.broadcast(
        checkpoint_dataframe(get_majority_labels(labelled_df, label_col))
    )
    return assigned_df.join(majority_df, "cluster", "left").select(
        assigned_df["*"], majority_df["label"], majority_df["share"]
    )


def compute_cluster_sizes(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return `n_rows` and `share` for every cluster, including empty clusters."""
    sizes = model.sizes(df)
    rows = zip(range(model.k), sizes, sizes / max(sizes.sum(), 1))
    return local_table(
        df.sparkSession, "cluster int, n_rows bigint, share double", rows
    )


def estimate_cluster_sizes(
    df: DataFrame, model: ClusterModel, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `n_sampled` and `estimated_rows` for every cluster. Only sampled records are assigned to clusters."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    sample_counts = model.sizes(random_sample(df, fraction, seed))
    rows = [
        (cluster, n_sampled, round(n_sampled / fraction))
        for cluster, n_sampled in enumerate(sample_counts)
    ]
    return local_table(
        df.sparkSession, "cluster int, n_sampled bigint, estimated_rows bigint", rows
    )


def profile_clusters(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return `n_rows`, categorical feature modes and unscaled numeric feature means for each non-empty cluster."""
    features = model.encoding.features
    numeric_cols = [quoted(name) for name in features.numeric]
    # Score once and pre-aggregate by cluster and category combination; later steps read only this checkpoint.
    grouped_df = checkpoint_dataframe(
        model.assign(df)
        .groupBy("cluster", *map(column, features.categorical))
        .agg(
            F.count("*").alias("n_rows"),
            *(F.expr(f"sum(double({name})) AS {name}") for name in numeric_cols),
        )
    )
    profiles_df = grouped_df.groupBy("cluster").agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.expr(f"sum({name}) / sum(n_rows) AS {name}") for name in numeric_cols),
    )
    if features.categorical:
        sort_key = F.struct(-F.col("n_rows"), F.col("category"))
        mode_exprs = [
            F.min(F.when(F.col("feature") == name, sort_key))["category"].alias(name)
            for name in features.categorical
        ]
        category_counts_df = (
            stack_categories(
                grouped_df, features.categorical, keep=("cluster", "n_rows")
            )
            .groupBy("cluster", "feature", "category")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        profiles_df = profiles_df.join(
            category_counts_df.groupBy("cluster").agg(*mode_exprs), "cluster"
        )
    return profiles_df.selectExpr(
        "cluster", "n_rows", *map(quoted, features.categorical), *numeric_cols
    )
