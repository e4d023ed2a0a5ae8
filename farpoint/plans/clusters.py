"""Queries that summarize historical records using the supplied centers, without refitting."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.operators import evaluation, summaries
from farpoint.operators.model import models_from_center_sets
from farpoint.operators.silhouette import compute_silhouette_scores
from farpoint.plans.inputs import RAW_ENCODING, QueryInputs
from farpoint.sources.tables import repartition_if_needed


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to its nearest center and compute the squared distance."""
    inputs = QueryInputs(spark, data_dir)
    return (
        inputs.supplied_model()
        .assign(inputs.history)
        .select("record_id", "cluster", "sq_dist")
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records in each of 100 clusters on unscaled numeric features, showing dominant, tiny and empty clusters."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.compute_cluster_sizes(
        inputs.history, inputs.supplied_model(100, RAW_ENCODING)
    )


def sample_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sizes of 100 clusters on unscaled numeric features from a 1% sample."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.estimate_cluster_sizes(
        inputs.history, inputs.supplied_model(100, RAW_ENCODING), fraction=0.01
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, categorical modes and numeric means in original units."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.profile_clusters(inputs.history, inputs.supplied_model())


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts per cluster, ranked by descending frequency."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.rank_label_counts(inputs.supplied_model().assign(inputs.history))


def cluster_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label entropy of each cluster."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.compute_cluster_entropy(
        summaries.label_counts(inputs.supplied_model().assign(inputs.history))
    )


def score_center_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost and label entropy of every supplied center set in a single scoring pass."""
    inputs = QueryInputs(spark, data_dir)
    models = models_from_center_sets(inputs.center_sets, inputs.encoding)
    scores = evaluation.score_models(
        repartition_if_needed(inputs.history), list(models.values())
    )
    return evaluation.score_table(spark, "k int", dict(zip(models, scores))).drop(
        "largest_size"
    )


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster silhouette scores for every supplied center set. Labels are not required."""
    inputs = QueryInputs(spark, data_dir)
    return compute_silhouette_scores(
        inputs.history, models_from_center_sets(inputs.center_sets, inputs.encoding)
    )
