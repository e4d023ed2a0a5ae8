"""Queries that batch-score new connections and compare them with the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.jobs.daily_scores import ScoreTable, load_days
from farpoint.jobs.detection import score_feed
from farpoint.operators import drift
from farpoint.operators.detector import Detector, fit_detector, load_or_create_detector
from farpoint.operators.features import CONNECTION_FEATURES
from farpoint.operators.model import models_from_center_sets
from farpoint.operators.review import group_incidents
from farpoint.operators.summaries import with_majority_label
from farpoint.operators.verdicts import summarize_alerts_by_verdict
from farpoint.plans.inputs import QueryInputs
from farpoint.sources.storage import new_scratch_path
from farpoint.sources.tables import repartition_if_needed


def score_new_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each new connection using the supplied centers and a threshold calibrated on the history."""
    inputs = QueryInputs(spark, data_dir)
    return score_feed(
        inputs.feed,
        inputs.supplied_detector(),
        folder or new_scratch_path(spark, "scores"),
    ).scores


def saved_detector_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save a detector, then score the feed using only the reloaded copy.

    Each center appears once, on the row with the lowest `conn_id` in its cluster.
    """
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "scoring")
    fit_detector(inputs.history, CONNECTION_FEATURES).save(spark, f"{folder}/detector")

    detector = Detector.load(spark, f"{folder}/detector")
    scores_df = score_feed(inputs.feed, detector, f"{folder}/scores").scores
    centers_df = detector.model.with_center(
        scores_df.groupBy("cluster").agg(F.min("conn_id").alias("conn_id"))
    )
    return scores_df.join(
        F.broadcast(centers_df), ["conn_id", "cluster"], "left"
    ).select(
        "conn_id",
        "cluster",
        "sq_dist",
        detector.threshold_column(),
        "is_flagged",
        "center",
    )


def new_rows_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplied model's cost on the history and the feed to check how well it generalizes."""
    inputs = QueryInputs(spark, data_dir)
    models = models_from_center_sets(inputs.center_sets, inputs.encoding)
    return drift.cost_on_new_rows(
        repartition_if_needed(inputs.history),
        repartition_if_needed(inputs.feed),
        models,
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category values in the feed that do not appear in any valid historical record."""
    inputs = QueryInputs(spark, data_dir)
    return drift.unseen_categories(inputs.history, inputs.feed, CONNECTION_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the history and the feed, including features zeroed out by scaling."""
    inputs = QueryInputs(spark, data_dir)
    return drift.feature_drift(inputs.history, inputs.feed, CONNECTION_FEATURES)


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's cluster distribution with the historical baseline to decide when to refit."""
    inputs = QueryInputs(spark, data_dir)
    return drift.cluster_drift(inputs.history, inputs.feed, inputs.supplied_model())


def daily_score_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert daily scores and verdicts into the score table. Rerun with the same `folder` to resume."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "scores")
    detector = load_or_create_detector(spark, folder, inputs.supplied_detector)
    return load_days(ScoreTable(spark, folder), inputs.feed, inputs.verdicts, detector)


def alert_verdict_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the detector's alerts on the feed by latest analyst verdict."""
    inputs = QueryInputs(spark, data_dir)
    return summarize_alerts_by_verdict(
        inputs.supplied_detector().score(inputs.feed), inputs.verdicts
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each service's alerts into incidents with a 30-minute gap, so a burst is reviewed only once."""
    inputs = QueryInputs(spark, data_dir)
    return group_incidents(
        inputs.supplied_detector().anomalies(inputs.feed), "service", gap_minutes=30
    )


def suggest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical majority label of each new connection's cluster, with its share of that cluster."""
    inputs = QueryInputs(spark, data_dir)
    model = inputs.supplied_model()
    assignments_df = model.assign(inputs.feed).select("conn_id", "cluster").distinct()
    return with_majority_label(assignments_df, model.assign(inputs.history))


def refresh_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the history and feed, preserving cluster IDs, and return each cluster's row counts from both."""
    inputs = QueryInputs(spark, data_dir)
    return drift.refresh_detector(
        inputs.history, inputs.feed, CONNECTION_FEATURES, inputs.centers()
    ).clusters
