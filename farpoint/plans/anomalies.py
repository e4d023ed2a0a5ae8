"""Queries for detecting and evaluating anomalies in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import detector, review
from farpoint.operators.clustering import refine_model
from farpoint.operators.features import CONNECTION_FEATURES, Features
from farpoint.plans.inputs import QueryInputs
from farpoint.sources.connections import BENIGN_LABEL

LINE_ITEM_FEATURES = Features(
    numeric=("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    categorical=("l_returnflag", "l_linestatus"),
)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 180 clusters on all features and return the connections farthest from their center."""
    anomalies_df, fitted_detector = detector.detect_anomalies(
        QueryInputs(spark, data_dir).history, CONNECTION_FEATURES
    )
    return fitted_detector.model.with_center(anomalies_df)


def detect_anomalies_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same detector on order line items, which have no key or label column."""
    items_df = (
        QueryInputs(spark, data_dir)
        .table("lineitem")
        .select("l_orderkey", "l_linenumber", *LINE_ITEM_FEATURES.names)
    )
    anomalies_df, fitted_detector = detector.detect_anomalies(
        items_df, LINE_ITEM_FEATURES
    )
    return fitted_detector.model.with_center(anomalies_df)


def detect_anomalies_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector deterministically: fit from the supplied centers, set the threshold and flag anomalies."""
    inputs = QueryInputs(spark, data_dir)
    model = refine_model(inputs.history, inputs.supplied_model()).model
    anomalies_df, fitted_detector = detector.find_anomalies(
        inputs.history, model, tolerance=detector.FITTED_TOLERANCE
    )
    return anomalies_df.select("*", fitted_detector.threshold_column())


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold (the 100th largest distance) and flagged record count for the supplied centers."""
    inputs = QueryInputs(spark, data_dir)
    return review.summarize_threshold(inputs.history, inputs.supplied_model())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper distance quantiles, for choosing a threshold that flags a given fraction of traffic."""
    inputs = QueryInputs(spark, data_dir)
    return review.estimate_distance_quantiles(
        inputs.supplied_model().assign(inputs.history), (0.5, 0.9, 0.99, 0.999)
    )


def filter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records whose distance to the nearest supplied center is at or above the threshold."""
    inputs = QueryInputs(spark, data_dir)
    return detector.find_anomalies(inputs.history, inputs.supplied_model()).anomalies


def anomaly_label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged records per label, including the benign label."""
    inputs = QueryInputs(spark, data_dir)
    return review.summarize_by_label(inputs.history, inputs.supplied_model())


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected attacks and false positives at threshold ranks from 10 to 100,000."""
    inputs = QueryInputs(spark, data_dir)
    ranks = (10, 100, 1_000, 10_000, 100_000)
    return review.evaluate_thresholds(
        inputs.history, inputs.supplied_model(), ranks, F.col("label") != BENIGN_LABEL
    )


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that contribute most to each flagged record's distance from its center."""
    inputs = QueryInputs(spark, data_dir)
    anomalies_df, supplied_detector = detector.find_anomalies(
        inputs.history, inputs.supplied_model()
    )
    return review.explain_distances(anomalies_df, supplied_detector.model, "record_id")


def blind_spot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the ten smallest fitted clusters, which can be outliers yet fall below the threshold."""
    inputs = QueryInputs(spark, data_dir)
    records_df = review.find_small_cluster_records(
        inputs.history,
        refine_model(inputs.history, inputs.supplied_model()),
        n_clusters=10,
    )
    return records_df.select("record_id", "cluster", "cluster_rows", "is_flagged")


def farthest_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's 20 records farthest from its center, most of which a global threshold misses."""
    inputs = QueryInputs(spark, data_dir)
    farthest_df = review.get_farthest_per_cluster(
        inputs.supplied_model().assign(inputs.history), "record_id", n=20
    )
    return farthest_df.select("cluster", "place", "record_id", "sq_dist", "label")
