"""Queries that run a streaming job over all available input and return its stored output.

Each takes an optional `folder` for the job's checkpoints and tables. Rerunning with the same folder
reuses the model from the first run and processes only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.detector import (
    DEFAULT_RANK,
    Detector,
    fit_detector,
    load_or_create_detector,
)
from farpoint.operators.features import CONNECTION_FEATURES
from farpoint.plans.inputs import NUMERIC_FEATURES, QueryInputs
from farpoint.sources.storage import new_scratch_path
from farpoint.sources.tables import stream_table
from farpoint.streaming.alerts import AnomalyAlerts, HourlyAlertRates, TopAnomalies
from farpoint.streaming.ingest import CaptureIngest
from farpoint.streaming.learning import DailyKMeans, RunningScaler
from farpoint.streaming.refit import RefitPolicy, RefittingScorer


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append capture lines to the typed table as they arrive, quarantining malformed ones."""
    job = CaptureIngest(spark, folder or new_scratch_path(spark, "ingest"))
    return job.run(stream_table(spark, data_dir, "conn_lines")).records()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit exactly one alert per streamed connection scoring at or above the threshold calibrated on the history."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "alerts")
    detector = load_or_create_detector(spark, folder, inputs.supplied_detector)
    return AnomalyAlerts(spark, folder, detector).run(inputs.live_feed).alerts()


def stream_hourly_alert_rates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count streamed connections and alerts per hour, assigning late rows to their event-time hour."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "rates")
    detector = load_or_create_detector(spark, folder, inputs.supplied_detector)
    return HourlyAlertRates(spark, folder, detector).run(inputs.live_feed).rates()


def stream_top_anomalies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a running top 100 of feed connections by anomaly score."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "top")
    model = load_or_create_detector(
        spark, folder, lambda: Detector(inputs.supplied_model())
    ).model
    return TopAnomalies(spark, folder, model).run(inputs.live_feed).top()


def stream_scaler_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each numeric feature's mean and standard deviation over the history and feed, updating per micro-batch."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "scaler")
    profile_df = (
        RunningScaler(spark, folder, inputs.history, NUMERIC_FEATURES)
        .run(inputs.live_feed)
        .profile()
    )
    return profile_df.selectExpr(
        "feature", "n_valid AS n_rows", "mean_value", "std_dev"
    )


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the supplied centers incrementally with each day of the feed and return their coordinates."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "centers")
    initial_model = load_or_create_detector(
        spark, folder, lambda: Detector(inputs.supplied_model())
    ).model
    centers_df = (
        DailyKMeans(spark, folder, initial_model).run(inputs.live_feed).centers()
    )
    return centers_df.select(
        "cluster", F.posexplode("center").alias("slot", "center_value"), "n_connections"
    )


def stream_detector_refit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the feed, starting with a detector trained on the history and refitting every five days."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "refit")
    initial_detector = load_or_create_detector(
        spark, folder, lambda: fit_detector(inputs.history, CONNECTION_FEATURES)
    )
    policy = RefitPolicy(
        alert_share=min(DEFAULT_RANK / initial_detector.model.encoding.n_rows, 1.0)
    )
    return (
        RefittingScorer(spark, folder, initial_detector, policy)
        .run(inputs.live_feed)
        .scores()
    )
