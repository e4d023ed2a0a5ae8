"""Queries that project records into three dimensions for plotting."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.jobs.captures import CaptureTable
from farpoint.jobs.study import DEFAULT_STUDY_SETTINGS
from farpoint.operators.clustering import fit_kmeans
from farpoint.operators.projection import (
    AXES,
    build_anomaly_plot,
    build_cluster_plot,
    compute_principal_components,
    compute_singular_vectors,
)
from farpoint.plans.inputs import RAW_ENCODING, QueryInputs
from farpoint.sources.connections import NUMERIC_COLUMNS
from farpoint.sources.storage import new_scratch_path, write_table


def random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record's unscaled numeric features using a normalized Gaussian matrix."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.projection().apply(inputs.history).select("record_id", *AXES)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance of the first three principal components."""
    return compute_principal_components(
        QueryInputs(spark, data_dir).history, NUMERIC_COLUMNS
    ).loadings(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record onto the first three principal components of the scaled numeric features."""
    history_df = QueryInputs(spark, data_dir).history
    return (
        compute_principal_components(history_df, NUMERIC_COLUMNS)
        .projection()
        .apply(history_df)
        .select("record_id", *AXES)
    )


def svd_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record onto the top three right singular vectors of the scaled numeric features."""
    history_df = QueryInputs(spark, data_dir).history
    return (
        compute_singular_vectors(history_df, NUMERIC_COLUMNS)
        .projection()
        .apply(history_df)
        .select("record_id", *AXES)
    )


def anomaly_plot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plot coordinates for all anomalies and a 1% background sample."""
    inputs = QueryInputs(spark, data_dir)
    plot_df = build_anomaly_plot(
        inputs.history,
        inputs.supplied_model(),
        inputs.projection(),
        "record_id",
        DEFAULT_STUDY_SETTINGS.plot_fraction,
    )
    return plot_df.select("record_id", "cluster", "is_flagged", *AXES)


def cluster_plot_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster the capture lines, write centers and sampled cluster sizes, and return a 1% sample colored by cluster."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "plot")
    records_df = CaptureTable(spark, f"{folder}/captures").load(inputs.lines).records()
    model = fit_kmeans(
        records_df,
        RAW_ENCODING,
        DEFAULT_STUDY_SETTINGS.plot_k,
        DEFAULT_STUDY_SETTINGS.plot_convergence,
    ).model
    plot = build_cluster_plot(
        records_df,
        model,
        inputs.projection(),
        DEFAULT_STUDY_SETTINGS.plot_fraction,
        key="line_id",
    )
    write_table(model.center_table(spark).coalesce(1), f"{folder}/centers")
    write_table(plot.sampled_sizes, f"{folder}/sampled_sizes")
    return model.with_center(plot.points.select("line_id", "cluster", "hue", *AXES))
