"""Queries that fit a single model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import in_hash_sample, literal_array
from farpoint.jobs.study import DEFAULT_STUDY_SETTINGS
from farpoint.operators import clustering
from farpoint.operators.detector import DEFAULT_K
from farpoint.operators.evaluation import cost_curve
from farpoint.operators.formula import fit_formula
from farpoint.operators.lloyd import QUICK
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.operators.summaries import build_label_report
from farpoint.plans.inputs import RAW_ENCODING, QueryInputs
from farpoint.sources.connections import CATEGORICAL_COLUMNS


def first_clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters on unscaled numeric features and report their labels, showing why scaling is needed."""
    history_df = QueryInputs(spark, data_dir).history
    return build_label_report(
        history_df,
        clustering.fit_kmeans(
            history_df, RAW_ENCODING, DEFAULT_STUDY_SETTINGS.first_k, QUICK
        ).model,
    )


def kmeans_formula(
    spark: SparkSession, data_dir: str, formula: str = "~ ."
) -> DataFrame:
    """Fit 100 clusters on the numeric features selected by `formula` and return the centers by feature name."""
    numeric_df = QueryInputs(spark, data_dir).history.drop(
        "record_id", "label", *CATEGORICAL_COLUMNS
    )
    fit = fit_formula(
        numeric_df,
        formula,
        DEFAULT_STUDY_SETTINGS.plot_k,
        DEFAULT_STUDY_SETTINGS.plot_convergence,
    )
    return fit.coordinate_table(spark).select(
        "cluster", "feature", "center_value", "n_rows"
    )


def kmeans_mixed_model(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit encoding, scaling and k-means as one model, and return each cluster's center, size and cost."""
    inputs = QueryInputs(spark, data_dir)
    return clustering.fit_kmeans(
        inputs.history, inputs.encoding, k, seed=seed
    ).cluster_table(spark)


def kmeans_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a reproducible fit initialized from the 180 supplied centers and return the final center coordinates."""
    inputs = QueryInputs(spark, data_dir)
    fit = clustering.refine_model(inputs.history, inputs.supplied_model())
    coordinates_df = fit.coordinate_table(spark).select(
        "cluster", "slot", "center_value", "n_rows"
    )
    return coordinates_df.withColumn("rounds", F.lit(fit.iterations))


def readable_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the supplied centers and return them in original units (bytes, seconds, category shares).

    Zero values and empty clusters are omitted.
    """
    inputs = QueryInputs(spark, data_dir)
    coordinates_df = clustering.refine_model(
        inputs.history, inputs.supplied_model()
    ).coordinate_table(spark)
    return coordinates_df.filter("n_rows > 0 AND original_value != 0").drop(
        "slot", "center_value"
    )


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and center shift per iteration, for tuning the iteration limit and tolerance."""
    inputs = QueryInputs(spark, data_dir)
    return clustering.convergence_trace(
        inputs.history, inputs.supplied_model(100, RAW_ENCODING)
    )


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 clusters from five independent initializations and flag the lowest-cost run."""
    restarts = clustering.fit_with_restarts(
        QueryInputs(spark, data_dir).history, RAW_ENCODING, 100, 5, QUICK
    )
    is_best = (F.col("run_no") == restarts.best_run).alias("is_best")
    runs_df = cost_curve(spark, restarts.runs, key="run_no")
    return runs_df.select(
        "run_no", "n_rows", "total_cost", "mean_cost", is_best, "centers"
    )


def compare_init_modes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare `random` and `k-means||` initialization by cost and iterations (k=100, unscaled numeric features)."""
    history_df = QueryInputs(spark, data_dir).history
    return clustering.compare_starts(
        history_df,
        RAW_ENCODING,
        DEFAULT_STUDY_SETTINGS.plot_k,
        DEFAULT_STUDY_SETTINGS.plot_convergence,
        seed,
    )


def kmeans_fit_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a 10% sample for speed and return the centers with their mean cost on the sample and on all records."""
    inputs = QueryInputs(spark, data_dir)
    is_sampled = in_hash_sample("record_id", 0.1, DEFAULT_SEED)
    fit = clustering.fit_kmeans(
        inputs.history.filter(is_sampled), inputs.encoding, DEFAULT_K
    )
    return fit.model.assign(inputs.history).agg(
        F.count("*").alias("n_rows"),
        F.lit(fit.totals.n_rows).cast("bigint").alias("n_sampled"),
        F.avg("sq_dist").alias("mean_cost"),
        F.lit(fit.totals.mean_cost).alias("sample_mean_cost"),
        literal_array(fit.model.centers.vectors.tolist(), "array<double>").alias(
            "centers"
        ),
    )


def kmeans_vector_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 clusters on a table whose features are already assembled into an array column."""
    return clustering.cluster_vector_column(
        QueryInputs(spark, data_dir).table("embeddings"), "embedding", k=20
    )
