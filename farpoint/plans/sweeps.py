"""Queries that fit multiple models in shared passes over the data to select k and the feature space."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.functions.columns import in_hash_sample
from farpoint.jobs.resumable_sweep import ResumableSweep
from farpoint.jobs.study import DEFAULT_STUDY_SETTINGS
from farpoint.operators import evaluation
from farpoint.operators.clustering import fit_with_restarts, refine_models, sweep_k
from farpoint.operators.encoding import fit_encoding
from farpoint.operators.features import CONNECTION_FEATURES
from farpoint.operators.lloyd import QUICK, THOROUGH
from farpoint.plans.inputs import NUMERIC_FEATURES, RAW_ENCODING, QueryInputs
from farpoint.sources.local import local_table
from farpoint.sources.storage import new_scratch_path, write_table
from farpoint.sources.tables import repartition_if_needed


def sweep_raw_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost for k from 20 to 100 on unscaled numeric features, with quick convergence settings."""
    fits = sweep_k(
        QueryInputs(spark, data_dir).history,
        RAW_ENCODING,
        DEFAULT_STUDY_SETTINGS.raw_ks,
        QUICK,
    )
    return evaluation.cost_curve(spark, fits).drop("iterations")


def sweep_raw_cost_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost for k from 20 to 100 on unscaled numeric features, with settings that avoid stopping early."""
    fits = sweep_k(
        QueryInputs(spark, data_dir).history,
        RAW_ENCODING,
        DEFAULT_STUDY_SETTINGS.raw_ks,
        THOROUGH,
    )
    return evaluation.cost_curve(spark, fits).withColumnRenamed("iterations", "rounds")


def sweep_scaled_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost for k from 60 to 270 on standardized numeric features."""
    history_df = QueryInputs(spark, data_dir).history
    fits = sweep_k(
        history_df,
        fit_encoding(history_df, NUMERIC_FEATURES),
        DEFAULT_STUDY_SETTINGS.scaled_ks,
    )
    return evaluation.cost_curve(spark, fits).drop("iterations")


def sweep_mixed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost for k from 60 to 270 with both numeric and one-hot features scaled."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.cost_curve(
        spark,
        sweep_k(inputs.history, inputs.encoding, DEFAULT_STUDY_SETTINGS.scaled_ks),
    ).drop("iterations")


def sweep_label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster purity by the entropy of known labels, for k from 60 to 270."""
    inputs = QueryInputs(spark, data_dir)
    history_df = repartition_if_needed(inputs.history)
    return evaluation.entropy_curve(
        history_df,
        sweep_k(history_df, inputs.encoding, DEFAULT_STUDY_SETTINGS.scaled_ks),
    )


def clustering_report(
    spark: SparkSession,
    data_dir: str,
    chosen_k: int = DEFAULT_STUDY_SETTINGS.chosen_k,
    folder: str | None = None,
) -> DataFrame:
    """Write the entropy sweep and the chosen model's label counts as two tables, and return the counts."""
    inputs = QueryInputs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "report")
    report = evaluation.clustering_report(
        repartition_if_needed(inputs.history),
        inputs.encoding,
        DEFAULT_STUDY_SETTINGS.scaled_ks,
        chosen_k,
    )
    write_table(report.entropy_by_k, f"{folder}/entropy_by_k")
    return write_table(report.label_counts, f"{folder}/label_counts")


def sweep_holdout_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cost and label entropy for k from 60 to 270 on a 20% holdout set."""
    is_holdout = in_hash_sample("record_id", 0.2, DEFAULT_STUDY_SETTINGS.seed)
    return evaluation.holdout_curve(
        QueryInputs(spark, data_dir).history,
        CONNECTION_FEATURES,
        is_holdout,
        DEFAULT_STUDY_SETTINGS.scaled_ks,
    )


def restart_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five restarts with the lowest-cost run by adjusted Rand index. Low values indicate unstable clusters."""
    inputs = QueryInputs(spark, data_dir)
    restarts = fit_with_restarts(
        inputs.history, inputs.encoding, DEFAULT_STUDY_SETTINGS.chosen_k, n_runs=5
    )
    ari_scores = evaluation.adjusted_rand_indices(
        inputs.history,
        restarts.best_model,
        [run.model for run in restarts.runs.values()],
    )
    rows = [
        (run_no, run.totals.total_cost, run_no == restarts.best_run, ari)
        for (run_no, run), ari in zip(restarts.runs.items(), ari_scores)
    ]
    return local_table(
        spark,
        "run_no int, total_cost double, is_best boolean, adjusted_rand_index double",
        rows,
    )


def compare_feature_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """What scaling and category indicators each do for purity, from the same 100 starting centers."""
    inputs = QueryInputs(spark, data_dir)
    scaled_encoding = inputs.encoding.without_categories()
    encodings = {
        "raw": scaled_encoding.without_scaling(),
        "scaled": scaled_encoding,
        "mixed": inputs.encoding,
    }
    fits = refine_models(
        inputs.history,
        [inputs.supplied_model(100, encoding) for encoding in encodings.values()],
    )
    scores = evaluation.score_models(inputs.history, [fit.model for fit in fits])
    scores_df = evaluation.score_table(
        spark, "feature_space string", dict(zip(encodings, scores))
    )
    return scores_df.select(
        "feature_space", "largest_size", "mean_cost", "mean_entropy"
    )


def resumable_k_sweep(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run a reproducible sweep over k from the supplied centers. Rerun with the same `folder` to resume."""
    inputs = QueryInputs(spark, data_dir)
    sweep = ResumableSweep(spark, folder or new_scratch_path(spark, "sweep"))
    scores_df = sweep.run(
        inputs.history,
        CONNECTION_FEATURES,
        inputs.center_sets,
        DEFAULT_STUDY_SETTINGS.scaled_ks,
    )
    return scores_df.select("k", "n_rows", "total_cost", "mean_cost", "mean_entropy")
