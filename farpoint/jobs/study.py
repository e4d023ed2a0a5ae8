"""End-to-end study job: load data, profile labels, sweep k, report clusters, detect anomalies and build plot data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.jobs.captures import CaptureTable
from farpoint.operators.clustering import (
    Clustering,
    Trial,
    fit_points,
    fit_trials,
    cache_training_points,
)
from farpoint.operators.detector import (
    DEFAULT_K,
    DEFAULT_RANK,
    Detector,
    calibrate_on_points,
)
from farpoint.operators.encoding import fit_encoding
from farpoint.operators.evaluation import score_and_report
from farpoint.operators.features import Features
from farpoint.operators.lloyd import QUICK, THOROUGH, Convergence
from farpoint.operators.profiling import most_frequent_labels
from farpoint.operators.projection import build_cluster_plot, build_random_projection
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.sources.capture_csv import CONNECTION_CSV_SCHEMA, Layout
from farpoint.sources.local import local_table
from farpoint.sources.storage import require_empty, write_table

# Fitted models keyed by (study step, k).
_Fits = Mapping[tuple[str, int], Clustering]


@dataclass(frozen=True)
class StudySettings:
    """Study configuration: the input CSV schema, the k values to sweep and the reporting parameters.

    Every column is used as a feature except `label` and those in `exclude`. The label column is optional.
    """

    layout: Layout = CONNECTION_CSV_SCHEMA
    label: str = "label"
    exclude: tuple[str, ...] = ()
    n_labels: int = 25
    first_k: int = 2
    raw_ks: tuple[int, ...] = tuple(range(20, 101, 20))
    scaled_ks: tuple[int, ...] = tuple(range(60, 271, 30))
    chosen_k: int = DEFAULT_K
    rank: int = DEFAULT_RANK
    plot_k: int = 100
    plot_convergence: Convergence = Convergence(max_iterations=40, tolerance=1e-4)
    plot_fraction: float = 0.01
    seed: int = DEFAULT_SEED


DEFAULT_STUDY_SETTINGS = StudySettings()


def run_study(
    lines: DataFrame,
    output_dir: str,
    weights: DataFrame | None = None,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> DataFrame:
    """Run every step on raw capture lines and return a summary with columns `step`, `k`, `measure` and `value`.

    Each step writes its table to a subdirectory of `output_dir`, which must be new or empty. The lines are
    parsed once, and the models are fitted in two groups that each share their passes over the data: one on
    the numeric features and one on all features. The records are then scored once per group and once for
    anomaly detection. If `weights` is omitted, the plot uses a random projection generated from the seed.
    """
    spark = lines.sparkSession
    label_col = settings.label
    has_label = label_col in settings.layout.types
    features = Features.from_schema(
        settings.layout.schema, [*settings.exclude, *([label_col] if has_label else [])]
    )
    require_empty(spark, output_dir)
    projection = build_random_projection(features.numeric, weights, settings.seed)
    captures = CaptureTable(spark, f"{output_dir}/captures").load(
        lines, settings.layout
    )
    records = (
        captures.records()
        if has_label
        else captures.records().withColumn(label_col, F.lit(None).cast("string"))
    )

    numeric_fits = _fit_numeric(records, features, settings)
    mixed_fits, detector = _fit_mixed(records, features, settings)
    detector.save(spark, f"{output_dir}/detector")
    numeric_scores, first_report = _score_fits(
        records, numeric_fits, ("first_clustering", settings.first_k), label_col
    )
    mixed_scores, chosen_report = _score_fits(
        records, mixed_fits, ("mixed_sweep", settings.chosen_k), label_col
    )
    plot_model = numeric_fits["plot", settings.plot_k].model
    line_id_col = "line_id" if "line_id" in lines.columns else None
    plot = build_cluster_plot(
        records,
        plot_model,
        projection,
        settings.plot_fraction,
        line_id_col,
        settings.seed,
    )

    tables = {
        "labels": most_frequent_labels(records, settings.n_labels, label_col),
        "first_clustering": first_report,
        "cluster_labels": chosen_report,
        "anomalies": detector.anomalies(records),
        "plot_points": plot.points,
        "plot_sizes": plot.sampled_sizes,
    }
    written_tables = {
        name: write_table(table, f"{output_dir}/{name}")
        for name, table in tables.items()
    }

    encoding = detector.model.encoding
    metrics = [
        ("load", None, "loaded_lines", encoding.n_rows + encoding.n_unusable),
        ("load", None, "rejected_lines", captures.rejected().count()),
        ("load", None, "incomplete_records", encoding.n_unusable),
        *numeric_scores,
        *mixed_scores,
        ("anomalies", settings.chosen_k, "threshold", detector.threshold),
        (
            "anomalies",
            settings.chosen_k,
            "flagged_records",
            written_tables["anomalies"].count(),
        ),
        (
            "plot",
            settings.plot_k,
            "sampled_records",
            written_tables["plot_points"].count(),
        ),
    ]
    rows = [(step, k, measure, float(value)) for step, k, measure, value in metrics]
    summary = local_table(
        spark, "step string, k int, measure string, value double", rows
    )
    return write_table(summary.coalesce(1), f"{output_dir}/summary")


def _fit_numeric(
    records: DataFrame, features: Features, settings: StudySettings
) -> _Fits:
    scaled_encoding = fit_encoding(records, features.numeric_only())
    raw_encoding = scaled_encoding.without_scaling()
    steps = [
        ("first_clustering", raw_encoding, [settings.first_k], QUICK),
        ("raw_sweep", raw_encoding, settings.raw_ks, QUICK),
        ("tuned_raw_sweep", raw_encoding, settings.raw_ks, THOROUGH),
        ("scaled_sweep", scaled_encoding, settings.scaled_ks, THOROUGH),
        ("plot", raw_encoding, [settings.plot_k], settings.plot_convergence),
    ]
    trials = {
        (step, k): Trial(encoding, k, convergence, settings.seed)
        for step, encoding, ks, convergence in steps
        for k in ks
    }
    return dict(zip(trials, fit_trials(records, list(trials.values()))))


def _fit_mixed(
    records: DataFrame, features: Features, settings: StudySettings
) -> tuple[_Fits, Detector]:
    encoding = fit_encoding(records, features)
    ks = sorted({*settings.scaled_ks, settings.chosen_k})
    with cache_training_points(records, [encoding]) as points:
        fits = dict(
            zip(
                ks,
                fit_points(
                    points, [Trial(encoding, k, THOROUGH, settings.seed) for k in ks]
                ),
            )
        )
        detector = calibrate_on_points(
            points, fits[settings.chosen_k].model, settings.rank
        )
    return {("mixed_sweep", k): fit for k, fit in fits.items()}, detector


def _score_fits(
    records: DataFrame, fits: _Fits, report_key: tuple[str, int], label_col: str
) -> tuple[list[tuple], DataFrame]:
    scores, report = score_and_report(
        records, {key: fit.model for key, fit in fits.items()}, report_key, label_col
    )
    metrics = [
        (*key, measure, value)
        for key, fit in fits.items()
        for measure, value in {
            **scores[key]._asdict(),
            "iterations": fit.iterations,
        }.items()
    ]
    return metrics, report
