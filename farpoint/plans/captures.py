"""Queries on raw capture lines."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.jobs.captures import CaptureTable
from farpoint.jobs.detection import detect_in_captures
from farpoint.jobs.study import DEFAULT_STUDY_SETTINGS, run_study
from farpoint.operators.profiling import most_frequent_labels
from farpoint.plans.inputs import QueryInputs
from farpoint.sources.capture_csv import (
    infer_csv_schema,
    infer_types,
    rejected_lines,
    parse_valid_lines,
)
from farpoint.sources.connections import FIELD_TYPES
from farpoint.sources.storage import new_scratch_path


def load_connection_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load CSV lines into a persisted, typed 42-column table and quarantine malformed lines.

    Reruns with the same `folder` are incremental: only new or modified capture files are loaded.
    """
    table = CaptureTable(spark, folder or new_scratch_path(spark, "captures"))
    return table.load(QueryInputs(spark, data_dir).lines).records().select(*FIELD_TYPES)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and rejection reason for each line that fails validation."""
    return rejected_lines(QueryInputs(spark, data_dir).table("conn_lines")).drop("line")


def csv_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent labels among the valid lines."""
    return most_frequent_labels(
        parse_valid_lines(QueryInputs(spark, data_dir).table("conn_lines")),
        DEFAULT_STUDY_SETTINGS.n_labels,
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's inferred data type and its value counts per type."""
    return infer_types(QueryInputs(spark, data_dir).lines)


def load_inferred_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all 42-field lines using known column names and inferred types, and quarantine the rest."""
    lines_df = QueryInputs(spark, data_dir).lines
    table = CaptureTable(spark, folder or new_scratch_path(spark, "captures"))
    return table.load(lines_df, infer_csv_schema(lines_df)).records().drop("file_name")


def detect_anomalies_in_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect anomalous connections in CSV lines that have no key, and write a report."""
    lines_df = QueryInputs(spark, data_dir).lines.select("file_name", "line")
    return detect_in_captures(
        lines_df, folder or new_scratch_path(spark, "detection")
    ).anomalies.drop("file_name")


def full_study_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full study on the capture lines, write every output table and return a summary of all steps."""
    inputs = QueryInputs(spark, data_dir)
    return run_study(
        inputs.lines,
        folder or new_scratch_path(spark, "study"),
        inputs.table("projection_weights"),
    )
