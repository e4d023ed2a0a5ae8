"""End-to-end detection jobs: write an anomaly report from capture lines, and score new connections."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from farpoint.jobs.captures import CaptureTable
from farpoint.operators.detector import (
    DEFAULT_K,
    DEFAULT_RANK,
    Detection,
    Detector,
    detect_anomalies,
)
from farpoint.operators.features import Features, diagnose_unusable
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.sources.capture_csv import CONNECTION_CSV_SCHEMA, Layout
from farpoint.sources.storage import require_empty, write_table


def detect_in_captures(
    lines: DataFrame,
    output_dir: str,
    k: int = DEFAULT_K,
    rank: int = DEFAULT_RANK,
    seed: int = DEFAULT_SEED,
    csv_schema: Layout = CONNECTION_CSV_SCHEMA,
    exclude: Sequence[str] = ("label",),
) -> Detection:
    """Detect anomalies in raw CSV lines, using all fields not in `exclude` as features. No key column is required.

    `output_dir` must be new or empty, and receives:

    - `captures`: the typed records and the malformed lines,
    - `incomplete`: well-formed lines with a missing feature value,
    - `detector`: the fitted detector,
    - `anomalies`: the flagged records with `cluster`, `sq_dist` and `center`.
    """
    spark = lines.sparkSession
    features = Features.from_schema(csv_schema.schema, exclude)
    require_empty(spark, output_dir)
    captures = CaptureTable(spark, f"{output_dir}/captures").load(lines, csv_schema)
    diagnose_unusable(captures.incomplete(), features).write.parquet(
        f"{output_dir}/incomplete"
    )
    anomalies, detector = detect_anomalies(
        captures.records(), features, k, rank, seed=seed
    )
    detector.save(spark, f"{output_dir}/detector")
    return Detection(
        write_table(detector.model.with_center(anomalies), f"{output_dir}/anomalies"),
        detector,
    )


class ScoredFeed(NamedTuple):
    """Deduplicated connections, each either scored or quarantined with its full record and invalid features."""

    scores: DataFrame
    quarantined: DataFrame


def score_feed(feed: DataFrame, detector: Detector, output_dir: str) -> ScoredFeed:
    """Score a feed and write it to the new folder `output_dir`, quarantining unscorable records in the same scan.

    Redelivered records are deduplicated after scoring, once each row is reduced to its ID and four result columns.
    """
    output_cols = (
        "conn_id",
        "cluster",
        "sq_dist",
        "is_flagged",
        "has_unseen",
        "unusable",
        "quarantined",
    )
    results = write_table(
        detector.score_or_set_aside(feed).select(*output_cols).distinct(),
        output_dir,
        ["quarantined"],
    )
    return ScoredFeed(
        results.filter("NOT quarantined").drop("unusable", "quarantined"),
        diagnose_unusable(
            results.filter("quarantined").select("unusable.*"),
            detector.model.encoding.features,
        ),
    )
