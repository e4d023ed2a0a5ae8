"""Anomaly detection using a clustering model and a distance threshold.

The threshold is the `rank`-th largest squared distance among the training records, including
duplicates, or the smallest if there are fewer than `rank` records. Records at or above the threshold
are flagged, so ties can result in more than `rank` anomalies.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.geometry import PointBatch, Centers, as_matrix
from farpoint.operators.clustering import Trial, fit_points, cache_training_points
from farpoint.operators.encoding import Encoding, fit_encoding
from farpoint.operators.features import Features
from farpoint.operators.lloyd import THOROUGH, Convergence, Fit, run_fits
from farpoint.operators.model import ClusterModel
from farpoint.operators.points import PointSet, read_blocks
from farpoint.operators.ranking import (
    MAX_COLLECTED_RANK,
    get_nth_largest,
    build_rank_digest,
)
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.operators.seeding import PARALLEL
from farpoint.sources.storage import (
    PartitionStore,
    read_json,
    require_empty,
    write_json,
)

DEFAULT_K = 180
DEFAULT_RANK = 100

# A fitted center is a mean, so both records in a two-record cluster are equidistant from it up to
# floating-point error. This relative tolerance keeps such records on the same side of the threshold.
FITTED_TOLERANCE = 1e-9

_FORMAT_VERSION = 1


@dataclass(frozen=True)
class Detector:
    """Scores raw records in batch or streaming DataFrames. Nothing is flagged if `threshold` is None."""

    model: ClusterModel
    threshold: float | None = None
    tolerance: float = 0.0

    def flags(self, sq_dist_col: str = "sq_dist") -> Column:
        """Return a boolean column that is true where the distance meets the threshold, within the relative tolerance."""
        if self.threshold is None:
            return F.lit(False)
        return F.col(sq_dist_col) >= self.threshold * (1.0 - self.tolerance)

    def threshold_column(self) -> Column:
        """Return the threshold as a literal column named `threshold`."""
        return F.lit(self.threshold).cast("double").alias("threshold")

    def score(self, records: DataFrame) -> DataFrame:
        """Return the valid records with `cluster`, `sq_dist`, `is_flagged` and `has_unseen` added."""
        score_cols = {
            "is_flagged": self.flags(),
            "has_unseen": self.model.encoding.has_unseen(),
        }
        return self.model.assign(records).withColumns(score_cols)

    def score_or_set_aside(self, records: DataFrame) -> DataFrame:
        """Like `score`, but keep invalid records, marked `quarantined` with null scores and the record in `unusable`."""
        is_quarantined = F.isnotnull("unusable")
        score_cols = {
            "is_flagged": self.flags(),
            "has_unseen": self.model.encoding.has_unseen(),
        }
        score_cols = {
            name: F.when(~is_quarantined, expr) for name, expr in score_cols.items()
        }
        return self.model.assign_or_set_aside(records).withColumns(
            {**score_cols, "quarantined": is_quarantined}
        )

    def anomalies(self, records: DataFrame) -> DataFrame:
        """Return the flagged records with `cluster` and `sq_dist` added."""
        return self.model.assign(records).filter(self.flags())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector to a new or empty folder. `detector.json` is written last as the commit marker."""
        require_empty(spark, folder)
        self.model.center_table(spark).coalesce(1).write.parquet(f"{folder}/centers")
        metadata = {
            "format_version": _FORMAT_VERSION,
            "threshold": self.threshold,
            "tolerance": self.tolerance,
            "encoding": self.model.encoding.to_json(),
        }
        write_json(spark, f"{folder}/detector.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Detector":
        """Load a saved detector. Its scores are bit-for-bit identical to the original's."""
        metadata = read_json(spark, f"{folder}/detector.json")
        if metadata["format_version"] != _FORMAT_VERSION:
            raise ValueError(
                f"{folder} holds a detector in the unknown format {metadata['format_version']}"
            )
        encoding = Encoding.from_json(metadata["encoding"])
        centers_df = spark.read.schema("cluster int, center array<double>").parquet(
            f"{folder}/centers"
        )
        vectors = as_matrix(
            centers_df.toArrow().sort_by("cluster")["center"].combine_chunks()
        )
        model = ClusterModel(encoding, Centers(encoding.space, vectors))
        return cls(model, metadata["threshold"], metadata["tolerance"])


def load_or_create_detector(
    spark: SparkSession, job_folder: str, create_detector: Callable[[], Detector]
) -> Detector:
    """Load the job's saved detector, creating and saving it on the first run.

    Reusing one detector keeps results comparable across runs, even if the historical data changes.
    """
    store = PartitionStore(spark, f"{job_folder}/detector")
    if "pinned" in store:
        return Detector.load(spark, store.folder("pinned"))
    detector = create_detector()
    with store.publishing("pinned") as folder:
        detector.save(spark, folder)
    return detector


class Detection(NamedTuple):
    """The flagged records, with `cluster` and `sq_dist`, and the detector that flagged them."""

    anomalies: DataFrame
    detector: Detector

    @property
    def n_unusable(self) -> int | None:
        """The number of invalid records skipped when fitting the encoding."""
        return self.detector.model.encoding.n_unusable


def calibrate(
    records: DataFrame,
    model: ClusterModel,
    rank: int = DEFAULT_RANK,
    tolerance: float = 0.0,
) -> Detector:
    """Calibrate a model's threshold in one scan of the records, or two for a large rank. Tasks emit only counts."""
    if rank > MAX_COLLECTED_RANK:
        distances_df = build_rank_digest(model.assign(records), "sq_dist", [rank])
        weight = F.col("n_rows")
    else:
        distances_df = model.assign_with_tail(records, rank).filter("in_tail")
        weight = F.lit(1)
    return Detector(
        model, *get_nth_largest(distances_df, "sq_dist", weight, [rank]), tolerance
    )


def calibrate_on_points(
    points: PointSet, model: ClusterModel, rank: int = DEFAULT_RANK
) -> Detector:
    """Like `calibrate`, but use the cached training points to avoid rescanning the source table."""
    centers = model.centers

    def get_top_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sq_dist, weights = np.empty(0), np.empty(0)
        for block in read_blocks(batches):
            sq_dist = np.concatenate(
                [
                    sq_dist,
                    centers.nearest(PointBatch(centers.space, block.expanded().points))[
                        1
                    ],
                ]
            )
            top_indices = np.argsort(sq_dist)[-rank:]
            sq_dist = sq_dist[top_indices]
            weights = np.concatenate([weights, block.weights])[top_indices]
        yield pa.record_batch({"sq_dist": sq_dist, "n_rows": weights.astype(np.int64)})

    distances_df = points.rows.mapInArrow(
        get_top_distances, "sq_dist double, n_rows bigint"
    )
    if rank > MAX_COLLECTED_RANK:
        distances_df = build_rank_digest(
            distances_df, "sq_dist", [rank], weight=F.col("n_rows")
        )
    return Detector(
        model, *get_nth_largest(distances_df, "sq_dist", F.col("n_rows"), [rank])
    )


def find_anomalies(
    records: DataFrame,
    model: ClusterModel,
    rank: int = DEFAULT_RANK,
    tolerance: float = 0.0,
) -> Detection:
    """Calibrate a model's threshold on the records and return the flagged records with the detector.

    Anomalies are filtered in a second scan, so no join key is needed and no records are persisted or shuffled.
    """
    detector = calibrate(records, model, rank, tolerance)
    return Detection(detector.anomalies(records), detector)


def fit_detector(
    records: DataFrame,
    features: Features,
    k: int = DEFAULT_K,
    rank: int = DEFAULT_RANK,
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
    init_mode: str = PARALLEL,
) -> Detector:
    """Fit the encoding, scaling, centers and threshold, reading only the given feature columns."""
    encoding = fit_encoding(records, features)
    with cache_training_points(records, [encoding]) as points:
        (clustering,) = fit_points(
            points, [Trial(encoding, k, convergence, seed, init_mode)]
        )
        return calibrate_on_points(points, clustering.model, rank)


def refine_detector(
    records: DataFrame,
    initial_model: ClusterModel,
    rank: int = DEFAULT_RANK,
    convergence: Convergence = THOROUGH,
) -> Detector:
    """Warm-start from a model's centers and calibrate the threshold, using a single scan of the records."""
    with cache_training_points(records, [initial_model.encoding]) as points:
        (fit,) = run_fits(points, [Fit(initial_model.centers, convergence)])
        return calibrate_on_points(
            points, ClusterModel(initial_model.encoding, fit.centers), rank
        )


def detect_anomalies(
    records: DataFrame,
    features: Features,
    k: int = DEFAULT_K,
    rank: int = DEFAULT_RANK,
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
    init_mode: str = PARALLEL,
) -> Detection:
    """Fit a detector with `fit_detector` and return it along with the flagged records."""
    detector = fit_detector(records, features, k, rank, convergence, seed, init_mode)
    return Detection(detector.anomalies(records), detector)
