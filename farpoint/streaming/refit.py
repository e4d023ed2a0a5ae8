"""Stream scoring with a detector that is periodically refitted on recent traffic."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farpoint.operators.detector import Detector, refine_detector
from farpoint.operators.encoding import fit_encoding
from farpoint.operators.features import diagnose_unusable
from farpoint.operators.lloyd import THOROUGH, Convergence
from farpoint.sources.storage import format_sequence_number
from farpoint.streaming.base import DatePartitionedBatchStore, StreamJob

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefitPolicy:
    """Refit schedule and training window.

    Dates are grouped into fixed periods of `every_days`. Each period's detector is fitted on the
    preceding `window_days`, and its threshold flags `alert_share` of that window. The refit is
    deferred while the window has fewer than `min_rows_per_cluster` rows per cluster.
    """

    alert_share: float
    every_days: int = 5
    window_days: int = 7
    min_rows_per_cluster: int = 10
    convergence: Convergence = THOROUGH

    def __post_init__(self):
        if (
            not 0 < self.alert_share <= 1
            or min(self.every_days, self.window_days, self.min_rows_per_cluster) < 1
        ):
            raise ValueError(
                f"{self} needs a share above 0 and at most 1, and counts of at least 1"
            )

    def period_start(self, day: date) -> date:
        """Return the start date of the period that contains `day`."""
        return date.fromordinal(
            max(day.toordinal() // self.every_days * self.every_days, 1)
        )


def _get_offset_dates(base_date: date, offsets: range) -> list[date]:
    """Return the dates at the given day offsets from `base_date`, skipping any outside the supported date range."""
    ordinals = (base_date.toordinal() + offset for offset in offsets)
    return [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]


@dataclass
class RefittingScorer(StreamJob):
    """Scores each connection once, using the latest detector whose period starts on or before its arrival date.

    A period's detector is fitted as soon as the period has a row and its training window has enough data,
    so delivery order does not affect which periods get one. Refits run between micro-batches, so the query
    never stops. Each refit warm-starts from the previous centers, which keeps cluster IDs comparable, and
    learns new categories and scales. A detector is saved before it is used and is never trained on
    the rows that it scores.
    """

    first_detector: Detector
    policy: RefitPolicy

    def __post_init__(self):
        self._features = self.first_detector.model.encoding.features
        # Connections that cannot be scored go to the same store, with a null arrival date.
        self._traffic = DatePartitionedBatchStore(self._store("traffic"))
        self._scores = self._store("scores")
        # Refitted detectors are keyed by period start date.
        self._detectors = self._store("detectors")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        arrival_date = F.when(
            self._features.is_usable(stream.schema), F.col("arrived_at").cast("date")
        )
        deduplicated_df = self._once_per_connection(
            stream.withColumn("arrival_date", arrival_date)
        )
        return {"scores": deduplicated_df.writeStream.foreachBatch(self._process)}

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_dates = self._traffic.store(batch_id, batch_df)
        self._refit_where_due(arrival_dates)
        stored_df = self._traffic.batches.read([format_sequence_number(batch_id)])
        detector_dates = self.detector_dates()
        scored_dfs = [
            _score_connections(
                stored_df.filter(F.col("arrival_date").isin(list(scoring_dates))),
                self.detector(detector_date),
                detector_date,
            )
            for detector_date, scoring_dates in groupby(
                arrival_dates,
                key=lambda day: _get_latest_date_as_of(detector_dates, day),
            )
        ]
        scores_df = reduce(
            DataFrame.unionByName,
            scored_dfs or [_score_connections(stored_df, self.first_detector, None)],
        )
        self._scores.write(format_sequence_number(batch_id), scores_df)

    def _refit_where_due(self, arrival_dates: list[date]) -> None:
        """Fit missing detectors whose period or training window contains any of `arrival_dates`."""
        policy = self.policy
        period_starts = {
            policy.period_start(offset_date)
            for day in arrival_dates
            for offset_date in _get_offset_dates(day, range(policy.window_days + 1))
        }
        for start in sorted(period_starts.difference(self.detector_dates())):
            period_dates = _get_offset_dates(start, range(policy.every_days))
            window_dates = _get_offset_dates(start, range(-policy.window_days, 0))
            if self._traffic.holding(period_dates) and self._traffic.holding(
                window_dates
            ):
                self._refit(start, self._traffic.read(window_dates))

    def _refit(self, period_start: date, training_df: DataFrame) -> None:
        n_rows = training_df.count()
        if n_rows < self.policy.min_rows_per_cluster * self.first_detector.model.k:
            logger.warning(
                "no refit for %s yet: only %d connections in its window",
                period_start,
                n_rows,
            )
            return
        previous_detector = self.detector(
            _get_latest_date_as_of(self.detector_dates(), period_start)
        )
        encoding = fit_encoding(training_df, self._features)
        threshold_rank = max(round(self.policy.alert_share * n_rows), 1)
        detector = refine_detector(
            training_df,
            previous_detector.model.recoded(encoding),
            threshold_rank,
            self.policy.convergence,
        )
        with self._detectors.publishing(str(period_start)) as output_dir:
            detector.save(self.spark, output_dir)

    def detector_dates(self) -> list[date]:
        """Return the start dates of the periods that have a refitted detector, in ascending order."""
        return [date.fromisoformat(name) for name in self._detectors.names()]

    def detector(self, detector_date: date | None) -> Detector:
        """Return the detector for the period starting on `detector_date`, or the initial detector for None."""
        return (
            Detector.load(self.spark, self._detectors.folder(str(detector_date)))
            if detector_date
            else self.first_detector
        )

    def scores(self) -> DataFrame:
        """Return all scored connections with their `threshold` and `detector_date` (null for the initial detector)."""
        return self._scores.read()

    def quarantined(self) -> DataFrame:
        """Return the connections that could not be scored, with their invalid features."""
        invalid_df = self._traffic.batches.read().filter("arrival_date IS NULL")
        return diagnose_unusable(invalid_df.drop("arrival_date"), self._features)


def _get_latest_date_as_of(dates: list[date], as_of_date: date) -> date | None:
    return max((day for day in dates if day <= as_of_date), default=None)


def _score_connections(
    connections_df: DataFrame, detector: Detector, detector_date: date | None
) -> DataFrame:
    return detector.score(connections_df).select(
        "conn_id",
        "arrival_date",
        F.lit(detector_date).cast("date").alias("detector_date"),
        "cluster",
        "sq_dist",
        detector.threshold_column(),
        "is_flagged",
        "has_unseen",
    )
