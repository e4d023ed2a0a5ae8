"""Streaming jobs that update feature statistics and cluster centers incrementally, without rereading the history."""

import time
from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farpoint.functions.columns import double_array
from farpoint.functions.geometry import Centers, as_matrix
from farpoint.operators.features import Features
from farpoint.operators.lloyd import ClusterTotals, AggregationSpec, cluster_totals
from farpoint.operators.model import ClusterModel
from farpoint.operators.points import PointSet
from farpoint.operators.profiling import merge_profiles, profile_array, profile_features
from farpoint.sources.local import local_table
from farpoint.sources.storage import format_sequence_number
from farpoint.streaming.base import (
    DatePartitionedBatchStore,
    StreamJob,
    collect_arrival_dates,
    write_batch_if_absent,
)

_CENTERS_SCHEMA = (
    "cluster int, n_connections bigint, center array<double>, vector_sum array<double>"
)


@dataclass
class RunningScaler(StreamJob):
    """Maintains a running profile of the numeric features across the history and the stream.

    The history is read once, on the first run. Each micro-batch then merges its profile into the previous one.
    """

    history: DataFrame
    features: Features

    def __post_init__(self):
        # Partition 0 holds the history's profile, and partition n + 1 the cumulative profile after batch n.
        self._profiles = self._store("profiles")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self._profiles.write(
            format_sequence_number(0),
            profile_features(self.features.usable(self.history), self.features.numeric),
        )
        values_df = self.features.usable(stream).select(
            "conn_id", double_array(self.features.numeric).alias("values")
        )
        return {
            "profiles": self._once_per_connection(values_df).writeStream.foreachBatch(
                self._merge
            )
        }

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_profile = profile_array(batch_df, F.col("values"), self.features.numeric)
        write_batch_if_absent(
            self._profiles,
            batch_id + 1,
            merge_profiles(
                batch_profile, self._profiles.read([format_sequence_number(batch_id)])
            ),
        )

    def profile(self) -> DataFrame:
        """Return the profile as of the last completed batch, with the same schema as `profile_features`."""
        return self._profiles.read_latest()


@dataclass(frozen=True)
class _Learned:
    """K-means state at the end of a date: the centers, with the cumulative count and sum of their assigned vectors."""

    centers: np.ndarray
    sizes: np.ndarray
    vector_sums: np.ndarray

    def plus(self, totals: ClusterTotals) -> "_Learned":
        sizes = self.sizes + totals.sizes
        sums = self.vector_sums + totals.vector_sums
        return _Learned(
            np.where(
                sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], self.centers
            ),
            sizes,
            sums,
        )


@dataclass
class DailyKMeans(StreamJob):
    """Updates each center once per arrival date to the mean of all connections assigned to it so far.

    Each date's connections are assigned using the previous date's centers. The centers are persisted
    after every date, so the result is independent of batch boundaries: new rows for the latest date are
    added incrementally, and late rows for an earlier date replay the subsequent dates from the stored points.

    Micro-batches only persist their points. The centers are updated every `learn_every_seconds` and when
    `run` has caught up, so a backlog in any order costs about one pass per date.
    """

    start_model: ClusterModel
    learn_every_seconds: float = 3600.0

    def __post_init__(self):
        self._points = DatePartitionedBatchStore(self._store("points"))
        # Commit markers for completed model updates, keyed by the last batch ID that each update includes.
        self._lessons = self._store("lessons")
        # Partition `<update_id>_<date>` holds the centers after that date, as computed by that update.
        self._centers = self._store("centers")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        encoding, self._learned_at = self.start_model.encoding, time.monotonic()
        arrival_date = F.col("arrived_at").cast("date").alias("arrival_date")
        points = encoding.features.usable(stream).select(
            "conn_id", arrival_date, encoding.point().alias("point")
        )
        return {
            "centers": self._once_per_connection(points).writeStream.foreachBatch(
                self._receive
            )
        }

    def run(self, stream: DataFrame, interval: str | None = None) -> Self:
        """Run the stream until it terminates, then update the centers from the stored batches."""
        super().run(stream, interval).learn()
        return self

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        self._points.store(
            batch_id,
            batch_df.groupBy("arrival_date", "point").agg(F.count("*").alias("weight")),
        )
        if time.monotonic() - self._learned_at >= self.learn_every_seconds:
            self._learn_through(batch_id)
            self._learned_at = time.monotonic()

    def learn(self) -> None:
        """Bring the centers up to date with all stored batches. Call only while the stream is not running."""
        for name in self._points.batches.names()[-1:]:
            self._learn_through(int(name))

    def _learn_through(self, batch_id: int) -> None:
        update_id = format_sequence_number(batch_id)
        partition_by_date = self._known_dates()
        pending_ids = range(
            max(map(int, self._lessons.names()), default=-1) + 1, batch_id + 1
        )
        if not pending_ids:
            return
        new_points = self._points.batches.read(
            [format_sequence_number(pending_id) for pending_id in pending_ids]
        )
        if affected_dates := collect_arrival_dates(new_points):
            # The earliest affected date starts from unchanged centers, so only its new points need assigning.
            first_date = affected_dates[0]
            previous_state = self._load(
                partition_by_date.get(
                    max(
                        (day for day in partition_by_date if day < first_date),
                        default=None,
                    )
                )
            )
            base_state = (
                self._load(partition_by_date[first_date])
                if first_date in partition_by_date
                else previous_state
            )
            state = self._add_date(
                update_id, first_date, new_points, previous_state, base_state
            )

            # Every later date now starts from different centers, so all of its points are reassigned.
            for day in sorted(
                day for day in {*affected_dates, *partition_by_date} if day > first_date
            ):
                processed_batches = [
                    name
                    for name in self._points.holding([day])
                    if int(name) < pending_ids.start
                ]
                points = (
                    new_points.union(self._points.batches.read(processed_batches))
                    if processed_batches
                    else new_points
                )
                state = self._add_date(update_id, day, points, state, state)
        self._lessons.mark(update_id)

    def _known_dates(self) -> dict[date, str]:
        """Map each date to its latest centers partition from a committed update."""
        committed_ids = set(self._lessons.names())
        partition_keys = (name.split("_") for name in self._centers.names())
        return {
            date.fromisoformat(day): f"{update_id}_{day}"
            for update_id, day in partition_keys
            if update_id in committed_ids
        }

    def _add_date(
        self,
        update_id: str,
        day: date,
        points: DataFrame,
        previous_state: _Learned,
        base_state: _Learned,
    ) -> _Learned:
        """Assign the day's points to the centers of `previous_state`, add them to `base_state`, and persist the result."""
        name = f"{update_id}_{day}"
        if name in self._centers:
            return self._load(name)
        day_points = points.filter(F.col("arrival_date") == day).select(
            "point", "weight"
        )
        centers = Centers(self.start_model.encoding.space, previous_state.centers)
        (totals,) = cluster_totals(
            PointSet.of(day_points), [AggregationSpec(centers, with_costs=False)]
        )
        state = base_state.plus(totals)
        rows = zip(range(centers.k), state.sizes, state.centers, state.vector_sums)
        self._centers.write(
            name, local_table(self.spark, _CENTERS_SCHEMA, rows).coalesce(1)
        )
        return state

    def _load(self, name: str | None) -> _Learned:
        if name is None:
            vectors = self.start_model.centers.vectors
            return _Learned(
                vectors, np.zeros(len(vectors), dtype=np.int64), np.zeros_like(vectors)
            )
        state_table = self._centers.read([name]).toArrow().sort_by("cluster")
        centers, sums = (
            as_matrix(state_table[field].combine_chunks())
            for field in ("center", "vector_sum")
        )
        return _Learned(centers, state_table["n_connections"].to_numpy(), sums)

    def _latest(self) -> _Learned:
        partition_by_date = self._known_dates()
        return self._load(
            partition_by_date[max(partition_by_date)] if partition_by_date else None
        )

    def model(self) -> ClusterModel:
        """Return the model as of the latest processed date."""
        encoding = self.start_model.encoding
        return ClusterModel(encoding, Centers(encoding.space, self._latest().centers))

    def centers(self) -> DataFrame:
        """Return `cluster`, `n_connections` and `center` as of the latest processed date."""
        state = self._latest()
        rows = zip(range(len(state.sizes)), state.sizes, state.centers)
        return local_table(
            self.spark, "cluster int, n_connections bigint, center array<double>", rows
        )
