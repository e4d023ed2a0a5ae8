"""A sweep over k that checkpoints its fits and resumes after an interruption."""

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import column, rows_digest
from farpoint.functions.geometry import Centers
from farpoint.operators.clustering import cache_training_points
from farpoint.operators.encoding import Encoding, fit_encoding
from farpoint.operators.evaluation import score_models, score_table
from farpoint.operators.features import Features
from farpoint.operators.lloyd import THOROUGH, Convergence, Fit, fit_passes
from farpoint.operators.model import ClusterModel, models_from_center_sets
from farpoint.sources.local import local_table
from farpoint.sources.storage import (
    PartitionStore,
    pin_settings,
    read_json,
    format_sequence_number,
    write_json,
)

PASSES_PER_SAVE = 5
_FIT_SCHEMA = "k int, iterations int, centers array<array<double>>"


class ResumableSweep:
    """A sweep that persists one encoding, plus one fit and one score per value of k, in a folder.

    The folder is tied to its input table, initial centers and fit settings. A rerun that changes them is rejected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, passes_per_save: int = PASSES_PER_SAVE
    ):
        self.spark = spark
        self.folder = folder
        self.passes_per_save = passes_per_save
        self._progress = PartitionStore(spark, f"{folder}/progress")
        self._encodings = PartitionStore(spark, f"{folder}/encoding")
        self._fits = PartitionStore(spark, f"{folder}/fits")
        self._scores = PartitionStore(spark, f"{folder}/scores")

    def run(
        self,
        records: DataFrame,
        features: Features,
        center_sets: DataFrame,
        ks: Sequence[int],
        label: str = "label",
        convergence: Convergence = THOROUGH,
    ) -> DataFrame:
        """Fit and score every k that is not stored yet, and return the stored scores, one row per k.

        Each k is initialized from its set in `center_sets`. The fits share passes over the data; each is
        checkpointed every few passes and saved on convergence. One more scan then scores them all.
        """
        (digest,) = (
            features.usable(records)
            .agg(rows_digest(*map(column, (*features.names, label))))
            .first()
        )
        settings = {
            "records": digest,
            "features": vars(features),
            "label": label,
            "convergence": vars(convergence),
        }
        pin_settings(self.spark, self.folder, "sweep", settings)
        if not self._encodings.names():
            with self._encodings.publishing("fitted") as folder:
                write_json(
                    self.spark,
                    f"{folder}/encoding.json",
                    fit_encoding(records, features).to_json(),
                )
        initial_models = self._starts(center_sets, ks)
        if unfitted := [
            initial_models[k] for k in ks if format_sequence_number(k) not in self._fits
        ]:
            self._fit(records, unfitted, convergence)
        if unscored := [k for k in ks if format_sequence_number(k) not in self._scores]:
            for k, score in zip(
                unscored, score_models(records, self.models(unscored), label)
            ):
                self._scores.write(
                    format_sequence_number(k),
                    score_table(self.spark, "k int", {k: score}),
                )
        return self._scores.read([format_sequence_number(k) for k in ks])

    def models(self, ks: Sequence[int]) -> list[ClusterModel]:
        """Load the stored models for the given values of k."""
        encoding = self._encoding()
        centers = {
            row.k: np.array(row.centers)
            for row in self._fits.read(
                [format_sequence_number(k) for k in ks]
            ).collect()
        }
        return [ClusterModel(encoding, Centers(encoding.space, centers[k])) for k in ks]

    def _encoding(self) -> Encoding:
        return Encoding.from_json(
            read_json(self.spark, f"{self._encodings.folder('fitted')}/encoding.json")
        )

    def _starts(
        self, center_sets: DataFrame, ks: Sequence[int]
    ) -> dict[int, ClusterModel]:
        initial_models = models_from_center_sets(
            center_sets.filter(F.col("k").isin(list(ks))), self._encoding()
        )
        if missing := sorted(set(ks) - set(initial_models)):
            raise ValueError(f"there are no starting centers for k in {missing}")
        for k, model in initial_models.items():
            digest = hashlib.sha256(model.centers.vectors).hexdigest()
            pin_settings(
                self.spark,
                self.folder,
                format_sequence_number(k),
                {"starting centers": digest},
            )
        return initial_models

    def _fit(
        self,
        records: DataFrame,
        initial_models: Sequence[ClusterModel],
        convergence: Convergence,
    ) -> None:
        encoding = initial_models[0].encoding
        fits = {model.k: Fit(model.centers, convergence) for model in initial_models}
        if self._progress.names():
            saved = (
                self._progress.read().filter(F.col("k").isin(list(fits))).groupBy("k")
            )
            for k, iterations, centers in saved.agg(
                F.max("iterations"), F.max_by("centers", "iterations")
            ).collect():
                fits[k] = Fit(
                    Centers(encoding.space, np.array(centers)),
                    convergence,
                    iterations=iterations,
                )

        with cache_training_points(records, [encoding]) as points:
            for pass_number, updated_fits in enumerate(
                fit_passes(points, list(fits.values())), 1
            ):
                for fit in updated_fits.values():
                    if fit.finished:
                        self._fits.write(
                            format_sequence_number(fit.centers.k), self._as_table([fit])
                        )
                active_fits = [fit for fit in updated_fits.values() if not fit.finished]
                if active_fits and pass_number % self.passes_per_save == 0:
                    self._progress.write(
                        format_sequence_number(len(self._progress.names())),
                        self._as_table(active_fits),
                    )

    def _as_table(self, fits: Sequence[Fit]) -> DataFrame:
        rows = [
            (fit.centers.k, fit.iterations, list(fit.centers.vectors)) for fit in fits
        ]
        return local_table(self.spark, _FIT_SCHEMA, rows).coalesce(1)
