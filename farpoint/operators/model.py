"""Clustering model that applies a feature encoding and cluster centers to raw records."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import with_struct_fields
from farpoint.functions.distance import nearest_center, nearest_center_with_tail
from farpoint.functions.geometry import Centers, as_matrix
from farpoint.operators.encoding import Encoding
from farpoint.operators.limits import MAX_MODEL_COORDINATES, check_model_size
from farpoint.sources.local import local_table


@dataclass(frozen=True)
class ClusterModel:
    """Assigns raw batch or streaming records to clusters without a shuffle."""

    encoding: Encoding
    centers: Centers

    def __post_init__(self):
        if self.centers.vectors.shape[1:] != (self.encoding.space.width,):
            raise ValueError(
                f"the encoding has {self.encoding.space.width} slots, which the centers do not match"
            )
        check_model_size(self.k, self.encoding.space)

    @property
    def k(self) -> int:
        """The number of clusters."""
        return self.centers.k

    def assign(self, records: DataFrame) -> DataFrame:
        """Return the valid records with their nearest `cluster` and squared distance to it, `sq_dist`."""
        nearest = nearest_center(self.encoding.point(), self.centers)
        return with_struct_fields(
            self.encoding.features.usable(records), nearest, ["cluster", "sq_dist"]
        )

    def assign_with_tail(self, records: DataFrame, rank: int) -> DataFrame:
        """Like `assign`, but add an `in_tail` flag marking a small superset of the `rank` largest distances."""
        nearest = nearest_center_with_tail(self.encoding.point(), self.centers, rank)
        return with_struct_fields(
            self.encoding.features.usable(records),
            nearest,
            ["cluster", "sq_dist", "in_tail"],
        )

    def assign_or_set_aside(self, records: DataFrame) -> DataFrame:
        """Like `assign`, but keep invalid records, with null results and the input row in the `unusable` struct."""
        is_valid = self.encoding.features.is_usable(records.schema)
        tagged_df = records.withColumn("unusable", F.when(~is_valid, F.struct("*")))
        is_scorable = F.isnull("unusable")
        zero_vector = F.array_repeat(F.lit(0.0), len(self.encoding.features.names))
        nearest = nearest_center(
            F.when(is_scorable, self.encoding.point()).otherwise(zero_vector),
            self.centers,
        )
        return with_struct_fields(
            tagged_df, F.when(is_scorable, nearest), ["cluster", "sq_dist"]
        )

    def sizes(self, records: DataFrame) -> np.ndarray:
        """Count the records assigned to each cluster, including empty clusters."""
        sizes = np.zeros(self.k, dtype=np.int64)
        for cluster, n_rows in (
            self.assign(records).groupBy("cluster").count().collect()
        ):
            sizes[cluster] = n_rows
        return sizes

    def center_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one (`cluster`, `center`) row per cluster."""
        return local_table(
            spark, "cluster int, center array<double>", enumerate(self.centers.vectors)
        )

    def with_center(self, assigned_df: DataFrame) -> DataFrame:
        """Add each row's `center` with a broadcast join. The model size check bounds the broadcast size."""
        centers_df = F.broadcast(self.center_table(assigned_df.sparkSession))
        return assigned_df.join(centers_df, "cluster").select(
            assigned_df["*"], "center"
        )

    def recoded(self, encoding: Encoding) -> "ClusterModel":
        """Convert the model to another encoding of the same features, to warm-start a refit."""
        if encoding.features != self.encoding.features:
            raise ValueError("both encodings must read the same features")
        unscaled = self.encoding.unscale(self.centers.vectors)
        by_slot = {
            (slot.feature, slot.category): values
            for slot, values in zip(self.encoding.slots, unscaled.T)
        }
        for vocabulary, block in zip(
            self.encoding.vocabularies, self.encoding.space.blocks
        ):
            for last_category in vocabulary.categories[-1:]:
                by_slot[vocabulary.feature, last_category] = np.maximum(
                    1.0 - unscaled[:, block].sum(axis=1), 0.0
                )
        vectors = np.zeros((self.k, encoding.space.width))
        for i, slot in enumerate(encoding.slots):
            vectors[:, i] = by_slot.get((slot.feature, slot.category), 0.0)
        return ClusterModel(
            encoding, Centers(encoding.space, vectors / encoding.divisors)
        )


def model_from_centers(centers_df: DataFrame, encoding: Encoding) -> ClusterModel:
    """Build a model from centers given as unscaled records with zero-based `cluster` IDs."""
    (model,) = models_from_center_sets(
        centers_df.withColumn("_set", F.lit(0)), encoding, "_set"
    ).values()
    return model


def models_from_center_sets(
    centers_df: DataFrame, encoding: Encoding, set_key: str = "k"
) -> dict[int, ClusterModel]:
    """Build one model per `set_key` value, in ascending key order, from a table with several sets of centers."""
    max_centers = MAX_MODEL_COORDINATES // max(encoding.space.width, 1)
    encoded_df = encoding.features.usable(centers_df).select(
        set_key, "cluster", encoding.point().alias("point")
    )
    table = (
        encoded_df.limit(max_centers + 1)
        .toArrow()
        .sort_by([(set_key, "ascending"), ("cluster", "ascending")])
    )
    if not 0 < len(table) <= max_centers:
        raise ValueError(f"between 1 and {max_centers} usable centers are needed")

    vectors = encoding.space.vectors(as_matrix(table["point"].combine_chunks()))
    rows_by_key = defaultdict(list)
    for row_index, key in enumerate(table[set_key].to_pylist()):
        rows_by_key[key].append(row_index)
    for row_indices in rows_by_key.values():
        if table["cluster"].take(row_indices).to_pylist() != list(
            range(len(row_indices))
        ):
            raise ValueError(
                "the clusters of a set must be numbered from 0, each once and with all features filled"
            )
    return {
        key: ClusterModel(encoding, Centers(encoding.space, vectors[rows]))
        for key, rows in rows_by_key.items()
    }
