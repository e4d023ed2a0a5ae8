"""Evaluate clustering models by cost, label entropy and agreement with other models."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.functions.columns import column, quoted
from farpoint.functions.distance import nearest_center_per_set
from farpoint.functions.scoring import Scorer
from farpoint.operators.clustering import Clustering, sweep_k
from farpoint.operators.encoding import Encoding, fit_encoding
from farpoint.operators.features import Features
from farpoint.operators.lloyd import THOROUGH, Convergence
from farpoint.operators.model import ClusterModel
from farpoint.operators.points import as_block, as_columns, find_distinct_points
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.operators.summaries import compute_cluster_entropy
from farpoint.sources.local import local_table
from farpoint.sources.storage import checkpoint_dataframe

# Bytes of input that a task buffers at a time for deduplication and neighbour search.
_SCORING_BATCH_BYTES = 28 * 1024 * 1024


class ModelScore(NamedTuple):
    """Evaluation metrics for one model on a dataset. The means are None if there are no usable records."""

    n_rows: int = 0
    n_used: int = 0
    largest_size: int = 0
    total_cost: float = 0.0
    mean_cost: float | None = None
    mean_entropy: float | None = None


def assign_per_model(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Return the records usable by all models, with a `nearest` array of one `struct(cluster, sq_dist)` per model."""
    encoding = Encoding.widest(model.encoding for model in models)
    nearest = nearest_center_per_set(
        encoding.point(), [model.centers for model in models]
    )
    return encoding.features.usable(df).withColumn("nearest", nearest)


def _count_labels(
    df: DataFrame, models: Sequence[ClusterModel], label_col: str
) -> DataFrame:
    """Sum `n_rows` and `cost` by model, cluster and label, pre-aggregating to avoid a row per record and model."""
    center_sets = [model.centers for model in models]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(center_sets)
        for columns, row_labels in _iter_labelled_chunks(batches):
            (labels, codes), (unique_idx, inverse_idx) = _dictionary_encode(
                row_labels
            ), find_distinct_points(columns)
            for model_idx, nearest in enumerate(
                scorer.nearest(as_block(columns.take(unique_idx, axis=1)).points)
            ):
                cluster, sq_dist = (values[inverse_idx] for values in nearest)
                groups, group_idx = np.unique(
                    cluster * len(labels) + codes, return_inverse=True
                )
                keys = {
                    "model": np.full(len(groups), model_idx, np.int32),
                    "cluster": np.int32(groups // len(labels)),
                }
                totals = {
                    "n_rows": np.bincount(group_idx),
                    "cost": np.bincount(group_idx, sq_dist),
                }
                yield pa.record_batch(
                    {**keys, **totals, "label": labels.take(groups % len(labels))}
                )

    encoding = Encoding.widest(model.encoding for model in models)
    points_df = encoding.features.usable(df).select(
        encoding.point().alias("point"), column(label_col).alias("label")
    )
    schema = StructType.fromDDL("model int, cluster int, n_rows bigint, cost double")
    return (
        points_df.withColumns({"weight": F.lit(1), "hash": F.xxhash64("point")})
        .mapInArrow(
            aggregate_batches, schema.add("label", points_df.schema["label"].dataType)
        )
        .groupBy("model", "cluster", "label")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("cost").alias("cost"))
    )


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield `(columns, labels)` in chunks of about `_SCORING_BATCH_BYTES` of input."""
    parts, labels, n_bytes = [], [], 0
    for batch in batches:
        parts.append(as_columns(batch))
        # Copy the label column, since a reference to it would keep the whole batch in memory.
        labels.append(pa.concat_arrays([batch["label"]]))
        n_bytes += batch.nbytes
        if n_bytes >= _SCORING_BATCH_BYTES:
            chunk = (np.hstack(parts), pa.concat_arrays(labels))
            parts = []
            labels = []
            n_bytes = 0
            yield chunk
    if parts:
        yield np.hstack(parts), pa.concat_arrays(labels)


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a dictionary and each row's index into it. Arrow cannot compare nested values; Spark groups them later."""
    if pa.types.is_nested(values.type) or pa.types.is_null(values.type):
        return values, np.arange(len(values))
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def score_models(
    df: DataFrame, models: Sequence[ClusterModel], label_col: str = "label"
) -> list[ModelScore]:
    """Compute each model's cost and size-weighted label entropy in a single scan."""
    return _scores(_count_labels(df, models, label_col), len(models))


def score_and_report[Key](
    df: DataFrame,
    models: Mapping[Key, ClusterModel],
    chosen_key: Key,
    label_col: str = "label",
) -> tuple[dict[Key, ModelScore], DataFrame]:
    """Score all models and build the chosen model's label report (see `build_label_report`) in a single scan."""
    counts_df = checkpoint_dataframe(
        _count_labels(df, list(models.values()), label_col)
    )
    chosen_df = counts_df.filter(
        F.col("model") == list(models).index(chosen_key)
    ).select("cluster", "label", "n_rows")
    return dict(zip(models, _scores(counts_df, len(models)))), models[
        chosen_key
    ].with_center(chosen_df)


def _scores(counts_df: DataFrame, n_models: int) -> list[ModelScore]:
    scores_df = (
        compute_cluster_entropy(counts_df, keys=("model", "cluster"), totals=("cost",))
        .groupBy("model")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_used"),
            F.max("n_rows").alias("largest_size"),
            F.sum("cost").alias("total_cost"),
            (F.sum("cost") / F.sum("n_rows")).alias("mean_cost"),
            (F.sum("weighted_entropy") / F.sum("n_rows")).alias("mean_entropy"),
        )
    )
    scores_by_model = {
        model_idx: ModelScore(*values) for model_idx, *values in scores_df.collect()
    }
    return [
        scores_by_model.get(model_idx, ModelScore()) for model_idx in range(n_models)
    ]


def score_table(
    spark: SparkSession, key_ddl: str, scores: Mapping[object, ModelScore]
) -> DataFrame:
    """Return one row per score, with its key in a leading column defined by `key_ddl`."""
    ddl = "n_rows bigint, n_used int, largest_size bigint, total_cost double, mean_cost double, mean_entropy double"
    return local_table(
        spark, f"{key_ddl}, {ddl}", [(key, *score) for key, score in scores.items()]
    )


def cost_curve(
    spark: SparkSession, fits: Mapping[int, Clustering], key: str = "k"
) -> DataFrame:
    """Return one row per fit with `n_rows`, `total_cost`, `mean_cost`, `centers` and `iterations`."""
    ddl = "n_rows bigint, total_cost double, mean_cost double, centers array<array<double>>, iterations int"
    rows = []
    for fit_key, fit in fits.items():
        totals = fit.totals
        centers = list(fit.model.centers.vectors)
        rows.append(
            (
                fit_key,
                totals.n_rows,
                totals.total_cost,
                totals.mean_cost,
                centers,
                fit.iterations,
            )
        )
    return local_table(spark, f"{quoted(key)} int, {ddl}", rows)


def entropy_curve(
    df: DataFrame, fits: Mapping[int, Clustering], label_col: str = "label"
) -> DataFrame:
    """Return one row per k with `n_rows`, `mean_entropy` (label entropy weighted by cluster size) and `centers`."""
    scores = score_models(df, [fit.model for fit in fits.values()], label_col)
    return _entropy_table(df.sparkSession, fits, dict(zip(fits, scores)))


def _entropy_table(
    spark: SparkSession,
    fits: Mapping[int, Clustering],
    scores: Mapping[int, ModelScore],
) -> DataFrame:
    rows = [
        (k, scores[k].n_rows, scores[k].mean_entropy, list(fit.model.centers.vectors))
        for k, fit in fits.items()
    ]
    return local_table(
        spark,
        "k int, n_rows bigint, mean_entropy double, centers array<array<double>>",
        rows,
    )


class ClusteringReport(NamedTuple):
    """An entropy curve over k, and the chosen model with its label counts."""

    entropy_by_k: DataFrame
    label_counts: DataFrame
    model: ClusterModel


def clustering_report(
    df: DataFrame,
    encoding: Encoding,
    k_values: Sequence[int],
    chosen_k: int,
    label_col: str = "label",
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
) -> ClusteringReport:
    """Sweep `k_values` by label entropy and report on `chosen_k`, reusing its model if it is part of the sweep."""
    fits = sweep_k(df, encoding, sorted({*k_values, chosen_k}), convergence, seed)
    scores, label_counts_df = score_and_report(
        df, {k: fit.model for k, fit in fits.items()}, chosen_k, label_col
    )
    entropy_df = _entropy_table(df.sparkSession, {k: fits[k] for k in k_values}, scores)
    return ClusteringReport(entropy_df, label_counts_df, fits[chosen_k].model)


def holdout_curve(
    df: DataFrame,
    features: Features,
    is_holdout: Column,
    k_values: Sequence[int],
    label_col: str = "label",
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the training cost, holdout cost and holdout label entropy for each k, splitting on `is_holdout`.

    Training cost decreases as k grows; holdout cost shows when additional clusters stop helping.
    Both the encoding and the centers are fitted on the training set only.
    """
    train_df = df.filter(~is_holdout)
    fits = sweep_k(
        train_df, fit_encoding(train_df, features), k_values, convergence, seed
    )
    scores = score_models(
        df.filter(is_holdout), [fit.model for fit in fits.values()], label_col
    )
    rows = [
        (
            k,
            fit.totals.n_rows,
            score.n_rows,
            fit.totals.mean_cost,
            score.mean_cost,
            score.mean_entropy,
        )
        for (k, fit), score in zip(fits.items(), scores)
    ]
    ddl = (
        "k int, training_rows bigint, holdout_rows bigint, "
        "training_mean_cost double, holdout_mean_cost double, holdout_mean_entropy double"
    )
    return local_table(df.sparkSession, ddl, rows)


def adjusted_rand_indices(
    df: DataFrame, model: ClusterModel, other_models: Sequence[ClusterModel]
) -> list[float]:
    """Return each other model's adjusted Rand index against `model`: 1 for identical clusterings, about 0 for random.

    Pair counts are derived from cluster sizes without materializing the pairs (Hubert and Arabie, 1985).
    """
    contingency_df = (
        assign_per_model(df, [model, *other_models])
        .select(
            F.col("nearest")[0]["cluster"].alias("own"),
            F.posexplode("nearest.cluster").alias("model", "theirs"),
        )
        .groupBy("model", "own", "theirs")
        .agg(F.count("*").cast("double").alias("n_rows"))
    )
    n_rows = F.col("n_rows")
    pair_counts_df = (
        contingency_df.groupingSets(
            [("model", "own", "theirs"), ("model", "theirs"), ("model",)],
            "model",
            "own",
            "theirs",
        )
        .agg(
            F.sum(n_rows).alias("n_rows"),
            (F.grouping("own") + F.grouping("theirs")).alias("level"),
        )
        .groupBy("model", "level")
        .agg(F.sum(n_rows * (n_rows - 1) / 2))
    )
    pairs = defaultdict(
        float,
        {
            (model_idx, level): n_pairs
            for model_idx, level, n_pairs in pair_counts_df.collect()
        },
    )
    ari_scores = []
    for model_idx in range(1, len(other_models) + 1):
        n_both = pairs[model_idx, 0]
        n_other = pairs[model_idx, 1]
        n_reference = pairs[0, 1]
        n_total = pairs[0, 2]
        expected_index = n_reference * n_other / max(n_total, 1.0)
        max_index = (n_reference + n_other) / 2
        ari_scores.append(
            1.0
            if n_both == max_index
            else (n_both - expected_index) / (max_index - expected_index)
        )
    return ari_scores
