"""Measure drift between a feed of new connections and the historical data a model was trained on.

A feed has `conn_id` and `arrived_at` columns and may contain exact duplicates of a connection.
Each operator projects only the columns it needs before shuffling to deduplicate.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import double_array, literal_array, quoted
from farpoint.operators.clustering import refine_model
from farpoint.operators.detector import DEFAULT_RANK, Detector
from farpoint.operators.encoding import fit_encoding
from farpoint.operators.evaluation import assign_per_model
from farpoint.operators.features import Features
from farpoint.operators.joins import sized_join
from farpoint.operators.lloyd import THOROUGH, Convergence
from farpoint.operators.model import ClusterModel, model_from_centers
from farpoint.operators.profiling import profile_features, stack_categories
from farpoint.operators.review import build_detectors_from_digest, build_distance_digest
from farpoint.sources.local import add_placeholder_rows
from farpoint.sources.storage import checkpoint_dataframe


def unseen_categories(
    history: DataFrame, feed: DataFrame, features: Features
) -> DataFrame:
    """Return the connection count and first and last arrival time of each category absent from valid history records.

    The two category sets are compared with DataFrame joins, so there is no limit on their cardinality.
    """

    def unpivot_categories(records: DataFrame, *id_cols: str) -> DataFrame:
        stacked_df = stack_categories(records, features.categorical, id_cols)
        return stacked_df.select(
            F.struct("feature", "category").alias("value"), *id_cols
        )

    known_df = unpivot_categories(features.usable(history)).distinct()
    unseen_df = checkpoint_dataframe(
        unpivot_categories(feed).distinct().join(known_df, "value", "anti")
    )
    return (
        sized_join(
            unpivot_categories(feed, "conn_id", "arrived_at"),
            unseen_df,
            "value",
            F.col("conn_id"),
            "semi",
        )
        .distinct()
        .groupBy("value.feature", "value.category")
        .agg(
            F.count("*").alias("n_connections"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def feature_drift(history: DataFrame, feed: DataFrame, features: Features) -> DataFrame:
    """Return each numeric feature's standardised mean shift and count of feed values outside the historical range.

    `n_outside` also reveals drift in historically constant features, which scaling would hide.
    """
    profile = {
        row.feature: row
        for row in profile_features(
            features.usable(history), features.numeric
        ).collect()
    }

    def get_history_stat(statistic: str) -> Column:
        return F.get(
            literal_array(
                (profile[name][statistic] for name in features.numeric), "double"
            ),
            "position",
        )

    value = F.col("value")
    connections_df = (
        features.usable(feed)
        .selectExpr("conn_id", *map(quoted, features.numeric))
        .distinct()
    )
    values_df = connections_df.select(
        F.posexplode(double_array(features.numeric)).alias("position", "value")
    )
    is_out_of_range = (value < get_history_stat("min_value")) | (
        value > get_history_stat("max_value")
    )
    return (
        add_placeholder_rows(values_df, "position", len(features.numeric))
        .groupBy("position")
        .agg(
            F.avg(value).alias("feed_mean"),
            F.count_if(is_out_of_range).alias("n_outside"),
        )
        .select(
            F.get(literal_array(features.numeric, "string"), "position").alias(
                "feature"
            ),
            get_history_stat("mean_value").alias("history_mean"),
            get_history_stat("std_dev").alias("history_std_dev"),
            "feed_mean",
            F.try_divide(
                F.col("feed_mean") - get_history_stat("mean_value"),
                get_history_stat("std_dev"),
            ).alias("mean_shift"),
            "n_outside",
        )
    )


def cluster_drift(
    history: DataFrame, feed: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compare each cluster's share of connections per arrival date with its historical share."""
    sizes = model.sizes(history)
    history_shares = literal_array(sizes / max(sizes.sum(), 1), "double")
    day_total = F.sum("n_connections").over(Window.partitionBy("arrival_date"))
    return (
        model.assign(feed)
        .select(
            "conn_id",
            F.col("arrived_at").cast("date").alias("arrival_date"),
            "cluster",
            "sq_dist",
        )
        .distinct()
        .groupBy("arrival_date", "cluster")
        .agg(
            F.count("*").alias("n_connections"), F.avg("sq_dist").alias("mean_sq_dist")
        )
        .withColumn("day_share", F.col("n_connections") / day_total)
        .withColumn("history_share", F.get(history_shares, "cluster"))
    )


def cost_on_new_rows(
    history: DataFrame, feed: DataFrame, models: Mapping[int, ClusterModel]
) -> DataFrame:
    """Return the mean squared distance on the history and the feed for each model `k`, scanning each input once."""

    def compute_distances(records: DataFrame, *key_cols: str) -> DataFrame:
        return assign_per_model(records, list(models.values())).select(
            *key_cols, F.col("nearest.sq_dist").alias("costs")
        )

    history_costs_df = compute_distances(history).select(
        F.posexplode("costs").alias("position", "history_cost")
    )
    feed_costs_df = (
        compute_distances(feed, "conn_id")
        .distinct()
        .select(F.posexplode("costs").alias("position", "feed_cost"))
    )
    return (
        add_placeholder_rows(
            history_costs_df.unionByName(feed_costs_df, allowMissingColumns=True),
            "position",
            len(models),
        )
        .groupBy(F.get(literal_array(models, "int"), "position").alias("k"))
        .agg(
            F.count("history_cost").alias("history_rows"),
            F.count("feed_cost").alias("feed_rows"),
            F.avg("history_cost").alias("history_mean_cost"),
            F.avg("feed_cost").alias("feed_mean_cost"),
        )
    )


class RefreshResult(NamedTuple):
    """A retrained detector and a per-cluster summary with `history_rows`, `feed_rows` and `threshold`."""

    detector: Detector
    clusters: DataFrame


def refresh_detector(
    history: DataFrame,
    feed: DataFrame,
    features: Features,
    warm_start: DataFrame | ClusterModel,
    rank: int = DEFAULT_RANK,
    convergence: Convergence = THOROUGH,
) -> RefreshResult:
    """Retrain on the union of history and feed, refitting categories and scaling while preserving cluster IDs.

    `warm_start` is either the current model or a DataFrame of centers in original (unscaled) units.
    """
    feature_cols = [quoted(name) for name in features.names]
    connections_df = checkpoint_dataframe(
        feed.selectExpr("conn_id", *feature_cols).distinct()
    )
    training_df = history.selectExpr(*feature_cols, "false AS _is_new").union(
        connections_df.selectExpr(*feature_cols, "true AS _is_new")
    )

    encoding = fit_encoding(training_df, features)
    initial_model = (
        warm_start.recoded(encoding)
        if isinstance(warm_start, ClusterModel)
        else model_from_centers(warm_start, encoding)
    )
    model = refine_model(training_df, initial_model, convergence).model
    digest_df = build_distance_digest(
        training_df, model, rank, [F.col("cluster"), F.col("_is_new")]
    )
    (detector,) = build_detectors_from_digest(digest_df, model, [rank])

    clusters_df = (
        add_placeholder_rows(digest_df, "cluster", model.k)
        .groupBy("cluster")
        .agg(
            F.sum(F.when(~F.col("_is_new"), F.col("n_rows")).otherwise(0)).alias(
                "history_rows"
            ),
            F.sum(F.when(F.col("_is_new"), F.col("n_rows")).otherwise(0)).alias(
                "feed_rows"
            ),
            detector.threshold_column(),
        )
    )
    return RefreshResult(detector, clusters_df)
