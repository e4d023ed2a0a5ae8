"""Reports that help an analyst evaluate a detector: what it flags, why, and what it would miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import column, literal_array
from farpoint.operators.clustering import Clustering
from farpoint.operators.detector import (
    DEFAULT_RANK,
    FITTED_TOLERANCE,
    Detector,
    calibrate,
)
from farpoint.operators.model import ClusterModel
from farpoint.operators.ranking import (
    get_nth_largest,
    build_rank_digest,
    get_top_n_per_group,
)
from farpoint.sources.storage import checkpoint_dataframe


def build_distance_digest(
    records: DataFrame,
    model: ClusterModel,
    rank: int,
    group_cols: Sequence[Column] = (),
) -> DataFrame:
    """Score the records once and build a compact summary for setting a threshold and counting flagged records.

    Each group has one row per distance that may reach the threshold, stored in `tail_dist`, and one
    row with a null `tail_dist` for the rest. Every row includes `n_rows`, `cost` and `max_sq_dist`.
    """
    tail_dist = F.when(F.col("in_tail"), F.col("sq_dist")).alias("tail_dist")
    return checkpoint_dataframe(
        model.assign_with_tail(records, rank)
        .groupBy(*group_cols, tail_dist)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("sq_dist").alias("cost"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
    )


def build_detectors_from_digest(
    digest_df: DataFrame, model: ClusterModel, ranks: Sequence[int]
) -> list[Detector]:
    """Build one detector per rank. Ranks must not exceed the rank that the digest was built for."""
    return [
        Detector(model, threshold)
        for threshold in get_nth_largest(digest_df, "tail_dist", F.col("n_rows"), ranks)
    ]


def _count_records_where(condition: Column) -> Column:
    """Return an aggregate expression that sums `n_rows` over the digest rows matching `condition`."""
    return F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0))


def summarize_threshold(
    records: DataFrame, model: ClusterModel, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Return a single row with `n_rows`, the `threshold` for `rank`, `max_sq_dist` and `n_flagged`."""
    digest_df = build_distance_digest(records, model, rank)
    (detector,) = build_detectors_from_digest(digest_df, model, [rank])
    return digest_df.agg(
        _count_records_where(F.lit(True)).alias("n_rows"),
        detector.threshold_column(),
        F.max("max_sq_dist").alias("max_sq_dist"),
        _count_records_where(detector.flags("tail_dist")).alias("n_flagged"),
    )


def summarize_by_label(
    records: DataFrame,
    model: ClusterModel,
    rank: int = DEFAULT_RANK,
    label_col: str = "label",
) -> DataFrame:
    """Return each label's record count, flagged count and share, and mean and maximum squared distance."""
    digest_df = build_distance_digest(
        records, model, rank, [column(label_col).alias("label")]
    )
    (detector,) = build_detectors_from_digest(digest_df, model, [rank])
    n_flagged = _count_records_where(detector.flags("tail_dist"))
    return digest_df.groupBy("label").agg(
        F.sum("n_rows").alias("n_rows"),
        n_flagged.alias("n_flagged"),
        (n_flagged / F.sum("n_rows")).alias("flagged_share"),
        (F.sum("cost") / F.sum("n_rows")).alias("mean_sq_dist"),
        F.max("max_sq_dist").alias("max_sq_dist"),
    )


def evaluate_thresholds(
    records: DataFrame, model: ClusterModel, ranks: Sequence[int], is_attack: Column
) -> DataFrame:
    """Compute the threshold, true and false positives, precision and recall for each rank (`top_n`).

    `is_attack` is true for attacks, false for benign records and null for unlabelled records.
    """
    assigned_df = model.assign(records).withColumnRenamed("sq_dist", "tail_dist")
    digest_df = build_rank_digest(
        assigned_df, "tail_dist", ranks, [is_attack.alias("is_attack")]
    )
    attack_col = F.col("is_attack")

    def build_metrics(rank: int, detector: Detector) -> Column:
        is_flagged = detector.flags("tail_dist")
        n_benign = _count_records_where(is_flagged & ~attack_col)
        n_attack = _count_records_where(is_flagged & attack_col)
        return F.struct(
            F.lit(rank).alias("top_n"),
            detector.threshold_column(),
            _count_records_where(is_flagged).alias("n_flagged"),
            n_benign.alias("n_benign"),
            n_attack.alias("n_attack"),
            F.try_divide(n_attack, n_attack + n_benign).alias("attack_precision"),
            F.try_divide(n_attack, _count_records_where(attack_col)).alias(
                "attack_recall"
            ),
        )

    metrics = F.array(
        *map(build_metrics, ranks, build_detectors_from_digest(digest_df, model, ranks))
    )
    return digest_df.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def estimate_distance_quantiles(
    assigned_df: DataFrame, probabilities: Sequence[float], rank_error: float = 1e-4
) -> DataFrame:
    """Estimate the `distance` quantile for each probability to within `rank_error`, using one mergeable sketch."""
    # Give the sketch half the error budget, leaving the rest for merging many partial sketches.
    quantiles = F.percentile_approx("sq_dist", list(probabilities), int(2 / rank_error))
    return (
        assigned_df.agg(quantiles.alias("distances"), F.count("*").alias("n_rows"))
        .select(
            "*",
            F.posexplode(literal_array(probabilities, "double")).alias(
                "position", "probability"
            ),
        )
        .select(
            "probability", F.get("distances", "position").alias("distance"), "n_rows"
        )
    )


def explain_distances(
    assigned_df: DataFrame, model: ClusterModel, key: str, min_share: float = 0.01
) -> DataFrame:
    """Decompose each record's squared distance into feature contributions, keeping shares above `min_share`."""
    features = model.encoding.features
    space = model.encoding.space
    sq_diffs = F.zip_with(
        model.encoding.vector(), "center", lambda x, center: (x - center) * (x - center)
    )
    block_sums = [
        F.aggregate(
            F.slice("squares", block.start + 1, block.stop - block.start),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        for block in space.blocks
    ]
    contributions = F.concat(
        F.slice("squares", 1, space.n_numeric),
        F.array(*block_sums).cast("array<double>"),
    )
    return (
        model.with_center(assigned_df.filter("sq_dist > 0"))
        .select(column(key), "cluster", "sq_dist", sq_diffs.alias("squares"))
        .select(
            column(key),
            "cluster",
            "sq_dist",
            F.posexplode(contributions).alias("position", "contribution"),
        )
        .select(
            column(key),
            F.get(literal_array(features.names, "string"), "position").alias("feature"),
            "cluster",
            "contribution",
            F.try_divide("contribution", "sq_dist").alias("share"),
        )
        .filter(F.col("share") > min_share)
    )


def get_farthest_per_cluster(assigned_df: DataFrame, key: str, n: int) -> DataFrame:
    """Return each cluster's `n` farthest records with their 1-based rank in `place`, breaking ties by `key`."""
    return get_top_n_per_group(
        assigned_df, "cluster", [F.desc("sq_dist"), column(key).asc()], n
    )


def find_small_cluster_records(
    records: DataFrame,
    clustering: Clustering,
    n_clusters: int,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Return the records in the `n_clusters` smallest non-empty clusters, with `cluster_rows` and `is_flagged`.

    An outlier that forms a singleton cluster has distance 0, so no threshold flags it.
    `records` must be the data that the clustering was fitted on.
    """
    sizes = clustering.totals.sizes.tolist()
    small_clusters = sorted(
        (cluster for cluster, size in enumerate(sizes) if size), key=sizes.__getitem__
    )[:n_clusters]
    in_small_cluster = F.col("cluster").isin(small_clusters)
    detector = calibrate(records, clustering.model, rank, FITTED_TOLERANCE)
    extra_cols = {
        "cluster_rows": F.get(literal_array(sizes, "bigint"), "cluster"),
        "is_flagged": detector.flags(),
    }
    return (
        clustering.model.assign(records)
        .filter(in_small_cluster)
        .withColumns(extra_cols)
    )


def group_incidents(alerts_df: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Sessionize alerts by `key` into incidents, which end after `gap_minutes` without an alert.

    Alerts must have `conn_id`, `arrived_at` and `sq_dist`; redeliveries are deduplicated. Alerts in the
    same time bucket of `gap_minutes` always belong to one incident, so they are pre-aggregated. The
    window functions then process one row per bucket, regardless of alert volume.
    """
    # Subtract TIMESTAMP_NTZ values as intervals; `timestampdiff` would apply the session time zone.
    gap = f"INTERVAL '{gap_minutes:d}' MINUTE"
    buckets_df = (
        alerts_df.select("conn_id", column(key), "arrived_at", "sq_dist")
        .distinct()
        .groupBy(
            column(key),
            F.expr(f"(arrived_at - TIMESTAMP_NTZ '0001-01-01') div {gap} AS stretch"),
        )
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            F.count("*").alias("n_alerts"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
    )
    key_window = Window.partitionBy(column(key)).orderBy("stretch")
    idle_time = F.col("started_at") - F.lag("ended_at").over(key_window)
    return (
        buckets_df.withColumn(
            "opens", F.coalesce(idle_time >= F.expr(gap), F.lit(True))
        )
        .withColumn("incident", F.count_if("opens").over(key_window))
        .groupBy(column(key), "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("max_sq_dist").alias("max_sq_dist"),
        )
        .drop("incident")
    )
