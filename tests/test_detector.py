"""Tests for threshold calibration, anomaly flagging, detector persistence and reports."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from farpoint import (
    ClusterModel,
    Convergence,
    Detector,
    Encoding,
    Features,
    calibrate,
    detect_anomalies,
    find_anomalies,
    fit_detector,
    fit_kmeans,
)
from farpoint.functions.geometry import Centers
from farpoint.operators.drift import refresh_detector, unseen_categories
from farpoint.operators.review import (
    find_small_cluster_records,
    explain_distances,
    group_incidents,
    summarize_threshold,
)
from farpoint.operators.summaries import profile_clusters
from tests.comparison import assert_same_rows, collect_rows

RAW_ENCODING = Encoding.raw(Features(("x", "y")))
TWO_CLUSTER_MODEL = ClusterModel(
    RAW_ENCODING, Centers(RAW_ENCODING.space, np.array([[1.0, 1.0], [102.0, 102.0]]))
)


@pytest.mark.parametrize(
    ("rank", "threshold", "n_flagged"),
    [(1, 8.0, 4), (4, 8.0, 4), (5, 2.0, 8), (100, 2.0, 8)],
)
def test_ties_at_the_threshold_are_all_flagged(squares, rank, threshold, n_flagged):
    anomalies, detector = find_anomalies(squares, TWO_CLUSTER_MODEL, rank)
    assert (detector.threshold, anomalies.count()) == (threshold, n_flagged)


def test_empty_input_yields_no_threshold_or_anomalies(squares):
    assert collect_rows(summarize_threshold(squares.limit(0), TWO_CLUSTER_MODEL)) == [
        (0, None, None, 0)
    ]
    assert (
        calibrate(squares.limit(0), TWO_CLUSTER_MODEL).anomalies(squares).count() == 0
    )


@pytest.mark.parametrize("rank", [7, 1_500])
def test_finds_farthest_records_across_batches_and_partitions(spark, rank):
    records = spark.range(0, 90_000, 1, 3).selectExpr(
        "id", "double(id * 7919 % 30011) AS x", "0D AS y"
    )
    sq_dists = TWO_CLUSTER_MODEL.assign(records).toArrow()["sq_dist"].to_numpy()
    anomalies, detector = find_anomalies(records, TWO_CLUSTER_MODEL, rank)
    assert detector.threshold == np.sort(sq_dists)[-rank]
    assert anomalies.count() == (sq_dists >= detector.threshold).sum()


def test_tolerance_flags_records_just_below_threshold(table):
    records = table(
        "x double, y double", [(11.0, 1.0), (11.0 - 1e-12, 1.0), (10.9, 1.0)]
    ).coalesce(1)
    assert find_anomalies(records, TWO_CLUSTER_MODEL, rank=1).anomalies.count() == 1
    assert (
        find_anomalies(
            records, TWO_CLUSTER_MODEL, rank=1, tolerance=1e-9
        ).anomalies.count()
        == 2
    )


def test_outlier_in_singleton_cluster_is_not_flagged(table):
    records = table("x double, y double", [(x, 0.0) for x in (0.0, 1.0, 2.0, 1e9)])
    fit = fit_kmeans(records, RAW_ENCODING, k=2)
    assert_same_rows(
        find_anomalies(records, fit.model, rank=1).anomalies.select("x"),
        [(0.0,), (2.0,)],
    )
    small_cluster_df = find_small_cluster_records(records, fit, n_clusters=1, rank=1)
    assert collect_rows(small_cluster_df.select("x", "cluster_rows", "is_flagged")) == [
        (1e9, 1, False)
    ]


def test_injected_outliers_are_flagged_in_holdout_data(table):
    rng = np.random.default_rng(4)

    def generate_inliers(n_rows):
        return [
            (x, y, "usual")
            for x, y in rng.normal(size=(n_rows, 2)) + rng.choice([0, 20], (n_rows, 1))
        ]

    ddl = "x double, y double, kind string"
    detector = fit_detector(
        table(ddl, generate_inliers(1_000)), Features(("x", "y")), k=2, rank=10
    )
    holdout_df = table(
        ddl,
        [
            *generate_inliers(500),
            (10.0, 10.0, "planted"),
            (0.0, 20.0, "planted"),
            (-6.0, 0.0, "planted"),
        ],
    )
    flag_rates = dict(
        collect_rows(
            detector.score(holdout_df)
            .groupBy("kind")
            .agg(F.avg(F.col("is_flagged").cast("int")))
        )
    )
    assert flag_rates["planted"] == 1 and flag_rates["usual"] < 0.04


def test_save_load_round_trip_preserves_exact_scores(spark, squares, table, tmp_path):
    detector = fit_detector(squares, Features(("x", "y"), ("label",)), k=3, rank=2)
    detector.save(spark, str(tmp_path))
    new_df = table(
        "x double, y double, label string",
        [(0.1, 1 / 3, "a"), (50.0, -7.0, "unseen"), (None, 1.0, "a")],
    )
    assert collect_rows(
        Detector.load(spark, str(tmp_path)).score(new_df)
    ) == collect_rows(detector.score(new_df))
    with pytest.raises(FileExistsError):
        detector.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Detector.load(spark, f"{tmp_path}/elsewhere")


def test_supports_arbitrary_column_names(table):
    ddl = "`the key` int, `a.b` double, `point` double, `weight` int, `c``d` string, `feature` string"
    rows = [
        (i, float(i % 5), float(i), i % 2, "xy"[i % 2], "pq"[i > 3]) for i in range(12)
    ]
    records = table(ddl, rows)
    anomalies, detector = detect_anomalies(
        records, Features.from_schema(records.schema, ["the key"]), k=2, rank=12
    )
    assert_same_rows(
        detector.model.with_center(anomalies).drop("cluster", "sq_dist", "center"), rows
    )
    shares = explain_distances(anomalies, detector.model, "the key", min_share=0)
    assert [
        total for _, total in collect_rows(shares.groupBy("`the key`").sum("share"))
    ] == approx([1.0] * 12)
    assert (
        profile_clusters(records, detector.model).agg(F.sum("n_rows")).first()[0] == 12
    )


def test_refresh_preserves_cluster_ids_and_learns_new_categories(squares, table):
    features = Features(("x", "y"), ("label",))
    original = fit_detector(squares, features, k=2)
    feed = table(
        "conn_id int, x double, y double, label string", [(1, 101.0, 103.0, "new")] * 3
    )
    refreshed, clusters = refresh_detector(squares, feed, features, original.model)
    assert collect_rows(refreshed.score(squares).select("cluster")) == collect_rows(
        original.score(squares).select("cluster")
    )
    assert (
        original.score(feed).first().has_unseen
        and not refreshed.score(feed).first().has_unseen
    )
    assert collect_rows(clusters.groupBy().sum("history_rows", "feed_rows")) == [(8, 1)]


def test_unseen_categories_supports_high_cardinality_columns(spark, no_broadcasts):
    history = spark.range(60_000).selectExpr(
        "string(id) AS service", "nullif(id, 7) AS x"
    )
    arrival_expr = "timestamp_ntz'2025-03-06' AS arrived_at"
    feed = spark.range(60_002).selectExpr(
        "id AS conn_id", arrival_expr, "string(least(id, 60000)) AS service"
    )
    unseen = unseen_categories(history, feed.union(feed), Features(["x"], ["service"]))
    assert_same_rows(
        unseen.select("category", "n_connections"), [("7", 1), ("60000", 2)]
    )


def test_threshold_from_cached_points_matches_full_scan(spark):
    records = spark.range(5_000).selectExpr("sqrt(id % 1700) AS x", "id % 5 AS y")
    detector = fit_detector(
        records, Features(("x", "y")), k=3, rank=1_234, convergence=Convergence(1, 0)
    )
    assert (
        detector.threshold == calibrate(records, detector.model, rank=1_234).threshold
    )


def test_new_incident_starts_at_exact_gap_boundary(table):
    start = datetime(2025, 3, 9, 1, 50)
    minute_offsets = {1: 0, 2: 29, 3: 58, 4: 88, 5: 89}
    alerts = [
        (conn_id, "web", start + timedelta(minutes=offset), float(conn_id))
        for conn_id, offset in minute_offsets.items()
    ]
    alerts += [alerts[0], (6, "mail", start, 9.0)]
    expected = [
        ("web", start, start + timedelta(minutes=58), 3, 3.0),
        ("web", start + timedelta(minutes=88), start + timedelta(minutes=89), 2, 5.0),
        ("mail", start, start, 1, 9.0),
    ]
    ddl = "conn_id int, service string, arrived_at timestamp_ntz, sq_dist double"
    assert_same_rows(
        group_incidents(table(ddl, alerts), "service", gap_minutes=30), expected
    )
