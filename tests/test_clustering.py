"""Tests for k-means training and evaluation."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.sql import functions as F
from pytest import approx

from farpoint import (
    ClusterModel,
    Convergence,
    Encoding,
    Features,
    fit_encoding,
    fit_kmeans,
    fit_with_restarts,
    model_from_centers,
    refine_model,
    score_models,
    sweep_k,
)
from farpoint.functions.geometry import Centers
from farpoint.operators import lloyd, points, seeding
from farpoint.operators.clustering import cache_training_points
from farpoint.operators.evaluation import adjusted_rand_indices, holdout_curve
from farpoint.operators.formula import fit_formula, resolve_formula
from farpoint.operators.summaries import compute_cluster_entropy
from tests.brute_force import nearest
from tests.comparison import assert_same_rows, collect_rows

XY_FEATURES = Features(("x", "y"))
RAW_ENCODING = Encoding.raw(XY_FEATURES)


@pytest.fixture
def cloud():
    return np.random.default_rng(3).normal(size=(700, 2)) * [1, 4]


@pytest.fixture
def records(table, cloud):
    return table("x double, y double", cloud)


def make_model(vectors):
    return ClusterModel(RAW_ENCODING, Centers(RAW_ENCODING.space, np.array(vectors)))


def test_fits_and_scores_two_separated_clusters(squares):
    fit = fit_kmeans(squares, RAW_ENCODING, k=2)
    assert sorted(fit.model.centers.vectors.tolist()) == [[1.0, 1.0], [102.0, 102.0]]
    assert (fit.totals.n_rows, fit.totals.total_cost, fit.totals.mean_cost) == (
        8,
        40.0,
        5.0,
    )
    assert score_models(squares, [fit.model])[0] == approx(
        (8, 2, 4, 40.0, 5.0, math.log(2) / 2)
    )


def test_standardized_fit_is_scale_invariant(squares):
    rescaled_df = squares.withColumn("x", F.col("x") * 1_000)
    costs = [
        fit_kmeans(df, fit_encoding(df, XY_FEATURES), k=2).totals.mean_cost
        for df in (squares, rescaled_df)
    ]
    assert costs[0] == approx(costs[1])


def test_k_is_capped_at_distinct_vector_count(table):
    rows = [(0.1, 0.7)] * 3 + [(0.0, 0.0), (-0.0, 0.0), (0.93, 1.0), (4e9, 0.0)] * 7
    fit = fit_kmeans(table("x double, y double", rows), RAW_ENCODING, k=10)
    assert sorted(map(tuple, fit.model.centers.vectors)) == sorted(set(rows))
    assert fit.totals.total_cost == 0


def test_initialization_finds_k_centers_despite_extreme_outliers(table, cloud):
    rows = [*cloud, *((10.0**power, 0.0) for power in range(3, 19))]
    fit = fit_kmeans(
        table("x double, y double", rows),
        RAW_ENCODING,
        k=100,
        convergence=Convergence(2, 0),
    )
    assert fit.model.k == 100 and fit.totals.sizes.all()


def test_zero_variance_feature_does_not_distinguish_points(spark, table):
    encoding = fit_encoding(table("x double, y double", [(0, 7), (1, 7)]), XY_FEATURES)
    records = spark.range(6_000).selectExpr("pow(1e6, id % 6) AS x", "double(id) AS y")
    assert fit_kmeans(records, encoding, k=6).totals.sizes.tolist() == [1_000] * 6


def test_fit_kmeans_rejects_invalid_input(squares):
    with pytest.raises(ValueError, match="at least 2"):
        fit_kmeans(squares, RAW_ENCODING, k=1)
    with pytest.raises(ValueError, match="no usable rows"):
        fit_kmeans(squares.withColumn("x", F.lit(float("nan"))), RAW_ENCODING, k=2)
    with pytest.raises(ValueError, match="exceed"):
        fit_kmeans(squares, RAW_ENCODING, k=10**6)


def test_fit_is_deterministic_for_fixed_seed(records, many_partitions, monkeypatch):
    """The model must not depend on partitioning or on the code paths used for large inputs."""

    def fit_centers(df, seed):
        fits = sweep_k(df, RAW_ENCODING, [3, 12], Convergence(3, 0), seed)
        return np.vstack([fit.model.centers.vectors for fit in fits.values()])

    expected = fit_centers(records.coalesce(1), seed=5)
    assert fit_centers(records, seed=6) != approx(expected)
    monkeypatch.setattr(points, "MAX_UNMERGED_VALUES", 0)
    monkeypatch.setattr(seeding, "MAX_UNMERGED_VALUES", 0)
    monkeypatch.setattr(lloyd, "MAX_COORDINATES_PER_PASS", 0)
    assert fit_centers(records.repartition(5), seed=5) == approx(expected)


def test_iterations_match_mllib_with_same_initial_centers(spark, records, cloud):
    initial_model = KMeansModel(list(cloud[:6]))
    mllib_model = KMeans.train(
        spark.sparkContext.parallelize(cloud, 2),
        6,
        maxIterations=7,
        epsilon=0.0,
        initialModel=initial_model,
    )
    fit = refine_model(records, make_model(cloud[:6]), Convergence(7, 0))
    assert fit.model.centers.vectors == approx(np.array(mllib_model.centers))


def test_empty_cluster_keeps_center_and_ties_use_lowest_id(squares):
    fit = refine_model(
        squares, make_model([[0, 0], [-900, 5], [0, 0]]), Convergence(1, 0)
    )
    assert fit.model.centers.vectors.tolist() == [[51.5, 51.5], [-900, 5], [0, 0]]


def test_fit_continues_after_cache_eviction(records, cloud):
    initial_model = make_model(cloud[:5])
    short_fit, long_fit = (
        lloyd.Fit(initial_model.centers, Convergence(n, 0)) for n in (2, 6)
    )
    with cache_training_points(records, [RAW_ENCODING]) as cached:
        passes = lloyd.fit_passes(cached, [short_fit, long_fit])
        assert [list(next(passes)) for _ in range(3)] == [[0, 1], [0, 1], [1]]
        cached.rows.unpersist(blocking=True)
        resumed = list(passes)[-1][1]
    assert resumed.centers.vectors == approx(
        refine_model(records, initial_model, long_fit.convergence).model.centers.vectors
    )


def test_restarts_return_lowest_cost_model(records, cloud):
    restarts = fit_with_restarts(
        records, RAW_ENCODING, k=9, n_runs=4, convergence=Convergence(3, 0)
    )
    costs = [
        nearest(cloud, run.model.centers.vectors)[1].sum()
        for run in restarts.runs.values()
    ]
    assert nearest(cloud, restarts.best_model.centers.vectors)[1].sum() == min(costs)


def test_model_from_centers_requires_contiguous_cluster_ids(table):
    ddl = "cluster int, x double, y double"
    model = model_from_centers(table(ddl, [(1, 5.0, 6.0), (0, 1.0, 2.0)]), RAW_ENCODING)
    assert model.centers.vectors.tolist() == [[1, 2], [5, 6]]
    for rows in ([], [(0, 1.0, 2.0), (2, 5.0, 6.0)], [(0, None, 2.0), (1, 5.0, 6.0)]):
        with pytest.raises(ValueError):
            model_from_centers(table(ddl, rows), RAW_ENCODING)


def test_recoded_centers_match_centers_built_with_new_encoding(table):
    ddl = "cluster int, x double, same double, c string"
    features = Features(("x", "same"), ("c",))
    old_rows = [(0, 1.0, 4.0, "a"), (1, 5.0, 4.0, "a"), (2, 9.0, 4.0, "b")]
    new_rows = [
        (0, 2.0, 1.0, "b"),
        (0, 30.0, 2.0, "b"),
        (0, 3.0, 3.0, "a"),
        (0, 4.0, 4.0, "new"),
        (0, 4.0, 4.0, "z"),
    ]
    old_encoding, new_encoding = (
        fit_encoding(table(ddl, rows), features) for rows in (old_rows, new_rows)
    )
    recoded = model_from_centers(table(ddl, old_rows), old_encoding).recoded(
        new_encoding
    )
    assert recoded.centers.vectors == approx(
        model_from_centers(table(ddl, old_rows), new_encoding).centers.vectors
    )


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        ("~ .", Features(("x", "y"), ("label",))),
        ("~ . - x - label", Features(("y",))),
        ("~ y + x", Features(("y", "x"))),
        ("~ x + x:y", Features(("x", "x:y"))),
    ],
)
def test_formula_terms_add_and_remove_columns(squares, formula, expected):
    assert resolve_formula(squares, formula).features == expected


def test_fit_formula_uses_interactions_and_one_hot_encoding(squares):
    fit = fit_formula(squares, "~ x:y + label", k=2)
    assert sorted(fit.model.centers.vectors.tolist()) == [
        [1.0, 0.0, 0.5],
        [102.0**2, 1.0, 0.0],
    ]


def test_entropy_of_known_counts(table):
    counts = table(
        "cluster int, n_rows bigint", [(0, 5), (1, 1), (1, 1), (2, 3), (2, 1)]
    )
    actual = dict(
        collect_rows(compute_cluster_entropy(counts).select("cluster", "entropy"))
    )
    assert actual == {0: 0.0, 1: approx(0.693147), 2: approx(0.562335)}


def test_holdout_records_do_not_leak_into_scaling_or_centers(squares, table):
    holdout_df = table("x double, y double, label string", [(1.0, 31.0, "held out")])
    curve = holdout_curve(
        squares.union(holdout_df), XY_FEATURES, F.col("label") == "held out", [2]
    )
    variance = np.var([0, 0, 2, 2, 100, 100, 104, 104], ddof=1)
    assert_same_rows(curve, [(2, 8, 1, 5 / variance, 900 / variance, 0.0)])


def test_adjusted_rand_index_matches_pairwise_computation(table, cloud):
    sample = cloud[:80]
    models = [make_model(cloud[:4]), make_model(cloud[3::-1]), make_model(cloud[4:11])]
    ref_ids, _, other_ids = (
        nearest(sample, model.centers.vectors)[0] for model in models
    )
    pairs = Counter(
        (ref_ids[i] == ref_ids[j], other_ids[i] == other_ids[j])
        for i, j in combinations(range(80), 2)
    )
    tp = pairs[True, True]
    fn = pairs[True, False]
    fp = pairs[False, True]
    tn = pairs[False, False]
    denominator = (tp + fn) * (fn + tn) + (tp + fp) * (fp + tn)
    expected = 2 * (tp * tn - fn * fp) / denominator
    assert adjusted_rand_indices(
        table("x double, y double", sample), models[0], models[1:]
    ) == approx([1.0, expected])


def test_random_init_samples_records_not_distinct_vectors(spark):
    records = spark.range(20_000).selectExpr("double(if(id < 19990, id % 2, id)) AS x")
    encoding = Encoding.raw(Features(["x"]))
    with cache_training_points(records, [encoding]) as cached:
        initial_centers = seeding.initialize_centers(
            cached,
            [seeding.InitConfig(encoding.space, k, 1, "random") for k in (2, 50)],
        )
    assert (
        initial_centers[0].vectors.tolist() == [[0.0], [1.0]]
        and initial_centers[1].k == 12
    )


def test_rejects_unknown_init_mode(squares):
    with pytest.raises(ValueError, match="modes"):
        fit_kmeans(squares, RAW_ENCODING, 2, init_mode="farthest")
