"""Duplicate records are scored once per model, but each is still counted under its own label."""

import math

import numpy as np
from pytest import approx

from farpoint import ClusterModel, Features, fit_encoding, score_models
from farpoint.functions.geometry import Centers


def test_duplicates_are_scored_once_per_feature_space(spark):
    n_scored = spark.sparkContext.accumulator(0)

    class CountingCenters(Centers):
        def nearest(self, batch):
            n_scored.add(batch.n_points)
            return super().nearest(batch)

    df = spark.range(0, 30_000, 1, 1).selectExpr("id % 3 AS x", "id % 2 AS label")
    scaled_encoding = fit_encoding(df, Features(["x"]))
    encodings = [scaled_encoding.without_scaling(), scaled_encoding]
    scores = score_models(
        df,
        [
            ClusterModel(e, CountingCenters(e.space, np.zeros((1, 1))))
            for e in encodings
        ],
    )
    for score, cost in zip(
        scores, [50_000, 50_000 / scaled_encoding.divisors[0] ** 2], strict=True
    ):
        assert score == approx((30_000, 1, 30_000, cost, cost / 30_000, math.log(2)))
    assert n_scored.value == 2 * 3
