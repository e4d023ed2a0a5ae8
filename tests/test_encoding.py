"""Tests for feature selection, encoding and profiling."""

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pytest import approx

from farpoint import Encoding, Features, fit_encoding
from farpoint.operators.features import diagnose_unusable
from farpoint.operators.profiling import (
    compute_label_distribution,
    merge_profiles,
    profile_features,
)
from farpoint.operators.sampling import hash_sample_by_key
from tests.comparison import assert_same_rows, collect_rows

NAN, INF = float("nan"), float("inf")


def test_scaling_divides_by_sample_std_dev_without_centering(table):
    records = table(
        "x double, constant double, zero int",
        [(x, 0.1, 0) for x in (1.0, 2.0, 3.0, 6.0, None, NAN)],
    )
    encoding = fit_encoding(records, Features(("x", "constant", "zero")))
    std_dev = np.std([1, 2, 3, 6], ddof=1)
    assert_same_rows(
        encoding.scale(records), [(x / std_dev, 0.0, 0.0) for x in (1, 2, 3, 6)]
    )
    assert (encoding.n_rows, encoding.n_unusable) == (4, 2)


@pytest.mark.parametrize("rows", [[], [(5.0, "a")]])
def test_features_are_constant_when_fitted_on_fewer_than_two_rows(table, rows):
    encoding = fit_encoding(table("x double, c string", rows), Features(("x",), ("c",)))
    assert collect_rows(
        table("x double, c string", [(7.0, "b")]).select(encoding.vector())
    ) == [([0.0],)]


def test_std_dev_is_numerically_stable_with_large_offset(table):
    records = table("x double", [(1e12 + delta,) for delta in (1, 2, 3, 6)])
    assert fit_encoding(records, Features(("x",))).slots[0].std_dev == approx(
        np.std([1, 2, 3, 6], ddof=1), rel=1e-4
    )


def test_one_hot_applies_fitted_vocabulary_to_new_rows(table):
    encoding = fit_encoding(
        table("c string, one string", [(c, "x") for c in "bacc"]),
        Features((), ("c", "one")),
    )
    new_df = table(
        "c string, one string", [(c, "x") for c in ("a", "b", "c", "unseen", None)]
    )
    expected = [
        ("c", 0, [1.0, 0.0], [], False),
        ("a", 1, [0.0, 1.0], [], False),
        ("b", 2, [0.0, 0.0], [], False),
        ("unseen", None, [0.0, 0.0], [], True),
    ]
    encoded = encoding.one_hot(new_df).select(
        "c", "c_index", "c_vec", "one_vec", encoding.has_unseen()
    )
    assert_same_rows(encoded, expected)


def test_large_vocabulary_indexes_every_category(table):
    values = ["", *(f"\u00e9{i:04d}" for i in range(2_000))]
    encoding = fit_encoding(
        table("c string", [(value,) for value in values]), Features((), ("c",))
    )
    encoded = encoding.one_hot(
        table("c string", [(value,) for value in [*values, "unseen"]])
    )
    assert_same_rows(
        encoded.select("c_index", "c"), [*enumerate(values), (None, "unseen")]
    )


def test_vectors_match_mllib_pipeline(table):
    rng = np.random.default_rng(0)
    rows = [
        (i, rng.normal(), int(rng.integers(3)), *rng.choice(list("abcde"), 2))
        for i in range(60)
    ]
    records = table("id int, x double, n int, c string, d string", rows)
    stages = [
        StringIndexer(inputCols=["c", "d"], outputCols=["ci", "di"]),
        OneHotEncoder(inputCols=["ci", "di"], outputCols=["cv", "dv"]),
        VectorAssembler(inputCols=["x", "n", "cv", "dv"], outputCol="plain"),
        StandardScaler(inputCol="plain", outputCol="scaled"),
    ]
    expected = (
        Pipeline(stages=stages)
        .fit(records)
        .transform(records)
        .select("id", vector_to_array("scaled"))
    )
    encoding = fit_encoding(
        records, Features.from_schema(records.schema, exclude=["id"])
    )
    assert_same_rows(records.select("id", encoding.vector()), collect_rows(expected))


def test_encoding_json_round_trip(table):
    records = table(
        "x double, c string", [(0.1, ""), (0.7, "\U0001f600"), (1 / 3, '"\\')]
    )
    encoding = fit_encoding(records, Features(("x",), ("c",)))
    assert Encoding.from_json(json.loads(json.dumps(encoding.to_json()))) == encoding


def test_rejects_too_many_categories(table):
    records = table(
        "x double, c string", [(1.0, str(i)) for i in range(20)] + [(None, "x")]
    )
    assert (
        len(fit_encoding(records, Features(("x",), ("c",)), max_categories=20).slots)
        == 20
    )
    with pytest.raises(ValueError, match="more than 19 categories"):
        fit_encoding(records, Features(("x",), ("c",)), max_categories=19)


def test_feature_types_are_inferred_from_schema(table):
    schema = table(
        "id int, amount decimal(9,2), ok boolean, kind string, at date", []
    ).schema
    assert Features.from_schema(schema, exclude=["id", "at"]) == Features(
        ("amount", "ok"), ("kind",)
    )
    with pytest.raises(ValueError, match="'at'"):
        Features.from_schema(schema)
    with pytest.raises(ValueError, match="'lable'"):
        Features.from_schema(schema, exclude=["at", "lable"])


def test_invalid_features_are_listed_in_schema_order(table):
    records = table(
        "x double, c string, y double", [(NAN, None, -INF), (-1.0, "", 0.0)]
    )
    diagnostics = diagnose_unusable(records, Features(("y", "x"), ("c",))).drop(
        "x", "c", "y"
    )
    assert collect_rows(diagnostics) == [(1, 2, "x,c,y")]


def test_profile_includes_columns_without_valid_values(table):
    records = table(
        "none double, one double, same int", [(None, 2.0, 7), (NAN, INF, 7)]
    )
    expected = [
        ("none", 0, 1, 1, None, None, None, None, False),
        ("one", 1, 0, 1, 2.0, 2.0, 2.0, None, True),
        ("same", 2, 0, 0, 7.0, 7.0, 7.0, 0.0, True),
    ]
    assert_same_rows(profile_features(records, records.columns), expected)
    assert collect_rows(profile_features(records.limit(0), ["one"])) == [
        ("one", 0, 0, 0, None, None, None, None, False)
    ]


@pytest.mark.parametrize("cut", [0, 1, 3])
def test_merged_profiles_match_full_dataset_profile(table, cut):
    ddl = "x double, same double, none double"
    columns = ["x", "same", "none"]
    rows = [(x, 0.1, None) for x in (1e6, 1e6 + 1, None, 1e6 + 7, NAN, 1e6 - 2)]
    first, second = (
        profile_features(table(ddl, split), columns)
        for split in (rows[:cut], rows[cut:])
    )
    assert_same_rows(
        merge_profiles(first, second),
        collect_rows(profile_features(table(ddl, rows), columns)),
    )


def test_single_label_has_zero_entropy(table):
    assert collect_rows(
        compute_label_distribution(table("label string", [(None,)] * 3))
    ) == [(None, 3, 1.0, 0.0)]


def test_hash_sample_is_stable_across_repartitioning_and_appends(spark):
    small_sample = hash_sample_by_key(spark.range(2_000), "id", 0.05)
    large_sample = hash_sample_by_key(spark.range(5_000).repartition(7), "id", 0.05)
    assert_same_rows(large_sample.filter("id < 2000"), collect_rows(small_sample))
