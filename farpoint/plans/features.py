"""Queries that profile, sample and encode the connection history."""

from pyspark.sql import DataFrame, SparkSession

from farpoint.operators import profiling, sampling
from farpoint.operators.encoding import fit_encoding
from farpoint.operators.features import (
    CONNECTION_FEATURES,
    assemble_numeric,
    diagnose_unusable,
)
from farpoint.plans.inputs import NUMERIC_FEATURES, QueryInputs
from farpoint.sources.connections import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def unusable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that training would skip, with the names of their invalid features."""
    invalid_df = diagnose_unusable(
        QueryInputs(spark, data_dir).history, CONNECTION_FEATURES
    )
    return invalid_df.select("record_id", "n_null", "n_non_finite", "bad_features")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per numeric feature to identify constant and dominant columns."""
    return profiling.profile_features(
        QueryInputs(spark, data_dir).history, NUMERIC_COLUMNS
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution and its entropy, the baseline for evaluating a clustering."""
    return profiling.compute_label_distribution(QueryInputs(spark, data_dir).history)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% random sample of the records."""
    return sampling.random_sample(QueryInputs(spark, data_dir).history, fraction=0.01)


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% hash-based sample that is stable under reordering, repartitioning and appends."""
    return sampling.hash_sample_by_key(
        QueryInputs(spark, data_dir).history, "record_id", fraction=0.01
    )


def numeric_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's unscaled numeric feature vector and label."""
    vectors_df = assemble_numeric(
        QueryInputs(spark, data_dir).history, exclude=("record_id", "label")
    )
    return vectors_df.select("record_id", "features", "label")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each numeric feature by its standard deviation, without centering."""
    history_df = QueryInputs(spark, data_dir).history
    return fit_encoding(history_df, NUMERIC_FEATURES).scale(
        history_df.select("record_id", *NUMERIC_COLUMNS)
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency."""
    return profiling.index_categories(
        QueryInputs(spark, data_dir).history, CATEGORICAL_COLUMNS
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's categorical features as frequency-ordered indices and one-hot vectors."""
    categorical_df = QueryInputs(spark, data_dir).history.select(
        "record_id", *CATEGORICAL_COLUMNS
    )
    encoding = fit_encoding(categorical_df, CONNECTION_FEATURES.categorical_only())
    return encoding.one_hot(categorical_df).drop(*CATEGORICAL_COLUMNS)


def mixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each record's scaled vector of numeric and one-hot features."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.encoding.nonzero_entries(inputs.history, "record_id")


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, mean and standard deviation of each slot in the feature vector."""
    return QueryInputs(spark, data_dir).encoding.slot_table(spark)
