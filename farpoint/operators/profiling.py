"""Data profiling before model fitting: feature statistics, categories and labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import column, double_array, literal_array
from farpoint.operators.ranking import add_group_row_numbers
from farpoint.sources.local import add_placeholder_rows
from farpoint.sources.storage import checkpoint_dataframe


def profile_features(records: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Count each numeric column's valid, null and non-finite values and compute summary statistics of the valid ones."""
    return profile_array(records, double_array(feature_names), feature_names)


def profile_array(
    records: DataFrame, array_col: Column, feature_names: Sequence[str]
) -> DataFrame:
    """Like `profile_features`, but for an array column with one element per feature name.

    The array is exploded into one column, so the generated aggregation code stays small for any number of features.
    """
    values_df = records.select(F.posexplode(array_col).alias("position", "value"))
    value = F.col("value")
    valid_value = F.when(F.abs(value) < float("inf"), value)
    return _moments_to_profile(
        add_placeholder_rows(values_df, "position", len(feature_names))
        .groupBy("position")
        .agg(
            F.count(valid_value).alias("n_valid"),
            # Exclude the placeholder row from the null count.
            (F.count_if(value.isNull()) - 1).alias("n_null"),
            (F.count(value) - F.count(valid_value)).alias("n_non_finite"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            F.avg(valid_value).alias("mean"),
            (F.var_pop(valid_value) * F.count(valid_value)).alias("scatter"),
        )
        .withColumn(
            "feature", F.get(literal_array(feature_names, "string"), "position")
        )
    )


def merge_profiles(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two tables' profiles into the profile of their union without rescanning them (Chan et al., 1979)."""
    n_valid = F.col("n_valid")
    mean = F.col("mean_value")
    feature_window = Window.partitionBy("feature")
    pooled_mean = F.try_divide(
        F.sum(n_valid * mean).over(feature_window), F.sum(n_valid).over(feature_window)
    )
    within_scatter = F.coalesce(F.col("std_dev") ** 2 * (n_valid - 1), F.lit(0.0))
    return _moments_to_profile(
        left_df.unionByName(right_df)
        .withColumn("mean", pooled_mean)
        .groupBy("feature")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_valid", "n_null", "n_non_finite")
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.first("mean").alias("mean"),
            F.sum(within_scatter + n_valid * (mean - F.col("mean")) ** 2).alias(
                "scatter"
            ),
        )
    )


def _moments_to_profile(moments_df: DataFrame) -> DataFrame:
    """Convert `mean` and `scatter` (the sum of squared deviations) to a profile that is exact for constant columns."""
    is_constant = F.coalesce(F.col("min_value") == F.col("max_value"), F.lit(False))
    std_dev = F.when(is_constant, 0.0).otherwise(
        F.sqrt(F.try_divide(F.col("scatter"), F.col("n_valid") - 1))
    )
    return moments_df.select(
        "feature",
        "n_valid",
        "n_null",
        "n_non_finite",
        "min_value",
        "max_value",
        F.when(is_constant, F.col("min_value"))
        .otherwise(F.col("mean"))
        .alias("mean_value"),
        F.when(F.col("n_valid") > 1, std_dev).alias("std_dev"),
        is_constant.alias("is_constant"),
    )


def stack_categories(
    records: DataFrame, feature_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into `feature` and `category`, retaining `keep` and dropping null categories."""
    string_df = records.select(
        *map(column, keep),
        *(column(name).cast("string").alias(name) for name in feature_names),
    )
    unpivoted_df = string_df.unpivot(
        list(map(column, keep)), list(map(column, feature_names)), "feature", "category"
    )
    return unpivoted_df.filter(F.col("category").isNotNull())


def index_categories(records: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0 by descending frequency, then code point. Supports any cardinality."""
    counts_df = (
        stack_categories(records, feature_names)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    ranked_df = add_group_row_numbers(
        counts_df, "feature", [F.desc("n_rows"), F.asc("category")]
    )
    return ranked_df.select(
        "feature", "category", (F.col("place") - 1).alias("category_index"), "n_rows"
    )


def count_labels(records: DataFrame, label_col: str = "label") -> DataFrame:
    """Count the records per `label` as `n_rows`, treating null as its own label."""
    return records.groupBy(column(label_col).alias("label")).agg(
        F.count("*").alias("n_rows")
    )


def most_frequent_labels(
    records: DataFrame, n: int, label_col: str = "label"
) -> DataFrame:
    """Return the `n` most frequent labels with their 1-based rank in `place`."""
    order_by = [F.desc("n_rows"), F.asc_nulls_last("label")]
    top_labels_df = count_labels(records, label_col).orderBy(*order_by).limit(n)
    return top_labels_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "label", "n_rows"
    )


def compute_label_distribution(
    records: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Compute each label's `share` of the records and the distribution's `total_entropy` in nats."""
    counts_df = checkpoint_dataframe(count_labels(records, label_col))
    shares_df = counts_df.withColumn(
        "share", F.col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()
    )
    return shares_df.withColumn(
        "total_entropy", shares_df.agg(F.sum(-F.col("share") * F.log("share"))).scalar()
    )
