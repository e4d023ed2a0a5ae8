"""Exact ranking and top-N queries that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from farpoint.sources.storage import checkpoint_dataframe

# A skewed group is salted into this many buckets before the final ranking.
_NUM_SALT_BUCKETS = 64
# Up to this rank, the top values are collected to the driver; larger ranks use iterative histogram refinement.
MAX_COLLECTED_RANK = 1_000
_HISTOGRAM_BINS = 4_096
_BINS_PER_DOUBLING = 64


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based rank in `place`.

    Rows are first ranked within salt buckets, so the task that ranks a whole group sees a bounded
    number of candidates. For small `n`, Spark also applies the limit to each bucket before the shuffle.
    """
    salted_window = Window.partitionBy(group_col, "_salt").orderBy(*order_by)
    group_window = Window.partitionBy(group_col).orderBy(*order_by)
    return (
        df.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
        .withColumn("place", F.row_number().over(salted_window))
        .filter(F.col("place") <= n)
        .withColumn("place", F.row_number().over(group_window))
        .filter(F.col("place") <= n)
        .drop("_salt")
    )


def add_group_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add `place`, the 1-based row number within each non-null group.

    Range partitioning splits large groups across ordered partitions. Rows are numbered within each
    partition, then offset by the group's row count in the preceding partitions.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(F.col(group_col), *order_by).withColumn(
            "_stretch", F.spark_partition_id()
        )
    )
    running_total = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_stretch")
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_stretch")
        .agg(F.count("*").alias("_size"))
        .select(
            group_col, "_stretch", (running_total - F.col("_size")).alias("_offset")
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "_stretch").orderBy(*order_by)
    )
    ranked_df = partitioned_df.join(offsets_df, [group_col, "_stretch"]).withColumn(
        "place", (local_rank + F.col("_offset")).cast("int")
    )
    return ranked_df.drop("_stretch", "_offset")


def _collect_top_value_counts(
    df: DataFrame, value_col: str, weight: Column, rank: int
) -> list[Row]:
    """Collect `(value, n_rows)` for each distinct value down to the `rank`-th largest row, in descending order."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(F.col(value_col).alias("value"))
        .agg(F.sum(weight).alias("n_rows"))
    )
    top_counts, running_total = [], 0
    for entry in counts_df.orderBy(F.desc("value")).limit(rank).collect():
        if running_total < rank:
            top_counts.append(entry)
            running_total += entry.n_rows
    return top_counts


def get_nth_largest(
    df: DataFrame, value_col: str, weight: Column, ranks: Sequence[int]
) -> list[float | None]:
    """Return the n-th largest value of a non-negative column for each rank, counting each row `weight` times.

    Ties occupy separate ranks and nulls are ignored. A rank past the last row returns the smallest
    value, and empty input returns None. Ranks above `MAX_COLLECTED_RANK` require several scans, so
    `df` should be materialized first.
    """
    if min(ranks) < 1:
        raise ValueError(f"ranks count from 1, got {min(ranks)}")
    if max(ranks) > MAX_COLLECTED_RANK:
        values_df = df.filter(F.col(value_col).isNotNull()).select(
            F.col(value_col).alias("value"), weight.alias("n_rows")
        )
        return _select_by_histogram(values_df, ranks)
    top_counts = _collect_top_value_counts(df, value_col, weight, max(ranks))
    return [
        _find_entry_at_rank(top_counts, rank)[0].value if top_counts else None
        for rank in ranks
    ]


def build_rank_digest(
    df: DataFrame,
    value_col: str,
    ranks: Sequence[int],
    group_cols: Sequence[Column] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Build a small checkpointed summary (`group_cols`, `value_col`, `n_rows`) that is exact at the given ranks.

    The first pass counts rows in logarithmic bins. The second keeps exact values only for bins containing a rank.
    Every other bin is entirely above or below the value at each rank, so one value can represent all its rows.
    """
    binned_df = df.select(
        *group_cols,
        value_col,
        _log_bin_index(F.col(value_col)).alias("_bin"),
        F.lit(weight).alias("n_rows"),
    )
    group_names = binned_df.columns[: len(group_cols)]
    n_rows = F.sum("n_rows").alias("n_rows")
    coarse_df = checkpoint_dataframe(
        binned_df.groupBy(*group_names, "_bin").agg(
            F.min(value_col).alias(value_col), n_rows
        )
    )
    bins = sorted(coarse_df.groupBy("_bin").agg(n_rows).collect(), reverse=True)
    is_target_bin = F.col("_bin").isin(
        [_find_entry_at_rank(bins, rank)[0]["_bin"] for rank in ranks if bins]
    )
    exact_df = (
        binned_df.filter(is_target_bin).groupBy(*group_names, value_col).agg(n_rows)
    )
    return checkpoint_dataframe(
        coarse_df.filter(~is_target_bin).drop("_bin").union(exact_df)
    )


def _log_bin_index(value: Column) -> Column:
    return F.floor(F.least(F.log2(value + 5e-324), F.lit(1024.0)) * _BINS_PER_DOUBLING)


def _find_entry_at_rank(entries: Sequence[Row], rank: int) -> tuple[Row, int]:
    """Return the entry containing the `rank`-th row (the last row if out of range) and that row's rank within it."""
    for entry in entries:
        if rank <= entry.n_rows:
            return entry, rank
        rank -= entry.n_rows
    return entries[-1], entries[-1].n_rows


def _select_by_histogram(
    values_df: DataFrame, ranks: Sequence[int]
) -> list[float | None]:
    """Find each rank's bin in a logarithmic histogram, then refine that bin until it holds one distinct value."""
    value = F.col("value")
    (coarse_histogram,) = _compute_histograms(values_df, [_log_bin_index(value)])
    if not coarse_histogram:
        return [None] * len(ranks)
    rank_locations = [_find_entry_at_rank(coarse_histogram, rank) for rank in ranks]
    while unresolved_bins := {
        i: entry
        for i, (entry, _) in enumerate(rank_locations)
        if entry.low < entry.high
    }:
        bin_exprs = [
            F.when(
                value.between(entry.low, entry.high),
                F.floor(
                    (value - entry.low) / (entry.high - entry.low) * _HISTOGRAM_BINS
                ),
            )
            for entry in unresolved_bins.values()
        ]
        for i, histogram in zip(
            unresolved_bins, _compute_histograms(values_df, bin_exprs)
        ):
            rank_locations[i] = _find_entry_at_rank(histogram, rank_locations[i][1])
    return [entry.low for entry, _ in rank_locations]


def _compute_histograms(
    values_df: DataFrame, bin_exprs: Sequence[Column]
) -> list[list[Row]]:
    """Compute each expression's non-null bins as `(n_rows, low, high)` in descending order, in a single pass."""
    bins = (
        values_df.select(
            "value", "n_rows", F.posexplode(F.array(*bin_exprs)).alias("binning", "bin")
        )
        .filter(F.col("bin").isNotNull())
        .groupBy("binning", "bin")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .collect()
    )
    bins.sort(key=lambda entry: -entry.bin)
    return [
        [entry for entry in bins if entry.binning == i] for i in range(len(bin_exprs))
    ]
