"""Fit and apply the feature encoding that converts records to vectors.

A vector contains the numeric features, followed by one block of one-hot slots per categorical
feature. Categories are indexed by descending frequency and the last one is dropped, so it encodes
as all zeros, the same as an unseen value. Scaling divides each slot by its sample standard
deviation without centering it; a constant slot becomes 0.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import (
    column,
    double_array,
    double_sql,
    one_hot_array,
    literal_array,
    lookup_position,
    quoted,
)
from farpoint.functions.geometry import FeatureSpace
from farpoint.operators.features import Features
from farpoint.operators.limits import MAX_CATEGORIES
from farpoint.sources.local import local_table

logger = logging.getLogger(__name__)


class FeatureSlot(NamedTuple):
    """One element of the feature vector, with its unscaled statistics. Numeric slots have no category."""

    feature: str
    category: str | None
    mean: float
    std_dev: float


@dataclass(frozen=True)
class Vocabulary:
    """A categorical feature's values and row counts, sorted by descending frequency, then by code point."""

    feature: str
    categories: tuple[str, ...]
    counts: tuple[int, ...]

    @cached_property
    def slots(self) -> list[FeatureSlot]:
        """The one-hot slots for all categories except the last."""
        total = sum(self.counts)
        return [
            FeatureSlot(
                self.feature,
                category,
                count / total,
                math.sqrt(count * (total - count) / (total * (total - 1))),
            )
            for category, count in zip(self.categories[:-1], self.counts)
        ]

    def position(self) -> Column:
        """Return the 1-based category index of a row's value, or 0 for an unseen value."""
        return lookup_position(column(self.feature).cast("string"), self.categories)

    def code(self) -> Column:
        """Return the 1-based one-hot slot of a row's value, or 0 for the last category or an unseen value."""
        return self.position() % max(len(self.categories), 1)


@dataclass(frozen=True)
class Encoding:
    """Fitted feature statistics and vocabularies, reusable on any batch or streaming DataFrame."""

    numeric_slots: tuple[FeatureSlot, ...]
    vocabularies: tuple[Vocabulary, ...] = ()
    scaled: bool = True
    n_rows: int | None = None
    n_unusable: int | None = None

    @classmethod
    def raw(cls, features: Features) -> "Encoding":
        """Create an unscaled encoding of the numeric features without scanning the data."""
        return cls(
            tuple(FeatureSlot(name, None, 0.0, 1.0) for name in features.numeric),
            scaled=False,
        )

    @staticmethod
    def widest(encodings: Iterable["Encoding"]) -> "Encoding":
        """Return the encoding whose points work for all inputs, which may differ in scaling or omit the categories."""
        widest, *others = sorted(
            encodings, key=lambda encoding: -len(encoding.vocabularies)
        )
        for other in others:
            if (
                other.features.numeric != widest.features.numeric
                or other.vocabularies not in ((), widest.vocabularies)
            ):
                raise ValueError(
                    "models used together must share their numeric features and vocabularies"
                )
        return widest

    def without_categories(self) -> "Encoding":
        """Return a copy with only the numeric slots."""
        return replace(self, vocabularies=())

    def without_scaling(self) -> "Encoding":
        """Return a copy with scaling disabled."""
        return replace(self, scaled=False)

    @cached_property
    def features(self) -> Features:
        """The input columns of this encoding."""
        numeric = tuple(slot.feature for slot in self.numeric_slots)
        return Features(
            numeric, tuple(vocabulary.feature for vocabulary in self.vocabularies)
        )

    @cached_property
    def slots(self) -> list[FeatureSlot]:
        """All slots in vector order."""
        return [
            *self.numeric_slots,
            *(slot for vocabulary in self.vocabularies for slot in vocabulary.slots),
        ]

    @cached_property
    def divisors(self) -> np.ndarray:
        """The scaling divisor for each slot. A divisor of infinity maps a constant slot to 0."""
        return np.array(
            [(slot.std_dev or math.inf) if self.scaled else 1.0 for slot in self.slots]
        )

    @cached_property
    def space(self) -> FeatureSpace:
        """The feature space used to compute distances between encoded points."""
        widths = [
            len(self.numeric_slots),
            *(len(vocabulary.slots) for vocabulary in self.vocabularies),
        ]
        numeric_divisors, *block_divisors = np.split(
            self.divisors, np.cumsum(widths)[:-1]
        )
        return FeatureSpace(
            numeric_divisors, [1.0 / divisors for divisors in block_divisors]
        )

    def point(self) -> Column:
        """Encode a usable record as a compact point: unscaled numeric values, then one code per categorical feature."""
        if not self.vocabularies:
            return double_array(self.features.numeric)
        numeric_cols = [
            F.expr(f"double({quoted(name)})") for name in self.features.numeric
        ]
        return F.array(
            *numeric_cols,
            *(vocabulary.code().cast("double") for vocabulary in self.vocabularies),
        )

    def vector(self) -> Column:
        """Encode a usable record as a dense array with one element per slot."""
        blocks = [
            F.expr(f"array({', '.join(self._scaled_sql().values())})").cast(
                "array<double>"
            )
        ]
        for vocabulary, levels in zip(self.vocabularies, self.space.levels):
            code = vocabulary.code().cast("int")
            blocks.append(
                one_hot_array(
                    code, len(levels), F.get(literal_array(levels, "double"), code - 1)
                )
            )
        return F.concat(*blocks)

    def has_unseen(self) -> Column:
        """Return a column that is true if a usable record has a category not seen during fitting."""
        positions = F.array(
            *(vocabulary.position() for vocabulary in self.vocabularies)
        )
        return F.array_contains(positions.cast("array<bigint>"), 0)

    def _scaled_sql(self) -> dict[str, str]:
        return {
            name: (
                "0D"
                if math.isinf(divisor)
                else f"double({quoted(name)}) / {double_sql(divisor)}"
            )
            for name, divisor in zip(self.features.numeric, self.divisors)
        }

    def scale(self, df: DataFrame) -> DataFrame:
        """Return the usable records with each numeric feature replaced by its scaled value."""
        scaled_exprs = self._scaled_sql()
        select_exprs = [
            f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
        return self.features.usable(df).selectExpr(*select_exprs)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Return the usable records with `<feature>_index` (null if unseen) and the one-hot array `<feature>_vec`."""
        encoded_cols = {}
        for vocabulary in self.vocabularies:
            position = vocabulary.position()
            encoded_cols[f"{vocabulary.feature}_index"] = (
                F.nullif(position, F.lit(0)) - 1
            ).cast("int")
            encoded_cols[f"{vocabulary.feature}_vec"] = one_hot_array(
                position, len(vocabulary.slots), F.lit(1.0)
            )
        return self.features.usable(df).withColumns(encoded_cols)

    def nonzero_entries(self, df: DataFrame, key: str) -> DataFrame:
        """Encode the usable records in sparse form: one row of `key`, `slot`, `scaled_value` per non-zero entry."""
        n_numeric = self.space.n_numeric
        exploded_df = self.features.usable(df).select(
            column(key), F.posexplode(self.point()).alias("_at", "_value")
        )
        pos, value = F.col("_at"), F.col("_value")
        block_start = F.get(
            literal_array([block.start for block in self.space.blocks], "int"),
            pos - n_numeric,
        )
        slot = F.when(pos < n_numeric, pos).otherwise(
            block_start + value.cast("int") - 1
        )
        scaled = F.when(pos < n_numeric, value).otherwise(1.0) / F.get(
            literal_array(self.divisors, "double"), slot
        )
        return (
            exploded_df.filter(value != 0)
            .select(column(key), slot.alias("slot"), scaled.alias("scaled_value"))
            .filter("scaled_value != 0")
        )

    def slot_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot with its feature, category, and unscaled mean and standard deviation."""
        ddl = "slot int, feature string, category string, mean_value double, std_dev double"
        return local_table(
            spark, ddl, [(index, *slot) for index, slot in enumerate(self.slots)]
        )

    def unscale(self, vectors: np.ndarray) -> np.ndarray:
        """Convert vectors back to their original units. One-hot slots become category proportions."""
        is_constant = np.isinf(self.divisors)
        means = np.array([slot.mean for slot in self.slots])
        return np.where(
            is_constant, means, vectors * np.where(is_constant, 0.0, self.divisors)
        )

    def to_json(self) -> dict:
        """Serialize the encoding to a JSON-compatible dict that `from_json` restores exactly."""
        return asdict(self)

    @classmethod
    def from_json(cls, document: dict) -> "Encoding":
        """Deserialize an encoding from the output of `to_json`."""
        slots = tuple(FeatureSlot(*slot) for slot in document["numeric_slots"])
        vocabularies = tuple(
            Vocabulary(
                entry["feature"], tuple(entry["categories"]), tuple(entry["counts"])
            )
            for entry in document["vocabularies"]
        )
        return cls(**{**document, "numeric_slots": slots, "vocabularies": vocabularies})


def fit_encoding(
    df: DataFrame, features: Features, max_categories: int = MAX_CATEGORIES
) -> Encoding:
    """Fit scaling statistics and vocabularies on the usable records and count the unusable ones in one scan.

    Each task pre-aggregates its rows to one group per numeric feature and per category before the shuffle.
    Raises ValueError if there are more than `max_categories` categories in total, as the model would be too large.
    """
    n_numeric = len(features.numeric)
    n_features = len(features.names)
    # One element per feature, plus a trailing one to count usable rows. Unusable rows get a null position.
    values = F.concat(
        double_array(features.numeric),
        F.array_repeat(F.lit(1.0), len(features.categorical) + 1),
    )
    exploded_df = df.select(
        *map(column, features.categorical),
        F.posexplode_outer(F.when(features.is_usable(df.schema), values)).alias(
            "_at", "_value"
        ),
    )
    pos, value = F.col("_at"), F.col("_value")
    cat_cols = [
        F.when(pos == i, column(name).cast("string"))
        for i, name in enumerate(features.categorical, n_numeric)
    ]
    stats_df = (
        # Skip zeros: most values are zero, and only their count is needed to compute the moments.
        exploded_df.filter(~value.eqNullSafe(0.0))
        .groupBy(pos.alias("at"), F.coalesce(*cat_cols, F.lit("")).alias("category"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    stats_by_pos = defaultdict(list)
    for row in stats_df.limit(max_categories + n_numeric + 3).collect():
        stats_by_pos[row.at].append(row)
    if sum(len(stats_by_pos[i]) for i in range(n_numeric, n_features)) > max_categories:
        raise ValueError(
            f"{features.categorical} hold more than {max_categories} categories; group or drop some"
        )

    n_rows, n_unusable = (
        sum(row.n_rows for row in stats_by_pos[i]) for i in (n_features, None)
    )
    if n_unusable:
        logger.warning(
            "skipping %d rows with a null or non-finite feature; %d are usable",
            n_unusable,
            n_rows,
        )
    return Encoding(
        tuple(
            _build_numeric_slot(name, stats_by_pos[i], n_rows)
            for i, name in enumerate(features.numeric)
        ),
        tuple(
            _build_vocabulary(name, stats_by_pos[i])
            for i, name in enumerate(features.categorical, n_numeric)
        ),
        n_rows=n_rows,
        n_unusable=n_unusable,
    )


def _build_numeric_slot(name: str, stats_rows: list[Row], n_rows: int) -> FeatureSlot:
    """Build a numeric slot from the moments of the feature's non-zero values, if any, and its zero count."""
    if not stats_rows:
        return FeatureSlot(name, None, 0.0, 0.0)
    (nonzero,) = stats_rows
    n_zeros = n_rows - nonzero.n_rows
    if n_zeros == 0 and nonzero.low == nonzero.high:
        return FeatureSlot(name, None, nonzero.low, 0.0)
    sum_sq_dev = nonzero.n_rows * (
        nonzero.variance + nonzero.mean * nonzero.mean * (n_zeros / n_rows)
    )
    if not math.isfinite(sum_sq_dev):
        raise ValueError(f"the values of {name} are too large to square")
    return FeatureSlot(
        name,
        None,
        nonzero.mean * (nonzero.n_rows / n_rows),
        math.sqrt(sum_sq_dev / (n_rows - 1)),
    )


def _build_vocabulary(name: str, stats_rows: list[Row]) -> Vocabulary:
    sorted_rows = sorted(stats_rows, key=lambda row: (-row.n_rows, row.category))
    return Vocabulary(
        name,
        tuple(row.category for row in sorted_rows),
        tuple(row.n_rows for row in sorted_rows),
    )
