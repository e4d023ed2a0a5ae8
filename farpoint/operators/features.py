"""Select feature columns and check which rows can be encoded as vectors."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from farpoint.functions.columns import column, double_array, finite_sql, quoted
from farpoint.sources.connections import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


@dataclass(frozen=True)
class Features:
    """A model's numeric and categorical input columns, each in vector order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def __post_init__(self):
        # Accept lists, but store tuples so the fields are immutable and comparable.
        object.__setattr__(self, "numeric", tuple(self.numeric))
        object.__setattr__(self, "categorical", tuple(self.categorical))
        if not self.names:
            raise ValueError("at least one feature is needed")
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"a feature is named twice in {self.names}")

    @classmethod
    def from_schema(cls, schema: StructType, exclude: Iterable[str] = ()) -> "Features":
        """Infer features from the non-excluded columns: strings are categorical, numbers and booleans are numeric."""
        excluded = set(exclude)
        if missing_cols := sorted(excluded.difference(schema.names)):
            raise ValueError(f"there are no columns {missing_cols} to exclude")
        fields = [field for field in schema if field.name not in excluded]
        numeric = tuple(
            field.name
            for field in fields
            if isinstance(field.dataType, NumericType | BooleanType)
        )
        categorical = tuple(
            field.name for field in fields if isinstance(field.dataType, StringType)
        )
        if unsupported_cols := [
            field.name for field in fields if field.name not in numeric + categorical
        ]:
            raise ValueError(
                f"the columns {unsupported_cols} are neither numbers nor text; exclude them"
            )
        return cls(numeric, categorical)

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names: numeric first, then categorical."""
        return (*self.numeric, *self.categorical)

    def numeric_only(self) -> "Features":
        """Return a copy with only the numeric features."""
        return Features(self.numeric)

    def categorical_only(self) -> "Features":
        """Return a copy with only the categorical features."""
        return Features((), self.categorical)

    def fractional(self, schema: StructType) -> list[str]:
        """Return the numeric features with fractional types, which need checking for NaN and infinity."""
        return [
            name
            for name in self.numeric
            if not isinstance(schema[name].dataType, IntegralType | BooleanType)
        ]

    def is_usable(self, schema: StructType) -> Column:
        """Return a non-null boolean column that is true if no feature is null, NaN or infinite."""
        not_null_checks = [f"{quoted(name)} IS NOT NULL" for name in self.names]
        finite_checks = [
            finite_sql(f"double({quoted(name)})") for name in self.fractional(schema)
        ]
        return F.expr(" AND ".join(not_null_checks + finite_checks))

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the records that can be encoded as vectors."""
        return df.filter(self.is_usable(df.schema))

    def unusable(self, df: DataFrame) -> DataFrame:
        """Return the records with a null or non-finite feature, which fitting and scoring skip."""
        return df.filter(~self.is_usable(df.schema))


CONNECTION_FEATURES = Features(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)


def diagnose_unusable(df: DataFrame, features: Features) -> DataFrame:
    """Return the unusable records with `n_null`, `n_non_finite` and `bad_features` (names in column order)."""
    feature_cols = [name for name in df.columns if name in features.names]
    fractional_cols = features.fractional(df.schema)
    # Each check is null for a null value, false for a non-finite value, and true otherwise.
    checks = [
        (
            finite_sql(f"double({quoted(name)})")
            if name in fractional_cols
            else f"if({quoted(name)} IS NULL, NULL, true)"
        )
        for name in feature_cols
    ]
    check_results = F.expr(f"array({', '.join(checks)})")
    invalid_names = F.zip_with(
        check_results,
        F.lit(feature_cols),
        lambda ok, name: F.when(~ok.eqNullSafe(True), name),
    )
    return features.unusable(df).withColumns(
        {
            "n_null": F.size(F.filter(check_results, lambda ok: ok.isNull())),
            "n_non_finite": F.size(F.filter(check_results, lambda ok: ~ok)),
            "bad_features": F.array_join(invalid_names, ","),
        }
    )


def assemble_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Assemble numeric columns into a `features` array, passing `exclude` through and dropping other string columns."""
    passthrough_cols = list(exclude)
    features = Features.from_schema(df.schema, passthrough_cols).numeric_only()
    return features.usable(df).select(
        *map(column, passthrough_cols), double_array(features.numeric).alias("features")
    )
