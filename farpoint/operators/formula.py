"""Select a model's features with an R-style formula, such as `~ . - land + count:serror_rate`."""

from dataclasses import dataclass

from pyspark.ml.feature import RFormula
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import quoted
from farpoint.operators.clustering import Clustering, fit_kmeans
from farpoint.operators.encoding import Encoding, fit_encoding
from farpoint.operators.features import Features
from farpoint.operators.lloyd import THOROUGH, Convergence
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.sources.local import local_table


@dataclass(frozen=True)
class FormulaTerms:
    """The features selected by a formula, and the subset that are interaction terms (column products)."""

    features: Features
    products: tuple[str, ...]

    def add_products(self, df: DataFrame) -> DataFrame:
        """Add one column per interaction term, as required by models fitted on these terms."""
        factors = {
            term: (f"double({quoted(name)})" for name in term.split(":"))
            for term in self.products
        }
        return df.withColumns(
            {term: F.expr(" * ".join(exprs)) for term, exprs in factors.items()}
        )


def resolve_formula(df: DataFrame, formula: str) -> FormulaTerms:
    """Resolve `.`, `+`, `-`, `:` and `*` against the DataFrame's columns without reading any data.

    Parsing uses Spark's RFormula on an empty DataFrame with the same columns, all typed as double.
    """
    ddl = ", ".join(f"{quoted(name)} double" for name in df.columns)
    empty_df = local_table(df.sparkSession, ddl, [])
    parsed_df = (
        RFormula(formula=formula, featuresCol="_terms", labelCol="_response")
        .fit(empty_df)
        .transform(empty_df)
    )
    attributes = (
        parsed_df.schema["_terms"]
        .metadata["ml_attr"]
        .get("attrs", {})
        .get("numeric", [])
    )
    terms = [
        attribute["name"]
        for attribute in sorted(attributes, key=lambda attribute: attribute["idx"])
    ]

    interactions = tuple(term for term in terms if term not in df.columns)
    factors = {name for term in interactions for name in term.split(":")}
    inputs = Features.from_schema(
        df.schema, exclude=set(df.columns) - set(terms) - factors
    )
    if categorical_factors := factors.intersection(inputs.categorical):
        raise ValueError(
            f"only numeric columns can be multiplied, not {sorted(categorical_factors)}"
        )
    numeric = tuple(term for term in terms if term not in inputs.categorical)
    return FormulaTerms(
        Features(numeric, tuple(term for term in terms if term in inputs.categorical)),
        interactions,
    )


def fit_formula(
    df: DataFrame,
    formula: str,
    k: int,
    convergence: Convergence = THOROUGH,
    seed: int = DEFAULT_SEED,
) -> Clustering:
    """Fit `k` clusters on the formula's terms without scaling. String columns are one-hot encoded."""
    terms = resolve_formula(df, formula)
    train_df = terms.add_products(df)
    features = terms.features
    encoding = (
        fit_encoding(train_df, features).without_scaling()
        if features.categorical
        else Encoding.raw(features)
    )
    return fit_kmeans(train_df, encoding, k, convergence, seed)
