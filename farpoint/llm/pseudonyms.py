"""Format-preserving PII pseudonymisation as a single projection of built-in functions, with no shuffle or UDFs."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column, unique_column_name
from farpoint.llm.feistel import let, permute
from farpoint.llm.personal_formats import PII_FORMATS, PiiFormat, find_all, replace_each

# Do not match inside a longer word or dotted number, but allow a time component after a date.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def _build_replacement(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return `struct(kind, value)` with a candidate's PII kind and pseudonym, or null and the original if invalid."""
    parse_attempts = [
        F.when(
            F.when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value)),
            F.struct(
                F.lit(format_idx).alias("format"),
                F.lit(fmt.kind).alias("kind"),
                fmt.symbols(value).alias("symbols"),
                fmt.radices(value).alias("radices"),
            ),
        )
        for format_idx, fmt in enumerate(formats)
    ]

    def replace_value(parsed: Column) -> Column:
        def format_symbols(symbols: Column) -> Column:
            format_idx = parsed["format"]
            return F.coalesce(
                *(
                    F.when(format_idx == i, fmt.written(value, symbols))
                    for i, fmt in enumerate(formats)
                )
            )

        kind_key = F.concat(
            F.lit(hashlib.sha256(key.encode()).hexdigest()), parsed["kind"]
        )
        pseudonym = let(
            permute(parsed["symbols"], parsed["radices"], kind_key, inverse),
            format_symbols,
        )
        return F.struct(
            parsed["kind"].alias("kind"),
            F.nvl2(parsed, pseudonym, value).alias("value"),
        )

    return let(F.coalesce(*parse_attempts), replace_value)


def _replace_pii(
    documents_df: DataFrame,
    key: str,
    text_col: str,
    formats: Sequence[PiiFormat],
    inverse: bool,
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(dict.fromkeys(fmt.pattern for fmt in formats))}){_RIGHT_BOUNDARY}"
    original = column(text_col)
    tmp_col = unique_column_name(documents_df, "replacements")
    candidates = F.when(
        original.rlike("[0-9@]"), find_all(original, pattern)
    ).otherwise(F.array())
    df = documents_df.withColumn(
        tmp_col,
        F.transform(
            candidates, lambda value: _build_replacement(value, key, formats, inverse)
        ),
    )
    kinds = F.array_compact(F.col(tmp_col)["kind"])
    new_text = F.when(
        F.size(kinds) > 0, replace_each(original, pattern, F.col(tmp_col)["value"])
    ).otherwise(original)
    return df.withColumns({text_col: new_text, "pii_kinds": kinds}).drop(tmp_col)


def pseudonymise(
    documents_df: DataFrame,
    key: str,
    text_col: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Pseudonymise the PII in `text_col` and add `pii_kinds`, listing the kind of each replaced value in order.

    Each valid value maps to a valid value in the same format. For a given key, the mapping is one-to-one and
    deterministic across documents and runs. Values that fail validation, such as a card number with a wrong check digit
    or 30 February, are left unchanged. The full text is scanned; null texts stay null and get an empty `pii_kinds`.
    Rows are processed independently, so duplicates are preserved.

    Anyone with the key can reverse the pseudonyms, as can anyone who can read the query plan, which contains its hash.
    """
    return _replace_pii(documents_df, key, text_col, formats, inverse=False)


def restore(
    documents_df: DataFrame,
    key: str,
    text_col: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Reverse `pseudonymise`. Only the zero-padding of single-digit days and months may differ from the original."""
    return _replace_pii(documents_df, key, text_col, formats, inverse=True)
