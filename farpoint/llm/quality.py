"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its text quality signals. The probability that one document is preferred to
another is the logistic function of their difference in strength. Pairwise preferences only determine relative strength,
so the acceptance threshold is set at a quantile of the corpus's strength distribution.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column, double_sql, uniform
from farpoint.llm.texts import (
    Words,
    map_slices,
    lengths_to_offsets,
    sanitise_text,
    window_hashes,
)
from farpoint.operators.joins import sized_join
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.sources.storage import checkpoint_dataframe

PASS_THRESHOLD = 0.3
MAX_PAIRS = 100_000
_PAIRING_ROUNDS = 4
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 50
_BINS_PER_UNIT = 64
# Smooth ratios by discounting one word and adding a pseudocount to the denominator, so noise cannot make them extreme.
_FORGIVEN_WORDS, _PRIOR_WORDS = 1, 4

# Regular expression for each word category.
_WORD_PATTERNS = {
    "upper_case": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "symbols_only": r"^[^\pL\pN]+$",
    "symbol_run": r"[^\pL\pM\pN]{2}",
    "odd_symbol": r"[#$%&*<>\\^_{|}~\x{FFFD}]",
    "with_digit": r"\pN",
    "sentence_end": r"[\pL\pN][.!?]$",
    "short": r"^\pL{1,3}$",
    "very_long": r"^.{24}",
}
_NGRAM_SIZES = (1, 2, 5)
_RATIO_SIGNALS = (
    *_WORD_PATTERNS,
    *(f"repeated_{n}_gram" for n in _NGRAM_SIZES),
    "echoed_word",
    "line_break",
)
SIGNALS = (
    *_RATIO_SIGNALS,
    *(f"root_of_{name}" for name in _RATIO_SIGNALS),
    "log_words",
)


def _count_repeated_ngrams(
    words: Words, text_idx: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count, for each text, the word n-grams that duplicate an earlier n-gram in the same text."""
    hashes = window_hashes(words.index.astype(np.uint64), ngram_size)
    index_bits = np.uint64(len(words.offsets).bit_length())
    keys = (
        text_idx[: len(hashes)].astype(np.uint64) << (64 - index_bits)
        | hashes >> index_bits
    )
    keys = np.sort(keys[text_idx[: len(hashes)] == text_idx[ngram_size - 1 :]])
    repeat_text_idx = keys[1:][keys[1:] == keys[:-1]] >> (64 - index_bits)
    return np.bincount(repeat_text_idx.astype(np.int64), minlength=len(words.counts))


def text_signals(texts: pa.Array) -> pa.ListArray:
    """Compute the `SIGNALS` for each text. All values are between 0 and 1."""
    words = Words.between_spaces(texts)
    text_idx = words.owners()
    counts = [
        words.totals(np.asarray(pc.match_substring_regex(words.distinct, pattern)))
        for pattern in _WORD_PATTERNS.values()
    ]
    counts += [
        _count_repeated_ngrams(words, text_idx, ngram_size)
        for ngram_size in _NGRAM_SIZES
    ]
    repeats_previous = (words.index[1:] == words.index[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    counts.append(np.bincount(text_idx[1:][repeats_previous], minlength=len(texts)))
    counts.append(np.minimum(pc.count_substring(texts, "\n").to_numpy(), words.counts))
    ratios = np.maximum(np.column_stack(counts) - _FORGIVEN_WORDS, 0) / (
        words.counts[:, None] + _PRIOR_WORDS
    )
    signals = np.column_stack([ratios, np.sqrt(ratios), np.log2(words.counts + 1) / 32])
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(SIGNALS), signals.astype(np.float32).ravel()
    )


def with_quality_signals(documents_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `signals` column computed from the full text. All signals are 0 for null or blank texts."""
    return documents_df.withColumn(
        "signals", map_slices(sanitise_text(text_col), text_signals, "array<float>")
    )


def preferences_from_labels(
    labelled_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build (`winner`, `loser`) pairs by matching each document with a few documents that have the opposite label.

    `labelled_df` must be materialised and contain `doc_id` and `good`. Each round hashes documents into buckets, picks
    one representative per bucket and label, and pairs it with the bucket's documents of the opposite label.
    """
    n_good, n_bad = labelled_df.agg(
        F.count_if("good"), F.count_if(~F.col("good"))
    ).first()
    n_buckets = max(1, min(n_good, n_bad) // 2)
    rounds_df = labelled_df.select(
        "doc_id",
        "good",
        F.explode(F.sequence(F.lit(1), F.lit(_PAIRING_ROUNDS))).alias("draw"),
    )
    row_hash = F.xxhash64(F.lit(seed), "draw", "doc_id")
    bucket = F.col("draw").cast("bigint") * n_buckets + F.pmod(
        row_hash, F.lit(n_buckets)
    )
    join_key, opposite_key = (
        F.when(F.col("good") == label, bucket).otherwise(-bucket).alias("side")
        for label in (True, False)
    )
    representatives_df = rounds_df.groupBy(opposite_key).agg(
        F.min_by("doc_id", row_hash).alias("other")
    )
    max_rows = 2 * _PAIRING_ROUNDS * n_buckets
    pairs_df = sized_join(
        rounds_df.select("doc_id", "good", join_key),
        representatives_df,
        "side",
        F.col("doc_id"),
        max_rows=max_rows,
    )
    return pairs_df.selectExpr(
        "if(good, doc_id, other) as winner", "if(good, other, doc_id) as loser"
    )


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss on winner-minus-loser signals, with a small ridge penalty."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0.0, -differences @ weights).mean()
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    n_pairs, weights = len(differences), np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS if n_pairs else 0):
        p_error = np.exp(-np.logaddexp(0.0, differences @ weights))
        gradient = _RIDGE_PENALTY * weights - p_error @ differences / n_pairs
        hessian = (
            differences.T * (p_error * (1.0 - p_error))
        ) @ differences / n_pairs + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def fit_signal_weights(
    signals_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = MAX_PAIRS,
    seed: int = DEFAULT_SEED,
) -> np.ndarray:
    """Fit one weight per signal from the `winner` and `loser` document ids in `preferences_df`.

    `signals_df` must be materialised and contain `doc_id` and `signals`. Training uses a hash-based sample of at most
    `max_pairs` distinct pairs. Pairs with an unknown id are ignored. If no pairs remain, all weights are 0.
    """
    sample_key = uniform(F.lit(seed), F.col("winner"), F.col("loser"))
    pairs_df = checkpoint_dataframe(
        preferences_df.select("winner", "loser", sample_key.alias("ticket")).distinct()
    )
    candidate_pairs = pairs_df.filter(
        F.col("ticket") * pairs_df.count() < 1.1 * max_pairs
    ).toArrow()
    sample = candidate_pairs.sort_by("ticket")[:max_pairs]
    ids = pa.table(
        {
            "doc_id": pa.chunked_array(
                [*sample["winner"].chunks, *sample["loser"].chunks], pa.int64()
            )
        }
    )
    ids_df = F.broadcast(
        signals_df.sparkSession.createDataFrame(ids.group_by("doc_id").aggregate([]))
    )
    matched = (
        signals_df.join(ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
    )

    signals = (
        pc.list_flatten(matched["signals"])
        .to_numpy()
        .reshape(-1, len(SIGNALS))
        .astype(float)
    )
    indices = pa.table(
        {
            side: pc.index_in(sample[side], matched["doc_id"])
            for side in ("winner", "loser")
        }
    ).drop_null()
    return fit_bradley_terry(
        signals[indices["winner"].to_numpy()] - signals[indices["loser"].to_numpy()]
    )


def _strength_column(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"signals[{i}] * {double_sql(weight)}" for i, weight in enumerate(weights)
        )
    )


@dataclass(frozen=True)
class StrengthHistogram:
    """Fine-grained histogram of all document strengths. Signals and weights are bounded, so the bin count is too."""

    bins: np.ndarray
    n_documents: np.ndarray
    n_good: np.ndarray
    n_bad: np.ndarray

    @classmethod
    def count(
        cls, signals_df: DataFrame, labelled_df: DataFrame | None, weights: np.ndarray
    ) -> "StrengthHistogram":
        df = signals_df.select("signals", F.lit(None).cast("boolean").alias("good"))
        if labelled_df is not None:
            df = df.union(labelled_df.select("signals", "good"))
        grouped = df.groupBy(
            F.floor(_strength_column(weights) * _BINS_PER_UNIT + 0.5).alias("bin")
        )
        counts_df = grouped.agg(
            F.count_if(F.isnull("good")), F.count_if("good"), F.count_if(~F.col("good"))
        )
        return cls(
            *(
                values.to_numpy()
                for values in counts_df.toArrow().sort_by("bin").columns
            )
        )

    def _gaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lower bound, upper bound and cumulative document fraction of each gap.

        Gaps are the intervals below, between and above the non-empty bins.
        """
        strengths = self.bins / _BINS_PER_UNIT
        edges = np.concatenate(
            [
                [strengths.min(initial=0.0) - 1],
                strengths,
                [strengths.max(initial=0.0) + 1],
            ]
        )
        return (
            edges[:-1],
            edges[1:],
            lengths_to_offsets(self.n_documents) / max(self.n_documents.sum(), 1),
        )

    def quantile(self, fraction: float) -> float:
        """Return the midpoint of the highest gap with at most `fraction` of documents below it. Ties are not split."""
        lower, upper, cdf = self._gaps()
        return float((lower + upper)[np.searchsorted(cdf, fraction, "right") - 1] / 2)

    def best_share(self) -> float:
        """Return the rejection rate that minimises misclassifications, breaking ties by the most central strength."""
        lower, upper, cdf = self._gaps()
        errors = lengths_to_offsets(self.n_good) - lengths_to_offsets(self.n_bad)
        best_idx = np.flatnonzero(errors == errors.min())
        midpoint = (lower[best_idx[0]] + upper[best_idx[-1]]) / 2
        return float(
            cdf[
                best_idx[
                    np.maximum(
                        lower[best_idx] - midpoint, midpoint - upper[best_idx]
                    ).argmin()
                ]
            ]
        )


@dataclass(frozen=True)
class QualityRanker:
    """Fitted ranker holding the `SIGNALS` weights and the strength `threshold` at the corpus quantile `reject_share`."""

    weights: np.ndarray
    reject_share: float
    threshold: float

    def score(
        self, signals_df: DataFrame, min_score: float = PASS_THRESHOLD
    ) -> DataFrame:
        """Replace `signals` with `score` (0 to 1) and `accepted` (true when the score is at least `min_score`).

        The score is the probability of being preferred to a fixed baseline, calibrated so that a document at the
        threshold scores `min_score`. It depends only on the text, so identical texts and duplicate rows score the same.
        """
        baseline = self.threshold - math.log(min_score / (1.0 - min_score))
        scored_df = signals_df.withColumn(
            "score", 1.0 / (1.0 + F.exp(baseline - _strength_column(self.weights)))
        )
        return scored_df.withColumn("accepted", F.col("score") >= min_score).drop(
            "signals"
        )

    def keep_accepted(
        self, documents_df: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Filter to accepted rows, preserving the input columns. Does not shuffle."""
        nested_df = documents_df.select(
            F.struct("*").alias("row"), column(text_col).alias("text")
        )
        return (
            self.score(with_quality_signals(nested_df))
            .filter("accepted")
            .select("row.*")
        )


def fit_ranker(
    signals_df: DataFrame,
    preferences_df: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_PAIRS,
) -> QualityRanker:
    """Fit a ranker using `fit_signal_weights`, set to reject the lowest-scoring `reject_share` of `signals_df`."""
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1")
    weights = fit_signal_weights(signals_df, preferences_df, max_pairs)
    return QualityRanker(
        weights,
        reject_share,
        StrengthHistogram.count(signals_df, None, weights).quantile(reject_share),
    )


def fit_ranker_to_labels(
    signals_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_pairs: int = MAX_PAIRS,
) -> QualityRanker:
    """Fit a ranker that ranks label 1 above label 0, with the threshold that minimises errors across all labels.

    `signals_df` must be materialised and contain `doc_id` and `signals`. Null labels and labels with no matching
    document are ignored. Training requires both classes; otherwise all documents get the same score and are accepted.
    """
    valid_labels_df = (
        labels_df.select("doc_id", (column(label_col).cast("int") == 1).alias("good"))
        .dropna()
        .distinct()
    )
    joined_df = sized_join(
        signals_df.select("doc_id", "signals"),
        checkpoint_dataframe(valid_labels_df),
        "doc_id",
        F.col("signals"),
    )
    labelled_df = checkpoint_dataframe(joined_df.distinct())
    weights = fit_signal_weights(
        signals_df, preferences_from_labels(labelled_df), max_pairs
    )
    histogram = StrengthHistogram.count(signals_df, labelled_df, weights)
    reject_share = histogram.best_share() if weights.any() else 0.0
    return QualityRanker(weights, reject_share, histogram.quantile(reject_share))
