"""Language identification using unigram models that marginalise over all segmentations.

Each language assigns a probability to every subword piece in a fixed public vocabulary. A word's likelihood is the
product of its piece probabilities, summed over all segmentations; the forward algorithm computes this in one pass.
Training runs expectation-maximisation (EM) over the corpus's distinct words, so the texts are read only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column, lookup_position, with_struct_fields
from farpoint.llm.segmentations import PieceTrie, segment
from farpoint.llm.texts import Words, byte_slices, map_slices, sanitise_text
from farpoint.llm.vocabularies import read_ranks, vocabulary_path
from farpoint.sources.storage import checkpoint_dataframe

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
MAX_LANGUAGES = 256
ITERATIONS = 3
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 1e-3


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    words = Words.between_spaces(texts)
    return words.replaced_by(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM]+")
    )


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language identification model.

    `probabilities` has shape (pieces, languages). `priors` holds each language's fraction of the training texts.
    """

    pieces: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def _weights(self) -> np.ndarray:
        return self.probabilities * self.pieces.scales[:, None]

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix of shape (texts, languages).

        Each text is split into lower-cased alphabetic words. Pieces never cross word boundaries.
        """
        words = _extract_alphabetic_words(texts)
        weights = self._weights()
        word_scores = np.empty((len(self.languages), len(words.distinct)))
        for chunk, lattice in segment(self.pieces, words.distinct, len(self.languages)):
            word_scores[:, chunk] = lattice.log_likelihoods(weights).T
        return np.column_stack([words.totals(values) for values in word_scores])

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        scores = self.log_likelihoods(texts) + np.log(self.priors)
        posterior = 1.0 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letters = pc.match_substring_regex(texts, r"\pL")
        lang_pred = pc.if_else(
            has_letters,
            pa.array(self.languages).take(scores.argmax(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [lang_pred, pc.if_else(has_letters, posterior, 0.0)], ["lang_pred", "score"]
        )

    def identify(self, documents_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, the most likely language of the full text, and `score`, its posterior probability.

        Ties resolve to the language that sorts first. Null texts and texts without letters get `und` with score 0, as
        do all texts if the model has no languages. Rows are scored independently, so duplicates get identical results.
        """
        if not self.languages:
            return documents_df.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        prediction = map_slices(
            sanitise_text(text_col),
            self._predict,
            "struct<lang_pred: string, score: double>",
        )
        return with_struct_fields(documents_df, prediction, ["lang_pred", "score"])

    def _count_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weights = self._weights()
        counts = np.zeros(self.probabilities.shape)
        for language, batch in _split_by_language(batches):
            for chunk, lattice in segment(self.pieces, batch["word"], 1):
                counts[:, language] += lattice.expected_counts(
                    weights[:, language], batch["n"][chunk].to_numpy()
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.ravel()[flat_indices]})

    def improved(self, word_counts_df: DataFrame) -> "LanguageModel":
        """Return the model after one EM iteration. Only totals per piece and language are collected to the driver."""
        expected_counts_df = word_counts_df.mapInArrow(
            self._count_pieces, "cell bigint, n double"
        )
        totals = expected_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.probabilities.shape)
        # Round to float32 to remove floating-point differences caused by summation order across tasks.
        counts.flat[totals["cell"].to_numpy()] = (
            totals["n"].to_numpy().astype(np.float32)
        )
        frequencies = counts / np.maximum(counts.sum(axis=0), 1.0)
        smoothed = (1.0 - _SMOOTHING) * frequencies + _SMOOTHING / len(self.pieces)
        return LanguageModel(self.pieces, self.languages, self.priors, smoothed)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in byte_slices(batch["text"]):
            words = _extract_alphabetic_words(batch["text"][chunk])
            counts = np.bincount(words.index, minlength=len(words.distinct))
            yield pa.record_batch(
                {
                    "language": np.full_like(counts, language),
                    "word": words.distinct,
                    "n": counts,
                }
            )


def fit_language_model(
    train_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    vocab_path: str | None = None,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit piece probabilities on the full texts in `train_df`, using the tiktoken vocabulary at `vocab_path`.

    Rows with a null language are ignored, null texts contribute no words, and rows are not deduplicated.
    Empty input produces a model with no languages. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    df = train_df.select(
        column(language_col).cast("string").alias("language"),
        sanitise_text(text_col).alias("text"),
    )
    df = df.filter("language is not null")
    text_counts = dict(sorted(df.groupBy("language").count().take(MAX_LANGUAGES + 1)))
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has more than {MAX_LANGUAGES} values")
    pieces = PieceTrie(read_ranks(vocab_path or vocabulary_path(VOCABULARY_FILE)))
    languages = list(text_counts)
    priors = np.array([n / sum(text_counts.values()) for n in text_counts.values()])
    model = LanguageModel(
        pieces,
        languages,
        priors,
        np.full((len(pieces), len(languages)), 1.0 / len(pieces)),
    )
    if not languages:
        return model

    indexed_df = df.withColumn(
        "language", lookup_position(F.col("language"), languages) - 1
    )
    partial_counts_df = indexed_df.mapInArrow(
        _count_words, "language bigint, word string, n bigint"
    )
    word_counts_df = checkpoint_dataframe(
        partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )
    for _ in range(iterations):
        model = model.improved(word_counts_df)
    return model
