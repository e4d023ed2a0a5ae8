"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Documents and items are converted to templates, and their word windows (n-grams) are joined by hash. Windows that match
at the same offset form a passage. A passage counts if its slot values map consistently: equal values in the item are
equal in the document, and distinct values remain distinct.

A document's trace is the set of windows it shares with the benchmark. Duplicate texts have the same trace, as do all
documents whose only overlap is the same boilerplate phrase. Each distinct trace is compared once, so a phrase that is
common on both sides does not cause a many-to-many join between documents and items.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.columns import column
from farpoint.llm.document_keys import document_key, filter_by_keys
from farpoint.llm.templates import Templates
from farpoint.llm.texts import byte_slices, sanitise_text
from farpoint.operators.joins import sized_join
from farpoint.sources.storage import checkpoint_dataframe

_WINDOW_COLUMNS = "position bigint, window bigint, slots array<bigint>"
_MAX_BLOOM_FILTER_BITS = 22
_BLOOM_FILTER_PROBES = (16, 22, 28, 34)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window_words` words must cover `min_words` of the item's words or a `min_share` fraction of
    them, whichever is fewer. An item shorter than a window is treated as a single window. Windows with fewer than
    `min_plain_words` non-placeholder words are too generic and are ignored. A `min_consistency` of 1 requires a
    one-to-one mapping of values.
    """

    window_words: int = 8
    min_plain_words: int = 3
    min_words: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8


@dataclass(frozen=True)
class Sieve:
    """Bloom filter (at most 32 MB) of benchmark windows. Prunes nearly all non-matching windows before the join."""

    cells: np.ndarray

    @classmethod
    def of(cls, item_windows: DataFrame, n_windows: int) -> "Sieve":
        index_bits = min(n_windows.bit_length() + 3, _MAX_BLOOM_FILTER_BITS)
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
                for shift in _BLOOM_FILTER_PROBES
            )
        )
        cell_index = F.shiftrightunsigned("window", 64 - index_bits).alias("cell")
        cell_masks = (
            item_windows.groupBy(cell_index)
            .agg(F.bit_or(mask).alias("marks"))
            .toArrow()
        )
        cells = np.zeros(1 << index_bits, np.uint64)
        cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["marks"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the benchmark. There are no false negatives."""
        masks = self.cells[
            (hashes >> np.uint64(65 - len(self.cells).bit_length())).view(np.int64)
        ]
        idx = np.flatnonzero(masks)
        for shift in _BLOOM_FILTER_PROBES:
            idx = idx[
                masks[idx] >> (hashes[idx] >> np.uint64(shift) & np.uint64(63))
                & np.uint64(1)
                > 0
            ]
        return idx


def _keyed_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Templates]]:
    """Yield keys and templates both with and without name placeholders, in case capitalisation was changed."""
    for batch in batches:
        for chunk in byte_slices(batch["text"]):
            templates = Templates.of(batch["text"][chunk])
            yield batch["key"][chunk], templates
            yield batch["key"][chunk], templates.without_names()


def _with_keys(windows: pa.RecordBatch, keys: pa.Array) -> pa.RecordBatch:
    return windows.set_column(0, "key", keys.take(windows["row"]))


def _item_windows(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return one row per item and distinct window, with its first position, its slots there and all words it covers."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, templates in _keyed_templates(batches):
            widths = np.minimum(templates.words.counts, settings.window_words)[
                templates.words.owners()
            ]
            for width in np.unique(widths).tolist():
                starts = np.flatnonzero(widths == width)
                yield _with_keys(
                    templates.windows(starts, templates.hashes(width), width), keys
                )

    windows = items.mapInArrow(extract_windows, f"key bigint, {_WINDOW_COLUMNS}")
    usable_windows = windows.filter(
        F.size(F.filter("slots", lambda slot: slot == 0)) >= settings.min_plain_words
    )
    grouped = usable_windows.groupBy(F.col("key").alias("item_id"), "window").agg(
        F.expr("min(struct(position, slots)) as first"),
        F.expr(
            "array_distinct(flatten(collect_set(sequence(position, position + size(slots) - 1)))) as covers"
        ),
    )
    return grouped.selectExpr(
        "item_id",
        "window",
        "first.position as start",
        "first.slots as item_slots",
        "covers",
    )


def _document_windows(
    documents: DataFrame, bloom_filter: Sieve, widths: list[int]
) -> DataFrame:
    """Return the document windows of the given widths that pass the benchmark's Bloom filter."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, templates in _keyed_templates(batches):
            for width in widths:
                hashes = templates.hashes(width)
                yield _with_keys(
                    templates.windows(bloom_filter.passing(hashes), hashes, width), keys
                )

    return documents.mapInArrow(
        extract_windows,
        f"key struct<doc_id: bigint, text_hash: bigint>, {_WINDOW_COLUMNS}",
    )


def _with_trace_digest(windows: DataFrame) -> DataFrame:
    """Make positions relative to each document's first window and add `trace`, a 128-bit digest of its windows."""
    by_doc = Window.partitionBy("key")
    rebased = windows.distinct().withColumn(
        "position", F.col("position") - F.min("position").over(by_doc)
    )
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "position", "window", "slots")).over(by_doc)
        for salt in (0, 1)
    )
    return rebased.withColumn("trace", F.array(*hashes))


def _covered_words(hits: DataFrame, min_consistency: float) -> DataFrame:
    """Return a row for each item word covered by a window that is unchanged or part of a consistent passage.

    A passage contains each item window at most once, so the collected arrays are bounded by the item's length.
    """
    passages = hits.groupBy("trace", "item_id", F.col("position") - F.col("start")).agg(
        F.expr("flatten(collect_set(arrays_zip(item_slots, slots))) as pairs"),
        F.expr("flatten(collect_set(covers)) as covered"),
        F.expr(
            "flatten(collect_set(if(slots = item_slots, covers, null))) as unchanged"
        ),
    )
    slot_mappings = passages.withColumn(
        "pairs", F.expr("array_distinct(filter(pairs, pair -> pair.slots != 0))")
    )
    n_values = F.least(
        F.size(F.array_distinct("pairs.item_slots")),
        F.size(F.array_distinct("pairs.slots")),
    )
    is_consistent = n_values >= min_consistency * F.size("pairs")
    is_changed = is_consistent & F.expr(
        "exists(pairs, pair -> pair.slots != pair.item_slots)"
    )
    matched_words = F.array_distinct(
        F.when(is_consistent, F.col("covered")).otherwise(F.col("unchanged"))
    )
    coverage = slot_mappings.select(
        "trace", "item_id", is_changed.alias("changed"), matched_words.alias("words")
    )
    return coverage.select(
        "trace", "item_id", "changed", F.explode("words").alias("word")
    )


def _match_traces(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings,
    doc_id: str,
    item_id: str,
    text: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the (`key`, `trace`) of each document with a trace, and the checkpointed (`trace`, `item`) matches."""
    items = benchmark.select(
        column(item_id).cast("bigint").alias("key"), sanitise_text(text).alias("text")
    )
    item_windows = checkpoint_dataframe(_item_windows(items, settings))
    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("item_slots"))
    ).first()
    join_benchmark = partial(sized_join, max_rows=n_windows)

    texts = documents.select(
        document_key(doc_id, text).alias("key"), sanitise_text(text).alias("text")
    )
    candidate_windows = checkpoint_dataframe(
        _document_windows(texts, Sieve.of(item_windows, n_windows), widths)
    )
    shared_windows = join_benchmark(
        candidate_windows,
        item_windows.select("window").distinct(),
        "window",
        F.col("key"),
    )
    trace_windows = checkpoint_dataframe(_with_trace_digest(shared_windows))
    hits = join_benchmark(
        trace_windows.drop("key").distinct(), item_windows, "window", F.col("trace")
    )

    coverage = (
        _covered_words(hits, settings.min_consistency)
        .groupBy("trace", F.struct("item_id").alias("item"))
        .agg(
            F.count_distinct("word").alias("covered_words"),
            F.max("changed").alias("reparameterised"),
        )
    )
    item_words = item_windows.select(
        F.struct("item_id").alias("item"), F.explode("covers").alias("word")
    )
    item_sizes = item_words.groupBy("item").agg(
        F.count_distinct("word").alias("item_words")
    )
    threshold = F.least(
        F.lit(settings.min_words), settings.min_share * F.col("item_words")
    )
    matches = join_benchmark(coverage, item_sizes, "item", F.col("trace")).filter(
        F.col("covered_words") >= threshold
    )
    return trace_windows.filter("position = 0").select(
        "key", "trace"
    ).distinct(), checkpoint_dataframe(matches)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair.

    The columns are `doc_id`, `text_hash`, `item_id`, `covered_words`, `item_words` (words covered by a usable window)
    and `reparameterised` (at least one value differs). Texts are scanned in full, ignoring case and punctuation. Null
    and empty texts never match, and null is treated as a regular id. Documents with the same id and text count once,
    as do items with the same id. The result is empty if either input is empty.
    """
    doc_traces, matches = _match_traces(
        documents, benchmark, settings, doc_id, item_id, text
    )
    doc_matches = sized_join(doc_traces, matches, "trace", F.col("key"))
    return doc_matches.select(
        "key.*", "item.*", "covered_words", "item_words", "reparameterised"
    )


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document that `find_contamination` flags, without materialising document-item pairs.

    The columns are `doc_id`, `text_hash`, `n_items`, `covered_words` (the maximum over matched items) and
    `reparameterised` (true if any matched item is reparameterised).
    """
    doc_traces, matches = _match_traces(
        documents, benchmark, settings, doc_id, item_id, text
    )
    max_exprs = (
        F.max(name).alias(name) for name in ("covered_words", "reparameterised")
    )
    summaries = matches.groupBy("trace").agg(F.count("*").alias("n_items"), *max_exprs)
    contaminated = sized_join(
        doc_traces, summaries, "trace", F.col("key"), max_rows=matches.count()
    )
    return contaminated.select("key.*", "n_items", "covered_words", "reparameterised")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Drop the documents that `find_contamination` flags. All other rows, including duplicates, are unchanged."""
    contaminated = contaminated_documents(
        documents, benchmark, settings, doc_id, item_id, text
    )
    keys = checkpoint_dataframe(
        contaminated.select(F.struct("doc_id", "text_hash").alias("key"))
    )
    return filter_by_keys(documents, document_key(doc_id, text), keys, "anti")
