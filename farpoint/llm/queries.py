"""Predefined queries over a directory of corpus tables. Each query takes `(spark, data_dir)`."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.bpe import ID_BYTES, BytePairCodec
from farpoint.llm.decontamination import contaminated_documents
from farpoint.llm.embedding_dedup import find_near_duplicate_vectors
from farpoint.llm.language import fit_language_model
from farpoint.llm.pseudonyms import pseudonymise
from farpoint.llm.quality import (
    QualityRanker,
    fit_ranker_to_labels,
    with_quality_signals,
)
from farpoint.llm.sharding import assign_shards, stored_size
from farpoint.llm.simhash import near_duplicate_groups
from farpoint.llm.texts import SLICE_BYTES
from farpoint.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from farpoint.llm.vocabularies import vocabulary_path
from farpoint.sources.storage import checkpoint_dataframe
from farpoint.sources.tables import read_table, estimate_scan_bytes

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.farpoint.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "for trial runs only"
TOKENIZER_FILE = "word_bpe_49k.json"
N_SHARDS = 40
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_scan(df: DataFrame) -> DataFrame:
    """Tune partitioning and Arrow batch size for row-level text processing. Does not affect results.

    A single small file is repartitioned across all cores. If the session has no Arrow batch size configured, a small
    one is set, because each core would hold several off-heap copies of Spark's default 64 MB batch.
    """
    spark = df.sparkSession
    cores = df.sparkSession.sparkContext.defaultParallelism
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    is_small = estimate_scan_bytes(df) <= cores * _SMALL_BYTES_PER_CORE
    return df.repartition(cores) if is_small and len(df.inputFiles()) == 1 else df


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text_scan(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key configured in `PSEUDONYM_KEY_SETTING`, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or DEMO_PSEUDONYM_KEY


def train_quality_ranker(
    documents_df: DataFrame, labels_df: DataFrame
) -> tuple[QualityRanker, DataFrame]:
    """Train a ranker with 20% of the labels held out, and return it with the checkpointed signals of all documents."""
    signals_df = checkpoint_dataframe(
        with_quality_signals(documents_df.select("doc_id", "text")).drop("text")
    )
    return (
        fit_ranker_to_labels(signals_df, labels_df.filter(~_in_fold(0, 5))),
        signals_df,
    )


def with_tokens(
    documents_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add packed `token_ids`, `n_tokens`, `decoded`, and the digests `ids_sha256` and `decoded_sha256`."""
    codec = BytePairCodec(tokenizer_path or vocabulary_path(TOKENIZER_FILE))
    return codec.round_trip(documents_df).withColumns(
        {
            "n_tokens": (F.octet_length("token_ids") / ID_BYTES).cast("bigint"),
            "ids_sha256": F.sha2("token_ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII values replaced."""
    pseudonymised_df = pseudonymise(
        _read_documents(spark, data_dir), get_pseudonym_key(spark)
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("pii_kinds")), ",")
    return pseudonymised_df.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("bigint").alias("n_pii"),
        kinds.alias("kinds"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. A third of documents is held out from training."""
    documents_df = _read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = fit_language_model(documents_df.filter("not held_out"))
    return model.identify(documents_df).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return a manifest of shards balanced by byte size, with each document's size, checksum, shard and slot.

    `law` names the balancing metric. `grown_shard` is null because adding a shard rebalances documents across all shards.
    """
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(
        checkpoint_dataframe(metadata_df), n_shards, F.col("size"), group="text_hash"
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(null) grown_shard",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to a model trained on pages that match a rule."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, with 20% of the labels held out from training."""
    ranker, signals_df = train_quality_ranker(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    prediction = F.col("accepted").cast("int").alias("predicted")
    return ranker.score(signals_df).select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", prediction
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its duplicate group and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise benchmark contamination for each document.

    Reports whether it contains benchmark items, the number of matched items, the maximum number of words covered for
    any one item, and whether any match has altered values.
    """
    matches_df = contaminated_documents(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    summary_df = matches_df.groupBy("doc_id").agg(
        F.sum("n_items").alias("n_items"),
        F.max("covered_words").alias("words"),
        F.max("reparameterised").alias("changed"),
    )
    ids_df = read_table(spark, data_dir, "documents").select("doc_id")
    return ids_df.join(summary_df, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items is not null as contaminated",
        "nvl(n_items, 0) as n_items",
        "nvl(words, 0) as covered_words",
        "nvl(changed, false) as reparameterised",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = with_tokens(_read_documents(spark, data_dir), tokenizer_path)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
