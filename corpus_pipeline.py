"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, PII pseudonymisation and BPE.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
All stages except the last preserve their input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.decontamination import drop_contaminated
from farpoint.llm.pseudonyms import pseudonymise
from farpoint.llm.queries import (
    prepare_text_scan,
    get_pseudonym_key,
    train_quality_ranker,
    with_tokens,
)
from farpoint.llm.simhash import drop_near_duplicates
from farpoint.sources.storage import PartitionStore, pin_settings, new_scratch_path
from farpoint.sources.tables import read_table, estimate_scan_bytes


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on `labels`.

    Null text is treated as empty, and identical texts get the same result.
    """
    docs = prepare_text_scan(docs)
    ranker, _ = train_quality_ranker(docs, read_table(spark, sf_dir, "labels"))
    return ranker.keep_accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the lowest id. Null and blank texts form one group."""
    return drop_near_duplicates(prepare_text_scan(docs))


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a `benchmark` item. Null or empty texts and uncontaminated duplicates are kept."""
    return drop_contaminated(
        prepare_text_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars` for modified texts. No rows are dropped."""
    nested_df = prepare_text_scan(docs).select(F.struct("*").alias("row"), "text")
    n_chars = F.when(F.size("pii_kinds") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        pseudonymise(nested_df, get_pseudonym_key(spark))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with hashes of the ids and the decoded text. Null texts have neither."""
    tokenised_df = with_tokens(prepare_text_scan(docs))
    return tokenised_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_items),
    ("pii", hide_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read.

    Results are written to `output_dir`, which defaults to a new shared scratch directory. Rerunning with the same
    `output_dir` resumes from the first incomplete stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    pin_settings(
        spark,
        output_dir,
        "corpus",
        {"tables": str(sf_dir), "documents": estimate_scan_bytes(docs)},
    )
    store = PartitionStore(spark, output_dir)
    for name, stage in STAGES:
        if name not in store:
            with store.publishing(name) as partition_path:
                stage(spark, docs, sf_dir).write.parquet(partition_path)
        docs = spark.read.parquet(store.folder(name))
    return docs
