"""Read Parquet tables from a data directory, where each is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from farpoint.sources.storage import is_directory

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# By default Spark skips new files dated more than 7 days before the newest one, such as restored files.
_MAX_FILE_AGE = "365000d"
# Spark reports exabytes for a source whose size it does not know.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**56


def _get_table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table as a batch DataFrame."""
    return spark.read.parquet(_get_table_path(data_dir, table))


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the input size of `df` from plan statistics without running a job, ignoring unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_THRESHOLD_BYTES)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has too few splits to use the available cores.

    This helps before expensive per-row work on a single small or unsplittable file. Large tables are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 4 <= parallelism
        else df
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader with bounded micro-batches, so that a failure never reprocesses the entire backlog."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream: existing files first, then new files as they arrive."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        read_table(spark, data_dir, table).schema
    )
    path = _get_table_path(data_dir, table)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path
        if is_directory(spark, path)
        else path.removesuffix(".parquet") + "[.]parquet"
    )
