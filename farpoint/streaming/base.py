"""Shared streaming job logic: starting and resuming queries, deduplication and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farpoint.session import default_settings
from farpoint.sources.storage import PartitionStore, format_sequence_number

# Some jobs keep every connection ID in state, so store it on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """A streaming job that stores all its checkpoints and output under `folder`.

    Restarting with the same directory and arguments resumes from the checkpoint without data loss
    or duplicates.

    To deduplicate arbitrarily late redeliveries, a job keeps connection IDs in state indefinitely,
    using RocksDB unless the session configures another state store.
    `remember_ids_for`, such as "7 days", bounds that state by expiring each ID that long after it
    was read. Late connections are never dropped in either mode.
    """

    spark: SparkSession
    folder: str
    remember_ids_for: str | None = field(default=None, kw_only=True)
    _schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False
    )

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, configured except for checkpoint location and trigger."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval`. Without one, they process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(stream.sparkSession, _STATE_STORE_CONFIG):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self._writers(stream).items()
            ]

    def run(self, stream: DataFrame, interval: str | None = None) -> Self:
        """Start the queries and await termination. If one query fails, the others are stopped."""
        queries = self.start(stream, interval)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(0.1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self

    def _store(self, name: str) -> PartitionStore:
        return PartitionStore(self.spark, f"{self.folder}/{name}")

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose metadata log guarantees exactly-once output."""
        self._schemas[name] = df.schema
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _appended(self, name: str) -> DataFrame:
        # Until the first row arrives, there is no file to infer the schema from.
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}")

    def _once_per_connection(self, stream: DataFrame) -> DataFrame:
        """Deduplicate by `conn_id`. Any watermark uses processing time, since event time would drop late rows."""
        batch_deduped_df = stream.mapInArrow(_deduplicate_within_batches, stream.schema)
        if self.remember_ids_for is None:
            return batch_deduped_df.dropDuplicates(["conn_id"])
        watermarked_df = batch_deduped_df.withColumn(
            "_read_at", F.current_timestamp()
        ).withWatermark("_read_at", self.remember_ids_for)
        return watermarked_df.dropDuplicatesWithinWatermark(["conn_id"]).drop(
            "_read_at"
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by `conn_id` within each Arrow batch.

    Spark shuffles every row to the state store, so a connection delivered millions of times would
    otherwise become a hot key that overloads one task.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["conn_id"].to_numpy(), return_index=True)[1])


def write_batch_if_absent(
    store: PartitionStore,
    batch_id: int,
    df: DataFrame,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a micro-batch idempotently, skipping it if an earlier attempt already committed it."""
    if not store.write(format_sequence_number(batch_id), df, partition_by):
        # A replayed batch must still be fully consumed, or the state store would not commit it.
        df.write.format("noop").mode("append").save()


class DatePartitionedBatchStore:
    """Stores batches partitioned by `arrival_date`. Reads list and open only the files for the requested dates."""

    def __init__(self, batches: PartitionStore):
        self.batches = batches

    def _holders(self, day: date) -> PartitionStore:
        return PartitionStore(self.batches.spark, f"{self.batches.root}_by_date/{day}")

    def store(self, batch_id: int, df: DataFrame) -> list[date]:
        """Write a batch idempotently, index it by arrival date, and return those dates."""
        write_batch_if_absent(self.batches, batch_id, df, partition_by=["arrival_date"])
        days = collect_arrival_dates(
            self.batches.read([format_sequence_number(batch_id)])
        )
        for day in days:
            self._holders(day).mark(format_sequence_number(batch_id))
        return days

    def holding(self, days: Iterable[date]) -> list[str]:
        """Return the names of the batches that contain rows for the given dates."""
        return sorted({name for day in days for name in self._holders(day).names()})

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the rows for the given dates. At least one date must have data."""
        return self.batches.read(self.holding(days)).filter(
            F.col("arrival_date").isin(list(days))
        )


def collect_arrival_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null `arrival_date` values, oldest first."""
    return sorted(
        day for (day,) in df.select("arrival_date").distinct().collect() if day
    )
