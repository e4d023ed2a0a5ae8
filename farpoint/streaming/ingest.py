"""Streaming ingestion of capture lines into a typed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farpoint.sources.capture_csv import (
    CONNECTION_CSV_SCHEMA,
    Layout,
    select_loaded_records,
    select_rejected_lines,
    classify_lines,
)
from farpoint.streaming.base import StreamJob


@dataclass
class CaptureIngest(StreamJob):
    """Parses a stream's `line` column in a single stateless pass with no shuffle.

    Parsed records and quarantined lines are written to partitions of one table and committed together.
    """

    layout: Layout = CONNECTION_CSV_SCHEMA

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "captures": self._append_to(
                "captures", classify_lines(stream, self.layout)
            ).partitionBy("status")
        }

    def records(self) -> DataFrame:
        """Return the parsed records ingested so far."""
        return select_loaded_records(self._appended("captures"))

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return select_rejected_lines(self._appended("captures"))
