"""Load CSV files into a typed table and quarantine malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators.joins import sized_join
from farpoint.sources.capture_csv import (
    CONNECTION_CSV_SCHEMA,
    Layout,
    infer_csv_schema,
    select_loaded_records,
    read_lines,
    select_rejected_lines,
    classify_lines,
)
from farpoint.sources.storage import (
    PartitionStore,
    checkpoint_dataframe,
    pin_settings,
    format_sequence_number,
)

# Line checksums are limited to two bytes because one is stored with every record.
_CHECKSUM_MODULUS = 2**15


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.sum("checksum").alias("checksum")
    )


class CaptureTable:
    """An incrementally loaded table that exposes only the latest loaded version of each file.

    A manifest lists a load's files with their line counts and checksums. Writing it is deferred to the next load,
    so a table that is loaded only once avoids the cost.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._loads = PartitionStore(spark, f"{folder}/loads")
        self._manifests = PartitionStore(spark, f"{folder}/manifests")

    def load(
        self, lines: DataFrame, csv_schema: Layout = CONNECTION_CSV_SCHEMA
    ) -> "CaptureTable":
        """Load whole files, given as rows of `file_name` and `line`. The schema must match all previous loads.

        Unchanged files are skipped, so reruns are idempotent. A file that has grown or changed replaces its old rows.
        """
        pin_settings(
            self.spark,
            self.folder,
            "layout",
            vars(csv_schema) | {"types": list(csv_schema.types.items())},
        )
        lines = lines.withColumn(
            "checksum",
            (F.crc32(F.nvl("line", F.lit(""))) % _CHECKSUM_MODULUS).cast("smallint"),
        )
        if previous_loads := self._loads.names():
            self._manifests.write(
                previous_loads[-1], self._manifest(previous_loads[-1])
            )
            stats = _compute_file_stats(lines)
            changed_files = checkpoint_dataframe(
                stats.join(self._versions().filter("is_current"), stats.columns, "anti")
            )
            if changed_files.isEmpty():
                return self
            lines_to_load = sized_join(
                lines,
                changed_files.select("file_name"),
                "file_name",
                F.struct(*lines.columns),
                "semi",
            )
            lines = lines_to_load.select(lines.columns)
        load_id = format_sequence_number(len(previous_loads))
        self._loads.write(
            load_id,
            classify_lines(lines.withColumn("load", F.lit(load_id)), csv_schema),
            partition_by=["status"],
        )
        return self

    def records(self) -> DataFrame:
        """Return the typed records, with the input lines' metadata columns first."""
        return select_loaded_records(self._current_lines())

    def incomplete(self) -> DataFrame:
        """Return the typed records with a null or non-finite value. Partition pruning skips all other rows."""
        return select_loaded_records(
            self._current_lines().filter("status = 'incomplete'")
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return select_rejected_lines(self._current_lines())

    def _manifest(self, load_id: str) -> DataFrame:
        return _compute_file_stats(self._loads.read([load_id])).withColumn(
            "load", F.lit(load_id)
        )

    def _versions(self) -> DataFrame:
        versions = self._manifests.read()
        latest_load = self._loads.names()[-1]
        if latest_load not in self._manifests:
            versions = versions.union(self._manifest(latest_load))
        return versions.withColumn(
            "is_current",
            F.col("load") == F.max("load").over(Window.partitionBy("file_name")),
        )

    def _current_lines(self) -> DataFrame:
        lines = self._loads.read()
        if len(self._loads.names()) > 1:
            version = F.struct("file_name", "load").alias("version")
            superseded = checkpoint_dataframe(
                self._versions().filter("NOT is_current").select(version)
            )
            current = sized_join(
                lines.select("*", version),
                superseded,
                "version",
                F.struct(*lines.columns),
                "anti",
            )
            lines = current.select(lines.columns)
        return lines.drop("checksum", "load")


def load_csv(
    spark: SparkSession, input_path: str, field_names: Sequence[str], folder: str
) -> CaptureTable:
    """Load headerless CSV files with the given field names, inferring the schema.

    Fields may be quoted. Each gets the narrowest type that fits all its values, so only lines with the wrong
    number of fields are quarantined.
    """
    lines = read_lines(spark, input_path)
    return CaptureTable(spark, folder).load(
        lines, infer_csv_schema(lines, field_names, quotes=True)
    )
