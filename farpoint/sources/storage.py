"""Storage on the cluster's shared file system: scratch space, checkpoints and write-once partitions.

This module never overwrites or deletes a file.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cache
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farpoint.functions.columns import quoted

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"
_SCHEMA_FILE = "_schema.json"
_LINK_FILE = "_link.json"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_uri_scheme(spark: SparkSession, path: str) -> str:
    return (
        urlsplit(path).scheme or _get_fs_and_path(spark, path)[0].getUri().getScheme()
    )


@cache
def _warn_once(message: str) -> None:
    logger.warning(message)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session gets a temporary one instead."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farpoint-")
    elif not is_local(spark) and _get_uri_scheme(spark, checkpoint_dir) == "file":
        _warn_once(
            f"{checkpoint_dir} is on the local file system; unless all machines mount it, executors will miss its files"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, and log it so that the output can be found."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/farpoint-{purpose}-{uuid.uuid4().hex}"
    )
    logger.info("writing to %s", path)
    return path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet to a path that does not exist yet, and return the stored table."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def require_empty(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileExistsError` if the output directory is not empty."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)) > 0:
        raise FileExistsError(f"{path} is not empty; choose a new output folder")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document to a file that does not exist yet."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by `write_json`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class PartitionStore:
    """A directory of named, write-once partitions that become visible only when committed.

    Each write attempt gets its own directory, `part=<name>/attempt=<id>`, and ends by writing a commit
    marker. Readers ignore directories without one, so a job can fail at any point and safely retry
    the write, even on object stores that do not support renames. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, name: str = "*") -> dict[str, str]:
        file_system, pattern = _get_fs_and_path(
            self.spark, f"{self.root}/part={name}/attempt=*/{_COMMIT_MARKER}"
        )
        markers = sorted(
            status.getPath().toString()
            for status in file_system.globStatus(pattern) or ()
        )
        partition_dirs = [
            marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers
        ]
        return {
            path.split("/")[-2].removeprefix("part="): path for path in partition_dirs
        }

    def names(self) -> list[str]:
        """Return the sorted names of the committed partitions."""
        return sorted(self._folders())

    def __contains__(self, name: str) -> bool:
        return bool(self._folders(name))

    def folder(self, name: str) -> str:
        """Return the directory of a committed partition."""
        return self._folders(name)[name]

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a new attempt directory, and commit it as partition `name` if the block succeeds."""
        attempt_dir = f"{self.root}/part={name}/attempt=a{uuid.uuid4().hex[:12]}"
        yield attempt_dir
        write_json(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}", {})

    def mark(self, name: str) -> None:
        """Commit an empty marker partition unless it already exists."""
        if name not in self:
            with self.publishing(name):
                pass

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Write `df` as partition `name` unless it already exists. Return whether it was written."""
        if name in self:
            return False
        with self.publishing(name) as attempt_dir:
            df.write.partitionBy(*partition_by).parquet(attempt_dir)
            write_json(
                self.spark, f"{attempt_dir}/{_SCHEMA_FILE}", df.schema.jsonValue()
            )
        return True

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named partitions without listing the others, or all partitions by default."""
        partition_dirs = (
            list(self._folders().values())
            if names is None
            else [self.folder(name) for name in names]
        )
        if not partition_dirs:
            raise FileNotFoundError(f"no complete part in {self.root}")
        schema = StructType.fromJson(
            read_json(self.spark, f"{partition_dirs[0]}/{_SCHEMA_FILE}")
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*partition_dirs)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def read_latest(self) -> DataFrame:
        """Read the partition whose name sorts last."""
        return self.read(self.names()[-1:])


class DailyPartitionStore(PartitionStore):
    """Stores one partition per day. Days written together share a load directory, and each links to its data there."""

    def write_days(self, names_by_day: Mapping[date, str], df: DataFrame) -> None:
        """Write all rows in one pass, then commit the named partition for each `day`, oldest first."""
        load_dir = f"loads/{uuid.uuid4().hex}"
        schema = df.drop("day").schema
        df.write.partitionBy("day").parquet(f"{self.root}/{load_dir}")
        for day, name in sorted(names_by_day.items()):
            with self.publishing(name) as attempt_dir:
                write_json(
                    self.spark, f"{attempt_dir}/{_SCHEMA_FILE}", schema.jsonValue()
                )
                if is_directory(self.spark, f"{self.root}/{load_dir}/day={day}"):
                    write_json(
                        self.spark,
                        f"{attempt_dir}/{_LINK_FILE}",
                        {"folder": f"{load_dir}/day={day}"},
                    )

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named partitions, or all partitions by default, in one scan."""
        partition_dirs = (
            list(self._folders().values())
            if names is None
            else [self.folder(name) for name in names]
        )
        if not partition_dirs:
            raise FileNotFoundError(f"no complete part in {self.root}")
        schema = StructType.fromJson(
            read_json(self.spark, f"{partition_dirs[0]}/{_SCHEMA_FILE}")
        )
        return self.spark.read.schema(schema).parquet(
            *map(self._rows_folder, partition_dirs)
        )

    def _rows_folder(self, partition_dir: str) -> str:
        """Resolve a partition's data directory. Without a link file, any data is in the partition itself."""
        try:
            return f"{self.root}/{read_json(self.spark, f'{partition_dir}/{_LINK_FILE}')['folder']}"
        except FileNotFoundError:
            return partition_dir


def pin_settings(spark: SparkSession, job_dir: str, name: str, settings: dict) -> None:
    """Save a job's settings on its first run, and raise if a later run in the same directory changes them."""
    store, settings = PartitionStore(spark, f"{job_dir}/settings"), json.loads(
        json.dumps(settings)
    )
    if name not in store:
        with store.publishing(name) as attempt_dir:
            write_json(spark, f"{attempt_dir}/settings.json", settings)
        return
    stored = read_json(spark, f"{store.folder(name)}/settings.json")
    if changed_keys := sorted(
        key for key in {*stored, *settings} if stored.get(key) != settings.get(key)
    ):
        raise ValueError(
            f"{job_dir} was begun with other {', '.join(changed_keys)}; choose a new folder"
        )


def format_sequence_number(number: int) -> str:
    """Zero-pad `number` so that partition names sort in numeric order."""
    return f"{number:010d}"
