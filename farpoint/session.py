"""SparkSession setup tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farpoint.sources.storage import is_local

# When set in the executor environment, allows tasks to tune garbage collection in their Python workers.
OWNS_WORKERS_ENV_VAR = "FARPOINT_OWNS_WORKERS"

# Settings that take effect only at Spark startup.
_STARTUP_CONFIG = {
    "spark.app.name": "farpoint",
    "spark.ui.enabled": "false",
    f"spark.executorEnv.{OWNS_WORKERS_ENV_VAR}": "1",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same wide scans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless already set by the cluster config or spark-submit.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A connection record compresses to about 25 bytes, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Likewise, keep small shuffles split across partitions, since a fit scans those points dozens of times.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(256 * 1024),
    # Rerun downstream stages if a retried task's shuffle output differs from its first attempt.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with `settings` overriding all other configuration."""
    builder = SparkSession.builder.config(map={**_STARTUP_CONFIG, **(settings or {})})
    spark = (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )
    defaults = dict(_SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
