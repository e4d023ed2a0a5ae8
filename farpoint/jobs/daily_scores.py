"""A persisted table of scored connections, updated incrementally with each day's connections and verdicts."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.columns import rows_digest
from farpoint.operators.detector import Detector
from farpoint.operators.verdicts import (
    merge_by_connection,
    merge_scores_and_verdicts,
    get_scored_connections,
)
from farpoint.sources.storage import (
    DailyPartitionStore,
    PartitionStore,
    checkpoint_dataframe,
    format_sequence_number,
)

MIN_UPSERTS_PER_SNAPSHOT = 7


class ScoreTable:
    """A merge-on-read table with one row per `conn_id`, holding its score and latest verdict.

    An upsert writes only changed rows, so its cost scales with the day's data rather than the table
    size. Reads merge the changes into the latest snapshot by key, and `compact` writes the result
    as the next snapshot. A verdict that arrives early is retained until its connection arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        # Upserts are named `<sequence>_<digest>_<day>`. A snapshot is named after the last upsert it includes.
        self._upserts = DailyPartitionStore(spark, f"{folder}/upserts")
        self._snapshots = PartitionStore(spark, f"{folder}/snapshots")

    def loaded_days(self) -> dict[date, str]:
        """Map each day with a committed upsert to the input digest of its latest upsert."""
        parts = (name.split("_") for name in self._upserts.names())
        return {date.fromisoformat(day): digest for _, digest, day in parts}

    def upsert(self, digests: Mapping[date, str], changes: DataFrame) -> None:
        """Idempotently upsert rows of `day`, `conn_id`, `score` and `verdict` for the days in `digests`.

        All days are written in one pass. Each is then committed atomically, oldest first.
        """
        next_seq = len(self._upserts.names())
        names = {
            day: f"{format_sequence_number(seq)}_{digests[day]}_{day}"
            for seq, day in enumerate(sorted(digests), next_seq)
        }
        if names:
            self._upserts.write_days(names, changes)

    def read(self) -> DataFrame:
        """Return `conn_id`, `cluster`, `sq_dist`, `is_flagged`, and the latest verdict's `verdict_id` and `label`."""
        return get_scored_connections(self._merged())

    def compact(self) -> None:
        """Write a snapshot once the upsert count has grown by a quarter, which keeps the total rewrite cost linear."""
        upserts = self._upserts.names()
        pending = self._pending()
        if len(pending) >= max(
            MIN_UPSERTS_PER_SNAPSHOT, (len(upserts) - len(pending)) // 4
        ):
            self._snapshots.write(upserts[-1], self._merged())

    def _pending(self) -> list[str]:
        last_compacted = max(self._snapshots.names(), default="")
        return [name for name in self._upserts.names() if name > last_compacted]

    def _merged(self) -> DataFrame:
        if not self._snapshots.names():
            return merge_by_connection(self._upserts.read())
        snapshot = self._snapshots.read_latest()
        pending = self._pending()
        return (
            merge_by_connection(snapshot.unionByName(self._upserts.read(pending)))
            if pending
            else snapshot
        )


def load_days(
    table: ScoreTable,
    feed: DataFrame,
    verdicts: DataFrame,
    detector: Detector,
    through: date = date.max,
    again: Collection[date] = (),
) -> DataFrame:
    """Upsert the days that are new or have gained rows since their last load, oldest first, and return the table.

    Connections are dated by `arrived_at` and verdicts by `decided_at`. `through` is the last day
    to load, and `again` lists days to reload even if unchanged. All pending days are scored in
    one scan, written in one pass and then committed one by one.
    """
    ids = feed.selectExpr(
        "date(arrived_at) AS day", "'feed' AS source", "conn_id AS id"
    ).union(verdicts.selectExpr("date(decided_at)", "'verdicts'", "verdict_id"))
    digests = dict(
        ids.groupBy("day").agg(rows_digest(F.col("source"), F.col("id"))).collect()
    )
    loaded = table.loaded_days()
    pending = sorted(
        day
        for day in digests
        if day <= through and (digests[day] != loaded.get(day) or day in again)
    )

    pending_feed = filter_by_days(feed, "arrived_at", pending)
    pending_verdicts = filter_by_days(verdicts, "decided_at", pending)
    scored = checkpoint_dataframe(
        detector.score(pending_feed).select(
            "day", "conn_id", "cluster", "sq_dist", "is_flagged"
        )
    )
    # The merge output is already sorted by day, so the partitioned write needs no extra sort.
    changes = merge_scores_and_verdicts(
        scored, pending_verdicts, keys=("day", "conn_id")
    )
    table.upsert({day: digests[day] for day in pending}, changes)

    if not table.loaded_days():
        return get_scored_connections(changes)
    table.compact()
    return table.read()


def filter_by_days(df: DataFrame, timestamp_col: str, days: list[date]) -> DataFrame:
    """Filter to the given sorted `days` and add a `day` column. The range predicate enables file skipping."""
    day = F.col(timestamp_col).cast("date")
    in_range = day.between(days[0], days[-1]) if days else F.lit(False)
    return df.filter(in_range & day.isin(days)).withColumn("day", day)
