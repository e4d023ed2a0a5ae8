"""Monitor a stream with a pretrained detector: alerts, hourly alert rates and top anomalies.

The input stream must have `conn_id`, `seen_at`, `arrived_at` and the detector's feature columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farpoint.functions.columns import truncate_to_hour
from farpoint.operators.detector import DEFAULT_RANK, Detector
from farpoint.operators.features import diagnose_unusable
from farpoint.operators.joins import sized_join
from farpoint.operators.model import ClusterModel
from farpoint.operators.ranking import get_nth_largest
from farpoint.sources.storage import pin_settings, format_sequence_number
from farpoint.streaming.base import StreamJob, write_batch_if_absent


@dataclass
class AnomalyAlerts(StreamJob):
    """Emits exactly one alert per flagged connection. No state is kept for normal connections."""

    detector: Detector

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        results_df = (
            self.detector.score_or_set_aside(stream)
            .filter("quarantined OR is_flagged")
            .select(
                "conn_id",
                "seen_at",
                "service",
                "cluster",
                "sq_dist",
                "unusable",
                "quarantined",
            )
        )
        return {
            "alerts": self._append_to(
                "alerts", self._once_per_connection(results_df)
            ).partitionBy("quarantined")
        }

    def alerts(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return (
            self._appended("alerts")
            .filter("NOT boolean(quarantined)")
            .drop("unusable", "quarantined")
        )

    def quarantined(self) -> DataFrame:
        """Return the connections that could not be scored, with their invalid features."""
        quarantined_df = (
            self._appended("alerts").filter("boolean(quarantined)").select("unusable.*")
        )
        return diagnose_unusable(quarantined_df, self.detector.model.encoding.features)


@dataclass
class HourlyAlertRates(StreamJob):
    """Counts connections and alerts per hour of `seen_at`, falling back to `arrived_at` when it is null.

    Hourly windows are never finalized, so late data still counts toward its own hour. Each batch writes only
    the updated hours. A full snapshot is written every `batches_per_snapshot` batches, so readers can skip older ones.
    """

    detector: Detector
    batches_per_snapshot: int = 100

    def __post_init__(self):
        self._rates = self._store("rates")
        pin_settings(
            self.spark,
            self.folder,
            "rates",
            {"batches_per_snapshot": self.batches_per_snapshot},
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        hour = truncate_to_hour(F.coalesce("seen_at", "arrived_at")).alias("hour_start")
        n_connections = F.count("*")
        n_flagged = F.count_if(self.detector.flags())
        rates_df = (
            self._once_per_connection(
                self.detector.model.assign(stream).select("conn_id", hour, "sq_dist")
            )
            .groupBy("hour_start")
            .agg(
                n_connections.alias("n_connections"),
                n_flagged.alias("n_flagged"),
                (n_flagged / n_connections).alias("flagged_share"),
                F.max("sq_dist").alias("max_sq_dist"),
            )
        )
        return {
            "rates": rates_df.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.batches_per_snapshot == 0:
            updates_df = _latest_per_hour(
                updates_df.unionByName(self._as_of(batch_id - 1))
            )
        write_batch_if_absent(self._rates, batch_id, updates_df)

    def _as_of(self, batch_id: int) -> DataFrame:
        batch_ids_since_snapshot = range(
            batch_id - batch_id % self.batches_per_snapshot, batch_id + 1
        )
        return _latest_per_hour(
            self._rates.read(
                [format_sequence_number(i) for i in batch_ids_since_snapshot]
            )
        )

    def rates(self) -> DataFrame:
        """Return one row per hour, as of the last committed batch."""
        return self._as_of(int(self._rates.names()[-1]))


def _latest_per_hour(rates_df: DataFrame) -> DataFrame:
    """Return the latest row for each hour. Counts only increase, so it is the row with the largest count."""
    metrics = F.struct("n_connections", "n_flagged", "flagged_share", "max_sq_dist")
    return (
        rates_df.groupBy("hour_start")
        .agg(F.max(metrics).alias("latest"))
        .select("hour_start", "latest.*")
    )


@dataclass
class TopAnomalies(StreamJob):
    """Maintains the running top `n` connections by distance to their cluster center, including ties.

    The ranking is the only state needed: a redelivered connection is either already in it or below the cutoff.
    """

    model: ClusterModel
    n: int = DEFAULT_RANK

    def __post_init__(self):
        if self.n < 1:
            raise ValueError(f"the list needs at least one place, not {self.n}")
        self._lists = self._store("lists")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        scored_df = self.model.assign(stream).select("conn_id", "cluster", "sq_dist")
        return {"lists": scored_df.writeStream.foreachBatch(self._merge)}

    def _merge(self, scored_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            previous_df = self._lists.read([format_sequence_number(batch_id - 1)]).drop(
                "place"
            )
            n_previous, min_sq_dist = previous_df.agg(
                F.count("*"), F.min("sq_dist")
            ).first()
            scored_df = scored_df.filter(
                F.col("sq_dist") >= (min_sq_dist if n_previous >= self.n else 0.0)
            ).unionByName(previous_df)
        deduped_df = scored_df.groupBy("conn_id").agg(
            F.min("cluster").alias("cluster"), F.max("sq_dist").alias("sq_dist")
        )
        candidates_df = deduped_df.persist()
        try:
            (cutoff,) = get_nth_largest(candidates_df, "sq_dist", F.lit(1), [self.n])
            top_df = candidates_df.filter(F.col("sq_dist") >= (cutoff or 0.0))
            # Regardless of ties, at most n distinct distances remain to be ranked.
            n_farther = F.sum("count").over(Window.orderBy(F.desc("sq_dist"))) - F.col(
                "count"
            )
            ranks_df = (
                top_df.groupBy("sq_dist")
                .count()
                .select("sq_dist", (n_farther + 1).cast("int").alias("place"))
            )
            ranked_df = sized_join(
                top_df, ranks_df, "sq_dist", F.col("conn_id"), max_rows=self.n
            )
            self._lists.write(
                format_sequence_number(batch_id),
                ranked_df.select(*top_df.columns, "place"),
            )
        finally:
            candidates_df.unpersist()

    def top(self) -> DataFrame:
        """Return the ranking as of the last committed batch. `place` is 1 plus the number of farther connections."""
        return self._lists.read_latest()
