"""Streaming jobs produce the same results regardless of batching, arrival order, failures and restarts."""

import os
import shutil
import time
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from farpoint import ClusterModel, Convergence, Detector, Encoding, Features
from farpoint.functions.geometry import Centers
from farpoint.plans import captures_sql, streams, streams_sql
from farpoint.plans.inputs import NUMERIC_FEATURES
from farpoint.sources.storage import PartitionStore, format_sequence_number
from farpoint.sources.tables import stream_table
from farpoint.streaming import learning
from farpoint.streaming.alerts import AnomalyAlerts, HourlyAlertRates, TopAnomalies
from farpoint.streaming.ingest import CaptureIngest
from farpoint.streaming.learning import DailyKMeans, RunningScaler
from farpoint.streaming.refit import RefitPolicy, RefittingScorer
from tests.brute_force import Tables, usable
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import InjectedFailure, stop_at_write

ENCODING_1D = Encoding.raw(Features(["x"]))
TWO_CLUSTER_MODEL = ClusterModel(
    ENCODING_1D, Centers(ENCODING_1D.space, np.array([[0.0], [-10.0]]))
)


@pytest.fixture
def small_feed(spark, tmp_path):
    """Return a factory for a stream with one micro-batch per list of (conn_id, days after 2025-03-06, x)."""

    def make_stream(*batches):
        (source_dir := tmp_path / "feed.parquet").mkdir()
        for batch_id, batch in enumerate(batches):
            conn_ids, day_offsets, values = zip(*batch)
            arrival_times = [
                datetime(2025, 3, 6) + timedelta(offset) for offset in day_offsets
            ]
            pq.write_table(
                pa.table(
                    {"conn_id": conn_ids, "arrived_at": arrival_times, "x": values}
                ),
                source_dir / f"{batch_id}.parquet",
            )
            os.utime(source_dir / f"{batch_id}.parquet", (time.time() + batch_id,) * 2)
        return stream_table(spark, str(tmp_path), "feed", files_per_batch=1)

    return make_stream


@pytest.fixture
def run_with_restart(spark, awkward_dir, tmp_path):
    """Return a runner that streams a table as three files, one per micro-batch.

    The job is stopped during or after the second batch, then restarted. The third file's
    modification time is 30 days earlier than the others, simulating a restore from backup.
    """

    def run(make_job, table="conn_feed", stop_at=None, order_by=None):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        rows = rows.sort_by(order_by) if order_by else rows
        (source_dir := tmp_path / f"{table}.parquet").mkdir()

        def write_batch(batch_id):
            batch_size = len(rows) // 3 + 1
            pq.write_table(
                rows.slice(batch_id * batch_size, batch_size),
                path := source_dir / f"{batch_id}.parquet",
            )
            os.utime(
                path, (time.time() + (batch_id if batch_id < 2 else -30 * 86_400),) * 2
            )

        def process_available_files():
            return make_job(f"{tmp_path}/job").run(
                stream_table(spark, str(tmp_path), table, files_per_batch=1)
            )

        write_batch(0)
        write_batch(1)
        expected_failure = (
            pytest.raises(
                (StreamingQueryException, InjectedFailure), match="stopped at"
            )
            if stop_at
            else nullcontext()
        )
        with stop_at_write(*stop_at) if stop_at else nullcontext(), expected_failure:
            process_available_files()
        write_batch(2)
        return process_available_files()

    return run


def test_ingest(spark, awkward_dir, run_with_restart):
    job = run_with_restart(
        lambda job_dir: CaptureIngest(spark, job_dir), table="conn_lines"
    )
    assert_matches_sql(job.records(), captures_sql.TYPED_LINES, awkward_dir)
    assert_matches_sql(
        job.rejected().drop("line"), captures_sql.REJECTED_LINES, awkward_dir
    )


def test_alerts(spark, awkward_dir, awkward_detector, run_with_restart):
    job = run_with_restart(
        lambda job_dir: AnomalyAlerts(spark, job_dir, awkward_detector)
    )
    assert_matches_sql(job.alerts(), streams_sql.ALERTS, awkward_dir)
    connections = Tables(awkward_dir).query("SELECT DISTINCT * FROM conn_feed")
    assert job.quarantined().count() == len(connections) - len(usable(connections))


@pytest.mark.parametrize(("remember_ids_for", "snapshots"), [(None, 2), ("1 day", 100)])
def test_hourly_rates(
    spark, awkward_dir, awkward_detector, run_with_restart, remember_ids_for, snapshots
):
    job = run_with_restart(
        lambda job_dir: HourlyAlertRates(
            spark,
            job_dir,
            awkward_detector,
            snapshots,
            remember_ids_for=remember_ids_for,
        ),
        stop_at=("rates", format_sequence_number(1)),
    )
    assert_matches_sql(job.rates(), streams_sql.HOURLY_ALERT_RATES, awkward_dir)
    first_df, second_df = (
        PartitionStore(spark, f"{job.folder}/rates").read(
            [format_sequence_number(batch_id)]
        )
        for batch_id in (0, 1)
    )
    assert first_df.intersect(second_df).count() == 0
    assert any(Path(job.folder).glob("checkpoints/rates/state/*/*/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_top_anomalies(spark, awkward_dir, awkward_detector, run_with_restart):
    model = awkward_detector.model
    job = run_with_restart(
        lambda job_dir: TopAnomalies(spark, job_dir, model),
        stop_at=("lists", format_sequence_number(1)),
    )
    assert_matches_sql(job.top(), streams_sql.TOP_ANOMALIES, awkward_dir)


def test_top_anomalies_supports_large_n(spark, small_feed, tmp_path):
    rows = [(conn_id, 0, float(conn_id // 3)) for conn_id in range(9_000)]
    top_df = (
        TopAnomalies(spark, f"{tmp_path}/job", TWO_CLUSTER_MODEL, n=5_000)
        .run(small_feed(rows[::2], rows[1::2]))
        .top()
    )
    assert_same_rows(
        top_df,
        [(conn_id, 0, x * x, 8_998 - 3 * int(x)) for conn_id, _, x in rows[-5_001:]],
    )


def test_out_of_order_backlog_takes_one_pass_per_date(
    spark, small_feed, tmp_path, monkeypatch
):
    passes = []
    original_cluster_totals = learning.cluster_totals
    monkeypatch.setattr(
        learning,
        "cluster_totals",
        lambda *args: passes.append(1) or original_cluster_totals(*args),
    )
    rows = [(conn_id, conn_id % 4, 1.0) for conn_id in range(24)]
    job = DailyKMeans(spark, f"{tmp_path}/job", TWO_CLUSTER_MODEL).run(
        small_feed(rows[:8], rows[8:16], rows[16:])
    )
    assert len(passes) == 4
    assert_same_rows(job.centers(), [(0, 24, [1.0]), (1, 0, [-10.0])])


def test_per_batch_training_reprocesses_later_dates_on_late_data(
    spark, small_feed, tmp_path
):
    job = DailyKMeans(
        spark, f"{tmp_path}/job", TWO_CLUSTER_MODEL, learn_every_seconds=0
    )
    job.run(small_feed([(1, 1, -6.0)], [(2, 0, -4.0)]))
    assert_same_rows(job.centers(), [(0, 2, [-5.0]), (1, 0, [-10.0])])


@pytest.mark.parametrize(
    "batch_days",
    [[(0, 1, 2, 3, 4, 9_000)], [(9_000, 4), (3, 2), (1, 0)], [(4, 1), (3, 0, 2)]],
)
def test_refit_dates_are_independent_of_delivery_order(
    spark, small_feed, tmp_path, batch_days
):
    batches = [
        [(10 * day + n, day, float(n * n + day)) for day in days for n in range(3)]
        for days in batch_days
    ]
    policy = RefitPolicy(
        0.2,
        every_days=2,
        window_days=2,
        min_rows_per_cluster=2,
        convergence=Convergence(1, 0),
    )
    job = RefittingScorer(
        spark, f"{tmp_path}/job", Detector(TWO_CLUSTER_MODEL, 1.0), policy
    ).run(small_feed(*batches))
    assert job.detector_dates() == [date(2025, 3, 8), date(2025, 3, 10)]
    scores = job.scores().collect()
    assert len(scores) == sum(map(len, batches))
    assert all(
        row.detector_date is None or row.detector_date <= row.arrival_date
        for row in scores
    )


def test_scaler_reads_history_only_once(spark, awkward, run_with_restart):
    history_dfs = iter([awkward.history, awkward.history.limit(0)])
    job = run_with_restart(
        lambda job_dir: RunningScaler(
            spark, job_dir, next(history_dfs), NUMERIC_FEATURES
        ),
        stop_at=("profiles", format_sequence_number(2)),
    )
    stats_df = job.profile().selectExpr(
        "feature", "n_valid AS n_rows", "mean_value", "std_dev"
    )
    assert_matches_sql(stats_df, streams_sql.POOLED_STATISTICS, awkward.data_dir)


@pytest.mark.parametrize("order_by", [None, "arrived_at"])
def test_daily_centers(
    spark, awkward_dir, awkward_detector, run_with_restart, order_by
):
    job = run_with_restart(
        lambda job_dir: DailyKMeans(spark, job_dir, awkward_detector.model),
        stop_at=(
            "centers",
            "2025-03-09" if order_by else f"{format_sequence_number(1)}_2025-03-09",
        ),
        order_by=order_by,
    )
    centers, sizes = Tables(awkward_dir).daily_centers()
    assert_same_rows(job.centers(), zip(range(180), sizes, centers))
    assert job.model().centers.vectors == approx(np.array(centers))


def test_refits_switch_detectors_and_train_only_on_earlier_days(
    spark, awkward, awkward_detector, run_with_restart
):
    policy = RefitPolicy(
        0.05,
        every_days=2,
        window_days=4,
        min_rows_per_cluster=1,
        convergence=Convergence(2, 0),
    )
    job = run_with_restart(
        lambda job_dir: RefittingScorer(spark, job_dir, awkward_detector, policy),
        stop_at=("scores", format_sequence_number(1)),
        order_by="arrived_at",
    )
    connections = Tables(awkward.data_dir).feed
    assert job.detector_dates() == [date(2025, 3, 10), date(2025, 3, 12)]
    assert job.quarantined().count() == awkward.feed.select(
        "conn_id"
    ).distinct().count() - len(connections)
    assert_same_rows(
        job.scores().select("conn_id"), [(row["conn_id"],) for row in connections]
    )

    # The first two days have fewer connections than clusters, so the initial detector stays in use.
    pre_refit_df = (
        job.scores()
        .filter("day(arrival_date) < 10")
        .select("detector_date", "threshold")
        .distinct()
    )
    assert collect_rows(pre_refit_df) == [(None, awkward_detector.threshold)]
    latest_detector = job.detector(date(2025, 3, 12))
    assert latest_detector.model.encoding.n_rows == sum(
        8 <= row["arrived_at"].day < 12 for row in connections
    )
    columns = "conn_id", "cluster", "sq_dist", "is_flagged"
    expected_df = (
        latest_detector.score(awkward.feed.filter("day(arrived_at) = 12"))
        .select(*columns)
        .distinct()
    )
    assert_same_rows(
        job.scores().filter("day(detector_date) = 12").select(*columns),
        collect_rows(expected_df),
    )


def test_running_job_processes_new_files(
    spark, awkward_dir, awkward_detector, tmp_path
):
    feed = pq.read_table(f"{awkward_dir}/conn_feed.parquet")
    (source_dir := tmp_path / "conn_feed.parquet").mkdir()
    pq.write_table(feed.slice(0, 0), source_dir / "empty.parquet")
    job = AnomalyAlerts(spark, f"{tmp_path}/job", awkward_detector)
    queries = job.start(
        stream_table(spark, str(tmp_path), "conn_feed"), interval="100 milliseconds"
    )
    try:
        queries[0].processAllAvailable()
        assert job.alerts().count() == 0
        spark.read.parquet(f"{awkward_dir}/conn_feed.parquet").write.mode(
            "append"
        ).parquet(str(source_dir))
        queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_matches_sql(job.alerts(), streams_sql.ALERTS, awkward_dir)


def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, awkward, awkward_detector, tmp_path
):
    class FailAfterWriteJob(HourlyAlertRates):
        def _publish(self, rates_df, batch_id):
            super()._publish(rates_df, batch_id)
            raise InjectedFailure

    with pytest.raises(StreamingQueryException):
        FailAfterWriteJob(spark, str(tmp_path), awkward_detector).run(awkward.live_feed)
    job = HourlyAlertRates(spark, str(tmp_path), awkward_detector).run(
        awkward.live_feed
    )
    assert_matches_sql(job.rates(), streams_sql.HOURLY_ALERT_RATES, awkward.data_dir)


def test_resumed_query_reuses_initial_model(spark, awkward_dir, tmp_path):
    feed, history = (
        pq.read_table(f"{awkward_dir}/{name}.parquet")
        for name in ("conn_feed", "conn_history")
    )
    shutil.copy(f"{awkward_dir}/center_sets.parquet", tmp_path)
    (tmp_path / "conn_feed.parquet").mkdir()
    for batch_id, (feed_rows, history_rows) in enumerate(
        [(feed.slice(0, 300), history), (feed, history.slice(0, 50))]
    ):
        pq.write_table(
            feed_rows, tmp_path / "conn_feed.parquet" / f"{batch_id}.parquet"
        )
        pq.write_table(history_rows, tmp_path / "conn_history.parquet")
        top_df = streams.stream_top_anomalies(
            spark, str(tmp_path), folder=f"{tmp_path}/job"
        )
    assert_matches_sql(top_df, streams_sql.TOP_ANOMALIES, awkward_dir)
