"""Tests for daily upserts: Spark job counts, edge-case input and failure recovery."""

import math
import uuid
from datetime import date, datetime

import numpy as np
import pytest

from farpoint import ClusterModel, Detector, Encoding, Features
from farpoint.functions.geometry import Centers
from farpoint.jobs.daily_scores import MIN_UPSERTS_PER_SNAPSHOT, ScoreTable, load_days
from farpoint.operators.verdicts import merge_scores_and_verdicts
from farpoint.sources.storage import PartitionStore, format_sequence_number
from tests.comparison import assert_same_rows
from tests.faults import InjectedFailure, stop_at_write

ENCODING_1D = Encoding.raw(Features(["x"]))
DETECTOR = Detector(
    ClusterModel(ENCODING_1D, Centers(ENCODING_1D.space, np.zeros((1, 1)))),
    threshold=9.0,
)
FEED_SCHEMA = "conn_id bigint, arrived_at timestamp_ntz, x double"
VERDICTS_SCHEMA = (
    "verdict_id bigint, conn_id bigint, label string, decided_at timestamp_ntz"
)


def noon(day: int) -> datetime:
    return datetime(2025, 3, day, 12)


def make_daily_feed(start_day: int, n_days: int) -> list[tuple]:
    return [(day, noon(day), 1.0) for day in range(start_day, start_day + n_days)]


def expected_unreviewed_rows(feed: list[tuple]) -> list[tuple]:
    return [(conn_id, 0, x * x, x >= 3, None, None) for conn_id, _, x in feed]


@pytest.fixture
def scores(spark, tmp_path):
    return ScoreTable(spark, str(tmp_path))


@pytest.fixture
def load(scores, table):
    return lambda feed, verdicts=(): load_days(
        scores, table(FEED_SCHEMA, feed), table(VERDICTS_SCHEMA, verdicts), DETECTOR
    )


def test_spark_job_count_is_independent_of_day_count(spark, load):
    def count_jobs(feed):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            load(feed)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(make_daily_feed(1, 2)) == count_jobs(make_daily_feed(3, 4)) > 0


@pytest.mark.parametrize("n_plain_days", [0, MIN_UPSERTS_PER_SNAPSHOT])
def test_handles_nulls_duplicates_and_days_without_usable_rows(
    scores, load, n_plain_days
):
    clean_feed = make_daily_feed(10, n_plain_days)
    feed = [
        (1, noon(1), 3.0),
        (1, noon(1), 3.0),
        (2, noon(4), 1.0),
        (None, noon(4), 2.0),
        (3, noon(2), None),
    ]
    withdrawn_verdicts = [(8, 1, "a", noon(1)), (7, 1, None, noon(3))]
    early_verdicts = [(5, 2, "b", noon(3)), (6, 2, "c", noon(3))]
    actual = load(
        [*feed, *clean_feed],
        [*withdrawn_verdicts, *early_verdicts, *early_verdicts, (9, 3, "d", noon(3))],
    )
    expected = [
        (1, 0, 9.0, True, 7, None),
        (2, 0, 1.0, False, 6, "c"),
        (None, 0, 4.0, False, None, None),
    ]
    assert_same_rows(actual, expected + expected_unreviewed_rows(clean_feed))
    assert len(scores.loaded_days()) == 4 + n_plain_days


def test_feed_without_usable_rows_returns_empty_table(scores, load):
    assert load([]).count() == load([(1, noon(1), math.nan)]).count() == 0
    assert list(scores.loaded_days()) == [date(2025, 3, 1)]


def test_uncommitted_days_are_excluded_from_reads(scores, load):
    with stop_at_write("upserts", "2025-03-02"), pytest.raises(InjectedFailure):
        load(make_daily_feed(1, 3))
    assert_same_rows(scores.read(), expected_unreviewed_rows(make_daily_feed(1, 1)))
    corrected_feed = [*make_daily_feed(1, 1), (20, noon(2), 2.0), (30, noon(3), 3.0)]
    assert_same_rows(load(corrected_feed), expected_unreviewed_rows(corrected_feed))


def test_load_resumes_from_partitions_with_inline_data(spark, table, load, tmp_path):
    changes = merge_scores_and_verdicts(
        DETECTOR.score(table(FEED_SCHEMA, make_daily_feed(1, 1))),
        table(VERDICTS_SCHEMA, []),
    )
    PartitionStore(spark, f"{tmp_path}/upserts").write(
        f"{format_sequence_number(0)}_0_2025-03-01", changes
    )
    assert_same_rows(
        load(make_daily_feed(2, 2)), expected_unreviewed_rows(make_daily_feed(1, 3))
    )
