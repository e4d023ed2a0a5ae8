"""Tests for batch job outputs, failure recovery and idempotent reruns."""

import math
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from farpoint import Convergence, Features
from farpoint.cli import main
from farpoint.jobs import resumable_sweep
from farpoint.jobs.captures import CaptureTable, load_csv
from farpoint.jobs.daily_scores import ScoreTable, load_days
from farpoint.jobs.detection import score_feed
from farpoint.jobs.study import StudySettings, run_study
from farpoint.plans.captures_sql import TYPED_RECORDS
from farpoint.plans.feed_sql import SCORES_WITH_VERDICTS
from farpoint.sources.capture_csv import (
    Layout,
    infer_csv_schema,
    read_lines,
    parse_valid_lines,
)
from farpoint.sources.storage import (
    PartitionStore,
    format_sequence_number,
    get_checkpoint_dir,
)
from tests.brute_force import Tables, usable
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import InjectedFailure, stop_at_write


@pytest.fixture
def capture_folder(awkward_dir, tmp_path):
    """Write the edge-case lines to a CSV file and return its directory."""
    lines = pq.read_table(f"{awkward_dir}/conn_lines.parquet")["line"].to_pylist()
    capture_dir = tmp_path / "captures"
    capture_dir.mkdir()
    (capture_dir / "a.csv").write_bytes(
        "".join(
            f"{line or ''}\n" for line in lines if "\n" not in (line or "")
        ).encode()
    )
    return str(capture_dir)


class TestStorage:
    def test_uncommitted_partition_is_hidden_and_can_be_rewritten(
        self, spark, table, tmp_path
    ):
        store = PartitionStore(spark, str(tmp_path))
        with pytest.raises(InjectedFailure), store.publishing("a") as partition_dir:
            table("x int", [(1,)]).write.parquet(partition_dir)
            raise InjectedFailure
        assert store.names() == []
        assert store.write("a", table("x int", [(2,)])) and not store.write(
            "a", table("x int", [(3,)])
        )
        assert collect_rows(store.read()) == [(2,)]

    def test_checkpoint_dir_is_required_on_cluster(self):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))

    def test_uses_configured_checkpoint_dir(self):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1")
        session = SimpleNamespace(
            sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
        assert get_checkpoint_dir(session) == "hdfs:///shared"

    def test_warns_about_local_checkpoint_dir_on_cluster(self, caplog):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "file:/scratch/1")
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=sc, conf={"spark.checkpoint.dir": "file:/scratch"}
            )
        )
        assert "local file system" in caplog.text


class TestCaptureFiles:
    LAYOUT = Layout({"n": "int", "text": "string"})

    def test_each_file_is_loaded_once(self, spark, tmp_path):
        (input_dir := tmp_path / "inbox").mkdir()
        captures = CaptureTable(spark, f"{tmp_path}/table")
        # The malformed lines are synthetic test data.
        (input_dir / "first.csv").write_bytes(b"1,a\r\n1,a\n\nx,b\n2,mid\rdle\n")
        captures.load(read_lines(spark, str(input_dir)), self.LAYOUT).load(
            read_lines(spark, str(input_dir)), self.LAYOUT
        )
        (input_dir / "second.csv").write_bytes(b"1,a\n3,")
        captures.load(read_lines(spark, str(input_dir)), self.LAYOUT)
        assert_same_rows(
            captures.records().drop("file_name"),
            [(1, "a")] * 3 + [(2, "mid\rdle"), (3, None)],
        )
        assert_same_rows(
            captures.rejected().drop("file_name"),
            [("", "blank", 0, None), ("x,b", "bad_number", 2, "n")],
        )

    def test_reloading_appended_file_replaces_its_rows(
        self, spark, table, tmp_path, no_broadcasts
    ):
        def make_lines_df(*growing_file_lines):
            rows = [
                ("done", "1,a"),
                *(("growing", line) for line in growing_file_lines),
            ]
            return table("file_name string, line string", rows)

        captures = CaptureTable(spark, str(tmp_path)).load(
            make_lines_df("2,b", "3"), self.LAYOUT
        )
        with stop_at_write("loads", format_sequence_number(1)), pytest.raises(
            InjectedFailure
        ):
            captures.load(make_lines_df("2,b", "3,c"), self.LAYOUT)
        assert captures.records().count() == 2
        captures.load(make_lines_df("2,b", "3,c", "2,b"), self.LAYOUT)
        assert_same_rows(
            captures.records().drop("file_name"),
            [(1, "a"), (2, "b"), (2, "b"), (3, "c")],
        )
        assert captures.rejected().count() == 0
        with pytest.raises(ValueError, match="other types"):
            captures.load(make_lines_df(), Layout({"n": "bigint", "text": "string"}))

    def test_loads_arbitrary_schema_without_data_loss(self, spark, tmp_path):
        text = '1,"a,""b""",NaN,\n"2", pad ,-Inf,""\n3000000000,mid"quote,1e999,\n,,,\n1,"open,2,,\n5,x\n'
        (path := tmp_path / "any.csv").write_text(text)
        loaded = load_csv(
            spark,
            str(path),
            ["status", "file_name", "a.b", "part"],
            f"{tmp_path}/table",
        )
        assert [dtype for _, dtype in loaded.records().dtypes] == [
            "bigint",
            "string",
            "double",
            "string",
        ]
        expected = [
            (1, 'a,"b"', math.nan),
            (2, " pad ", -math.inf),
            (3 * 10**9, 'mid"quote', math.inf),
            (None,) * 3,
        ]
        assert_same_rows(loaded.records(), [(*row, None) for row in expected])
        assert_same_rows(
            loaded.rejected().select("reason", "n_fields"),
            [("field_count", 5), ("field_count", 2)],
        )

    def test_infers_csv_schema(self, table):
        lines = table(
            "line string", [("1,1,1,1,",), ("-2,3000000000,.5,x,\r",), ("too short",)]
        )
        schema = infer_csv_schema(lines, ["a", "b", "c", "d", "e"])
        assert schema.types == {
            "a": "int",
            "b": "bigint",
            "c": "double",
            "d": "string",
            "e": "string",
        }
        assert_same_rows(
            parse_valid_lines(lines, schema),
            [(1, 1, 1.0, "1", None), (-2, 3 * 10**9, 0.5, "x", None)],
        )

    def test_study_writes_all_output_tables(self, spark, capture_folder, tmp_path):
        settings = StudySettings(
            raw_ks=(3,), scaled_ks=(2,), chosen_k=4, rank=5, plot_k=3, plot_fraction=0.2
        )
        summary = run_study(
            read_lines(spark, capture_folder), f"{tmp_path}/study", settings=settings
        )
        metrics = {row[:3]: row.value for row in summary.collect()}

        def read_output(name):
            return spark.read.parquet(f"{tmp_path}/study/{name}").collect()

        assert (
            sum(row.n_rows for row in read_output("labels"))
            == metrics["load", None, "loaded_lines"]
        )
        assert (
            sum(row.n_rows for row in read_output("first_clustering"))
            == metrics["first_clustering", 2, "n_rows"]
        )
        assert (
            sum(row.n_rows for row in read_output("cluster_labels"))
            == metrics["mixed_sweep", 4, "n_rows"]
        )
        assert (
            min(row.sq_dist for row in read_output("anomalies"))
            == metrics["anomalies", 4, "threshold"]
        )
        assert (
            sum(row.n_sampled for row in read_output("plot_sizes"))
            == len(read_output("plot_points"))
            > 0
        )


class TestCommandLine:
    def test_detect_accounts_for_every_line(
        self, spark, capture_folder, tmp_path, capsys
    ):
        args = [
            "detect",
            capture_folder,
            f"{tmp_path}/report",
            "--k",
            "4",
            "--rank",
            "6",
        ]
        main(args)
        captures = CaptureTable(spark, f"{tmp_path}/report/captures")
        records = [row.asDict() for row in captures.records().collect()]
        assert (
            len(records) + captures.rejected().count()
            == read_lines(spark, capture_folder).count()
        )
        assert spark.read.parquet(f"{tmp_path}/report/incomplete").count() == len(
            records
        ) - len(usable(records))
        assert spark.read.parquet(f"{tmp_path}/report/anomalies").count() >= 6

        with pytest.raises(SystemExit):
            main(args)
        assert "is not empty" in capsys.readouterr().err

    def test_train_and_score_arbitrary_table(self, spark, squares, tmp_path):
        squares.write.parquet(f"{tmp_path}/table")
        main(
            [
                "train",
                f"{tmp_path}/table",
                f"{tmp_path}/detector",
                "--exclude",
                "label",
                "--k",
                "2",
                "--rank",
                "4",
            ]
        )
        main(["score", f"{tmp_path}/detector", f"{tmp_path}/table", f"{tmp_path}/out"])
        assert (
            collect_rows(
                spark.read.parquet(f"{tmp_path}/out")
                .filter("is_flagged")
                .select("label")
            )
            == [("c",)] * 4
        )

    def test_commands_accept_custom_columns(self, spark, tmp_path):
        lines = [f"{i},{i % 7},{i % 3 / 2},{'ab'[i % 2]}" for i in range(60)]
        (csv_path := tmp_path / "orders.csv").write_text("\n".join([*lines, "60,,1,a"]))
        column_args = ["--columns", "id", "amount:bigint", "rate", "status"]
        main(["load", str(csv_path), f"{tmp_path}/table", *column_args])
        loaded = CaptureTable(spark, f"{tmp_path}/table").records()
        assert [dtype for _, dtype in loaded.dtypes[1:]] == [
            "int",
            "bigint",
            "double",
            "string",
        ] and loaded.count() == 61
        for command in ("detect", "study"):
            main(
                [
                    command,
                    str(csv_path),
                    f"{tmp_path}/{command}",
                    *column_args,
                    "--exclude",
                    "id",
                    "--k",
                    "3",
                    "--rank",
                    "5",
                ]
            )
            assert (
                5 <= spark.read.parquet(f"{tmp_path}/{command}/anomalies").count() < 30
            )
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/detect/incomplete").select("bad_features")
        ) == [("amount",)]

    def test_query_resumes_incrementally_from_job_dir(
        self, spark, awkward_dir, tmp_path
    ):
        lines = pq.read_table(f"{awkward_dir}/conn_lines.parquet")
        for run, input_lines in enumerate([lines.slice(0, 500), lines]):
            pq.write_table(input_lines, tmp_path / "conn_lines.parquet")
            options = ["--folder", f"{tmp_path}/job", "--write-to", f"{tmp_path}/{run}"]
            main(["query", "load_connection_csv", str(tmp_path), *options])
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/1"), TYPED_RECORDS, awkward_dir
        )
        assert (
            PartitionStore(spark, f"{tmp_path}/job/loads")
            .read([format_sequence_number(1)])
            .select("file_name")
            .distinct()
            .count()
            == 2
        )

    def test_query_writes_its_result(self, spark, awkward_dir, tmp_path):
        main(["query", "feature_profile", awkward_dir, "--write-to", f"{tmp_path}/out"])
        assert spark.read.parquet(f"{tmp_path}/out").count() == 38


class TestResumableSweep:
    @pytest.fixture
    def sweep(self, spark, table, tmp_path):
        def run_sweep(
            job_dir, n_records=300, first_center=0.0, convergence=Convergence(3, 0)
        ):
            records = spark.range(n_records).selectExpr(
                "sqrt(id) * (id % 7) AS x", "string(id % 3) AS label"
            )
            center_rows = [
                (k, cluster_id, first_center + cluster_id)
                for k in (2, 3, 5)
                for cluster_id in range(k)
            ]
            job = resumable_sweep.ResumableSweep(
                spark, f"{tmp_path}/{job_dir}", passes_per_save=2
            )
            initial_centers = table("k int, cluster int, x double", center_rows)
            return job.run(
                records,
                Features(("x",)),
                initial_centers,
                (2, 3, 5),
                convergence=convergence,
            )

        return run_sweep

    def test_resumes_only_unfinished_fits_from_checkpoint(self, sweep, monkeypatch):
        start_iterations = []
        original_fit_passes = resumable_sweep.fit_passes

        def spy_fit_passes(points, fits):
            start_iterations.append({fit.centers.k: fit.iterations for fit in fits})
            return original_fit_passes(points, fits)

        monkeypatch.setattr(resumable_sweep, "fit_passes", spy_fit_passes)
        for store in ("fits", "scores"):
            with stop_at_write(store, format_sequence_number(3)), pytest.raises(
                InjectedFailure
            ):
                sweep("stopped")
        resumed = sweep("stopped")
        rerun = sweep("stopped")
        assert start_iterations == [{2: 0, 3: 0, 5: 0}, {3: 2, 5: 2}]
        assert_same_rows(resumed, collect_rows(sweep("undisturbed")))
        assert_same_rows(rerun, collect_rows(resumed))

    def test_rejects_changed_records_initial_centers_or_settings(self, sweep):
        sweep("job")
        overrides = {
            "n_records": 301,
            "first_center": 0.5,
            "convergence": Convergence(4, 0),
        }
        for (name, value), reason in zip(
            overrides.items(), ["records", "starting centers", "convergence"]
        ):
            with pytest.raises(ValueError, match=f"other {reason}"):
                sweep("job", **{name: value})


def test_reloads_days_with_late_arriving_rows(
    spark, awkward, awkward_detector, tmp_path
):
    scores = ScoreTable(spark, str(tmp_path))
    upserts = PartitionStore(spark, f"{tmp_path}/upserts")
    partial_feed = awkward.feed.filter("arrived_at < timestamp_ntz'2025-03-12 12:00'")
    partial_verdicts = awkward.verdicts.filter(
        "day(decided_at) != 10 OR verdict_id % 2 = 0"
    )
    load_days(scores, partial_feed, partial_verdicts, awkward_detector)
    n_initial_upserts = len(upserts.names())
    actual = load_days(scores, awkward.feed, awkward.verdicts, awkward_detector)
    assert_matches_sql(actual, SCORES_WITH_VERDICTS, awkward.data_dir)
    assert [name[-2:] for name in upserts.names()[n_initial_upserts:]] == ["10", "12"]


def test_daily_upserts_recover_from_failures_and_are_idempotent(
    spark, awkward, awkward_detector, tmp_path
):
    scores = ScoreTable(spark, str(tmp_path))

    def load(**kwargs):
        return load_days(
            scores, awkward.feed, awkward.verdicts, awkward_detector, **kwargs
        )

    assert load(through=date(2025, 3, 1)).count() == 0
    with stop_at_write("upserts", "2025-03-08"), pytest.raises(InjectedFailure):
        load()
    assert max(scores.loaded_days()) == date(2025, 3, 7)
    load(through=date(2025, 3, 11))
    assert (tmp_path / "snapshots").exists()
    assert_matches_sql(load(), SCORES_WITH_VERDICTS, awkward.data_dir)
    assert_matches_sql(
        load(again=[date(2025, 3, 6)]), SCORES_WITH_VERDICTS, awkward.data_dir
    )


def test_each_feed_connection_is_scored_or_quarantined(
    spark, awkward, awkward_detector, tmp_path
):
    result = score_feed(awkward.feed, awkward_detector, f"{tmp_path}/scores")
    scored, quarantined = (df.select("conn_id") for df in result)
    assert (
        result.quarantined.filter("bad_features = ''").count()
        == 0
        < quarantined.count()
    )
    expected = Tables(awkward.data_dir).query("SELECT DISTINCT conn_id FROM conn_feed")
    assert_same_rows(scored.union(quarantined), [row.values() for row in expected])
