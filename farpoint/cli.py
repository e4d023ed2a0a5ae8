"""Cluster large tables with Spark and find the rows that fit no cluster."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farpoint.jobs.captures import CaptureTable
from farpoint.jobs.detection import detect_in_captures
from farpoint.jobs.study import StudySettings, run_study
from farpoint.operators.detector import DEFAULT_K, DEFAULT_RANK, Detector, fit_detector
from farpoint.operators.features import Features
from farpoint.operators.sampling import DEFAULT_SEED
from farpoint.operators.seeding import INIT_MODES, PARALLEL
from farpoint.plans import (
    anomalies,
    captures,
    clusters,
    features,
    feed,
    fitting,
    plots,
    streams,
    sweeps,
)
from farpoint.session import build_session
from farpoint.sources.capture_csv import (
    CONNECTION_CSV_SCHEMA,
    Layout,
    infer_csv_schema,
    read_lines,
    stream_lines,
)
from farpoint.sources.storage import require_empty
from farpoint.sources.tables import create_file_stream_reader
from farpoint.streaming.alerts import AnomalyAlerts
from farpoint.streaming.ingest import CaptureIngest


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in `farpoint.plans`, keyed by name."""
    return {
        name: query
        for module in (
            captures,
            features,
            fitting,
            sweeps,
            clusters,
            anomalies,
            feed,
            plots,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }


def _resolve_layout(spark: SparkSession, captures: str, columns: list[str]) -> Layout:
    """Build a schema from `columns`, or use the connection schema. Types not given as `name:type` are inferred."""
    if not columns:
        return CONNECTION_CSV_SCHEMA
    names, _, dtypes = zip(*(spec.partition(":") for spec in columns))
    inferred = (
        {}
        if all(dtypes)
        else infer_csv_schema(read_lines(spark, captures), names, quotes=True).types
    )
    return Layout(
        {name: dtype or inferred[name] for name, dtype in zip(names, dtypes)},
        non_finite=True,
        quotes=True,
    )


def load(spark: SparkSession, captures: str, table: str, columns: list[str]) -> None:
    """Add new and changed CSV files to a typed table, quarantining malformed lines."""
    loaded = CaptureTable(spark, table).load(
        read_lines(spark, captures), _resolve_layout(spark, captures, columns)
    )
    print(
        f"{loaded.records().count()} records and {loaded.rejected().count()} rejected lines in {table}"
    )


def detect(
    spark: SparkSession,
    captures: str,
    output: str,
    columns: list[str],
    label: str,
    exclude: list[str],
    k: int,
    rank: int,
    seed: int,
) -> None:
    """Fit a detector on CSV files, and write it with the anomalous records."""
    schema = _resolve_layout(spark, captures, columns)
    excluded_cols = [*exclude, *schema.types.keys() & {label}]
    detection = detect_in_captures(
        read_lines(spark, captures), output, k, rank, seed, schema, excluded_cols
    )
    print(
        f"{detection.anomalies.count()} anomalies at or beyond {detection.detector.threshold:.6g} in {output}/anomalies; "
        f"{detection.n_unusable} incomplete records were skipped"
    )


def study(
    spark: SparkSession,
    captures: str,
    output: str,
    columns: list[str],
    label: str,
    exclude: list[str],
    k: int,
    rank: int,
    seed: int,
) -> None:
    """Run every step on CSV files: labels, sweeps over k, reports, anomalies and plot data."""
    settings = StudySettings(
        _resolve_layout(spark, captures, columns),
        label,
        tuple(exclude),
        chosen_k=k,
        rank=rank,
        seed=seed,
    )
    summary_df = run_study(read_lines(spark, captures), output, settings=settings)
    summary_df.show(summary_df.count(), truncate=False)


def train(
    spark: SparkSession,
    table: str,
    detector: str,
    exclude: list[str],
    k: int,
    rank: int,
    seed: int,
    init_mode: str,
) -> None:
    """Fit a detector on any Parquet table and save it. Text columns are categorical, the others numeric."""
    require_empty(spark, detector)
    train_df = spark.read.parquet(table)
    feature_spec = Features.from_schema(train_df.schema, exclude)
    fitted_detector = fit_detector(
        train_df, feature_spec, k, rank, seed=seed, init_mode=init_mode
    )
    fitted_detector.save(spark, detector)
    print(
        f"{fitted_detector.model.k} clusters and the threshold {fitted_detector.threshold:.6g} in {detector}"
    )


def score(spark: SparkSession, detector: str, table: str, output: str) -> None:
    """Score a Parquet table with a saved detector, quarantining the rows that cannot be scored."""
    require_empty(spark, output)
    saved_detector = Detector.load(spark, detector)
    scored_df = saved_detector.score_or_set_aside(spark.read.parquet(table)).drop(
        "unusable"
    )
    scored_df.write.mode("append").partitionBy("quarantined").parquet(output)
    print(
        f"scores in {output}/quarantined=false and rows that cannot be scored in {output}/quarantined=true"
    )


def ingest(
    spark: SparkSession,
    captures: str,
    state: str,
    columns: list[str],
    interval: str | None,
) -> None:
    """Follow a folder of CSV files and append their lines to a typed table."""
    CaptureIngest(spark, state, _resolve_layout(spark, captures, columns)).run(
        stream_lines(spark, captures), interval
    )
    print(f"typed and rejected lines in {state}/captures")


def watch(
    spark: SparkSession, detector: str, feed: str, state: str, interval: str | None
) -> None:
    """Follow a folder of Parquet files with new connections and store one alert per anomaly."""
    stream_df = (
        create_file_stream_reader(spark)
        .schema(spark.read.parquet(feed).schema)
        .parquet(feed)
    )
    job = AnomalyAlerts(spark, state, Detector.load(spark, detector)).run(
        stream_df, interval
    )
    print(f"{job.alerts().count()} alerts in {state}/alerts")


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    folder: str | None,
    write_to: str | None,
) -> None:
    """Run a ready-made query on a folder of tables, and show its first rows or write them all."""
    query_fn = get_builtin_queries()[name]
    if folder and "folder" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{name} stores nothing, so it takes no folder")
    result_df = (
        query_fn(spark, data_dir, folder=folder)
        if folder
        else query_fn(spark, data_dir)
    )
    if write_to:
        result_df.write.parquet(write_to)
    else:
        result_df.show()


def _path_argument(description: str) -> dict:
    return {"help": description, "type": lambda path: path.rstrip("/")}


# argparse settings, keyed by command parameter name. Entries with a default are options; the rest are positional.
_ARGUMENTS = {
    "captures": _path_argument("headerless CSV files: a file, a folder or a pattern"),
    "table": _path_argument("a Parquet table"),
    "feed": _path_argument("a folder to which Parquet files of connections are added"),
    "detector": _path_argument("the folder of a saved detector"),
    "output": _path_argument("a new or empty folder"),
    "state": _path_argument(
        "the folder for checkpoints and results; name it again to continue"
    ),
    "data_dir": _path_argument("a folder of <table>.parquet files or folders"),
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(get_builtin_queries()),
        "metavar": "name",
    },
    "k": {
        "help": "the number of clusters (%(default)s)",
        "type": int,
        "default": DEFAULT_K,
    },
    "rank": {
        "help": "which largest distance is the threshold (%(default)s)",
        "type": int,
        "default": DEFAULT_RANK,
    },
    "seed": {
        "help": "the seed of all random choices (%(default)s)",
        "type": int,
        "default": DEFAULT_SEED,
    },
    "init_mode": {
        "help": "how a fit starts (%(default)s)",
        "choices": INIT_MODES,
        "default": PARALLEL,
    },
    "columns": {
        "help": "the fields of a line as name or name:type, if they are not those of a connection record",
        "nargs": "+",
        "default": [],
    },
    "label": {
        "help": "the field with known labels, if there is one (%(default)s)",
        "default": "label",
    },
    "folder": {
        "help": "where the query stores its tables; name it again to continue a job",
        "default": None,
    },
    "exclude": {
        "help": "columns that are no features, such as keys and labels",
        "nargs": "+",
        "default": [],
    },
    "interval": {
        "help": "keep running, with a batch this often, such as '30 seconds'",
        "default": None,
    },
    "write_to": {"help": "a new folder for the result as Parquet", "default": None},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farpoint", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (load, detect, study, train, score, ingest, watch, query):
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            flag = (
                f"--{name.replace('_', '-')}" if "default" in _ARGUMENTS[name] else name
            )
            subparser.add_argument(flag, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("farpoint").setLevel(logging.INFO)
    command = args.pop("command")
    master = args.pop("master")
    try:
        command(build_session(master), **args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(1, f"farpoint: {exc}\n")
