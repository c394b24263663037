"""Command-line interface. Cluster settings come from `spark-submit` or `spark-defaults.conf`."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roomtally.functions.fingerprint import FIELDS
from roomtally.functions.times import parse_duration
from roomtally.jobs.capture import run_capture_job
from roomtally.jobs.purge import IncompletePurgeError
from roomtally.jobs.training import run_training_job, score_file
from roomtally.jobs.window_store import WindowStore
from roomtally.ml.features import FEATURES, LABEL
from roomtally.ml.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from roomtally.operators.cleaning import RSSI_MAX, RSSI_MIN, CleaningRules
from roomtally.plans import catalog
from roomtally.sources import commits, files
from roomtally.sources.export import EXPORT, publish_csv
from roomtally.sources.tables import PROBE_SCHEMA, read_parquet
from roomtally.streaming import probes
from roomtally.streaming.ingest import CaptureIngest

_STREAMING_JOBS = {
    "clean": probes.CleanProbes,
    "room-features": probes.RoomFeatures,
    "closed-windows": probes.ClosedWindows,
    "visits": probes.DeviceVisits,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Invalid input is reported without a traceback."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("roomtally").getOrCreate()
    try:
        options.run(spark, options)
    except (IncompletePurgeError, FileNotFoundError, ValueError) as error:
        print(f"roomtally: {error}", file=sys.stderr)
        return 1
    return 0


def _run_capture(spark: SparkSession, options: Namespace) -> None:
    """Clean a folder of captures and write the CSV export, data profiles and window features."""
    rules = _build_cleaning_rules(spark, options)
    results = run_capture_job(
        spark, options.captures, options.output, rules, options.interval
    )
    print(
        f"The export is in {options.output}/{EXPORT}, and the other tables in {results.folder}"
    )


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate a linear model and a random forest, and save the forest."""
    results = run_training_job(
        spark,
        options.training_file,
        options.model_folder,
        options.features,
        options.target,
        options.id_column,
        ForestSettings(options.trees, options.max_depth),
    )
    results.report.orderBy("model", "split").show(truncate=False)


def _run_score(spark: SparkSession, options: Namespace) -> None:
    """Estimate occupancy for the rows of a file with a saved model."""
    score_file(
        spark, options.rows, options.model_folder, options.output, options.id_column
    )
    print(f"Estimates are in {commits.get_current_version_path(spark, options.output)}")


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Idempotently merge a Parquet batch of probes into the record and room window tables."""
    batch_df = read_parquet(spark, options.probes)
    store = WindowStore(
        spark,
        options.store,
        _build_cleaning_rules(spark, options),
        parse_duration(options.period),
    )
    store.merge(options.batch_name, batch_df)


def _run_purge(spark: SparkSession, options: Namespace) -> None:
    """Purge blocklisted addresses from the record and room window tables written by `merge`."""
    store = WindowStore(spark, files.require_exists(spark, options.store))
    try:
        _show_daily_report(store.purge(_read_addresses(spark, options.blocklist)))
    except IncompletePurgeError as error:
        _show_daily_report(error.report)
        raise


def _show_daily_report(report: DataFrame) -> None:
    report.orderBy("day").show(report.count())


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the records of each new capture file to a stored table, exactly once."""
    CaptureIngest(spark, options.output, options.captures).watch(options.every)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files of probes that appear in a folder."""
    input_path = files.literal(files.require_exists(spark, options.inbox))
    stream_df = spark.readStream.schema(PROBE_SCHEMA).parquet(input_path)
    job_args = _build_cleaning_rules(spark, options), parse_duration(options.period)
    job = _STREAMING_JOBS[options.job](spark, options.output, *job_args)
    job.start(stream_df, options.every).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables, and show or publish its result."""
    result_df = catalog()[options.name](spark, options.data_dir)
    if options.output and options.csv:
        publish_csv(result_df, options.output)
        print(f"The result is in {options.output}/{EXPORT}")
    elif options.output:
        commits.publish_table(result_df, options.output)
        print(
            f"The result is in {commits.get_current_version_path(spark, options.output)}"
        )
    else:
        result_df.show(truncate=False)


def _show_versions(spark: SparkSession, options: Namespace) -> None:
    """Print the current and superseded versions of an output or model folder."""
    print("current", commits.get_current_version_path(spark, options.folder))
    for path in commits.superseded(spark, options.folder):
        print("superseded", path)


def _read_addresses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(files.literal(files.require_exists(spark, path))).filter(
        "value <> ''"
    )


def _build_cleaning_rules(spark: SparkSession, options: Namespace) -> CleaningRules:
    blocklist = _read_addresses(spark, options.blocklist) if options.blocklist else ()
    return CleaningRules(
        blocklist,
        options.rssi_min,
        options.rssi_max,
        time_pattern=options.time_pattern,
        fingerprint_fields=options.fingerprint_fields,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "roomtally", description="Room occupancy from Wi-Fi captures."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    capture = add_command("capture", _run_capture, "captures", "output")
    capture.add_argument("--interval", default="10min", help="such as 5min or 1h")

    train = add_command("train", _run_train, "training_file", "model_folder")
    train.add_argument("--features", nargs="+", default=FEATURES)
    train.add_argument("--target", default=LABEL)
    train.add_argument(
        "--id-column", help="a unique integer column that fixes the split"
    )
    train.add_argument("--trees", type=int, default=DEFAULT_FOREST_SETTINGS.trees)
    train.add_argument(
        "--max-depth", type=int, default=DEFAULT_FOREST_SETTINGS.max_depth
    )

    score = add_command("score", _run_score, "rows", "model_folder", "output")
    score.add_argument(
        "--id-column", help="an integer column to keep beside the estimates"
    )

    merge = add_command("merge", _run_merge, "batch_name", "probes", "store")
    add_command("purge", _run_purge, "store", "blocklist")
    ingest = add_command("ingest", _run_ingest, "captures", "output")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("inbox")
    stream.add_argument("output")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a folder to publish the whole result in")
    query.add_argument(
        "--csv", action="store_true", help="publish CSV rather than Parquet"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in catalog().items()
    )

    add_command("versions", _show_versions, "folder")

    for subparser in (capture, merge, stream):
        subparser.add_argument(
            "--blocklist", help="a text file with one address per line"
        )
        subparser.add_argument("--rssi-min", type=float, default=RSSI_MIN)
        subparser.add_argument("--rssi-max", type=float, default=RSSI_MAX)
        subparser.add_argument(
            "--time-pattern", help="a Spark datetime pattern, if times are not ISO"
        )
        subparser.add_argument(
            "--fingerprint-fields", nargs="+", default=FIELDS, metavar="FIELD"
        )
    for subparser in (merge, stream):
        subparser.add_argument(
            "--period", default="1day", help="how new tables are divided, such as 1h"
        )
    for subparser in (ingest, stream):
        subparser.add_argument(
            "--every", help="keep watching, at an interval such as '1 minute'"
        )
    return parser
