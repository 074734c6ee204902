"""Command-line entry points, runnable with ``spark-submit`` or ``python -m tidewater``.

    preprocess   raw CSV (or Parquet, or a table of CSV lines) -> clean, quarantine, quality report
    ingest       incremental cleaning of files landed in a folder (restartable)
    count        filtered row count over a clean dataset
    show         filtered, sorted, projected listing
    stats        filtered grouped statistics
    run-report   benchmark run-log folders -> run table and group summary exports
    size-profile directory sizes of a storage folder, or of a listing table
    verify       audit of a cleaning job's output base against its quality report
    positions    each vessel's latest position, from files landed in a folder (restartable)
    trips, encounters, density, moves
                 vessel movements, from a clean dataset to a Parquet folder

The master, shuffle partitions and other settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.encounters import MAX_DISTANCE_M, MAX_TIME_MS, vessel_encounters
from tidewater.operators.filters import PositionFilters, split_list
from tidewater.operators.runs import run_summary
from tidewater.operators.storage import dataset_profiles, directory_profile
from tidewater.operators.tracks import MAX_GAP_MS, MAX_SPEED_KNOTS, implausible_moves, vessel_trips
from tidewater.operators.traffic import traffic_density
from tidewater.plans.analytics import count_job, show_job, stats_job
from tidewater.plans.audit import verify_outputs
from tidewater.plans.preprocess import preprocess
from tidewater.plans.run_report import run_report
from tidewater.sources.positions import (
    DEFAULT_EXCLUDE_REGEX,
    csv_lines_to_reports,
    read_position_csv,
    read_position_table,
)
from tidewater.sources.listing import read_storage_listing
from tidewater.sources.runlogs import read_run_iterations, read_run_metadata, read_run_summaries
from tidewater.sources.sinks import read_clean
from tidewater.streaming.ingest import ingest_landed_files
from tidewater.streaming.positions import track_latest_positions


def _add_input(parser: argparse.ArgumentParser, help_text: str) -> None:
    """``--input`` after the command; the same option before it also works."""
    parser.add_argument("--input", default=argparse.SUPPRESS, help=help_text)


def _add_filters(parser: argparse.ArgumentParser) -> None:
    _add_input(parser, "Clean dataset folder")
    parser.add_argument("--vessel-id", default="", help="Exact vessel id; empty means no filter")
    parser.add_argument("--from-ts", type=int, help="Inclusive lower bound on timestamp (epoch ms)")
    parser.add_argument("--to-ts", type=int, help="Inclusive upper bound on timestamp (epoch ms)")
    parser.add_argument("--year", type=int)
    parser.add_argument("--month", type=int)
    parser.add_argument("--min-speed", type=float)
    parser.add_argument("--max-speed", type=float)
    parser.add_argument("--where", action="append", default=[], help="Spark SQL predicate; repeatable")


def _filters(args: argparse.Namespace) -> PositionFilters:
    return PositionFilters(
        vessel_id=args.vessel_id or None,
        from_ts=args.from_ts,
        to_ts=args.to_ts,
        year=args.year,
        month=args.month,
        min_speed=args.min_speed,
        max_speed=args.max_speed,
        where=tuple(args.where),
    )


#: Commands that turn a clean dataset into a new one.
MOVEMENTS = {
    "trips": "Tracks split at long silences",
    "encounters": "Pairs of vessels that came close to each other",
    "density": "Reports and vessels per month and map cell",
    "moves": "Successive positions too far apart for the time between them",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", default=None, help="Input path (may also follow the command)")
    parser.add_argument("--master", default=None, help="Spark master, when not given to spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    parser.add_argument("--app-name", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    pre = sub.add_parser("preprocess", help="Clean raw position reports")
    _add_input(pre, "CSV path or glob, or a Parquet path")
    pre.add_argument("--input-format", choices=["csv", "parquet", "csv-lines"], default="csv")
    pre.add_argument("--output-base", required=True)
    pre.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "ignore", "error"])
    pre.add_argument("--exclude-file-regex", default=DEFAULT_EXCLUDE_REGEX, help="Empty disables")

    ing = sub.add_parser("ingest", help="Clean files landed since the last run")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--landing-format", choices=["csv", "parquet"], default="csv")
    ing.add_argument("--output-base", required=True)
    ing.add_argument("--checkpoint", required=True, help="Durable folder for the ingest state")
    ing.add_argument("--exclude-file-regex", default=DEFAULT_EXCLUDE_REGEX)

    count = sub.add_parser("count", help="Filtered count")
    _add_filters(count)

    show = sub.add_parser("show", help="Filtered listing")
    _add_filters(show)
    show.add_argument("--select", default="timestamp,vessel_id,lon,lat,speed,year,month")
    show.add_argument("--sort-by", default=None)
    show.add_argument("--sort-desc", action="store_true")
    show.add_argument("--limit", type=int, default=20)

    stats = sub.add_parser("stats", help="Filtered grouped statistics")
    _add_filters(stats)
    stats.add_argument("--group-by", default="")
    stats.add_argument("--metrics", default="speed")
    stats.add_argument("--order-by", default=None)
    stats.add_argument("--order-desc", action="store_true")
    stats.add_argument("--limit", type=int, default=50)

    rep = sub.add_parser("run-report", help="Summarise benchmark run logs")
    rep.add_argument("--runs-dir", required=True)
    rep.add_argument("--output-root", required=True)
    rep.add_argument("--latest-only", action="store_true")
    rep.add_argument(
        "--summaries-from",
        choices=["summary", "results"],
        default="summary",
        help="Read each run's summary.json, or rebuild it from results.json",
    )

    prof = sub.add_parser("size-profile", help="Directory sizes below a storage folder")
    prof.add_argument("--root", help="Folder to list")
    prof.add_argument("--listing", help="Parquet table (path, is_dir, length) instead of a folder")
    prof.add_argument("--dataset", action="append", default=[], help="Only this dataset path; repeatable")

    verify = sub.add_parser("verify", help="Audit an output base; changes nothing")
    verify.add_argument("--output-base", required=True)

    latest = sub.add_parser("positions", help="Latest position of every vessel")
    latest.add_argument("--landing", required=True)
    latest.add_argument("--landing-format", choices=["csv", "parquet"], default="csv")
    latest.add_argument("--output", required=True, help="Folder that holds the fleet's positions")
    latest.add_argument("--checkpoint", required=True, help="Durable folder for the job's state")
    latest.add_argument("--as-of", type=int, help="Leave out later reports (epoch ms)")

    for name, text in MOVEMENTS.items():
        job = sub.add_parser(name, help=text)
        _add_input(job, "Clean dataset folder")
        job.add_argument("--output", required=True, help="Parquet folder to write")
        if name == "trips":
            job.add_argument("--max-gap-ms", type=int, default=MAX_GAP_MS, help="Longest silence within a trip")
        elif name == "encounters":
            job.add_argument("--max-time-ms", type=int, default=MAX_TIME_MS)
            job.add_argument("--max-distance-m", type=float, default=MAX_DISTANCE_M)
        elif name == "moves":
            job.add_argument("--max-speed", type=float, default=MAX_SPEED_KNOTS, help="Fastest plausible move in knots")
    return parser


def _movements(clean: DataFrame, args: argparse.Namespace) -> DataFrame:
    if args.command == "trips":
        return vessel_trips(clean, args.max_gap_ms)
    if args.command == "encounters":
        return vessel_encounters(clean, args.max_time_ms, args.max_distance_m)
    if args.command == "moves":
        return implausible_moves(clean, args.max_speed)
    return traffic_density(clean)


def _raw_input(spark: SparkSession, args: argparse.Namespace):
    if args.input_format == "csv":
        return read_position_csv(spark, args.input, args.exclude_file_regex)
    if args.input_format == "parquet":
        return read_position_table(spark, args.input)
    return csv_lines_to_reports(spark.read.parquet(args.input))


def _session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(args.app_name or f"tidewater-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    return builder.getOrCreate()


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Any Parquet dataset with its own columns; the clean schema where the folder holds no data yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_clean(spark, path)


def show_all(df: DataFrame) -> None:
    """Print every row of a report."""
    df.show(max(1, df.count()), truncate=False)


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command in ("preprocess", "count", "show", "stats", *MOVEMENTS) and not args.input:
        parser.error(f"{args.command} needs --input")
    spark = spark or _session(args)
    if args.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    if args.command == "preprocess":
        result = preprocess(spark, _raw_input(spark, args), args.output_base, args.mode, args.exclude_file_regex)
        print(f"Total records: {result.total}")
        print(f"Clean records: {result.clean}")
        print(f"Quarantine records: {result.quarantine}")
    elif args.command == "ingest":
        summary = ingest_landed_files(
            spark,
            args.landing,
            args.output_base,
            args.checkpoint,
            source_format=args.landing_format,
            source_column=None if args.landing_format == "csv" else "source_file",
            exclude_file_regex=args.exclude_file_regex,
        )
        summary.show(truncate=False)
    elif args.command == "count":
        print(count_job(read_dataset(spark, args.input), _filters(args)).first()["records"])
    elif args.command == "show":
        df = show_job(
            read_dataset(spark, args.input),
            _filters(args),
            split_list(args.select),
            args.sort_by,
            args.sort_desc,
            args.limit,
        )
        df.show(args.limit, truncate=False)
    elif args.command == "stats":
        df = stats_job(
            read_dataset(spark, args.input),
            _filters(args),
            args.group_by,
            args.metrics,
            args.order_by,
            args.order_desc,
            args.limit,
        )
        df.show(args.limit, truncate=False)
    elif args.command == "run-report":
        if args.summaries_from == "summary":
            summaries = read_run_summaries(spark, args.runs_dir)
        else:
            summaries = run_summary(read_run_iterations(spark, args.runs_dir))
        report = run_report(
            summaries,
            read_run_metadata(spark, args.runs_dir),
            args.output_root,
            latest_only=args.latest_only,
        )
        print(f"Runs found: {report.runs_found}")
        print(f"Runs included: {report.runs_included}")
        print(f"Report folder: {report.export.folder}")
        show_all(report.groups)
    elif args.command == "size-profile":
        listing = spark.read.parquet(args.listing) if args.listing else read_storage_listing(spark, args.root)
        profile = dataset_profiles(listing, args.dataset) if args.dataset else directory_profile(listing)
        show_all(profile.orderBy("path"))
    elif args.command == "verify":
        checks = verify_outputs(spark, args.output_base)
        show_all(checks)
        return int(checks.filter("NOT passed").count() > 0)
    elif args.command == "positions":
        fleet = track_latest_positions(
            spark,
            args.landing,
            args.output,
            args.checkpoint,
            as_of=args.as_of,
            source_format=args.landing_format,
            source_column=None if args.landing_format == "csv" else "source_file",
        )
        print(f"Vessels: {fleet.count()}")
    elif args.command in MOVEMENTS:
        _movements(read_clean(spark, args.input), args).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(run())
