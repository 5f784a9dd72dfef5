"""Run windowed aggregations on a table, file stream or synthetic load, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import signal
import textwrap
import time
from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tideline.columns import WINDOW_END, WINDOW_START
from tideline.functions.aggregates import BUILT_IN_AGGREGATES
from tideline.jobs import get_job_catalog
from tideline.plans.query import WindowedQuery
from tideline.plans.run import WindowedRun, run_to_folder
from tideline.plans.settings import WINDOW_KINDS, JobSettings
from tideline.runtime.session import build_session
from tideline.sources.events import to_events
from tideline.sources.synthetic import Disorder, Load
from tideline.streaming.lossless import run_for, start_windowed


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def _run(options: argparse.Namespace) -> None:
    query = _build_query(options)
    events_df = _events(_read(build_session().read, options.schema, options), options)
    _report(run_to_folder(query, events_df, options.output), options.show)


def _cmd_watch(options: argparse.Namespace) -> None:
    query = _build_query(options)
    spark = build_session()
    schema = options.schema or _read(spark.read, None, options).schema
    events_df = _events(_read(spark.readStream, schema, options), options)
    start_windowed(
        events_df, query, options.output, not options.follow
    ).awaitTermination()
    run = WindowedRun(spark, query, options.output)
    if options.flush:
        run.flush()
    _report(run, options.show)


def _cmd_generate(options: argparse.Namespace) -> None:
    load, disorder = _build_load_config(options)
    disorder.apply(load.table(build_session(), options.events)).write.parquet(
        options.output
    )


def _cmd_live(options: argparse.Namespace) -> None:
    settings = JobSettings.from_mapping(vars(options))
    load, disorder = _build_load_config(options)
    stream_df = disorder.apply(load.stream(build_session(), options.duration_s))
    query = settings.query(["zone_key"], "fare")
    cancelled = Event()
    previous_handler = signal.signal(signal.SIGINT, lambda *_: cancelled.set())
    try:
        run = run_for(stream_df, query, options.output, options.duration_s, cancelled)
    finally:
        signal.signal(signal.SIGINT, previous_handler)
    _report(run, options.show)


def _cmd_job(options: argparse.Namespace) -> None:
    get_job_catalog()[options.name](build_session(), options.data_dir).write.parquet(
        options.output
    )


def _cmd_jobs(options: argparse.Namespace) -> None:
    for name, job in get_job_catalog().items():
        print(name, textwrap.indent(inspect.getdoc(job), "    "), sep="\n", end="\n\n")


def _build_query(options: argparse.Namespace) -> WindowedQuery:
    settings = JobSettings.from_mapping(vars(options))
    # Column expressions need a SparkSession. Start it after validation so invalid settings fail fast.
    build_session()
    return settings.query(
        options.key, options.value, watermarked=options.seq is not None
    )


def _read(
    reader: DataFrameReader | DataStreamReader,
    schema: StructType | str | None,
    options: argparse.Namespace,
) -> DataFrame:
    return reader.load(
        options.input, options.format, schema, header=True, inferSchema=True
    )


def _events(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    return to_events(df, options.key, options.value, options.time, options.seq)


def _build_load_config(options: argparse.Namespace) -> tuple[Load, Disorder]:
    start_ms = time.time_ns() // 10**6 if options.start_ms is None else options.start_ms
    return (
        Load(start_ms, options.events_per_second, seed=options.seed),
        Disorder(
            options.late_fraction,
            options.max_lateness_ms,
            options.jitter_ms,
            options.seed,
        ),
    )


def _report(run: WindowedRun, max_rows: int) -> None:
    summary = run.summary()
    if summary.n_windows and max_rows:
        run.windows().orderBy(*run.query.keys, WINDOW_START, WINDOW_END).show(
            max_rows, truncate=False
        )
    print(
        f"{summary.n_windows} windows published, {summary.n_late} late rows in the side output, "
        f"{summary.n_untimed} rows without a time"
    )


def _build_parser() -> argparse.ArgumentParser:
    window_parser = argparse.ArgumentParser(add_help=False)
    add = window_parser.add_argument
    add(
        "--window-kind",
        choices=WINDOW_KINDS,
        default=JobSettings.window_kind,
        help="window shape",
    )
    add(
        "--agg-name",
        choices=list(BUILT_IN_AGGREGATES),
        default=JobSettings.agg_name,
        help="aggregate",
    )
    add(
        "--size-ms",
        type=int,
        default=JobSettings.size_ms,
        help="tumbling or sliding length",
    )
    add(
        "--slide-ms",
        type=int,
        default=JobSettings.slide_ms,
        help="step between sliding windows",
    )
    add(
        "--gap-ms",
        type=int,
        default=JobSettings.gap_ms,
        help="pause that ends a session",
    )
    add(
        "--lateness-ms",
        type=int,
        default=JobSettings.lateness_ms,
        help="watermark hold-back",
    )
    add("--show", type=int, default=20, help="how many of the written windows to print")

    input_parser = argparse.ArgumentParser(add_help=False)
    add = input_parser.add_argument
    add("input", help="file or folder to read")
    add("--format", default="parquet", help="any format that Spark reads")
    add("--schema", help="the input's columns as DDL, instead of inferring them")
    add("--key", nargs="+", default=["zone_key"], help="grouping columns")
    add("--value", default="fare", help="column to aggregate")
    add(
        "--time",
        default="event_ms",
        help="event time, as a timestamp or Unix milliseconds",
    )
    add(
        "--seq",
        help="arrival order; without it there is no watermark and nothing is late",
    )

    generator_parser = argparse.ArgumentParser(add_help=False)
    add = generator_parser.add_argument
    add(
        "--events-per-second",
        type=int,
        default=Load.events_per_second,
        help="event rate",
    )
    add(
        "--late-fraction",
        type=float,
        default=Disorder.late_fraction,
        help="share of stragglers",
    )
    add(
        "--max-lateness-ms",
        type=int,
        default=Disorder.max_lateness_ms,
        help="their longest delay",
    )
    add(
        "--jitter-ms",
        type=int,
        default=Disorder.jitter_ms,
        help="wobble of the other events",
    )
    add("--start-ms", type=int, help="time of the first event, instead of now")
    add("--seed", type=int, default=Load.seed, help="equal seeds give equal events")

    parser = argparse.ArgumentParser(prog="tideline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ):
        formatter = argparse.ArgumentDefaultsHelpFormatter
        subparser = subparsers.add_parser(
            name, help=help_text, parents=parents, formatter_class=formatter
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("--output", required=True, help="folder to write to")
        return subparser.add_argument

    add_command("run", _run, "window a stored table", input_parser, window_parser)

    add = add_command(
        "watch",
        _cmd_watch,
        "window the new files of a folder",
        input_parser,
        window_parser,
    )
    add(
        "--follow",
        action="store_true",
        help="keep waiting for files instead of stopping",
    )
    add(
        "--flush",
        action="store_true",
        help="no more files will come: publish open windows",
    )

    add = add_command(
        "generate", _cmd_generate, "write a table of generated events", generator_parser
    )
    add("--events", type=int, required=True, help="how many")

    add = add_command(
        "live",
        _cmd_live,
        "window a generated stream for a time",
        window_parser,
        generator_parser,
    )
    add(
        "--duration-s",
        type=float,
        default=3.0,
        help="how long to run; Ctrl-C ends it early",
    )

    add = add_command("job", _cmd_job, "write the result of a ready-made job")
    add(
        "name",
        choices=sorted(get_job_catalog()),
        metavar="name",
        help="as listed by the jobs command",
    )
    add("data_dir", help="folder with the tables, each as <name>.parquet")

    subparsers.add_parser("jobs", help="describe the ready-made jobs").set_defaults(
        command=_cmd_jobs
    )
    return parser
