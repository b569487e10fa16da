"""Flight-hour accounting and table-ready notifications: run the jobs and look at what they store."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tachbook.functions.objects import COMPLETION_MESSAGE, FINALIZED
from tachbook.jobs import JOBS, JOBS_BY_CATEGORY, get_doc_summary
from tachbook.operators.notifications import Route
from tachbook.outputs import BROKER_ATTEMPTS, OUTPUTS
from tachbook.plans.batch_job import StatusJob, publish_and_announce, run_status_job
from tachbook.plans.events import replay_events
from tachbook.schemas import FLIGHTS
from tachbook.session import build_session
from tachbook.sinks.messages import MessageSink
from tachbook.sinks.publish import STAGING_OPTION
from tachbook.sinks.tables import StoredTable
from tachbook.sources.csv import stream_csv
from tachbook.sources.events import read_archive, stream_deliveries, stream_event_lines
from tachbook.streaming.flights import start_flight_ingest
from tachbook.streaming.notifier import (
    start_broker_notifier,
    start_notifier,
    get_unacknowledged_messages,
)
from tachbook.workspace import scratch_space

_EVERY_HELP = "keep polling, e.g. '10 seconds'; default: end when idle"
_BROKER_HELP = "module:function that makes a broker client"
_TOPIC_HELP = "where the broker is to publish"
_SAVE_HELP = "write all rows to this new Parquet folder instead of showing some"

# Maps each supported job parameter to its CLI flag and add_argument kwargs.
_JOB_OPTIONS = {
    "out_dir": ("--out-dir", {"help": "where the job keeps its tables between runs"}),
    "every": ("--every", {"help": _EVERY_HELP}),
    "route": (
        "--bucket",
        {"type": partial(Route, FINALIZED), "help": "the watched bucket"},
    ),
    "as_of": ("--as-of", {"type": date.fromisoformat, "help": "the report date"}),
    "first_day": (
        "--first-day",
        {"type": date.fromisoformat, "help": "start of the period"},
    ),
    "last_day": (
        "--last-day",
        {"type": date.fromisoformat, "help": "end of the period"},
    ),
    "days": (
        "--days",
        {"type": date.fromisoformat, "nargs": "+", "help": "only these days"},
    ),
    "months": (
        "--months",
        {"type": date.fromisoformat, "nargs": "+", "help": "only these days' months"},
    ),
    "connect": ("--broker", {"type": pkgutil.resolve_name, "help": _BROKER_HELP}),
    "topic": ("--topic", {"help": _TOPIC_HELP}),
    "min_score": ("--min-score", {"type": float, "help": "leave out lower scores"}),
    "seed": ("--seed", {"type": int, "help": "decides what is drawn at random"}),
    "show_stages": (
        "--show-stages",
        {"action": "store_true", "help": "print the earlier stages too"},
    ),
}


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(f"tachbook {args.command}")


def _save_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _update_status(args: argparse.Namespace) -> None:
    job = StatusJob(
        args.aircraft_path,
        args.flights_path,
        args.staging_root,
        args.catalog,
        args.dataset,
        args.table,
        marker_root=args.marker_root,
        connector=args.connector,
        options=dict(args.option),
        staging_option=args.staging_option,
    )
    if args.announce:
        for message in publish_and_announce(
            _get_spark(args), job, args.announce
        ).collect():
            print(message.value.decode())
    else:
        print(json.dumps(asdict(run_status_job(_get_spark(args), job, args.preview))))


def _ingest(args: argparse.Namespace) -> None:
    records = stream_csv(_get_spark(args), args.source, FLIGHTS)
    start_flight_ingest(records, args.out_dir, args.every).query.awaitTermination()


def _notify(args: argparse.Namespace) -> None:
    read_stream = stream_deliveries if args.format == "parquet" else stream_event_lines
    spark = _get_spark(args)
    deliveries = read_stream(spark, args.source)
    options = {
        "route": Route(args.event_type, args.bucket),
        "template": args.template,
        "every": args.every,
    }
    if not args.broker:
        start_notifier(deliveries, args.sink, **options).query.awaitTermination()
        return
    start_broker_notifier(
        deliveries, args.sink, args.broker, args.topic, **options
    ).query.awaitTermination()
    if unacked_count := get_unacknowledged_messages(
        BROKER_ATTEMPTS.at(spark, args.sink)
    ).count():
        raise SystemExit(
            f"{unacked_count} messages for {args.topic} are not acknowledged; run again to resend them"
        )


def _replay(args: argparse.Namespace) -> None:
    route = Route(args.event_type, args.bucket)
    spark = _get_spark(args)
    events = read_archive(spark, args.source)
    sink = MessageSink(spark, args.sink)
    replay_events(events, sink, args.start, args.end, route, args.template)


def _get_job_options(job_name: str) -> list[str]:
    return [
        name
        for name in inspect.signature(JOBS[job_name]).parameters
        if name in _JOB_OPTIONS
    ]


def _run(args: argparse.Namespace) -> None:
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    unsupported_flags = [
        _JOB_OPTIONS[name][0]
        for name in options
        if name not in _get_job_options(args.job)
    ]
    if unsupported_flags:
        raise SystemExit(f"{args.job} takes no {' or '.join(unsupported_flags)}")
    parameters = inspect.signature(JOBS[args.job]).parameters
    required = [
        name
        for name in _get_job_options(args.job)
        if parameters[name].default is inspect.Parameter.empty
    ]
    if missing_flags := [
        _JOB_OPTIONS[name][0] for name in required if name not in options
    ]:
        raise SystemExit(f"{args.job} needs {' and '.join(missing_flags)}")
    spark = _get_spark(args)
    with scratch_space(spark):
        _save_or_show(JOBS[args.job](spark, args.data_dir, **options), args.save)


def _show(args: argparse.Namespace) -> None:
    _save_or_show(
        OUTPUTS[args.table].at(_get_spark(args), args.out_dir).read(), args.save
    )


def _superseded(args: argparse.Namespace) -> None:
    for output in OUTPUTS.values():
        table = output.at(_get_spark(args), args.out_dir)
        if isinstance(table, StoredTable):
            for folder in table.superseded():
                print(folder)


def _list(args: argparse.Namespace) -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(
            category,
            *(f"  {job.__name__}: {get_doc_summary(job)}" for job in jobs),
            sep="\n",
            end="\n\n",
        )
    print(
        "Stored tables.",
        *(f"  {name}: {output.holds}" for name, output in OUTPUTS.items()),
        sep="\n",
    )


def _describe(args: argparse.Namespace) -> None:
    flags = [_JOB_OPTIONS[name][0] for name in _get_job_options(args.job)]
    print(inspect.getdoc(JOBS[args.job]).replace("``", ""), end="\n\n")
    print("Options:", *flags, "--save")


def _add_notifier_arguments(subparser: argparse.ArgumentParser, source: str) -> None:
    subparser.add_argument("source", help=source)
    subparser.add_argument("sink", help="folder that takes the messages")
    subparser.add_argument("--bucket", required=True, help="the bucket to watch")
    subparser.add_argument("--event-type", default=FINALIZED)
    subparser.add_argument(
        "--template", default=COMPLETION_MESSAGE, help="text with {table} in it"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tachbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    update = add_command(
        "update-status", _update_status, "publish the status from two CSV inputs"
    )
    update.add_argument(
        "aircraft_path", help="CSV file, folder or pattern of the snapshot"
    )
    update.add_argument(
        "flights_path", help="CSV file, folder or pattern of the flight log"
    )
    update.add_argument(
        "staging_root", help="folder or bucket URI that takes the table's files"
    )
    for name in ("catalog", "dataset", "table"):
        update.add_argument(name, help=f"the target's {name} name")
    update.add_argument(
        "--marker-root", help="where the marker goes; default: the staging root"
    )
    update.add_argument(
        "--connector", help="Spark data source that writes to an outside warehouse"
    )
    update.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    update.add_argument(
        "--staging-option", default=STAGING_OPTION, help="takes the staging root"
    )
    mode_group = update.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--preview", action="store_true", help="print some rows of every stage"
    )
    mode_group.add_argument(
        "--announce",
        metavar="DIR",
        help="then run the notifier here, for want of events",
    )

    ingest = add_command(
        "ingest", _ingest, "take in flight CSV files as they arrive, each record once"
    )
    ingest.add_argument("source", help="folder or pattern in which the files arrive")
    ingest.add_argument("out_dir")
    ingest.add_argument("--every", help=_EVERY_HELP)

    notify = add_command(
        "notify", _notify, "announce the completion markers in an event stream"
    )
    _add_notifier_arguments(notify, source="folder in which the events arrive")
    notify.add_argument("--format", choices=("json", "parquet"), default="json")
    notify.add_argument("--broker", type=pkgutil.resolve_name, help=_BROKER_HELP)
    notify.add_argument("--topic", help=_TOPIC_HELP)
    notify.add_argument("--every", help=_EVERY_HELP)

    replay = add_command(
        "replay", _replay, "announce archived events again after an outage"
    )
    _add_notifier_arguments(replay, source="Parquet archive of events")
    replay.add_argument("--start", type=datetime.fromisoformat, help="UTC, inclusive")
    replay.add_argument("--end", type=datetime.fromisoformat, help="UTC, exclusive")

    run = add_command("run", _run, "run a job on a folder of the input tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    for name, (flag, kwargs) in _JOB_OPTIONS.items():
        run.add_argument(flag, dest=name, default=argparse.SUPPRESS, **kwargs)
    run.add_argument("--save", help=_SAVE_HELP)

    show = add_command("show", _show, "read a table that a job has stored")
    show.add_argument("table", choices=OUTPUTS, metavar="table")
    show.add_argument("out_dir")
    show.add_argument("--save", help=_SAVE_HELP)

    superseded = add_command(
        "superseded",
        _superseded,
        "name the folders that no stored table needs any more",
    )
    superseded.add_argument("out_dir")

    add_command("list", _list, "name the jobs and the tables that they store")
    describe = add_command(
        "describe", _describe, "tell a job's rules, columns and options"
    )
    describe.add_argument("job", choices=JOBS, metavar="job")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tachbook").setLevel(logging.INFO)
    args.action(args)
