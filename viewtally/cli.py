"""Command-line interface, run as ``python -m viewtally <command>`` or through ``spark-submit``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from viewtally.catalog import JOBS, get_job_description
from viewtally.config import CountSettings, OutputFolders
from viewtally.options import add_options, kwargs_from_args
from viewtally.plans.counts.backfill import DailyCountTable
from viewtally.plans.counts.reload import reload_views
from viewtally.plans.ingest.delivery import deliver_views
from viewtally.session import build_session
from viewtally.sources.broker import SECURITY_PROTOCOLS, Topic
from viewtally.sources.groups import ConsumerGroup
from viewtally.sources.registry import Registry
from viewtally.sources.tables import read_table
from viewtally.streaming.counting.collector import collect_outputs
from viewtally.streaming.counting.live import live_count_job
from viewtally.streaming.counting.metrics import record_metrics
from viewtally.streaming.counting.progress import read_progress
from viewtally.streaming.counting.stored import (
    count_binary_topic,
    count_decoded_topic,
    count_json_topic,
)

STORED_COUNT_JOBS = {
    "topic_records": count_binary_topic,
    "json_messages": count_json_topic,
    "page_views": count_decoded_topic,
}


def jobs(args: Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in JOBS.items():
        print(f"{name}: {get_job_description(job)}")


def run(args: Namespace) -> None:
    """Run a job on the stored tables, and show its result or write it as Parquet."""
    job = JOBS[args.job]
    result = job(build_session(args.job), args.data_dir, **kwargs_from_args(args, job))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def count(args: Namespace) -> None:
    """Run the streaming count job over an entire stored topic, and print its counters."""
    count_topic = STORED_COUNT_JOBS[args.table]
    job = count_topic(
        build_session(),
        args.data_dir,
        _parse_output_folders(args),
        args.checkpoint,
        _parse_count_settings(args),
    )
    print(json.dumps(job.counters()))


def live(args: Namespace) -> None:
    """Run the count job on a broker topic until it is stopped."""
    job = live_count_job(
        build_session(),
        _parse_output_folders(args),
        args.checkpoint,
        ConsumerGroup(args.group, args.commits_dir or args.checkpoint),
        _parse_count_settings(args),
        registry=Registry(args.registry_url) if args.registry_url else None,
        single_clock=args.single_clock,
    )
    query = job.subscribe(_topic(args))
    if args.metrics_dir:
        record_metrics(job, query, args.metrics_dir, args.deployment or args.topic)
    query.awaitTermination()


def status(args: Namespace) -> None:
    """Print a count job's counters and event-time clock as Prometheus metrics."""
    print(read_progress(build_session(), args.checkpoint).as_metrics(), end="")


def collect(args: Namespace) -> None:
    """Append a count job's new output files to the count_log and dead_letters tables."""
    folders = OutputFolders(counts=args.counts, dead_letters=args.dead_letters)
    collect_outputs(
        build_session(), folders, args.deployment, args.data_dir, args.checkpoint
    )


def reload(args: Namespace) -> None:
    """Reprocess the stored page views into raw, count and dead-letter outputs, treating no event as late."""
    events = read_table(build_session(), args.data_dir, "page_views")
    reload_views(
        events, _parse_output_folders(args), **kwargs_from_args(args, reload_views)
    )


def backfill(args: Namespace) -> None:
    """Backfill the minute-count table from the stored page views, by arrival date."""
    spark = build_session()
    table = DailyCountTable(spark, args.table, args.quarantine)
    table.backfill(read_table(spark, args.data_dir, "page_views"), args.day)


def publish(args: Namespace) -> None:
    """Publish unacknowledged stored page views to a broker topic, keyed by postcode."""
    spark, topic = build_session(), _topic(args)
    events = read_table(spark, args.data_dir, "page_views")
    num_partitions = topic.log_bounds(spark).count()
    schema_id = (
        Registry(args.registry_url).event_schema_id(args.topic)
        if args.registry_url
        else args.schema_id
    )
    print(
        json.dumps(
            deliver_views(events, topic, args.delivery_log, schema_id, num_partitions)
        )
    )


def _parse_output_folders(args: Namespace) -> OutputFolders:
    return OutputFolders(args.raw, args.counts, args.dead_letters)


def _topic(args: Namespace) -> Topic:
    return Topic(args.servers, args.topic, args.security_protocol)


def _parse_count_settings(args: Namespace) -> CountSettings:
    return CountSettings(**kwargs_from_args(args, CountSettings))


def _stored_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds <table>.parquet"
    )


def _broker_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--servers", required=True, help="bootstrap servers, as host:port,..."
    )
    parser.add_argument("--topic", required=True)
    parser.add_argument(
        "--security-protocol",
        choices=SECURITY_PROTOCOLS,
        default=Topic.security_protocol,
    )


def _output_options(parser: ArgumentParser) -> None:
    for flag in ("--raw", "--counts", "--dead-letters"):
        parser.add_argument(flag, required=True, metavar="FOLDER")


def _checkpoint_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder; give it again to resume"
    )


def _run_options(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, description=get_job_description(job))
        _stored_options(job_parser)
        job_parser.add_argument("--output", help="a new folder for the result")
        add_options(job_parser, job)


def _count_options(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=STORED_COUNT_JOBS)
    add_options(parser, CountSettings)


def _live_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--registry-url", help="the schema registry; without one, payloads are JSON"
    )
    parser.add_argument(
        "--group",
        default="view-counter",
        help="the consumer group; default: %(default)s",
    )
    parser.add_argument(
        "--commits-dir",
        help="the folder of the group's offset_commits; by default, the checkpoint",
    )
    parser.add_argument(
        "--single-clock",
        action="store_true",
        help="do not wait for the slowest partition",
    )
    parser.add_argument(
        "--metrics-dir",
        help="record the job's metrics in this folder's metric_samples table",
    )
    parser.add_argument(
        "--deployment", help="the name to record them under; by default, the topic's"
    )
    add_options(parser, CountSettings)


def _collect_options(parser: ArgumentParser) -> None:
    parser.add_argument("--counts", required=True, metavar="FOLDER")
    parser.add_argument("--dead-letters", required=True, metavar="FOLDER")
    parser.add_argument(
        "--deployment", required=True, help="the name to file the lines under"
    )


def _reload_options(parser: ArgumentParser) -> None:
    add_options(parser, reload_views)


def _backfill_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, metavar="FOLDER")
    parser.add_argument("--quarantine", required=True, metavar="FOLDER")
    parser.add_argument(
        "--day", type=date.fromisoformat, action="append", help="by default, every day"
    )


def _publish_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--delivery-log",
        required=True,
        metavar="FOLDER",
        help="give it again to send only the rest",
    )
    schema_group = parser.add_mutually_exclusive_group(required=True)
    schema_group.add_argument(
        "--registry-url",
        help="look the event schema up in this registry, or register it there",
    )
    schema_group.add_argument(
        "--schema-id", type=int, help="the id that the event schema is known to have"
    )


_COMMANDS = {
    jobs: [],
    run: [_run_options],
    count: [_stored_options, _output_options, _checkpoint_options, _count_options],
    live: [_broker_options, _output_options, _checkpoint_options, _live_options],
    status: [_checkpoint_options],
    collect: [_stored_options, _checkpoint_options, _collect_options],
    reload: [_stored_options, _output_options, _reload_options],
    backfill: [_stored_options, _backfill_options],
    publish: [_stored_options, _broker_options, _publish_options],
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Arguments can also be read from a file, one per line, with ``@file``."""
    parser = ArgumentParser(
        prog="viewtally",
        description="Page-view counting on Spark.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, option_groups in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for add_group in option_groups:
            add_group(command_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewtally").setLevel(logging.INFO)
    args.action(args)
