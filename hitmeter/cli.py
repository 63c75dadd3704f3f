"""Command-line interface for the streaming meter, producers, ledger and table jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.operators.messages import encode_requests
from hitmeter.operators.request_log import filter_complete_requests
from hitmeter.plans.catalog import Job, discover_jobs
from hitmeter.session import build_session
from hitmeter.settings import (
    DEFAULT_TOPIC,
    DEFAULT_SETTINGS,
    MeterSettings,
    RestartBudget,
    StreamSettings,
)
from hitmeter.sources import topics
from hitmeter.sources.ledger import UsageLedger
from hitmeter.sources.stores import CounterStore, ExternalStore, TableStore
from hitmeter.sources.tables import LIMIT_CHECKS, REQUEST_LOG, REQUEST_MESSAGES
from hitmeter.streaming import meter
from hitmeter.streaming.clock import live_trigger_ms, idle_for
from hitmeter.streaming.consumer_groups import ConsumerGroup
from hitmeter.streaming.generations import rebuild_from_ms
from hitmeter.streaming.producing import LoadGenerator, start_publishing_calls
from hitmeter.streaming.replay import play, build_replay_settings
from hitmeter.streaming.running import wait_for, run_with_restarts


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv`) and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if "window_ms" in options:
        try:
            options.settings = MeterSettings(
                options.window_ms, options.slide_ms, options.site
            )
        except ValueError as exc:
            parser.error(str(exc))
    if "until_quiet" in options and options.until_quiet and options.clock != "wall":
        parser.error("only the wall clock can tell that a topic is quiet")
    requires_lateness = (
        "clock" in options and options.clock == "recorded" and not options.archive
    )
    if requires_lateness and options.lateness_ms is None:
        parser.error(
            "--clock recorded needs --lateness-ms: how far arrivals may be out of order"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hitmeter").setLevel(logging.INFO)
    options.command(build_session(options.name, options.master), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. `@file` reads arguments from a file, one per line."""
    parser = argparse.ArgumentParser(
        "hitmeter", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--name", default="hitmeter", help="of the application and its queries"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_meter_arguments(
        commands.add_parser("meter", help="meter a stream of usage messages")
    )
    _add_publish_arguments(
        commands.add_parser("publish", help="send requests or calls to a topic")
    )
    _add_load_arguments(
        commands.add_parser("load", help="keep sending random test load to a topic")
    )

    ledger_parser = commands.add_parser(
        "ledger", help="merge a load of requests into the daily ledger"
    )
    ledger_parser.set_defaults(command=run_ledger)
    ledger_parser.add_argument(
        "--log", required=True, help="Parquet request log of this load"
    )
    ledger_parser.add_argument(
        "--load", required=True, type=int, help="number that identifies the load"
    )
    ledger_parser.add_argument("--output", required=True, help="folder of the ledger")

    run_parser = commands.add_parser("run", help="run a job over a folder of tables")
    job_parsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            job_parsers.add_parser(name, help=doc.split("\n")[0], description=doc), job
        )
    return parser


def run_meter(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the meter until end of input or timeout, retrying within the restart budget."""
    settings = options.settings
    overrides = {"name": options.name, "state_partitions": options.state_partitions}
    store = _create_store(spark, options)
    if options.archive:
        stream = replace(build_replay_settings(options.checkpoint), **overrides)
        archive = spark.read.schema(REQUEST_MESSAGES.schema).parquet(options.archive)
        replay = meter.replay_for_meter(archive, stream, settings)
        start_query = partial(
            meter.start_meter, replay.stream(), options.output, stream, settings, store
        )
        run_attempt = partial(play, start_query, replay)
    else:
        trigger_ms = None if options.once else live_trigger_ms(settings)
        stream = StreamSettings(
            options.checkpoint, trigger_ms, options.lateness_ms or 0, **overrides
        )
        stream = replace(stream, late_output=f"{options.output}/late")
        messages, acknowledge = _read_live_messages(spark, options, stream), None
        if options.positions:
            consumer_group = ConsumerGroup(
                spark, options.positions, options.topic, options.group
            )
            consumer = consumer_group.join(stream, settings)
            messages, acknowledge = consumer.unread(messages), consumer.acknowledge
        meter_args = (
            messages,
            options.output,
            stream,
            settings,
            store,
            options.clock == "wall",
        )

        def run_attempt() -> None:
            stop_condition = idle_for(settings.due_ms) if options.until_quiet else None
            wait_for(
                meter.start_meter(*meter_args, acknowledge),
                options.run_for_s,
                stop_condition,
            )

    run_with_restarts(
        run_attempt, RestartBudget(options.restarts, options.restarts_within_s)
    )


def run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish one site's complete request log rows to its topic, or stream incoming calls."""
    topic = _create_topic(spark, options)
    if options.log:
        request_log = spark.read.schema(REQUEST_LOG.schema).parquet(options.log)
        requests = filter_complete_requests(request_log).filter(
            F.col("site") == options.site
        )
        topic.publish(encode_requests(requests), topic.next_number())
    else:
        calls_dir, checkpoint = options.calls
        calls = spark.readStream.schema(LIMIT_CHECKS.schema).parquet(calls_dir)
        stream = StreamSettings(
            checkpoint, None if options.once else 0, options.lateness_ms
        )
        wait_for(start_publishing_calls(calls, topic, stream))


def run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish synthetic test load for a table of clients."""
    clients = spark.read.parquet(options.clients).select("client").distinct()
    generator = LoadGenerator(
        options.groups, options.period_ms, options.max_hits, options.seed
    )
    generator.run(
        clients, _create_topic(spark, options), options.duration_ms, options.start_ms
    )


def run_ledger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one incremental load into the ledger."""
    request_log = spark.read.schema(REQUEST_LOG.schema).parquet(options.log)
    merged = UsageLedger(spark, options.output).merge(request_log, options.load)
    print(f"load {options.load} {'merged' if merged else 'was merged before'}")


def run_job(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and write its output to `--result` if set; otherwise show the first rows."""
    result = job(
        spark,
        options.data,
        **{name: getattr(options, name) for name in _get_job_parameters(job)},
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=60)


def _add_meter_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=run_meter)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS", help="follow a Kafka topic")
    source.add_argument(
        "--folder", help="follow a folder into which Parquet messages are landed"
    )
    source.add_argument(
        "--archive", help="replay a Parquet table of messages, and then stop"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="option for the stream's reader, such as minPartitions or maxFilesPerTrigger",
    )
    parser.add_argument(
        "--output", required=True, help="folder for change log and quarantine"
    )
    sink = parser.add_mutually_exclusive_group()
    sink.add_argument(
        "--store", help="keep the counters in this Parquet store, not in a log"
    )
    sink.add_argument(
        "--writer",
        metavar="MODULE:NAME",
        help="or in your own store: makes a DocumentWriter",
    )
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's state"
    )
    _add_settings_arguments(parser, DEFAULT_SETTINGS)
    parser.add_argument(
        "--clock",
        choices=("wall", "recorded"),
        default="wall",
        help="stamp arrival on receipt (default), or take it from the messages",
    )
    parser.add_argument("--lateness-ms", type=int, help="disorder of recorded arrivals")
    parser.add_argument(
        "--positions", help="folder in which consumer groups keep their place"
    )
    parser.add_argument(
        "--group", help="consumer group; default: the application's name"
    )
    parser.add_argument("--state-partitions", type=int)
    parser.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    parser.add_argument(
        "--until-quiet",
        action="store_true",
        help="stop once silence has cleared every counter",
    )
    parser.add_argument(
        "--run-for-s", type=float, default=float("inf"), help="stop after this"
    )
    parser.add_argument("--restarts", type=int, default=RestartBudget.restarts)
    parser.add_argument(
        "--restarts-within-s", type=float, default=RestartBudget.within_s
    )


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--kafka", metavar="SERVERS", help="publish to a Kafka topic")
    target.add_argument("--folder", help="or to a folder that a meter follows")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)


def _add_publish_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=run_publish)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--log", help="Parquet request log, of which --site is sent once"
    )
    source.add_argument(
        "--calls",
        nargs=2,
        metavar=("FOLDER", "CHECKPOINT"),
        help="follow a folder of calls",
    )
    _add_topic_arguments(parser)
    parser.add_argument("--site", default=DEFAULT_SETTINGS.site)
    parser.add_argument(
        "--lateness-ms", type=int, default=60_000, help="disorder of the calls"
    )
    parser.add_argument(
        "--once", action="store_true", help="take the calls so far, then stop"
    )


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=run_load)
    parser.add_argument(
        "--clients", required=True, help="Parquet table with a column `client`"
    )
    _add_topic_arguments(parser)
    for name, default in asdict(LoadGenerator()).items():
        _add_typed_option(parser, name, default)
    parser.add_argument("--duration-ms", type=int, help="default: until stopped")
    parser.add_argument(
        "--start-ms", type=int, help="simulate a clock from here, without waiting"
    )


def _add_settings_arguments(
    parser: argparse.ArgumentParser, defaults: MeterSettings
) -> None:
    for name in ("window_ms", "slide_ms", "site"):
        _add_typed_option(parser, name, getattr(defaults, name))


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=partial(run_job, job))
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--result", help="new Parquet table for the result")
    for name, default in _get_job_parameters(job).items():
        if isinstance(default, MeterSettings):
            _add_settings_arguments(parser, default)
        else:
            _add_typed_option(parser, name, default)


def _add_typed_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add an option whose type is inferred from its default value."""
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, dt.date):
        kwargs = {"type": dt.date.fromisoformat}
    elif isinstance(default, tuple):
        kwargs = {"type": int, "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _get_job_parameters(job: Job) -> dict[str, Any]:
    """Map a job's parameter names to defaults, skipping the session and data directory."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _read_live_messages(
    spark: SparkSession, options: argparse.Namespace, stream: StreamSettings
) -> DataFrame:
    source_options = dict(options.source_option)
    if options.kafka:
        # Consumer group offsets are applied after the read, so the reader must not start past them.
        start_ms = (
            0 if options.positions else rebuild_from_ms(spark, stream, options.settings)
        )
        reader_options = topics.build_reader_options(
            options.kafka, options.topic, start_ms, **source_options
        )
        return topics.decode_records(
            topics.subscribe(spark, reader_options), options.topic
        )
    reader = spark.readStream.schema(REQUEST_MESSAGES.schema).option(
        "recursiveFileLookup", True
    )
    return reader.options(**source_options).parquet(options.folder)


def _create_topic(spark: SparkSession, options: argparse.Namespace) -> topics.Topic:
    if options.kafka:
        return topics.KafkaTopic(options.kafka, options.topic)
    return topics.FolderTopic(spark, options.folder)


def _create_store(
    spark: SparkSession, options: argparse.Namespace
) -> CounterStore | None:
    if options.writer:
        return ExternalStore(spark, pkgutil.resolve_name(options.writer))
    return TableStore(spark, options.store) if options.store else None
