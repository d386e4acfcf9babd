"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import dashboard, schemas
from skyledger.functions.times import DAY, utc_now
from skyledger.operators.messages import TOPIC_ORDER, as_readings
from skyledger.plans.catalog import QUERIES
from skyledger.rules import (
    BATCH_INTERVAL,
    DEFAULT_RANGE_HOURS,
    POLL_INTERVAL,
    REFRESH_INTERVAL,
    TOPIC,
)
from skyledger.session import STATE_ON_DISK, build_session
from skyledger.sources import api, inputs
from skyledger.sources.store import WeatherStore
from skyledger.sources.tableset import TableSet
from skyledger.sources.topics import FolderTopics, KafkaTopics, Topics, read_file_stream
from skyledger.streaming import alerts, conditions, producer
from skyledger.streaming.consumer import start_consumer

# The live tables that need nothing but a stream of readings, and the job that keeps each.
STREAMING_JOBS = {
    "latest-readings": (conditions.LATEST_READINGS, conditions.keep_latest_readings),
    "country-kpis": (conditions.COUNTRY_KPIS, conditions.keep_country_kpis),
    "hourly-stats": (conditions.HOURLY_STATS, conditions.keep_hourly_stats),
    "closing-hours": (conditions.CLOSED_HOURS, conditions.keep_closing_hours),
    "panel-sizes": (alerts.PANEL_SIZES, alerts.keep_panel_sizes),
    "incidents": (alerts.DAILY_INCIDENTS, alerts.keep_incidents),
    "level-changes": (alerts.LEVEL_CHANGES, alerts.keep_level_changes),
}


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _load_locations(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.locations:
        return _read_parquet(spark, args.locations, schemas.LOCATIONS)
    return inputs.default_locations(spark)


def _build_topics(spark: SparkSession, args: Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, dict(args.option))
    return FolderTopics(spark, args.topic_folder, dict(args.option))


def _get_trigger_interval(args: Namespace) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.every)


def _resolve_now(args: Namespace) -> datetime:
    return args.now or utc_now()


def _filter_job_kwargs(job: Callable, **settings: object) -> dict[str, object]:
    """Those of the settings that are given, and that `job` has a parameter for."""
    taken = signature(job).parameters
    return {
        name: value
        for name, value in settings.items()
        if value is not None and name in taken
    }


def _run_batch_job(job: Callable[[], None], args: Namespace) -> None:
    """Run a batch job once, or with `--every` again and again until it is interrupted."""
    job()
    while args.every is not None:
        time.sleep(args.every)
        job()


def poll(spark: SparkSession, args: Namespace) -> None:
    """Ask the weather API about every roster, and land the responses."""
    _run_batch_job(
        lambda: api.land_responses(
            _load_locations(spark, args), args.url, args.responses
        ),
        args,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of landed responses to the topic."""
    responses = _read_parquet(spark, args.responses, schemas.POLL_RESPONSES)
    producer.publish(
        responses, _load_locations(spark, args), _build_topics(spark, args), args.topic
    )


def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish responses to the topic as they land."""
    responses = read_file_stream(spark, args.responses, schemas.POLL_RESPONSES)
    locations = _load_locations(spark, args)
    topics = _build_topics(spark, args)
    producer.start_producer(
        responses,
        locations,
        topics,
        args.checkpoint,
        args.topic,
        _get_trigger_interval(args),
    ).awaitTermination()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Keep the current, history and alerts tables up to date from the topic."""
    start_consumer(
        _build_topics(spark, args),
        WeatherStore(spark, args.store),
        args.topic,
        from_latest=not args.from_start,
        every=_get_trigger_interval(args),
        clock=lambda: _resolve_now(args),
    ).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the store from an archive of readings."""
    WeatherStore(spark, args.store).backfill(
        _read_parquet(spark, args.readings, schemas.READINGS), _resolve_now(args)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Add readings to the store, as later arrivals than all that the consumer has written."""
    WeatherStore(spark, args.store).load(
        _read_parquet(spark, args.readings, schemas.READINGS), _resolve_now(args)
    )


def _open_existing_store(spark: SparkSession, args: Namespace) -> WeatherStore:
    store = WeatherStore(spark, args.store)
    if not store.latest().number:
        raise SystemExit(f"There is no store at {args.store}")
    return store


def retire(spark: SparkSession, args: Namespace) -> None:
    """Take the cities that no roster lists out of all three tables."""
    _open_existing_store(spark, args).retire(_load_locations(spark, args))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Expire the logs, and list the folders that are no longer used and can be removed."""
    store = _open_existing_store(spark, args)
    store.purge(_resolve_now(args))
    for path in store.leftovers():
        print(path)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's panels and city choices from the store, and show the start of each panel."""
    store = WeatherStore(spark, args.store)
    output = TableSet(spark, args.output)

    def once() -> None:
        if args.views:
            views = _read_parquet(spark, args.views, schemas.DASHBOARD_VIEWS)
            panels = dashboard.refresh(store, views, output, _resolve_now(args))
        else:
            panels = dashboard.refresh_single_view(
                store,
                output,
                _resolve_now(args),
                args.city,
                args.hours,
                args.fahrenheit,
            )
        del panels["city_list"]
        for name, rows in panels.items():
            print(name)
            rows.show(truncate=False)

    _run_batch_job(once, args)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's panels again and again, beside a running consumer."""
    refresh(spark, args)


def keep(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the live tables up to date from the topic, or from readings that land in a folder."""
    table, job = STREAMING_JOBS[args.job]
    tables = TableSet(spark, args.output)
    if args.readings:
        stream = read_file_stream(
            spark, args.readings, schemas.READINGS, dict(args.option)
        )
    else:
        checkpoint = tables.checkpoint(table.name)
        stream = as_readings(
            _build_topics(spark, args).subscribe(
                args.topic, checkpoint, from_latest=False
            )
        )
    settings = _filter_job_kwargs(
        job, order=None if args.readings else TOPIC_ORDER, late_after=args.late_after
    )
    job(stream, tables, _get_trigger_interval(args), **settings).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    plan = QUERIES[args.name]
    train_before = args.train_before or (args.now and args.now - DAY)
    settings = _filter_job_kwargs(
        plan, now=args.now, start=args.start, train_before=train_before
    )
    rows = plan(spark, args.data_dir, **settings)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_topic_args(command: ArgumentParser, or_readings: bool = False) -> None:
    place = command.add_mutually_exclusive_group(required=True)
    place.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    place.add_argument(
        "--topic-folder", help="a shared folder that stands in for Kafka"
    )
    if or_readings:
        place.add_argument("--readings", help="a folder in which decoded readings land")
    command.add_argument("--topic", default=TOPIC)
    command.add_argument(
        "--option",
        type=_setting,
        action="append",
        default=[],
        help="NAME=VALUE for the connector",
    )


def _add_trigger_args(command: ArgumentParser, default: timedelta) -> None:
    command.add_argument(
        "--every", type=float, default=default.total_seconds(), metavar="SECONDS"
    )
    command.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )


def _add_repeat_args(command: ArgumentParser, default: float | None = None) -> None:
    command.add_argument(
        "--every",
        type=float,
        default=default,
        metavar="SECONDS",
        help="repeat after this pause",
    )


def _add_poll_args(command: ArgumentParser) -> None:
    command.add_argument("--responses", required=True, help="where responses land")
    command.add_argument(
        "--locations", help="the locations table (default: ten built-in cities)"
    )


def _add_now_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--now", type=_moment, help="an ISO time to use as now (UTC by default)"
    )


def _add_store_args(command: ArgumentParser) -> None:
    command.add_argument("--store", required=True, help="the store's root folder")
    _add_now_arg(command)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands."""
    parser = ArgumentParser(
        prog="skyledger", description="Weather observations on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="NAME=VALUE for Spark",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    command = add(poll)
    command.add_argument("--url", required=True, help="the API's forecast endpoint")
    _add_poll_args(command)
    _add_repeat_args(command)

    command = add(publish)
    _add_poll_args(command)
    _add_topic_args(command)

    command = add(produce)
    _add_poll_args(command)
    _add_topic_args(command)
    command.add_argument("--checkpoint", required=True)
    _add_trigger_args(command, POLL_INTERVAL)

    command = add(consume)
    _add_topic_args(command)
    _add_store_args(command)
    command.add_argument(
        "--from-start", action="store_true", help="take the backlog on a first run"
    )
    _add_trigger_args(command, BATCH_INTERVAL)

    for command in (add(backfill), add(load)):
        command.add_argument("--readings", required=True)
        _add_store_args(command)

    command = add(retire)
    command.add_argument("--locations", required=True, help="the locations table")
    _add_store_args(command)

    _add_store_args(add(expire))

    for command, pause in (
        (add(refresh), None),
        (add(watch), REFRESH_INTERVAL.total_seconds()),
    ):
        _add_store_args(command)
        command.add_argument(
            "--output", required=True, help="the root folder of the panels"
        )
        command.add_argument(
            "--views", help="a table of views, in place of the three settings below"
        )
        command.add_argument(
            "--city", action="append", help="may be repeated (default: all cities)"
        )
        command.add_argument("--hours", type=int, default=DEFAULT_RANGE_HOURS)
        command.add_argument(
            "--fahrenheit", action="store_true", help="show °F and mph"
        )
        _add_repeat_args(command, pause)

    command = add(keep)
    command.add_argument("job", choices=STREAMING_JOBS)
    _add_topic_args(command, or_readings=True)
    command.add_argument("--output", required=True, help="the root folder of the table")
    command.add_argument(
        "--late-after", type=_seconds, metavar="SECONDS", help="for closing-hours"
    )
    _add_trigger_args(command, BATCH_INTERVAL)

    command = add(query)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="write Parquet to this new folder, instead of showing"
    )
    _add_now_arg(command)
    command.add_argument("--start", type=_moment, help="where a timeline begins")
    command.add_argument(
        "--train-before",
        type=_moment,
        help="where training ends (default: a day before now)",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.run(build_session(args.master, STATE_ON_DISK | dict(args.conf)), args)
