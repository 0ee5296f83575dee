"""Command-line interface for the producer, consumer, dashboard queries and named jobs."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from postpulse import schemas
from postpulse.functions.clock import format_created_at
from postpulse.operators.scoring import Lexicon
from postpulse.plans.catalog import JOBS, jobs_taking
from postpulse.plans.live import StreamConfig
from postpulse.reports.dashboard import StoredDashboard, as_document
from postpulse.session import build_session
from postpulse.sources import transport, triggers
from postpulse.sources.english import english_lexicon
from postpulse.sources.files import Folder
from postpulse.sources.tables import table_path
from postpulse.sources.versions import VersionStore
from postpulse.streaming.consumer import CONSOLE, Consumer
from postpulse.streaming.dashboard import DashboardReader
from postpulse.streaming.producer import DEFAULT_KEYWORDS, DEFAULT_LANGUAGE, Producer

_LIVE_VIEWS = ("metrics", "feed")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid or missing arguments cause an exit before Spark starts."""
    parser = build_parser()
    settings = parser.parse_args(argv)
    if settings.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("postpulse").setLevel(logging.INFO)
    if settings.command is _list_jobs:
        _list_jobs()
    elif settings.command is _run_job and (
        unsupported := _find_unsupported_options(settings)
    ):
        parser.error(f"{settings.job} takes no --{unsupported[0]}")
    elif getattr(settings, "live", None) and settings.view not in _LIVE_VIEWS:
        parser.error(f"{settings.view} is answered from a --table")
    else:
        settings.command(build_session(settings.master), settings)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="postpulse", description="Sentiment of short posts."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log commits, sizes and progress"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, *arg_builders in (
        (
            "produce",
            _produce,
            _add_producer_args,
            _add_transport_args,
            _add_trigger_args,
        ),
        ("consume", _consume, _add_consumer_args, _add_source_args, _add_trigger_args),
        ("dashboard", _query_dashboard, _add_dashboard_args),
        ("run", _run_job, _add_run_args),
        ("watch", _watch, _add_watch_args, _add_source_args, _add_trigger_args),
        ("jobs", _list_jobs),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_args in arg_builders:
            add_args(subparser)
    return parser


def _add_transport_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--address",
        default=transport.DEFAULT_BROKERS,
        help="brokers, a folder or host:port",
    )
    add("--topic", default=transport.DEFAULT_TOPIC, help="the Kafka topic")


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--source", choices=transport.SOURCE_KINDS, default=transport.KAFKA)
    _add_transport_args(parser)
    add(
        "--start",
        choices=transport.START_POSITIONS,
        default="newest",
        help="on the first run",
    )
    add(
        "--option",
        nargs=2,
        action="append",
        metavar=("KEY", "VALUE"),
        help="for Spark's reader",
    )


def _source(settings: argparse.Namespace) -> transport.Source:
    endpoint = settings.source, settings.address, settings.topic
    return transport.Source(*endpoint, settings.start, dict(settings.option or ()))


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group().add_argument
    add(
        "--every",
        type=float,
        default=triggers.EVERY_MINUTE.seconds,
        help="seconds per batch",
    )
    add("--drain", action="store_true", help="process what has arrived, then stop")


def _build_trigger(settings: argparse.Namespace) -> triggers.Trigger:
    return (
        triggers.AVAILABLE_NOW if settings.drain else triggers.Trigger(settings.every)
    )


def _add_producer_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--input", required=True, help="the search results, as Parquet")
    add("--keyword", action="append", help="a word, phrase or hashtag; may be repeated")
    add(
        "--language",
        default=DEFAULT_LANGUAGE,
        help="an empty one lets all languages pass",
    )
    add(
        "--checkpoint",
        help="keep following the input folder, and remember the position here",
    )
    add("--to", choices=transport.DESTINATION_KINDS, default=transport.KAFKA)


def _produce(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Publish the fetched posts that match a search, as messages or as lines."""
    destination = transport.Destination(settings.to, settings.address, settings.topic)
    producer = Producer(
        destination, settings.keyword or DEFAULT_KEYWORDS, settings.language
    )
    if settings.checkpoint:
        posts_df = spark.readStream.schema(schemas.SEARCH_RESULT).parquet(
            settings.input
        )
        triggers.await_all(
            [producer.start(posts_df, settings.checkpoint, _build_trigger(settings))]
        )
    else:
        producer.publish(
            spark.read.schema(schemas.SEARCH_RESULT).parquet(settings.input)
        )


def _add_consumer_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--table", required=True, help="the folder of the scored posts")
    add("--checkpoints", required=True, help="the folder that lets a restart resume")
    add("--statistics", help="a folder for the running statistics")
    add("--monitor", help=f"'{CONSOLE}' or a folder, to see each post as it is scored")
    add = parser.add_mutually_exclusive_group().add_argument
    add(
        "--lexicon",
        help="a lexicon, or the --folder of a job that made one; English by default",
    )
    add(
        "--scorer",
        type=pkgutil.resolve_name,
        help="module:function that loads a scorer instead",
    )


def _consume(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Decode, clean, score and store the posts of a topic or line feed."""
    scorer = settings.scorer or _lexicon(spark, settings.lexicon)
    paths = settings.table, settings.checkpoints, settings.statistics, settings.monitor
    Consumer(spark, scorer, *paths).run(_source(settings), _build_trigger(settings))


def _lexicon(spark: SparkSession, path: str | None) -> Lexicon:
    if not path:
        return english_lexicon(spark)
    if Folder(spark, table_path(path, "lexicon")).exists():
        path = table_path(path, "lexicon")
    return Lexicon(
        spark.read.schema(schemas.LEXICON).parquet(
            VersionStore(spark, path).newest_path()
        )
    )


def _add_dashboard_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("view", choices=(*_LIVE_VIEWS, "shares", "trend"))
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--table", help="the folder of the scored posts")
    add(
        "--live",
        help="the folder of a watched live_dashboard_metrics, which spares the scan",
    )


def _query_dashboard(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Print the metrics, feed or label shares of the newest posts, or the trend, as JSON."""
    if settings.live:
        dashboard = DashboardReader(spark, settings.live)
    else:
        dashboard = StoredDashboard(spark, settings.table)
    if settings.view == "metrics":
        result = as_document(dashboard.metrics()).first().asDict(recursive=True)
    elif settings.view == "trend":
        trend_df = dashboard.trend().withColumn(
            "hour_start", format_created_at("hour_start")
        )
        result = [
            row.asDict()
            for row in trend_df.orderBy("hour_start", "sentiment").collect()
        ]
    else:
        result = [row.asDict() for row in getattr(dashboard, settings.view)().collect()]
    print(json.dumps(result))


def _add_run_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="see the command 'jobs'")
    add("--data", required=True, help="the folder of the input tables")
    add("--folder", help="where a job that stores tables keeps them")
    add(
        "--cutoff",
        type=datetime.fromisoformat,
        help="the time, in UTC, before which posts expire",
    )
    add(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )


def _get_job_options(settings: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in ("folder", "cutoff")
        if (value := getattr(settings, name))
    }


def _find_unsupported_options(settings: argparse.Namespace) -> list[str]:
    return [
        name
        for name in _get_job_options(settings)
        if settings.job not in jobs_taking(name)
    ]


def _run_job(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Run a named job over the tables of a data folder."""
    result_df = JOBS[settings.job](spark, settings.data, **_get_job_options(settings))
    if settings.output:
        result_df.write.parquet(settings.output)
    else:
        result_df.show()


def _add_watch_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("job", choices=jobs_taking("follow"))
    add(
        "--data",
        required=True,
        help="the folder with the lexicon and the tracked terms",
    )
    add(
        "--folder", required=True, help="where the view keeps its checkpoint and tables"
    )


def _watch(spark: SparkSession, settings: argparse.Namespace) -> None:
    """Keep a live view current from a topic or line feed."""
    stream_config = StreamConfig(
        _source(settings), settings.folder, _build_trigger(settings)
    )
    JOBS[settings.job](spark, settings.data, stream_config).show()


def _list_jobs() -> None:
    """List the named jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
