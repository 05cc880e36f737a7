"""Command-line interface: `python -m sensorweir {jobs,run,land,tail,publish}`."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sensorweir import plans
from sensorweir.deployment import JSON_TOPIC, TEST_TOPIC, ProducerSettings
from sensorweir.operators import readings
from sensorweir.session import build_session, resolve_output_dir
from sensorweir.sinks.object_store import ObjectStore
from sensorweir.sources.tables import read_archive
from sensorweir.sources.topics import FolderTopics, KafkaTopics, Subscription, Topics
from sensorweir.streaming import landing, publishing
from sensorweir.streaming.control import AVAILABLE_NOW, StreamSpec

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the `sensorweir.plans` modules, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            continue
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32}{_get_doc_summary(job)}")
    else:
        args.action(spark or build_session(f"sensorweir {args.command}"), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over a folder of tables, and show or save its result."""
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result_df = args.job(spark, args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the JSON and Parquet landing services."""
    landing.run_services(
        spark,
        _create_topics_backend(args),
        args.output_root,
        args.checkpoint_root,
        args.trigger,
        start=_get_starting_offsets(args),
        source_options=dict(args.option),
        store=ObjectStore(args.endpoint, args.path_style) if args.endpoint else None,
    )


def _tail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a topic's messages as they arrive."""
    subscription = Subscription(
        [args.topic], _get_starting_offsets(args), args.group_id, dict(args.option)
    )
    spec = StreamSpec(
        f"{args.topic}_console",
        resolve_output_dir(spark, args.checkpoint),
        args.trigger,
    )
    messages_df = _create_topics_backend(args).subscribe(spark, subscription)
    landing.print_messages(messages_df, spec, args.rows).awaitTermination()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish archived or random readings to a topic."""
    topics = _create_topics_backend(args)
    settings = ProducerSettings(args.acks, args.compression, args.idempotence)
    if args.per_second:
        stream_df = publishing.synthetic_reading_stream(
            spark, args.per_second, args.seed
        )
        spec = StreamSpec(
            f"{args.topic}_load", resolve_output_dir(spark, None), "1 second"
        )
        publishing.publish_stream(
            stream_df, topics, args.topic, settings, spec
        ).awaitTermination()
        return
    if args.data:
        readings_df = read_archive(spark, args.data)
    else:
        readings_df = readings.synthetic_readings(spark, args.random, seed=args.seed)
    topics.publish(readings.encode_readings(readings_df), args.topic, settings)


def _create_topics_backend(args: argparse.Namespace) -> Topics:
    return KafkaTopics(args.servers) if args.servers else FolderTopics(args.folder)


def _get_starting_offsets(args: argparse.Namespace) -> str:
    return args.start or ("latest" if args.servers else "earliest")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's optional parameters that can be set from the command line."""
    parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if isinstance(p.default, str | int | float | None)]


def _name_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorweir")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that `run` knows.")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        return subparser

    _add_job_subparsers(add_command("run", _run))

    land_parser = add_command("land", _land)
    _add_stream_arguments(land_parser)
    land_parser.add_argument("--output-root", required=True)
    land_parser.add_argument("--checkpoint-root", required=True)
    land_parser.add_argument(
        "--endpoint", help="address of the object store behind s3a:// roots"
    )
    land_parser.add_argument(
        "--path-style", action=argparse.BooleanOptionalAction, default=True
    )

    tail_parser = add_command("tail", _tail)
    _add_stream_arguments(tail_parser)
    tail_parser.add_argument("--topic", default=TEST_TOPIC)
    tail_parser.add_argument("--group-id")
    tail_parser.add_argument(
        "--checkpoint", help="folder to continue from after a restart"
    )
    tail_parser.add_argument(
        "--rows", type=int, default=20, help="messages to print per batch"
    )

    publish_parser = add_command("publish", _publish)
    _add_topic_arguments(publish_parser)
    source_group = publish_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder that holds the readings table")
    source_group.add_argument(
        "--random", type=int, metavar="COUNT", help="make up this many readings"
    )
    source_group.add_argument(
        "--per-second", type=int, help="make up readings at this rate until stopped"
    )
    defaults = ProducerSettings()
    publish_parser.add_argument("--seed", type=int, default=0)
    publish_parser.add_argument("--topic", default=JSON_TOPIC)
    publish_parser.add_argument("--acks", default=defaults.acks)
    publish_parser.add_argument("--compression", default=defaults.compression)
    publish_parser.add_argument(
        "--idempotence", action=argparse.BooleanOptionalAction, default=True
    )
    return parser


def _add_job_subparsers(run_parser: argparse.ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs().items():
        parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        parser.set_defaults(job=job)
        parser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        parser.add_argument(
            "--save", help="new folder to write the result to as Parquet"
        )
        parser.add_argument("--rows", type=int, default=20, help="rows to show")
        for option in _get_job_options(job):
            parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=str if option.default is None else type(option.default),
                default=option.default,
                help="default: %(default)s",
            )


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--servers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--folder", help="Parquet messages that stand in for a broker"
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    _add_topic_arguments(parser)
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        help="default: latest on a broker, else earliest",
    )
    parser.add_argument(
        "--trigger",
        default="0 seconds",
        help=f"batch interval, or {AVAILABLE_NOW} to run once",
    )
    parser.add_argument(
        "--option",
        type=_name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="source option such as maxOffsetsPerTrigger=1000000",
    )
