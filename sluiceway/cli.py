"""The command line: list the jobs, run one on an archive, or follow live topics."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from sluiceway.catalog import SERVICES, Job, get_jobs
from sluiceway.sources.keyed_table import superseded_partitions
from sluiceway.sources.state import superseded_parts
from sluiceway.sources.topics import FileTopics, KafkaTopics
from sluiceway.streaming.job import Locations


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluiceway", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a job on an archive")
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    run.add_argument("data_dir", help="the folder that holds the archive's tables")
    run.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the job's parameters"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    run.set_defaults(command=_run)

    follow = subparsers.add_parser("follow", help="run a streaming job on live topics")
    follow.add_argument("service", choices=SERVICES)
    follow.add_argument(
        "root", help="the folder for the job's output, state and progress"
    )
    follow.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the job's parameters"
    )
    source = follow.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", metavar="PATH", help="a folder of Parquet records")
    source.add_argument(
        "--kafka", metavar="SERVERS", help="a Kafka cluster's bootstrap servers"
    )
    follow.add_argument(
        "--batch-limit", type=int, help="most files or records in a micro-batch"
    )
    follow.add_argument(
        "--interval", default="10 seconds", help="time between micro-batches"
    )
    follow.add_argument(
        "--once", action="store_true", help="stop when nothing is left to read"
    )
    follow.add_argument(
        "--seed", metavar="DATA_DIR", help="an archive with the first state"
    )
    follow.set_defaults(command=_run_streaming_job)

    superseded = subparsers.add_parser(
        "superseded", help="list state folders that may be removed"
    )
    superseded.add_argument("root", help="the folder of a job")
    superseded.set_defaults(command=_list_superseded)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(
            f"{name}({', '.join(_get_job_parameters(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _run(options: argparse.Namespace) -> None:
    job = get_jobs()[options.job]
    settings = parse_settings(job, options.settings)
    result_df = job(_get_spark_session(), options.data_dir, **settings)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


def _run_streaming_job(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    service = SERVICES[options.service]
    if options.files:
        source = FileTopics(spark, options.files)
    else:
        source = KafkaTopics(spark, options.kafka)
    stream_df = source.stream(service.topics, options.batch_limit)
    sink_kwargs = {"forward": source.append} if service.delivers else {}
    settings = parse_settings(service.make, options.settings)
    job = service.make(spark, Locations.under(options.root), **sink_kwargs, **settings)
    if options.seed:
        if not service.seed:
            raise SystemExit(f"{options.service} takes no seed")
        service.seed(job, options.seed)
    if options.once:
        job.catch_up(stream_df)
    else:
        job.start(stream_df, processingTime=options.interval).awaitTermination()


def _list_superseded(options: argparse.Namespace) -> None:
    for find_superseded in (superseded_parts, superseded_partitions):
        for folder in find_superseded(_get_spark_session(), options.root):
            print(folder)


def parse_settings(job: Job, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` items into kwargs. Values are JSON unless the parameter is a string."""
    defaults = _get_job_parameters(job)
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise SystemExit(
                f"the job has no parameter {name}; it has {list(defaults)}"
            )
        annotation = inspect.signature(job).parameters[name].annotation
        value = raw_value if annotation in (str, str | None) else json.loads(raw_value)
        if dataclasses.is_dataclass(defaults[name]):
            value = dataclasses.replace(defaults[name], **value)
        kwargs[name] = value
    return kwargs


def _get_job_parameters(job: Job) -> dict[str, Any]:
    """Map a job's parameters to their defaults, skipping the session and data location."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("sluiceway").getOrCreate()
