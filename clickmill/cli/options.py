"""Shared CLI options and helpers that build objects from them."""

from __future__ import annotations

import argparse
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import SparkSession

from clickmill.operators.windows import Windows
from clickmill.session import build_session
from clickmill.sources.pacing import estimate_record_capacity
from clickmill.sources.topics import FolderTopic, KafkaTopic, Topic
from clickmill.streaming.job import CHECKPOINT_SECONDS, StreamJob

Subparsers = argparse._SubParsersAction

# Target micro-batch duration: while catching up, a live job writes results and a checkpoint about this often.
_RATE_LIMIT_SECONDS = 10


def add_command(
    subparsers: Subparsers,
    command: Callable[[Namespace], None],
    *option_groups: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a function as a subcommand of the same name, with its docstring as help and the given options."""
    parser = subparsers.add_parser(
        command.__name__, help=command.__doc__, description=command.__doc__
    )
    parser.set_defaults(command=command)
    for add_options in option_groups:
        add_options(parser)
    return parser


def add_folder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        help="the job's own folder, which every executor can reach",
    )


def add_topics(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--brokers", help="Kafka brokers, as host:port,...")
    backend_group.add_argument(
        "--topics", help="instead of Kafka, a folder with one folder per topic"
    )
    parser.add_argument(
        "--kafka-options",
        type=json.loads,
        default={},
        help="options of the connector, as JSON",
    )


def add_stream_job(parser: ArgumentParser) -> None:
    add_topics(parser)
    add_folder(parser)
    parser.add_argument(
        "--backlog", action="store_true", help="work off what the input holds, then end"
    )
    parser.add_argument(
        "--max-records",
        type=int,
        help="per micro-batch; a live job on Kafka paces itself by default",
    )
    parser.add_argument(
        "--checkpoint-seconds",
        type=float,
        default=CHECKPOINT_SECONDS,
        help="default: %(default)s",
    )


def add_lookup(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookup",
        required=True,
        help="the listed urls: a CSV file with one column and no header",
    )


def add_windows(parser: ArgumentParser) -> None:
    for field in fields(Windows):
        flag = f"--{field.name.replace('_', '-')}-seconds"
        parser.add_argument(
            flag,
            dest=field.name,
            type=int,
            default=field.default,
            help="default: %(default)s",
        )


def topic_from_options(
    spark: SparkSession,
    options: Namespace,
    name: str,
    starting_offsets: str = "earliest",
) -> Topic:
    if options.brokers:
        return KafkaTopic(
            spark, name, options.brokers, starting_offsets, options.kafka_options
        )
    return FolderTopic(spark, name, f"{options.topics}/{name}")


def rate_limit_from_options(spark: SparkSession, options: Namespace) -> int | None:
    """Return the maximum number of records per micro-batch, or None for no limit.

    Only live Kafka jobs are limited by default. Unlike broker offsets, the files in a folder are not
    ordered by time, so rate limiting them would make clicks arrive late.
    """
    is_live_broker = options.brokers and not options.backlog
    return options.max_records or (
        estimate_record_capacity(spark, _RATE_LIMIT_SECONDS) if is_live_broker else None
    )


def job_from_options(options: Namespace) -> StreamJob:
    return StreamJob(
        build_session(), options.folder, options.backlog, options.checkpoint_seconds
    )


def windows_from_options(options: Namespace) -> Windows:
    return Windows(
        **{field.name: getattr(options, field.name) for field in fields(Windows)}
    )
