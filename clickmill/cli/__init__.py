"""The command line: start and stop the stream jobs, run the batch jobs, and try out the plans."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from clickmill.cli import batches, streams


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from spark-submit or spark-defaults.conf."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    args.command(args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    batches.add_commands(subparsers)
    return parser
