"""CLI with one subcommand per job. Arguments can also be read from a file, one per line, passed as ``@file``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tallyhouse.cli import batch, live, reading
from tallyhouse.cli.options import OPTIONS, Invocation, assignment
from tallyhouse.session import build_session

COMMANDS = (*batch.COMMANDS, *live.COMMANDS, *reading.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Election data work on Apache Spark.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command, option_names in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.command(
            Invocation(args, lambda: build_session(args.master, dict(args.conf)))
        )
    except (AnalysisException, FileNotFoundError) as exc:
        raise SystemExit(f"tallyhouse: {exc}") from exc
