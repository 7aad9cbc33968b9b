"""Shared CLI options, and the context that resolves them to folders, topics and databases."""

import os
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.setup.field import MAJOR_PARTIES
from tallyhouse.queries import QUERIES
from tallyhouse.schemas import ELECTION_TABLES
from tallyhouse.sources import (
    ConsoleSink,
    Database,
    DataFolder,
    Sink,
    TableSource,
    Topic,
    open_data,
    open_topic,
)
from tallyhouse.streaming.nominations import FORM_ORDER_COLUMNS

# Read database credentials from environment variables to keep them out of the process list.
USER_ENV_VAR = "TALLYHOUSE_DB_USER"
PASSWORD_ENV_VAR = "TALLYHOUSE_DB_PASSWORD"

CONSOLE = "console"


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` pair."""
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _location_option(metavar: str, help_text: str) -> dict:
    return {"required": True, "metavar": metavar, "help": help_text}


def _int_option(default: int, help_text: str) -> dict:
    return {
        "type": int,
        "default": default,
        "metavar": "N",
        "help": f"{help_text} (default: {default})",
    }


# Keyword arguments for ``add_argument``, keyed by option name.
OPTIONS = {
    "--data": _location_option("FOLDER", "the data folder to read"),
    "--tables": _location_option(
        "SOURCE",
        "the election tables: a data folder, a JDBC address or catalog:NAMESPACE",
    ),
    "--ballots": _location_option(
        "TOPIC", "the ballot topic: a folder or kafka://host:port/name"
    ),
    "--updates": _location_option(
        "TOPIC",
        f"the tally topic: a folder, kafka://host:port/name or, for a preview, {CONSOLE}",
    ),
    "--output": _location_option(
        "FOLDER", "where the job writes; give the same folder again to resume"
    ),
    "--progress": _location_option(
        "FOLDER",
        "where the stream saves its progress; give the same folder again to resume",
    ),
    "--database": _location_option("ADDRESS", "a JDBC address"),
    "--only": {
        "nargs": "+",
        "choices": ELECTION_TABLES,
        "default": ELECTION_TABLES,
        "help": "just these tables",
    },
    "--namespace": _location_option("NAME", "a namespace of Spark's catalog"),
    "--db-schema": {
        "metavar": "NAME",
        "help": "the database schema that holds the tables",
    },
    "--db-connections": _int_option(1, "how many tasks may use the database at once"),
    "--interval": {
        "type": float,
        "metavar": "SECONDS",
        "help": "start a batch this often until stopped (default: work through what has arrived, then end)",
    },
    "--files-per-batch": _int_option(
        TriggerConfig.files_per_batch, "the most files of a folder in one batch"
    ),
    "--messages-per-batch": _int_option(
        TriggerConfig.messages_per_batch, "the most Kafka messages in one batch"
    ),
    "--register": {
        "nargs": 2,
        "metavar": ("PARTIES", "CONSTITUENCIES"),
        "help": "paths of JSON array files (default: the data folder's register_files)",
    },
    "--majors": {
        "nargs": "*",
        "default": MAJOR_PARTIES,
        "metavar": "ID",
        "help": "the ids of the major parties",
    },
    "--seed": _int_option(DEFAULT_SEED, "the seed of random draws"),
    "--forms": {
        "choices": FORM_ORDER_COLUMNS,
        "default": "candidate_intake",
        "help": "the dataset that holds the nominations",
    },
    "--recreate": {
        "action": "store_true",
        "help": "first drop the five tables from the database, with their rows",
    },
    "--preview": _int_option(
        ConsoleSink.rows_shown,
        f"how many updates of each batch {CONSOLE} prints; it keeps none",
    ),
    "--board": _location_option(
        "FOLDER", "the output of a board, which may still be running"
    ),
    "--state": {
        "metavar": "NAME",
        "help": "the chosen state (default: list what can be chosen)",
    },
    "--constituency": {
        "metavar": "NAME",
        "help": "the chosen constituency (default: the whole state)",
    },
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name that list-queries prints",
    },
    "--set": {
        "type": assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result as a table instead of printing its start",
    },
    "table": {"metavar": "FOLDER", "help": "a table that a job wrote"},
    "--rows": _int_option(20, "how many rows to print"),
}

DATABASE_OPTIONS = ("--db-schema", "--db-connections")
TABLE_OPTIONS = ("--tables", *DATABASE_OPTIONS)
UPDATE_SINK_OPTIONS = ("--updates", "--preview")
MICRO_BATCH_OPTIONS = ("--interval", "--files-per-batch", "--messages-per-batch")


class Invocation:
    """A command's parsed ``arguments`` and the sources and sinks they refer to. Spark is started lazily."""

    def __init__(self, arguments: Namespace, spark_factory: Callable[[], SparkSession]):
        self.arguments = arguments
        self._start_spark = spark_factory

    @cached_property
    def spark(self) -> SparkSession:
        return self._start_spark()

    @property
    def data(self) -> DataFolder:
        return DataFolder(self.spark, self.arguments.data)

    @property
    def tables(self) -> TableSource:
        location = self.arguments.tables
        return (
            self.database(location)
            if location.startswith("jdbc:")
            else open_data(self.spark, location)
        )

    @property
    def ballots(self) -> Topic:
        return self._topic(self.arguments.ballots)

    @property
    def updates(self) -> Topic:
        return self._topic(self.arguments.updates)

    @property
    def update_sink(self) -> Sink:
        return (
            ConsoleSink(self.arguments.preview)
            if self.arguments.updates == CONSOLE
            else self.updates
        )

    @property
    def output(self) -> str:
        return self.arguments.output

    @property
    def target(self) -> DataFolder:
        return DataFolder(self.spark, self.output)

    @property
    def pace(self) -> TriggerConfig:
        return TriggerConfig(
            self.arguments.interval,
            self.arguments.files_per_batch,
            self.arguments.messages_per_batch,
        )

    def database(self, url: str) -> Database:
        credentials = os.environ.get(USER_ENV_VAR), os.environ.get(PASSWORD_ENV_VAR)
        return Database(
            self.spark,
            url,
            *credentials,
            self.arguments.db_schema,
            self.arguments.db_connections,
        )

    def _topic(self, location: str) -> Topic:
        """Open a topic. With ``--interval``, create it in case the producer has not started; otherwise it must exist."""
        topic = open_topic(self.spark, location)
        if getattr(self.arguments, "interval", None) is not None:
            topic.create()
        return topic
