"""Message topics backed by Kafka or a directory. Both return rows with the ``schemas.MESSAGE`` schema."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftleft,
)
from pyspark.sql.types import StructType

from tallyhouse.pace import TriggerConfig
from tallyhouse.schemas import MESSAGE
from tallyhouse.sources import folders
from tallyhouse.sources.stored_table import StoredTable

# Kafka offsets are per partition. Storing the partition in the low bits makes msg_offset unique across the topic.
_PARTITION_BITS = 16

# Size in bits of the id range that ``monotonically_increasing_id`` assigns to each task.
_TASK_RANGE_BITS = 33

_MESSAGES_PER_REPLAY_FILE = 100_000


class Sink(Protocol):
    """A destination for messages."""

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Publish each row's ``msg_value``, keyed by ``msg_key`` if that column is present.

        ``token`` identifies the batch, so that an idempotent sink can skip a retried write.
        """


class Topic(Sink, Protocol):
    """A sink whose messages can be read back."""

    def create(self) -> None:
        """Ensure that the topic can be subscribed to before its first message."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self, pace: TriggerConfig = TriggerConfig()) -> DataFrame:
        """Read the messages as a stream."""


def stream_files(
    spark: SparkSession, path: str, schema: StructType, pace: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, oldest first, regardless of file age."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": pace.files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _select_key_value(messages: DataFrame) -> DataFrame:
    key = col("msg_key") if "msg_key" in messages.columns else lit(None).cast("string")
    return messages.select(key.alias("msg_key"), "msg_value")


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each batch is published atomically and exactly once."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        folders.create(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, pace: TriggerConfig = TriggerConfig()) -> DataFrame:
        return stream_files(self.spark, self.path, MESSAGE, pace)

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Append ``messages`` with offsets that follow those of the previous batch.

        Each task assigns offsets independently from its own range, so offsets have gaps. The commit number is the
        index of the batch's first range.
        """
        log_table = StoredTable(self.spark, self.path, MESSAGE)
        first_range = self._next_range(log_table)
        offset = monotonically_increasing_id() + (first_range << _TASK_RANGE_BITS)
        metadata_columns = {"msg_offset": offset, "msg_time": current_timestamp()}
        log_table.append(
            _select_key_value(messages).withColumns(metadata_columns),
            token,
            first_range,
        )

    def play_in_order(self, num_batches: int, folder: str) -> Iterator["FolderTopic"]:
        """Copy this topic to ``folder`` in ``num_batches`` offset-ordered batches, yielding the copy after each."""
        messages = self.read()
        offset = col("msg_offset")
        quantiles = lit([i / num_batches for i in range(1, num_batches + 1)])
        boundaries = (
            messages.agg(percentile_approx(offset, quantiles)).first()[0]
            or [0] * num_batches
        )[:-1]
        for i, (lower, upper) in enumerate(pairwise([None, *boundaries, None])):
            batch_df = messages if lower is None else messages.filter(offset > lower)
            (
                batch_df if upper is None else batch_df.filter(offset <= upper)
            ).write.parquet(f"{folder}/part{i}")
            yield FolderTopic(self.spark, folder)

    def replay(
        self, num_batches: int, folder: str
    ) -> tuple["FolderTopic", TriggerConfig]:
        """Return a topic and trigger config that replay this topic in about ``num_batches`` micro-batches.

        A micro-batch reads whole files, so a topic with too few files is first split into smaller ones in ``folder``.
        """
        topic, messages = self, self.read()
        if len(messages.inputFiles()) < num_batches:
            records_per_file = min(
                math.ceil(messages.count() / num_batches), _MESSAGES_PER_REPLAY_FILE
            )
            messages.write.option("maxRecordsPerFile", records_per_file).parquet(folder)
            topic = FolderTopic(self.spark, folder)
        return topic, TriggerConfig(
            files_per_batch=max(1, len(topic.read().inputFiles()) // num_batches)
        )

    def _next_range(self, log_table: StoredTable) -> int:
        """Return the index of the next unused offset range.

        The latest commit's file names show how many tasks wrote it. Only a recorded topic without commits is scanned.
        """
        if commits := log_table.commits():
            files = folders.list_names(self.spark, f"{self.path}/{commits[-1].folder}")
            last_task = max(
                int(name.split("-")[1]) for name in files if name.startswith("part-")
            )
            return commits[-1].number + last_task + 1
        if not folders.list_names(self.spark, self.path):
            return 0
        return (
            max(self.read().agg(F.max("msg_offset")).first()[0] or 0, 0)
            // 2**_TASK_RANGE_BITS
            + 1
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector; ``options`` are passed through unchanged.

    Idempotency tokens are ignored, so a batch retried after a failure is delivered twice. Ordering is preserved
    among messages with the same key.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self) -> None:
        """Do nothing: Kafka topics are auto-created by the broker on first use or created by an administrator."""

    def read(self) -> DataFrame:
        return decode_kafka_records(
            self.spark.read.load(
                format="kafka", subscribe=self.name, **self._connection
            )
        )

    def stream(self, pace: TriggerConfig = TriggerConfig()) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": pace.messages_per_batch,
            **self._connection,
        }
        return decode_kafka_records(
            self.spark.readStream.load(format="kafka", subscribe=self.name, **options)
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        records = _select_key_value(messages).toDF("key", "value")
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, decoding keys and values as UTF-8."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class ConsoleSink:
    """A debugging sink that prints the first ``rows_shown`` messages of each batch and persists nothing."""

    rows_shown: int = 20

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        _select_key_value(messages).show(self.rows_shown, truncate=False)
