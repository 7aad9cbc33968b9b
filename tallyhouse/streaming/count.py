"""Streaming vote count that consumes ballots and publishes tally updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import descending_sort_key
from tallyhouse.operators.groups import first_per_group
from tallyhouse.operators.messages import (
    decode_ballots,
    decode_updates,
    encode_updates,
    with_event_time,
)
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.audit.ballots import ALLOWED_LATENESS
from tallyhouse.plans.counting.counts import COUNT_KEY, count_votes, enrich_counts
from tallyhouse.plans.counting.lookup import read_lookup
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, FolderTopic, Sink, TableSource, Topic
from tallyhouse.streaming.runner import start_stateful, await_queries


def start_count(
    ballots: Topic,
    source: TableSource,
    sink: Sink,
    checkpoint_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Count ``ballots`` per constituency and candidate, and publish each batch's updated counts to ``sink``.

    The first run reads from the earliest offset; later runs resume from ``checkpoint_dir``. Only the four required
    fields of the eleven in the ballot schema are decoded. The name lookup is reloaded from ``source`` for every
    batch.

    The watermark only tracks event time in the query's progress reports: ``voted_time`` is not part of the grouping
    key, so late ballots are never dropped.
    """
    events = with_event_time(
        decode_ballots(ballots.stream(pace), "id", *COUNT_KEY, "voted_time")
    )
    counts = count_votes(
        events.withWatermark("voted_time", f"{ALLOWED_LATENESS} seconds")
    )

    def publish_counts(updated_counts: DataFrame, token: str) -> None:
        sink.publish(
            encode_updates(enrich_counts(updated_counts, read_lookup(source))), token
        )

    return start_stateful(counts, "update", publish_counts, checkpoint_dir, pace)


def get_latest_updates(updates: Topic) -> DataFrame:
    """Return the latest update per constituency and candidate from a tally topic."""
    latest = first_per_group(
        decode_updates(updates.read()), COUNT_KEY, descending_sort_key("msg_offset")
    )
    return latest.drop("msg_offset")


def live_vote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entire ballot stream and return the latest published counts, enriched with names."""
    source = DataFolder(spark, data_dir)
    output = new_work_folder(spark, "count")
    updates = FolderTopic(spark, f"{output}/tally_messages")
    updates.create()
    await_queries(
        start_count(
            source.topic("ballot_messages"), source, updates, f"{output}/progress"
        )
    )
    return get_latest_updates(updates)
