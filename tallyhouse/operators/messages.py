"""Serialize and deserialize ballot and tally update messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, timestamp_seconds, to_json
from pyspark.sql.types import StructType

from tallyhouse.operators.decoding import with_decoded_json
from tallyhouse.schemas import BALLOT, TALLY

# The ballot fields that define a vote: voter, candidate and event time.
VOTE_FIELDS = ("id", "candidate_id", "voted_time")

# An update missing any of these fields cannot be applied to a tally.
_REQUIRED_UPDATE_FIELDS = ("candidate_id", "vote_count")


def decode_ballots(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the given ``fields`` of the ballot schema (all eleven by default) to each message as columns.

    Unparseable values become null, and no message is dropped. Request only the fields a job needs: Spark does not
    prune the others automatically, and skipping a field is cheaper than converting it.
    """
    return _with_decoded_fields(messages, BALLOT, fields or BALLOT.fieldNames())


def with_event_time(ballots: DataFrame) -> DataFrame:
    """Convert ``voted_time`` from epoch seconds to a timestamp."""
    return ballots.withColumn("voted_time", timestamp_seconds("voted_time"))


def encode_ballots(ballots: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the voter id) and ``msg_value`` (JSON with all eleven fields, including nulls)."""
    value = to_json(struct(*BALLOT.fieldNames()), {"ignoreNullFields": "false"})
    return ballots.withColumns({"msg_key": col("id"), "msg_value": value})


def decode_updates(messages: DataFrame, *fields: str) -> DataFrame:
    """Return valid updates with ``candidate_id``, ``vote_count``, ``fields`` (all by default) and ``msg_offset``."""
    field_names = [
        name
        for name in TALLY.fieldNames()
        if not fields or name in (*_REQUIRED_UPDATE_FIELDS, *fields)
    ]
    updates = _with_decoded_fields(messages, TALLY, field_names).select(
        *field_names, "msg_offset"
    )
    return updates.dropna(subset=_REQUIRED_UPDATE_FIELDS)


def encode_updates(tally: DataFrame) -> DataFrame:
    """Add ``msg_value``: the seven update fields as compact JSON, omitting nulls."""
    return tally.withColumn(
        "msg_value", to_json(struct(*TALLY.fieldNames()), {"ignoreNullFields": "true"})
    )


def _with_decoded_fields(
    messages: DataFrame, schema: StructType, field_names: Sequence[str]
) -> DataFrame:
    pruned_schema = StructType([schema[name] for name in field_names])
    return with_decoded_json(messages, "_fields", "msg_value", pruned_schema).select(
        *messages.columns, "_fields.*"
    )
