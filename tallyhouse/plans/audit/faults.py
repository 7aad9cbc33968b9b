"""Validation errors in the ballot and tally topics, grouped by arrival hour to help trace a faulty producer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds
from pyspark.sql.types import StructType

from tallyhouse.functions.times import HOUR, period_start
from tallyhouse.operators.decoding import with_decoded_json
from tallyhouse.operators.findings import explode_findings
from tallyhouse.operators.messages import VOTE_FIELDS
from tallyhouse.schemas import BALLOT, TALLY
from tallyhouse.sources import open_data


def count_ballot_errors(messages: DataFrame) -> DataFrame:
    """Count validation errors in the ballot topic, including missing fields, ``wrong_key`` and ``future_time``."""
    voter_id = col("body.id")
    rules = {
        "wrong_key": voter_id.isNotNull() & ~voter_id.eqNullSafe(col("msg_key")),
        "future_time": col("body.voted_time") > unix_seconds("msg_time"),
    }
    return _count_errors(messages, BALLOT, [*VOTE_FIELDS, "constituency_id"], rules)


def count_update_errors(messages: DataFrame) -> DataFrame:
    """Count validation errors in the tally topic, including missing fields and ``negative_count``."""
    return _count_errors(
        messages,
        TALLY,
        TALLY.fieldNames(),
        {"negative_count": col("body.vote_count") < 0},
    )


def _count_errors(
    messages: DataFrame,
    schema: StructType,
    required_fields: Sequence[str],
    extra_rules: Mapping[str, Column],
) -> DataFrame:
    """Count messages per arrival hour and ``fault``, with the first offset as an example.

    A message is flagged ``unreadable`` if it is not a JSON object, and ``no_<field>`` for each required field that is
    missing, null or of the wrong type. A message with several errors is counted under each of them.
    """
    body = col("body")
    rules = {
        "unreadable": body.isNull(),
        **{
            f"no_{name}": body.isNotNull() & body[name].isNull()
            for name in required_fields
        },
        **extra_rules,
    }
    decoded = with_decoded_json(
        messages,
        "body",
        "msg_value",
        StructType([schema[name] for name in required_fields]),
    )
    checks = [
        (condition, [lit(error_type).alias("fault")])
        for error_type, condition in rules.items()
    ]
    return (
        explode_findings(decoded, ["msg_offset", "msg_time"], checks)
        .groupBy(
            period_start(unix_seconds("msg_time"), HOUR).alias("arrival_hour"), "fault"
        )
        .agg(
            count("*").alias("message_count"), F.min("msg_offset").alias("first_offset")
        )
    )


def message_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid message counts for the ballot and tally topics by arrival hour and error type."""
    ballots, updates = open_data(spark, data_dir).tables(
        "ballot_messages", "tally_messages"
    )
    ballot_errors = count_ballot_errors(ballots).select(
        lit("ballot_messages").alias("topic"), "*"
    )
    return ballot_errors.union(
        count_update_errors(updates).select(lit("tally_messages"), "*")
    )
