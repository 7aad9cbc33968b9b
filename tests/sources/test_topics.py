"""Topic tests. No broker is started: Kafka URLs are fake, and only the calls to the connector are checked."""

from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tallyhouse.pace import TriggerConfig
from tallyhouse.schemas import MESSAGE
from tallyhouse.sources import ConsoleSink, DataFolder, FolderTopic, open_topic
from tests.plan_watch import watching_plans
from tests.support import (
    OPENING,
    to_multiset,
    make_messages,
    collect_records,
    vote,
    write_folder,
)

KAFKA_RECORD = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def values(spark, text: str, count: int = 5):
    return spark.range(count).select(lit(text).alias("msg_value"))


def test_folder_topic_publish_is_idempotent_and_ordered(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    topic.create()
    assert topic.read().isEmpty()
    for text, count, token in [
        ("a", 5, "one"),
        ("b", 0, "two"),
        ("a", 5, "one"),
        ("c", 5, None),
    ]:
        topic.publish(values(spark, text, count), token)
    messages = collect_records(topic.read().orderBy("msg_offset"))
    assert "".join(message["msg_value"] for message in messages) == "aaaaaccccc"
    assert len({message["msg_offset"] for message in messages}) == 10


def test_offsets_continue_after_existing_messages(spark, tmp_path):
    write_folder(tmp_path, ballot_messages=make_messages("old", first_offset=70))
    topic = FolderTopic(spark, str(tmp_path / "ballot_messages.parquet"))
    topic.publish(values(spark, "new"))
    assert topic.read().orderBy("msg_offset").first().msg_value == "old"
    assert topic.read().select("msg_offset").distinct().count() == 6


def test_replay_splits_single_file_into_batches(spark, tmp_path):
    data_dir = write_folder(tmp_path / "data", tally_messages=make_messages(*"abcdefg"))
    source_topic = DataFolder(spark, data_dir).topic("tally_messages")
    replay_topic, trigger = source_topic.replay(3, str(tmp_path / "replay"))
    assert (len(replay_topic.read().inputFiles()), trigger.files_per_batch) == (3, 1)
    assert to_multiset(replay_topic.read()) == to_multiset(source_topic.read())


def test_replays_messages_in_offset_order(spark, tmp_path):
    source_topic = DataFolder(
        spark, write_folder(tmp_path, tally_messages=make_messages(*"abcdef")[::-1])
    ).topic("tally_messages")
    snapshots = [
        sorted(to_multiset(topic.read(), "msg_value"))
        for topic in source_topic.play_in_order(3, str(tmp_path / "played"))
    ]
    assert snapshots == [list(zip(payloads)) for payloads in ("ab", "abcd", "abcdef")]


def test_publish_runs_only_the_write_job(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    plans = []
    with watching_plans(plans.append):
        for text in "abc":
            topic.publish(values(spark, text))
    assert len(plans) == 3


def test_rewritten_table_cannot_be_streamed(spark, tmp_path):
    folder = DataFolder(spark, write_folder(tmp_path, votes=[vote("v1", "c1")]))
    ledger = folder.working_copy("votes", folder)
    assert folder.stream("votes").isStreaming
    ledger.clear()
    assert folder.table("votes").isEmpty()
    with pytest.raises(ValueError, match="rewritten"):
        folder.stream("votes")


def test_converts_kafka_records_to_messages_with_unique_offsets(spark):
    records = [
        (b"v1", "é".encode(), 0, 0, OPENING),
        (None, None, 1, 0, OPENING),
        (b"v1", b"later", 0, 1, OPENING),
    ]
    session = Mock()
    session.readStream.load.return_value = spark.createDataFrame(records, KAFKA_RECORD)
    stream = open_topic(session, "kafka://a:1,b:2/ballots").stream(
        TriggerConfig(messages_per_batch=20)
    )
    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "ballots",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 20,
    }
    assert stream.schema.simpleString() == MESSAGE.simpleString()
    assert [row.msg_value for row in stream.orderBy("msg_offset").collect()] == [
        "é",
        None,
        "later",
    ]


def test_kafka_url_accepts_options_and_requires_topic(spark):
    session = Mock()
    open_topic(session, "kafka://a:1/ballots?startingOffsets=latest").stream()
    assert session.readStream.load.call_args.kwargs["startingOffsets"] == "latest"
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(session, "kafka://a:1")


def test_kafka_publish_writes_key_and_value_columns(spark):
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        open_topic(spark, "kafka://a:1/tally").publish(values(spark, "x"))
    assert mock_save.call_args.args[0]._df.dtypes == [
        ("key", "string"),
        ("value", "string"),
    ]
    options = {
        "format": "kafka",
        "mode": "append",
        "topic": "tally",
        "kafka.bootstrap.servers": "a:1",
    }
    assert mock_save.call_args.kwargs == options


def test_console_sink_does_not_truncate_values(spark, capsys):
    ConsoleSink().publish(values(spark, "x" * 300))
    assert "x" * 300 in capsys.readouterr().out
