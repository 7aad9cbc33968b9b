import json
import math
from collections import Counter
from functools import partial

import pytest

from tallyhouse.operators.messages import VOTE_FIELDS, decode_ballots
from tallyhouse.plans.polling.casting import cast_ballots, run_poll
from tallyhouse.plans.polling.ledger import record_ballots, replay_ledger
from tallyhouse.plans.polling.roll import fetch_page, roll_size
from tallyhouse.schemas import BALLOT, MESSAGE, VOTERS
from tallyhouse.sources import DataFolder, FolderTopic
from tallyhouse.sources.stored_table import load_table
from tests.awkward_election import write_edge_case_election
from tests.support import (
    OPENING_SECOND,
    SMALL_ELECTION,
    to_multiset,
    ballot,
    candidate,
    make_messages,
    read_rows,
    collect_records,
    vote,
    voter,
    write_folder,
)


def test_pagination_returns_remaining_voters_on_partial_last_page(spark):
    voters_df = spark.createDataFrame(
        [voter(f"v{i:03d}") for i in range(105)], VOTERS.schema
    )
    assert tuple(roll_size(voters_df).first()) == (105, 5, 5)
    assert [row.id for row in fetch_page(voters_df, 6).collect()] == [
        "v100",
        "v101",
        "v102",
        "v103",
        "v104",
    ]
    with pytest.raises(ValueError, match="at least one voter"):
        roll_size(voters_df, page_size=0)


def test_voters_choose_uniformly_among_their_constituency_candidates(spark, tmp_path):
    voters = [
        voter(f"v{i}", constituency_id="K1" if i < 9000 else "K2") for i in range(9100)
    ]
    candidates = [
        *SMALL_ELECTION["candidates"],
        candidate("independent", party=None),
        candidate("nowhere", constituency=None),
    ]
    source = DataFolder(
        spark, write_folder(tmp_path, voters=voters, candidates=candidates)
    )
    ballots_df = cast_ballots(spark, source.path)
    assert to_multiset(ballots_df, *VOTERS.columns) == to_multiset(
        source.table("voters")
    )
    expected = {
        ("K1", "c1"): 3000,
        ("K1", "c2"): 3000,
        ("K1", "independent"): 3000,
        ("K2", "c3"): 100,
    }
    assert to_multiset(ballots_df, "constituency_id", "candidate_id") == pytest.approx(
        expected, abs=2 * math.sqrt(9000)
    )


class NonIdempotentTopic(FolderTopic):
    """A topic that ignores the idempotency token, so republishing creates duplicates as it does in Kafka."""

    def publish(self, messages, token=None):
        super().publish(messages)


@pytest.mark.parametrize(
    ("kind", "commits"),
    [(FolderTopic, 2), (FolderTopic, 3), (FolderTopic, 4), (NonIdempotentTopic, 3)],
)
def test_poll_retry_does_not_duplicate_ballots(spark, tmp_path, outages, kind, commits):
    voters = [voter(f"v{i}") for i in range(30)]
    voters += [
        voter("homeless", constituency_id=None),
        voter("uncontested", constituency_id="K9"),
    ]
    source = DataFolder(spark, write_folder(tmp_path, voters=voters, **SMALL_ELECTION))
    topic = kind(spark, str(tmp_path / "topic"))
    target = DataFolder(spark, str(tmp_path / "out"))
    assert outages.interrupt(
        partial(run_poll, source, topic, target, seed=1), tmp_path, commits
    )

    ballots_df = run_poll(source, topic, target, seed=2)
    assert (
        to_multiset(ballots_df, "id")
        == to_multiset(topic.read(), "msg_key")
        == {(f"v{i}",): 1 for i in range(30)}
    )
    assert to_multiset(
        decode_ballots(topic.read()), *BALLOT.fieldNames()
    ) == to_multiset(ballots_df)
    assert to_multiset(target.table("votes")) == to_multiset(ballots_df, *VOTE_FIELDS)
    unmatched_df = load_table(spark, f"{target.path}/reports/voters_without_candidates")
    assert to_multiset(unmatched_df) == {
        ("homeless", None): 1,
        ("uncontested", "K9"): 1,
    }


def test_poll_appends_to_existing_ledger(spark, tmp_path):
    datasets = {
        "voters": [voter("v1"), voter("v2")],
        "votes": [vote("v1", "c1"), vote("moved away", "c2")],
    }
    election = DataFolder(spark, write_folder(tmp_path, **datasets, **SMALL_ELECTION))
    assert to_multiset(
        run_poll(election, FolderTopic(spark, str(tmp_path / "topic")), election), "id"
    ) == {("v2",): 1}
    assert to_multiset(election.table("votes"), "voter_id") == {
        ("v1",): 1,
        ("v2",): 1,
        ("moved away",): 1,
    }


def test_ballot_with_reused_offset_is_recorded_after_topic_rebuild(spark, tmp_path):
    election = DataFolder(
        spark,
        write_folder(tmp_path, voters=[voter("v1"), voter("v2")], **SMALL_ELECTION),
    )
    original_topic, rebuilt_topic = (
        FolderTopic(spark, str(tmp_path / name)) for name in ("lost", "refilled")
    )

    def publish_ballot(topic: FolderTopic, voter_id: str) -> None:
        topic.publish(
            spark.createDataFrame(
                make_messages(ballot(voter_id, "c1")), MESSAGE
            ).coalesce(1)
        )

    publish_ballot(original_topic, "v1")
    publish_ballot(original_topic, "v1")
    record_ballots(original_topic.read(), election, election)
    replay_ledger(
        election.table("votes").coalesce(1), election.table("voters"), rebuilt_topic
    )
    publish_ballot(rebuilt_topic, "v2")
    assert to_multiset(rebuilt_topic.read(), "msg_offset") == to_multiset(
        original_topic.read(), "msg_offset"
    )
    ledger_df = record_ballots(rebuilt_topic.read(), election, election)
    assert to_multiset(ledger_df, "voter_id", "is_new") == {
        ("v1", False): 1,
        ("v2", True): 1,
    }


def test_record_ballots_journals_all_outcomes_and_is_idempotent(spark, tmp_path):
    ballots = [
        ballot("v1", "c1", 9),
        ballot("v1", "c1", 5),
        ballot("v1", "c2"),
        ballot("v9", "c1"),
        ballot("v1", None),
    ]
    datasets = {
        "voters": [voter("v1")],
        "votes": [vote("v1", "c2", 60)],
        "ballot_messages": make_messages(*ballots),
    }
    source = DataFolder(spark, write_folder(tmp_path, **datasets, **SMALL_ELECTION))
    target = DataFolder(spark, str(tmp_path / "out"))
    run_ingest = partial(
        record_ballots, source.table("ballot_messages"), source, target
    )

    assert to_multiset(run_ingest()) == {
        ("v1", "c1", OPENING_SECOND + 5, True): 1,
        ("v1", "c2", OPENING_SECOND + 60, False): 1,
    }
    assert to_multiset(run_ingest(), "is_new") == {(False,): 2}
    journal = collect_records(
        load_table(spark, f"{target.path}/journal/votes").orderBy("msg_offset")
    )
    expected_outcomes = [
        "repeated_id",
        "loaded",
        "existing_id",
        "unknown_parent",
        "null_value",
    ]
    assert [row["outcome"] for row in journal] == expected_outcomes


def test_replayed_messages_match_ledger_joined_with_voters(spark, tmp_path):
    source = DataFolder(spark, write_edge_case_election(tmp_path, seed=3))
    voters_by_id = {row["id"]: row for row in read_rows(source.path, "voters")}
    expected = Counter(
        (
            *voters_by_id[row["voter_id"]].items(),
            ("candidate_id", row["candidate_id"]),
            ("voted_time", row["voting_time"]),
        )
        for row in read_rows(source.path, "votes")
        if row["voter_id"] in voters_by_id
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    replayed_df = replay_ledger(*source.tables("votes", "voters"), topic)

    assert to_multiset(topic.read(), "msg_key", "msg_value") == to_multiset(
        replayed_df, "msg_key", "msg_value"
    )
    messages = [(row, json.loads(row.msg_value)) for row in replayed_df.collect()]
    assert Counter(tuple(payload.items()) for _, payload in messages) == expected
    assert all(
        row[:3] == tuple(payload[field] for field in VOTE_FIELDS)
        for row, payload in messages
    )
    assert not any("\n" in row.msg_value for row, _ in messages)
