"""Tests for vote counting and the results board, using elections small enough to verify by hand."""

import json

import pytest

from tallyhouse.operators.messages import decode_updates
from tallyhouse.plans.audit.ballots import uncounted_votes
from tallyhouse.plans.board.parties import parties_with_most_candidates, party_overview
from tallyhouse.plans.board.standings import (
    leader_table,
    rank_results,
    compute_standings,
)
from tallyhouse.plans.counting.counts import (
    COUNT_KEY,
    backfill_tally_log,
    publish_snapshot,
    votes_per_candidate,
)
from tallyhouse.plans.counting.lookup import read_lookup
from tallyhouse.schemas import BIGINT, TALLY, build_schema
from tallyhouse.sources import DataFolder, FolderTopic
from tallyhouse.sources.stored_table import load_table
from tests.support import (
    SMALL_ELECTION,
    to_multiset,
    ballot,
    candidate,
    make_messages,
    write_folder,
)


@pytest.fixture
def election(spark, tmp_path):
    ballots = [
        ballot("v1", "c1"),
        ballot("v1", "c1"),
        ballot("v2", "c1", constituency="K2"),
        ballot(None, "c2"),
    ]
    ballots += [ballot("v3", "independent"), ballot("v4", "nobody")]
    tables = SMALL_ELECTION | {
        "candidates": [
            *SMALL_ELECTION["candidates"],
            candidate("independent", party=None),
        ]
    }
    return DataFolder(
        spark,
        write_folder(
            tmp_path, ballot_messages=make_messages(*ballots, first_offset=59), **tables
        ),
    )


def updates(spark, *rows: tuple[str, str, int, str]):
    """Build tally updates from (constituency, candidate, count, party) tuples, assigning offsets in order."""
    records = [
        (*row, f"Seat {row[0]}", row[1], "North", offset)
        for offset, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, build_schema(TALLY, msg_offset=BIGINT))


def test_votes_are_grouped_by_ballot_constituency_and_enriched_from_candidate(
    spark, election
):
    assert sorted(
        to_multiset(votes_per_candidate(spark, election.path)).elements()
    ) == [
        ("K1", "c1", 2, "Reds", "Hill", "Candidate c1", "North"),
        ("K1", "c2", 0, "Blues", "Hill", "Candidate c2", "North"),
        ("K2", "c1", 1, "Reds", "Hill", "Candidate c1", "North"),
    ]
    expected_uncounted = {
        ("independent", "no_party", 1): 1,
        ("nobody", "unknown_candidate", 1): 1,
    }
    assert to_multiset(uncounted_votes(spark, election.path)) == expected_uncounted


def test_published_snapshot_matches_vote_counts(spark, election, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish_snapshot(election.table("ballot_messages"), read_lookup(election), topic)
    assert to_multiset(topic.read(), "msg_key") == {(None,): 3}
    assert to_multiset(decode_updates(topic.read()).drop("msg_offset")) == to_multiset(
        votes_per_candidate(spark, election.path)
    )


def test_repeated_backfill_overwrites_log(spark, election, tmp_path):
    for _ in range(2):
        backfill_tally_log(
            election.table("ballot_messages"),
            read_lookup(election),
            str(tmp_path / "log"),
        )
    log_df = load_table(spark, str(tmp_path / "log")).orderBy("batch_start", *COUNT_KEY)
    assert [json.loads(row.msg_value)["vote_count"] for row in log_df.collect()] == [
        1,
        2,
        0,
        1,
    ]


def test_standings_keep_max_count_per_candidate(spark):
    rows = [
        ("K1", "a", 3, "P"),
        ("K1", "b", 9, "Q"),
        ("K2", "a", 5, "P"),
        ("K1", "b", 9, "Q"),
        ("K1", "a", 1, "P"),
    ]
    standings_df = compute_standings(updates(spark, *rows))
    assert to_multiset(standings_df, *COUNT_KEY, "vote_count", "msg_offset") == {
        ("K2", "a", 5, 2): 1,
        ("K1", "b", 9, 3): 1,
    }
    assert to_multiset(compute_standings(standings_df)) == to_multiset(standings_df)


def test_board_is_sorted_and_breaks_ties_by_smallest_id(spark):
    standings_df = updates(
        spark,
        ("K2", "d", 4, "Q"),
        ("K2", "c", 4, "P"),
        ("K1", "b", 1, "P"),
        (None, "a", 7, "Q"),
    )
    assert [row.candidate_name for row in leader_table(standings_df).collect()] == [
        "b",
        "c",
    ]
    assert [
        row.candidate_name for row in rank_results(standings_df, "North").collect()
    ] == ["a", "c", "d", "b"]
    assert [
        row.place for row in rank_results(standings_df, "South", "Seat K2").collect()
    ] == [1, 2]
    assert to_multiset(party_overview(standings_df)) == {
        ("P", 2, 2, 5, 31.3, False): 1,
        ("Q", 2, 0, 11, 68.8, True): 1,
    }


def test_top_parties_are_limited_to_five_despite_ties(spark):
    party_sizes = {"a": 1, "h": 3, "c": 3, "d": 2, "e": 3, "f": 3, "g": 3, "b": 3}
    rows = [
        ("K1", f"{party}{i}", 0, party)
        for party, size in party_sizes.items()
        for i in range(size)
    ]
    top_parties = parties_with_most_candidates(updates(spark, *rows)).collect()
    assert [(row.party_name, row.in_top_three) for row in top_parties] == list(
        zip("bcefg", [True] * 3 + [False] * 2)
    )
