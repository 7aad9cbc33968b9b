"""Tests for the audit output tables and sketch accuracy. The malformed messages are synthetic."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.plans.audit.sketches import (
    approx_delay_quantiles,
    approx_distinct_voters,
    approx_frequent_voter_ids,
)
from tallyhouse.plans.audit.verdicts import audit_ballots
from tallyhouse.sources import DataFolder
from tallyhouse.sources.stored_table import load_table
from tests.support import (
    OPENING_SECOND,
    SMALL_ELECTION,
    add_file,
    to_multiset,
    ballot,
    make_messages,
    voter,
    write_folder,
)


def test_each_message_is_either_valid_or_quarantined(spark, tmp_path):
    payloads = [
        ballot("v1", "c2", 9),
        ballot("v1", "c1", 5),
        ballot("v1", "c1", 5),
        ballot("v1", "c3"),
        '{"id": "v1", ',
    ]
    messages = make_messages(*payloads, ballot("v9", "c9"), ballot("v1", "c9"))
    source = DataFolder(
        spark,
        write_folder(
            tmp_path, voters=[voter("v1")], ballot_messages=messages, **SMALL_ELECTION
        ),
    )
    audit_ballots(
        *source.tables("ballot_messages", "voters", "candidates"), f"{tmp_path}/out"
    )

    assert to_multiset(
        load_table(spark, f"{tmp_path}/out/valid"), "msg_offset", "candidate_id"
    ) == {(1, "c1"): 1}
    quarantined_rows = sorted(load_table(spark, f"{tmp_path}/out/quarantine").collect())
    verdicts = [
        "second_vote",
        "resent",
        "wrong_constituency",
        "incomplete",
        "unknown_voter",
        "unknown_candidate",
    ]
    assert [row.verdict for row in quarantined_rows] == verdicts
    assert all(
        row.msg_value == messages[row.msg_offset]["msg_value"]
        for row in quarantined_rows
    )


@pytest.fixture(scope="module")
def busy_topic(tmp_path_factory):
    """Write a skewed topic with more distinct voters than any sketch has counters.

    It includes heavy hitters of varying frequency and one ID that accounts for a third of the ballots.
    """
    rng = random.Random(11)
    voter_ids = [f"v{i}" for i in range(70_000)] + [""] * 40_000 + [None] * 500
    voter_ids += [
        f"flood{frequency}"
        for frequency in range(10, 400, 10)
        for _ in range(frequency)
    ]
    rng.shuffle(voter_ids)
    constituency_ids = ["K1"] * 600 + ["K2"] * 300 + [None] * 99 + ["tiny"]
    ballots = [
        ballot(
            voter_id,
            "c1",
            arrival_time + 3 - int(rng.lognormvariate(3, 2)),
            rng.choice(constituency_ids),
        )
        for arrival_time, voter_id in enumerate(voter_ids)
    ]
    data_dir = tmp_path_factory.mktemp("busy")
    messages = make_messages(*ballots, "junk")
    for part in range(4):
        add_file(data_dir, "ballot_messages", messages[part::4])
    return str(data_dir), ballots


def test_approx_distinct_voters_is_within_tolerance(spark, busy_topic):
    data_dir, ballots = busy_topic
    voter_ids = defaultdict(list)
    for record in (record for record in ballots if record["id"] is not None):
        voter_ids["all", None].append(record["id"])
        voter_ids["constituency", record["constituency_id"]].append(record["id"])
    estimates = approx_distinct_voters(spark, data_dir).collect()
    assert len(estimates) == len(voter_ids)
    for scope, constituency_id, ballot_count, estimate in estimates:
        assert ballot_count == len(voter_ids[scope, constituency_id])
        assert estimate == pytest.approx(
            len(set(voter_ids[scope, constituency_id])), rel=0.04
        )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, busy_topic):
    data_dir, ballots = busy_topic
    delays = defaultdict(list)
    for arrival_time, record in enumerate(ballots, OPENING_SECOND):
        delays[record["constituency_id"]].append(arrival_time - record["voted_time"])
    estimates = approx_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(delays)
    for constituency_id, ballot_count, *quantiles, max_delay in estimates:
        sorted_delays = sorted(delays[constituency_id])
        assert (ballot_count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in sorted_delays
            assert (
                bisect_left(sorted_delays, estimate) / ballot_count
                <= probability + 0.005
            )
            assert (
                bisect_right(sorted_delays, estimate) / ballot_count
                >= probability - 0.005
            )


def test_reports_all_heavy_hitters_and_no_infrequent_voters(spark, busy_topic):
    data_dir, ballots = busy_topic
    exact_counts = Counter(
        record["id"] for record in ballots if record["id"] is not None
    )
    threshold = exact_counts.total() / 1000
    estimates = dict(approx_frequent_voter_ids(spark, data_dir).collect())
    assert {
        voter_id for voter_id, count in exact_counts.items() if count > threshold
    } <= set(estimates)
    for voter_id, estimate in estimates.items():
        assert exact_counts[voter_id] >= threshold / 2
        assert estimate == pytest.approx(exact_counts[voter_id], abs=threshold / 2)


def test_sketches_handle_topic_without_ballots(spark, tmp_path):
    data_dir = write_folder(tmp_path, ballot_messages=make_messages("junk"))
    assert to_multiset(approx_distinct_voters(spark, data_dir)) == {
        ("all", None, 0, 0): 1
    }
    assert approx_delay_quantiles(spark, data_dir).isEmpty()
    assert approx_frequent_voter_ids(spark, data_dir).isEmpty()
