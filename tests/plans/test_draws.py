"""Tests for the random sampling queries: output constraints, distributions and seed reproducibility."""

import math
from collections import defaultdict

import pytest

from tallyhouse.plans.audit.ledger import audit_sample_of_votes
from tallyhouse.plans.models.shares import quick_count_estimate
from tallyhouse.plans.setup.field import (
    assign_candidate_parties,
    pick_contesting_parties,
    sample_constituencies,
)
from tallyhouse.schemas import DATASETS
from tests.awkward_election import write_edge_case_election
from tests.support import (
    add_file,
    to_multiset,
    candidate,
    get_test_data_dir,
    read_rows,
    collect_records,
    vote,
    write_folder,
)


def make_parties(*ids: str) -> list[dict]:
    return [{"id": party_id, "name": f"Party {party_id}"} for party_id in ids]


def make_nomination_lists(count: int) -> list[dict]:
    return [
        {
            "response_id": response_id,
            "person_kind": "candidate",
            "status_code": 200,
            "results": [None, {}, {}],
        }
        for response_id in range(count)
    ]


@pytest.fixture(scope="module")
def reordered(tmp_path_factory):
    """Copy the sf0.01 data with each dataset reversed and split across three files."""
    data_dir = tmp_path_factory.mktemp("reordered")
    for name in DATASETS:
        rows = read_rows(get_test_data_dir("sf0.01"), name)[::-1]
        for file_index in range(3):
            add_file(data_dir, name, rows[file_index::3])
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        sample_constituencies,
        pick_contesting_parties,
        assign_candidate_parties,
        audit_sample_of_votes,
        quick_count_estimate,
    ],
)
def test_sampling_depends_on_seed_not_input_layout(spark, reordered, query):
    baseline = to_multiset(query(spark, get_test_data_dir("sf0.01")))
    assert baseline == to_multiset(query(spark, reordered))
    assert baseline != to_multiset(query(spark, reordered, seed=7))


def test_constituencies_are_sampled_uniformly_without_replacement(spark, tmp_path):
    constituencies = [
        {"id": f"K{i}", "name": "Same", "state": "North" if i < 500 else "South"}
        for i in range(2000)
    ]
    data_dir = write_folder(tmp_path, constituencies=constituencies)
    sample = collect_records(sample_constituencies(spark, data_dir, size=800))
    assert [row.pop("draw_no") for row in sample] == list(range(1, 801))
    assert len({row["id"] for row in sample}) == 800
    assert all(row in constituencies for row in sample)
    assert sum(row["state"] == "North" for row in sample) == pytest.approx(200, abs=40)
    assert sample_constituencies(spark, data_dir, size=5000).count() == 2000


@pytest.mark.parametrize(
    ("ids", "majors", "size"),
    [
        (["a", "ZHF", "b", "QVL", "c", "d"], ["QVL", "ZHF"], 5),
        (["qvl", "ZHF", "QVL ", "c", "d"], ["ZHF"], 4),
        (["a", "QVL"], ["QVL"], 2),
        ([], [], 0),
    ],
)
def test_selects_major_parties_first_then_up_to_three_others(
    spark, tmp_path, ids, majors, size
):
    parties = collect_records(
        pick_contesting_parties(
            spark, write_folder(tmp_path, parties=make_parties(*ids))
        )
    )
    assert [row["pick_no"] for row in parties] == list(range(1, size + 1))
    assert len({row["id"] for row in parties}) == size
    assert (
        [row["id"] for row in parties[: len(majors)]]
        == [row["id"] for row in parties if row["is_major"]]
        == majors
    )


def test_major_parties_are_assigned_only_to_reserved_positions_at_expected_rate(
    spark, tmp_path
):
    num_lists = 10_000
    feed = make_nomination_lists(num_lists)
    feed += [feed[0], feed[0] | {"response_id": -1, "status_code": 500}]
    data_dir = write_folder(
        tmp_path, person_feed=feed, parties=make_parties("QVL", "ZHF", "a", "b")
    )
    counts = to_multiset(
        assign_candidate_parties(spark, data_dir), "person_no", "party_id"
    )
    expected = {
        (1, "QVL"): 6 / 11,
        (2, "ZHF"): 6 / 11,
        (3, "a"): 1 / 2,
        (3, "b"): 1 / 2,
    }
    expected |= {
        (position, minor_party): 5 / 22 for position in (1, 2) for minor_party in "ab"
    }
    assert counts.total() == 3 * num_lists
    assert {key: count / num_lists for key, count in counts.items()} == pytest.approx(
        expected, abs=2 / math.sqrt(num_lists)
    )


def test_remaining_candidates_get_null_party_without_minor_parties(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, person_feed=make_nomination_lists(50), parties=make_parties("QVL")
    )
    counts = to_multiset(
        assign_candidate_parties(spark, data_dir), "person_no", "party_id"
    )
    assert set(counts) == {(1, "QVL"), (2, "ZHF"), (1, None), (2, None), (3, None)}


def test_audit_sample_covers_every_constituency(spark, tmp_path):
    data_dir = write_edge_case_election(tmp_path, seed=3)
    constituency_by_candidate = {
        row["id"]: row["constituency_id"] for row in read_rows(data_dir, "candidates")
    }
    ledger = defaultdict(set)
    sample = defaultdict(dict)
    for row in read_rows(data_dir, "votes"):
        ledger[constituency_by_candidate.get(row["candidate_id"])].add(
            tuple(row.values())
        )
    for constituency_id, draw_no, vote_count, *sampled_vote in audit_sample_of_votes(
        spark, data_dir
    ).collect():
        assert vote_count == len(ledger[constituency_id])
        sample[constituency_id][tuple(sampled_vote)] = draw_no
    assert set(sample) == set(ledger) - {None}
    for constituency_id, draw_no_by_vote in sample.items():
        assert set(draw_no_by_vote) <= ledger[constituency_id]
        assert sorted(draw_no_by_vote.values()) == list(
            range(1, min(20, len(ledger[constituency_id])) + 1)
        )


def test_audit_sample_is_not_biased_by_candidate_or_time(spark, tmp_path):
    votes = [vote(f"v{i}", "early" if i < 1000 else "late", i) for i in range(4000)]
    data_dir = write_folder(
        tmp_path, votes=votes, candidates=[candidate("early"), candidate("late")]
    )
    sample = to_multiset(
        audit_sample_of_votes(spark, data_dir, size=800), "candidate_id"
    )
    assert sample == pytest.approx({("early",): 200, ("late",): 600}, abs=45)


def test_quick_count_approximates_true_shares(spark, tmp_path):
    choices = ["a"] * 6 + ["b"] * 2 + ["independent", "unknown"]
    votes = [vote(f"v{i}", choices[i % 10]) for i in range(50_000)]
    candidates = [
        candidate("a", "A"),
        candidate("b", "B"),
        candidate("independent", None),
    ]
    data_dir = write_folder(
        tmp_path,
        votes=votes,
        candidates=candidates,
        parties=make_parties("A", "B", "C"),
    )
    estimates = sorted(quick_count_estimate(spark, data_dir).collect())
    sample_size = sum(row.sample_votes for row in estimates)
    assert sample_size == pytest.approx(0.05 * 40_000, abs=180)
    for row, true_share in zip(estimates, (0.75, 0.25, 0), strict=True):
        share = row.sample_votes / sample_size
        assert (row.sample_size, row.estimated_fraction) == (sample_size, share)
        assert row.margin_95 == pytest.approx(
            1.96 * math.sqrt(share * (1 - share) / sample_size)
        )
        assert abs(share - true_share) <= 2 * row.margin_95


def test_quick_count_returns_null_estimates_without_votes(spark, tmp_path):
    estimates_df = quick_count_estimate(
        spark, write_folder(tmp_path, parties=make_parties("A"))
    )
    assert to_multiset(estimates_df) == {("A", "Party A", 0, 0, None, None): 1}
