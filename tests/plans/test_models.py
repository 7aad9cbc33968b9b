"""Tests for models and estimates, checked against Python reference implementations and held-out data."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, struct, when

from tallyhouse.functions.times import HOUR
from tallyhouse.plans.models.anomalies import unusual_polling_scores
from tallyhouse.plans.models.forecast import (
    MORNING_END,
    forecast_final_shares,
    forecast_shares,
)
from tallyhouse.plans.models.propensity import fit_turnout, score_turnout, turnout_model
from tallyhouse.plans.models.segments import constituency_segments
from tallyhouse.plans.models.shares import reweighted_party_share
from tallyhouse.sources import DataFolder
from tallyhouse.sources.stored_table import load_table
from tests.awkward_election import write_edge_case_election
from tests.support import (
    OPENING_SECOND,
    SMALL_ELECTION,
    to_multiset,
    ballot,
    candidate,
    get_test_data_dir,
    make_messages,
    read_rows,
    collect_records,
    vote,
    voter,
    write_folder,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_election(tmp_path_factory.mktemp("awkward"), seed=3)


def read_rows_by_id(data_dir: str, table_name: str) -> dict[str, dict]:
    return {row["id"]: row for row in read_rows(data_dir, table_name)}


@pytest.mark.parametrize(
    "query",
    [
        reweighted_party_share,
        turnout_model,
        forecast_final_shares,
        constituency_segments,
        unusual_polling_scores,
    ],
)
def test_empty_election_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_folder(tmp_path)).collect() == []


@pytest.mark.parametrize("sweeps", [0, 1, 2, 10])
def test_cell_level_raking_matches_row_level_raking(spark, awkward, sweeps):
    voters = read_rows_by_id(awkward, "voters")
    candidates = read_rows_by_id(awkward, "candidates")
    attributes = {
        key: (row["constituency_id"], row["gender"], row["age"] // 10)
        for key, row in voters.items()
    }
    votes = [
        row
        for row in read_rows(awkward, "votes")
        if row["voter_id"] in voters and row["candidate_id"] in candidates
    ]
    weights = [1.0] * len(votes)
    for dimension in [0, 1, 2] * sweeps:
        targets, totals = (
            Counter(values[dimension] for values in attributes.values()),
            Counter(),
        )
        categories = [attributes[row["voter_id"]][dimension] for row in votes]
        for category, weight in zip(categories, weights):
            totals[category] += weight
        weights = [
            weight * targets[category] / totals[category]
            for category, weight in zip(categories, weights)
        ]
    weights_by_party = defaultdict(list)
    for row, weight in zip(votes, weights):
        weights_by_party[candidates[row["candidate_id"]]["party_id"]].append(
            weight / sum(weights)
        )

    shares = reweighted_party_share(spark, awkward, sweeps).collect()
    assert len(shares) == len(weights_by_party)
    for party_id, *metrics in shares:
        party_weights = weights_by_party[party_id]
        assert metrics == pytest.approx(
            [len(party_weights), len(party_weights) / len(votes), sum(party_weights)],
            rel=1e-9,
        )


def test_turnout_model_is_no_worse_than_age_baseline_on_holdout(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.1")
    scores = collect_records(
        score_turnout(
            *DataFolder(spark, data_dir).tables("voters", "votes"), str(tmp_path)
        )
    )
    age_decades = {
        key: row["age"] // 10
        for key, row in read_rows_by_id(data_dir, "voters").items()
    }
    train_labels = defaultdict(list)
    holdout = [row for row in scores if row["held_out"]]
    for row in (row for row in scores if not row["held_out"]):
        train_labels[age_decades[row["voter_id"]]].append(row["voted"])
    rates = {decade: fmean(labels) for decade, labels in train_labels.items()}
    overall_rate = fmean(label for labels in train_labels.values() for label in labels)
    baseline_mse = fmean(
        (rates.get(age_decades[row["voter_id"]], overall_rate) - row["voted"]) ** 2
        for row in holdout
    )
    model_mse = fmean((row["probability"] - row["voted"]) ** 2 for row in holdout)

    assert len(holdout) / len(scores) == pytest.approx(0.2, abs=0.01)
    assert model_mse <= baseline_mse
    assert tuple(load_table(spark, f"{tmp_path}/errors").first()) == pytest.approx(
        (len(holdout), model_mse, baseline_mse)
    )


def test_turnout_model_scores_all_voters_without_holdout_leakage(
    spark, awkward, tmp_path
):
    voters_df, votes_df = DataFolder(spark, awkward).tables("voters", "votes")
    scores_df = score_turnout(voters_df, votes_df, f"{tmp_path}/first")
    voted_ids = {row["voter_id"] for row in read_rows(awkward, "votes")}
    assert to_multiset(scores_df, "voter_id", "voted") == {
        (key, key in voted_ids): 1 for key in read_rows_by_id(awkward, "voters")
    }
    assert all(0 < row.probability < 1 for row in scores_df.collect())

    train_votes_df = votes_df.join(
        scores_df.filter("held_out"), "voter_id", "left_anti"
    )
    rescored_df = score_turnout(voters_df, train_votes_df, f"{tmp_path}/second")
    before, after = (
        dict(df.select("voter_id", "probability").collect())
        for df in (scores_df, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_turnout_model_predicts_zero_without_votes(spark, tmp_path):
    scores_df = turnout_model(
        spark, write_folder(tmp_path, voters=[voter(f"v{i}") for i in range(20)])
    )
    assert to_multiset(scores_df, "probability") == {(0.0,): 20}


def test_turnout_fit_converges_with_one_coefficient_per_constituency(spark):
    labels_df = (
        spark.range(1000)
        .select("id", explode(lit([True, False])).alias("voted"))
        .coalesce(1)
    )
    features = struct(
        lit(40).alias("age_decade"),
        lit("male").alias("gender"),
        col("id").alias("constituency_id"),
    )
    voter_count = when(col("voted") == (col("id") % 2 == 0), 9_000_000).otherwise(
        1_000_000
    )
    model = fit_turnout(
        labels_df.select("voted", features.alias("kind"), voter_count.alias("voters"))
    ).stages[-1]
    shared_coefs, constituency_coefs = np.split(model.coefficients.toArray(), [3])
    assert sorted(
        constituency_coefs + shared_coefs.sum() + model.intercept
    ) == pytest.approx([-math.log(9)] * 500 + [math.log(9)] * 500, abs=1e-3)


def test_forecast_outperforms_morning_share_baseline(spark, tmp_path):
    forecasts_df = forecast_final_shares(
        spark, get_test_data_dir("sf0.1"), output=str(tmp_path)
    )
    by_constituency = defaultdict(list)
    for constituency_id, _, *metrics in forecasts_df.collect():
        by_constituency[constituency_id].append(metrics)
    assert all(
        sum(row[2] for row in rows) == pytest.approx(1)
        for rows in by_constituency.values()
    )
    early, final, forecast = np.concatenate(
        [rows / np.sum(rows, axis=0) for rows in by_constituency.values()]
    ).T
    errors = abs(forecast - final).mean(), abs(early - final).mean()
    assert forecast.min() >= 0
    assert errors[0] < errors[1]
    assert tuple(load_table(spark, f"{tmp_path}/errors").first()) == pytest.approx(
        (len(final), *errors)
    )


def test_forecast_does_not_leak_later_votes_from_same_constituency(spark, awkward):
    votes_df, candidates_df, voters_df = DataFolder(spark, awkward).tables(
        "votes", "candidates", "voters"
    )
    k1_candidate_ids = [
        key
        for key, row in read_rows_by_id(awkward, "candidates").items()
        if row["constituency_id"] == "K1"
    ]
    censored_df = votes_df.filter(
        ~col("candidate_id").isin(k1_candidate_ids) | (col("voting_time") < MORNING_END)
    )
    assert censored_df.count() < votes_df.count()
    is_k1 = col("constituency_id") == "K1"
    forecast_dfs = [
        forecast_shares(df, candidates_df, voters_df).filter(is_k1)
        for df in (votes_df, censored_df)
    ]
    before, after = (
        dict(df.select("candidate_id", "forecast_fraction").collect())
        for df in forecast_dfs
    )
    assert sorted(before) == sorted(k1_candidate_ids)
    assert after == pytest.approx(before)


def test_constituencies_are_assigned_to_nearest_centroid(spark):
    data_dir = get_test_data_dir("sf0.01")
    candidates = read_rows_by_id(data_dir, "candidates")
    party_ids = list({row["party_id"] for row in candidates.values()})
    counts = defaultdict(lambda: np.zeros(len(party_ids)))
    for candidate_row in (
        candidates.get(row["candidate_id"]) for row in read_rows(data_dir, "votes")
    ):
        if candidate_row and candidate_row["constituency_id"] is not None:
            counts[candidate_row["constituency_id"]][
                party_ids.index(candidate_row["party_id"])
            ] += 1

    segments_df = constituency_segments(spark, data_dir)
    constituency_ids, vote_counts, segments, distances = map(
        np.array, zip(*segments_df.collect())
    )
    assert sorted(zip(constituency_ids, vote_counts)) == sorted(
        (key, votes.sum()) for key, votes in counts.items()
    )
    assert set(segments) == set(range(6))
    profiles = np.array([counts[key] / counts[key].sum() for key in constituency_ids])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(constituency_ids)), segments]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert to_multiset(constituency_segments(spark, data_dir)) == to_multiset(
        segments_df
    )


def test_few_distinct_profiles_get_one_segment_each(spark, tmp_path):
    candidates = [
        candidate("a", "P1", "K1"),
        candidate("b", "P1", "K2"),
        candidate("c", None, "K3"),
    ]
    votes = [vote("v1", "a"), vote("v2", "a"), vote("v3", "b"), vote("v4", "c")]
    rows = sorted(
        constituency_segments(
            spark, write_folder(tmp_path, candidates=candidates, votes=votes)
        ).collect()
    )
    assert [row.segment for row in rows] in ([0, 0, 1], [1, 1, 0])
    assert {row.distance for row in rows} == {0}


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng = random.Random(13)
    outage = ("K1", 2)
    stuck_terminal = ("K2", 5)
    ballot_stuffing = ("K3", 7)
    constituencies = [f"K{i}" for i in range(20)]
    voters = [
        voter(f"{constituency}-{i}", constituency_id=constituency)
        for constituency in constituencies
        for i in range(600)
    ]
    ballots, votes = [], []
    for voter_row in voters:
        constituency, second = voter_row["constituency_id"], rng.randrange(10 * HOUR)
        constituency_hour = (constituency, second // HOUR)
        candidate_id = f"{constituency}-{'P1' if constituency_hour == ballot_stuffing else rng.choice(['P1', 'P2'])}"
        if constituency_hour != outage:
            votes.append(vote(voter_row["id"], candidate_id, second))
            copies = (
                3 if constituency_hour == stuck_terminal else 1 + (rng.random() < 0.04)
            )
            ballots += [
                ballot(voter_row["id"], candidate_id, second, constituency)
            ] * copies
    candidates = [
        candidate(f"{constituency}-{party}", party, constituency)
        for constituency in constituencies
        for party in ("P1", "P2")
    ]
    data_dir = write_folder(
        tmp_path,
        voters=voters,
        votes=votes,
        candidates=candidates,
        ballot_messages=make_messages(*ballots),
    )

    ranked = collect_records(unusual_polling_scores(spark, data_dir))
    assert [row["review_rank"] for row in ranked] == list(range(1, 201))
    reasons = {
        (
            row["constituency_id"],
            (row["hour_start"].timestamp() - OPENING_SECOND) // HOUR,
        ): row["main_reason"]
        for row in ranked[:3]
    }
    assert reasons.pop(outage) in ("turnout", "pace")
    assert reasons == {stuck_terminal: "resends", ballot_stuffing: "party_mix"}


@pytest.mark.parametrize(
    ("hours", "silent"),
    [({}, [2]), ({"opens": "2026-04-14T07:00", "closes": "2026-04-14T13:00"}, [2, 5])],
)
def test_hours_with_no_votes_nationwide_rank_first(spark, tmp_path, hours, silent):
    constituencies = [f"K{i}" for i in range(5)]
    events = [
        (f"{constituency}-{hour}-{i}", constituency, hour * HOUR + i)
        for constituency in constituencies
        for hour in (0, 1, 3, 4)
        for i in range(30)
    ]
    data_dir = write_folder(
        tmp_path,
        candidates=[
            candidate(constituency, constituency=constituency)
            for constituency in constituencies
        ],
        voters=[
            voter(voter_id, constituency_id=constituency)
            for voter_id, constituency, _ in events
        ],
        votes=[vote(*event) for event in events],
        ballot_messages=make_messages(*(ballot(*event, event[1]) for event in events)),
    )
    ranked = collect_records(unusual_polling_scores(spark, data_dir, **hours))
    flagged = [row for row in ranked if row["score"] > 3]
    assert Counter(
        (row["hour_start"].timestamp() - OPENING_SECOND) // HOUR for row in flagged
    ) == dict.fromkeys(silent, 5)
    assert {row["main_reason"] for row in flagged} == {"national_dip"}


def test_uniformly_high_resend_rate_is_not_anomalous(spark, tmp_path):
    ballots = [
        ballot(f"v{i}", "c1", hour * HOUR + i)
        for hour, count in enumerate([5, 5, 5, 5, 300])
        for i in range(count)
    ]
    data_dir = write_folder(
        tmp_path,
        voters=[voter("v1")],
        ballot_messages=make_messages(*ballots * 9),
        **SMALL_ELECTION,
    )
    assert to_multiset(unusual_polling_scores(spark, data_dir), "resends_z") == {
        (0.0,): 5
    }


def test_anomaly_scores_are_finite_for_edge_case_data(spark, awkward):
    scores = [row.score for row in unusual_polling_scores(spark, awkward).collect()]
    assert scores == sorted(scores, reverse=True)
    assert scores and all(map(math.isfinite, scores))


def test_outlier_timestamps_and_unknown_constituencies_do_not_fan_out(spark, tmp_path):
    outliers = [
        ballot(f"stray{i}", "c1", -i * HOUR, f"unknown{i}") for i in range(1, 201)
    ]
    normal_ballots = [ballot(f"v{i}", "c1", i) for i in range(2000)]
    voters = [voter("v1"), voter("without a poll", constituency_id="K9")]
    data_dir = write_folder(
        tmp_path,
        voters=voters,
        ballot_messages=make_messages(*outliers, *normal_ballots),
        **SMALL_ELECTION,
    )
    assert to_multiset(unusual_polling_scores(spark, data_dir), "ballots") == {
        (1,): 200,
        (2000,): 1,
    }
