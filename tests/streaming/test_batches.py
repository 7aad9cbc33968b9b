"""Tests for streaming job output across micro-batches. Malformed messages are synthetic test data."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.functions.times import HOUR
from tallyhouse.operators.messages import decode_updates
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.board.standings import constituencies_by_state, state_results
from tallyhouse.schemas import MESSAGE
from tallyhouse.sources import DataFolder, FolderTopic, StoredTable, stored_table
from tallyhouse.sources.stored_table import load_table, open_table
from tallyhouse.streaming.activity import SESSION_GAP, sessions_table, start_sessions
from tallyhouse.streaming.alerts import alerts_table, start_alerts
from tallyhouse.streaming.archive import read_archive, start_archive
from tallyhouse.streaming.board import (
    run_election_night,
    serve_results_from_board,
    start_board,
)
from tallyhouse.streaming.confirmations import start_confirmations, unconfirmed_table
from tallyhouse.streaming.count import start_count
from tallyhouse.streaming.leaders import leaders_table, start_leaders
from tallyhouse.streaming.nominations import (
    start_count_with_nominations,
    stream_count_with_changing_candidates,
)
from tallyhouse.streaming.runner import start_stateless, await_queries
from tallyhouse.streaming.voters import start_turnout, turnout_table
from tests.support import (
    OPENING,
    SMALL_ELECTION,
    add_file,
    to_multiset,
    ballot,
    candidate,
    make_messages,
    vote,
    voter,
    write_folder,
)

LIVE_TRIGGER = TriggerConfig(interval=0.1)


class PollingDay:
    """Test harness that appends input to a small election dataset while streaming queries consume it."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")
        self.data = DataFolder(spark, write_folder(folder, **SMALL_ELECTION))
        self.ballots = self.data.topic("ballot_messages")
        self.log = FolderTopic(spark, str(folder / "log"))
        self._sent = 0

    def add(self, dataset: str, *rows: dict) -> None:
        """Append rows and wait until every active query has processed them."""
        add_file(self.folder, dataset, rows)
        self.catch_up()

    def catch_up(self) -> None:
        for query in self.spark.streams.active:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.spark.streams.active:
            query.stop()

    def send(self, *payloads: dict | str, topic: str = "ballot_messages") -> None:
        self.add(topic, *make_messages(*payloads, first_offset=self._sent))
        self._sent += len(payloads)

    def last_delivery(self) -> list[tuple[str, int]]:
        log = StoredTable(self.spark, self.log.path, MESSAGE)
        return sorted(
            to_multiset(
                decode_updates(log.rows_of(log.commits()[-1])),
                "candidate_name",
                "vote_count",
            ).elements()
        )


@pytest.fixture
def day(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    polling_day = PollingDay(session, tmp_path)
    yield polling_day
    polling_day.stop()


def test_count_publishes_only_changes_and_includes_late_ballots(day):
    start_count(day.ballots, day.data, day.log, day.output, LIVE_TRIGGER)
    day.send(ballot("v1", "c1"), ballot("v2", "c2"))
    assert day.last_delivery() == [("Candidate c1", 1), ("Candidate c2", 1)]
    day.send(ballot("v3", "c1", 9 * HOUR))
    assert day.last_delivery() == [("Candidate c1", 2)]
    day.send(
        ballot("v4", "c2", -3 * HOUR),
        ballot("v5", "c2") | {"voted_time": None},
        ballot("v6", "c9"),
        "junk",
    )
    assert day.last_delivery() == [("Candidate c2", 3)]
    day.add("candidates", candidate("c9"))
    day.send(ballot("v7", "c9"))
    assert day.last_delivery() == [("Candidate c9", 2)]


def test_nomination_publishes_accumulated_votes(day):
    start_count_with_nominations(
        day.ballots,
        day.data.stream("candidate_intake"),
        day.data,
        day.log,
        day.output,
        LIVE_TRIGGER,
    )
    day.send(
        ballot("v1", "c1"), ballot("v2", "c9"), ballot("v3", "c9"), ballot("v4", "c8")
    )
    assert day.last_delivery() == [("Candidate c1", 1)]
    day.add(
        "candidate_intake",
        candidate("c9", intake_id=1),
        candidate("c8", "unknown party", intake_id=2),
    )
    assert day.last_delivery() == [("Candidate c9", 2)]
    day.add("candidate_intake", candidate("c1", name="Respelt", intake_id=3))
    assert day.last_delivery() == [("Respelt", 1)]
    conflicting_nominations = [
        candidate("c1", "P2", name="Other", intake_id=4),
        candidate("c1", "P1", "K2", name="Other", intake_id=5),
    ]
    day.add("candidate_intake", *conflicting_nominations)
    day.send(ballot("v5", "c1"))
    assert day.last_delivery() == [("Respelt", 2)]
    outcomes = dict(
        to_multiset(
            load_table(day.spark, f"{day.output}/nominations"), "intake_id", "outcome"
        ).keys()
    )
    assert outcomes == {
        1: "loaded",
        2: "unknown_parent",
        3: "loaded",
        4: "existing_id",
        5: "existing_id",
    }


def test_nomination_feed_is_applied_in_arrival_order(day):
    later = OPENING + timedelta(minutes=1)
    feed = [(1, later, "Middle"), (2, later, "Last"), (3, OPENING, "First")]
    day.add(
        "nomination_feed",
        *(
            candidate("c9", form_id=form_id, arrived_at=arrived_at, name=name)
            for form_id, arrived_at, name in feed
        ),
    )
    day.send(ballot("v1", "c9"), ballot("v2", "c1"))
    tally_df = stream_count_with_changing_candidates(
        day.spark, day.data.path, forms="nomination_feed"
    )
    assert to_multiset(tally_df, "candidate_name", "vote_count") == {
        ("Last", 1): 1,
        ("Candidate c1", 1): 1,
    }


def test_running_board_serves_latest_refresh_and_limits_retained_commits(
    day, monkeypatch
):
    monkeypatch.setattr(stored_table, "KEPT_SUPERSEDED", 1)
    start_board(day.data.topic("tally_messages"), day.output, LIVE_TRIGGER)
    for votes in range(1, 5):
        day.send(
            {
                "candidate_id": "a",
                "vote_count": votes,
                "state": "North",
                "constituency_name": "Hill",
            },
            topic="tally_messages",
        )
        results_df = serve_results_from_board(
            day.spark, "no topic here", day.output, "North", "Hill"
        )
        assert to_multiset(
            results_df, "chosen_constituency", "place", "vote_count"
        ) == {("Hill", 1, votes): 1}
    assert len(list(Path(day.output).glob("*/commit=*"))) == 4 * 2
    assert to_multiset(
        state_results(day.spark, "no topic here", "North", day.output), "vote_count"
    ) == {(4,): 1}
    assert to_multiset(
        constituencies_by_state(day.spark, "no topic here", day.output)
    ) == {("North", ("Hill",)): 1}


def test_board_shows_full_standings_and_skips_empty_refresh(day):
    def make_update(
        constituency_id: str, candidate_id: str, votes: int, party: str
    ) -> dict:
        return {
            "constituency_id": constituency_id,
            "candidate_id": candidate_id,
            "vote_count": votes,
            "party_name": party,
        }

    def read_view(name: str, *columns: str) -> list[tuple]:
        return sorted(
            to_multiset(
                load_table(day.spark, f"{day.output}/{name}"), *columns
            ).elements()
        )

    start_board(day.data.topic("tally_messages"), day.output, LIVE_TRIGGER)
    day.send(
        make_update("K1", "a", 3, "Reds"),
        make_update("K2", "b", 2, "Reds"),
        topic="tally_messages",
    )
    day.send(
        make_update("K1", "a", 1, "Reds"),
        make_update("K1", "c", 15, "Blues"),
        topic="tally_messages",
    )
    assert read_view("leaders", "constituency_id", "vote_count") == [
        ("K1", 15),
        ("K2", 2),
    ]
    assert read_view("top_parties", "place", "party_name") == [
        (1, "Reds"),
        (2, "Blues"),
    ]
    assert read_view("party_overview", "party_name", "vote_share_pct") == [
        ("Blues", 75.0),
        ("Reds", 25.0),
    ]
    commits = set(Path(day.output).glob("*/commit=*"))
    day.send("junk", topic="tally_messages")
    assert set(Path(day.output).glob("*/commit=*")) == commits


def test_election_night_runs_count_and_board_concurrently(day):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_election_night,
            day.spark,
            day.ballots,
            day.data,
            day.output,
            LIVE_TRIGGER,
        )
        try:
            while len(day.spark.streams.active) < 2 and not future.done():
                time.sleep(0.1)
            day.send(ballot("v1", "c1"), ballot("v2", "c3", constituency="K2"))
            day.catch_up()
        finally:
            day.stop()
    assert to_multiset(future.result()) == {("Reds", 2, 2, 2, 100.0, True): 1}


def test_small_state_uses_fewer_shuffle_partitions(day):
    day.spark.conf.set("spark.sql.shuffle.partitions", "320")
    count_query = start_count(day.ballots, day.data, day.log, day.output)
    await_queries(count_query)
    assert count_query.lastProgress.stateOperators[0].numShufflePartitions == 10
    assert day.spark.conf.get("spark.sql.shuffle.partitions") == "320"


def test_only_changed_leaders_are_written(day):
    table = leaders_table(day.spark, day.output)
    start_leaders(day.ballots, day.data, day.output, LIVE_TRIGGER)
    day.send(ballot("v1", "c1"), ballot("v2", "c1"), ballot("v3", "c3"))
    day.send(ballot("v4", "c2"))
    assert to_multiset(table.rows_of(table.commits()[-1]), "constituency_id") == {
        ("K1",): 1
    }
    counts = open_table(day.spark, f"{day.output}/counts")
    assert to_multiset(counts.rows_of(counts.commits()[-1])) == {("c2", 1): 1}
    assert to_multiset(table.read(), "candidate_id", "vote_count", "margin") == {
        ("c1", 2, 1): 1,
        ("c3", 1, 1): 1,
    }


def test_turnout_stream_can_start_on_empty_topic(day):
    table = turnout_table(day.spark, day.output)
    day.add("voters", voter("v1"), voter("v2"))
    day.log.create()
    turnout_query = start_turnout(day.log, day.data, day.output, LIVE_TRIGGER)
    turnout_query.processAllAvailable()
    assert to_multiset(table.read()) == {
        ("North", 2, 0, 0.0): 1,
        ("South", 0, 0, None): 1,
    }
    for _ in range(2):
        day.log.publish(
            day.spark.createDataFrame(
                make_messages(ballot("v1", None), ballot("v9", "c1")), MESSAGE
            )
        )
        turnout_query.processAllAvailable()
        assert to_multiset(table.read()) == {
            ("North", 2, 1, 0.5): 1,
            ("South", 0, 0, None): 1,
        }


def test_late_ballot_merges_two_sessions(day):
    table = sessions_table(day.spark, day.output)
    start_sessions(day.ballots, day.output, LIVE_TRIGGER)
    day.send(ballot("v1", "c1"), ballot("v2", "c1", 2 * SESSION_GAP))
    assert to_multiset(table.read(), "ballot_count") == {(1,): 2}
    day.send(ballot("v3", "c1", SESSION_GAP))
    assert to_multiset(table.read(), "ballot_count") == {(3,): 1}


def test_alerts_on_second_vote_but_not_on_duplicate_message(day):
    table = alerts_table(day.spark, day.output)
    start_alerts(day.ballots, day.output, LIVE_TRIGGER)
    day.send(ballot("v1", "c1"), ballot("v2", "c1"))
    day.send(ballot("v1", "c1"), ballot("v2", "c1", 5))
    assert to_multiset(
        table.read(), "voter_id", "distinct_votes", "distinct_candidates"
    ) == {("v2", 2, 1): 1}
    day.send(ballot("v2", "c2"))
    assert to_multiset(
        table.read(), "voter_id", "distinct_votes", "distinct_candidates"
    ) == {("v2", 3, 2): 1}


def test_ballot_is_unconfirmed_until_matching_ledger_row_arrives(day):
    table = unconfirmed_table(day.spark, day.output)
    start_confirmations(day.ballots, day.data.stream("votes"), day.output, LIVE_TRIGGER)
    day.add("votes", vote("early", "c1"))
    day.send(ballot("early", "c1", 60), ballot("late", "c1"), ballot("apart", "c1"))
    assert to_multiset(table.read(), "voter_id") == {("late",): 1, ("apart",): 1}
    day.add("votes", vote("late", "c1"), vote("apart", "c1", 61))
    assert to_multiset(table.read(), "voter_id") == {("apart",): 1}
    day.send(ballot("late", "c1"))
    day.add("votes", vote("unsent", "c1"))
    assert [commit.kind for commit in table.commits()] == ["append", "retract"]


def test_archive_partitions_by_hour_and_quarantines_malformed_messages(day):
    start_archive(day.ballots, day.output, LIVE_TRIGGER)
    day.send(ballot("v1", "c1", HOUR - 1), ballot("v2", "c1", HOUR), "junk")
    partitions = sorted(
        path.name for path in Path(day.output, "archive").glob("hour=*")
    )
    assert partitions == ["hour=2026-04-14T07", "hour=2026-04-14T08", "hour=quarantine"]
    archived_rows = to_multiset(
        read_archive(day.spark, day.output), "msg_offset", "id", "msg_value"
    )
    assert archived_rows == {
        (0, "v1", None): 1,
        (1, "v2", None): 1,
        (2, None, "junk"): 1,
    }


def test_await_queries_stops_remaining_queries_on_failure(day):
    day.send("junk")
    healthy_query = start_stateless(
        day.ballots.stream(),
        lambda batch, token: None,
        f"{day.output}/healthy",
        LIVE_TRIGGER,
    )
    failing_query = start_stateless(
        day.ballots.stream(),
        lambda batch, token: 1 / 0,
        f"{day.output}/failing",
        LIVE_TRIGGER,
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
