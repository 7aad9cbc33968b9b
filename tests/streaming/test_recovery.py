"""Check that every streaming job returns correct results with incremental input and a failure after each write."""

from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest

from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.board.standings import with_leader_flag
from tallyhouse.schemas import DATASETS, TALLY
from tallyhouse.sources import DataFolder, FolderTopic
from tallyhouse.streaming import (
    activity,
    alerts,
    archive,
    board,
    confirmations,
    count,
    leaders,
    nominations,
    voters,
)
from tallyhouse.streaming.rehearsal import compare_stages, run_rehearsal
from tallyhouse.streaming.runner import await_queries
from tests.awkward_election import write_edge_case_election
from tests.support import (
    SMALL_ELECTION,
    add_file,
    assert_matches_sql,
    to_multiset,
    ballot,
    make_messages,
    read_rows,
    vote,
    voter,
    write_folder,
)

SINGLE_FILE_TRIGGER = TriggerConfig(files_per_batch=1)
STREAMED_DATASETS = ("ballot_messages", "tally_messages", "votes", "candidate_intake")


class LiveJobs:
    """Runs jobs on the available input. Each method returns its output in the format of the same-named query."""

    def __init__(self, source: DataFolder, output: str):
        self.spark = source.spark
        self.source = source
        self.output = output
        self.ballots = source.topic("ballot_messages")
        self.log = FolderTopic(self.spark, f"{output}/log")

    def live_vote_count(self):
        await_queries(
            count.start_count(
                self.ballots,
                self.source,
                self.log,
                f"{self.output}/progress",
                SINGLE_FILE_TRIGGER,
            )
        )
        return count.get_latest_updates(self.log)

    def refresh_results_board(self):
        await_queries(
            board.start_board(
                self.source.topic("tally_messages"), self.output, SINGLE_FILE_TRIGGER
            )
        )
        return with_leader_flag(
            board.standings_table(self.spark, self.output).read().drop("msg_offset")
        )

    def election_night_run(self):
        return board.run_election_night(
            self.spark, self.ballots, self.source, self.output, SINGLE_FILE_TRIGGER
        )

    def stream_count_with_changing_candidates(self):
        nominations_df = self.source.stream("candidate_intake", SINGLE_FILE_TRIGGER)
        start_query = nominations.start_count_with_nominations
        await_queries(
            start_query(
                self.ballots,
                nominations_df,
                self.source,
                self.log,
                self.output,
                SINGLE_FILE_TRIGGER,
            )
        )
        return count.get_latest_updates(self.log)

    def stream_votes_polled(self):
        return self._follow(activity.start_votes_polled, activity.polled_table)

    def stream_votes_per_minute(self):
        return self._follow(activity.start_votes_per_minute, activity.minutes_table)

    def stream_polling_sessions(self):
        return self._follow(activity.start_sessions, activity.sessions_table)

    def stream_constituency_leaders(self):
        return self._follow(leaders.start_leaders, leaders.leaders_table, self.source)

    def stream_one_vote_per_voter(self):
        return self._follow(
            voters.start_single_count, voters.single_counts_table
        ).filter("vote_count != 0")

    def stream_turnout_by_state(self):
        return self._follow(voters.start_turnout, voters.turnout_table, self.source)

    def stream_repeat_voter_alerts(self):
        return self._follow(alerts.start_alerts, alerts.alerts_table)

    def stream_unconfirmed_ballots(self):
        ledger_df = self.source.stream("votes", SINGLE_FILE_TRIGGER)
        return self._follow(
            confirmations.start_confirmations,
            confirmations.unconfirmed_table,
            ledger_df,
        )

    def stream_archive_ballots(self):
        await_queries(
            archive.start_archive(self.ballots, self.output, SINGLE_FILE_TRIGGER)
        )
        return archive.summarize_archive(archive.read_archive(self.spark, self.output))

    def _follow(self, start_query, get_table, *inputs):
        await_queries(
            start_query(self.ballots, *inputs, self.output, SINGLE_FILE_TRIGGER)
        )
        return get_table(self.spark, self.output).read()


@pytest.fixture(scope="module")
def checks(tmp_path_factory, start_checks, outages):
    root = tmp_path_factory.mktemp("recovery")
    full_data_dir = write_edge_case_election(root / "whole", seed=5)

    def append_input(folder: Path, names, select_rows) -> None:
        for name in names:
            add_file(folder, name, select_rows(read_rows(full_data_dir, name)))

    def check(session, name):
        session.conf.set("spark.sql.shuffle.partitions", "2")
        input_dir = root / name / "arrived"
        output = root / name / "output"
        append_input(input_dir, DATASETS.keys() - STREAMED_DATASETS, list)
        run_job = getattr(
            LiveJobs(DataFolder(session, str(input_dir)), str(output)), name
        )
        for chunk_indices in ([0], [1, 2]):
            for chunk_index in chunk_indices:
                append_input(
                    input_dir,
                    STREAMED_DATASETS,
                    itemgetter(slice(chunk_index, None, 3)),
                )
            while outages.interrupt(run_job, output):
                assert not session.streams.active
        assert_matches_sql(run_job(), name, full_data_dir)

    return start_checks(check)


@pytest.mark.parametrize(
    "name", [name for name in vars(LiveJobs) if not name.startswith("_")]
)
def test_batches_and_restarts_do_not_change_the_result(checks, name):
    checks[name].result()


def test_rehearsal_counts_votes_exactly_once_after_failure_in_each_stage(
    spark, tmp_path, outages
):
    source = DataFolder(spark, write_edge_case_election(tmp_path / "input", seed=4))
    run_pipeline = partial(
        run_rehearsal, source, DataFolder(spark, str(tmp_path / "election"))
    )
    for stage_output in ("parties", "ballot_messages", "tally_messages", "board"):
        assert outages.interrupt(run_pipeline, tmp_path / "election" / stage_output)
    constituency_rows = run_pipeline().collect()
    assert any(row.board_votes for row in constituency_rows)
    for row in constituency_rows:
        expected = row.electors if row.candidate_count else 0
        assert (
            row.ballots_sent,
            row.ledger_votes,
            row.board_votes,
            row.miscounted_candidates,
        ) == (*[expected] * 3, 0)


def test_compare_stages_detects_vote_attributed_to_wrong_candidate(spark, tmp_path):
    datasets = {
        "voters": [voter("v1")],
        "votes": [vote("v1", "c1")],
        "ballot_messages": make_messages(*[ballot("v1", "c1")] * 2),
    }
    election = DataFolder(spark, write_folder(tmp_path, **datasets, **SMALL_ELECTION))
    standings_df = spark.createDataFrame(
        [{"constituency_id": "K1", "candidate_id": "c2", "vote_count": 3}], TALLY
    )
    assert sorted(
        to_multiset(
            compare_stages(election, election.table("ballot_messages"), standings_df)
        )
    ) == [
        ("K1", "Hill", "North", 1, 2, 2, 1, 3, 2),
        ("K2", "Dale", "South", 0, 1, 0, 0, 0, 0),
    ]
