"""End-to-end tests for the CLI commands. Personal details and database credentials are synthetic test data."""

import json
import shlex

import pytest

from tallyhouse import cli
from tallyhouse.queries import QUERIES
from tallyhouse.sources.stored_table import load_table
from tests.support import (
    SMALL_ELECTION,
    to_multiset,
    ballot,
    candidate,
    make_messages,
    vote,
    voter,
    write_folder,
)

# JOBS maps each command to its options, an output table under ``{out}`` and the expected row count.
STREAM_ARGS = "--ballots {data}/ballot_messages.parquet --output {out}"
LOAD_ARGS = "--data {data} --tables {data} --output {out}"
JOBS = {
    "enrol": (LOAD_ARGS, "voters", 3),
    "nominate": (LOAD_ARGS, "candidates", 4),
    "correct": (LOAD_ARGS, "voters", 3),
    "record": (STREAM_ARGS + " --tables {data}", "votes", 3),
    "replay": ("--tables {data} --ballots {out}/topic", "topic", 1),
    "snapshot": (
        "--tables {data} --ballots {data}/ballot_messages.parquet --updates {out}/topic",
        "topic",
        2,
    ),
    "backfill": (STREAM_ARGS + "/log --tables {data}", "log", 2),
    "audit": (STREAM_ARGS + " --tables {data}", "valid", 2),
    "night": (STREAM_ARGS + " --tables {data}", "board/party_overview", 2),
    "rehearse": ("--data {data} --output {out}", "reports/accounts", 5),
    "follow-ledger": (
        STREAM_ARGS + " --tables {data} --progress {out}/progress",
        "votes",
        3,
    ),
    "follow-nominations": (
        STREAM_ARGS + " --data {data} --tables {data} --updates {out}/topic",
        "topic",
        2,
    ),
    "follow-single-count": (STREAM_ARGS, "counts", 1),
    "follow-leaders": (STREAM_ARGS + " --tables {data}", "leaders", 1),
    "follow-turnout": (STREAM_ARGS + " --tables {data}", "roll", 2),
    "follow-polled": (STREAM_ARGS, "votes_polled", 1),
    "follow-rate": (STREAM_ARGS, "votes_per_minute", 2),
    "follow-sessions": (STREAM_ARGS, "sessions", 1),
    "follow-alerts": (STREAM_ARGS, "alerts", 1),
    "follow-unconfirmed": (STREAM_ARGS + " --data {data}", "unconfirmed", 2),
    "archive": (STREAM_ARGS, "archive", 3),
}


@pytest.fixture(scope="module")
def run(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda master, settings: spark.newSession())
        yield lambda command_line: cli.main(shlex.split(command_line))


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("data"),
        voters=[voter("v1"), voter("v2")],
        votes=[vote("v1", "c1")],
        ballot_messages=make_messages(
            ballot("v1", "c1"), ballot("v2", "c1"), ballot("v2", "c2", 90)
        ),
        voter_intake=[voter("v3", intake_id=1)],
        candidate_intake=[candidate("c4", intake_id=1)],
        **SMALL_ELECTION,
    )


@pytest.fixture(scope="module")
def checks(run, data, tmp_path_factory, start_checks):
    root = tmp_path_factory.mktemp("commands")

    def check(session, name):
        options, table, expected_count = JOBS[name]
        run(f"{name} {options.format(data=data, out=root / name)}")
        assert session.read.parquet(str(root / name / table)).count() == expected_count

    return start_checks(check)


@pytest.mark.parametrize("name", JOBS)
def test_command_writes_output_table(checks, name):
    checks[name].result()


def test_end_to_end_election_from_register_files_to_board(spark, run, tmp_path, capsys):
    person = {"name": {"first": "Ann"}, "dob": {"age": 30}}
    base_response = {"constituency_id": "K1", "status_code": 200}
    feed = [
        base_response
        | {"response_id": size, "person_kind": kind, "results": [person] * size}
        for kind, size in (("candidate", 3), ("voter", 45))
    ]
    write_folder(tmp_path, person_feed=feed)
    for name in ("parties", "constituencies"):
        (tmp_path / f"{name}.json").write_text(
            json.dumps(SMALL_ELECTION[name], indent=2)
        )
    election_dir = tmp_path / "election"
    register_files = f"{tmp_path}/parties.json {tmp_path}/constituencies.json"
    ballots_arg = f"--ballots {election_dir}/ballot_messages"
    updates_arg = f"--updates {election_dir}/tally_messages"

    run(
        f"set-up --data {tmp_path} --register {register_files} --majors P1 --output {election_dir}"
    )
    run(f"poll --tables {election_dir} {ballots_arg} --output {election_dir}")
    run(
        f"count --tables {election_dir} {ballots_arg} {updates_arg} --progress {tmp_path}/progress"
    )
    run(f"board {updates_arg} --output {tmp_path}/board")
    run(f"query board_overview --data {election_dir} --save {tmp_path}/overview")

    overview_df = load_table(spark, f"{tmp_path}/board/party_overview")
    assert sum(row.vote_share for row in overview_df.collect()) == 45
    assert to_multiset(load_table(spark, f"{tmp_path}/overview")) == to_multiset(
        overview_df
    )
    capsys.readouterr()
    run(f"show {tmp_path}/board/leaders")
    assert "|Hill" in capsys.readouterr().out
    run(f"results --board {tmp_path}/board")
    assert "|North|[Hill]" in capsys.readouterr().out
    run(f"results --board {tmp_path}/board --state North")
    assert capsys.readouterr().out.count("|Hill") == 3


def test_lists_queries_and_reads_parameters_from_file(run, data, tmp_path, capsys):
    run("list-queries")
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(QUERIES)
    (tmp_path / "arguments").write_text(f"--data={data}\n--set=page_size=1\n")
    run(f"query roll_size_and_pages @{tmp_path}/arguments")
    assert "|2|2|0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [("colour=red", "no parameter"), ("page_size=big", "a value like")],
)
def test_invalid_parameter_exits_with_error_message(run, data, setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(f"query voter_pages --data {data} --set {setting}")


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        run(f"board --updates {tmp_path}/misspelt --output {tmp_path}/board")
    with pytest.raises(SystemExit, match="no table"):
        run(f"show {tmp_path}/misspelt")


def test_queries_run_on_bucketed_tables(run, data, capsys):
    run(f"bucket --tables {data} --namespace by_command")
    run("query roll_size_and_pages --data catalog:by_command")
    assert "|2|0|2|" in capsys.readouterr().out.replace(" ", "")
