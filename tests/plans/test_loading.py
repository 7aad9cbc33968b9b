"""Tests for election setup and intake loading. All personal data and malformed files are synthetic."""

from functools import partial

import pytest

from tallyhouse.plans.setup.election import set_up_election
from tallyhouse.plans.setup.intake import append_offers, correct_roll
from tallyhouse.plans.setup.registers import import_register, load_register_files
from tallyhouse.schemas import ELECTION_TABLES, VOTERS, VOTES
from tallyhouse.sources import DataFolder
from tallyhouse.sources.stored_table import load_table
from tests.awkward_election import write_edge_case_election
from tests.support import (
    OPENING,
    SMALL_ELECTION,
    add_file,
    assert_matches_sql,
    to_multiset,
    collect_records,
    vote,
    voter,
    write_folder,
)


def forms(*voters: dict, first_id: int = 1) -> list[dict]:
    return [
        {"intake_id": intake_id, **record}
        for intake_id, record in enumerate(voters, first_id)
    ]


def test_register_import_loads_valid_files_and_reports_unreadable_files(
    spark, tmp_path
):
    (tmp_path / "whole.json").write_text(
        '[\n {"id": "P1",\n  "name": "Reds"},\n {"id": 2}\n]'
    )
    (tmp_path / "cut.json").write_text('[{"id": "P3", "name": "Greens"}, {"id"')
    (tmp_path / "tail.json").write_text(
        '[{"id": "P4", "name": "Greys"}],null] and more'
    )
    (tmp_path / "none.json").write_text("[]")
    entries_df = import_register(
        load_register_files(spark, f"{tmp_path}/*.json", "parties"), f"{tmp_path}/out"
    )
    assert list(to_multiset(entries_df, "entry_no", "id", "name")) == [
        (1, "P1", "Reds"),
        (2, "2", None),
    ]
    assert to_multiset(load_table(spark, f"{tmp_path}/out/unreadable_files")) == {
        ("cut.json", "parties"): 1,
        ("tail.json", "parties"): 1,
    }


def test_setup_retry_produces_complete_and_valid_tables(spark, tmp_path, outages):
    source = DataFolder(spark, write_edge_case_election(tmp_path / "input", seed=4))
    target = DataFolder(spark, str(tmp_path / "election"))
    target.stored("votes").append(
        spark.createDataFrame([vote("left", "over")], VOTES.schema)
    )
    run_setup = partial(
        set_up_election, *source.tables("register_files", "person_feed"), target
    )
    assert outages.interrupt(run_setup, tmp_path, after_commits=10)

    summary_df = run_setup()
    assert_matches_sql(summary_df, "load_election_tables", source.path)
    tables = {name: collect_records(target.table(name)) for name in ELECTION_TABLES}
    assert not tables.pop("votes")
    for name, rows in tables.items():
        assert 0 < len(rows) == len({row["id"] for row in rows})
        for foreign_key, parent in ELECTION_TABLES[name].parents.items():
            assert {row[foreign_key] for row in rows} <= {
                None,
                *(row["id"] for row in tables[parent]),
            }
        rejected_df = load_table(spark, f"{target.path}/refused/{name}").dropna(
            subset="reason"
        )
        assert (name, rejected_df.count()) in to_multiset(
            summary_df, "table_name", "refused"
        )
    assert None not in {row["party_id"] for row in tables["candidates"]}
    assert set(
        to_multiset(
            load_table(spark, f"{target.path}/reports/failed_responses"), "status_code"
        )
    ) == {(503,)}
    assert load_table(spark, f"{target.path}/reports/unreadable_files").count() == 8


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_append_retry_inserts_each_row_exactly_once(spark, tmp_path, outages, commits):
    intake = forms(
        voter("new", gender="x"),
        voter("new", city="first"),
        voter("new"),
        voter("old", city="moved"),
    )
    source = DataFolder(
        spark,
        write_folder(
            tmp_path, voters=[voter("old")], voter_intake=intake, **SMALL_ELECTION
        ),
    )
    target = DataFolder(spark, str(tmp_path / "out"))
    run_append = partial(
        append_offers, source.table("voter_intake"), VOTERS, source, target
    )
    assert outages.interrupt(run_append, tmp_path, commits)
    assert sorted(
        to_multiset(run_append(), "intake_id", "gender", "outcome").elements()
    ) == [
        (1, "x", "check_failed"),
        (2, None, "loaded"),
        (3, None, "repeated_id"),
        (4, None, "existing_id"),
    ]
    assert to_multiset(target.table("voters"), "id", "city") == {
        ("old", None): 1,
        ("new", "first"): 1,
    }


def test_incremental_append_deduplicates_against_existing_rows(spark, tmp_path):
    folder = DataFolder(
        spark, write_folder(tmp_path, voter_intake=forms(voter("v1")), **SMALL_ELECTION)
    )
    append_offers(folder.table("voter_intake"), VOTERS, folder, folder)
    add_file(tmp_path, "voter_intake", forms(voter("v1"), voter("v2"), first_id=2))
    outcomes_df = append_offers(folder.table("voter_intake"), VOTERS, folder, folder)
    assert to_multiset(outcomes_df, "intake_id", "outcome") == {
        (1, "loaded"): 1,
        (2, "existing_id"): 1,
        (3, "loaded"): 1,
    }
    assert to_multiset(folder.table("voters"), "id") == {("v1",): 1, ("v2",): 1}


def test_batch_with_reused_intake_ids_is_fully_processed(spark, tmp_path):
    target = DataFolder(spark, str(tmp_path / "out"))
    for batch_name, intake in (
        ("first", forms(voter("v1"), voter("v2"), voter("v3"))),
        ("second", forms(voter("v4"), voter("v1"))),
    ):
        source = DataFolder(
            spark,
            write_folder(tmp_path / batch_name, voter_intake=intake, **SMALL_ELECTION),
        )
        outcomes_df = append_offers(
            source.table("voter_intake"), VOTERS, source, target
        )
    assert to_multiset(outcomes_df, "intake_id", "id", "outcome") == {
        (1, "v4", "loaded"): 1,
        (2, "v1", "existing_id"): 1,
    }
    assert sorted(to_multiset(target.table("voters"), "id").elements()) == [
        ("v1",),
        ("v2",),
        ("v3",),
        ("v4",),
    ]


def test_intake_is_reloaded_after_election_rebuild(spark, tmp_path):
    folder = DataFolder(
        spark,
        write_folder(tmp_path, voter_intake=forms(voter("v1", constituency_id=None))),
    )
    append_offers(folder.table("voter_intake"), VOTERS, folder, folder)
    set_up_election(*folder.tables("register_files", "person_feed"), folder)
    assert folder.table("voters").isEmpty()
    assert to_multiset(
        append_offers(folder.table("voter_intake"), VOTERS, folder, folder), "outcome"
    ) == {("loaded",): 1}
    assert to_multiset(folder.table("voters"), "id") == {("v1",): 1}


def test_voter_upsert_is_atomic_and_idempotent(spark, tmp_path, outages):
    intake = forms(
        voter("moved", city="Dated", submitted_at=OPENING),
        voter("moved", city="Undated"),
        voter("stayed", phone_number="123", submitted_at=OPENING),
        voter("new"),
    )
    voters = [voter("moved", city="Old"), voter("stayed", city="Old")]
    source = DataFolder(
        spark,
        write_folder(tmp_path, voters=voters, voter_intake=intake, **SMALL_ELECTION),
    )
    target = DataFolder(spark, str(tmp_path / "out"))
    target.working_copy("voters", source)
    run_upsert = partial(correct_roll, source.table("voter_intake"), source, target)

    assert outages.interrupt(run_upsert, tmp_path)
    assert to_multiset(target.table("voters")) == to_multiset(source.table("voters"))
    assert sorted(
        to_multiset(run_upsert(), "id", "city", "change_kind").elements()
    ) == [
        ("moved", "Dated", "updated"),
        ("new", None, "inserted"),
        ("stayed", "Old", "unchanged"),
    ]
    corrected_voters = to_multiset(target.table("voters"))
    assert to_multiset(run_upsert(), "change_kind") == {("unchanged",): 3}
    assert to_multiset(target.table("voters")) == corrected_voters
    rejected_df = load_table(spark, f"{target.path}/refused/voter_corrections")
    assert to_multiset(rejected_df, "intake_id", "phone_number", "reason") == {
        (3, "123", "check_failed"): 1
    }
