"""CLI commands for batch jobs."""

from pyspark.sql import DataFrame

from tallyhouse.cli.options import (
    DATABASE_OPTIONS,
    TABLE_OPTIONS,
    UPDATE_SINK_OPTIONS,
    Invocation,
)
from tallyhouse.plans.audit.verdicts import audit_ballots
from tallyhouse.plans.counting.counts import backfill_tally_log, publish_snapshot
from tallyhouse.plans.counting.lookup import read_lookup
from tallyhouse.plans.polling.casting import run_poll
from tallyhouse.plans.polling.ledger import record_ballots, replay_ledger
from tallyhouse.plans.setup.election import set_up_election
from tallyhouse.plans.setup.export import export_election
from tallyhouse.plans.setup.intake import append_offers, correct_roll
from tallyhouse.plans.setup.registers import load_register_files
from tallyhouse.schemas import CANDIDATES, VOTERS
from tallyhouse.sources import Catalog


def set_up(job: Invocation) -> None:
    """Rebuild the five election tables from the register and the person feed."""
    if job.arguments.register:
        parties_path, constituencies_path = job.arguments.register
        files_df = load_register_files(job.spark, parties_path, "parties")
        files_df = files_df.union(
            load_register_files(job.spark, constituencies_path, "constituencies")
        )
    else:
        files_df = job.data.table("register_files")
    feed_df = job.data.table("person_feed")
    set_up_election(
        files_df, feed_df, job.target, job.arguments.majors, job.arguments.seed
    ).orderBy("table_name").show()


def enrol(job: Invocation) -> None:
    """Append valid voter_intake records to the voter roll."""
    _show_counts(
        append_offers(job.data.table("voter_intake"), VOTERS, job.tables, job.target),
        "outcome",
    )


def nominate(job: Invocation) -> None:
    """Append valid candidate_intake records to the candidates table."""
    _show_counts(
        append_offers(
            job.data.table("candidate_intake"), CANDIDATES, job.tables, job.target
        ),
        "outcome",
    )


def correct(job: Invocation) -> None:
    """Upsert each voter's latest valid voter_intake record into the voter roll."""
    _show_counts(
        correct_roll(job.data.table("voter_intake"), job.tables, job.target),
        "change_kind",
    )


def export(job: Invocation) -> None:
    """Create the election tables and their constraints in a database, and insert any missing valid rows."""
    args = job.arguments
    report_df = export_election(
        job.data, job.database(args.database), job.output, args.only, args.recreate
    )
    report_df.select("table_name", "stored_rows").distinct().orderBy(
        "table_name"
    ).show()


def bucket(job: Invocation) -> None:
    """Copy the five election tables into the Spark catalog, bucketing the voter roll and the ledger by voter."""
    Catalog(job.spark, job.arguments.namespace).copy_from(job.tables)


def poll(job: Invocation) -> None:
    """Simulate a poll: publish a ballot for every voter and record it in a ledger."""
    ballots_df = run_poll(job.tables, job.ballots, job.target, job.arguments.seed)
    print(f"{ballots_df.count()} ballots have been cast")


def record(job: Invocation) -> None:
    """Update the ledger from the ballot topic."""
    _show_counts(record_ballots(job.ballots.read(), job.tables, job.target), "is_new")


def replay(job: Invocation) -> None:
    """Replay the ledger into a ballot topic."""
    replay_ledger(*job.tables.tables("votes", "voters"), job.ballots)


def snapshot(job: Invocation) -> None:
    """Recount the ballot topic and publish a full tally snapshot."""
    publish_snapshot(job.ballots.read(), read_lookup(job.tables), job.update_sink)


def backfill(job: Invocation) -> None:
    """Backfill the log of per-minute updates that a streaming count would have published."""
    backfill_tally_log(job.ballots.read(), read_lookup(job.tables), job.output)


def audit(job: Invocation) -> None:
    """Validate every ballot, keep the valid ones and quarantine the rest."""
    _show_counts(
        audit_ballots(
            job.ballots.read(), *job.tables.tables("voters", "candidates"), job.output
        ),
        "verdict",
    )


def _show_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show(truncate=False)


# (command, option names) pairs.
COMMANDS = (
    (set_up, ("--data", "--register", "--output", "--majors", "--seed")),
    (enrol, ("--data", *TABLE_OPTIONS, "--output")),
    (nominate, ("--data", *TABLE_OPTIONS, "--output")),
    (correct, ("--data", *TABLE_OPTIONS, "--output")),
    (
        export,
        ("--data", "--database", *DATABASE_OPTIONS, "--output", "--only", "--recreate"),
    ),
    (bucket, (*TABLE_OPTIONS, "--namespace")),
    (poll, (*TABLE_OPTIONS, "--ballots", "--output", "--seed")),
    (record, (*TABLE_OPTIONS, "--ballots", "--output")),
    (replay, (*TABLE_OPTIONS, "--ballots")),
    (snapshot, (*TABLE_OPTIONS, "--ballots", *UPDATE_SINK_OPTIONS)),
    (backfill, (*TABLE_OPTIONS, "--ballots", "--output")),
    (audit, (*TABLE_OPTIONS, "--ballots", "--output")),
)
