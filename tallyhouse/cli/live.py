"""CLI commands for streaming jobs. Each blocks until its stream terminates or is interrupted."""

from tallyhouse.cli.options import (
    MICRO_BATCH_OPTIONS,
    TABLE_OPTIONS,
    UPDATE_SINK_OPTIONS,
    Invocation,
)
from tallyhouse.sources.stored_table import save_table
from tallyhouse.streaming.activity import (
    start_sessions,
    start_votes_per_minute,
    start_votes_polled,
)
from tallyhouse.streaming.alerts import start_alerts
from tallyhouse.streaming.archive import start_archive
from tallyhouse.streaming.board import run_election_night, start_board
from tallyhouse.streaming.confirmations import start_confirmations
from tallyhouse.streaming.count import start_count
from tallyhouse.streaming.leaders import start_leaders
from tallyhouse.streaming.ledger import start_ledger
from tallyhouse.streaming.nominations import (
    FORM_ORDER_COLUMNS,
    start_count_with_nominations,
)
from tallyhouse.streaming.rehearsal import run_rehearsal
from tallyhouse.streaming.runner import await_queries
from tallyhouse.streaming.voters import start_single_count, start_turnout


def count(job: Invocation) -> None:
    """Count ballots as they arrive and publish every changed count."""
    await_queries(
        start_count(
            job.ballots, job.tables, job.update_sink, job.arguments.progress, job.pace
        )
    )


def board(job: Invocation) -> None:
    """Update the standings, leaders, top parties and vote shares from the tally topic."""
    await_queries(start_board(job.updates, job.output, job.pace))


def night(job: Invocation) -> None:
    """Run the streaming count and the results board together."""
    overview_df = run_election_night(
        job.spark, job.ballots, job.tables, job.output, job.pace
    )
    overview_df.orderBy(overview_df.vote_share.desc(), "party_name").show(
        truncate=False
    )


def rehearse(job: Invocation) -> None:
    """Simulate setup, polling, counting and the results board end to end, and reconcile vote counts across stages."""
    reconciliation_df = run_rehearsal(job.data, job.target, job.arguments.seed)
    save_table(reconciliation_df, f"{job.output}/reports/stages").orderBy(
        "constituency_id"
    ).show(job.arguments.rows)


def follow_ledger(job: Invocation) -> None:
    """Record ballots in the ledger as they arrive."""
    await_queries(
        start_ledger(
            job.ballots, job.tables, job.target, job.arguments.progress, job.pace
        )
    )


def follow_nominations(job: Invocation) -> None:
    """Count ballots while streaming nominations from the data folder."""
    forms_df = job.data.stream(job.arguments.forms, job.pace)
    order_by = FORM_ORDER_COLUMNS[job.arguments.forms]
    await_queries(
        start_count_with_nominations(
            job.ballots,
            forms_df,
            job.tables,
            job.update_sink,
            job.output,
            job.pace,
            order_by,
        )
    )


def follow_single_count(job: Invocation) -> None:
    """Maintain a running vote count, deduplicated by voter."""
    await_queries(start_single_count(job.ballots, job.output, job.pace))


def follow_leaders(job: Invocation) -> None:
    """Track each constituency's leader and margin."""
    await_queries(start_leaders(job.ballots, job.tables, job.output, job.pace))


def follow_turnout(job: Invocation) -> None:
    """Track each state's turnout."""
    await_queries(start_turnout(job.ballots, job.tables, job.output, job.pace))


def follow_polled(job: Invocation) -> None:
    """Track the number of ballots cast in each constituency."""
    await_queries(start_votes_polled(job.ballots, job.output, job.pace))


def follow_rate(job: Invocation) -> None:
    """Track each constituency's ballots per minute."""
    await_queries(start_votes_per_minute(job.ballots, job.output, job.pace))


def follow_sessions(job: Invocation) -> None:
    """Group each constituency's polling activity into session windows."""
    await_queries(start_sessions(job.ballots, job.output, job.pace))


def follow_alerts(job: Invocation) -> None:
    """Raise alerts on voters who cast a different second ballot."""
    await_queries(start_alerts(job.ballots, job.output, job.pace))


def follow_unconfirmed(job: Invocation) -> None:
    """Track ballots that the data folder's ledger has not confirmed."""
    await_queries(
        start_confirmations(
            job.ballots, job.data.stream("votes", job.pace), job.output, job.pace
        )
    )


def archive(job: Invocation) -> None:
    """Write ballots to a typed archive partitioned by hour."""
    await_queries(start_archive(job.ballots, job.output, job.pace))


_STREAM_OPTIONS = ("--ballots", "--output", *MICRO_BATCH_OPTIONS)

# (command, option names) pairs.
COMMANDS = (
    (
        count,
        (
            *TABLE_OPTIONS,
            "--ballots",
            *UPDATE_SINK_OPTIONS,
            "--progress",
            *MICRO_BATCH_OPTIONS,
        ),
    ),
    (board, ("--updates", "--output", *MICRO_BATCH_OPTIONS)),
    (night, (*TABLE_OPTIONS, *_STREAM_OPTIONS)),
    (rehearse, ("--data", "--output", "--seed", "--rows")),
    (follow_ledger, (*TABLE_OPTIONS, "--progress", *_STREAM_OPTIONS)),
    (
        follow_nominations,
        ("--data", "--forms", *TABLE_OPTIONS, *UPDATE_SINK_OPTIONS, *_STREAM_OPTIONS),
    ),
    (follow_single_count, _STREAM_OPTIONS),
    (follow_leaders, (*TABLE_OPTIONS, *_STREAM_OPTIONS)),
    (follow_turnout, (*TABLE_OPTIONS, *_STREAM_OPTIONS)),
    (follow_polled, _STREAM_OPTIONS),
    (follow_rate, _STREAM_OPTIONS),
    (follow_sessions, _STREAM_OPTIONS),
    (follow_alerts, _STREAM_OPTIONS),
    (follow_unconfirmed, ("--data", *_STREAM_OPTIONS)),
    (archive, _STREAM_OPTIONS),
)
