"""Simulate a poll over the full electoral roll to populate the ballot topic and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    current_timestamp,
    element_at,
    unix_seconds,
)

from tallyhouse.functions.draws import DEFAULT_SEED, pick
from tallyhouse.operators.messages import encode_ballots
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.polling.ledger import to_ledger_rows
from tallyhouse.plans.polling.roll import candidate_lists, voters_without_list
from tallyhouse.schemas import BALLOT, VOTERS
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, FolderTopic, TableSource, Topic, open_data
from tallyhouse.sources.stored_table import save_table


def generate_ballots(
    voters: DataFrame, candidates: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one ballot per voter with a candidate list, using a uniformly random candidate and the current time."""
    candidate_index = pick(array_size("candidate_ids"), seed, "ballot", "id").cast(
        "int"
    )
    return look_up(
        voters,
        candidate_lists(candidates),
        ["constituency_id"],
        "inner",
        rereadable=True,
    ).select(
        *VOTERS.columns,
        element_at("candidate_ids", candidate_index).alias("candidate_id"),
        unix_seconds(current_timestamp()).cast("int").alias("voted_time"),
    )


def run_poll(
    source: TableSource, topic: Topic, target: DataFolder, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish a ballot per voter to ``topic``, append it to the ledger in ``target``, and return all ballots.

    Voters already in that ledger are skipped. Voters without a candidate list are written to
    ``reports/voters_without_candidates``.

    ``journal/ballots`` acts as a write-ahead log: messages and ledger rows are both derived from it, so they stay
    consistent. A restart replays the pending commits of an interrupted run, skipping messages already in the topic.
    """
    voters, candidates = source.tables("voters", "candidates")
    ledger = (
        target.working_copy("votes", target)
        if target.has("votes")
        else target.stored("votes")
    )
    journal = target.journal("ballots", BALLOT)

    def flush_journal(skip_published: bool) -> None:
        for commit in journal.commits_missing_from(ledger):
            ballots = journal.rows_of(commit)
            messages = encode_ballots(ballots)
            if skip_published:
                published = topic.read().select("msg_key", "msg_value").distinct()
                messages = messages.join(published, published.columns, "left_anti")
            topic.publish(messages, commit.token)
            ledger.append(to_ledger_rows(ballots), commit.token)

    topic.create()
    save_table(
        voters_without_list(voters, candidates),
        f"{target.path}/reports/voters_without_candidates",
    )
    flush_journal(skip_published=True)
    pending_voters = voters.join(
        ledger.read().select(col("voter_id").alias("id")).distinct(), "id", "left_anti"
    )
    journal.append(generate_ballots(pending_voters, candidates, seed))
    flush_journal(skip_published=False)
    return journal.read()


def cast_ballots(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one ballot per voter, publish it as a keyed message and record it in a new ledger."""
    work_dir = new_work_folder(spark, "poll")
    topic = FolderTopic(spark, f"{work_dir}/ballot_messages")
    return run_poll(
        open_data(spark, data_dir), topic, DataFolder(spark, work_dir), seed
    )
