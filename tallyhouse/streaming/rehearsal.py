"""Simulate an election end to end, from raw input to the results board, to verify that no votes are lost."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.operators.messages import decode_ballots
from tallyhouse.plans.board.standings import standings_table
from tallyhouse.plans.counting.lookup import (
    get_candidacies,
    rename_constituency_columns,
)
from tallyhouse.plans.polling.casting import run_poll
from tallyhouse.plans.results.seats import with_vote_count
from tallyhouse.plans.setup.election import set_up_election
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, FolderTopic, TableSource, open_data
from tallyhouse.sources.stored_table import is_written, save_table
from tallyhouse.streaming.board import run_election_night

_METRIC_COLUMNS = (
    "electors",
    "candidate_count",
    "ballots_sent",
    "ledger_votes",
    "board_votes",
    "miscounted_candidates",
)


def run_rehearsal(
    raw_input: TableSource, election: DataFolder, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the setup, polling, count and board stages in ``election`` and return the ``compare_stages`` report.

    Rerunning on the same folder resumes each stage. Setup truncates the ledger, so it is skipped once its report
    exists in ``reports/accounts``.
    """
    spark = election.spark
    report_path = f"{election.path}/reports/accounts"
    if not is_written(spark, report_path):
        save_table(
            set_up_election(
                *raw_input.tables("register_files", "person_feed"), election, seed=seed
            ),
            report_path,
        )
    ballots = FolderTopic(spark, f"{election.path}/ballot_messages")
    run_poll(election, ballots, election, seed)
    run_election_night(spark, ballots, election, election.path)
    return compare_stages(
        election,
        ballots.read(),
        standings_table(spark, f"{election.path}/board").read(),
    )


def compare_stages(
    election: TableSource, messages: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return per-constituency counts of electors, candidates, and votes in the ballot topic, ledger and board.

    ``miscounted_candidates`` is the number of candidates whose vote count differs between the board and the ledger.
    """
    voters, candidates, votes = election.tables("voters", "candidates", "votes")
    board_counts = standings.select("candidate_id", col("vote_count").alias("standing"))
    is_miscounted = col("vote_count") != coalesce("standing", lit(0))
    metric_dfs = [
        voters.select("constituency_id", lit(1).alias("electors")),
        decode_ballots(messages, "constituency_id").select(
            "constituency_id", lit(1).alias("ballots_sent")
        ),
        standings.select("constituency_id", col("vote_count").alias("board_votes")),
        with_vote_count(get_candidacies(candidates), votes)
        .join(board_counts, "candidate_id", "left")
        .select(
            "constituency_id",
            lit(1).alias("candidate_count"),
            col("vote_count").alias("ledger_votes"),
            is_miscounted.cast("int").alias("miscounted_candidates"),
        ),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = metrics.groupBy("constituency_id").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    constituencies = rename_constituency_columns(election.table("constituencies"))
    return constituencies.join(totals, "constituency_id", "left").fillna(
        0, _METRIC_COLUMNS
    )


def rehearse_election(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Simulate an election from raw input and return each constituency's vote counts at every stage."""
    return run_rehearsal(
        open_data(spark, data_dir),
        DataFolder(spark, new_work_folder(spark, "rehearsal")),
        seed,
    )
