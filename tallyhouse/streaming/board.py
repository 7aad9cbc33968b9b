"""The results board: dashboard tables materialized from the tally topic."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.messages import decode_updates
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.board.parties import parties_with_most_candidates, party_overview
from tallyhouse.plans.board.standings import (
    leader_table,
    rank_results_by_selection,
    compute_standings,
    standings_table,
    with_leader_flag,
)
from tallyhouse.session import new_work_folder, run_concurrently
from tallyhouse.sources import DataFolder, FolderTopic, StoredTable, TableSource, Topic
from tallyhouse.sources.stored_table import load_table
from tallyhouse.streaming.count import start_count
from tallyhouse.streaming.runner import start_stateless, await_queries

# Views rebuilt from the full standings on every refresh. The overview contains each party's vote share.
BOARD_VIEWS = {
    "leaders": leader_table,
    "top_parties": parties_with_most_candidates,
    "party_overview": party_overview,
}


def start_board(
    updates: Topic,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    tie_breakers: Sequence[Column] = (),
) -> StreamingQuery:
    """Consume ``updates`` from the earliest offset and maintain ``standings`` and ``BOARD_VIEWS`` in ``output``.

    Each batch is upserted into the stored standings, replacing a candidate's row only if the update takes precedence.
    The standings are the only state, and reprocessing an update is idempotent. A batch with no valid updates
    writes nothing.
    """
    valid_updates = decode_updates(updates.stream(pace))
    table = standings_table(valid_updates.sparkSession, output)
    views: dict[str, StoredTable] = {}

    def write_view(name: str, standings: DataFrame, token: str) -> None:
        view_df = BOARD_VIEWS[name](standings)
        views.setdefault(
            name, StoredTable(table.spark, f"{output}/{name}", view_df.schema)
        ).replace(view_df, token)

    def refresh_board(batch: DataFrame, token: str) -> None:
        table.replace(
            compute_standings(table.read().unionByName(batch), *tie_breakers), token
        )
        standings = table.read()
        run_concurrently(
            table.spark,
            *(partial(write_view, name, standings, token) for name in BOARD_VIEWS),
        )

    return start_stateless(valid_updates, refresh_board, f"{output}/progress", pace)


def run_election_night(
    spark: SparkSession,
    ballots: Topic,
    source: TableSource,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the count and board queries to completion and return the party overview.

    The queries share only the ``<output>/tally_messages`` topic and have separate checkpoints, so either can be
    resumed. With a trigger interval they run concurrently; otherwise the board starts after the count finishes.
    """
    tally_topic = FolderTopic(spark, f"{output}/tally_messages")
    board_dir = f"{output}/board"
    tally_topic.create()
    # The publish order of a candidate's equal counts depends on batching, so break ties by constituency.
    tie_breakers = [isnull("constituency_id"), col("constituency_id")]
    count_query = start_count(
        ballots, source, tally_topic, f"{output}/count/progress", pace
    )
    try:
        if pace.interval is None:
            await_queries(count_query)
        await_queries(
            count_query, start_board(tally_topic, board_dir, pace, tie_breakers)
        )
    finally:
        count_query.stop()
    standings = standings_table(spark, board_dir)
    return (
        load_table(spark, f"{board_dir}/party_overview")
        if standings.commits()
        else party_overview(standings.read())
    )


def refresh_results_board(
    spark: SparkSession, data_dir: str, refreshes: int = 3
) -> DataFrame:
    """Replay the tally topic in ``refreshes`` batches and return the stored standings with leaders flagged."""
    return with_leader_flag(
        _populate_board(spark, data_dir, refreshes).drop("msg_offset")
    )


def serve_results_from_board(
    spark: SparkSession,
    data_dir: str,
    board: str | None = None,
    state: str | None = None,
    constituency: str | None = None,
) -> DataFrame:
    """Return ranked results for one or all dashboard selections, using only a board's stored standings.

    ``board`` may point to a running board. If it is omitted, a new board is first populated from the tally topic.
    """
    standings = (
        _populate_board(spark, data_dir, 1)
        if board is None
        else standings_table(spark, board).read()
    )
    return rank_results_by_selection(standings, state, constituency)


def _populate_board(spark: SparkSession, data_dir: str, refreshes: int) -> DataFrame:
    board_dir = new_work_folder(spark, "board")
    updates, pace = (
        DataFolder(spark, data_dir)
        .topic("tally_messages")
        .replay(refreshes, f"{board_dir}/replay")
    )
    await_queries(start_board(updates, board_dir, pace))
    return standings_table(spark, board_dir).read()


def election_night_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw ballots through tally updates to the board, and return the party overview."""
    source = DataFolder(spark, data_dir)
    return run_election_night(
        spark, source.topic("ballot_messages"), source, new_work_folder(spark, "night")
    )
