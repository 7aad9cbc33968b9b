"""Current standings (one row per candidate) and constituency leaders, derived from the tally updates.

Counts are cumulative, so the maximum is the current value even when updates are duplicated or arrive late.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, row_number, sort_array

from tallyhouse.functions.numbers import descending_sort_key
from tallyhouse.operators.groups import first_per_group, keep_max_per_group
from tallyhouse.operators.messages import decode_updates
from tallyhouse.schemas import BIGINT, TALLY, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import StoredTable, open_data
from tallyhouse.sources.stored_table import save_table

RESULT_COLUMNS = ("constituency_name", "candidate_name", "party_name", "vote_count")

# Default selection on the results page.
DEFAULT_STATE = "Orvanth"
DEFAULT_CONSTITUENCY = "Tessomar"


def compute_standings(updates: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return each candidate's highest-count update, breaking ties by ``tie_breakers`` and then by latest offset."""
    sort_keys = [
        descending_sort_key("vote_count"),
        *tie_breakers,
        descending_sort_key("msg_offset"),
    ]
    return first_per_group(updates, ["candidate_id"], *sort_keys)


def standings_table(spark: SparkSession, board: str) -> StoredTable:
    """Return the table in which the live board at ``board`` stores each candidate's highest-count update."""
    return StoredTable(
        spark,
        f"{board}/standings",
        build_schema(TALLY, msg_offset=BIGINT),
        key=["candidate_id"],
    )


def read_standings(
    spark: SparkSession, data_dir: str, *fields: str, board: str | None = None
) -> DataFrame:
    """Read the standings from the tally topic in ``data_dir``, decoding ``fields`` (all fields by default).

    If a live ``board`` is given, return the standings from its last completed refresh without reading the topic.
    """
    if board is not None:
        return standings_table(spark, board).read()
    updates = decode_updates(
        open_data(spark, data_dir).table("tally_messages"), *fields
    )
    return compute_standings(keep_max_per_group(updates, "vote_count", "msg_offset"))


def get_leaders(standings: DataFrame) -> DataFrame:
    """Return the row with the most votes in each constituency, breaking ties by lowest candidate id."""
    with_constituency = standings.filter(col("constituency_id").isNotNull())
    return first_per_group(
        with_constituency,
        ["constituency_id"],
        descending_sort_key("vote_count"),
        "candidate_id",
    )


def with_leader_flag(standings: DataFrame) -> DataFrame:
    """Add ``is_leader``, which is true for the candidates returned by ``get_leaders``."""
    leaders = get_leaders(standings).select(
        "candidate_id", lit(True).alias("is_leader")
    )
    flagged = standings.join(leaders, "candidate_id", "left").fillna(
        {"is_leader": False}
    )
    return flagged.select(*standings.columns, "is_leader")


def leader_table(standings: DataFrame) -> DataFrame:
    """Return the leaders with the board's display columns, sorted by constituency name."""
    leaders = get_leaders(standings).select("constituency_id", *RESULT_COLUMNS)
    return leaders.orderBy("constituency_name", "constituency_id")


def build_constituency_menu(standings: DataFrame) -> DataFrame:
    """Return each state that has results, with a sorted array of its constituency names."""
    names = sort_array(collect_set("constituency_name")).alias("constituency_names")
    return standings.filter(col("state").isNotNull()).groupBy("state").agg(names)


def rank_results(
    standings: DataFrame, state: str, constituency: str | None = None
) -> DataFrame:
    """Rank a state's candidates by votes. If ``constituency`` is given, filter on that name and ignore ``state``."""
    column, value = (
        ("state", state)
        if constituency is None
        else ("constituency_name", constituency)
    )
    return (
        _rank_within(standings, column)
        .filter(col("chosen") == value)
        .select("place", *RESULT_COLUMNS)
    )


def rank_results_by_selection(
    standings: DataFrame, state: str | None = None, constituency: str | None = None
) -> DataFrame:
    """Return the ``rank_results`` ranking for every selection in ``build_constituency_menu``, or only the given one.

    A selection is a (``chosen_state``, ``chosen_constituency``) pair; a null constituency means the whole state.
    """
    menu = standings.select(
        col("state").alias("chosen_state"), col("constituency_name").alias("chosen")
    )
    by_seat = (
        menu.dropna()
        .distinct()
        .join(_rank_within(standings, "constituency_name"), "chosen")
    )
    by_seat = by_seat.select(
        "chosen_state", col("chosen").alias("chosen_constituency"), *by_seat.columns[2:]
    )
    by_state = _rank_within(standings, "state").withColumnRenamed(
        "chosen", "chosen_state"
    )
    results = by_seat.unionByName(by_state, allowMissingColumns=True)
    if state is not None:
        results = results.filter(col("chosen_state") == state)
    if state is not None or constituency is not None:
        results = results.filter(col("chosen_constituency").eqNullSafe(constituency))
    return results


def _rank_within(standings: DataFrame, column: str) -> DataFrame:
    """Rank by votes per ``column`` value as ``place``. Window partitions hold one row per candidate, not per update."""
    rank = row_number().over(
        Window.partitionBy(column).orderBy(desc("vote_count"), "candidate_id")
    )
    output_columns = [
        rank.cast("bigint").alias("place"),
        "candidate_id",
        *RESULT_COLUMNS,
    ]
    return standings.dropna(subset=column).select(
        col(column).alias("chosen"), *output_columns
    )


def latest_votes_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tally topic into a table with one current row per candidate."""
    return save_table(
        read_standings(spark, data_dir), new_work_folder(spark, "standings")
    )


def lead_candidate_per_constituency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituency's leader in the current standings."""
    return leader_table(
        read_standings(spark, data_dir, "constituency_id", *RESULT_COLUMNS)
    )


def constituencies_by_state(
    spark: SparkSession, data_dir: str, board: str | None = None
) -> DataFrame:
    """Return the states and constituency names that a viewer can select."""
    return build_constituency_menu(
        read_standings(spark, data_dir, "state", "constituency_name", board=board)
    )


def state_results(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    board: str | None = None,
) -> DataFrame:
    """Return the ranked results for all candidates in a state."""
    return rank_results(
        read_standings(spark, data_dir, "state", *RESULT_COLUMNS, board=board), state
    )


def constituency_results(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    constituency: str = DEFAULT_CONSTITUENCY,
    board: str | None = None,
) -> DataFrame:
    """Return the ranked results for all candidates with the given constituency name."""
    return rank_results(
        read_standings(spark, data_dir, "state", *RESULT_COLUMNS, board=board),
        state,
        constituency,
    )
