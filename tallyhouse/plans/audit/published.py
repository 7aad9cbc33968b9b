"""Reconciliation of published results with the election tables and the certified result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.operators.findings import explode_findings
from tallyhouse.operators.messages import decode_ballots
from tallyhouse.plans.board.standings import get_leaders, read_standings
from tallyhouse.plans.counting.lookup import read_lookup
from tallyhouse.plans.results.seats import select_counted_votes
from tallyhouse.sources import open_data

# Candidate attributes present in both the tally updates and the lookup.
_DESCRIPTIVE_COLUMNS = (
    "constituency_id",
    "party_name",
    "constituency_name",
    "candidate_name",
    "state",
)


def reconcile_standings(standings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per candidate and ``finding``, with the board value and the table value.

    A candidate is ``never_reported`` if missing from the board and ``not_in_lookup`` if missing from the tables; both
    findings report the candidate's name as the value. Any other finding is the name of a mismatched field.
    """

    def build_check(
        condition: Column, finding: str, field: str
    ) -> tuple[Column, list[Column]]:
        values = [
            actual[field].alias("board_value"),
            expected[field].alias("table_value"),
        ]
        return condition, [lit(finding).alias("finding"), *values]

    actual = col("board")
    expected = col("tables")
    attributes = struct(*_DESCRIPTIVE_COLUMNS)
    in_both = actual.isNotNull() & expected.isNotNull()
    checks = [
        build_check(actual.isNull(), "never_reported", "candidate_name"),
        build_check(expected.isNull(), "not_in_lookup", "candidate_name"),
        *(
            build_check(in_both & ~actual[name].eqNullSafe(expected[name]), name, name)
            for name in _DESCRIPTIVE_COLUMNS
        ),
    ]
    board_rows = standings.select("candidate_id", attributes.alias("board"))
    lookup_rows = lookup.select("candidate_id", attributes.alias("tables"))
    return explode_findings(
        board_rows.join(lookup_rows, "candidate_id", "full"), ["candidate_id"], checks
    )


def compare_leaders(
    messages: DataFrame, lookup: DataFrame, certified_votes: DataFrame
) -> DataFrame:
    """Compare each constituency's leader in the live count, which includes every message, with its certified leader.

    Both counts attribute a vote to the candidate's constituency and break ties by lowest candidate id.
    """

    def select_leaders(prefix: str, counts: DataFrame) -> DataFrame:
        leaders = get_leaders(counts).select(
            "constituency_id", "candidate_id", "vote_count"
        )
        return leaders.toDF("constituency_id", f"{prefix}_leader_id", f"{prefix}_votes")

    vote_count = count("*").alias("vote_count")
    ballots = decode_ballots(messages, "id", "candidate_id").dropna(subset="id")
    candidacies = lookup.select("candidate_id", "constituency_id")
    live = (
        ballots.groupBy("candidate_id")
        .agg(vote_count)
        .join(candidacies, "candidate_id")
    )
    certified = certified_votes.groupBy("constituency_id", "candidate_id").agg(
        vote_count
    )
    joined = select_leaders("live", live).join(
        select_leaders("certified", certified), "constituency_id", "full"
    )
    return joined.withColumn(
        "same_leader", col("live_leader_id").eqNullSafe(col("certified_leader_id"))
    )


def board_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates who are missing, unexpected or inconsistent with the tables on the results board."""
    return reconcile_standings(
        read_standings(spark, data_dir), read_lookup(open_data(spark, data_dir))
    )


def live_and_certified_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituency's live and certified leaders, which can differ due to duplicate and invalid ballots."""
    source = open_data(spark, data_dir)
    certified_votes = select_counted_votes(
        *source.tables("votes", "voters", "candidates")
    )
    return compare_leaders(
        source.table("ballot_messages"), read_lookup(source), certified_votes
    )
