"""The candidate lookup, used to enrich counts with candidate, party, constituency and state names.

It contains only candidates whose party and constituency both exist. Published counts exclude all other candidates.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.skew import look_up
from tallyhouse.session import materialize
from tallyhouse.sources import Database, TableSource, open_data
from tallyhouse.sources.database_file import shared_stand_in

LOOKUP_TABLES = ("candidates", "parties", "constituencies")


def rename_party_columns(parties: DataFrame) -> DataFrame:
    return parties.select(col("id").alias("party_id"), col("name").alias("party_name"))


def rename_constituency_columns(constituencies: DataFrame) -> DataFrame:
    return constituencies.withColumnsRenamed(
        {"id": "constituency_id", "name": "constituency_name"}
    )


def rename_candidate_columns(candidates: DataFrame) -> DataFrame:
    return candidates.withColumnsRenamed(
        {"id": "candidate_id", "name": "candidate_name"}
    )


def get_candidacies(candidates: DataFrame) -> DataFrame:
    """Return ``candidate_id``, ``party_id`` and ``constituency_id`` for candidates with a non-null constituency."""
    with_constituency = candidates.filter(col("constituency_id").isNotNull())
    return with_constituency.select(
        col("id").alias("candidate_id"), "party_id", "constituency_id"
    )


def join_candidate_constituency(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the candidate's ``constituency_id`` to each vote, dropping votes whose candidate is unknown or has none."""
    return look_up(
        votes,
        get_candidacies(candidates).drop("party_id"),
        ["candidate_id"],
        "inner",
        rereadable=True,
    )


def join_lookup(
    candidates: DataFrame, parties: DataFrame, constituencies: DataFrame
) -> DataFrame:
    """Build the lookup by joining candidates, parties and constituencies."""
    return (
        rename_candidate_columns(candidates)
        .join(rename_party_columns(parties), "party_id")
        .join(rename_constituency_columns(constituencies), "constituency_id")
    )


def query_lookup(database: Database) -> DataFrame:
    """Return the same rows as ``join_lookup``, pushing the joins down to the database to transfer only the result."""
    party_condition = database.same_text('nominee."party_id"', 'party."id"')
    constituency_condition = database.same_text(
        'nominee."constituency_id"', 'seat."id"'
    )
    result = database.query(
        f"""
        SELECT nominee.*, party."name" AS "party_name", seat."name" AS "constituency_name", seat."state"
        FROM {database.qualified("candidates")} nominee
        JOIN {database.qualified("parties")} party ON {party_condition}
        JOIN {database.qualified("constituencies")} seat ON {constituency_condition}
        """,
        sliced="candidates",
    )
    return rename_candidate_columns(result)


def read_lookup(source: TableSource) -> DataFrame:
    """Read the lookup from the current tables in ``source``."""
    return (
        query_lookup(source)
        if isinstance(source, Database)
        else join_lookup(*source.tables(*LOOKUP_TABLES))
    )


def candidate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate with their party, constituency and state names."""
    return read_lookup(open_data(spark, data_dir)).drop("party_id", "constituency_id")


def candidate_dimension_from_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    user: str | None = None,
    password: str | None = None,
) -> DataFrame:
    """Copy the three lookup tables into a database and query the candidate lookup from it.

    ``url`` is a JDBC URL; existing rows are not copied again. If it is omitted, a stand-in database is created in
    the shared folder. To read from a database without copying any data, pass it to ``read_lookup``.
    """
    source = open_data(spark, data_dir)
    with (
        shared_stand_in(spark)
        if url is None
        else nullcontext(Database(spark, url, user, password))
    ) as database:
        database.copy_from(source, LOOKUP_TABLES)
        return materialize(query_lookup(database).drop("party_id", "constituency_id"))
