"""Streaming vote counts and turnout, deduplicated by voter.

Voters are tracked in the state store, so the cost of a batch is proportional to its size. Deduplication uses an
aggregation instead of ``dropDuplicates`` because partial aggregation collapses hot keys before the shuffle. New
rows are identified by tagging them with ``current_timestamp()``, which Spark holds constant within a batch and
restores on retry.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.groups import first_per_group
from tallyhouse.operators.messages import decode_ballots
from tallyhouse.operators.skew import look_up
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.counting.counts import COUNT_KEY
from tallyhouse.plans.counting.lookup import rename_constituency_columns
from tallyhouse.plans.results.turnout import with_turnout
from tallyhouse.schemas import BIGINT, DOUBLE, TEXT, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, StoredTable, TableSource, Topic
from tallyhouse.streaming.runner import add_to_totals, start_stateful, await_queries


def single_counts_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of published counts. A row whose ballots were all superseded remains with a count of 0."""
    schema = build_schema(constituency_id=TEXT, candidate_id=TEXT, vote_count=BIGINT)
    return StoredTable(spark, f"{output}/counts", schema, key=COUNT_KEY)


def start_single_count(
    ballots: Topic, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Count only each voter's lowest-offset ballot and publish changes to ``single_counts_table``.

    Counted ballots are logged in ``<output>/counted_ballots``. The log is read only if files arrive out of order
    and a voter's earlier ballot supersedes one that was already counted.
    """
    valid_ballots = decode_ballots(ballots.stream(pace), "id", *COUNT_KEY).dropna(
        subset=["id", "candidate_id"]
    )
    newly_counted = (
        valid_ballots.withColumn("batch", current_timestamp())
        .groupBy("id")
        .agg(
            F.min(struct("msg_offset", *COUNT_KEY, "batch")).alias("first"),
            _seen_in_several_batches(),
        )
        .filter(col("first.batch") == current_timestamp())
        .select("id", "first.*", "seen_before")
        .drop("batch")
    )
    totals = single_counts_table(valid_ballots.sparkSession, output)
    ballot_log = StoredTable(
        valid_ballots.sparkSession, f"{output}/counted_ballots", newly_counted.schema
    )

    def publish_counts(batch: DataFrame, token: str) -> None:
        deltas = batch.select(*COUNT_KEY, lit(1).alias("vote_count"))
        replacements = batch.filter("seen_before")
        if not replacements.isEmpty():
            superseded = first_per_group(
                ballot_log.read().join(replacements, "id", "left_semi"),
                ["id"],
                "msg_offset",
            )
            deltas = deltas.union(superseded.select(*COUNT_KEY, lit(-1)))
        # Write the totals first: they depend on the contents of the log before this batch is appended.
        totals.upsert(add_to_totals(totals, deltas, ["vote_count"]), token)
        ballot_log.append(batch, token)

    return start_stateful(
        newly_counted,
        "update",
        publish_counts,
        f"{output}/progress",
        pace,
        large_state=True,
    )


def turnout_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the per-state table of elector counts and how many of those electors have voted."""
    schema = build_schema(state=TEXT, electors=BIGINT, voted=BIGINT, turnout=DOUBLE)
    return StoredTable(spark, f"{output}/turnout", schema, key=["state"])


def start_turnout(
    ballots: Topic,
    source: TableSource,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain ``turnout_table`` against a snapshot of the voter roll taken when the job first started.

    The first batch loads the full roll into the state store, so later batches do not need to rescan it.
    """
    voter_ids = decode_ballots(ballots.stream(pace), "id").dropna(subset="id")
    table = turnout_table(voter_ids.sparkSession, output)
    new_voters = (
        voter_ids.select("id", current_timestamp().alias("batch"))
        .unionByName(
            _initialize_turnout(source, table, f"{output}/roll"),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(F.max("state").alias("state"), _seen_in_several_batches())
        .filter(col("state").isNotNull() & ~col("seen_before"))
        .select("state", lit(1).alias("voted"))
    )

    def upsert_turnout(batch: DataFrame, token: str) -> None:
        table.upsert(
            with_turnout(add_to_totals(table, batch, ["electors", "voted"])), token
        )

    return start_stateful(
        new_voters,
        "update",
        upsert_turnout,
        f"{output}/progress",
        pace,
        large_state=True,
    )


def _seen_in_several_batches() -> Column:
    """Return whether a voter in this batch also appeared in an earlier one, or null if they have no ballots."""
    return (F.min("batch") != F.max("batch")).alias("seen_before")


def _initialize_turnout(
    source: TableSource, turnout: StoredTable, snapshot_path: str
) -> DataFrame:
    """Snapshot each voter's state and set turnout to zero on the first run. Return the snapshot as a stream."""
    voters, constituencies = source.tables("voters", "constituencies")
    snapshot = StoredTable(
        turnout.spark, snapshot_path, build_schema(id=TEXT, state=TEXT)
    )
    constituency_lookup = rename_constituency_columns(constituencies)
    snapshot.replace(
        look_up(
            voters.drop("state"),
            constituency_lookup,
            ["constituency_id"],
            "inner",
            rereadable=True,
        ),
        "opening",
    )
    state_rows = snapshot.read().unionByName(
        constituencies.select("state"), allowMissingColumns=True
    )
    initial_counts = state_rows.groupBy("state").agg(
        count("id").alias("electors"), lit(0).alias("voted")
    )
    turnout.replace(with_turnout(initial_counts), "opening")
    return turnout.spark.readStream.schema(snapshot.schema).parquet(
        snapshot_path, recursiveFileLookup=True
    )


def stream_one_vote_per_voter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire ballot stream and return the final counts, ignoring duplicate messages and repeat votes."""
    output = new_work_folder(spark, "single_count")
    await_queries(
        start_single_count(DataFolder(spark, data_dir).topic("ballot_messages"), output)
    )
    return single_counts_table(spark, output).read().filter(col("vote_count") > 0)


def stream_turnout_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire ballot stream and return the final turnout per state, based on the full voter roll."""
    source = DataFolder(spark, data_dir)
    output = new_work_folder(spark, "turnout")
    await_queries(start_turnout(source.topic("ballot_messages"), source, output))
    return turnout_table(spark, output).read()
