"""Compute each constituency's leader and margin directly from the ballot stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.messages import decode_ballots
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.counting.lookup import read_lookup
from tallyhouse.plans.results.seats import get_leaders_with_margin
from tallyhouse.schemas import BIGINT, TEXT, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, StoredTable, TableSource, Topic
from tallyhouse.streaming.runner import cached, start_stateful, await_queries

_LEADER_SCHEMA = build_schema(
    constituency_id=TEXT,
    candidate_id=TEXT,
    candidate_name=TEXT,
    party_name=TEXT,
    vote_count=BIGINT,
    margin=BIGINT,
)


def leaders_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of each constituency's leading candidate and their margin over the runner-up."""
    return StoredTable(
        spark, f"{output}/leaders", _LEADER_SCHEMA, key=["constituency_id"]
    )


def start_leaders(
    ballots: Topic,
    source: TableSource,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert the constituencies whose leader or margin has changed into ``leaders_table`` after each batch.

    Ballots are attributed to the candidate's constituency. Margins also depend on candidates with no votes in the
    batch, so counts are persisted in ``<output>/counts``. Only constituencies affected by the batch are re-ranked.
    """
    valid_ballots = decode_ballots(ballots.stream(pace), "id", "candidate_id").dropna(
        subset=["id", "candidate_id"]
    )
    counts = valid_ballots.groupBy("candidate_id").agg(count("*").alias("vote_count"))
    stored_counts = StoredTable(
        counts.sparkSession, f"{output}/counts", counts.schema, key=["candidate_id"]
    )
    table = leaders_table(counts.sparkSession, output)

    def upsert_leaders(updated_counts: DataFrame, token: str) -> None:
        stored_counts.upsert(updated_counts, token)
        with cached(read_lookup(source)) as lookup:
            affected_ids = lookup.join(
                updated_counts, "candidate_id", "left_semi"
            ).select("constituency_id")
            affected_counts = stored_counts.read().join(
                lookup.join(affected_ids, "constituency_id", "left_semi"),
                "candidate_id",
            )
            table.upsert(
                get_leaders_with_margin(affected_counts)
                .select(*_LEADER_SCHEMA.fieldNames())
                .subtract(table.read()),
                token,
            )

    return start_stateful(
        counts, "update", upsert_leaders, f"{output}/progress", pace, large_state=True
    )


def stream_constituency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire ballot stream and return the final constituency leaders and margins."""
    source = DataFolder(spark, data_dir)
    output = new_work_folder(spark, "leaders")
    await_queries(start_leaders(source.topic("ballot_messages"), source, output))
    return leaders_table(spark, output).read()
