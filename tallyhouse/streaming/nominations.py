"""Streaming vote count that consumes both nominations and ballots.

The basic streaming count picks up a candidate's name only when a new ballot changes their count. Here a nomination
or name correction is also an event, and triggers publication of the candidate's running total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.constraints import is_loaded, screen
from tallyhouse.operators.groups import first_per_group
from tallyhouse.operators.messages import decode_ballots, encode_updates
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.counting.counts import COUNT_KEY, count_votes, enrich_counts
from tallyhouse.plans.counting.lookup import join_lookup
from tallyhouse.schemas import CANDIDATES, TALLY, TEXT, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import (
    DataFolder,
    FolderTopic,
    Sink,
    StoredTable,
    TableSource,
    Topic,
)
from tallyhouse.streaming.count import get_latest_updates
from tallyhouse.streaming.runner import (
    start_stateful,
    await_queries,
    write_unless_empty,
)

# Columns that define arrival order in each nomination form dataset.
FORM_ORDER_COLUMNS = {
    "candidate_intake": ("intake_id",),
    "nomination_feed": ("arrived_at", "form_id"),
}

# A form matches an existing candidate only if all of these columns are equal.
_IDENTITY_COLUMNS = ("id", "party_id", "constituency_id")
_EXISTING_ID = "existing_id"


def apply_nominations(
    candidates: DataFrame, valid_forms: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Merge forms into ``candidates``: the first form for a new id inserts a row, and later ones update its name.

    A form updates the name only if the party and constituency also match. Any other form with that id is treated
    as a different person and ignored.
    """
    versions = valid_forms.unionByName(candidates, allowMissingColumns=True)
    # Existing candidates have null ordering columns, so their struct sorts before that of any form.
    arrival_order = struct(*order)
    merged = versions.groupBy(*_IDENTITY_COLUMNS).agg(
        F.min(arrival_order).alias("arrival"),
        min_by(struct(*CANDIDATES.columns), arrival_order)
        .withField("name", max_by("name", arrival_order))
        .alias("row"),
    )
    return first_per_group(merged, ["id"], "arrival").select("row.*")


def start_count_with_nominations(
    ballots: Topic,
    form_stream: DataFrame,
    source: TableSource,
    sink: Sink,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    order: Sequence[str] = FORM_ORDER_COLUMNS["candidate_intake"],
) -> StreamingQuery:
    """Publish to ``sink`` the tally rows whose count or names changed in each batch of ballots and forms.

    ``<output>/counts`` stores all counts, including those for ids not yet nominated. Forms are validated on arrival
    and logged in ``<output>/nominations`` with their outcome, which is ``existing_id`` if the id belongs to another
    person. ``<output>/tally`` tracks the rows already published.
    """
    counts = count_votes(decode_ballots(ballots.stream(pace), "id", *COUNT_KEY))
    forms = form_stream.select(struct("*").alias("form"))
    journal = StoredTable(
        counts.sparkSession,
        f"{output}/nominations",
        build_schema(form_stream.schema, outcome=TEXT),
    )
    stored_counts = StoredTable(
        counts.sparkSession, f"{output}/counts", counts.schema, key=COUNT_KEY
    )
    published_tally = StoredTable(
        counts.sparkSession, f"{output}/tally", TALLY, key=COUNT_KEY
    )

    def resolve_candidates(forms_with_outcome: DataFrame) -> DataFrame:
        valid_forms = forms_with_outcome.filter(
            is_loaded() | (col("outcome") == _EXISTING_ID)
        )
        return apply_nominations(source.table("candidates"), valid_forms, order)

    def validate_forms(new_forms: DataFrame) -> DataFrame:
        validated = screen(new_forms, CANDIDATES, source.parents_of(CANDIDATES))
        candidates = resolve_candidates(journal.read().unionByName(validated))
        has_id_conflict = is_loaded() & (struct(*_IDENTITY_COLUMNS) != col("holder"))
        joined = validated.join(
            candidates.select("id", struct(*_IDENTITY_COLUMNS).alias("holder")),
            "id",
            "left",
        )
        return joined.withColumn(
            "outcome", when(has_id_conflict, _EXISTING_ID).otherwise(col("outcome"))
        )

    def process_batch(batch: DataFrame, token: str) -> None:
        new_forms = batch.filter(col("form").isNotNull()).select("form.*")
        if not new_forms.isEmpty():
            journal.append(validate_forms(new_forms), token)
        write_unless_empty(
            stored_counts.upsert, batch.filter(col("form").isNull()), token
        )
        affected_ids = batch.select(
            coalesce("candidate_id", "form.id").alias("candidate_id")
        ).distinct()
        lookup = join_lookup(
            resolve_candidates(journal.read()),
            *source.tables("parties", "constituencies"),
        )
        tally = enrich_counts(
            stored_counts.read().join(affected_ids, "candidate_id", "left_semi"), lookup
        )
        write_unless_empty(
            publish_changes, tally.subtract(published_tally.read()), token
        )

    def publish_changes(changed_rows: DataFrame, token: str) -> None:
        sink.publish(encode_updates(changed_rows), token)
        published_tally.upsert(changed_rows, token)

    combined = counts.unionByName(forms, allowMissingColumns=True)
    return start_stateful(
        combined, "update", process_batch, f"{output}/progress", pace, large_state=True
    )


def stream_count_with_changing_candidates(
    spark: SparkSession, data_dir: str, forms: str = "candidate_intake"
) -> DataFrame:
    """Process the ballot and nomination streams to completion and return the latest published counts.

    The ``forms`` dataset (``candidate_intake`` or ``nomination_feed``) arrives after half the ballots are counted.
    """
    source = DataFolder(spark, data_dir)
    output = new_work_folder(spark, "count_with_nominations")
    updates = FolderTopic(spark, f"{output}/tally_messages")
    landing_folder = DataFolder(spark, f"{output}/arrived")
    updates.create()
    ballot_batches = source.topic("ballot_messages").play_in_order(
        2, f"{output}/ballot_messages"
    )
    for ballots, new_forms in zip(
        ballot_batches, (source.table(forms).limit(0), source.table(forms))
    ):
        landing_folder.stored(forms).append(new_forms)
        form_stream = landing_folder.stream(forms)
        await_queries(
            start_count_with_nominations(
                ballots,
                form_stream,
                source,
                updates,
                output,
                order=FORM_ORDER_COLUMNS[forms],
            )
        )
    return get_latest_updates(updates)
