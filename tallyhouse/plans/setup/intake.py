"""Incremental loads into existing tables: bulk appends and voter roll upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, struct, when
from pyspark.sql.types import StructType

from tallyhouse.operators.constraints import enforce_key, is_loaded, refusals, screen
from tallyhouse.schemas import CANDIDATES, TEXT, VOTERS, Table, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, TableSource, open_data
from tallyhouse.sources.stored_table import save_table


class IntakeWriter:
    """Appends incoming rows with the given ``schema`` to a table in ``target``, enforcing its constraints.

    The table starts as a copy of the one in ``source``, which also supplies the parent tables; ``source`` and
    ``target`` may be the same folder. ``journal/<table>`` is a write-ahead log: each incoming row is recorded there
    in full, with its outcome, before the table is modified. On initialization, the writer replays any commits that
    an interrupted run left unapplied.
    """

    def __init__(
        self, table: Table, schema: StructType, source: TableSource, target: DataFolder
    ):
        self.table, self.source = table, source
        self.stored = target.working_copy(table.name, source)
        self.journal = target.journal(table.name, build_schema(schema, outcome=TEXT))
        self._apply_journal()

    def load(
        self, offers: DataFrame, precedence: Sequence[str], token: str | None = None
    ) -> None:
        """Validate ``offers`` and append the valid rows, keeping the first per key in ``precedence`` order."""
        validated = screen(offers, self.table, self.source.parents_of(self.table))
        self.journal.append(
            enforce_key(validated, self.table, self.stored.read(), precedence), token
        )
        self._apply_journal()

    def _apply_journal(self) -> None:
        for commit in self.journal.commits_missing_from(self.stored):
            self.stored.append(
                self.journal.rows_of(commit).filter(is_loaded()), commit.token
            )


def append_offers(
    offers: DataFrame,
    table: Table,
    source: TableSource,
    target: DataFolder,
    precedence: Sequence[str] = ("intake_id",),
) -> DataFrame:
    """Load ``offers`` with an ``IntakeWriter`` and return each row with its ``outcome``.

    The ``precedence`` columns must uniquely identify rows within a run. A row already journaled with the same
    identifier and content keeps its earlier outcome, so reruns are idempotent. An identifier reused with different
    content, as in a second intake or a repopulated topic, is treated as a new row.
    """
    writer = IntakeWriter(table, offers.schema, source, target)
    incoming = offers.alias("offered")
    journaled = writer.journal.read().alias("earlier")
    join_condition = [
        col(f"offered.{name}").eqNullSafe(col(f"earlier.{name}"))
        for name in offers.columns
    ]
    writer.load(incoming.join(journaled, join_condition, "left_anti"), precedence)
    new_outcomes = writer.journal.rows_of(writer.journal.commits()[-1])
    return journaled.join(incoming, join_condition, "left_semi").unionByName(
        new_outcomes
    )


def correct_roll(
    forms: DataFrame, source: TableSource, target: DataFolder
) -> DataFrame:
    """Upsert each voter's latest valid form into the roll in ``target``, and return the roll with ``change_kind``.

    Falls back to the roll in ``source`` if ``target`` has none yet. The new roll is written alongside the old one
    and replaces it in a single commit, so the update is atomic and reads remain a plain scan.
    Invalid forms are written to ``refused/voter_corrections``.
    """
    roll_table = target.stored("voters")
    old_roll = roll_table.read() if roll_table.commits() else source.table("voters")
    validated = screen(forms, VOTERS, source.parents_of(VOTERS))
    save_table(refusals(validated), f"{target.path}/refused/voter_corrections")
    return save_table(
        upsert_roll(old_roll, validated.filter(is_loaded())), roll_table.path
    )


def upsert_roll(roll: DataFrame, valid_forms: DataFrame) -> DataFrame:
    """Merge each voter's latest form into the roll, setting ``change_kind`` to inserted, updated or unchanged.

    A null ``submitted_at`` sorts as oldest, and the highest ``intake_id`` breaks ties. Forms are deduplicated to one
    per voter first, so a large number of forms for one id cannot skew the join.
    """
    attributes = struct(*(name for name in VOTERS.columns if name != "id"))
    latest = valid_forms.groupBy("id").agg(
        max_by(attributes, struct("submitted_at", "intake_id")).alias("new")
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        roll.select("id", attributes.alias("old"))
        .join(latest, "id", "full")
        .select(
            "id", coalesce(new, old).alias("current"), change_kind.alias("change_kind")
        )
        .select("id", "current.*", "change_kind")
    )


def _append_intake(
    spark: SparkSession, data_dir: str, intake_name: str, table: Table
) -> DataFrame:
    source = open_data(spark, data_dir)
    target = DataFolder(spark, new_work_folder(spark, intake_name))
    return append_offers(source.table(intake_name), table, source, target).select(
        "intake_id", "id", "outcome"
    )


def append_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load voter forms into a copy of the voter roll and return each row's outcome."""
    return _append_intake(spark, data_dir, "voter_intake", VOTERS)


def append_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load nominations into a copy of the candidates table and return each row's outcome."""
    return _append_intake(spark, data_dir, "candidate_intake", CANDIDATES)


def upsert_voter_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new registrations and corrections into a copy of the voter roll and return the result."""
    source = open_data(spark, data_dir)
    return correct_roll(
        source.table("voter_intake"),
        source,
        DataFolder(spark, new_work_folder(spark, "roll")),
    )
