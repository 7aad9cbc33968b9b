"""Initial load of the five election tables from the register files and the person feed."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.draws import DEFAULT_SEED, deterministic_uuid
from tallyhouse.operators.constraints import enforce_key, is_loaded, screen
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.setup.field import MAJOR_PARTIES, with_random_party
from tallyhouse.plans.setup.people import failed_responses, extract_people
from tallyhouse.plans.setup.registers import (
    parse_register_entries,
    find_unreadable_files,
)
from tallyhouse.schemas import (
    CANDIDATES,
    CONSTITUENCIES,
    ELECTION_TABLES,
    PARTIES,
    VOTERS,
    Table,
)
from tallyhouse.session import new_work_folder, run_concurrently
from tallyhouse.sources import DataFolder, open_data
from tallyhouse.sources.stored_table import save_table


def set_up_election(
    files: DataFrame,
    feed: DataFrame,
    target: DataFolder,
    majors: Sequence[str] = MAJOR_PARTIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebuild the five tables of ``target`` from the register ``files`` and the person ``feed``.

    Rejected rows are written to ``refused/<table>`` with their reason; unreadable files and failed responses go
    to ``reports/``. Ids and party assignments are derived from the input, so the load is idempotent, even after
    an interrupted run. Returns the input, loaded and rejected row counts per table.
    """
    run_concurrently(
        target.spark,
        *(target.stored(name).clear for name in ELECTION_TABLES),
        target.clear_journals,
        partial(
            save_table,
            find_unreadable_files(files),
            f"{target.path}/reports/unreadable_files",
        ),
        partial(
            save_table,
            failed_responses(feed),
            f"{target.path}/reports/failed_responses",
        ),
    )

    entries = parse_register_entries(files)
    rejected_dfs = run_concurrently(
        target.spark,
        partial(_load_entries, entries, PARTIES, target),
        partial(_load_entries, entries, CONSTITUENCIES, target),
    )

    people = extract_people(feed).withColumn(
        "id", deterministic_uuid("response_id", "person_no")
    )
    candidates, voters = (
        people.filter(col("person_kind") == kind) for kind in ("candidate", "voter")
    )
    rejected_dfs += run_concurrently(
        target.spark,
        lambda: _load_people(
            _assign_loaded_party(candidates, target.table("parties"), majors, seed),
            CANDIDATES,
            target,
        ),
        partial(_load_people, voters, VOTERS, target),
    )
    return _build_load_summary(target, rejected_dfs)


def _load_entries(entries: DataFrame, table: Table, target: DataFolder) -> DataFrame:
    order_cols = ["file_name", "entry_no"]
    incoming = entries.filter(col("list_kind") == table.name).select(
        *order_cols, *table.columns
    )
    return _write_validated_rows(
        enforce_key(
            screen(incoming, table, {}), table, target.table(table.name), order_cols
        ),
        table,
        target,
    )


def _load_people(people: DataFrame, table: Table, target: DataFolder) -> DataFrame:
    """Validate and load candidates or voters.

    Their ids are unique by construction, so these two large tables skip the primary key check and its shuffle.
    """
    incoming = people.select("response_id", "person_no", *table.columns)
    return _write_validated_rows(
        screen(incoming, table, target.parents_of(table)), table, target
    )


def _assign_loaded_party(
    candidates: DataFrame, parties: DataFrame, majors: Sequence[str], seed: int
) -> DataFrame:
    """Assign each candidate a random party, falling back to the lowest loaded party id if it was not loaded."""
    assigned = with_random_party(candidates, parties, majors, seed)
    loaded_parties = parties.select(
        col("id").alias("party_id"), col("id").alias("_loaded")
    )
    party_id = coalesce("_loaded", parties.agg(F.min("id")).scalar())
    return look_up(assigned, loaded_parties, ["party_id"]).withColumn(
        "party_id", party_id
    )


def _write_validated_rows(
    validated: DataFrame, table: Table, target: DataFolder
) -> DataFrame:
    """Write valid and rejected rows in one pass, and return the ``table_name`` of each rejected row."""
    rows = validated.withColumn("reason", when(~is_loaded(), col("outcome"))).drop(
        "outcome"
    )
    rejected_path = f"{target.path}/refused/{table.name}"
    rejected = target.stored(table.name).append_or_set_aside(
        rows, isnull("reason"), rejected_path
    )
    return rejected.select(lit(table.name).alias("table_name"))


def _build_load_summary(
    target: DataFolder, rejected_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Count the input, loaded and rejected rows per table.

    An uncounted placeholder row per table keeps tables with no rows in the summary.
    """
    table_names = explode(lit(list(ELECTION_TABLES))).alias("table_name")
    status_dfs = [
        target.spark.range(1, numPartitions=1).select(
            table_names, lit(None).cast("boolean").alias("is_loaded")
        ),
        *(target.table(name).select(lit(name), lit(True)) for name in ELECTION_TABLES),
        *(df.withColumn("is_loaded", lit(False)) for df in rejected_dfs),
    ]
    return (
        reduce(DataFrame.union, status_dfs)
        .groupBy("table_name")
        .agg(
            count("is_loaded").alias("offered"),
            count_if("is_loaded").alias("loaded"),
            count_if(~col("is_loaded")).alias("refused"),
        )
    )


def load_election_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five election tables, enforcing their constraints, and return the row counts per table."""
    files, feed = open_data(spark, data_dir).tables("register_files", "person_feed")
    return set_up_election(
        files, feed, DataFolder(spark, new_work_folder(spark, "election"))
    )
