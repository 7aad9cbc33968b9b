"""Constraint violation reports for incoming data, run before it is loaded.

A load records one reason per rejected row. These reports list every violation so that the input can be fixed.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    char_length,
    col,
    count,
    lit,
    when,
)

from tallyhouse.operators.constraints import (
    check_rules,
    length_rules,
    look_up_parents,
    null_rules,
    parent_rules,
)
from tallyhouse.operators.findings import explode_findings
from tallyhouse.plans.polling.ledger import parse_ledger_rows
from tallyhouse.plans.setup.registers import parse_register_entries
from tallyhouse.schemas import (
    CANDIDATES,
    CONSTITUENCIES,
    ELECTION_TABLES,
    PARTIES,
    VOTERS,
    VOTES,
    Table,
)
from tallyhouse.sources import TableSource, open_data

_INTAKE_TABLES = {"candidates": "candidate_intake", "voters": "voter_intake"}


def read_incoming_rows(source: TableSource, table: Table) -> DataFrame:
    """Read the incoming rows for ``table``, with ``source_name`` and ``row_id`` as lineage columns."""
    if table in (PARTIES, CONSTITUENCIES):
        rows = parse_register_entries(
            source.table("register_files").filter(col("list_kind") == table.name)
        )
        source_name = col("file_name")
        row_id_col = "entry_no"
    elif table == VOTES:
        rows = parse_ledger_rows(source.table("ballot_messages"))
        source_name = lit("ballot_messages")
        row_id_col = "msg_offset"
    else:
        rows = source.table(_INTAKE_TABLES[table.name])
        source_name = lit(_INTAKE_TABLES[table.name])
        row_id_col = "intake_id"
    return rows.select(
        source_name.alias("source_name"),
        col(row_id_col).cast("bigint").alias("row_id"),
        *table.columns
    )


def bad_keys(offers: DataFrame, table: Table) -> DataFrame:
    """Return the primary keys that contain a null or are duplicated, with their row counts."""
    has_null = array_contains(array(*null_rules(table.key).values()), True)
    second_key = col(table.key[1]) if len(table.key) > 1 else lit(None).cast("string")
    key_counts = offers.groupBy(*table.key).agg(count("*").alias("row_count"))
    return key_counts.filter(has_null | (col("row_count") > 1)).select(
        col(table.key[0]).alias("key_id"),
        second_key.alias("second_key_id"),
        when(has_null, "null_key").otherwise("repeated_key").alias("problem"),
        "row_count",
    )


def missing_values(offers: DataFrame, table: Table) -> DataFrame:
    """Return one row per null value in a required column."""
    return _find_violations(offers, null_rules(table.required), lambda name: [])


def overlong_values(offers: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length."""

    def get_length_cols(name: str) -> list[Column]:
        return [
            char_length(name).alias("value_length"),
            lit(table.max_lengths[name]).alias("max_length"),
        ]

    return _find_violations(offers, length_rules(table), get_length_cols)


def failed_checks(offers: DataFrame, table: Table) -> DataFrame:
    """Return one row per check constraint violation: an invalid gender or a phone number of the wrong length."""
    return _find_violations(
        offers, check_rules(table), lambda name: [col(name).alias("bad_value")]
    )


def find_foreign_key_violations(
    offers: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per foreign key value with no match in its parent table."""
    joined = look_up_parents(offers, table, parents)
    return _find_violations(
        joined, parent_rules(table), lambda name: [col(name).alias("missing_id")]
    )


def _find_violations(
    offers: DataFrame,
    rules: Mapping[str, Column],
    get_details: Callable[[str], list[Column]],
) -> DataFrame:
    cases = [
        (is_violated, [lit(name).alias("column_name"), *get_details(name)])
        for name, is_violated in rules.items()
    ]
    return explode_findings(offers, ["source_name", "row_id"], cases)


def _build_report(
    source: TableSource,
    tables: Iterable[Table],
    validate: Callable[[DataFrame, Table], DataFrame],
) -> DataFrame:
    def build_table_report(table: Table) -> DataFrame:
        return validate(read_incoming_rows(source, table), table).select(
            lit(table.name).alias("table_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(build_table_report, tables))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the incoming rows for the five election tables."""
    return _build_report(open_data(spark, data_dir), ELECTION_TABLES.values(), bad_keys)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required values in the incoming rows for the five election tables."""
    return _build_report(
        open_data(spark, data_dir), ELECTION_TABLES.values(), missing_values
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings over their column's maximum length in the incoming rows for the five election tables."""
    return _build_report(
        open_data(spark, data_dir), ELECTION_TABLES.values(), overlong_values
    )


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid genders and phone numbers of the wrong length among incoming candidates and voters."""
    report = _build_report(
        open_data(spark, data_dir), (CANDIDATES, VOTERS), failed_checks
    )
    return report.drop("source_name").withColumnRenamed("row_id", "intake_id")


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming candidates, voters and votes whose foreign keys have no match in the stored tables."""
    source = open_data(spark, data_dir)

    def validate_foreign_keys(offers: DataFrame, table: Table) -> DataFrame:
        return find_foreign_key_violations(offers, table, source.parents_of(table))

    return _build_report(
        source, (CANDIDATES, VOTERS, VOTES), validate_foreign_keys
    ).drop("source_name")
