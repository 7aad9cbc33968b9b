"""Tests for the SQLite database file shared by executors. Unusual strings are synthetic test data."""

import sqlite3

import pytest
from tallyhouse.plans.counting import lookup
from tallyhouse.plans.counting.lookup import (
    LOOKUP_TABLES,
    candidate_dimension,
    candidate_dimension_from_database,
)
from tallyhouse.sources import folders
from tests.support import (
    SMALL_ELECTION,
    to_multiset,
    candidate,
    count_rows_in_subprocess,
    write_folder,
)


def test_lookup_database_is_readable_from_another_process(spark, tmp_path, monkeypatch):
    row_counts, query_lookup = {}, lookup.query_lookup

    def query_lookup_spy(database):
        row_counts.update(
            {
                name: count_rows_in_subprocess(database.url, name)
                for name in LOOKUP_TABLES
            }
        )
        return query_lookup(database)

    monkeypatch.setattr(lookup, "query_lookup", query_lookup_spy)
    assert (
        candidate_dimension_from_database(
            spark, write_folder(tmp_path, **SMALL_ELECTION)
        ).count()
        == 3
    )
    assert row_counts == {"candidates": 3, "parties": 2, "constituencies": 2}


def test_unmounted_folder_requires_database_url_outside_local_mode(
    spark, tmp_path, monkeypatch
):
    data_dir = write_folder(tmp_path, **SMALL_ELECTION)
    monkeypatch.setattr(folders, "mounted_path", lambda *_: None)
    assert to_multiset(
        candidate_dimension_from_database(spark, data_dir)
    ) == to_multiset(candidate_dimension(spark, data_dir))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="give the url"):
        candidate_dimension_from_database(spark, data_dir)
