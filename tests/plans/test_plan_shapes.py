"""Physical plan tests for the scans and shuffles that determine the cost of the main queries at scale."""

import re

import pytest

from tallyhouse.queries import QUERIES
from tallyhouse.session import materialize, overridden
from tallyhouse.sources.stored_table import save_table
from tests.plan_watch import assert_scalable, watching_plans
from tests.support import LARGE_DATA_SETTINGS, get_test_data_dir, get_physical_plan


def get_query_plan(spark, query: str) -> str:
    with overridden(spark, LARGE_DATA_SETTINGS):
        return get_physical_plan(QUERIES[query](spark, get_test_data_dir("sf0.001")))


def capture_executed_plans(spark, query: str, **query_kwargs) -> list[str]:
    """Return the plans of all actions the query executes before it returns."""
    plans = []
    with overridden(spark, LARGE_DATA_SETTINGS), watching_plans(plans.append):
        QUERIES[query](spark, get_test_data_dir("sf0.001"), **query_kwargs)
    return plans


def test_unscalable_operator_is_detected_in_checkpoint_or_write(spark, tmp_path):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    for action in (materialize, lambda df: save_table(df, str(tmp_path))):
        with watching_plans(assert_scalable), pytest.raises(
            AssertionError, match="NestedLoopJoin"
        ):
            action(cross_joined_df)


@pytest.mark.parametrize(
    "query", ["votes_per_candidate", "votes_polled_per_constituency", "uncounted_votes"]
)
def test_counts_prune_columns_and_partially_aggregate_before_shuffle(spark, query):
    plan = get_query_plan(spark, query)
    assert plan.count("from_json") == 1
    after_scan = plan[plan.index("ReadSchema: struct<msg_value:string>") :]
    assert after_scan.index("partial_count") < after_scan.index("Exchange")


@pytest.mark.parametrize(
    "query",
    ["parse_ballots", "not_null_violations", "length_violations", "check_violations"],
)
def test_row_level_queries_do_not_shuffle(spark, query):
    assert "Exchange" not in get_query_plan(spark, query)


def test_tally_topic_is_aggregated_before_shuffle_and_sort(spark):
    (plan,) = capture_executed_plans(spark, "latest_votes_per_candidate")
    after_scan = plan[plan.index("ReadSchema") :]
    assert (
        after_scan.index("HashAggregate")
        < after_scan.index("Exchange")
        < after_scan.index("Sort")
    )


def test_status_code_filter_is_pushed_down(spark):
    assert re.search(
        r"PushedFilters: .*EqualTo\(status_code,200\)",
        get_query_plan(spark, "flatten_people"),
    )


def test_ledger_reconciliation_uses_one_shuffle(spark):
    assert (
        get_query_plan(spark, "reconcile_ballots_with_ledger").count("hashpartitioning")
        == 1
    )


def test_audit_sample_applies_window_group_limit_before_shuffle(spark):
    assert "row_number(), 20, Partial" in get_query_plan(spark, "audit_sample_of_votes")


def test_quarantine_filters_raw_topic_with_semi_join_before_shuffle(spark):
    (quarantine_plan,) = (
        plan.partition("\n\n")[0]
        for plan in capture_executed_plans(spark, "ballot_audit")
        if "msg_key" in plan
    )
    above_scan = re.findall(
        r"Exchange|BroadcastHashJoin LeftSemi",
        quarantine_plan[: quarantine_plan.index("Scan parquet")],
    )
    assert above_scan[-2:] == ["Exchange", "BroadcastHashJoin LeftSemi"]


def test_raking_does_not_shuffle_cells_by_attribute(spark):
    (raking_plan,) = (
        plan
        for plan in capture_executed_plans(spark, "reweighted_party_share", sweeps=1)
        if "_factor" in plan
    )
    assert "Window" not in raking_plan and "SortMergeJoin" not in raking_plan


def test_setup_writes_voters_once(spark):
    plans = []
    with watching_plans(plans.append):
        QUERIES["load_election_tables"](spark, get_test_data_dir("sf0.001"))
    assert (
        sum("pincode" in plan and "LocalTableScan" not in plan for plan in plans) == 1
    )
