"""Compare each query with its reference SQL, where available, on typical, edge-case and empty data.

The ``large`` case runs edge-case data through the plans used for large inputs, with skew handling applied to every
hot key. It also checks the plan of every query step for operators that do not scale.
"""

from contextlib import nullcontext
from unittest.mock import patch

import pytest

from tallyhouse.operators import skew
from tallyhouse.queries import QUERIES
from tallyhouse.session import overridden
from tallyhouse.specification import has_sql
from tests.awkward_election import write_edge_case_election
from tests.plan_watch import assert_scalable, watching_plans
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_test_data_dir,
    write_folder,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

DATA = {
    "ordinary": lambda folder: get_test_data_dir("sf0.01"),
    "awkward": lambda folder: write_edge_case_election(folder, seed=1),
    "large": lambda folder: write_edge_case_election(folder, seed=2),
    "empty": write_folder,
}


@pytest.fixture(scope="module", params=DATA)
def checks(request, tmp_path_factory, start_checks):
    data_dir = DATA[request.param](tmp_path_factory.mktemp(request.param))
    is_large = request.param == "large"

    def check(session, name):
        with overridden(session, LARGE_DATA_SETTINGS if is_large else {}):
            assert_matches_sql(QUERIES[name](session, data_dir), name, data_dir)
        assert not session.streams.active

    with (
        patch.object(
            skew, "SAMPLE_FRACTION", 1.0 if is_large else skew.SAMPLE_FRACTION
        ),
        watching_plans(assert_scalable) if is_large else nullcontext(),
    ):
        yield start_checks(check)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
