import random
from collections import defaultdict

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.session import overridden


@pytest.mark.parametrize("batch_rows", ["10000", "25"])
def test_finds_components_spanning_multiple_batches(spark, batch_rows):
    chain = random.Random(7).sample([f"chain{i}" for i in range(200)], 200)
    star = [f"star{i}" for i in range(100)]
    edges = [*zip(chain, chain[1:]), *((leaf, star[50]) for leaf in star)]
    edges += [("a", "b"), ("b", "a"), ("", "😀"), ("z", "z")]
    edges_df = spark.createDataFrame(
        [(0, *edge) for edge in edges], "region bigint, node string, neighbour string"
    )
    members = defaultdict(list)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        for node, component in connected_components(edges_df).collect():
            members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        ["", "😀"],
        ["a", "b"],
        sorted(chain),
        sorted(star),
        ["z"],
    ]


def test_supports_numeric_node_ids(spark):
    edges_df = spark.range(120).selectExpr(
        "0L AS region", "id AS node", "id + 2 AS neighbour"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        rows = connected_components(edges_df).collect()
    assert len(rows) == 122
    assert (
        len({(node % 2, component) for node, component in rows})
        == len({component for _, component in rows})
        == 2
    )
