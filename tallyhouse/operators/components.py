"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges and finds the local components within each Arrow batch. These become the
nodes of the next iteration, connected wherever they share a node. A component that fits in one batch is resolved
immediately, and no component, however large, has to fit in a single task.

A local component contains at least one node and its neighbours, and is labelled with its first member in a
pseudo-random order that is reseeded every iteration. As a result, even a long chain shrinks by a constant factor per
iteration (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, row_number

from tallyhouse.operators.skew import look_up
from tallyhouse.session import materialize, new_work_folder
from tallyhouse.sources import folders

_Batches = Iterator[pd.DataFrame]

_EDGE_COLUMNS = ("region", "node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges``, with ``component`` set to the id of a representative node.

    ``edges`` has ``node`` and ``neighbour``, both strings or both integers, and a numeric ``region`` that is the same
    for all edges of a component. Regions only co-locate related edges; finer regions mean fewer iterations.
    """
    work_dir = new_work_folder(edges.sparkSession, "components")
    label_history = []
    edges = _materialise(edges.select(*_EDGE_COLUMNS), f"{work_dir}/edges")
    for seed in count():
        memberships = materialize(_compute_local_memberships(edges, seed))
        label_history.append(memberships.where("is_first").select("node", "component"))
        overlaps = memberships.where(col("piece") != col("component"))
        if overlaps.isEmpty():
            break
        edges = (
            overlaps.select("region", "piece", "component")
            .distinct()
            .toDF(*_EDGE_COLUMNS)
        )

    # Propagate the final component labels back through the earlier iterations.
    labels = label_history.pop()
    for index, previous_labels in enumerate(reversed(label_history)):
        label_mapping = _materialise(
            labels.toDF("component", "merged"), f"{work_dir}/merged{index}"
        )
        joined = look_up(previous_labels, label_mapping, ["component"], rereadable=True)
        labels = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    labels = materialize(labels) if label_history else labels
    folders.remove_owned_folder(labels.sparkSession, work_dir)
    return labels


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Round-trip ``df`` through Parquet for accurate size statistics; a checkpoint keeps the join-inflated estimate."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _compute_local_memberships(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per node and batch, with its local component as ``piece``.

    ``component`` is the node's first local component across all batches, in priority order.
    """
    symmetric_edges = edges.union(edges.select("region", "neighbour", "node"))
    sorted_edges = symmetric_edges.repartitionByRange(
        *_EDGE_COLUMNS
    ).sortWithinPartitions(*_EDGE_COLUMNS)
    node_window = Window.partitionBy("node").orderBy("priority", "piece")
    node_type = dict(edges.dtypes)["node"]
    schema = f"region bigint, node {node_type}, piece {node_type}, priority bigint"
    return sorted_edges.mapInPandas(
        _make_local_component_finder(seed), schema
    ).withColumns(
        {
            "component": first("piece").over(node_window),
            "is_first": row_number().over(node_window) == 1,
        }
    )


def _make_local_component_finder(seed: int) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInPandas`` function. A closure is pickled by value, so executors need not import this package."""

    def find_local_components(batches):
        for batch in batches:
            codes, nodes = pd.factorize(
                np.concatenate([batch["node"], batch["neighbour"]])
            )
            priority = pd.util.hash_array(
                pd.util.hash_array(nodes) + np.uint64(seed)
            ).view(np.int64)
            order = np.argsort(priority)
            nodes = nodes[order]
            priority = priority[order]
            endpoints = np.argsort(order)[codes].reshape(2, -1)
            region = np.empty(len(nodes), np.int64)
            region[endpoints] = batch["region"].to_numpy()

            # Union-find: link each edge's higher root to its lower root, then apply path compression.
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame(
                {
                    "region": region,
                    "node": nodes,
                    "piece": nodes[root],
                    "priority": priority[root],
                }
            )

    return find_local_components
