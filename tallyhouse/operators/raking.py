"""Raking (iterative proportional fitting) of cell weights to known marginal totals."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    octet_length,
    posexplode,
    struct,
    to_json,
)

from tallyhouse.session import materialize

# Broadcast an attribute's scaling factors if its JSON-encoded categories fit within this size.
_BROADCAST_BYTES = 8 * 2**20


def rake(cells: DataFrame, attributes: Sequence[str], num_iterations: int) -> DataFrame:
    """Scale each category's ``weight`` to its ``population``, one attribute at a time, ``num_iterations`` times.

    ``cells`` has one row per combination of ``attributes``, with null treated as a category. An empty cell has a
    null weight, which stays null. Each step aggregates one margin and joins its scaling factors back, so the cells
    are never shuffled by a low-cardinality attribute.
    """
    cells = materialize(cells)
    categories = cells.select(
        posexplode(array(*(to_json(struct(name)) for name in attributes)))
    ).distinct()
    attribute_sizes = (
        categories.groupBy("pos").agg(F.sum(octet_length("col"))).collect()
    )
    broadcastable = {
        attributes[index] for index, size in attribute_sizes if size <= _BROADCAST_BYTES
    }

    def adjust_weights(df: DataFrame, attribute: str) -> DataFrame:
        category = struct(attribute)
        factor = F.sum("population") / F.sum("weight")
        factors = df.groupBy(category.alias("_category")).agg(factor.alias("_factor"))
        joined = df.join(
            broadcast(factors) if attribute in broadcastable else factors,
            category == col("_category"),
        )
        return joined.withColumn("weight", col("weight") * col("_factor")).select(
            *df.columns
        )

    for _ in range(num_iterations):
        cells = materialize(reduce(adjust_weights, attributes, cells))
    return cells
