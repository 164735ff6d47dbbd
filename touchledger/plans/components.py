"""Connected components by iterative graph contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from touchledger.plans.scratch import materialize


def _node_priority(node_col: str, iteration: int) -> Column:
    priority = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
    return struct(priority.alias("priority"), col(node_col).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a ``component`` ID, one of its members.

    Each iteration merges every node into the minimum of itself and its neighbours. The first
    iteration compares node IDs, so callers can speed it up by making likely hubs sort first. Later
    iterations compare reseeded hashes, which shrinks any graph by a constant factor each time: even
    a chain converges in a logarithmic number of iterations.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.where(col("a") != col("b")).select("a", "b"))
    while not edges.isEmpty():
        min_node = least(
            _node_priority("a", len(mappings)), _node_priority("b", len(mappings))
        )
        mapping = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"), min_node.alias("least")
            )
            .groupBy("node")
            .agg(F.min("least")["node"].alias("component"))
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    # Compose the mappings in reverse, starting with the smallest, to keep most joins small.
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels
