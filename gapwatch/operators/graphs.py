"""Graph traversal using iterative joins, with an iteration count logarithmic in the longest path.

Each value of ``keys`` identifies a separate graph. Data is partitioned by node, so a single graph
can be arbitrarily large. All joins are lookup joins, so high-degree nodes do not cause stragglers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from gapwatch.operators.joins import lookup_join
from gapwatch.sources.scratch import IterationCheckpointer


def find_roots(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    ``edges`` has one row per node that has a parent; any other node is a root. A node whose path
    enters a cycle gets a null root and depth. Each iteration doubles the distance covered (pointer
    jumping).
    """
    checkpointer = IterationCheckpointer()
    is_resolved = col("settled")
    paths = checkpointer.advance(
        edges.select(
            *keys,
            "node",
            col("parent").alias("root"),
            lit(1).cast("long").alias("depth"),
            lit(False).alias("settled"),
        )
    )
    path_count = paths.count()
    unresolved_count = path_count
    previous_unresolved_count = None
    # Each iteration resolves the shortest remaining acyclic path, so no progress means only cycles.
    while unresolved_count not in (0, previous_unresolved_count):
        next_hops = paths.select(
            *keys,
            col("node").alias("root"),
            struct("root", "depth", is_resolved).alias("onward"),
        )
        extended = lookup_join(
            paths.filter(~is_resolved), next_hops, [*keys, "root"], "left", path_count
        ).select(
            *keys,
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("depth") + zeroifnull("onward.depth")).alias("depth"),
            coalesce("onward.settled", lit(True)).alias("settled"),
        )
        paths = checkpointer.advance(extended.unionByName(paths.filter(is_resolved)))
        unresolved_count, previous_unresolved_count = (
            paths.filter(~is_resolved).count(),
            unresolved_count,
        )
    return paths.select(
        *keys,
        "node",
        when(is_resolved, col("root")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def _symmetrise_edges(edges: DataFrame, keys: list[str]) -> DataFrame:
    both_directions = [
        struct(col(a).alias("a"), col(b).alias("b")) for a, b in ("ab", "ba")
    ]
    return edges.select(*keys, inline(array(*both_directions)))


def _with_min_neighbour(
    edges: DataFrame, keys: list[str], endpoint: str, edge_count: int
) -> DataFrame:
    """Add ``least``, the minimum of an endpoint's smaller neighbours. Edges must have ``a > b``."""
    min_neighbours = edges.groupBy(*keys, col("a").alias(endpoint)).agg(
        F.min("b").alias("least")
    )
    return lookup_join(edges, min_neighbours, [*keys, endpoint], "left", edge_count)


def _large_star(edges: DataFrame, keys: list[str], edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = _with_min_neighbour(edges, keys, "b", edge_count)
    return joined.select(*keys, "a", coalesce("least", "b").alias("b"))


def _small_star(edges: DataFrame, keys: list[str], edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    joined = _with_min_neighbour(edges, keys, "a", edge_count)
    return joined.select(*keys, source_node.alias("a"), col("least").alias("b"))


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrise_edges(edges, keys)
        .groupBy(*keys, "a")
        .agg(count("*").alias("degree"), F.min("b").alias("least"))
    )
    return nodes.filter((col("least") < col("a")) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``a`` and ``b``.

    The label is the component's smallest node. Self-loops are not allowed. Implements the
    alternating star contraction from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), in which the number of edges never grows.
    """
    checkpointer = IterationCheckpointer()
    oriented_edges = edges.select(
        *keys, greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    edges = checkpointer.advance(oriented_edges.distinct())
    edge_count = edges.count()
    while not _is_star_forest(edges, keys):
        edges = checkpointer.advance(
            _small_star(
                _large_star(edges, keys, edge_count), keys, edge_count
            ).distinct()
        )
    endpoints = explode(array("a", "b"))
    return edges.select(
        *keys, endpoints.alias("node"), col("b").alias("component")
    ).distinct()
