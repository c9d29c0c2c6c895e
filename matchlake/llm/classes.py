"""Cluster near-duplicate pairs into connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.graphs import connected_components
from matchlake.sources.workspace import store


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given undirected edges ``(node, other)``."""
    symmetric_edges = edges.select("node", "other").union(edges.select("other", "node"))
    return store(connected_components(symmetric_edges))


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def aggregate_components(
    nodes: DataFrame, components: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each non-isolated ``node`` with ``aggregates`` over the ``nodes`` of its component.

    Both sides of the join are materialised, so Spark can split a large component's skewed partition.
    """
    connected_nodes = nodes.join(components, "node")
    component_stats = connected_nodes.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return components.join(store(component_stats), "component").drop("component")
