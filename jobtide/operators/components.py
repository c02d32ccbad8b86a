"""Compute the connected components of an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into the neighbour with the lowest hash, which
shrinks the graph by a constant factor regardless of its diameter. The first iteration compares node
values instead: components usually arrive as edges to their lowest node, so they merge in one step.
"""

from pyspark.sql import DataFrame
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

from jobtide.sources.scratch import Store, Workspace, materialize


def connected_components(edges: DataFrame, store: Store = materialize) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to the representative node of its `component`.

    Self-loops are ignored. The result is materialised with `store`.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges, mappings = workspace.store(edges.select("a", "b").where("a != b")), []
        while not edges.isEmpty():
            mappings.append(
                workspace.store(_find_representatives(edges, seed=len(mappings)))
            )
            edges = workspace.replace(edges, _contract_edges(edges, mappings[-1]))
        components = edges.selectExpr("a AS node", "b AS component").limit(0)
        for representatives in reversed(mappings):
            parent_components = components.withColumnRenamed("node", "leader")
            components = representatives.join(
                parent_components, "leader", "left"
            ).select("node", coalesce("component", "leader").alias("component"))
        return store(components)


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by hash (by value for seed 0)."""
    hashes = {
        endpoint: xxhash64(lit(seed), endpoint) if seed else lit(0)
        for endpoint in ("a", "b")
    }
    candidates = [
        struct(hashes[endpoint].alias("hash"), col(endpoint).alias("leader"))
        for endpoint in hashes
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the edges between representatives. Inputs are materialised, so AQE can split skewed joins."""
    for endpoint in ("a", "b"):
        joined = edges.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.where(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
