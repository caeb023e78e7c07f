"""Connected components of a graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.operators.lookup import lookup_join, measure_size_bytes
from curbstone.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the undirected edges ``a``-``b``. A component's ID is one of its nodes.

    Nodes that have only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the lowest-hash node among itself and its neighbours, and the
    merged graph is contracted again. Each iteration removes a constant fraction of the nodes, so the number
    of iterations is logarithmic in the component size, even for a long chain.
    """
    merge_history = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges))
        merges = materialize(_find_merge_targets(edges, iteration))
        size_bytes = measure_size_bytes(merges)
        if size_bytes == 0:
            break
        merge_history.append((merges, size_bytes))
        for endpoint in ("a", "b"):
            lookup_df = merges.withColumnRenamed("node", endpoint)
            edges = lookup_join(
                edges, lookup_df.drop("n"), [endpoint], usage=lookup_df, size=size_bytes
            )
            edges = edges.drop(endpoint).withColumnRenamed("merged_into", endpoint)

    # Propagate component IDs in reverse iteration order: each node inherits the component of its merge target.
    merges, size_bytes = merge_history.pop() if merge_history else (merges, size_bytes)
    components = merges.select("node", F.col("merged_into").alias("component"))
    for merges, merges_size_bytes in reversed(merge_history):
        target_components = components.withColumnRenamed("node", "merged_into")
        resolved_df = lookup_join(
            merges, target_components, ["merged_into"], size=size_bytes
        )
        component = F.coalesce("component", "merged_into").alias("component")
        components = materialize(resolved_df.select("node", component))
        size_bytes = merges_size_bytes
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` with its merge target (``merged_into``, possibly itself) and its degree (``n``)."""

    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(
        F.min("best")["node"].alias("merged_into"), F.count("*").alias("n")
    )
