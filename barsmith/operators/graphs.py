"""Graph algorithms built on iterative joins, each needing a logarithmic number of iterations.

Every iteration is materialized to the shared scratch directory. This keeps query plans small and
limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.keyed import lookup_table
from barsmith.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``input_edges`` has two columns, the endpoints of an undirected edge. Alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Neighbours are aggregated to their minimum and joined back, so the adjacency list of a
    high-degree node is never collected.
    """
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("other"),
    ).filter("node <> other")
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = lookup_table(edges, ["node"], F.min("other").alias("smallest"))
    return (
        edges.join(min_neighbours.withColumnRenamed("node", "other"), "other", "left")
        .select("node", F.coalesce("smallest", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = lookup_table(edges, ["node"], F.min("other").alias("smallest"))
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node, "smallest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check if every node with an outgoing edge has degree 1."""
    return (
        edges.unpivot([], ["node", "other"], "end", "id")
        .groupBy("id")
        .agg(
            F.bool_or(F.col("end") == "node").alias("points"),
            F.count("*").alias("degree"),
        )
        .filter("points AND degree > 1")
        .isEmpty()
    )


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``(node, parent)`` to ``(node, root, hops)``, with nulls if it reaches a cycle.

    Uses pointer doubling: each iteration doubles the distance traversed along unresolved chains.
    Acyclic chains occur in every length up to the longest, so once an iteration resolves none,
    all remaining chains must lead to cycles.
    """
    non_roots = parents.select(
        F.col("node").alias("parent"), F.lit(True).alias("goes_on")
    )
    chains = materialize(
        parents.join(non_roots, "parent", "left").select(
            "node",
            F.col("parent").alias("reached"),
            F.lit(1).cast("long").alias("hops"),
            F.isnotnull("goes_on").alias("is_open"),
        ),
        "chains",
    )
    prev_unresolved_count = None
    while (unresolved_count := chains.filter("is_open").count()) not in (
        0,
        prev_unresolved_count,
    ):
        next_chains = chains.toDF(
            "reached", "next_reached", "next_hops", "next_is_open"
        )
        # Exclude resolved chains to avoid join skew: those sharing a root would go to one task.
        extended_chains = (
            chains.filter("is_open")
            .join(next_chains, "reached")
            .select(
                "node",
                "next_reached",
                F.col("hops") + F.col("next_hops"),
                "next_is_open",
            )
        )
        chains = materialize(
            chains.filter("NOT is_open").union(extended_chains), "chains"
        )
        prev_unresolved_count = unresolved_count
    is_resolved = ~F.col("is_open")
    return chains.select(
        "node",
        F.when(is_resolved, F.col("reached")).alias("root"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )
