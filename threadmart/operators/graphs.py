"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation after
an executor failure to one iteration. A node's neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join
from threadmart.storage.scratch import ScratchSpace, materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Return (node, parent, root, depth), given one (node, parent) row per node.

    A root is a parent that is not listed as a node. Root and depth are null for nodes that lead
    into a cycle. Uses pointer jumping, so a chain of length n takes O(log n) iterations.
    """
    scratch = ScratchSpace()
    state = parents.withColumns(
        {"reach": F.col("parent"), "depth": F.lit(1).cast("long"), "done": F.lit(False)}
    )
    state, metrics = scratch.advance(state, open=F.count("*"))
    while metrics["open"]:
        ancestors = state.select(
            F.col("node").alias("reach"),
            F.struct("reach", "depth", "done").alias("ahead"),
        )
        updated = lookup_join(
            state.filter(~F.col("done")), ancestors, ["reach"], "left"
        ).select(
            "node",
            "parent",
            F.coalesce("ahead.reach", "reach").alias("reach"),
            (F.col("depth") + F.coalesce("ahead.depth", F.lit(0))).alias("depth"),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
        previous_unresolved_count = metrics["open"]
        state, metrics = scratch.advance(
            state.filter("done").unionByName(updated), open=F.count_if(~F.col("done"))
        )
        # Each iteration resolves at least one node if any can reach a root, so no progress means the rest lead into cycles.
        if metrics["open"] == previous_unresolved_count:
            break
    is_resolved = F.col("done")
    return state.select(
        "node",
        "parent",
        F.when(is_resolved, F.col("reach")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) from undirected edges (a, b), omitting each component's minimum node.

    The component ID is its minimum node. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
    never grows, and it converges when every component is a star around its minimum node.
    """
    scratch = ScratchSpace()
    fingerprint_aggs = {
        "edges": F.count("*"),
        "checksum": F.bit_xor(F.xxhash64("high", "low")),
    }
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    state, fingerprint = scratch.advance(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct(),
        **fingerprint_aggs
    )
    previous_fingerprint = None
    while fingerprint["edges"] and fingerprint != previous_fingerprint:
        previous_fingerprint = fingerprint
        state, fingerprint = scratch.advance(
            _small_star(_large_star(state)), **fingerprint_aggs
        )
    return state.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(source_node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank as (node, rank) from distinct nodes (node) and edges (source, target, weight).

    Dangling nodes distribute their rank evenly across all nodes. Iteration stops when the
    L1 distance from the fixed point is guaranteed to be below ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"]).select(
            F.col("source").alias("node"),
            "target",
            (F.col("weight") / F.col("outgoing")).alias("share"),
        )
    )
    non_dangling_nodes = out_weights.select(
        F.col("source").alias("node"), F.lit(True).alias("passes")
    )
    flagged_nodes = nodes.join(non_dangling_nodes, "node", "left").select(
        "node", F.col("passes").isNotNull().alias("passes")
    )
    scratch = ScratchSpace()
    # Ranks are scaled to a mean of 1 while iterating, so initialization needs no node count.
    non_dangling_rank = F.coalesce(
        F.sum(F.when(F.col("passes"), F.col("rank"))), F.lit(0.0)
    )
    ranks, metrics = scratch.advance(
        flagged_nodes.withColumn("rank", F.lit(1.0)),
        nodes=F.count("*"),
        passed=non_dangling_rank,
    )
    node_count = metrics["nodes"]
    while node_count:
        base_rank = 1 - damping * metrics["passed"] / node_count
        contributions = lookup_join(
            transitions, ranks.select("node", "rank"), ["node"]
        ).select(
            F.col("target").alias("node"),
            (damping * F.col("share") * F.col("rank")).alias("gain"),
        )
        base_contributions = ranks.select(
            "node",
            "passes",
            F.col("rank").alias("earlier"),
            F.lit(base_rank).alias("gain"),
        )
        next_ranks = (
            base_contributions.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("passes").alias("passes"),
                F.max("earlier").alias("earlier"),
                F.sum("gain").alias("rank"),
            )
        )
        l1_delta = F.sum(F.abs(F.col("rank") - F.col("earlier")))
        ranks, metrics = scratch.advance(
            next_ranks, passed=non_dangling_rank, change=l1_delta
        )
        if metrics["change"] / node_count * damping / (1 - damping) < tolerance:
            break
    return ranks.select("node", (F.col("rank") / max(node_count, 1)).alias("rank"))
