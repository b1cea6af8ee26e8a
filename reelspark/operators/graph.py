"""Iterative graph algorithms on edge tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelspark.operators.joins import skew_join, should_use_hash_join
from reelspark.sources.scratch import stage

# Iterations between lineage truncations. Edge shuffles are reused within each interval.
STEPS_PER_STAGE = 5


def propagate_bipartite(
    edges: DataFrame,
    state: DataFrame,
    sides: tuple[str, str],
    agg_expr: Column,
    steps: int,
) -> DataFrame:
    """Propagate ``value`` by alternating message passing between the sides of a bipartite graph.

    ``state`` has a value for each node of the first side. In each step, nodes on the opposite
    side compute ``agg_expr`` over their edges and neighbours' values. Returns the side
    that was updated last, with each node's ``value`` and ``degree``. ``edges`` should be staged.
    """
    # Filter nulls up front. Spark infers these filters for some steps only, breaking shuffle reuse.
    edges = edges.filter(isnotnull(sides[0]) & isnotnull(sides[1]))
    # Nodes never outnumber edges. A hash join built on them avoids sorting the edges in every step.
    use_hash_join = should_use_hash_join(edges)
    source, target = sides
    for step in range(steps):
        if step and step % STEPS_PER_STAGE == 0:
            state = stage(state)
        values = state.select(source, "value")
        messages = skew_join(
            edges, values.hint("shuffle_hash") if use_hash_join else values, source
        )
        state = messages.groupBy(target).agg(
            agg_expr.alias("value"), count("*").alias("degree")
        )
        source, target = target, source
    return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``a``, ``b``) edges with its component's representative ``root``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), which shrinks any graph by a
    constant factor per pass, chains included, until no edges remain. Nodes may be of any orderable
    type. Self-loops and edges with a null endpoint are ignored.
    """
    merges = []
    edges = stage(edges.select("a", "b").filter("a <> b"))
    while not edges.isEmpty():
        merges.append(stage(_merge_targets(edges, seed=len(merges))))
        for end in ("a", "b"):
            edges = skew_join(edges, merges[-1].toDF(end, f"new_{end}"), end)
        edges = edges.select(least("new_a", "new_b"), greatest("new_a", "new_b")).toDF(
            "a", "b"
        )
        edges = stage(edges.filter("a <> b").distinct())

    roots = (merges.pop() if merges else edges).toDF("node", "root")
    for step, merge in enumerate(reversed(merges), 1):
        joined = skew_join(merge, roots.toDF("into", "root"), "into", "left")
        roots = joined.select("node", coalesce("root", "into").alias("root"))
        if step % STEPS_PER_STAGE == 0 or step == len(merges):
            roots = stage(roots)
    return roots


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node it merges ``into`` in one contraction pass.

    A node's ``pick`` is the node with the lowest hash among itself and its neighbours. Each node
    merges into its pick's own ``pick``, except that a leaf uses its only neighbour's. A star, as
    formed by duplicates or a redirect hub, then contracts in one pass instead of O(log n).
    """
    a_has_lower_hash = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    edges = edges.withColumn(
        "lesser", when(a_has_lower_hash, col("a")).otherwise(col("b"))
    )
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, near)", "lesser")
    local_minima = directed_edges.groupBy("node").agg(
        min_by("lesser", xxhash64("lesser", lit(seed))).alias("pick"),
        when(F.min("near") == F.max("near"), F.min("near")).alias("only_neighbour"),
    )
    local_minima = stage(local_minima)
    parents = local_minima.select(
        "node", coalesce("only_neighbour", "pick").alias("guide")
    )
    targets = local_minima.select("node", "pick").toDF("guide", "into")
    return skew_join(parents, targets, "guide").select("node", "into")


def compute_shortest_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the minimum ``hops`` from any source to each reachable ``node`` by breadth-first search.

    ``edges`` has ``node`` and ``link`` and should be staged. Nodes that share a link are
    neighbours, but the pairs are never materialised: each hop joins the frontier to its distinct
    links and then to their nodes. Depth is unlimited, and only the new frontier is written.
    Neighbours differ in depth by at most one, so only the last two frontiers need to be excluded.
    """
    frontiers = [
        stage(sources.select("node").distinct().join(edges, "node", "left_semi"))
    ]
    while True:
        links = (
            skew_join(edges, frontiers[-1], "node", "left_semi")
            .select("link")
            .distinct()
        )
        neighbours = (
            skew_join(edges, links, "link", "left_semi").select("node").distinct()
        )
        next_frontier = stage(
            neighbours.join(
                reduce(DataFrame.union, frontiers[-2:]), "node", "left_anti"
            )
        )
        if next_frontier.isEmpty():
            break
        frontiers.append(next_frontier)
    levels = (
        nodes.withColumn("hops", lit(hops)) for hops, nodes in enumerate(frontiers)
    )
    return reduce(DataFrame.union, levels)
