"""Iterative graph analytics over the route network, as DataFrame loops.

Airports are nodes and routes are edges. Each algorithm repeats a join of the
current node values with the edge list and a grouped aggregate, until nothing
changes. Edges are first reduced to distinct (weighted) pairs, so repeated routes
and hub airports do not multiply the work. Each round's values are checkpointed
to the shared checkpoint folder, which cuts the lineage and lets a lost executor
recompute from the last round, not from the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.session import shared_dir


_LINKS_PER_PARTITION = 200_000
_RANKED_PER_PARTITION = 4_000_000


def nodes_of(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Every airport ID plus every non-null airport ID that routes reference."""
    ends = routes.select(
        F.explode(F.array("Source_airport_ID", "Destination_airport_ID")).alias("node")
    ).where(F.col("node").isNotNull())
    return airports.select(F.col("Airport_ID").alias("node")).unionByName(ends).distinct()


def edges_of(routes: DataFrame) -> DataFrame:
    """Directed (src, dst, weight) pairs of routes with both ends present."""
    return (
        routes.where(
            F.col("Source_airport_ID").isNotNull() & F.col("Destination_airport_ID").isNotNull()
        )
        .groupBy(F.col("Source_airport_ID").alias("src"),
                 F.col("Destination_airport_ID").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node ID reachable ignoring direction.

    Alternates two steps that hang every node's neighbours on the smallest node it
    knows: first the larger neighbours, then the smaller ones and the node itself.
    Paths halve from round to round, so a long chain needs a number of rounds that
    grows with the logarithm of its length. A node's smallest neighbour is an
    aggregate with partial sums and the join after it can be split, so a hub is
    never gathered in one task.
    """
    shared_dir(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent")
    ).distinct().checkpoint(eager=True)
    before = None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        # Few links are kept in few partitions, or rounds would mostly write tiny files.
        parts = 1 + state[0] // _LINKS_PER_PARTITION
        links = _hang_smaller(_hang_larger(links).coalesce(parts)).coalesce(parts).checkpoint(eager=True)
    return nodes.select("node").join(links, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("component")
    )


def _hang_larger(links: DataFrame) -> DataFrame:
    """Each node hangs its larger neighbours on the smallest node among itself and
    its neighbours."""
    both = links.unionByName(
        links.select(F.col("parent").alias("node"), F.col("node").alias("parent"))
    )
    least = both.groupBy("node").agg(F.least(F.min("parent"), F.first("node")).alias("root"))
    return both.join(least, "node").where(F.col("parent") > F.col("node")).select(
        F.col("parent").alias("node"), F.col("root").alias("parent")
    ).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Each node hangs itself and its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("root"))
    siblings = links.join(least, "node").where(F.col("parent") != F.col("root")).select(
        F.col("parent").alias("node"), F.col("root").alias("parent")
    )
    return siblings.unionByName(least.select("node", F.col("root").alias("parent"))).distinct()


def hops_from(start: int, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, legs): fewest directed edges from ``start`` to every reachable node.

    Breadth-first search one frontier per round; the visited set is checkpointed
    each round, and the search ends when a round reaches no new node.
    """
    shared_dir(edges.sparkSession)
    links = edges.select("src", "dst").distinct().checkpoint(eager=True)
    visited = nodes.where(F.col("node") == start).select("node", F.lit(0).alias("legs"))
    visited = visited.checkpoint(eager=True)
    frontier = visited
    legs = 0
    while frontier.limit(1).count() > 0:
        legs += 1
        reached = (
            frontier.select(F.col("node").alias("src"))
            .join(links, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
        )
        frontier = reached.select("node", F.lit(legs).alias("legs")).checkpoint(eager=True)
        visited = visited.unionByName(frontier).checkpoint(eager=True)
    return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, relative_error: float = 1e-4
) -> DataFrame:
    """(node, score): the damped random-walk score, summing to 1.

    Each edge carries its number of routes as weight; the score of nodes without
    outgoing edges is spread evenly over all nodes. Every score is at least
    (1 - d) / N, and after a round that moves the scores by delta in total they are
    within delta * d / (1 - d) of the limit, so iteration stops once
    delta <= relative_error * (1 - d)^2 / (d * N): each score is then within
    ``relative_error`` of its limit, relatively, however many nodes there are.

    The links are kept in partitions by their source. Each round sends the scores to
    them, so neither are the links moved again nor do all scores go to one machine.
    """
    shared_dir(nodes.sparkSession)
    count = nodes.count()
    tolerance = relative_error * (1 - damping) ** 2 / (damping * max(count, 1))
    n_nodes = F.lit(float(count))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
        .checkpoint(eager=True)
    )
    links = _by_source(links, nodes.sparkSession.sparkContext.defaultParallelism)
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    scores = (
        nodes.join(has_out, "node", "left")
        .select("node", F.coalesce("_has_out", F.lit(False)).alias("_has_out"),
                (F.lit(1.0) / n_nodes).alias("score"))
        .checkpoint(eager=True)
    )
    dangling = scores.where(~F.col("_has_out")).agg(
        F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    while True:
        updated = scores.join(_incoming(links, scores).hint("merge"), "node", "left").select(
            "node",
            "_has_out",
            ((1 - damping) / n_nodes
             + damping * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling) / n_nodes)
             ).alias("score"),
            F.col("score").alias("_old"),
        ).checkpoint(eager=True)
        # One pass gives both how far the scores moved and the next round's mass of
        # nodes without outgoing edges.
        moved, dangling = updated.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("_has_out"), F.col("score"))), F.lit(0.0)),
        ).first()
        scores = updated.drop("_old")
        if moved is None or moved < tolerance:
            links.unpersist()
            return scores.select("node", "score")


def _by_source(links: DataFrame, least: int) -> DataFrame:
    """The links kept in sorted partitions by ``src``."""
    parts = max(least, links.count() // _RANKED_PER_PARTITION)
    return links.repartition(parts, "src").sortWithinPartitions("src").persist()


def _incoming(links: DataFrame, scores: DataFrame) -> DataFrame:
    """(node, _in): the shares of their sources' scores that links bring to each node."""
    sources = scores.select(F.col("node").alias("src"), "score").hint("merge")
    return (
        links.join(sources, "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("score") * F.col("share")).alias("_in"))
    )
