"""The route network as a graph: connected groups, hops from a hub, importance scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators import graph as G
from airlint.plans.common import network

HUB = 1


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport with the smallest airport ID of its connected group (direction
    ignored) and the group's size; an airport without routes is a group of one."""
    n = network(spark, data_dir)
    labels = G.connected_components(G.nodes_of(n.routes, n.airports), G.edges_of(n.routes))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("Airport_ID"),
        F.col("component").alias("component_id"),
        "component_size",
    )


def legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport reachable from hub airport 1 with the fewest route legs to it."""
    n = network(spark, data_dir)
    hops = G.hops_from(HUB, G.nodes_of(n.routes, n.airports), G.edges_of(n.routes))
    return hops.select(F.col("node").alias("Airport_ID"), F.col("legs").cast("int").alias("legs"))


def airport_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network importance of every airport by a damped random walk over routes."""
    n = network(spark, data_dir)
    scores = G.page_rank(G.nodes_of(n.routes, n.airports), G.edges_of(n.routes))
    return scores.select(F.col("node").alias("Airport_ID"), "score")


_NODES_SQL = """
nodes AS (
  SELECT Airport_ID AS node FROM airports
  UNION SELECT Source_airport_ID FROM routes WHERE Source_airport_ID IS NOT NULL
  UNION SELECT Destination_airport_ID FROM routes WHERE Destination_airport_ID IS NOT NULL)
"""

LEGS_FROM_HUB_SQL = f"""
WITH RECURSIVE {_NODES_SQL},
e AS (SELECT DISTINCT Source_airport_ID AS s, Destination_airport_ID AS d FROM routes
      WHERE Source_airport_ID IS NOT NULL AND Destination_airport_ID IS NOT NULL),
bfs(node, legs) USING KEY (node) AS (
  SELECT node, 0 FROM nodes WHERE node = {HUB}
  UNION
  SELECT e.d, min(b.legs) + 1 FROM bfs b JOIN e ON e.s = b.node
  LEFT JOIN recurring.bfs seen ON seen.node = e.d
  WHERE seen.node IS NULL OR seen.legs > b.legs + 1
  GROUP BY e.d)
SELECT node AS Airport_ID, CAST(legs AS INTEGER) AS legs FROM bfs
"""

ROUTE_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_NODES_SQL},
e AS (SELECT DISTINCT s, d FROM (
        SELECT Source_airport_ID AS s, Destination_airport_ID AS d FROM routes
        UNION ALL SELECT Destination_airport_ID, Source_airport_ID FROM routes) x
      WHERE s IS NOT NULL AND d IS NOT NULL AND s <> d),
lab(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.d, min(l.label) FROM lab l JOIN e ON e.s = l.node
  JOIN recurring.lab cur ON cur.node = e.d
  GROUP BY e.d HAVING min(l.label) < min(cur.label))
SELECT node AS Airport_ID, label AS component_id,
       COUNT(*) OVER (PARTITION BY label) AS component_size
FROM lab
"""
