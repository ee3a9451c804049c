"""Graph computations as iterative DataFrame jobs.

* Connected components of the re-post graph (chains of adverts re-posted
  under new ids) by random contraction, in O(log n) rounds for any shape.
* Weighted PageRank of the skill co-occurrence graph: power iteration, each
  round one join and one aggregation.

Rounds are unrolled a few at a time between convergence checks; each check
materialises the state with ``checkpoint()`` in the session's shared
checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.session import shared_dir


def _materialise(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------
# Connected components


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an undirected edge list; the
    component id is the smallest node id (code point order) in the component.

    Random contraction: in each round every node moves to the neighbour (or
    itself) with the lowest pseudo-random rank of that round, and edges are
    redrawn between the places moved to. A constant share of the nodes goes in
    each round whatever the graph's shape, so a path of n nodes needs O(log n)
    rounds. The loop ends when no edge is left, never at a fixed count. Ranks
    are hashes of node and round: a recomputed task repeats its choice."""
    a, b = F.col(src), F.col(dst)
    links = _materialise(edges.where(a.isNotNull() & b.isNotNull() & (a != b))
                              .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    moves = []
    while not links.isEmpty():
        def rank(node, turn=len(moves)):
            return F.struct(F.xxhash64(node, F.lit(turn)), node.alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("best"))
        move = _materialise(best.select(F.col("a").alias("node"),
                                        F.least(F.col("best"), rank(F.col("a")))["node"].alias("place")))
        moves.append(move)
        links = _materialise(
            links.join(move.select(F.col("node").alias("a"), F.col("place").alias("pa")), "a")
                 .join(move.select(F.col("node").alias("b"), F.col("place").alias("pb")), "b")
                 .where(F.col("pa") != F.col("pb"))
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # A place that still had edges moved on in the next round: follow the moves from the last to the first.
    places = moves[-1]
    for move in reversed(moves[:-1]):
        later = places.select(F.col("node").alias("place"), F.col("place").alias("next"))
        places = move.join(later, "place", "left").select("node", F.coalesce("next", "place").alias("place"))
    places = _materialise(places)
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")


def repost_chains(pairs: DataFrame) -> DataFrame:
    """Chains of re-posted adverts: (id, chain_id, chain_size) for every id
    in some (earlier_id, later_id) pair."""
    comps = connected_components(pairs, "earlier_id", "later_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("chain_id"),
                                                 "chain_size")


# ---------------------------------------------------------------------------
# Weighted PageRank


def weighted_pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
                      tolerance: float = 1e-10, max_rounds: int = 500, rounds_per_check: int = 10) -> DataFrame:
    """(node, score) of the fixed point of weighted PageRank on an undirected
    weighted graph: each node passes ``damping`` of its score to its
    neighbours in proportion to edge weight; every node gets an equal share
    of the rest. Scores sum to 1. Stops when the L1 change of a round is
    below ``tolerance``."""
    both = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
                 .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v"),
                                           F.col(weight).cast("double").alias("w")))
                 .where(F.col("w") > 0))
    out_weight = both.groupBy("u").agg(F.sum("w").alias("out_w"))
    links = _materialise(both.join(out_weight, "u").select("u", "v", (F.col("w") / F.col("out_w")).alias("share")))
    nodes = links.select(F.col("u").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    base = (1.0 - damping) / n
    ranks = _materialise(nodes.withColumn("score", F.lit(1.0 / n)))
    rounds = 0
    while rounds < max_rounds:
        previous = ranks
        for _ in range(rounds_per_check):
            passed = links.join(ranks.withColumnRenamed("node", "u"), "u").groupBy(F.col("v").alias("node")) \
                          .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
            ranks = nodes.join(passed, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"))
            rounds += 1
        ranks = _materialise(ranks)
        delta = ranks.join(previous.withColumnRenamed("score", "old"), "node") \
                     .agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        if delta is not None and delta < tolerance:
            return ranks
    raise RuntimeError(f"PageRank still changes by {delta} after {rounds} rounds")
