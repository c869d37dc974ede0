"""Connected components of the friend graph.

Components are found by alternating the large-star and small-star operations of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected Components in MapReduce and
Beyond", 2014) on the undirected edge set, each edge stored once as ``(lo, hi)``, lo < hi:

* large-star: every vertex ``u`` links each larger neighbour to ``m(u)``, the smallest of ``u``
  and its neighbours;
* small-star: every vertex ``u`` links itself and each smaller neighbour to ``m(u)``, the
  smallest of ``u`` and its smaller neighbours.

Both keep every component connected and never add edges, and alternating them reaches, in
O(log^2 n) rounds, a set of disjoint stars: each component becomes its smallest vertex (the
root, never a ``hi``) joined to every other member. The loop stops when no vertex is both a
``lo`` and a ``hi`` and no ``hi`` has two ``lo``s, which is exactly that state.

Each round is one partial ``min`` aggregate per vertex and one join of the edges with that
one-row-per-vertex table. A hub is a hot key only on the edge side of the join, which adaptive
execution's skew-join handling splits; no vertex's neighbours are ever gathered into one task.
The edge set is stored once per round (the large-star result feeds the small-star's
aggregate and join through one reused shuffle), so lineage stays one round long and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .graph import friendships, graph_ids

MAX_ROUNDS = 1000


def _canonical(u, v) -> list:
    return [F.least(u, v).alias("lo"), F.greatest(u, v).alias("hi")]


def large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of every vertex to the smallest of its closed neighbourhood."""
    both = (edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
            .unionByName(edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    upward = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    return (upward.join(smallest, "u")
            .select(*_canonical(F.col("v"), F.col("m")))
            .distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, "hi")
    neighbours = (linked.where(F.col("lo") != F.col("m"))
                  .select(*_canonical(F.col("lo"), F.col("m"))))
    selves = smallest.select(*_canonical(F.col("hi"), F.col("m")))
    return neighbours.unionByName(selves).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no vertex is both a ``lo`` and a ``hi`` and every ``hi`` has one ``lo``."""
    ends = (edges.select(F.col("lo").alias("v"), F.lit(1).alias("as_lo"), F.lit(0).alias("as_hi"))
            .unionByName(edges.select(F.col("hi").alias("v"), F.lit(0).alias("as_lo"),
                                      F.lit(1).alias("as_hi"))))
    per_vertex = ends.groupBy("v").agg(F.sum("as_lo").alias("n_lo"), F.sum("as_hi").alias("n_hi"))
    not_star = (F.col("n_hi") > 1) | ((F.col("n_hi") > 0) & (F.col("n_lo") > 0))
    return per_vertex.where(not_star).isEmpty()


def component_edges(friends: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(lo, hi) edges forming one star per component, lo being the component's smallest id.

    ``friends`` holds one row (user_a, user_b), user_a < user_b, per friendship. Raises
    ``RuntimeError`` rather than return a partial result if ``max_rounds`` rounds do not
    reach the star state (the bound is far above the O(log^2 n) the method needs).
    """
    edges = stored(friends.select(F.col("user_a").alias("lo"), F.col("user_b").alias("hi")))
    for _ in range(max_rounds):
        if _is_star_forest(edges):
            return edges
        edges = stored(small_star(large_star(edges)))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def component_membership(friend_lists: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(user_id, component) for every id seen in the friend lists.

    The component is named by its smallest user id; a user without friends is a component of
    their own.
    """
    stars = component_edges(friendships(friend_lists), max_rounds)
    members = stars.select(F.col("hi").alias("user_id"), F.col("lo").alias("component"))
    return (graph_ids(friend_lists).join(members, "user_id", "left")
            .select("user_id", F.coalesce("component", "user_id").alias("component")))


def friend_components(friend_lists: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(component, n_members): one row per component, named by its smallest user id.

    The member count is a partial aggregate, so a giant component is counted in every task
    before the shuffle.
    """
    return (component_membership(friend_lists, max_rounds)
            .groupBy("component").agg(F.count(F.lit(1)).alias("n_members")))
