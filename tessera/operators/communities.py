"""Communities of the friend graph: many friendships inside, few between them.

The measure is modularity: the share of friendships inside communities, less the share that chance would put
there given everyone's number of friends. It is raised as in the Louvain method (Blondel et al., 2008), with
all users deciding at once:

* In each round every user looks up the community of their friends that raises modularity most. Two
  thirds of them, drawn anew each round by a hash, move there; if all moved, neighbours would swap places.
* Once few users want to move, each community becomes one vertex, with a loop for the friendships inside, and
  the rounds start again on this smaller graph, until communities stop merging.

Moves follow friendships, so a community never reaches beyond a connected part of the graph. A round moves
one row per friendship: what a friend tells a user is summed as it arrives, so a task holds one row for each
community near the user, never the list of their friends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import kept_by, partition_count, stored
from .graph import edges_from_friendships

MAX_ROUNDS = 16   # rounds before communities are merged
SETTLED = 0.005   # a level ends once at most this share of its vertices wants to move


def _moves(links: DataFrame, vertices: DataFrame, total: int) -> DataFrame:
    """``vertices`` with ``wish``, the community that raises modularity most, ties to staying.

    ``links`` are the edges without loops, kept by their second end. Each vertex tells its community and
    that community's size to its neighbours, so that the edges are moved once.
    """
    sizes = vertices.groupBy("community").agg(F.sum("degree").alias("size"))
    placed = vertices.join(sizes, "community")
    told = links.join(placed.select(F.col("vertex").alias("dst"), "community", "size"), "dst").select(
        F.col("src").alias("vertex"), "community", "size", "weight", F.lit(None).cast("bigint").alias("degree"))
    own = placed.select("vertex", "community", "size", F.lit(0).cast("bigint").alias("weight"), "degree")
    parts = partition_count(vertices.sparkSession)
    options = (told.unionByName(own).repartition(parts, "vertex").groupBy("vertex", "community", "size")
               .agg(F.sum("weight").alias("weight"), F.max("degree").alias("own_degree")))
    options = options.withColumn("degree", F.max("own_degree").over(Window.partitionBy("vertex")))
    own = F.col("own_degree").isNotNull()
    others = F.col("size") - F.when(own, F.col("degree")).otherwise(0)
    gain = F.col("weight") - others * (F.col("degree") / total)
    return (options.groupBy("vertex", "degree")
            .agg(F.max(F.when(own, F.col("community"))).alias("community"),
                 F.max(F.struct(gain.alias("gain"), own.alias("own"), (-F.col("community")).alias("minus"))).alias("best"))
            .select("vertex", "degree", "community", (-F.col("best.minus")).alias("wish")))


def _merged(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """The graph between communities; friendships inside one become its loop."""
    src = vertices.select(F.col("vertex").alias("src"), F.col("community").alias("a"))
    dst = vertices.select(F.col("vertex").alias("dst"), F.col("community").alias("b"))
    return (edges.join(src, "src").join(dst, "dst").groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
            .agg(F.sum("weight").alias("weight")))


def modularity(edges: DataFrame, total: int) -> float:
    """Modularity of a graph whose vertices are the communities."""
    inside = edges.agg(F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")))).first()[0] or 0
    share = F.sum("weight") / total
    chance = edges.groupBy("src").agg((share * share).alias("c")).agg(F.sum("c")).first()[0] or 0.0
    return inside / total - chance


def friend_communities(friends: DataFrame, max_rounds: int = MAX_ROUNDS, settled: float = SETTLED) -> DataFrame:
    """(user_id, community) for every user with a friend, a community being named by its smallest id.

    ``friends`` holds one row (user_a, user_b) per friendship. The result depends on the friendships only,
    not on the order or number of their rows' partitions.
    """
    edges = stored(edges_from_friendships(friends).select(
        F.col("user_id").alias("src"), F.col("friend_id").alias("dst"), F.lit(1).cast("bigint").alias("weight")))
    total = edges.count()
    members = edges.select(F.col("src").alias("user_id"), F.col("src").alias("community")).distinct()
    if not total:
        return members
    quality, level = modularity(edges, total), 0
    while True:
        vertices = stored(edges.groupBy(F.col("src").alias("vertex")).agg(F.sum("weight").alias("degree"))
                          .withColumn("community", F.col("vertex")))
        n = vertices.count()
        links = kept_by(edges.where("src <> dst"), "dst")
        for turn in range(max_rounds):
            drawn = F.pmod(F.xxhash64("vertex", F.lit(level), F.lit(turn)), F.lit(3)) > 0
            moved = stored(_moves(links, vertices, total))
            vertices = moved.select("vertex", "degree",
                                    F.when(drawn, F.col("wish")).otherwise(F.col("community")).alias("community"))
            if turn % 4 == 3 and moved.where("wish <> community").count() <= settled * n:
                break
        links.unpersist()
        merged = stored(_merged(edges, vertices))
        found = modularity(merged, total)
        if found <= quality:
            break
        quality, level, edges = found, level + 1, merged
        step = vertices.select(F.col("vertex").alias("community"), F.col("community").alias("next"))
        members = stored(members.join(step, "community").select("user_id", F.col("next").alias("community")))
    names = members.groupBy("community").agg(F.min("user_id").alias("name"))
    return members.join(names, "community").select("user_id", F.col("name").alias("community"))
