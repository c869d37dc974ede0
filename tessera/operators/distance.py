"""Length of the shortest chain of friendships between the users of requested pairs.

The best connected users of each connected part of the graph are its landmarks. One search from all of them
gives every requested user's distance to each, and the best way over a landmark bounds a pair's distance.
A shorter chain must avoid the landmarks. It is sought from both ends at once in the graph without them,
where nobody has very many friends, and only as far as it would be shorter (as in Farhan et al., 2019). So
the work grows with the friendships plus the requests, not with their product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import kept_by, stored
from .components import component_edges
from .graph import degrees_of, edges_from_friendships, normalise_requests
from .topk import take_per_group

LANDMARKS = 63   # of each connected part, one bit each


def connected_requests(pairs: DataFrame, friends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``pairs`` whose users some chain connects, and (id, component) of those parts' users."""
    stars = component_edges(friends)
    members = stars.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
        stars.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())
    side = lambda name: members.select(F.col("id").alias(name), "component")
    joined = stored(pairs.join(side("user_a"), "user_a").join(side("user_b"), ["user_b", "component"]))
    return (joined.select("user_a", "user_b"),
            members.join(joined.select("component").distinct(), "component", "left_semi"))


def landmark_distances(edges: DataFrame, landmarks: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, distance, mask): which landmarks are that far from each of ``users``, as bits.

    ``landmarks`` holds (vertex, component, bit), ``users`` (user_id, component), ``edges`` are kept by user_id.
    """
    every = landmarks.groupBy("component").agg(F.bit_or("bit").alias("every"))
    users = stored(users.join(every, "component").select("user_id", "every"))
    reached = stored(landmarks.select("vertex", F.col("bit").alias("mask"), F.col("bit").alias("new")))
    found = []
    while True:
        new = reached.where("new <> 0")
        found.append(new.join(users, new.vertex == users.user_id).select(
            "user_id", F.lit(len(found)).alias("distance"), F.col("new").alias("mask")))
        known = users.join(reached, users.user_id == reached.vertex, "left")
        if known.where("mask IS NULL OR mask <> every").isEmpty():
            return reduce(DataFrame.unionByName, found)
        told = edges.join(new.select(F.col("vertex").alias("user_id"), "new"), "user_id").select(
            F.col("friend_id").alias("vertex"), F.col("new").alias("mask"), F.lit(0).cast("bigint").alias("before"))
        before = reached.select("vertex", F.lit(0).cast("bigint").alias("mask"), F.col("mask").alias("before"))
        reached = stored(told.unionByName(before).groupBy("vertex")
                         .agg(F.bit_or("mask").alias("mask"), F.bit_or("before").alias("before"))
                         .select("vertex", F.col("mask").bitwiseOR(F.col("before")).alias("mask"),
                                 F.expr("mask & ~before").alias("new")))


def friend_distances(friends: DataFrame, requests: DataFrame, n_landmarks: int = LANDMARKS) -> DataFrame:
    """(user_a, user_b, distance) for every distinct unordered requested pair, user_a < user_b.

    ``friends`` holds one row (user_a, user_b) per friendship. ``distance`` is null for users that no
    chain connects and for ids without friends. Pairs of a user with itself are ignored. ``n_landmarks``, at
    most 63, only decides how much work is saved, not the result.
    """
    pairs = stored(normalise_requests(requests))
    connected, members = connected_requests(pairs, friends)
    best = take_per_group(degrees_of(friends).join(members.withColumnRenamed("id", "user_id"), "user_id"),
                          "component", [F.desc("degree"), F.asc("user_id")], n_landmarks, "number")
    landmarks = stored(best.select(F.col("user_id").alias("vertex"), "component",
                                   F.expr("shiftleft(1L, number - 1)").alias("bit")))
    asked = connected.select(F.explode(F.array("user_a", "user_b")).alias("id")).distinct()
    edges = kept_by(edges_from_friendships(friends), "user_id")
    far = stored(landmark_distances(edges, landmarks, members.join(asked, "id").withColumnRenamed("id", "user_id")))
    side = lambda name: far.select(F.col("user_id").alias(f"user_{name}"), F.col("distance").alias(f"far_{name}"),
                                   F.col("mask").alias(f"mask_{name}"))
    bounds = stored(connected.join(side("a"), "user_a").join(side("b"), "user_b").where("mask_a & mask_b <> 0")
                    .groupBy("user_a", "user_b").agg(F.min(F.expr("far_a + far_b")).alias("bound")))

    hubs = landmarks.select("vertex")
    open_pairs, found, length = bounds, [], 0
    fronts = {name: bounds.select(F.col(name).alias("start"), F.col(name).alias("vertex")).distinct()
              .join(hubs, "vertex", "left_anti") for name in ("user_a", "user_b")}
    while True:
        length += 1
        open_pairs = open_pairs.where(F.col("bound") > length)
        if open_pairs.isEmpty():
            break
        name = "user_a" if length % 2 else "user_b"
        starts = open_pairs.select(F.col(name).alias("start")).distinct()
        front = fronts[name].join(starts, "start", "left_semi").withColumnRenamed("vertex", "user_id")
        fronts[name] = stored(edges.join(front, "user_id").select("start", F.col("friend_id").alias("vertex"))
                              .join(hubs, "vertex", "left_anti").distinct())
        ends = {n: fronts[n].withColumnRenamed("start", n) for n in fronts}
        met = stored(open_pairs.join(ends["user_a"], "user_a").join(ends["user_b"], ["user_b", "vertex"], "left_semi")
                     .select("user_a", "user_b", F.lit(length).alias("length")).distinct())
        found.append(met)
        open_pairs = stored(open_pairs.join(met, ["user_a", "user_b"], "left_anti"))
    edges.unpersist()
    shorter = reduce(DataFrame.unionByName, found) if found else bounds.select(
        "user_a", "user_b", F.col("bound").alias("length")).limit(0)
    return (pairs.join(bounds, ["user_a", "user_b"], "left").join(shorter, ["user_a", "user_b"], "left")
            .select("user_a", "user_b", F.coalesce("length", "bound").alias("distance")))
