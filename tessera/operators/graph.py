"""Friend-graph operators.

The graph is undirected. Raw friend lists are normalised once into *friendships*: one row
``(user_a, user_b)`` with ``user_a < user_b`` per unordered pair of friends. Self-listings,
repeats, repeated lines and null or empty lists add nothing, and a one-sided listing makes
both users friends.

Common friends are found by listing triangles, never by shipping friend lists along edges
(which moves the sum of squared degrees, quadratic in a hub's degree) and never by pairing
the friends of a user with each other. Each friendship is oriented from the endpoint of lower
rank to the one of higher rank, rank being (degree, id). A vertex's out-neighbours then
number at most sqrt(2m): a vertex with d out-neighbours has d neighbours of degree >= d, so
d^2 <= 2m. A triangle a < b < c (by rank) is then the one directed path a -> b -> c closed by
the edge a -> c, so joining in-edges to out-edges on the middle vertex and keeping the paths
that are closed lists every triangle exactly once. The paths through v number
in(v) * out(v) <= deg(v) * sqrt(2m), O(m^1.5) in all (degree-ordered triangle listing as in
Suri and Vassilvitskii, 2011). Hubs are ranked highest, so they have almost no out-edges and
their large in-lists meet almost nothing.

The degree attach joins are the only place a hub id is a hot join key on one side; adaptive
execution's skew-join handling splits that partition, the other side being one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .topk import top_k


# ---------------------------------------------------------------- normalisation

def listed_pairs(friend_lists: DataFrame) -> DataFrame:
    """(user_id, friend_id) for every non-null list entry other than the owner, as listed."""
    return (friend_lists
            .select("user_id", F.explode("friends").alias("friend_id"))
            .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id"))))


def friendships(friend_lists: DataFrame) -> DataFrame:
    """One row (user_a, user_b), user_a < user_b, per unordered pair of friends."""
    pairs = listed_pairs(friend_lists)
    return (pairs.select(F.least("user_id", "friend_id").alias("user_a"),
                         F.greatest("user_id", "friend_id").alias("user_b"))
            .distinct())


def edges_from_friendships(friends: DataFrame) -> DataFrame:
    """Both directions of every friendship: the symmetric edge table (user_id, friend_id)."""
    forward = friends.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
    backward = friends.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))
    return forward.unionByName(backward)


def friend_edges(friend_lists: DataFrame) -> DataFrame:
    """The cleaned, symmetric friend graph: (a, b) and (b, a) for every friendship."""
    return edges_from_friendships(friendships(friend_lists))


def graph_ids(friend_lists: DataFrame) -> DataFrame:
    """Every id that occurs in the friend lists, as a line owner or as a list element."""
    owners = friend_lists.select("user_id")
    elements = (friend_lists.select(F.explode("friends").alias("user_id"))
                .where(F.col("user_id").isNotNull()))
    return owners.unionByName(elements).distinct()


def degrees_of(friends: DataFrame) -> DataFrame:
    """(user_id, degree) for every user with at least one friend."""
    ends = friends.select(F.col("user_a").alias("user_id")).unionByName(
        friends.select(F.col("user_b").alias("user_id")))
    return ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def friend_degrees(friend_lists: DataFrame) -> DataFrame:
    """Distinct friends of every id seen in the friend lists, zero included.

    One scan: every line yields both directions of each of its entries and a friendless
    marker for its owner, and a distinct count per user follows. Spark first removes repeats
    per (user, friend), so a hub's entries are spread over all tasks before they are counted.
    """
    owner = F.col("user_id")
    entries = F.filter("friends", lambda f: f.isNotNull() & (f != owner))
    both = F.flatten(F.transform(entries, lambda f: F.array(
        F.struct(owner.alias("user_id"), f.alias("friend_id")),
        F.struct(f.alias("user_id"), owner.alias("friend_id")))))
    marker = F.array(F.struct(owner.alias("user_id"), F.lit(None).cast("long").alias("friend_id")))
    none = F.array().cast("array<struct<user_id:bigint,friend_id:bigint>>")
    ends = friend_lists.select(F.explode(F.concat(F.coalesce(both, none), marker)).alias("_e"))
    return (ends.select("_e.user_id", "_e.friend_id").groupBy("user_id")
            .agg(F.count_distinct("friend_id").alias("degree")))


# ---------------------------------------------------------------- triangles

def oriented(friends: DataFrame, degrees: DataFrame) -> DataFrame:
    """Each friendship as (src, dst) from the lower-ranked to the higher-ranked endpoint."""
    da = degrees.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"))
    db = degrees.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"))
    ranked = friends.join(da, "user_a").join(db, "user_b")
    a_low = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("user_a") < F.col("user_b")))
    return ranked.select(F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
                         F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"))


def triangles(friends: DataFrame) -> DataFrame:
    """Every triangle once, as (x, y, z) with x < y < z.

    The oriented edges feed both sides of the wedge join, so they are computed once.
    """
    out = materialize(oriented(friends, degrees_of(friends)))
    into = out.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    onward = out.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    # Directed paths a -> b -> c: b's in-edges meet its at most sqrt(2m) out-edges.
    paths = into.join(onward, "b")
    closing = out.select(F.col("src").alias("a"), F.col("dst").alias("c"))
    closed = paths.join(closing, ["a", "c"], "left_semi")
    corners = F.array_sort(F.array("a", "b", "c"))
    return closed.select(corners[0].alias("x"), corners[1].alias("y"), corners[2].alias("z"))


def triangle_count(friends: DataFrame) -> DataFrame:
    """One row: the number of triangles."""
    return triangles(friends).agg(F.count(F.lit(1)).alias("n_triangles"))


def mutual_credits(tris: DataFrame) -> DataFrame:
    """(user_a, user_b, friend): each triangle credits each of its edges with the third corner."""
    credits = F.array(
        F.struct(F.col("x").alias("user_a"), F.col("y").alias("user_b"), F.col("z").alias("friend")),
        F.struct(F.col("x").alias("user_a"), F.col("z").alias("user_b"), F.col("y").alias("friend")),
        F.struct(F.col("y").alias("user_a"), F.col("z").alias("user_b"), F.col("x").alias("friend")))
    return tris.select(F.explode(credits).alias("_c")).select("_c.user_a", "_c.user_b", "_c.friend")


def mutual_counts(friends: DataFrame) -> DataFrame:
    """(user_a, user_b, n_mutual) for friendships with at least one common friend."""
    return (mutual_credits(triangles(friends))
            .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_mutual")))


def mutual_counts_with_zero(friends: DataFrame) -> DataFrame:
    """(user_a, user_b, n_mutual) for every friendship, 0 included."""
    return (friends.join(mutual_counts(friends), ["user_a", "user_b"], "left")
            .select("user_a", "user_b",
                    F.coalesce(F.col("n_mutual"), F.lit(0)).cast("long").alias("n_mutual")))


def mutual_friends(friends: DataFrame) -> DataFrame:
    """(user_a, user_b, mutual) for every friendship; mutual is sorted, empty when none."""
    lists = (mutual_credits(triangles(friends)).groupBy("user_a", "user_b")
             .agg(F.array_sort(F.collect_list("friend")).alias("mutual")))
    empty = F.array().cast("array<bigint>")
    return (friends.join(lists, ["user_a", "user_b"], "left")
            .select("user_a", "user_b", F.coalesce(F.col("mutual"), empty).alias("mutual")))


def local_clustering(friends: DataFrame) -> DataFrame:
    """Per user: degree, friendships among their friends, and the local clustering coefficient."""
    tris = triangles(friends)
    corners = tris.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
    per_user = corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles"))
    joined = degrees_of(friends).join(per_user, "user_id", "left")
    t = F.coalesce(F.col("triangles"), F.lit(0)).cast("long")
    d = F.col("degree")
    return joined.select(
        "user_id", d.cast("long").alias("degree"), t.alias("triangles"),
        F.when(d >= 2, t.cast("double") / (d * (d - 1) / 2).cast("double")).alias("coefficient"))


# ---------------------------------------------------------------- requested pairs

def normalise_requests(requests: DataFrame) -> DataFrame:
    """Distinct unordered requested pairs (user_a < user_b); self pairs dropped."""
    return (requests.where(F.col("user_a") != F.col("user_b"))
            .select(F.least("user_a", "user_b").alias("user_a"),
                    F.greatest("user_a", "user_b").alias("user_b"))
            .distinct())


def mutual_friends_for(friends: DataFrame, requests: DataFrame) -> DataFrame:
    """Common friends of requested pairs that are friends; empty arrays kept.

    Only the requested pairs are intersected. For each pair the endpoint with fewer friends
    is expanded, and each of its friends is checked against the other endpoint with an
    equi-join on the (user, friend) key, so the work is the sum over requests of the smaller
    degree and no friend list is shipped whole.
    """
    wanted = normalise_requests(requests).join(friends, ["user_a", "user_b"], "left_semi")
    degrees = degrees_of(friends)
    da = degrees.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"))
    db = degrees.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"))
    a_pivot = F.col("deg_a") <= F.col("deg_b")
    pivots = (wanted.join(da, "user_a").join(db, "user_b")
              .select("user_a", "user_b",
                      F.when(a_pivot, F.col("user_a")).otherwise(F.col("user_b")).alias("pivot"),
                      F.when(a_pivot, F.col("user_b")).otherwise(F.col("user_a")).alias("other")))
    edges = edges_from_friendships(friends)
    expanded = pivots.join(edges.select(F.col("user_id").alias("pivot"), F.col("friend_id").alias("w")),
                           "pivot")
    confirmed = expanded.join(edges.select(F.col("user_id").alias("other"), F.col("friend_id").alias("w")),
                              ["other", "w"], "left_semi")
    lists = (confirmed.groupBy("user_a", "user_b")
             .agg(F.array_sort(F.collect_list("w")).alias("mutual")))
    empty = F.array().cast("array<bigint>")
    return (wanted.join(lists, ["user_a", "user_b"], "left")
            .select("user_a", "user_b", F.coalesce(F.col("mutual"), empty).alias("mutual")))


# ---------------------------------------------------------------- rankings and summaries

def top_friend_pairs(friends: DataFrame, k: int = 12) -> DataFrame:
    """The k friendships with most common friends (zeros included), ties by ids."""
    top = top_k(mutual_counts_with_zero(friends),
                [F.desc("n_mutual"), F.asc("user_a"), F.asc("user_b")], k)
    return top.select("rank", "user_a", "user_b", "n_mutual")


def mutual_count_distribution(friends: DataFrame) -> DataFrame:
    """How many friendships have each number of common friends, zero included."""
    return (mutual_counts_with_zero(friends).groupBy("n_mutual")
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """How many users have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("n_users"))


def top_connected_users(degrees: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most friends, ties by smaller id."""
    top = top_k(degrees, [F.desc("degree"), F.asc("user_id")], k)
    return top.select("rank", "user_id", F.col("degree").cast("long"))


def missing_profiles(friends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users with at least one friend and no profile row, with their degree."""
    return degrees_of(friends).join(profiles.select("user_id"), "user_id", "left_anti")


def friend_list_anomalies(friend_lists: DataFrame) -> DataFrame:
    """Users whose raw lines are repeated, self-listing, null, repeat entries, or one-sided.

    Entries are grouped once per unordered pair, counting how often each side lists the other;
    that one aggregate yields both the repeats and the one-sided listings of both users, which
    are then summed per user. Every step is a partial aggregate, so a user with very many
    lines or entries is never gathered into one task.
    """
    lines = friend_lists.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.bool_or(F.array_contains("friends", F.col("user_id"))), F.lit(False))
        .alias("self_listed"),
        F.bool_or(F.col("friends").isNull()).alias("null_list"))
    lo = F.least("user_id", "friend_id")
    pairs = (listed_pairs(friend_lists)
             .groupBy(lo.alias("lo"), F.greatest("user_id", "friend_id").alias("hi"))
             .agg(F.count(F.when(F.col("user_id") == lo, 1)).alias("by_lo"),
                  F.count(F.when(F.col("user_id") != lo, 1)).alias("by_hi")))

    def side(user: str, mine: str, theirs: str) -> Column:
        return F.struct(F.col(user).alias("user_id"),
                        F.greatest(F.col(mine) - 1, F.lit(0)).alias("repeats"),
                        ((F.col(mine) > 0) & (F.col(theirs) == 0)).cast("long").alias("one_way"))

    per_side = pairs.select(F.explode(F.array(side("lo", "by_lo", "by_hi"),
                                              side("hi", "by_hi", "by_lo"))).alias("_s"))
    per_user = (per_side.groupBy(F.col("_s.user_id").alias("user_id"))
                .agg(F.sum("_s.repeats").alias("n_repeats"), F.sum("_s.one_way").alias("n_one_way")))
    report = (lines.join(per_user, "user_id", "left")
              .select("user_id", F.col("n_lines").cast("long"), "self_listed", "null_list",
                      F.coalesce("n_repeats", F.lit(0)).cast("long").alias("n_repeats"),
                      F.coalesce("n_one_way", F.lit(0)).cast("long").alias("n_one_way")))
    return report.where((F.col("n_lines") > 1) | F.col("self_listed") | F.col("null_list")
                        | (F.col("n_repeats") > 0) | (F.col("n_one_way") > 0))
