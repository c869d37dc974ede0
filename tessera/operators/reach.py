"""Friends of friends: two-hop reach and friend suggestions, exact in the presence of hubs.

Both jobs count, for pairs of users who are not friends, their common friends: the 2-paths
u - f - v through every middle vertex f. A middle of degree d lies on d(d-1)/2 such pairs,
so a hub that is a friend of a tenth of all users would emit a hundredth of all user pairs.
Middles are therefore split by degree at a threshold D (by default sqrt(2m), m friendships):

* A *light* middle (degree <= D) emits its pairs explicitly. All light middles together emit
  at most D * 2m pairs, counted per pair by a map-side-combined aggregate.
* A *heavy* middle (degree > D; there are at most 2m / D of them) is never expanded. The
  sorted array of a user's heavy friends is the user's *signature*. Two users share exactly
  |sig(u) & sig(v)| heavy friends, and the set B(u) of users reached through heavy friends,
  {v : sig(v) & sig(u) non-empty}, depends only on sig(u). Its size is computed once per
  distinct signature from the signature classes that overlap it.

two_hop_reach then follows by inclusion and exclusion:
    n(u) = |light-reached non-friends| - |those also in B(u)| + |B(u)| - |friends in B(u)| - [u in B(u)]

friend_suggestions ranks, per user, the light-reached candidates (with their heavy count
added) together with candidates reached only through heavy friends. For the latter, every
member of one signature class has the same count, so the best are the smallest ids of the
class that are not excluded (friends, the user, light-reached ones). At most E(u) members are
excluded, so the first 10 + E(u) members of each overlapping class suffice. Class members are
numbered with a distributed rank (``rank_within``), so a class holding a third of all users is
never gathered into one task, and the rows generated stay proportional to E(u), which is work
already done.

Candidates can also be ranked by a *discounted* score, in which each common friend f adds
1 / ln(degree(f)) instead of 1, so that hubs count less. Heavy users add to it like to the count:
all members of one signature class get the same sum, so the same members of a class suffice.

The cost beyond the light pairs is one row per (signature, overlapping signature) pair and one
per (user, overlapping class); both are small while heavy users are few, which a threshold of
sqrt(2m) ensures on graphs whose degrees are skewed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import md5_split_flag
from ..session import materialize
from .graph import degrees_of, edges_from_friendships
from .topk import rank_within, take_per_group

SUGGESTIONS = 10
HIDING_SEED = 12345
# The score behind each way to rank suggestions.
RANKINGS = {"shared": "n_mutual", "discounted": "discounted"}


def _empty_ids() -> Column:
    return F.array().cast("array<bigint>")


def default_threshold(friends: DataFrame) -> int:
    """sqrt(2m) for m friendships: above it a vertex counts as heavy."""
    m = friends.count()
    return max(1, math.isqrt(2 * m))


def discount() -> Column:
    """What a common friend adds to the discounted score; one friend alone is common to nobody."""
    return F.when(F.col("degree") > 1, 1 / F.log("degree"))


def signatures(edges: DataFrame, degrees: DataFrame, threshold: int) -> DataFrame:
    """(user_id, sig, weights): every user's sorted heavy friends, if any, and each one's discount."""
    heavy = degrees.where(F.col("degree") > threshold).select(
        F.col("user_id").alias("friend_id"), discount().alias("weight"))
    return (edges.join(heavy, "friend_id").groupBy("user_id")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("sig"),
                 F.map_from_entries(F.collect_list(F.struct("friend_id", "weight"))).alias("weights")))


def _discounted(shared: Column, weights: Column) -> Column:
    """Sum of the discounts of the shared heavy friends."""
    return F.aggregate(shared, F.lit(0.0), lambda total, friend: total + weights[friend])


def light_pairs(edges: DataFrame, degrees: DataFrame, friends: DataFrame, threshold: int) -> DataFrame:
    """(x, y, n_light, w_light), x < y, not friends: number and discounts of their common light friends."""
    light = degrees.where(F.col("degree") <= threshold).select(
        F.col("user_id").alias("mid"), discount().alias("weight"))
    around = edges.select(F.col("user_id").alias("mid"), F.col("friend_id").alias("x")).join(light, "mid")
    pairs = (around.join(around.select("mid", F.col("x").alias("y")), "mid")
             .where(F.col("x") < F.col("y"))
             .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_light"), F.sum("weight").alias("w_light")))
    return pairs.join(friends.select(F.col("user_a").alias("x"), F.col("user_b").alias("y")),
                      ["x", "y"], "left_anti")


def _with_sigs(pairs: DataFrame, sigs: DataFrame, left: str, right: str) -> DataFrame:
    sl = sigs.select(F.col("user_id").alias(left), F.col("sig").alias("_sig_l"),
                     F.col("weights").alias("_weights"))
    sr = sigs.select(F.col("user_id").alias(right), F.col("sig").alias("_sig_r"))
    shared = F.array_intersect(F.coalesce("_sig_l", _empty_ids()), F.coalesce("_sig_r", _empty_ids()))
    return (pairs.join(sl, left, "left").join(sr, right, "left")
            .withColumn("_shared", shared)
            .withColumn("n_heavy", F.size("_shared"))
            .withColumn("w_heavy", _discounted(F.col("_shared"), F.col("_weights")))
            .drop("_sig_l", "_sig_r", "_weights", "_shared"))


class FriendsOfFriends:
    """The shared pieces of both jobs, built once from the friendships (user_a < user_b)."""

    def __init__(self, friends: DataFrame, threshold: int | None = None):
        self.friends = friends
        self.threshold = default_threshold(friends) if threshold is None else threshold
        self.edges = edges_from_friendships(friends)
        self.degrees = degrees_of(friends)
        self.sigs = materialize(signatures(self.edges, self.degrees, self.threshold))
        # Light-reached non-friend pairs once each (x < y), written once: every later step reads them.
        pairs = materialize(_with_sigs(light_pairs(self.edges, self.degrees, friends, self.threshold),
                                       self.sigs, "x", "y"))
        # Both directions: one row (u, v, ...) for every light-reached non-friend v of u.
        counts = ["n_light", "n_heavy", "w_light", "w_heavy"]
        self.light = (pairs.select(F.col("x").alias("u"), F.col("y").alias("v"), *counts)
                      .unionByName(pairs.select(F.col("y").alias("u"), F.col("x").alias("v"), *counts)))

    def classes(self) -> DataFrame:
        """(sig, n_members): every distinct signature and how many users carry it."""
        return self.sigs.groupBy("sig").agg(F.count(F.lit(1)).alias("n_members"))

    def overlapping(self) -> DataFrame:
        """(sig, other): pairs of signatures sharing at least one heavy user, each with itself too."""
        spread = self.classes().select("sig", F.explode("sig").alias("h"))
        return (spread.join(spread.select(F.col("sig").alias("other"), "h"), "h")
                .select("sig", "other").distinct())

    def reach_through_heavy(self) -> DataFrame:
        """(sig, n_reached): |B| for every signature."""
        sizes = self.classes().select(F.col("sig").alias("other"), "n_members")
        return (self.overlapping().join(sizes, "other")
                .groupBy("sig").agg(F.sum("n_members").alias("n_reached")))

    def per_user_exclusions(self) -> DataFrame:
        """(u, n_light_reached, n_light_in_b, n_friends_in_b) for users with any of them."""
        light = self.light.groupBy("u").agg(
            F.count(F.lit(1)).alias("n_light_reached"),
            F.count(F.when(F.col("n_heavy") > 0, 1)).alias("n_light_in_b"))
        friends_in_b = (_with_sigs(self.edges, self.sigs, "user_id", "friend_id")
                        .where(F.col("n_heavy") > 0)
                        .groupBy(F.col("user_id").alias("u"))
                        .agg(F.count(F.lit(1)).alias("n_friends_in_b")))
        return (light.join(friends_in_b, "u", "full")
                .select("u", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("n_light_reached", "n_light_in_b", "n_friends_in_b")]))


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def two_hop_reach(friends: DataFrame, threshold: int | None = None) -> DataFrame:
    """(user_id, n_two_hop) for every user with a friend: friends of friends, not friends."""
    fof = FriendsOfFriends(friends, threshold)
    users = (fof.degrees.select(F.col("user_id").alias("u"))
             .join(fof.per_user_exclusions(), "u", "left")
             .join(fof.sigs.withColumnRenamed("user_id", "u"), "u", "left")
             .join(fof.reach_through_heavy(), "sig", "left"))
    z = _zero_if_null
    n = (z("n_light_reached") - z("n_light_in_b") + z("n_reached") - z("n_friends_in_b")
         - F.when(F.col("sig").isNotNull(), 1).otherwise(0))
    return users.select(F.col("u").alias("user_id"), n.cast("long").alias("n_two_hop"))


def suggestion_candidates(fof: FriendsOfFriends, k: int) -> DataFrame:
    """(u, v, n_mutual, discounted): non-friends v of u, the k best by either score among them."""
    light = fof.light.select("u", "v", (F.col("n_light") + F.col("n_heavy")).alias("n_mutual"),
                             (F.col("w_light") + F.col("w_heavy")).alias("discounted"))

    # Candidates reached only through heavy friends, a bounded prefix of each overlapping class.
    excl = fof.per_user_exclusions()
    members = rank_within(fof.sigs.select(F.col("sig").alias("other"), F.col("user_id").alias("v")),
                          "other", "v", "pos")
    sizes = fof.classes().select(F.col("sig").alias("other"), "n_members")
    shared = F.array_intersect("sig", "other")
    wants = (fof.sigs.select(F.col("user_id").alias("u"), "sig", "weights")
             .join(excl, "u", "left")
             .join(fof.overlapping(), "sig")
             .join(sizes, "other")
             .withColumn("_take", F.least(
                 F.lit(k + 1) + F.coalesce("n_light_in_b", F.lit(0)) + F.coalesce("n_friends_in_b", F.lit(0)),
                 F.col("n_members")))
             .select("u", "other", F.size(shared).cast("long").alias("n_mutual"),
                     _discounted(shared, F.col("weights")).alias("discounted"),
                     F.explode(F.sequence(F.lit(1).cast("long"), F.col("_take").cast("long"))).alias("pos")))
    heavy = (wants.join(members, ["other", "pos"])
             .where(F.col("v") != F.col("u"))
             .join(fof.edges.select(F.col("user_id").alias("u"), F.col("friend_id").alias("v")),
                   ["u", "v"], "left_anti")
             .join(light.select("u", "v"), ["u", "v"], "left_anti")
             .select("u", "v", "n_mutual", "discounted"))
    return light.unionByName(heavy).withColumn("discounted", F.round("discounted", 9))


def friend_suggestions(friends: DataFrame, k: int = SUGGESTIONS, threshold: int | None = None,
                       ranking: str = "shared") -> DataFrame:
    """(user_id, suggested_id, n_mutual, rank): each user's k best non-friends with common friends.

    ``ranking`` is "shared", by the number of common friends, or "discounted", in which common
    friends with many friends count less. Ties go to the smaller suggested id.
    """
    candidates = suggestion_candidates(FriendsOfFriends(friends, threshold), k)
    best = take_per_group(candidates, "u", [F.desc(RANKINGS[ranking]), F.asc("v")], k, rank_col="rank")
    return best.select(F.col("u").alias("user_id"), F.col("v").alias("suggested_id"),
                       F.col("n_mutual").cast("long"), "rank")


def evaluate_friend_suggestions(friends: DataFrame, k: int = SUGGESTIONS, seed: int = HIDING_SEED,
                                threshold: int | None = None) -> DataFrame:
    """(ranking, n_hidden, n_found, recall): how many hidden friendships each ranking finds again.

    A hash of both ids hides about 40 % of the friendships, and the others alone decide on the
    suggestions. A hidden friendship can be found from either side, so it counts twice in
    ``n_hidden``. ``recall`` is null when nothing is hidden.
    """
    known = md5_split_flag(F.col("user_a"), F.col("user_b"), seed)
    hidden = materialize(edges_from_friendships(friends.where(~known)))
    candidates = materialize(suggestion_candidates(FriendsOfFriends(friends.where(known), threshold), k))
    hits = [take_per_group(candidates, "u", [F.desc(score), F.asc("v")], k)
            .join(hidden.toDF("u", "v"), ["u", "v"], "left_semi")
            .agg(F.lit(ranking).alias("ranking"), F.count(F.lit(1)).alias("n_found"))
            for ranking, score in RANKINGS.items()]
    found = hits[0].unionByName(hits[1]).withColumn("n_hidden", F.lit(hidden.count()).cast("long"))
    return found.select("ranking", "n_hidden", "n_found",
                        F.try_divide("n_found", "n_hidden").cast("double").alias("recall"))
