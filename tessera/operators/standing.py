"""How users stand in the friend graph: their influence, and how deep in the core they sit.

Both are found by repeating one exchange between friends until nothing changes. An exchange is a join of the
edges, which stay in place, with one row per user, and an aggregate that never holds a user's list of friends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import kept_by, partition_count, stored
from .graph import degrees_of, edges_from_friendships

FOLLOW = 0.85      # share of steps that go on to a friend
PRECISION = 1e-7   # largest relative change at which the scores are final
MAX_ROUNDS = 1000


def influence(friends: DataFrame, follow: float = FOLLOW, precision: float = PRECISION) -> DataFrame:
    """(user_id, score): the long-run share of time that a random walk spends at each user.

    A step goes to one of the current user's friends with probability ``follow``, otherwise to any user.
    Repeating steps alone takes hundreds of rounds on large graphs. As friendships are mutual, the walk has
    real eigenvalues within ``follow`` of zero, and Chebyshev's recurrence mixes each round with the one
    before it, so that errors shrink by almost half a round. Ends once no score changes by more than
    ``precision`` of itself.
    """
    edges = kept_by(edges_from_friendships(friends), "friend_id")
    users = stored(degrees_of(friends).withColumns({"score": F.lit(0.0), "before": F.lit(0.0)}))
    n = users.count()
    weight = 1.0
    for turn in range(MAX_ROUNDS if n else 0):
        share = users.select(F.col("user_id").alias("friend_id"), (F.col("score") / F.col("degree")).alias("share"))
        received = edges.join(share, "friend_id").groupBy("user_id").agg(F.sum("share").alias("received"))
        stepped = (1 - follow) / n + follow * F.col("received")
        users = stored(users.join(received, "user_id").select(
            "user_id", "degree", (weight * (stepped - F.col("before")) + F.col("before")).alias("score"),
            F.col("score").alias("before")))
        weight = 1 / (1 - follow ** 2 / (2 if turn == 0 else 4) * weight)
        changed = F.abs(F.col("score") - F.col("before")) > precision * F.abs("score")
        if turn % 4 == 3 and users.where(changed).isEmpty():
            break
    edges.unpersist()
    return users.select("user_id", "score")


def core_numbers(friends: DataFrame) -> DataFrame:
    """(user_id, core): the largest c such that the user is in a group where all have c friends in it.

    Starts from the numbers of friends. In each round a user keeps the largest h such that h friends have
    at least h, until no number falls (Lü et al., 2016). Friends with equal numbers are counted as they
    arrive; a user's friends have at most twice the square root of all friendships as different numbers.
    """
    edges = kept_by(edges_from_friendships(friends), "friend_id")
    users = stored(degrees_of(friends).select("user_id", F.col("degree").alias("core")))
    parts = partition_count(friends.sparkSession)
    down = Window.partitionBy("user_id").orderBy(F.desc("value"))
    for _ in range(MAX_ROUNDS):
        value = users.select(F.col("user_id").alias("friend_id"), F.col("core").alias("value"))
        reached = (edges.join(value, "friend_id").select("user_id", "value").repartition(parts, "user_id")
                   .groupBy("user_id", "value").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("n", F.sum("n").over(down))
                   .groupBy("user_id").agg(F.max(F.least("n", "value")).alias("reached")))
        users = stored(users.select("user_id", F.col("core").alias("before")).join(reached, "user_id")
                            .select("user_id", F.least("before", "reached").alias("core"), "before"))
        if users.where("core < before").isEmpty():
            edges.unpersist()
            return users.select("user_id", F.col("core").cast("int").alias("core"))
    raise RuntimeError(f"core numbers did not settle in {MAX_ROUNDS} rounds")
