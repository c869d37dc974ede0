"""The pairs of reviewers with the most businesses in common, without pairing everybody at a hub.

The most frequent reviewers are compared first; the k-th best of their pairs has some ``least``
businesses in common, so no worse pair is in the result. Two reviewers who share that many share at
least one outside the ``least - 1`` most reviewed businesses. Only the others are used to find pairs;
what two reviewers share among the most reviewed ones is added afterwards from each one's own list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .topk import top_k

def common_counts(visits: DataFrame) -> DataFrame:
    """(user_a, user_b, n_common) of every pair that shares a business; user_a < user_b."""
    a = visits.select(F.col("user_id").alias("user_a"), "business_id")
    b = visits.select(F.col("user_id").alias("user_b"), "business_id")
    return (a.join(b, "business_id").where("user_a < user_b")
            .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_common")))


def top_common_pairs(reviews: DataFrame, k: int = 10, first_compared: int = 200) -> DataFrame:
    """(rank, user_a, user_b, n_common): the ``k`` pairs with the most common businesses.

    A business counts once per reviewer, rows without a business or a reviewer do not count, and ties
    go to the smaller ids. ``first_compared`` only decides how much work is saved, not the result.
    """
    visits = materialize(reviews.where("business_id is not null and user_id is not null")
                         .select("user_id", "business_id").distinct())
    order = [F.desc("n_common"), F.asc("user_a"), F.asc("user_b")]
    totals = materialize(visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    frequent = totals.orderBy(F.desc("n"), "user_id").limit(first_compared).select("user_id")
    best = common_counts(visits.join(F.broadcast(frequent), "user_id")).orderBy(*order).limit(k).collect()
    least = best[-1].n_common if len(best) == k else 1

    able = visits.join(totals.where(F.col("n") >= least), "user_id", "left_semi")
    hubs = materialize(able.groupBy("business_id").count().orderBy(F.desc("count"), "business_id")
                       .limit(least - 1).select("business_id"))
    shared = common_counts(able.join(hubs, "business_id", "left_anti"))
    at_hubs = materialize(able.join(hubs, "business_id", "left_semi")
                          .groupBy("user_id").agg(F.collect_list("business_id").alias("hubs")))
    lists = lambda side: at_hubs.select(F.col("user_id").alias(f"user_{side}"),
                                        F.col("hubs").alias(f"hubs_{side}"))
    both = F.coalesce(F.size(F.array_intersect("hubs_a", "hubs_b")), F.lit(0))
    pairs = (shared.join(lists("a"), "user_a", "left").join(lists("b"), "user_b", "left")
             .select("user_a", "user_b", (F.col("n_common") + F.when(
                 F.col("hubs_a").isNotNull() & F.col("hubs_b").isNotNull(), both).otherwise(0))
                 .alias("n_common")))
    return top_k(pairs, order, k).select("rank", "user_a", "user_b", "n_common")
