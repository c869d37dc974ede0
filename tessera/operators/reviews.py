"""Review and business operators.

Business ids and reviewer ids are opaque, case-sensitive strings and are compared exactly.
Review rows that share a ``review_id`` are exact copies, so deduplicating on the id is exact.

Skew: one business may carry a large share of all reviews. Every per-business aggregate here
is a plain ``groupBy().agg()``, which Spark computes as a partial aggregate in each map task
before the shuffle, so the hot business sends one partial row per task, not its reviews.
Joins happen after aggregation, on one row per business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import is_plain_decimal, list_items, parse_stars
from .topk import top_k

MISSING_BUSINESS = "missing_business"
BAD_STARS = "bad_stars"


# ---------------------------------------------------------------- validation and deduplication

def _with_reason(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(
        "reason",
        F.when(F.col("business_id").isNull(), F.lit(MISSING_BUSINESS))
        .when(~F.coalesce(is_plain_decimal(F.col("stars")), F.lit(False)), F.lit(BAD_STARS)))


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Valid reviews, one per review_id, with ``stars`` parsed to a double.

    Valid means a non-null business_id and stars that, trimmed, is a plain decimal number.
    Reviews of businesses without a details row stay valid.
    """
    valid = _with_reason(reviews).where(F.col("reason").isNull())
    return (valid.select("review_id", "user_id", "business_id",
                         parse_stars(F.col("stars")).alias("stars"))
            .dropDuplicates(["review_id"]))


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """The quarantine side of :func:`validate_reviews`: distinct invalid rows with a reason."""
    return (_with_reason(reviews).where(F.col("reason").isNotNull())
            .select("review_id", "user_id", "business_id", "stars", "reason")
            .distinct())


def dedupe_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business_id: the smallest by (address, categories), nulls first.

    ``min(struct(...))`` orders fields left to right, nulls first, and compares strings by
    their UTF-8 bytes, which is code-point order. It is a partial aggregate, so repeated ids
    cost no more than distinct ones.
    """
    return (businesses.groupBy("business_id")
            .agg(F.min(F.struct("address", "categories")).alias("_row"))
            .select("business_id", "_row.address", "_row.categories"))


def duplicate_businesses(businesses: DataFrame) -> DataFrame:
    """Ids stored more than once, with their row count and number of distinct versions."""
    versions = (businesses.groupBy("business_id", "address", "categories")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("business_id")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .select("business_id", F.col("n_rows").cast("long"), F.col("n_versions").cast("long")))


# ---------------------------------------------------------------- places

def place_business_ids(businesses: DataFrame, place: str) -> DataFrame:
    """Distinct ids of businesses with any row whose address contains ``place``.

    ``contains`` is a case-sensitive substring test in which ``%`` and ``_`` are literal.
    """
    return (businesses.where(F.col("address").contains(place))
            .select("business_id").distinct())


def businesses_in(businesses: DataFrame, place: str) -> DataFrame:
    """Businesses located in ``place``, described by their deduplicated row."""
    ids = place_business_ids(businesses, place)
    return dedupe_businesses(businesses.join(ids, "business_id", "left_semi"))


# ---------------------------------------------------------------- aggregates

def review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct review_ids per non-null business_id; stars are not read."""
    return (reviews.where(F.col("business_id").isNotNull())
            .select("review_id", "business_id").distinct()
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews")))


def business_ratings(valid: DataFrame) -> DataFrame:
    """Number of valid reviews and mean stars per business."""
    return (valid.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_valid"), F.avg("stars").alias("avg_stars")))


def user_ratings(valid: DataFrame) -> DataFrame:
    """Number of valid reviews and mean stars per reviewer."""
    return (valid.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_valid"), F.avg("stars").alias("avg_stars")))


def star_histogram(valid: DataFrame) -> DataFrame:
    """Per business, valid reviews with 1, 2, 3, 4 and 5 stars."""
    return valid.groupBy("business_id").agg(
        *[F.count(F.when(F.col("stars") == s, 1)).alias(f"n_{s}") for s in range(1, 6)])


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviewed business ids with no details row, with their review counts."""
    known = businesses.select("business_id").distinct()
    return review_counts(reviews).join(known, "business_id", "left_anti")


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Distinct review_ids per reviewer."""
    return (reviews.select("review_id", "user_id").distinct()
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews")))


def valid_reviews_in(reviews: DataFrame, businesses: DataFrame, place: str) -> DataFrame:
    """Valid reviews, each once, of businesses in ``place``.

    Copies of a review are exact, so other places' reviews can go before copies are dropped; only the
    place's own reviews are shuffled when the id set is small enough to broadcast.
    """
    ids = place_business_ids(businesses, place)
    return validate_reviews(reviews.join(ids, "business_id", "left_semi"))


def user_ratings_in(reviews: DataFrame, businesses: DataFrame, place: str) -> DataFrame:
    """Each reviewer's mean stars over businesses in ``place``, each review counted once.

    A left-semi join against the distinct place ids, so a business stored several times
    weighs once. Adaptive execution turns it into a broadcast join when the id set is small.
    """
    return (valid_reviews_in(reviews, businesses, place)
            .groupBy("user_id").agg(F.avg("stars").alias("avg_stars")))


def user_ratings_in_inner(reviews: DataFrame, businesses: DataFrame, place: str) -> DataFrame:
    """Each reviewer's mean stars in ``place``, where each matching business row weighs once.

    Equal to an inner join of reviews with the matching rows, but the rows are first counted
    per business, so the join never multiplies review rows.
    """
    weights = (businesses.where(F.col("address").contains(place))
               .groupBy("business_id").agg(F.count(F.lit(1)).alias("_w")))
    joined = valid_reviews_in(reviews, businesses, place).join(weights, "business_id")
    return (joined.groupBy("user_id")
            .agg((F.sum(F.col("stars") * F.col("_w")) / F.sum("_w")).alias("avg_stars")))


def place_business_stats(reviews: DataFrame, businesses: DataFrame, place: str) -> DataFrame:
    """Valid review count and mean stars of each business in ``place``."""
    ids = place_business_ids(businesses, place)
    stats = business_ratings(valid_reviews_in(reviews, businesses, place))
    details = dedupe_businesses(businesses.join(ids, "business_id", "left_semi"))
    return stats.join(details, "business_id").select("business_id", "address", "n_valid",
                                                     "avg_stars")


def business_categories(businesses: DataFrame) -> DataFrame:
    """(business_id, category) for every distinct category of every deduplicated business."""
    return (dedupe_businesses(businesses)
            .select("business_id",
                    F.explode(F.array_distinct(list_items(F.col("categories")))).alias("category")))


def category_stats(valid: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category: businesses listing it, their valid reviews and the mean stars of those.

    Reviews are first reduced to one (count, star sum) row per business, by partial
    aggregation, so a business holding a large share of the reviews never travels as
    reviews; the category join then runs on one row per business and category. A category
    whose businesses have no valid review has ``n_reviews`` 0 and a null mean.
    """
    per_business = valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_sum"))
    joined = business_categories(businesses).join(per_business, "business_id", "left")
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_reviews"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_stars")))


# ---------------------------------------------------------------- rankings

def top_rated_businesses(valid: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with details that have the highest mean stars (ties by id)."""
    ranked = business_ratings(valid).join(dedupe_businesses(businesses), "business_id")
    top = top_k(ranked, [F.desc("avg_stars"), F.asc("business_id")], k)
    return top.select("rank", "business_id", "address", "categories", "avg_stars")


def most_reviewed_businesses(reviews: DataFrame, businesses: DataFrame, k: int = 10,
                             limit_first: bool = False) -> DataFrame:
    """The k most-reviewed businesses with their details.

    By default the ranking runs after the details join, so only businesses with details
    compete. With ``limit_first`` the k most-reviewed ids are taken first and those without
    details are then dropped, keeping their rank, so fewer than k rows may remain.
    """
    counts = review_counts(reviews)
    order = [F.desc("n_reviews"), F.asc("business_id")]
    details = dedupe_businesses(businesses)
    if limit_first:
        top = top_k(counts, order, k).join(details, "business_id")
    else:
        top = top_k(counts.join(details, "business_id"), order, k)
    return top.select("rank", "business_id", "address", "categories", "n_reviews")


def most_active_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k reviewers with the most distinct reviews, ties by user_id."""
    top = top_k(reviewer_activity(reviews), [F.desc("n_reviews"), F.asc("user_id")], k)
    return top.select("rank", "user_id", "n_reviews")


# ---------------------------------------------------------------- estimates

def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per business.

    Each map task keeps one sketch per business and only sketches are shuffled, so neither
    a hot business nor repeated rows move raw reviewer ids. With ``rsd=0.01`` the relative
    standard error is about 1%.
    """
    return (reviews.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_reviewers_est")))


def approx_median_stars(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per business, a median of valid stars from a quantile sketch (rank error 1/accuracy)."""
    return (valid.groupBy("business_id")
            .agg(F.percentile_approx("stars", 0.5, accuracy).alias("median_stars")))


def approx_most_reviewed(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k most-reviewed businesses, ranked by counts that exact repeats cannot inflate.

    First every business's raw row count is taken with map-side partial aggregation; it is
    an upper bound of its distinct review count. The distinct count of the k-th business in
    that raw order is a lower bound of the true k-th count, so only businesses whose raw
    count reaches it can be in the top k. Distinct review ids are counted for those
    candidates alone, and the best k are returned, exactly.
    """
    named = reviews.where(F.col("business_id").isNotNull()).select("review_id", "business_id")
    raw = named.groupBy("business_id").agg(F.count(F.lit(1)).alias("raw"))
    first = top_k(raw, [F.desc("raw"), F.asc("business_id")], k, rank_col=None)
    first_exact = review_counts(named.join(first.select("business_id"), "business_id",
                                           "left_semi"))
    bound = first_exact.agg(F.min("n_reviews")).scalar()
    candidates = raw.where(F.col("raw") >= F.coalesce(bound, F.lit(0))).select("business_id")
    exact = review_counts(named.join(candidates, "business_id", "left_semi"))
    top = top_k(exact, [F.desc("n_reviews"), F.asc("business_id")], k, rank_col=None)
    return top.select("business_id", F.col("n_reviews").cast("double").alias("n_reviews_est"))
