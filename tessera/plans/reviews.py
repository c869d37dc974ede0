"""Review and business jobs over ``reviews`` and ``businesses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reviews as rv
from ..operators.overlap import top_common_pairs
from ..sources.tables import read_table

DEFAULT_PLACE = "Palo Alto"


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return rv.validate_reviews(read_table(spark, folder, "reviews"))


def reviews_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reviews, one per review_id, stars parsed."""
    return _valid(spark, folder)


def reviews_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid review rows with the reason."""
    return rv.rejected_reviews(read_table(spark, folder, "reviews"))


def businesses_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per business id."""
    return rv.dedupe_businesses(read_table(spark, folder, "businesses"))


def duplicate_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Ids stored more than once."""
    return rv.duplicate_businesses(read_table(spark, folder, "businesses"))


def businesses_in_place(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Businesses whose address contains ``place``."""
    return rv.businesses_in(read_table(spark, folder, "businesses"), place)


def business_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviews per reviewed business."""
    return rv.review_counts(read_table(spark, folder, "reviews"))


def business_mean_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Valid review count and mean stars per business."""
    return rv.business_ratings(_valid(spark, folder)).select("business_id", "n_valid", "avg_stars")


def user_mean_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Valid review count and mean stars per reviewer."""
    return rv.user_ratings(_valid(spark, folder)).select("user_id", "n_valid", "avg_stars")


def reviewer_similarity_top_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k pairs of reviewers who reviewed the most businesses in common."""
    return top_common_pairs(read_table(spark, folder, "reviews"), k)


def star_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reviews per star value per business."""
    return rv.star_histogram(_valid(spark, folder))


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed businesses without a details row."""
    return rv.orphan_reviews(read_table(spark, folder, "reviews"),
                             read_table(spark, folder, "businesses"))


def most_active_reviewers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k reviewers with the most reviews."""
    return rv.most_active_reviewers(read_table(spark, folder, "reviews"), k)


def top_rated_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k businesses with details and the highest mean stars."""
    return rv.top_rated_businesses(_valid(spark, folder), read_table(spark, folder, "businesses"), k)


def most_reviewed_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-reviewed businesses with details, ranked after the details join."""
    return rv.most_reviewed_businesses(read_table(spark, folder, "reviews"),
                                       read_table(spark, folder, "businesses"), k)


def most_reviewed_businesses_limit_first(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-reviewed business ids, then those with details."""
    return rv.most_reviewed_businesses(read_table(spark, folder, "reviews"),
                                       read_table(spark, folder, "businesses"), k, limit_first=True)


def user_ratings_in_place(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Each reviewer's mean stars over businesses in ``place``."""
    return rv.user_ratings_in(read_table(spark, folder, "reviews"),
                              read_table(spark, folder, "businesses"), place)


def user_ratings_in_place_inner(spark: SparkSession, folder: str,
                                place: str = DEFAULT_PLACE) -> DataFrame:
    """As :func:`user_ratings_in_place`, each matching business row weighing once."""
    return rv.user_ratings_in_inner(read_table(spark, folder, "reviews"),
                                    read_table(spark, folder, "businesses"), place)


def place_business_stats(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Valid review count and mean stars of each business in ``place``."""
    return rv.place_business_stats(read_table(spark, folder, "reviews"),
                                   read_table(spark, folder, "businesses"), place)


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return rv.approx_distinct_reviewers(read_table(spark, folder, "reviews"))


def approx_median_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median valid stars per business."""
    return rv.approx_median_stars(_valid(spark, folder))


def approx_most_reviewed_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-reviewed businesses and their counts."""
    return rv.approx_most_reviewed(read_table(spark, folder, "reviews"), k)


def business_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses, valid reviews and mean stars per category parsed from ``List(...)`` text."""
    return rv.category_stats(_valid(spark, folder), read_table(spark, folder, "businesses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID_CTE = r"""
WITH raw AS (
  SELECT *, regexp_replace(stars, '^\s+|\s+$', '', 'g') AS t FROM reviews
), valid AS (
  SELECT DISTINCT review_id, user_id, business_id, CAST(t AS DOUBLE) AS stars
  FROM raw WHERE business_id IS NOT NULL AND regexp_full_match(t, '[0-9]+(\.[0-9]+)?')
), bdedup AS (
  SELECT business_id, address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY address NULLS FIRST, categories NULLS FIRST) AS rn
    FROM businesses) WHERE rn = 1
), counts AS (
  SELECT business_id, count(DISTINCT review_id) AS n_reviews
  FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
), place AS (
  SELECT DISTINCT business_id FROM businesses WHERE contains(address, 'Palo Alto')
)
"""

REVIEWS_VALIDATED_SQL = _VALID_CTE + "SELECT * FROM valid"

REVIEWS_REJECTED_SQL = _VALID_CTE + r"""
SELECT DISTINCT review_id, user_id, business_id, stars,
       CASE WHEN business_id IS NULL THEN 'missing_business' ELSE 'bad_stars' END AS reason
FROM raw
WHERE business_id IS NULL OR t IS NULL OR NOT regexp_full_match(t, '[0-9]+(\.[0-9]+)?')
"""

BUSINESSES_DEDUPLICATED_SQL = _VALID_CTE + "SELECT * FROM bdedup"

DUPLICATE_BUSINESSES_SQL = """
WITH v AS (
  SELECT business_id, address, categories, count(*) AS n FROM businesses
  GROUP BY business_id, address, categories
)
SELECT business_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM v GROUP BY business_id HAVING sum(n) > 1
"""

BUSINESSES_IN_PLACE_SQL = _VALID_CTE + """
SELECT bdedup.* FROM bdedup JOIN place USING (business_id)
"""

BUSINESS_REVIEW_COUNTS_SQL = _VALID_CTE + "SELECT * FROM counts"

BUSINESS_MEAN_STARS_SQL = _VALID_CTE + """
SELECT business_id, count(*) AS n_valid, avg(stars) AS avg_stars FROM valid GROUP BY business_id
"""

USER_MEAN_STARS_SQL = _VALID_CTE + """
SELECT user_id, count(*) AS n_valid, avg(stars) AS avg_stars FROM valid GROUP BY user_id
"""

STAR_HISTOGRAM_SQL = _VALID_CTE + """
SELECT business_id,
       count(*) FILTER (WHERE stars = 1) AS n_1, count(*) FILTER (WHERE stars = 2) AS n_2,
       count(*) FILTER (WHERE stars = 3) AS n_3, count(*) FILTER (WHERE stars = 4) AS n_4,
       count(*) FILTER (WHERE stars = 5) AS n_5
FROM valid GROUP BY business_id
"""

ORPHAN_REVIEWS_SQL = _VALID_CTE + """
SELECT * FROM counts WHERE business_id NOT IN (SELECT business_id FROM businesses)
"""

MOST_ACTIVE_REVIEWERS_SQL = """
WITH a AS (SELECT user_id, count(DISTINCT review_id) AS n_reviews FROM reviews GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank,
       user_id, n_reviews
FROM a ORDER BY n_reviews DESC, user_id LIMIT 10
"""

TOP_RATED_BUSINESSES_SQL = _VALID_CTE + """
, s AS (SELECT business_id, avg(stars) AS avg_stars FROM valid GROUP BY business_id)
SELECT CAST(row_number() OVER (ORDER BY s.avg_stars DESC, business_id) AS INTEGER) AS rank,
       business_id, bdedup.address, bdedup.categories, s.avg_stars
FROM s JOIN bdedup USING (business_id)
ORDER BY s.avg_stars DESC, business_id LIMIT 10
"""

MOST_REVIEWED_BUSINESSES_SQL = _VALID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY counts.n_reviews DESC, business_id) AS INTEGER) AS rank,
       business_id, bdedup.address, bdedup.categories, counts.n_reviews
FROM counts JOIN bdedup USING (business_id)
ORDER BY counts.n_reviews DESC, business_id LIMIT 10
"""

MOST_REVIEWED_BUSINESSES_LIMIT_FIRST_SQL = _VALID_CTE + """
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank,
         business_id, n_reviews
  FROM counts ORDER BY n_reviews DESC, business_id LIMIT 10
)
SELECT top.rank, business_id, bdedup.address, bdedup.categories, top.n_reviews
FROM top JOIN bdedup USING (business_id)
"""

USER_RATINGS_IN_PLACE_SQL = _VALID_CTE + """
SELECT user_id, avg(stars) AS avg_stars
FROM valid WHERE business_id IN (SELECT business_id FROM place) GROUP BY user_id
"""

USER_RATINGS_IN_PLACE_INNER_SQL = _VALID_CTE + """
SELECT v.user_id, avg(v.stars) AS avg_stars
FROM valid v JOIN businesses b ON b.business_id = v.business_id
WHERE contains(b.address, 'Palo Alto')
GROUP BY v.user_id
"""

PLACE_BUSINESS_STATS_SQL = _VALID_CTE + """
SELECT business_id, bdedup.address, count(*) AS n_valid, avg(valid.stars) AS avg_stars
FROM valid JOIN place USING (business_id) JOIN bdedup USING (business_id)
GROUP BY business_id, bdedup.address
"""

# Categories are split at the commas outside parentheses: each character's bracket depth is a
# running sum, separators are the depth-0 commas, and an item is the run of characters between
# two separators.
BUSINESS_CATEGORY_STATS_SQL = _VALID_CTE + r"""
, body AS (
  SELECT business_id,
         CASE WHEN regexp_full_match(categories, '\s*List\((.*)\)\s*', 's')
              THEN regexp_extract(categories, '^\s*List\((.*)\)\s*$', 1, 's')
              ELSE categories END AS body
  FROM bdedup WHERE categories IS NOT NULL
), chars AS (
  SELECT business_id, i, substring(body, i, 1) AS ch
  FROM body, range(1, length(body) + 1) AS r(i)
), depth AS (
  SELECT *, sum(CASE ch WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END)
              OVER (PARTITION BY business_id ORDER BY i) AS d_after
  FROM chars
), marked AS (
  SELECT *, (ch = ',' AND d_after = 0) AS is_sep FROM depth
), numbered AS (
  SELECT *, sum(CASE WHEN is_sep THEN 1 ELSE 0 END) OVER (PARTITION BY business_id ORDER BY i)
            AS item_no
  FROM marked
), items AS (
  SELECT DISTINCT business_id, trim(string_agg(ch, '' ORDER BY i)) AS category
  FROM numbered WHERE NOT is_sep GROUP BY business_id, item_no
), cats AS (
  SELECT * FROM items WHERE category <> ''
), per_business AS (
  SELECT business_id, count(*) AS n, sum(stars) AS s FROM valid GROUP BY business_id
)
SELECT category, count(*) AS n_businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews,
       sum(s) / sum(n) AS avg_stars
FROM cats LEFT JOIN per_business USING (business_id)
GROUP BY category
"""

REVIEWER_SIMILARITY_TOP_PAIRS_SQL = """
WITH visits AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE business_id IS NOT NULL),
pairs AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common
  FROM visits a JOIN visits b ON a.business_id = b.business_id AND a.user_id < b.user_id
  GROUP BY a.user_id, b.user_id
)
SELECT CAST(row_number() OVER (ORDER BY n_common DESC, user_a, user_b) AS INTEGER) AS rank,
       user_a, user_b, n_common
FROM pairs ORDER BY n_common DESC, user_a, user_b LIMIT 10
"""
