"""SQL over the input tables and the cleaned results, each under its own name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCHEMAS, read_table
from . import graph, movies, posts, reviews

# Results that a statement can use like tables.
RESULTS = {
    "friend_edges": graph.friend_edges,
    "profiles_deduplicated": graph.profiles_deduplicated,
    "businesses_deduplicated": reviews.businesses_deduplicated,
    "reviews_validated": reviews.reviews_validated,
    "latest_ratings": movies.latest_ratings,
    "posts_deduplicated": posts.posts_deduplicated,
}

STATE_FRIENDSHIPS = """
SELECT a.state AS state, b.state AS friend_state, count(*) AS n_edges
FROM friend_edges AS e
JOIN profiles_deduplicated AS a ON a.user_id = e.user_id
JOIN profiles_deduplicated AS b ON b.user_id = e.friend_id
WHERE a.state IS NOT NULL AND b.state IS NOT NULL
GROUP BY a.state, b.state
"""

RUN_SQL_SQL = (f"WITH friend_edges AS ({graph.FRIEND_EDGES_SQL}), "
               f"profiles_deduplicated AS ({graph.PROFILES_DEDUPLICATED_SQL}) {STATE_FRIENDSHIPS}")


def register_views(spark: SparkSession, folder: str) -> None:
    """Make every input table and every result of ``RESULTS`` a temporary view of the session.

    Views of the same names are replaced. Nothing is computed until a statement uses a view.
    """
    for name in SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    for name, result in RESULTS.items():
        result(spark, folder).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, folder: str, statement: str = STATE_FRIENDSHIPS) -> DataFrame:
    """The result of any SQL query; by default the number of friendships between states."""
    register_views(spark, folder)
    return spark.sql(statement)
