"""Run a named job: read its input tables from a folder, compute, write to an output folder.

    python -m tessera.jobs most_reviewed_businesses --tables /data/reviews --out /data/out/top10
    python -m tessera.jobs user_ratings_in_place --tables /data/reviews --out /data/out/pa --param place="Palo Alto"
    python -m tessera.jobs keyword_sentiment_stream --tables /data/posts --out /data/out/tea --param keyword=tea

Batch results are written in the layout the job's readers expect:

* ``lines``: tab-separated text, one line per row, lists joined by commas, nulls empty;
* ``table``: a Parquet table;
* ``clusters``: one text line per cluster, ``cluster<TAB>id title|id title|...``;
* ``imported``: a typed table per text file ``<table>.txt`` in the folder of tables, and the malformed lines in
  ``out/rejected``;
* ``validated``: the validated table in ``out/validated`` and its quarantine in ``out/rejected``.

An existing output folder is never overwritten: the write fails instead. Stream jobs run
micro-batches every five seconds until stopped (``--available-now`` processes what has
arrived and stops), keep their checkpoint in ``out/_checkpoint`` and resume from it.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import reviews as rv
from .plans import graph, movies, posts, reviews, sql
from .session import path_exists
from .sources.imports import import_text_files
from .sources.tables import read_table, table_path
from .sources.text import write_lines
from .streaming import posts as stream
from .streaming.ratings import current_ratings_job

Job = Callable[..., DataFrame]

LINE_JOBS: dict[str, Job] = {
    "mutual_friends": graph.mutual_friends,
    "mutual_friends_for_pairs": graph.mutual_friends_for_pairs,
    "mutual_friend_counts": graph.mutual_friend_counts,
    "top_friend_pairs": graph.top_friend_pairs,
    "top_pair_profiles": graph.top_pair_profiles,
    "friend_suggestions": graph.friend_suggestions,
    "top_rated_businesses": reviews.top_rated_businesses,
    "most_reviewed_businesses": reviews.most_reviewed_businesses,
    "most_reviewed_businesses_limit_first": reviews.most_reviewed_businesses_limit_first,
    "user_ratings_in_place": reviews.user_ratings_in_place,
    "user_ratings_in_place_inner": reviews.user_ratings_in_place_inner,
    "most_rated_movies": movies.most_rated_movies,
    "top_rated_movies": movies.top_rated_movies,
    "recommend_movies": movies.recommend_movies,
    "keyword_sentiment": posts.keyword_sentiment,
}

# The leading columns of a line that form its key, joined by commas before the first tab. Lines are
# written in the order of their keys.
LINE_KEYS: dict[str, list[str]] = {
    "mutual_friends": ["user_a", "user_b"],
    "mutual_friends_for_pairs": ["user_a", "user_b"],
    "mutual_friend_counts": ["user_a", "user_b"],
}

TABLE_JOBS: dict[str, Job] = {
    "friend_edges": graph.friend_edges,
    "profiles_deduplicated": graph.profiles_deduplicated,
    "businesses_deduplicated": reviews.businesses_deduplicated,
    "latest_ratings": movies.latest_ratings,
    "split_ratings": movies.split_ratings,
    "movie_vectors_validated": movies.movie_vectors_validated,
    "movie_vectors_rejected": movies.movie_vectors_rejected,
    "posts_deduplicated": posts.posts_deduplicated,
    "evaluate_recommender": movies.evaluate_recommender,
    "baseline_rating_metrics": movies.baseline_rating_metrics,
    "cluster_members": movies.cluster_members,
    "cluster_sizes": movies.cluster_sizes,
    "kmeans_cost_by_k": movies.kmeans_cost_by_k,
    "score_sentiment": posts.score_sentiment,
    "sentiment_by_country": posts.sentiment_by_country,
    "main_sentiment": posts.main_sentiment,
    "post_sentences": posts.post_sentences,
    "hashtag_sentiment": posts.hashtag_sentiment,
    "sentiment_with_model": posts.sentiment_with_model,
    "reviews_rejected": reviews.reviews_rejected,
    "duplicate_businesses": reviews.duplicate_businesses,
    "businesses_in_place": reviews.businesses_in_place,
    "business_review_counts": reviews.business_review_counts,
    "business_mean_stars": reviews.business_mean_stars,
    "user_mean_stars": reviews.user_mean_stars,
    "star_histogram": reviews.star_histogram,
    "orphan_reviews": reviews.orphan_reviews,
    "most_active_reviewers": reviews.most_active_reviewers,
    "place_business_stats": reviews.place_business_stats,
    "business_category_stats": reviews.business_category_stats,
    "approx_distinct_reviewers": reviews.approx_distinct_reviewers,
    "approx_median_stars": reviews.approx_median_stars,
    "approx_most_reviewed_businesses": reviews.approx_most_reviewed_businesses,
    "rater_stats": movies.rater_stats,
    "movie_rating_stats": movies.movie_rating_stats,
    "genre_rating_stats": movies.genre_rating_stats,
    "nearest_centre_assignment": movies.nearest_centre_assignment,
    "friend_degrees": graph.friend_degrees,
    "degree_distribution": graph.degree_distribution,
    "top_connected_users": graph.top_connected_users,
    "mutual_count_distribution": graph.mutual_count_distribution,
    "friend_list_anomalies": graph.friend_list_anomalies,
    "missing_profiles": graph.missing_profiles,
    "friend_components": graph.friend_components,
    "friend_component_membership": graph.friend_component_membership,
    "approx_triangle_count": graph.approx_triangle_count,
    "run_sql": sql.run_sql,
    "triangle_count": graph.triangle_count,
    "friend_distance_for_pairs": graph.friend_distance_for_pairs,
    "reviewer_similarity_top_pairs": reviews.reviewer_similarity_top_pairs,
    "tune_recommender": movies.tune_recommender,
    "cluster_membership": movies.cluster_membership,
    "similar_movies": movies.similar_movies,
    "rating_before_each": movies.rating_before_each,
    "fair_movie_scores": movies.fair_movie_scores,
    "matching_profiles": graph.matching_profiles,
    "friend_communities": graph.friend_communities,
    "influential_users": graph.influential_users,
    "friend_core_numbers": graph.friend_core_numbers,
    "two_hop_reach": graph.two_hop_reach,
    "evaluate_friend_suggestions": graph.evaluate_friend_suggestions,
    "local_clustering": graph.local_clustering,
}

STREAM_JOBS = ("posts_deduplicated_stream", "keyword_sentiment_stream",
               "sentiment_by_country_hourly_stream", "trending_hashtags", "current_ratings_stream")

JOBS = sorted([*LINE_JOBS, *TABLE_JOBS, "cluster_movies", "reviews_validated", "import_text_files", *STREAM_JOBS])


def _cluster_lines(showcase: DataFrame) -> DataFrame:
    """One row per cluster: the cluster number and its members as ``id title|id title``."""
    member = F.concat_ws(" ", F.col("movie_id").cast("string"), F.coalesce("title", F.lit("")))
    return (showcase.groupBy("cluster")
            .agg(F.array_sort(F.collect_list(F.struct("movie_id", member.alias("m")))).alias("_ms"))
            .select("cluster", F.array_join(F.transform("_ms", lambda s: s["m"]), "|").alias("members")))


def run_batch(spark: SparkSession, name: str, tables: str, out: str, **params) -> None:
    """Compute batch job ``name`` over the tables in ``tables`` and write it to ``out``."""
    if path_exists(spark, out):
        raise FileExistsError(f"{out} exists already")
    if name in LINE_JOBS:
        rows, keys = LINE_JOBS[name](spark, tables, **params), LINE_KEYS.get(name)
        write_lines(rows.orderBy(*keys) if keys else rows, out, key_cols=keys)
    elif name in TABLE_JOBS:
        TABLE_JOBS[name](spark, tables, **params).write.mode("errorifexists").parquet(out)
    elif name == "cluster_movies":
        write_lines(_cluster_lines(movies.cluster_movies(spark, tables, **params)), out)
    elif name == "reviews_validated":
        raw = read_table(spark, tables, "reviews")
        rv.validate_reviews(raw).write.mode("errorifexists").parquet(f"{out}/validated")
        rv.rejected_reviews(raw).write.mode("errorifexists").parquet(f"{out}/rejected")
    elif name == "import_text_files":
        import_text_files(spark, tables, out)
    else:
        raise KeyError(f"unknown batch job {name!r}; jobs: {', '.join(JOBS)}")


def start_stream(spark: SparkSession, name: str, tables: str, out: str, available_now: bool = False,
                 console: bool = False, **params):
    """Start stream job ``name``; returns the StreamingQuery. Results go to ``out``.

    With ``console`` the keyword stream prints each micro-batch's first rows instead, and
    ``out`` holds only its checkpoint.
    """
    posts_path = table_path(tables, "posts")
    checkpoint = f"{out.rstrip('/')}/_checkpoint"
    data = f"{out.rstrip('/')}/data"
    if console and name != "keyword_sentiment_stream":
        raise ValueError("only the keyword stream can print to the console")
    if name == "posts_deduplicated_stream":
        return stream.posts_deduplicated_job(spark, posts_path, data, checkpoint,
                                             available_now=available_now, **params)
    if name == "trending_hashtags":
        return stream.trending_job(spark, posts_path, data, checkpoint, available_now=available_now, **params)
    if name == "current_ratings_stream":
        return current_ratings_job(spark, table_path(tables, "ratings"), data, checkpoint,
                                   available_now=available_now, **params)
    lexicon = read_table(spark, tables, "lexicon")
    if name == "keyword_sentiment_stream":
        keyword = params.pop("keyword", posts.DEFAULT_KEYWORD)
        return stream.keyword_sentiment_job(spark, posts_path, lexicon, None if console else data,
                                            checkpoint, keyword, available_now=available_now,
                                            **params)
    if name == "sentiment_by_country_hourly_stream":
        return stream.hourly_sentiment_job(spark, posts_path, lexicon, data, checkpoint,
                                           available_now=available_now, **params)
    raise KeyError(f"unknown stream job {name!r}")


def typed_params(name: str, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as arguments of job ``name``, converted to the types it declares."""
    streams = {"keyword_sentiment_stream": posts.keyword_sentiment_stream}
    job = {**LINE_JOBS, **TABLE_JOBS, **streams, "cluster_movies": movies.cluster_movies}.get(name)
    declared = get_type_hints(job) if job else {}
    types = {k: t for k, t in declared.items() if t in (str, int, float)}
    params = dict(p.split("=", 1) for p in given)
    if unknown := sorted(set(params) - set(types)):
        raise ValueError(f"{name} has no parameter {', '.join(unknown)}; it takes {sorted(types)}")
    return {k: types[k](v) for k, v in params.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder; must not exist yet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--available-now", action="store_true",
                        help="stream jobs: process what has arrived, then stop")
    parser.add_argument("--console", action="store_true",
                        help="keyword stream: print the first rows of every micro-batch")
    args = parser.parse_args(argv)
    params = typed_params(args.job, args.param)
    from .session import build_session

    spark = build_session(app_name=f"tessera-{args.job}")
    if args.job in STREAM_JOBS:
        query = start_stream(spark, args.job, args.tables, args.out, args.available_now,
                             args.console, **params)
        query.awaitTermination()
    else:
        run_batch(spark, args.job, args.tables, args.out, **params)


if __name__ == "__main__":
    main()
