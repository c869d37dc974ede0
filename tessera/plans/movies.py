"""Movie jobs over ``ratings``, ``movies`` and ``movie_vectors``."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as cl
from ..operators import fair_scores
from ..operators import ratings as rt
from ..operators import recommend as rc
from ..operators import similarity as sm
from ..session import materialize, run_folder
from ..sources.tables import read_table, table_path
from ..streaming import ratings as stream

K_CLUSTERS = 10
MAX_ROUNDS = 20
CLUSTER_SEED = 42


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return rt.latest_ratings(read_table(spark, folder, "ratings"))


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One current rating per rater and movie."""
    return _current(spark, folder)


def split_ratings(spark: SparkSession, folder: str, seed: int = rt.SPLIT_SEED) -> DataFrame:
    """Repeatable 60/40 train-test split of the current ratings."""
    return rt.split_ratings(_current(spark, folder), seed)


def rater_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rater counts, mean and time span."""
    return rt.rater_stats(_current(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie rater count and mean rating, with details."""
    return rt.movie_rating_stats(_current(spark, folder), read_table(spark, folder, "movies"))


def most_rated_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k movies with the most raters."""
    return rt.most_rated_movies(_current(spark, folder), read_table(spark, folder, "movies"), k)


def top_rated_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k movies with the highest mean rating."""
    return rt.top_rated_movies(_current(spark, folder), read_table(spark, folder, "movies"), k)


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Movies, current ratings and mean rating per genre of the ``|``-separated genre lists."""
    return rt.genre_rating_stats(_current(spark, folder), read_table(spark, folder, "movies"))


def rating_before_each(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with the number and mean of the movie's ratings just before it."""
    return rt.ratings_with_history(read_table(spark, folder, "ratings"))


def fair_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated movie's score, allowing for strict raters and for few ratings."""
    return fair_scores.fair_movie_scores(latest_ratings(spark, folder))


def current_ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``ratings`` into the table of current ratings; read the table."""
    run = run_folder(spark, "current_ratings_stream")
    query = stream.current_ratings_job(spark, table_path(folder, "ratings"), f"{run}/out", f"{run}/checkpoint",
                                       available_now=True)
    query.awaitTermination()
    return stream.read_current_ratings(spark, f"{run}/out")


def evaluate_recommender(spark: SparkSession, folder: str, rank: int = 10, max_iter: int = 10,
                         reg: float = 0.01, seed: int = rt.SPLIT_SEED) -> DataFrame:
    """Hold-out metrics of ALS with rank 10, 10 iterations and regularisation 0.01."""
    split = materialize(split_ratings(spark, folder, seed))
    return rc.evaluate_recommender(split, rank, max_iter, reg, seed)


def tune_recommender(spark: SparkSession, folder: str, seed: int = rt.SPLIT_SEED) -> DataFrame:
    """Validation error of nine ALS settings, and the test error of the best one."""
    return rc.tune(materialize(split_ratings(spark, folder, seed)))


def baseline_rating_metrics(spark: SparkSession, folder: str, seed: int = rt.SPLIT_SEED) -> DataFrame:
    """Hold-out metrics of predicting the training mean.

    The split is read by the mean and by both seen-in-training checks, so it is kept once.
    """
    split = materialize(split_ratings(spark, folder, seed))
    return rc.baseline_metrics(split)


def recommend_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k unseen movies per rater from ALS fitted on all current ratings, with details."""
    recs = rc.recommend_movies(materialize(_current(spark, folder)), k)
    details = rt.dedupe_movies(read_table(spark, folder, "movies"))
    return (recs.join(details, "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "genres", "predicted_rating"))


def similar_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k movies most similar to each rated movie, by the ratings of common raters."""
    return sm.similar_movies(_current(spark, folder), k)


def movie_vectors_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the right length with no null value."""
    return cl.validate_vectors(read_table(spark, folder, "movie_vectors"))


def movie_vectors_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors that cannot be clustered, with the reason."""
    return cl.rejected_vectors(read_table(spark, folder, "movie_vectors"))


def _assigned(spark: SparkSession, folder: str, k: int = K_CLUSTERS) -> DataFrame:
    valid = materialize(movie_vectors_validated(spark, folder))
    model = cl.fit_clusters(valid, k, MAX_ROUNDS, CLUSTER_SEED)
    return cl.assign_clusters(model, valid)


def cluster_movies(spark: SparkSession, folder: str, per_cluster: int = 5) -> DataFrame:
    """Ten k-means clusters of the movie vectors, five members with details each."""
    return cl.cluster_showcase(_assigned(spark, folder), read_table(spark, folder, "movies"),
                               per_cluster)


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """All members of each cluster, sorted."""
    return cl.cluster_members(_assigned(spark, folder))


def cluster_membership(spark: SparkSession, folder: str) -> DataFrame:
    """(movie_id, cluster) of every valid vector, one row each however large a cluster is."""
    return _assigned(spark, folder).select("movie_id", "cluster")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members and members with details per cluster."""
    return cl.cluster_sizes(_assigned(spark, folder), read_table(spark, folder, "movies"))


def kmeans_cost_by_k(spark: SparkSession, folder: str, k_min: int = 2, k_max: int = 20,
                     parallelism: int = 4) -> DataFrame:
    """Within-cluster cost of k-means for each k, one distributed fit per k.

    The vectors are converted and cached once; up to ``parallelism`` fits run at the same
    time (each is itself a distributed job), as a cross-validator runs its fits.
    """
    vectors = cl.to_vectors(movie_vectors_validated(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)

    def cost(k: int) -> tuple[int, float]:
        model = cl.fit_clusters(vectors, k, MAX_ROUNDS, CLUSTER_SEED)
        return k, float(model.summary.trainingCost)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(cost, range(k_min, k_max + 1)))
    vectors.unpersist()
    return spark.createDataFrame(rows, "k int, cost double")


def nearest_centre_assignment(spark: SparkSession, folder: str, n_centres: int = 10) -> DataFrame:
    """Nearest of the vectors of the ``n_centres`` smallest valid movie ids, for every vector."""
    valid = movie_vectors_validated(spark, folder)
    firsts = valid.orderBy("movie_id").limit(n_centres).collect()
    centres = [list(r["features"]) for r in sorted(firsts, key=lambda r: r["movie_id"])]
    return cl.nearest_centre(valid, centres)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST_CTE = """
WITH latest AS (
  SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
), mv AS (SELECT DISTINCT movie_id, title, genres FROM movies),
stats AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM latest GROUP BY movie_id
), split AS (
  SELECT user_id, movie_id, rating,
         md5(CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR) || ':12345') < '9999'
           AS is_train
  FROM latest
)
"""

LATEST_RATINGS_SQL = _LATEST_CTE + "SELECT user_id, movie_id, rating, ts FROM latest"

SPLIT_RATINGS_SQL = _LATEST_CTE + "SELECT * FROM split"

RATER_STATS_SQL = _LATEST_CTE + """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM latest GROUP BY user_id
"""

MOVIE_RATING_STATS_SQL = _LATEST_CTE + """
SELECT stats.movie_id, mv.title, mv.genres, stats.n_ratings, stats.avg_rating
FROM stats LEFT JOIN mv USING (movie_id)
"""

GENRE_RATING_STATS_SQL = _LATEST_CTE + """
, genre AS (
  SELECT DISTINCT movie_id, trim(g) AS genre
  FROM mv, unnest(string_split(genres, '|')) AS t(g)
  WHERE trim(g) <> ''
)
SELECT genre, count(*) AS n_movies, CAST(coalesce(sum(n_ratings), 0) AS BIGINT) AS n_ratings,
       sum(n_ratings * avg_rating) / sum(n_ratings) AS avg_rating
FROM genre LEFT JOIN stats USING (movie_id)
GROUP BY genre
"""

MOST_RATED_MOVIES_SQL = _LATEST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, mv.title, mv.genres, stats.n_ratings
FROM stats JOIN mv USING (movie_id) ORDER BY n_ratings DESC, movie_id LIMIT 10
"""

TOP_RATED_MOVIES_SQL = _LATEST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, mv.title, mv.genres, stats.avg_rating, stats.n_ratings
FROM stats JOIN mv USING (movie_id) ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

RATING_BEFORE_EACH_SQL = """
WITH given AS (
  SELECT user_id, movie_id, ts, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
), earlier AS (
  SELECT g.user_id, g.movie_id, g.ts, arg_max(o.rating, o.ts) AS rating
  FROM given g JOIN given o ON o.movie_id = g.movie_id AND o.ts < g.ts
  GROUP BY g.user_id, g.movie_id, g.ts, o.user_id
), history AS (
  SELECT user_id, movie_id, ts, count(*) AS n, avg(rating) AS mean FROM earlier GROUP BY user_id, movie_id, ts
)
SELECT user_id, movie_id, ts, rating, coalesce(n, 0) AS n_before, mean AS avg_before
FROM given LEFT JOIN history USING (user_id, movie_id, ts)
"""

SIMILAR_MOVIES_SQL = _LATEST_CTE + """
, size AS (SELECT movie_id, sum(rating * rating) AS squares FROM latest GROUP BY movie_id),
common AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS dot, count(*) AS n_common
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
)
SELECT c.movie_id,
       CAST(row_number() OVER (PARTITION BY c.movie_id
                               ORDER BY dot * dot / other.squares DESC, similar_id) AS INTEGER) AS rank,
       similar_id, dot / sqrt(own.squares * other.squares) AS similarity, n_common
FROM common c JOIN size own ON own.movie_id = c.movie_id JOIN size other ON other.movie_id = similar_id
QUALIFY rank <= 10
"""

BASELINE_RATING_METRICS_SQL = _LATEST_CTE + """
, train AS (SELECT * FROM split WHERE is_train),
test AS (SELECT * FROM split WHERE NOT is_train),
m AS (SELECT avg(rating) AS mean_rating FROM train),
scored AS (
  SELECT test.* FROM test
  WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
)
SELECT (SELECT count(*) FROM test) AS n_test, (SELECT count(*) FROM scored) AS n_scored,
       m.mean_rating,
       (SELECT avg((rating - m.mean_rating) * (rating - m.mean_rating)) FROM scored) AS mse,
       (SELECT avg(CASE WHEN abs(rating - m.mean_rating) <= 1 THEN 1.0 ELSE 0.0 END) FROM scored)
         AS accuracy
FROM m
"""

_VECTORS_CTE = """
WITH checked AS (
  SELECT movie_id, features, len(features) AS n,
         CASE WHEN features IS NULL THEN 'null_list'
              WHEN len(features) <> 48 THEN 'wrong_length'
              WHEN list_count(features) <> len(features) THEN 'null_value' END AS reason
  FROM movie_vectors
)
"""

MOVIE_VECTORS_VALIDATED_SQL = _VECTORS_CTE + "SELECT movie_id, features FROM checked WHERE reason IS NULL"

MOVIE_VECTORS_REJECTED_SQL = _VECTORS_CTE + """
SELECT movie_id, CAST(n AS INTEGER) AS n_values, reason FROM checked WHERE reason IS NOT NULL
"""

NEAREST_CENTRE_ASSIGNMENT_SQL = _VECTORS_CTE + """
, valid AS (SELECT movie_id, features FROM checked WHERE reason IS NULL),
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS centre, features AS c
  FROM valid ORDER BY movie_id LIMIT 10
), d AS (
  SELECT v.movie_id, centres.centre,
         list_sum(list_transform(list_zip(v.features, centres.c), lambda x: (x[1] - x[2]) * (x[1] - x[2])))
           AS distance
  FROM valid v, centres
)
SELECT movie_id, arg_min(centre, (distance, centre)) AS centre, min(distance) AS distance
FROM d GROUP BY movie_id
"""
