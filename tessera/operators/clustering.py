"""Movie clustering by rating vector: validation, k-means, cluster numbering, nearest centres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .topk import take_per_group

VECTOR_LENGTH = 48
NULL_LIST = "null_list"
WRONG_LENGTH = "wrong_length"
NULL_VALUE = "null_value"


def _reason() -> F.Column:
    feats = F.col("features")
    return (F.when(feats.isNull(), F.lit(NULL_LIST))
            .when(F.size(feats) != VECTOR_LENGTH, F.lit(WRONG_LENGTH))
            .when(F.exists(feats, lambda x: x.isNull()), F.lit(NULL_VALUE)))


def validate_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors with exactly 48 values, none null, kept as stored."""
    return vectors.where(_reason().isNull()).select("movie_id", "features")


def rejected_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that cannot be clustered, with their length and the reason."""
    return (vectors.withColumn("reason", _reason()).where(F.col("reason").isNotNull())
            .select("movie_id", F.size("features").cast("int").alias("n_values"), "reason")
            .withColumn("n_values", F.when(F.col("reason") == NULL_LIST, F.lit(None).cast("int"))
                        .otherwise(F.col("n_values"))))


def to_vectors(valid: DataFrame) -> DataFrame:
    """(movie_id, vector): validated arrays as ML dense vectors."""
    return valid.select("movie_id", array_to_vector("features").alias("vector"))


def fit_clusters(valid: DataFrame, k: int = 10, max_iter: int = 20, seed: int = 42) -> KMeansModel:
    """K-means (k-means|| initialisation) on unscaled vectors, squared Euclidean distance.

    ``valid`` holds either ``features`` arrays or an already converted ``vector`` column.
    """
    data = valid if "vector" in valid.columns else to_vectors(valid)
    kmeans = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vector",
                    predictionCol="raw_cluster", distanceMeasure="euclidean")
    return kmeans.fit(data)


def assign_clusters(model: KMeansModel, valid: DataFrame) -> DataFrame:
    """(movie_id, cluster) with clusters renumbered 0.. by their smallest member id.

    The renumbering table has one row per cluster (k rows), so it is broadcast.
    """
    data = valid.select("movie_id", array_to_vector("features").alias("vector"))
    raw = model.transform(data).select("movie_id", "raw_cluster")
    firsts = raw.groupBy("raw_cluster").agg(F.min("movie_id").alias("_first"))
    numbering = firsts.select("raw_cluster", (F.row_number().over(Window.orderBy("_first")) - 1)
                              .cast("int").alias("cluster"))
    return raw.join(F.broadcast(numbering), "raw_cluster").select("movie_id", "cluster")


def cluster_showcase(assigned: DataFrame, movies: DataFrame, per_cluster: int = 5) -> DataFrame:
    """Per cluster, the ``per_cluster`` members with a movies row and the smallest ids."""
    details = movies.dropDuplicates(["movie_id"])
    joined = assigned.join(details, "movie_id")
    shown = take_per_group(joined, "cluster", [F.asc("movie_id")], per_cluster)
    return shown.select("cluster", "movie_id", "title", "genres")


def cluster_members(assigned: DataFrame) -> DataFrame:
    """Per cluster, the sorted array of all member ids."""
    return (assigned.groupBy("cluster")
            .agg(F.array_sort(F.collect_list("movie_id")).alias("members")))


def cluster_sizes(assigned: DataFrame, movies: DataFrame) -> DataFrame:
    """Per cluster, the number of members and how many have a movies row."""
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(1))
    return (assigned.join(known, "movie_id", "left").groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n_members"), F.count("_known").alias("n_with_details")))


def nearest_centre(valid: DataFrame, centres: list[list[float]]) -> DataFrame:
    """(movie_id, centre, distance): the nearest of the given centres, ties to the smaller number.

    The centres travel as a literal array inside the plan; each row computes its distances with
    array functions, so there is no join at all. Meant for a small, fixed number of centres.
    """
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    feats = F.col("features")
    dists = F.transform(centre_arr, lambda c, i: F.struct(
        F.aggregate(F.zip_with(feats, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                    lambda acc, v: acc + v).alias("distance"),
        i.cast("int").alias("centre")))
    best = F.array_min(dists)
    return valid.select("movie_id", best["centre"].alias("centre"), best["distance"].alias("distance"))
