"""Friend-graph jobs over ``friend_lists``, ``profiles`` and ``pair_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import components as cc
from ..operators import graph as g
from ..operators import communities as cm
from ..operators import reach, standing
from ..operators.distance import friend_distances
from ..operators.matching import match_people
from ..operators.topk import rank_within, top_k
from ..session import materialize, run_folder
from ..sources.tables import SCHEMAS, read_table
from ..sources.text import write_lines


def _friendships(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned friendships, computed once and read back by every later stage."""
    return materialize(g.friendships(read_table(spark, folder, "friend_lists")))


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, symmetric edge table of the friend graph."""
    return g.friend_edges(read_table(spark, folder, "friend_lists"))


def mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Common friends of every pair of friends, empty lists kept."""
    return g.mutual_friends(_friendships(spark, folder))


def mutual_friends_for_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Common friends of the requested pairs that are friends."""
    return g.mutual_friends_for(_friendships(spark, folder),
                                read_table(spark, folder, "pair_requests"))


def friend_distance_for_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest friendships that lead from one user of each requested pair to the other."""
    return friend_distances(_friendships(spark, folder), read_table(spark, folder, "pair_requests"))


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of common friends per friendship, pairs with none dropped."""
    return g.mutual_counts(_friendships(spark, folder))


def mutual_friend_counts_sorted_text(spark: SparkSession, folder: str,
                                     out: str | None = None) -> DataFrame:
    """Write the common-friend counts as lines ``user_a,user_b<TAB>n_mutual`` in order of the pairs.

    Returns the lines read back from ``out`` (by default a new folder in the session's shared
    storage) with their numbers over all files.
    """
    out = out or run_folder(spark, "mutual_friend_counts")
    write_lines(mutual_friend_counts(spark, folder).orderBy("user_a", "user_b"), out,
                key_cols=["user_a", "user_b"])
    pair = F.transform(F.split(F.split("line", "\t")[0], ","), lambda x: x.cast("bigint"))
    lines = (spark.read.text(out).withColumnRenamed("value", "line")
             .withColumn("pair", pair).withColumn("text", F.lit(1)))
    return rank_within(lines, "text", "pair", "line_no").select("line_no", "line")


def top_friend_pairs(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    """The k friendships with the most common friends."""
    return g.top_friend_pairs(_friendships(spark, folder), k)


def top_pair_profiles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k friendships with most common friends, then both people's profiles.

    The limit comes first, so a pair missing a profile shortens the result. Only the
    profiles of the at most 2k users involved are deduplicated: the k pairs are a proven
    small side, and are broadcast to filter the profiles table before its aggregation.
    """
    friends = _friendships(spark, folder)
    top = top_k(g.mutual_counts(friends), [F.desc("n_mutual"), F.asc("user_a"), F.asc("user_b")],
                k, rank_col=None)
    top = materialize(top)
    ids = (top.select(F.col("user_a").alias("user_id"))
           .unionByName(top.select(F.col("user_b").alias("user_id"))).distinct())
    profiles = read_table(spark, folder, "profiles").join(F.broadcast(ids), "user_id", "left_semi")
    people = dedupe_profiles_df(profiles)
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("street", "city", "state", "zip", "country")]
    people = people.select("user_id", "first_name", "last_name",
                           F.concat_ws(",", *parts).alias("address"))
    a = people.select(F.col("user_id").alias("user_a"), F.col("first_name").alias("a_first_name"),
                      F.col("last_name").alias("a_last_name"), F.col("address").alias("a_address"))
    b = people.select(F.col("user_id").alias("user_b"), F.col("first_name").alias("b_first_name"),
                      F.col("last_name").alias("b_last_name"), F.col("address").alias("b_address"))
    return (top.join(a, "user_a").join(b, "user_b")
            .select("n_mutual", "user_a", "a_first_name", "a_last_name", "a_address",
                    "user_b", "b_first_name", "b_last_name", "b_address"))


PROFILE_FIELDS = ["first_name", "last_name", "street", "city", "state", "zip", "country",
                  "birth_date"]


def dedupe_profiles_df(profiles: DataFrame) -> DataFrame:
    """One profile per user_id: the smallest row over the profile fields in order, nulls first."""
    return (profiles.groupBy("user_id").agg(F.min(F.struct(*PROFILE_FIELDS)).alias("_p"))
            .select("user_id", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_FIELDS]))


def profiles_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per user, chosen deterministically among repeats."""
    return dedupe_profiles_df(read_table(spark, folder, "profiles"))


def matching_profiles(spark: SparkSession, folder: str, others: str) -> DataFrame:
    """The profile of each person in a second list, a Parquet table ``others`` with the columns of profiles."""
    return match_people(profiles_deduplicated(spark, folder), spark.read.schema(SCHEMAS["profiles"]).parquet(others))


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with a friend: how many friends of friends are not friends."""
    return reach.two_hop_reach(_friendships(spark, folder))


def friend_suggestions(spark: SparkSession, folder: str, k: int = reach.SUGGESTIONS) -> DataFrame:
    """Per user: the k non-friends sharing the most friends, ties to the smaller id."""
    return reach.friend_suggestions(_friendships(spark, folder), k)


def evaluate_friend_suggestions(spark: SparkSession, folder: str, k: int = reach.SUGGESTIONS,
                                seed: int = reach.HIDING_SEED) -> DataFrame:
    """How many hidden friendships the suggestions find again, with hubs counting fully and less."""
    return reach.evaluate_friend_suggestions(_friendships(spark, folder), k, seed)


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of triangles of the friend graph."""
    return g.triangle_count(_friendships(spark, folder))


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle count for uses that allow an error; listing by degree makes the exact one cheap."""
    return triangle_count(spark, folder).select(
        F.col("n_triangles").cast("double").alias("n_triangles_est"))


def local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Degree, friendships among friends and clustering coefficient per user."""
    return g.local_clustering(_friendships(spark, folder))


def friend_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct friends of every id in the friend lists, zero included."""
    return g.friend_degrees(read_table(spark, folder, "friend_lists"))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of users per degree."""
    return g.degree_distribution(friend_degrees(spark, folder))


def top_connected_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k users with the most friends."""
    return g.top_connected_users(friend_degrees(spark, folder), k)


def mutual_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of friendships per number of common friends, zero included."""
    return g.mutual_count_distribution(_friendships(spark, folder))


def friend_list_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose raw friend lists are irregular."""
    return g.friend_list_anomalies(read_table(spark, folder, "friend_lists"))


def missing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Users of the graph without a profile."""
    return g.missing_profiles(_friendships(spark, folder), read_table(spark, folder, "profiles"))


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the friend graph: smallest member id and size of each."""
    return cc.friend_components(read_table(spark, folder, "friend_lists"))


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The community, named by its smallest member id, of every user with a friend."""
    return cm.friend_communities(_friendships(spark, folder))


def influential_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's influence: the share of time that a random walk spends there."""
    return standing.influence(_friendships(spark, folder))


def friend_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep every user sits in the densely connected core."""
    return standing.core_numbers(_friendships(spark, folder))


def friend_component_membership(spark: SparkSession, folder: str) -> DataFrame:
    """The component, named by its smallest member id, of every user of the friend graph."""
    return cc.component_membership(read_table(spark, folder, "friend_lists"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_GRAPH_CTE = """
WITH listed AS (
  SELECT user_id, unnest(friends) AS f FROM friend_lists
), fs AS (
  SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b
  FROM listed WHERE f IS NOT NULL AND f <> user_id
), e AS (
  SELECT a AS u, b AS v FROM fs UNION ALL SELECT b AS u, a AS v FROM fs
), common AS (
  SELECT fs.a, fs.b, e1.v AS w
  FROM fs JOIN e e1 ON e1.u = fs.a JOIN e e2 ON e2.u = fs.b AND e2.v = e1.v
), counts AS (
  SELECT fs.a, fs.b, count(common.w) AS n
  FROM fs LEFT JOIN common ON common.a = fs.a AND common.b = fs.b
  GROUP BY fs.a, fs.b
), deg AS (
  SELECT u AS user_id, count(*) AS degree FROM e GROUP BY u
)
"""

FRIEND_EDGES_SQL = _GRAPH_CTE + "SELECT u AS user_id, v AS friend_id FROM e"

MUTUAL_FRIENDS_SQL = _GRAPH_CTE + """
SELECT fs.a AS user_a, fs.b AS user_b,
       coalesce((SELECT list_sort(list(c.w)) FROM common c WHERE c.a = fs.a AND c.b = fs.b),
                []::BIGINT[]) AS mutual
FROM fs
"""

MUTUAL_FRIENDS_FOR_PAIRS_SQL = _GRAPH_CTE + """
, req AS (
  SELECT DISTINCT least(user_a, user_b) AS a, greatest(user_a, user_b) AS b
  FROM pair_requests WHERE user_a <> user_b
)
SELECT fs.a AS user_a, fs.b AS user_b,
       coalesce((SELECT list_sort(list(c.w)) FROM common c WHERE c.a = fs.a AND c.b = fs.b),
                []::BIGINT[]) AS mutual
FROM fs JOIN req ON req.a = fs.a AND req.b = fs.b
"""

MUTUAL_FRIEND_COUNTS_SQL = _GRAPH_CTE + """
SELECT a AS user_a, b AS user_b, n AS n_mutual FROM counts WHERE n > 0
"""

TOP_FRIEND_PAIRS_SQL = _GRAPH_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, a, b) AS INTEGER) AS rank,
       a AS user_a, b AS user_b, n AS n_mutual
FROM counts ORDER BY n DESC, a, b LIMIT 12
"""

_PROFILE_CTE = """
, prof AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
      first_name NULLS FIRST, last_name NULLS FIRST, street NULLS FIRST, city NULLS FIRST,
      state NULLS FIRST, zip NULLS FIRST, country NULLS FIRST, birth_date NULLS FIRST) AS rn
    FROM profiles) WHERE rn = 1
)
"""

TOP_PAIR_PROFILES_SQL = _GRAPH_CTE + _PROFILE_CTE + """
, top AS (SELECT a, b, n FROM counts WHERE n > 0 ORDER BY n DESC, a, b LIMIT 10)
SELECT top.n AS n_mutual,
       top.a AS user_a, pa.first_name AS a_first_name, pa.last_name AS a_last_name,
       concat_ws(',', coalesce(pa.street, ''), coalesce(pa.city, ''), coalesce(pa.state, ''),
                 coalesce(pa.zip, ''), coalesce(pa.country, '')) AS a_address,
       top.b AS user_b, pb.first_name AS b_first_name, pb.last_name AS b_last_name,
       concat_ws(',', coalesce(pb.street, ''), coalesce(pb.city, ''), coalesce(pb.state, ''),
                 coalesce(pb.zip, ''), coalesce(pb.country, '')) AS b_address
FROM top JOIN prof pa ON pa.user_id = top.a JOIN prof pb ON pb.user_id = top.b
"""

PROFILES_DEDUPLICATED_SQL = "WITH x AS (SELECT 1)" + _PROFILE_CTE + """
SELECT user_id, first_name, last_name, street, city, state, zip, country, birth_date FROM prof
"""

_TWO_HOP_CTE = """
, paths AS (
  SELECT e1.u, e2.v AS w, count(*) AS n FROM e e1 JOIN e e2 ON e2.u = e1.v
  WHERE e2.v <> e1.u GROUP BY e1.u, e2.v
), strangers AS (
  SELECT paths.* FROM paths ANTI JOIN e ON e.u = paths.u AND e.v = paths.w
)
"""

TWO_HOP_REACH_SQL = _GRAPH_CTE + _TWO_HOP_CTE + """
SELECT deg.user_id, count(strangers.w) AS n_two_hop
FROM deg LEFT JOIN strangers ON strangers.u = deg.user_id GROUP BY deg.user_id
"""

FRIEND_SUGGESTIONS_SQL = _GRAPH_CTE + _TWO_HOP_CTE + """
, ranked AS (
  SELECT u, w, n, row_number() OVER (PARTITION BY u ORDER BY n DESC, w) AS rk FROM strangers
)
SELECT u AS user_id, w AS suggested_id, n AS n_mutual, CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= 10
"""

EVALUATE_FRIEND_SUGGESTIONS_SQL = _GRAPH_CTE + """
, split AS (
  SELECT a, b, md5(a || ':' || b || ':12345') < '9999' AS known FROM fs
), near AS (
  SELECT a AS u, b AS v FROM split WHERE known UNION ALL SELECT b, a FROM split WHERE known
), hidden AS (
  SELECT a AS u, b AS v FROM split WHERE NOT known UNION ALL SELECT b, a FROM split WHERE NOT known
), degree AS (
  SELECT u, count(*) AS d FROM near GROUP BY u
), candidates AS (
  SELECT x.u, y.v, count(*) AS shared, round(sum(1 / ln(d)), 9) AS discounted
  FROM near x JOIN near y ON y.u = x.v JOIN degree ON degree.u = x.v
  WHERE x.u <> y.v AND (x.u, y.v) NOT IN (SELECT (u, v) FROM near)
  GROUP BY x.u, y.v
), ranked AS (
  SELECT 'shared' AS ranking, u, v,
         row_number() OVER (PARTITION BY u ORDER BY shared DESC, v) AS place FROM candidates
  UNION ALL
  SELECT 'discounted', u, v,
         row_number() OVER (PARTITION BY u ORDER BY discounted DESC, v) FROM candidates
), found AS (
  SELECT ranking, count(*) AS n FROM ranked JOIN hidden USING (u, v) WHERE place <= 10 GROUP BY ranking
)
SELECT ranking, (SELECT count(*) FROM hidden) AS n_hidden, coalesce(n, 0) AS n_found,
       coalesce(n, 0) / nullif((SELECT count(*) FROM hidden), 0) AS recall
FROM (VALUES ('shared'), ('discounted')) AS names(ranking) LEFT JOIN found USING (ranking)
"""

TRIANGLE_COUNT_SQL = _GRAPH_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_triangles
FROM fs f1 JOIN fs f2 ON f2.a = f1.b JOIN fs f3 ON f3.a = f1.a AND f3.b = f2.b
"""

APPROX_TRIANGLE_COUNT_SQL = _GRAPH_CTE + """
SELECT CAST(count(*) AS DOUBLE) AS n_triangles_est
FROM fs f1 JOIN fs f2 ON f2.a = f1.b JOIN fs f3 ON f3.a = f1.a AND f3.b = f2.b
"""

LOCAL_CLUSTERING_SQL = _GRAPH_CTE + """
, tri AS (
  SELECT f1.a AS x, f1.b AS y, f2.b AS z
  FROM fs f1 JOIN fs f2 ON f2.a = f1.b JOIN fs f3 ON f3.a = f1.a AND f3.b = f2.b
), corner AS (
  SELECT x AS user_id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri
), t AS (SELECT user_id, count(*) AS triangles FROM corner GROUP BY user_id)
SELECT deg.user_id, deg.degree, coalesce(t.triangles, 0) AS triangles,
       CASE WHEN deg.degree >= 2
            THEN coalesce(t.triangles, 0) / (deg.degree * (deg.degree - 1) / 2.0) END AS coefficient
FROM deg LEFT JOIN t USING (user_id)
"""

FRIEND_DEGREES_SQL = _GRAPH_CTE + """
, ids AS (
  SELECT user_id FROM friend_lists
  UNION SELECT f FROM listed WHERE f IS NOT NULL
)
SELECT ids.user_id, coalesce(deg.degree, 0) AS degree FROM ids LEFT JOIN deg USING (user_id)
"""

DEGREE_DISTRIBUTION_SQL = _GRAPH_CTE + """
, ids AS (
  SELECT user_id FROM friend_lists
  UNION SELECT f FROM listed WHERE f IS NOT NULL
), d AS (
  SELECT ids.user_id, coalesce(deg.degree, 0) AS degree FROM ids LEFT JOIN deg USING (user_id)
)
SELECT degree, count(*) AS n_users FROM d GROUP BY degree
"""

TOP_CONNECTED_USERS_SQL = _GRAPH_CTE + """
, ids AS (
  SELECT user_id FROM friend_lists
  UNION SELECT f FROM listed WHERE f IS NOT NULL
), d AS (
  SELECT ids.user_id, coalesce(deg.degree, 0) AS degree FROM ids LEFT JOIN deg USING (user_id)
)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, user_id) AS INTEGER) AS rank, user_id, degree
FROM d ORDER BY degree DESC, user_id LIMIT 10
"""

MUTUAL_COUNT_DISTRIBUTION_SQL = _GRAPH_CTE + """
SELECT n AS n_mutual, count(*) AS n_pairs FROM counts GROUP BY n
"""

FRIEND_LIST_ANOMALIES_SQL = """
WITH lines AS (
  SELECT user_id, count(*) AS n_lines,
         coalesce(bool_or(list_contains(friends, user_id)), false) AS self_listed,
         bool_or(friends IS NULL) AS null_list
  FROM friend_lists GROUP BY user_id
), entries AS (
  SELECT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), per AS (
  SELECT user_id, count(*) - count(DISTINCT f) AS n_repeats FROM entries GROUP BY user_id
), pairs AS (SELECT DISTINCT user_id, f FROM entries),
one_way AS (
  SELECT p.user_id, count(*) AS n_one_way FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.user_id = p.f AND q.f = p.user_id)
  GROUP BY p.user_id
)
SELECT lines.user_id, lines.n_lines, lines.self_listed, lines.null_list,
       coalesce(per.n_repeats, 0) AS n_repeats, coalesce(one_way.n_one_way, 0) AS n_one_way
FROM lines LEFT JOIN per USING (user_id) LEFT JOIN one_way USING (user_id)
WHERE lines.n_lines > 1 OR lines.self_listed OR lines.null_list
   OR coalesce(per.n_repeats, 0) > 0 OR coalesce(one_way.n_one_way, 0) > 0
"""

MISSING_PROFILES_SQL = _GRAPH_CTE + """
SELECT user_id, degree FROM deg
WHERE user_id NOT IN (SELECT user_id FROM profiles)
"""

MUTUAL_FRIEND_COUNTS_SORTED_TEXT_SQL = f"""
SELECT row_number() OVER (ORDER BY user_a, user_b) AS line_no,
       user_a || ',' || user_b || chr(9) || n_mutual AS line
FROM ({MUTUAL_FRIEND_COUNTS_SQL})
"""
