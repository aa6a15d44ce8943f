"""Friendship jobs over ``friend_lists`` (person, friends array).

Edges are directed person -> friend, distinct, and a person's rows add up. The
common-friends job runs in two stages: the inverted lists
are written as an intermediate table, and the pairs are built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import graph
from loglens.operators.communities import communities
from loglens.plans.tables import table
from loglens.session import run_dir
from loglens.sources.sinks import write_adjacency


def lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "friend_lists")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.explode_adjacency(lists(spark, data_dir))


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One distinct directed edge per person and listed friend."""
    return edges(spark, data_dir)


def inverted_lists_job(edge_df: DataFrame, out_dir: str) -> DataFrame:
    """Inverted lists as a table and as ``friend:p1,p2`` text."""
    inverted = graph.invert_adjacency(edge_df)
    inverted.write.mode("overwrite").parquet(f"{out_dir}/inverted")
    back = edge_df.sparkSession.read.parquet(f"{out_dir}/inverted")
    write_adjacency(back, f"{out_dir}/inverted_text", ["friend"], "persons")
    return back


def inverted_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed friend, the sorted people who list them."""
    return inverted_lists_job(edges(spark, data_dir), run_dir(spark, "inverted_friend_lists"))


def shared_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every friend with every two distinct people who both list it."""
    return graph.shared_friend_pairs(edges(spark, data_dir))


def common_friends_job(edge_df: DataFrame, out_dir: str) -> DataFrame:
    """Stage 1 writes the inverted lists; stage 2 reads them, builds the pairs per
    friend and collects each pair's shared friends, written as
    ``a-b:f1,f2`` text."""
    inverted = inverted_lists_job(edge_df, out_dir)
    pairs = graph.shared_friend_pairs(graph.explode_inverted(inverted), gathered=True)
    common = graph.collect_common_friends(pairs)
    path = f"{out_dir}/common"
    common.write.mode("overwrite").parquet(path)
    back = edge_df.sparkSession.read.parquet(path)
    write_adjacency(back, f"{out_dir}/common_text", ["person_a", "person_b"], "friends")
    return back


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of people with the friends both of them list."""
    return common_friends_job(edges(spark, data_dir), run_dir(spark, "common_friends"))


def mutual_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people who list each other."""
    return graph.mutual_pairs(edges(spark, data_dir))


def friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people each name lists and is listed by."""
    lst = lists(spark, data_dir)
    e = graph.explode_adjacency(lst)
    return graph.degrees(graph.graph_nodes(lst, e), e)


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten people each person does not list yet, by shared friends."""
    return graph.recommendations(edges(spark, data_dir), 10)


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of the undirected friendship graph."""
    lst = lists(spark, data_dir)
    e = graph.explode_adjacency(lst)
    return graph.connected_components(graph.graph_nodes(lst, e), e)


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of friends: communities with many links inside and few between them."""
    lst = lists(spark, data_dir)
    e = graph.explode_adjacency(lst)
    return communities(graph.graph_nodes(lst, e), e)


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every name in the directed graph."""
    lst = lists(spark, data_dir)
    e = graph.explode_adjacency(lst)
    return graph.pagerank(graph.graph_nodes(lst, e), e)


def friend_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct names each person reaches over the friends of their friends."""
    lst = lists(spark, data_dir)
    return graph.two_hop_reach(lst, graph.explode_adjacency(lst))


def friend_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over how many friends every name reaches the name that most people list."""
    lst = lists(spark, data_dir)
    e = graph.explode_adjacency(lst)
    return graph.distances_to(graph.graph_nodes(lst, e), e, graph.most_listed(e))


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected triangles each name belongs to."""
    return graph.triangle_counts(edges(spark, data_dir))


def friend_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people whose friend lists largely overlap (Jaccard, MinHash)."""
    return graph.similar_pairs(edges(spark, data_dir))


# --- reference SQL (DuckDB) -------------------------------------------------------

EDGES_SQL = """
WITH e AS (
  SELECT DISTINCT person, friend FROM (SELECT person, unnest(friends) AS friend FROM friend_lists)
  WHERE friend IS NOT NULL AND friend <> ''
)
"""

FRIEND_EDGES_SQL = EDGES_SQL + "SELECT person, friend FROM e"

INVERTED_LISTS_SQL = EDGES_SQL + """
SELECT friend, list_sort(list(person)) AS persons FROM e GROUP BY friend
"""

SHARED_PAIRS_SQL = EDGES_SQL + """
SELECT a.person AS person_a, b.person AS person_b, a.friend
FROM e a JOIN e b ON a.friend = b.friend AND a.person < b.person
"""

COMMON_FRIENDS_SQL = EDGES_SQL + """
SELECT a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS friends
FROM e a JOIN e b ON a.friend = b.friend AND a.person < b.person GROUP BY 1, 2
"""

MUTUAL_SQL = EDGES_SQL + """
SELECT a.person AS person_a, a.friend AS person_b
FROM e a JOIN e b ON a.person = b.friend AND a.friend = b.person WHERE a.person < a.friend
"""

DEGREES_SQL = EDGES_SQL + """
, n AS (SELECT person AS name FROM friend_lists UNION SELECT friend FROM e)
SELECT n.name, coalesce(o.d, 0) AS out_degree, coalesce(i.d, 0) AS in_degree FROM n
LEFT JOIN (SELECT person AS name, count(*) AS d FROM e GROUP BY 1) o ON n.name = o.name
LEFT JOIN (SELECT friend AS name, count(*) AS d FROM e GROUP BY 1) i ON n.name = i.name
"""

RECOMMENDATIONS_SQL = EDGES_SQL + """
, c AS (
  SELECT a.person AS person, b.person AS candidate, count(*) AS common
  FROM e a JOIN e b ON a.friend = b.friend AND a.person <> b.person GROUP BY 1, 2
), fresh AS (
  SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.person = c.person AND e.friend = c.candidate)
)
SELECT person, CAST(rank AS INTEGER) AS rank, candidate, common FROM (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY common DESC, candidate) AS rank FROM fresh)
WHERE rank <= 10
"""

TWO_HOP_REACH_SQL = EDGES_SQL + """
SELECT p.person, count(DISTINCT b.friend) AS reach FROM (SELECT DISTINCT person FROM friend_lists) p
LEFT JOIN e a ON a.person = p.person LEFT JOIN e b ON b.person = a.friend GROUP BY 1
"""

DISTANCES_SQL = EDGES_SQL.replace("WITH", "WITH RECURSIVE") + """
, n AS (SELECT person AS name FROM friend_lists UNION SELECT friend FROM e),
r AS (SELECT friend AS name, 0 AS hops FROM (SELECT friend FROM e GROUP BY 1 ORDER BY count(*) DESC, friend LIMIT 1)
      UNION SELECT e.person, r.hops + 1 FROM r JOIN e ON e.friend = r.name WHERE r.hops < (SELECT least(count(*), 50) FROM n))
SELECT n.name, min(r.hops) AS hops FROM n LEFT JOIN r ON r.name = n.name GROUP BY 1
"""

TRIANGLES_SQL = EDGES_SQL + """
, u AS (SELECT DISTINCT least(person, friend) AS x, greatest(person, friend) AS y FROM e
        WHERE person <> friend),
t AS (SELECT a.x AS p, a.y AS q, b.y AS r FROM u a JOIN u b ON a.x = b.x AND a.y < b.y
      JOIN u c ON c.x = a.y AND c.y = b.y)
SELECT name, count(*) AS triangles FROM (
  SELECT p AS name FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY name
"""

LOADED_LISTS_SQL = """
SELECT f[1] AS person, list_filter(string_split(f[2], ','), lambda x: x <> '') AS friends FROM (
  SELECT string_split(regexp_replace(concat(person, ':', array_to_string(friends, ',')), '[\\r\\n]', ' ', 'g'), ':') AS f
  FROM friend_lists) WHERE regexp_matches(f[2], '[^,]')
"""
